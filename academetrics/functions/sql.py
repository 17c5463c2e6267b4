"""SQL text of the column expressions.

The expressions are written once, as Spark SQL text, and turned into
columns with ``F.expr``.  One expression string costs one call from Python
to the JVM when a plan is built, where the same expression assembled from
``Column`` objects costs one call per node; jobs that build wide
projections are planned several times faster this way.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    escaped = (c if c.isalnum() else f"\\u{ord(c):04x}" if ord(c) < 0x10000 else f"\\U{ord(c):08x}" for c in value)
    return "'" + "".join(escaped) + "'"


def double_literal(value: float) -> str:
    return f"{float(value)!r}D"
