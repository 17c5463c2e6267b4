"""Numeric expressions: grade bands, risk classes, rounding and bins.

Functions ending in ``_sql`` take SQL text of an operand and return SQL
text; the others take a column name and return a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from academetrics import rules
from academetrics.functions.sql import double_literal, ident, text_literal


def grade_band_sql(grade: str) -> str:
    """Band label: six right-closed bands; null above 5.0 or for null."""
    branches = " ".join(
        f"WHEN {grade} <= {double_literal(limit)} THEN {text_literal(label)}"
        for limit, label in zip(rules.BAND_UPPER_LIMITS, rules.BAND_LABELS)
    )
    return f"CASE {branches} END"


def risk_class_sql(rate: str) -> str:
    """Risk label; each cut-off belongs to the higher class; null stays null."""
    return (
        f"CASE WHEN {rate} < {double_literal(rules.CRITICAL_RISK)} "
        f"THEN {text_literal(rules.RISK_CRITICAL)} "
        f"WHEN {rate} < {double_literal(rules.MODERATE_RISK)} "
        f"THEN {text_literal(rules.RISK_MODERATE)} "
        f"WHEN {rate} IS NOT NULL THEN {text_literal(rules.RISK_LOW)} END"
    )


def round_half_even_sql(value: str, places: int) -> str:
    """Scale by 10^places, round half to even on the double, and scale back."""
    factor = double_literal(10.0**places)
    return f"(rint(({value}) * {factor}) / {factor})"


def histogram_bin_sql(value: str, bins: int = rules.HISTOGRAM_BINS) -> str:
    """Zero-based bin of a value in ``bins`` equal bins on [0, 1].

    Bin edges are ``i * (1 / bins)`` in double precision, bins are
    left-closed and the last one also holds 1.0; values outside [0, 1] and
    nulls get null.
    """
    width = double_literal(1.0 / bins)
    guess = f"least(CAST(floor({value} * {double_literal(bins)}) AS INT), {bins - 1})"
    return (
        f"CASE WHEN {value} >= 0.0D AND {value} <= 1.0D THEN "
        f"CASE WHEN {value} < CAST({guess} AS DOUBLE) * {width} THEN {guess} - 1 "
        f"WHEN {guess} < {bins - 1} AND {value} >= CAST({guess} + 1 AS DOUBLE) * {width} "
        f"THEN {guess} + 1 ELSE {guess} END END"
    )


def grade_band(name: str) -> Column:
    return F.expr(grade_band_sql(ident(name)))


def risk_class(name: str) -> Column:
    return F.expr(risk_class_sql(ident(name)))


def round_half_even(name: str, places: int) -> Column:
    return F.expr(round_half_even_sql(ident(name), places))


def histogram_bin(name: str, bins: int = rules.HISTOGRAM_BINS) -> Column:
    return F.expr(histogram_bin_sql(ident(name), bins))
