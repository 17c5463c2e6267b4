"""Text expressions: white-space stripping, id cleaning and group codes.

Functions ending in ``_sql`` take SQL text of an operand and return SQL
text; the others take a column name and return a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from academetrics.functions.sql import ident, text_literal

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, the en quad to hair space range, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accented capitals folded in sheet headers, and their replacements.
HEADER_ACCENTS = "ÁÉÍÓÚÑ"
HEADER_FOLDED = "AEIOUN"
_HEADER_FOLD = str.maketrans(HEADER_ACCENTS, HEADER_FOLDED)

_WS = text_literal(UNICODE_WHITESPACE)


def normalize_name(name: str) -> str:
    """Normalise one column name: strip, upper-case, fold accented capitals.

    Inner spaces and other accents are kept; the function is idempotent.
    """
    return name.strip(UNICODE_WHITESPACE).upper().translate(_HEADER_FOLD)


def strip_whitespace_sql(operand: str) -> str:
    """Remove leading and trailing Unicode white space."""
    return f"trim(BOTH {_WS} FROM {operand})"


def id_text_sql(operand: str, data_type: T.DataType | None = None) -> str:
    """Text form of an id; a floating-point id prints like ``1001.0``."""
    if data_type is None or isinstance(data_type, T.StringType):
        return operand
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return (
            f"CASE WHEN {operand} = floor({operand}) "
            f"THEN concat(CAST(CAST({operand} AS BIGINT) AS STRING), '.0') "
            f"ELSE CAST({operand} AS STRING) END"
        )
    return f"CAST({operand} AS STRING)"


def clean_id_sql(operand: str, data_type: T.DataType | None = None) -> str:
    """Strip white space, then drop one trailing ``.0``."""
    text = strip_whitespace_sql(id_text_sql(operand, data_type))
    return (
        f"CASE WHEN endswith({text}, '.0') "
        f"THEN substr({text}, 1, char_length({text}) - 2) ELSE {text} END"
    )


def group_number_sql(operand: str) -> str:
    """Text after the last ``_`` of a group code; null when there is none."""
    return f"CASE WHEN contains({operand}, '_') THEN substring_index({operand}, '_', -1) END"


def subject_sql(operand: str) -> str:
    """Text before the last ``_`` of a group code; the whole code when there is none."""
    return (
        f"CASE WHEN contains({operand}, '_') THEN substr({operand}, 1, char_length({operand}) "
        f"- char_length(substring_index({operand}, '_', -1)) - 1) ELSE {operand} END"
    )


def enrollment_key_sql(student_id: str, uid_grupo: str) -> str:
    """``<id>_<group number>``; null when either part is null."""
    return f"concat({student_id}, '_', {group_number_sql(uid_grupo)})"


def clean_id(name: str, data_type: T.DataType | None = None) -> Column:
    """Clean a raw student id column.

    ``'1002.0'`` gives ``'1002'``, ``' 1002 '`` gives ``'1002'``, ``'12.00'``
    stays, ``'12.0.0'`` gives ``'12.0'`` and leading zeros are kept.
    """
    return F.expr(clean_id_sql(ident(name), data_type))


def group_number(name: str) -> Column:
    return F.expr(group_number_sql(ident(name)))


def subject_of(name: str) -> Column:
    return F.expr(subject_sql(ident(name)))


def enrollment_key(student_id: str, uid_grupo: str) -> Column:
    return F.expr(enrollment_key_sql(ident(student_id), ident(uid_grupo)))
