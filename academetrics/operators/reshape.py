"""Wide-to-long reshaping of grade sheets and the keys derived on the way."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from academetrics.functions.sql import ident, text_literal
from academetrics.functions.text import enrollment_key_sql, group_number_sql, subject_sql

LONG_COLUMNS = (
    "MODALIDAD",
    "UID_GRUPO",
    "CLAVE_UNICA_ESTUDIANTE",
    "MATERIA",
    "ACTIVIDAD",
    "NOTA_CUANTITATIVA",
)
_KEY_SQL = enrollment_key_sql("`ID_ESTUDIANTE`", "`UID_GRUPO`")
_SUBJECT_SQL = subject_sql("`UID_GRUPO`")


def split_group_key(df: DataFrame, column: str = "UID_GRUPO") -> DataFrame:
    """Add MATERIA and GRUPO_NUM, split at the last ``_`` of the group code."""
    code = ident(column)
    return df.selectExpr(
        "*", f"{subject_sql(code)} AS MATERIA", f"{group_number_sql(code)} AS GRUPO_NUM"
    )


def with_enrollment_key(df: DataFrame) -> DataFrame:
    """Add CLAVE_UNICA_ESTUDIANTE = ``<id>_<group number>`` (null without a number)."""
    return df.selectExpr("*", f"{_KEY_SQL} AS CLAVE_UNICA_ESTUDIANTE")


def _present(matrix: DataFrame, mapping: Mapping[str, str]) -> list[str]:
    columns = set(matrix.columns)
    return [c for c in mapping if c in columns]


def unpivot_grades(matrix: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """One row per sheet row and mapped activity column present in the sheet.

    Null grade cells are kept as rows.  Names, period totals and the stored
    final grade are not carried.  The unpivot is a narrow ``Expand``: no
    shuffle, pipelined with the scan.
    """
    ids = ["UID_GRUPO", "CLAVE_UNICA_ESTUDIANTE", "MATERIA"]
    present = _present(matrix, mapping)
    keyed = matrix.selectExpr(
        "`UID_GRUPO`",
        f"{_KEY_SQL} AS CLAVE_UNICA_ESTUDIANTE",
        f"{_SUBJECT_SQL} AS MATERIA",
        *[f"CAST({ident(c)} AS DOUBLE) AS {ident(c)}" for c in present],
    )
    if not present:
        return keyed.selectExpr(
            *ids, "CAST(NULL AS STRING) AS COL_ORIGEN", "CAST(NULL AS DOUBLE) AS NOTA_CUANTITATIVA"
        ).limit(0)
    return keyed.unpivot(ids, present, "COL_ORIGEN", "NOTA_CUANTITATIVA")


def _activity_sql(mapping: Mapping[str, str]) -> str:
    branches = " ".join(
        f"WHEN {text_literal(source)} THEN {text_literal(code)}" for source, code in mapping.items()
    )
    return f"CASE `COL_ORIGEN` {branches} END"


def recode_activity(long: DataFrame, mapping: Mapping[str, str], modality: str) -> DataFrame:
    """Replace the source column by its activity code and tag the modality."""
    return long.selectExpr(
        f"{text_literal(modality)} AS MODALIDAD",
        "UID_GRUPO",
        "CLAVE_UNICA_ESTUDIANTE",
        "MATERIA",
        f"{_activity_sql(mapping)} AS ACTIVIDAD",
        "NOTA_CUANTITATIVA",
    )


def long_grades(matrix: DataFrame, mapping: Mapping[str, str], modality: str) -> DataFrame:
    """Unpivot a loaded sheet and recode its columns to activity codes."""
    return recode_activity(unpivot_grades(matrix, mapping), mapping, modality)


def union_modalities(*parts: DataFrame) -> DataFrame:
    """Append long grade tables by column name, keeping duplicates."""
    result = parts[0].select(*LONG_COLUMNS)
    for part in parts[1:]:
        result = result.unionByName(part.select(*LONG_COLUMNS))
    return result
