"""Grade-sheet ingestion: header normalisation, id filtering and cleaning.

A grade sheet is a wide staging table with one row per enrolment and one
column per graded activity, as exported from a spreadsheet.  These steps
make it addressable by the fixed column names of the ledger.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from academetrics.functions.sql import ident
from academetrics.functions.text import clean_id_sql, normalize_name

ID_COLUMN = "ID_ESTUDIANTE"
GROUP_COLUMN = "UID_GRUPO"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised form (strip, upper-case, fold accents)."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def header_report(spark: SparkSession, sheets: Mapping[str, DataFrame]) -> DataFrame:
    """One row per stored column of each sheet: table, stored name, normalised name.

    The rows describe the sheets' schemas, so the result is as small as the
    number of columns, whatever the size of the sheets.
    """
    rows = [
        (table, column, normalize_name(column))
        for table, df in sheets.items()
        for column in df.columns
    ]
    schema = "TABLA string, COLUMNA_ORIGEN string, COLUMNA string"
    return spark.createDataFrame(rows, schema)


def _find(columns: list[str], name: str) -> str:
    """Stored name of a column, matched after normalisation."""
    for column in columns:
        if normalize_name(column) == name:
            return column
    raise KeyError(f"column {name} not found among {columns}")


def drop_missing_ids(df: DataFrame, id_column: str = ID_COLUMN) -> DataFrame:
    """Keep rows whose student id is not null; white-space ids are still kept."""
    return df.filter(f"{ident(_find(df.columns, id_column))} IS NOT NULL")


def clean_ids(df: DataFrame, id_column: str = ID_COLUMN) -> DataFrame:
    """Replace the student id by its cleaned text form."""
    fields = df.schema.fields
    stored = _find([f.name for f in fields], id_column)
    exprs = [
        f"{clean_id_sql(ident(f.name), f.dataType)} AS {ident(f.name)}"
        if f.name == stored
        else ident(f.name)
        for f in fields
    ]
    return df.selectExpr(*exprs)


def _nan_to_null_sql(field: T.StructField) -> str:
    name = ident(field.name)
    if isinstance(field.dataType, T.NumericType):
        return f"nanvl(CAST({name} AS DOUBLE), CAST(NULL AS DOUBLE)) AS {name}"
    return name


def load_grade_matrix(sheet: DataFrame) -> DataFrame:
    """Load a staging sheet: normalised headers, rows without id dropped, ids cleaned.

    Grade cells become doubles with NaN as null; every other value is kept.
    One filter and one projection over the scan.
    """
    fields = [
        T.StructField(normalize_name(f.name), f.dataType, f.nullable) for f in sheet.schema.fields
    ]
    named = sheet.toDF(*[f.name for f in fields])
    stored_id = _find([f.name for f in fields], ID_COLUMN)
    exprs = [
        f"{clean_id_sql(ident(f.name), f.dataType)} AS {ident(f.name)}"
        if f.name == stored_id
        else _nan_to_null_sql(f)
        for f in fields
    ]
    return named.filter(f"{ident(stored_id)} IS NOT NULL").selectExpr(*exprs)
