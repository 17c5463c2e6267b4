"""Declared-schema copies of the stored tables, losing no value silently.

A copy has exactly the declared columns, in declared order and upper case.
Texts keep within their declared length, grades and coefficients become
``decimal(3,2)``, and other columns keep their stored type.  Nothing is cut or
rounded: a value that does not fit becomes null in the copy and is listed in
the rejects table, and a row whose required column is null or does not fit is
left out of the copy and stored whole, with its reasons.

Columns are matched by name regardless of case and surrounding space; a
declared column that is absent counts as null.  NaN counts as null.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from academetrics import schemas
from academetrics.functions.sql import ident, text_literal
from academetrics.functions.text import normalize_name
from academetrics.session import scratch_path
from academetrics.sources.tables import read_tables, refuse_overlap, table_path, write_tables

_GRADE = f"decimal({schemas.GRADE_PRECISION[0]},{schemas.GRADE_PRECISION[1]})"


class ConformedTable(NamedTuple):
    """What one stored table gives."""

    copy: DataFrame
    rejects: DataFrame
    left_out: DataFrame


class _Declared(NamedTuple):
    """SQL texts about one declared column of a stored table."""

    name: str
    value: str
    missing: str
    misfit: str
    original: str


def _stored(df: DataFrame, name: str) -> str | None:
    wanted = normalize_name(name)
    for column in df.columns:
        if normalize_name(column) == wanted:
            return column
    return None


def _declared(df: DataFrame, name: str, type_name: str) -> _Declared:
    stored = _stored(df, name)
    if stored is None:
        return _Declared(name.upper(), f"CAST(NULL AS {type_name})", "true", "false", "CAST(NULL AS STRING)")
    column = ident(stored)
    original = f"CAST({column} AS STRING)"
    missing = f"{column} IS NULL"
    if type_name == _GRADE:
        precision, scale = schemas.GRADE_PRECISION
        number = f"try_cast({column} AS DOUBLE)"
        missing = f"({missing} OR isnan({number}))"
        fits = f"abs({number}) < {10 ** (precision - scale)} AND round({number}, {scale}) = {number}"
        value = f"try_cast({number} AS {_GRADE})"
    elif name in schemas.TEXT_LIMITS:
        fits = f"char_length({original}) <= {schemas.TEXT_LIMITS[name]}"
        value = original
    else:
        fits = "true"
        value = column
        if df.schema[stored].dataType.typeName() in ("double", "float"):
            missing = f"({missing} OR isnan({column}))"
    misfit = f"(NOT {missing} AND NOT coalesce({fits}, false))"
    return _Declared(name.upper(), f"CASE WHEN NOT {missing} AND NOT {misfit} THEN {value} END", missing, misfit, original)


def conform_schema(df: DataFrame, table: str) -> ConformedTable:
    """The declared copy of a stored table, its rejected values and its left-out rows.

    ``rejects`` has TABLA, COLUMNA and VALOR (the original value as text), one
    row per value that does not fit, those of left-out rows included.
    ``left_out`` has the stored columns and MOTIVOS, the list of reasons.
    """
    columns = [_declared(df, name, type_name) for name, type_name in schemas.DECLARED_COLUMNS[table]]
    required = {name.upper() for name in schemas.REQUIRED_COLUMNS[table]}
    reasons = []
    for column in columns:
        if column.name in required:
            reasons.append(f"CASE WHEN {column.missing} THEN '{column.name}_NULO' WHEN {column.misfit} THEN '{column.name}_NO_CABE' END")
    motives = f"array_compact(array({', '.join(reasons)}))"
    rejected = ", ".join(
        f"CASE WHEN {c.misfit} THEN named_struct('COLUMNA', '{c.name}', 'VALOR', {c.original}) END" for c in columns
    )
    return ConformedTable(
        df.filter(f"size({motives}) = 0").selectExpr(*[f"{c.value} AS {ident(c.name)}" for c in columns]),
        df.selectExpr(f"inline(array_compact(array({rejected})))").selectExpr(
            f"{text_literal(table)} AS TABLA", "COLUMNA", "VALOR"
        ),
        df.selectExpr("*", f"{motives} AS MOTIVOS").filter("size(MOTIVOS) > 0"),
    )


def _column_counts(copy: DataFrame, table: str) -> DataFrame:
    """FILAS and the non-null VALORES of every column of a written copy."""
    counts = copy.selectExpr("count(1) AS FILAS", *[f"count({ident(c)}) AS c{i}" for i, c in enumerate(copy.columns)])
    rows = ", ".join(f"{text_literal(c)}, c{i}" for i, c in enumerate(copy.columns))
    return counts.selectExpr(
        f"{text_literal(table)} AS TABLA", "FILAS", f"stack({len(copy.columns)}, {rows}) AS (COLUMNA, VALORES)"
    )


def write_conformed_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the declared copies of the seven input tables and count what they hold.

    Writes ``<out_dir>/<table>.parquet`` for each table, all values that do not
    fit to ``<out_dir>/rejects.parquet`` and left-out rows to
    ``<out_dir>/left_out/<table>.parquet``, replacing earlier copies.  Without
    ``out_dir`` they go to a new folder under the session's checkpoint folder.
    Paths that overlap an input are refused before anything is written.

    Returns one row per table and declared column, read from the written
    tables: FILAS of the copy, its non-null VALORES, and RECHAZADOS, the input
    values that do not fit.
    """
    root = (out_dir or scratch_path(spark, "conformed")).rstrip("/")
    inputs = read_tables(spark, base_dir, schemas.INPUT_TABLES)
    frames: dict[str, DataFrame] = {}
    rejects = None
    for table, df in inputs.items():
        conformed = conform_schema(df, table)
        frames[table_path(root, table)] = conformed.copy
        frames[table_path(f"{root}/left_out", table)] = conformed.left_out
        rejects = conformed.rejects if rejects is None else rejects.unionByName(conformed.rejects)
    frames[table_path(root, "rejects")] = rejects
    for path in frames:
        refuse_overlap(path, [table_path(base_dir, table) for table in schemas.INPUT_TABLES])
    written = write_tables(frames)

    counts = None
    for table in schemas.INPUT_TABLES:
        part = _column_counts(written[table_path(root, table)], table)
        counts = part if counts is None else counts.unionByName(part)
    refused = written[table_path(root, "rejects")].groupBy("TABLA", "COLUMNA").count()
    return counts.join(refused, ["TABLA", "COLUMNA"], "left").selectExpr(
        "TABLA", "COLUMNA", "FILAS", "VALORES", "coalesce(count, 0L) AS RECHAZADOS"
    )
