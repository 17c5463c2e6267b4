"""Headed CSV input and output.

Reading binds columns by header name, keeps quoted text exactly (spaces,
tabs, quotes, accents and, on request, line breaks) and infers numbers only
where the caller does not pin a type.  Writing produces one headed CSV
dataset with doubled inner quotes and no trimming, replacing earlier output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

# Marks a quoted empty field while reading, so it can come back as an empty
# text while an unquoted empty field comes back as null.
_EMPTY_MARK = "\ue000"

# Options shared by reader and writer so a written file reads back unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    infer: bool = True,
    multiline: bool = False,
    sampling_ratio: float = 1.0,
) -> DataFrame:
    """Read a headed CSV by header name.

    ``types`` pins columns to a Spark SQL type (``{"num_sesion": "string"}``);
    other columns are inferred when ``infer`` is true and stay text otherwise.
    ``multiline`` allows line breaks inside quotes, but then one task reads a
    whole file; leave it off for large files without such breaks.
    An empty unquoted field is null, an empty quoted field is an empty text.
    Inference reads the files once before the real read; on large inputs
    pass ``sampling_ratio`` below 1 or pin the types and set ``infer=False``.
    A missing path raises ``FileNotFoundError`` naming it.  A malformed line ends
    the read; :func:`read_csv_with_rejects` keeps such lines aside.
    """
    pinned = dict(types or {})
    reader = _reader(spark, multiline, "FAILFAST")
    # pinned columns are read as text and cast by name
    df = reader.schema(_schema(reader, path, dict.fromkeys(pinned, "string"), infer, sampling_ratio)).csv(path)
    columns = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if field.dataType.simpleString() == "string":
            col = _unmarked(field.name)
        type_name = pinned.get(field.name, "string")
        if type_name != "string":
            value = col.try_cast(type_name)
            message = F.concat(F.lit(f"{field.name}: not a {type_name}: "), col)
            col = F.when(col.isNotNull() & value.isNull(), F.raise_error(message).cast(type_name)).otherwise(value)
        columns.append(col.alias(field.name))
    return df.select(*columns)


def read_csv_with_rejects(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    infer: bool = True,
    multiline: bool = False,
    sampling_ratio: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """Read a headed CSV like :func:`read_csv`, and its malformed lines apart.

    Returns the rows, and the text (LINEA) of every line that has too few or too
    many fields or a value that its column's type cannot hold.  The two add up to
    all lines.  Both are lazy and read the file when they are used.
    """
    reader = _reader(spark, multiline, "PERMISSIVE")
    schema = _schema(reader, path, dict(types or {}), infer, sampling_ratio)
    line = "_line"
    while f"`{line}`" in schema:
        line += "_"
    df = reader.option("columnNameOfCorruptRecord", line).schema(f"{schema}, `{line}` string").csv(path)
    fields = [field for field in df.schema.fields if field.name != line]
    columns = [
        _unmarked(field.name).alias(field.name) if field.dataType.simpleString() == "string" else F.col(f"`{field.name}`")
        for field in fields
    ]
    # Spark refuses to read the line text alone; this condition is always true and uses the other columns
    others_read = F.hash(*[F.col(f"`{field.name}`") for field in fields]) >= -(1 << 31)
    whole = df.filter(others_read)
    return whole.filter(F.col(line).isNull()).select(*columns), whole.filter(F.col(line).isNotNull()).select(F.col(line).alias("LINEA"))


def _reader(spark: SparkSession, multiline: bool, mode: str) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=str(multiline).lower(),
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        nullValue="",
        emptyValue=_EMPTY_MARK,
        mode=mode,
    )


def _schema(reader: DataFrameReader, path: str, pinned: Mapping[str, str], infer: bool, sampling_ratio: float) -> str:
    """The columns of the header with their pinned or inferred types; text where ``infer`` is false."""
    try:
        if infer:
            reader = reader.option("inferSchema", "true").option("samplingRatio", sampling_ratio)
        found = reader.csv(path).schema
        reader.option("inferSchema", "false")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"CSV input not found: {path}") from exc
        raise
    return ", ".join(f"`{field.name}` {pinned.get(field.name, field.dataType.simpleString())}" for field in found.fields)


def _unmarked(name: str) -> Column:
    """A text column with its quoted empty fields as empty texts."""
    col = F.col(f"`{name}`")
    return F.when(col == F.lit(_EMPTY_MARK), F.lit("")).otherwise(col)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one headed CSV dataset at ``path``, replacing earlier output.

    Nulls are empty unquoted fields, empty texts are quoted, inner quotes are
    doubled and surrounding spaces are kept.  No row-number column is written.
    """
    (
        df.write.mode("overwrite")
        .options(
            **_CSV_OPTIONS,
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            nullValue="",
            emptyValue='""',
            quoteAll="false",
        )
        .csv(path)
    )
