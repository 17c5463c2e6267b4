"""Helpers shared by the operators on texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; a null text is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def id_and_text(docs: DataFrame, *more: Column) -> DataFrame:
    """Only ``doc_id`` and ``text`` (and ``more``), whatever else the table carries."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def fold(column: str, folds: int) -> Column:
    """The fold of an id: the CRC-32 of its decimal text modulo ``folds`` (a null id: fold 0)."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(0))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Slices of each batch, so that Python objects exist for a few documents at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or with underscores after it if the table has such a column already."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_score(docs: DataFrame, name: str, make_scorer: Callable[[], Callable[[list[bytes]], np.ndarray]]) -> DataFrame:
    """All rows and columns of ``docs`` and a column ``name`` (not yet in it) with a score of each text.

    ``make_scorer`` is called once in every task.
    """
    at = [column.lower() for column in docs.columns].index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = make_scorer()
        for batch in small_batches(batches):
            scores = pa.array(scorer(text_bytes(batch.column(at))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, name])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))
