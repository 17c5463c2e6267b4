"""Helpers shared by the operators on embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has a direction: not null, not zero, every component finite."""
    return df.where(
        f"forall({column}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
        f" AND exists({column}, x -> x <> 0)"
    )


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column, all of one length, as rows of doubles."""
    if not len(column):
        return np.empty((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """The rows scaled to length one, without overflow or underflow on the way."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def runs(batches: Iterator[pa.RecordBatch], keys: int, rows: int) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Pieces of at most ``rows`` rows with one value of the first ``keys`` columns.

    The batches arrive sorted by these columns.  The flag tells whether a
    piece is the first of its group.
    """
    last = None
    for batch in batches:
        values = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(keys)], axis=1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        bounds = [0, *cuts.tolist(), len(values)]
        for start, end in zip(bounds, bounds[1:]):
            if start == end:
                continue
            key = tuple(values[start].tolist())
            for at in range(start, end, rows):
                yield key != last, batch.slice(at, min(rows, end - at))
                last = key


def dimension(column: str = "embedding") -> Column:
    return F.size(column).alias("dim")
