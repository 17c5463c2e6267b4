"""Positions and surrogate ids without a single-partition window.

A global ``row_number()`` would pull every row into one task.  Instead the
rows are range-partitioned and sorted by Spark, each row is tagged with its
partition and its place inside it, the tagged rows are written as a Parquet
table under the shared checkpoint folder (so a lost executor cannot re-tag
them differently, and the lineage ends there), and per-partition offsets
(one row per partition, a bound set by the partition count) are added back
with a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from academetrics.session import scratch_path


def materialize(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    The result depends only on the written files: re-running a task reads
    the same rows in the same file splits.  Keys and codes that repeat take
    about half the space with ``compression`` zstd, for a little more work.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)


def with_positions(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column) for the
    positions to be reproducible.  Without an order, rows are numbered as they
    lie, and nothing is shuffled.
    """
    tagged = (
        (df.sort(*order) if order else df)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, "positions")
    per_part = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    positioned = tagged.join(F.broadcast(offsets), "_part")
    return positioned.withColumn(
        name, F.col("_start") + (F.col("_row") - F.col("_first")) + F.lit(1)
    ).drop("_part", "_row", "_first", "_start")


def with_surrogate_ids(df: DataFrame, name: str = "ID") -> DataFrame:
    """Add a unique, non-null 64-bit id to every row (identical rows included).

    The rows are written to the checkpoint folder first, so re-running a lost
    task reads the same file splits and gives every row the same id again.
    No shuffle is needed.
    """
    stable = materialize(df, "surrogate-ids", "zstd")
    return stable.select(F.monotonically_increasing_id().alias(name), *stable.columns)
