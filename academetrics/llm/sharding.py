"""Shards of nearly equal bytes by a k-d tree over the documents' metadata.

A node of the tree covers some shards and the documents that go to them.  It
is split along the dimension its documents spread widest in, at the weighted
median: the value below which lies the left half's share of the bytes.  The
splits of one level are found together, digit by digit, from histograms of
bytes, so no node's documents are ever brought into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from academetrics.operators.ordering import materialize, with_positions
from academetrics.sources.tables import read_table

# What a document takes in a shard besides its text.
ROW_BYTES = 16
_SPREAD_BITS, _TIE_BITS, _DIGIT_BITS = 28, 32, 15
_KEY_BITS = _SPREAD_BITS + _TIE_BITS


def _spread(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Each dimension as a whole number from 0 to ``2 ** _SPREAD_BITS - 1``; null comes first."""
    numeric = [name for name in dimensions if isinstance(docs.schema[name].dataType, T.NumericType)]
    ends = docs.agg(F.count(F.lit(1)), *[f(F.col(n).cast("double")) for n in numeric for f in (F.min, F.max)]).first()
    top = float((1 << _SPREAD_BITS) - 1)
    columns = []
    for name in dimensions:
        if name in numeric:
            low, high = ends[1 + 2 * numeric.index(name) :][:2]
            share = (F.col(name).cast("double") - F.lit(low or 0.0)) / F.lit((high or 0.0) - (low or 0.0) or 1.0)
        else:
            share = F.crc32(F.col(name).cast("string").cast("binary")) / F.lit(2.0**32)
        columns.append(F.coalesce((share * top).cast("long"), F.lit(0)).alias(f"d{len(columns)}"))
    return columns


def _split(state: DataFrame, axes: int) -> DataFrame:
    """``node, axis, goal, cut``: keys under ``cut`` take the left half's share of each node's bytes."""
    spans = F.array(*[F.max(f"d{i}") - F.min(f"d{i}") for i in range(axes)])
    nodes = state.where("leaves > 1").groupBy("node").agg(
        F.sum("size").alias("total"), F.first("leaves").alias("leaves"), spans.alias("spans")
    )
    splits = nodes.select(
        "node", (F.array_position("spans", F.array_max("spans")) - 1).cast("int").alias("axis"),
        (F.col("total") * F.floor(F.col("leaves") / 2) / F.col("leaves")).alias("goal"),
        F.lit(0).cast("long").alias("cut"), F.lit(0).cast("long").alias("before"), F.lit(0).cast("long").alias("weight"),
    )
    for shift in range(_KEY_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        below = Window.partitionBy("node").orderBy("digit")
        histogram = (
            _keyed(state, splits, axes)
            .where(F.shiftright("key", shift + _DIGIT_BITS) == F.shiftright("cut", shift + _DIGIT_BITS))
            .groupBy("node", "axis", "goal", "cut", "before", F.shiftright("key", shift).alias("digit"))
            .agg(F.sum("size").alias("weight"))
            .withColumn("upto", F.col("before") + F.sum("weight").over(below))
        )
        splits = histogram.where("upto >= goal").groupBy("node").agg(
            F.min_by(F.struct("axis", "goal", F.shiftleft("digit", shift).alias("cut"), (F.col("upto") - F.col("weight")).alias("before"), "weight"), "digit").alias("s")
        ).select("node", "s.*")
    # the document at the median goes to the side that it brings nearer to its share
    to_left = F.col("before") + F.col("weight") / 2 < F.col("goal")
    return splits.select(
        "node", "axis", "goal", (F.col("cut") + to_left.cast("long")).alias("cut"),
        (F.col("before") + F.when(to_left, F.col("weight")).otherwise(0) - F.col("goal")).alias("excess"),
    )


def _keyed(state: DataFrame, splits: DataFrame, axes: int) -> DataFrame:
    """Documents with their node's split and their key along its axis, ties broken by hashes of the id and the row.

    The id comes first, so that the order of the rows only matters among equal ids.
    There are never more splits than shards, so they are small enough to broadcast.
    """
    along = F.element_at(F.array(*[f"d{i}" for i in range(axes)]), F.col("axis") + 1)
    half = _TIE_BITS // 2
    by_id, by_row = (F.xxhash64(name).bitwiseAND((1 << half) - 1) for name in ("doc_id", "row"))
    tie = F.shiftleft(by_id, half) + by_row
    return state.join(F.broadcast(splits), "node").withColumn("key", F.shiftleft(along, _TIE_BITS) + tie)


def _descend(state: DataFrame, axes: int) -> DataFrame:
    """The documents one level further down the tree."""
    splits = materialize(_split(state, axes), "shard-splits")
    placed = _keyed(state, splits, axes)
    # one document whose size is nearest to what a side has too much changes sides
    heavy = F.when(F.col("excess") > 0, F.col("key") < F.col("cut")).otherwise(F.col("key") >= F.col("cut"))
    misfit = F.abs(F.col("size") - F.abs("excess"))
    moves = placed.where(heavy & (misfit < F.abs("excess"))).groupBy("node").agg(
        F.min_by("row", F.struct(misfit, "key", "row")).alias("moved")
    )
    splits = splits.join(F.broadcast(moves), "node", "left")
    left = (F.col("key") < F.col("cut")) != F.coalesce(F.col("row") == F.col("moved"), F.lit(False))
    half = F.floor(F.col("leaves") / 2).cast("int")
    down = _keyed(state, splits, axes).select(
        "row", "doc_id", "size", "text_crc32", *[f"d{i}" for i in range(axes)],
        F.when(left, F.col("node")).otherwise(F.col("node") + half).alias("node"),
        F.when(left, half).otherwise(F.col("leaves") - half).alias("leaves"),
    )
    return down.unionByName(state.where("leaves = 1"))


def shard_documents(
    docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30,
    dimensions: Sequence[str] = ("source", "lang", "n_chars", "doc_id"),
) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Without ``shards`` there are as many as it takes to hold ``target_bytes``
    each.  Returns ``doc_id, size, text_crc32, shard, slot``: the UTF-8 bytes
    of the text (null: none) plus ``ROW_BYTES``, the unsigned CRC-32 of the
    text (null: 0), the shard from 0, and the place in it from 0 by ``doc_id``.
    Dimensions that ``docs`` lacks are left out; repeated rows are placed one
    by one.  With fewer documents than shards, some shards stay empty.
    """
    dimensions = [name for name in dimensions if name in docs.columns] or ["doc_id"]
    spread = _spread(docs, dimensions)
    state = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
            (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
            F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"), *spread,
        ),
        "shard-sizes",
    )
    if shards is None:
        shards = max(1, math.ceil((state.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    state = state.withColumns({"node": F.lit(0), "leaves": F.lit(shards)})
    for _ in range(math.ceil(math.log2(shards))):
        state = materialize(_descend(state, len(dimensions)), "shard-level")
    starts = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = state.groupBy(F.col("node").alias("shard")).agg(F.count(F.lit(1)).alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(starts), F.lit(0)).alias("first")
    )
    placed = with_positions(
        state.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"), "row"),
        [F.col("shard"), F.col("doc_id"), F.col("row")], "position",
    )
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first") - 1).alias("slot")
    )


def shard_document_table(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """All stored documents in ``shards`` shards; ``grown_shard`` is null, as the law is equal bytes."""
    placed = shard_documents(read_table(spark, base_dir, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
