"""Near-duplicate embeddings by an exact metric range join.

Unit vectors within an angle are points within a distance ``r`` of each other.
Every vector lives in the cell of its nearest pivot and also visits each cell
it may have a partner in: by the triangle inequality a point of cell ``i``
within ``r`` exists only if ``(s_home - s_i) / |p_home - p_i| <= r``, where
``s`` are the products with the pivots.  So each cell finds all partners of
the vectors that live there, and cells are joined independently.

The pivots are fixed random directions, the same for every label, so nothing
that grows with the data is broadcast.  A cell that many vectors live in is
cut into blocks of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from academetrics.llm.components import connected_components
from academetrics.llm.vectors import dimension, matrix, runs, unit, usable_vectors
from academetrics.operators.ordering import materialize
from academetrics.sources.tables import read_table

PIVOTS = 16
# Vectors that live in one block of a cell.
BLOCK = 4096
_AT_ONCE = 512
_SLACK = 1e-9


def pivots(dim: int, count: int) -> np.ndarray:
    """Random unit vectors, the same in every task."""
    return unit(np.random.default_rng(dim).standard_normal((count, dim)))


def visited_cells(rows: np.ndarray, radius: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each unit vector, and a mask of all cells it must be seen in."""
    points = pivots(rows.shape[1], count)
    products = rows @ points.T
    home = products.argmax(axis=1)
    apart = np.linalg.norm(points[home][:, None, :] - points[None, :, :], axis=2)
    ahead = products.max(axis=1, keepdims=True) - products
    return home, ahead <= radius * apart + _SLACK


def _assign(radius: float, count: int):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # columns: dim, label, uid, weight, embedding; sorted by dim
        for _, batch in runs(batches, 1, 4096):
            home, seen = visited_cells(unit(matrix(batch.column(4))), radius, count)
            row, cell = np.nonzero(seen)
            taken = batch.take(pa.array(row))
            lives = pa.array(home[row] == cell)
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(cell.astype(np.int32)), lives],
                names=["dim", "label", "uid", "weight", "embedding", "cell", "lives"],
            )

    return assign


class _Cell:
    """The vectors that live in a block, and what links them so far."""

    def __init__(self) -> None:
        self.ids: list[np.ndarray] = []
        self.rows: list[np.ndarray] = []
        self.ready = False

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids.append(ids)
        self.rows.append(rows)

    def close(self) -> None:
        self.own = np.concatenate(self.ids) if self.ids else np.empty(0, np.int64)
        self.points = np.concatenate(self.rows) if self.rows else np.empty((0, 1))
        self.group = np.arange(len(self.own))
        self.links = np.zeros(len(self.own), np.int64)
        self.ready = True

    def meet(self, ids: np.ndarray, rows: np.ndarray, weights: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Count the partners among ``rows``; return a link to a resident for each row that has one."""
        near = self.points @ rows.T >= least
        self.links += near @ weights
        resident, guest = np.nonzero(near)
        lowest = np.full(len(rows), len(self.own))
        np.minimum.at(lowest, guest, self.group[resident])
        old, new = self.group[resident], lowest[guest]
        apart = old != new
        if apart.any():
            parent = np.arange(len(self.own) + 1)

            def find(x: int) -> int:
                while parent[x] != x:
                    parent[x] = x = parent[parent[x]]
                return x

            for a, b in np.unique(np.stack([old[apart], new[apart]], axis=1), axis=0).tolist():
                a, b = sorted((find(a), find(b)))
                parent[b] = a
            while (parent[parent] != parent).any():
                parent = parent[parent]
            self.group = parent[self.group]
        linked = np.flatnonzero(lowest < len(self.own))
        return ids[linked], self.own[lowest[linked]]


def _join_cells(least: float):
    def batch(a: np.ndarray, b: np.ndarray, n: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), n], names=["a", "b", "n"])

    def finished(cell: _Cell | None) -> Iterator[pa.RecordBatch]:
        if cell is not None and cell.ready and len(cell.own):
            yield batch(cell.own, cell.own[cell.group], pa.array(cell.links))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # columns: dim, label, cell, block, step, uid, weight, embedding
        cell: _Cell | None = None
        for first, part in _steps(batches):
            if first:
                yield from finished(cell)
                cell = _Cell()
            ids, rows = part.column(5).to_numpy(), unit(matrix(part.column(7)))
            if part.column(4)[0].as_py() == 0:
                cell.add(ids, rows)
                continue
            if not cell.ready:
                cell.close()
            if len(cell.own):
                a, b = cell.meet(ids, rows, part.column(6).to_numpy(), least)
                if len(a):
                    yield batch(a, b, pa.nulls(len(a), pa.int64()))
        yield from finished(cell)

    def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
        """Pieces of one step of one block; the flag marks a new block."""
        last = None
        for _, part in runs(batches, 5, _AT_ONCE):
            key = tuple(part.column(i)[0].as_py() for i in range(4))
            yield key != last, part
            last = key

    return join


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98, cells: int = PIVOTS) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine``.

    Takes ``vec_id, embedding, label``; returns ``vec_id, n_links,
    component_id, kept`` for every row: how many other vectors are linked to
    it directly, the smallest ``vec_id`` reachable over links, and whether
    that is its own.  Vectors that are null, zero or hold null or non-finite
    components, and rows without a label, link with nothing.  Vectors of
    different lengths do not link.  Repeated rows count as vectors of their
    own.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("long").alias("label"))
    alike = materialize(
        usable_vectors(rows.where("label IS NOT NULL"))
        .groupBy("label", "embedding")
        .agg(F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("first_id"))
        .withColumn("uid", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    radius = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))
    kind = vectors.schema["embedding"].dataType
    placed_schema = T.StructType([
        T.StructField("dim", T.IntegerType()), T.StructField("label", T.LongType()), T.StructField("uid", T.LongType()),
        T.StructField("weight", T.LongType()), T.StructField("embedding", kind), T.StructField("cell", T.IntegerType()),
        T.StructField("lives", T.BooleanType()),
    ])
    keyed = alike.select(dimension(), "label", "uid", "weight", "embedding").sortWithinPartitions("dim")
    placed = keyed.mapInArrow(_assign(radius, cells), placed_schema)
    key = ["dim", "label", "cell"]
    crowded = placed.where("lives").groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
    spread = (
        placed.join(crowded, key, "left")
        .withColumn("blocks", F.ceil(F.coalesce("n", F.lit(1)) / BLOCK).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("here", F.expr("lives AND pmod(xxhash64(uid), blocks) = block"))
        # residents come first, then everyone passes by, residents included
        .withColumn("step", F.explode(F.expr("IF(here, array(0, 1), array(1))")))
        .select(*key, "block", "step", "uid", "weight", "embedding")
    )
    order = [*key, "block"]
    found = materialize(
        spread.repartition(*order).sortWithinPartitions(*order, "step").mapInArrow(_join_cells(min_cosine), "a long, b long, n long"),
        "vector-links",
    )
    roots = connected_components(found.select("a", "b")).withColumnRenamed("node", "uid")
    counts = found.where("n IS NOT NULL").select(F.col("a").alias("uid"), (F.col("n") - 1).alias("n_links"))
    rooted = alike.join(counts, "uid").join(roots, "uid", "left").withColumn("root", F.coalesce("root", "uid"))
    rooted = materialize(rooted.select("label", "embedding", "root", "n_links", "first_id"), "vector-roots")
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    named = materialize(rooted.join(names, "root").select("label", "embedding", "n_links", "component"), "vector-components")
    component = F.coalesce("component", "vec_id")
    return rows.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups among all stored embeddings of one label."""
    return near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))
