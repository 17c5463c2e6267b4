"""Nearest neighbours by inner product with vantage-point trees.

The rows are dealt to shards by a hash of their id.  A shard puts its rows into
bands of similar length, and each band has a vantage-point tree.  Inner products
become distances between points of length one: ``(x / M, sqrt(1 - |x / M|^2))``
for a row and ``(q / |q|, 0)`` for a query, where ``M`` is the largest length in
the band.  A subtree is skipped when the triangle inequality says that it holds
nothing nearer than the neighbours found so far, and a band when even its
longest row could not reach them.  ``factor = 1`` is exact; below one, subtrees
are skipped sooner.  That works only where rows and queries lie about as far
from each other as rows do among themselves, hence the bands.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from academetrics.llm.vectors import dimension, matrix, runs, usable_vectors
from academetrics.sources.tables import read_table

SHARD_ROWS = 16384
QUERY_ROWS = 65536
LEAF_ROWS = 256
# How many times longer than its shortest row the longest row of a band may be.
BAND = 1.1
_AT_ONCE = 1024
_SLACK = 1e-9


class VantageTrees:
    """Vantage-point trees over the rows of one shard, one for each band of lengths."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.rows = ids, rows
        self.lifted = np.empty((len(rows), rows.shape[1] + 1))
        self.bands = []  # the longest first
        lengths = np.linalg.norm(rows, axis=1)
        order = np.argsort(-lengths, kind="stable")
        while len(order):
            longest = lengths[order[0]]
            # a single leaf is met as a whole, so its lengths need not be similar
            size = max(LEAF_ROWS, int(np.searchsorted(-lengths[order], -longest / BAND, side="right")))
            band, order = order[:size], order[size:]
            scaled = rows[band] / longest
            self.lifted[band] = np.column_stack([scaled, np.sqrt(np.maximum(0.0, 1 - (scaled**2).sum(axis=1)))])
            self.bands.append((longest, self._build(band)))

    def _build(self, members: np.ndarray):
        if len(members) <= LEAF_ROWS:
            return members
        point = self.lifted[members[0]]
        far = np.linalg.norm(self.lifted[members] - point, axis=1)
        middle = len(members) // 2
        order = np.argpartition(far, middle)
        return point, far[order[middle]], self._build(members[order[:middle]]), self._build(members[order[middle:]])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the best ``k`` rows of each query (product -inf: none)."""
        self.queries, self.query_ids = queries, ids
        lengths = np.linalg.norm(queries, axis=1)
        self.lifted_queries = np.column_stack([queries / lengths[:, None], np.zeros(len(queries))])
        self.best = np.full((len(queries), k), -np.inf)
        self.best_ids = np.zeros((len(queries), k), np.int64)
        for longest, root in self.bands:
            self.most = longest * lengths  # no row of the band has a larger product
            active = np.flatnonzero(self.best[:, -1] <= self.most * (1 + _SLACK))
            if not isinstance(root, np.ndarray):
                self._visit(root, active, None)  # the leaf that each query falls in gives a first bound
            self._visit(root, active, factor)
        return self.best_ids, self.best

    def _visit(self, node, active: np.ndarray, factor: float | None) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            self._meet(node, active)
            return
        point, border, inner, outer = node
        far = np.linalg.norm(self.lifted_queries[active] - point, axis=1) - border
        if factor is None:
            self._visit(inner, active[far < 0], factor)
            self._visit(outer, active[far >= 0], factor)
            return
        self._visit(inner, active[far <= self._reach(active, factor)], factor)
        self._visit(outer, active[-far <= self._reach(active, factor)], factor)

    def _reach(self, active: np.ndarray, factor: float) -> np.ndarray:
        return factor * np.sqrt(np.maximum(0.0, 2 - 2 * self.best[active, -1] / self.most[active]) + _SLACK) + _SLACK

    def _meet(self, leaf: np.ndarray, active: np.ndarray) -> None:
        """Rank the rows of a leaf with what each query has; ties go to the smaller id."""
        k = self.best.shape[1]
        size = np.abs(self.best[active, -1])
        bound = self.best[active, -1] - np.where(np.isfinite(size), _SLACK * (1 + size), 0)
        who, what = np.nonzero(self.queries[active] @ self.rows[leaf].T >= bound[:, None])
        other = self.ids[leaf[what]] != self.query_ids[active[who]]
        who, what = active[who[other]], leaf[what[other]]
        if not len(who):
            return
        exact = (self.queries[who] * self.rows[what]).sum(axis=1)
        met = np.unique(who)
        owner = np.concatenate([np.repeat(met, k), who])
        score = np.concatenate([self.best[met].ravel(), exact])
        ids = np.concatenate([self.best_ids[met].ravel(), self.ids[what]])
        row = np.concatenate([np.full(len(met) * k, -1), what])
        order = np.lexsort((row, ids, -score, owner))
        owner, score, ids = owner[order], score[order], ids[order]
        again = np.zeros(len(order), bool)  # a leaf can be met twice
        again[1:] = (owner[1:] == owner[:-1]) & (ids[1:] == ids[:-1]) & (score[1:] == score[:-1]) & np.isfinite(score[1:])
        owner, score, ids = owner[~again], score[~again], ids[~again]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kept = rank < k
        self.best[owner[kept], rank[kept]] = score[kept]
        self.best_ids[owner[kept], rank[kept]] = ids[kept]


def _search_shards(k: int, factor: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # columns: dim, shard, part, is_query, vec_id, embedding
        last, gathered, tree = None, [], None
        for _, part in runs(batches, 4, _AT_ONCE):
            key = tuple(part.column(i)[0].as_py() for i in range(3))
            if key != last:
                last, gathered, tree = key, [], None
            ids, rows = part.column(4).to_numpy(), matrix(part.column(5))
            if part.column(3)[0].as_py() == 0:
                gathered.append((ids, rows))
                continue
            if tree is None:
                if not gathered:
                    continue
                tree = VantageTrees(*map(np.concatenate, zip(*gathered)))
            found, score = tree.search(ids, rows, k, factor)
            who, rank = np.nonzero(np.isfinite(score))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[who]), pa.array(found[who, rank]), pa.array(score[who, rank])],
                names=["query_id", "vec_id", "score"],
            )

    return search


def nearest_neighbours(index: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` rows of ``index`` with the largest inner product for each row of ``queries``.

    Both take ``vec_id, embedding``; returns ``query_id, rank, vec_id, score``,
    nearest first, ties to the smaller id.  A query never finds the rows with
    its own id.  Vectors that are null, zero or hold null or non-finite
    components take no part, and a query only meets vectors of its own length.
    Repeated rows of the index count once.
    The search is exact; a ``factor`` below one may trade recall for speed.
    """
    def vectors(df: DataFrame) -> DataFrame:
        return usable_vectors(df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id IS NOT NULL"))

    rows, asked = vectors(index), vectors(queries)
    shards = max(1, math.ceil(rows.count() / SHARD_ROWS))
    parts = max(1, math.ceil(asked.count() / QUERY_ROWS))
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = (
        rows.select(dimension(), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), everywhere(parts).alias("part"), F.lit(0).alias("is_query"), "vec_id", "embedding")
        .unionByName(
            asked.withColumn("shard", everywhere(shards))
            .select(dimension(), "shard", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), F.lit(1).alias("is_query"), "vec_id", "embedding")
        )
    )
    key = ["dim", "shard", "part"]
    found = dealt.repartition(*key).sortWithinPartitions(*key, "is_query").mapInArrow(
        _search_shards(k, factor), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest stored embeddings of every embedding whose id is divisible by 20."""
    table = read_table(spark, base_dir, "embeddings")
    return nearest_neighbours(table, table.where("vec_id % 20 = 0"))
