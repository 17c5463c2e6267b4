"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint is the bitwise majority over the hashes of a text's word
shingles.  Fingerprints within a few differing bits are linked.  To find every
such pair, each bit position gets a vector of ``radius + 1`` bits, and each of
the ``2 ** (radius + 1) - 1`` tables keeps the positions whose vector has an
odd product with the table's number.  Any ``radius`` positions leave out of
some table together, so two fingerprints that differ in no more than
``radius`` bits agree on all the bits that this table keeps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academetrics.llm.common import id_and_text, small_batches, text_bytes
from academetrics.llm.components import connected_components
from academetrics.operators.ordering import materialize
from academetrics.sources.tables import read_table

BITS = 64
SEED = 42
# Distinct fingerprints of one bucket that are compared in one block.
BLOCK = 4096
_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text; 0 for a text without words.

    A-Z are lower-cased; words are separated by ASCII white space; a text with
    fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - shingle_words + 1].tolist()
    ends = ends[shingle_words - 1 :].tolist()
    digest = xxhash.xxh64_digest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _AT_ONCE):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[at : at + _AT_ONCE], ends[at : at + _AT_ONCE])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of the tables: any ``radius`` bit positions are outside at least one of them."""
    tables = (1 << (radius + 1)) - 1
    vectors = [1 + i % tables for i in range(BITS)]
    return [
        sum(1 << i for i, vector in enumerate(vectors) if (vector & table).bit_count() % 2)
        for table in range(1, tables + 1)
    ]


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links ``(member, first member)`` that join what is within ``radius`` bits, directly or by steps."""
    links = []
    if len(values) == 2:
        a, b = values.tolist()
        return [(b, a)] if (a ^ b).bit_count() <= radius else links
    left = values
    while len(left) > 1:
        first, left = left[0], left[1:]
        frontier = [first]
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier.pop()) <= radius
            if near.any():
                found = left[near]
                left = left[~near]
                links += [(member, int(first)) for member in found.tolist()]
                frontier += list(found)
    return links


def _link_buckets(radius: int):
    kept = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=kept)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by bucket; a bucket can continue in the next batch."""
        keys = np.empty((0, 4), np.int64)
        values = np.empty(0, np.uint64)
        for one in _then_none(batches):
            if one is not None:
                new = np.stack([one.column(i).to_numpy(zero_copy_only=False) for i in range(4)], axis=1).astype(np.int64)
                keys = np.concatenate([keys, new])
                values = np.concatenate([values, one.column(4).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)])
            if not len(keys):
                continue
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            bounds = [0, *cuts.tolist()] + ([len(keys)] if one is None else [])
            links: list[tuple[int, int]] = []
            for start, end in zip(bounds, bounds[1:]):
                if end - start > 1:
                    links += spanning_links(values[start:end], radius)
            keys, values = keys[bounds[-1] :], values[bounds[-1] :]
            if links:
                yield batch(links)

    return link


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links that connect all distinct values of ``fp`` (long) within ``radius`` bits.

    The links span the same components as all such pairs, without listing
    every pair.  A bucket that holds more than ``BLOCK`` values is cut into
    blocks, and every two blocks are compared, each pair in its own group.
    """
    tables = F.array(*[
        F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("key"))
        for i, mask in enumerate(covering_masks(radius))
    ])
    keyed = prints.select("fp").distinct().select("fp", F.explode(tables).alias("k")).select("fp", "k.t", "k.key")
    sizes = keyed.groupBy("t", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    paired = (
        keyed.join(sizes.hint("merge"), ["t", "key"])
        .withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("t", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp")
    )
    grouped = paired.repartition("t", "key", "i", "j").sortWithinPartitions("t", "key", "i", "j", "fp")
    return grouped.mapInArrow(_link_buckets(radius), "a long, b long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def simhash_components(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Returns ``doc_id, fp, fingerprint, component_id``: the fingerprint as a
    signed long and as 16 hexadecimal digits, and the smallest ``doc_id``
    reachable over links, the document's own included.  Null and empty texts
    have fingerprint 0 and are linked like any other.  Repeated rows give
    repeated rows; a null id never names a component unless all its ids are
    null.  All joined tables grow with the documents, so none is broadcast,
    which would build it in the driver.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = np.array([fingerprint(text, shingle_words) for text in text_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    hashed = materialize(id_and_text(docs).mapInArrow(prints, "doc_id long, fp long"), "fingerprints")
    firsts = hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(hashed, radius))
    rooted = firsts.join(roots.withColumnRenamed("node", "fp").hint("merge"), "fp", "left")
    rooted = materialize(rooted.withColumn("root", F.coalesce("root", "fp")), "fingerprint-roots")
    # written first, so that both sides are shuffled for the join and Spark can split a very large component
    names = materialize(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-names")
    named = materialize(rooted.join(names.hint("merge"), "root").select("fp", "component_id"), "fingerprint-components")
    return hashed.join(named.hint("merge"), "fp").select(
        "doc_id", "fp", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs``, with all their columns, but for near duplicates of a document with a smaller id.

    Rows without an id stay, and so do repeated rows of an id that stays.
    """
    groups = simhash_components(docs, shingle_words, radius)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document of the table."""
    return simhash_components(read_table(spark, base_dir, "documents")).select("doc_id", "fingerprint", "component_id")
