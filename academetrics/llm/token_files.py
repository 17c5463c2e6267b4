"""Token ids in raw binary files with keyed access.

The ids of all documents lie in files of unsigned little-endian integers, of 16
bits where the vocabulary allows it and else of 32, in the order of the
documents' ids.  The rows of Spark's text writer are the raw
ids, and its line separator is the id that ends every document, so Spark itself
writes the files, to any file system and safely if tasks fail.  Each file ends with a
directory of its documents.

The index maps a document's id to its place: ids are dealt to buckets, and in
each a minimal perfect hash numbers them.  By that number the bucket keeps a
fingerprint of the id and the file, offset and length of its tokens.  A lookup
reads one bucket, checks one fingerprint, and reads the ids from their place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from academetrics.llm.chunks import byte_vocabulary
from academetrics.llm.common import small_batches, text_bytes
from academetrics.llm.perfect_hash import PerfectHash, mixed
from academetrics.session import scratch_path
from academetrics.sources.tables import read_table

END_ID = 2
# UTF-8 bytes of the texts in one file, and documents in one bucket of the index.
FILE_BYTES = 16 << 20
BUCKET = 50_000
# A null id comes after all others.
_LAST = (1 << 63) - 1
_KEY = f"coalesce(CAST(doc_id AS BIGINT), {_LAST})"
_FINGERPRINT, _DEALING = 101, 102  # salts


@lru_cache(maxsize=1)
def vocabulary(path: str):
    """The encoder of a vocabulary file and how many ids it has; a Python worker keeps it from task to task."""
    encoder, tokens = byte_vocabulary(path)
    return encoder, len(tokens)


def write_token_files(docs: DataFrame, vocabulary_path: str, folder: str, end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> None:
    """Tokenize every whole text and write the ids to raw files in ``folder``, in ascending order of ``doc_id``.

    A document is its text's ids and ``end_id``; a null or empty text is just
    the latter.  Null ids come last.  Rows that share an id are documents of
    their own, one after the other.
    """
    kind = "<u2" if max(vocabulary(vocabulary_path)[1], end_id) <= 1 << 16 else "<u4"
    separator = np.array(end_id, kind).tobytes()
    if max(separator) > 127:
        raise ValueError(f"end_id {end_id} has a byte above 127, which the files cannot use as an end")
    texts = docs.select(F.expr(_KEY).alias("key"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = vocabulary(vocabulary_path)
        keys, lengths = [], []
        for batch in small_batches(batches, 256):
            found = [np.array(encoder.encode_ordinary(text.decode("utf-8", "replace")), kind) for text in text_bytes(batch.column(1))]
            keys.append(batch.column(0).to_numpy())
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)) + 1)
            yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes() for ids in found], pa.binary())], names=["ids"])
        if keys:
            about = np.array([sum(map(len, keys)), TaskContext.get().partitionId(), len(separator)])
            directory = b"".join(part.astype("<i8").tobytes() for part in (*keys, *lengths, about))
            yield pa.RecordBatch.from_arrays([pa.array([directory], pa.binary())], names=["ids"])

    ordered = texts.repartitionByRange(size // file_bytes + 1, "key").sortWithinPartitions("key")
    ordered.mapInArrow(encode, "ids binary").select(F.col("ids").cast("string")).write.option("lineSep", separator.decode()).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files back: ``doc_id, file, path, width, offset, n_tokens, ids_crc32, first`` of every document.

    ``file`` numbers the files in order, ``width`` is the bytes of an id there,
    ``offset`` counts the ids before the document, ``ids_crc32`` is the CRC-32 of
    its ids as 32-bit integers, and ``first`` marks the first document of its id.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                data = memoryview(content.as_buffer())
                # the last number is the width of an id; after it comes one more separator, which is as wide
                width = next(size for size in (2, 4) if int.from_bytes(data[-8 - size : -size], "little") == size)
                data = data[: -8 - width]
                count, file = np.frombuffer(data[-16:], "<i8").tolist()
                directory = np.frombuffer(data[-16 - 16 * count : -16], "<i8")
                keys, lengths = directory[:count], directory[count:]
                ends = np.cumsum(lengths)
                starts = ends - lengths
                ids = memoryview(np.frombuffer(data[: width * lengths.sum()], f"<u{width}").astype("<u4"))
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, mask=keys == _LAST), pa.array(np.full(count, file)), pa.array([path.as_py()] * count),
                        pa.array(np.full(count, width)), pa.array(starts), pa.array(lengths), pa.array(crcs, pa.int64()), pa.array(np.append(True, keys[1:] != keys[:-1])),
                    ],
                    names=["doc_id", "file", "path", "width", "offset", "n_tokens", "ids_crc32", "first"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    schema = "doc_id long, file long, path string, width long, offset long, n_tokens long, ids_crc32 long, first boolean"
    return files.mapInArrow(read, schema)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.expr(_KEY)), F.lit(buckets)).cast("int").alias("bucket")


def write_index(places: DataFrame, folder: str, per_bucket: int = BUCKET) -> None:
    """Write the index of the documents in ``places``, as :func:`read_token_files` returns them.

    Of documents that share an id, the index knows the first.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                members = batch.column(2)[row].values
                columns = [members.field(name).to_numpy(zero_copy_only=False) for name in ("key", "file", "offset", "n_tokens")]
                order = np.lexsort(columns[2::-1])
                columns = [column[order] for column in columns]
                once = np.append(True, columns[0][1:] != columns[0][:-1])
                key, *place = (column[once] for column in columns)
                number = PerfectHash(key.view(np.uint64))
                slots = np.empty((len(key), 4), np.int64)
                slots[number(key.view(np.uint64))] = np.stack([_fingerprint(key), *place], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), batch.column(1).slice(row, 1), pa.array([number.to_bytes()]), pa.array([slots.tobytes()])],
                    names=["bucket", "buckets", "number", "slots"],
                )

    firsts = places.where("first")
    buckets = firsts.count() // per_bucket + 1
    grouped = firsts.groupBy(_bucket(buckets), F.lit(buckets).alias("buckets")).agg(
        F.collect_list(F.struct(F.expr(_KEY).alias("key"), "file", "offset", "n_tokens")).alias("members")
    )
    grouped.mapInArrow(build, "bucket int, buckets int, number binary, slots binary").write.parquet(folder)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys.view(np.uint64), _FINGERPRINT) >> np.uint64(32)).astype(np.int64)


def _places(number: bytes, slots: bytes, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the keys the bucket has, and their ``file, offset, n_tokens``."""
    at = PerfectHash.from_bytes(number)(keys.view(np.uint64))
    found = np.frombuffer(slots, np.int64).reshape(-1, 4)[at]
    known = (at >= 0) & (found[:, 0] == _fingerprint(keys))
    return known, found[known, 1:]


def find_documents(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, file, offset, n_tokens`` of the wanted ids that the index has, each once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, slots, keys in zip(batch.column(0), batch.column(1), batch.column(2)):
                keys = keys.values.to_numpy()
                known, places = _places(number.as_py(), slots.as_py(), keys)
                keys = keys[known]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=keys == _LAST), *map(pa.array, places.T)], names=["doc_id", "file", "offset", "n_tokens"]
                )

    first = index.select("buckets").first()
    keys = wanted.select(F.expr(_KEY).alias("doc_id")).distinct()
    grouped = keys.groupBy(_bucket(first["buckets"] if first else 1)).agg(F.collect_list("doc_id").alias("keys"))
    return index.join(grouped, "bucket").select("number", "slots", "keys").mapInArrow(find, "doc_id long, file long, offset long, n_tokens long")


class TokenStore:
    """Token files and their index, kept in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    @property
    def index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/index")

    @property
    def places(self) -> DataFrame:
        """What :func:`read_token_files` found when the index was built."""
        return self.spark.read.parquet(f"{self.folder}/places")

    def write(self, docs: DataFrame, vocabulary_path: str, end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> None:
        """Write the token files of all documents, and the index, to a folder without them."""
        write_token_files(docs, vocabulary_path, f"{self.folder}/ids", end_id, file_bytes)
        read_token_files(self.spark, f"{self.folder}/ids").write.parquet(f"{self.folder}/places")
        write_index(self.places, f"{self.folder}/index")

    def read(self, doc_id: int | None) -> np.ndarray | None:
        """The ids of one document, its end id included; None if there is no such document."""
        first = self.index.select("buckets").first()
        if first is None:
            return None
        one = self.spark.range(1).select(F.lit(doc_id).cast("long").alias("doc_id")).select(_bucket(first["buckets"])).first()
        bucket = self.index.where(F.col("bucket") == one["bucket"]).first()
        known, places = _places(bucket["number"], bucket["slots"], np.array([_LAST if doc_id is None else doc_id])) if bucket else ([False], None)
        if not known[0]:
            return None
        file, offset, length = places[0].tolist()
        stored = self.places.where(F.col("file") == file).select("path", "width").first()
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(stored["path"])
        stream = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).open(path)
        try:
            stream.seek(stored["width"] * offset)
            found = jvm.org.apache.commons.io.IOUtils.toByteArray(stream, stored["width"] * length)
            return np.frombuffer(found, f"<u{stored['width']}").astype(np.uint32)
        finally:
            stream.close()


def documents_in_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored document's place among all ids, found through the index of newly written token files."""
    docs = read_table(spark, base_dir, "documents")
    store = TokenStore(spark, scratch_path(spark, "token-files"))
    store.write(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # one row for each file
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = store.places.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # the index has the first document of each id; further ones follow it in the files
    first = find_documents(store.index, docs).join(store.places.select("file", "offset", "ids_crc32"), ["file", "offset"])
    columns = ["doc_id", "file", "offset", "n_tokens", "ids_crc32"]
    found = first.select(*columns).unionByName(store.places.where("NOT first").select(*columns))
    return found.join(files, "file").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
