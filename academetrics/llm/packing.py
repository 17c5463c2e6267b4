"""Pack tokenized documents into sequences of one length with little padding.

Only the histogram of piece lengths decides how sequences are filled.  It has
at most ``max_tokens`` entries, so the driver packs it: lengths are placed
longest first, each into the emptiest sequences that it fits, which are
handled as patterns with a count.  The result is a list of strips, each
saying where the pieces of one length with ranks from ``r`` on go, and every
piece finds its place from its length and rank.
"""

from __future__ import annotations

import os
import zlib
from bisect import insort
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from academetrics.llm.common import id_and_text, small_batches, text_bytes
from academetrics.llm.word_ids import WordIds
from academetrics.operators.ordering import materialize
from academetrics.sources.tables import read_table

MAX_TOKENS = 4096
END_ID = 2


def word_encoder(path: str) -> Callable[[list[bytes]], list[list[int]]]:
    """Encodes words with a tokenizer file; the strings of special tokens are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda words: [
        found.ids for found in tokenizer.encode_batch_fast([word.decode("utf-8", "replace") for word in words], add_special_tokens=False)
    ]


@lru_cache(maxsize=1)
def remembered_ids(path: str, end_id: int) -> WordIds:
    """The ids of words met so far; a Python worker keeps them from task to task."""
    return WordIds(word_encoder(path), [end_id])


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of at most ``max_tokens`` ids.

    The tokenizer must ignore the case of A-Z and never join text across ASCII
    white space, so that the ids of a text are those of its words.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens``, and ``task, nth``:
    the task that made the piece and how many pieces of the same length it had
    made before.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, task, made = remembered_ids(tokenizer_path, end_id), TaskContext.get().partitionId(), defaultdict(int)
        for batch in small_batches(batches, 256):
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), cache.encode([text.lower().split() for text in text_bytes(batch.column(1))])):
                for start in range(0, len(ids), max_tokens):
                    piece = ids[start : start + max_tokens]
                    rows.append((doc, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(ids), task, made[len(piece)]))
                    made[len(piece)] += 1
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names=names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, nth long"
    return id_and_text(docs).mapInArrow(cut, schema)


def pack_lengths(histogram: Mapping[int, int], max_tokens: int) -> np.ndarray:
    """Strips ``length, rank, each, sequence, offset`` that place every piece of a length histogram.

    The pieces of ``length`` with ranks from ``rank`` on go to the sequences
    from ``sequence`` on, ``each`` in a row to one sequence, from ``offset`` on.
    """
    strips: list[tuple[int, int, int, int, int]] = []
    patterns: list[tuple[int, int, int]] = []  # free tokens, first sequence, number of sequences
    opened = 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            if patterns and patterns[-1][0] >= length:
                free, sequence, count = patterns.pop()
                each = min(free // length, left // count)
                if each == 0:  # fewer pieces than such sequences: the others stay as they are
                    insort(patterns, (free, sequence + left, count - left))
                    each, count = 1, left
            else:
                each = min(max_tokens // length, left)
                free, sequence, count = max_tokens, opened, left // each
                opened += count
            strips.append((length, rank, each, sequence, max_tokens - free))
            if free - each * length:
                insort(patterns, (free - each * length, sequence, count))
            rank += each * count
            left -= each * count
    return np.array(sorted(strips), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Place the tokens of every document in sequences of at most ``max_tokens`` ids.

    A document is its text's ids and ``end_id``; a null or empty text is just
    the latter.  Longer documents are cut.  Returns one row per piece:
    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    Sequences are numbered from 0 and filled from offset 0 without gaps.
    Repeated rows are documents of their own.
    """
    pieces = materialize(token_pieces(docs, tokenizer_path, max_tokens, end_id), "token-pieces")
    made = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    # one row per length, so never more than max_tokens rows come to the driver
    histogram = {row["length"]: row["n"] for row in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    strips = pack_lengths(histogram, max_tokens)
    span = 1 << 48
    keys = strips[:, 0] * span + strips[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(2).to_numpy(), batch.column(5).to_numpy()
            _, first, each, sequence, offset = strips[np.searchsorted(keys, length * span + rank, side="right") - 1].T
            placed = [pa.array(sequence + (rank - first) // each), pa.array(offset + (rank - first) % each * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *placed], names=[*batch.schema.names[:5], "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = made.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(firsts, ["task", "length"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("first") + F.col("nth")).alias("rank")
    )
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return ranked.mapInArrow(place, schema)


def word_tokenizer_path() -> str:
    """The word-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_document_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), word_tokenizer_path())
