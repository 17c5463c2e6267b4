"""Text quality by how well a text compresses with good and with bad examples.

Two zstandard dictionaries are built, from texts labelled good and from texts
labelled bad.  A text is compressed with both, piece by piece so that the
dictionaries count for all of it; the difference of the sizes per byte of text
says which examples it resembles.  A logistic curve turns it into a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academetrics.llm.common import fold, free_name, id_and_text, text_bytes, with_score
from academetrics.llm.labelled import FOLDS, calibrate, labelled_sample, positive_share
from academetrics.operators.ordering import materialize
from academetrics.sources.tables import read_table

PIECE = 2048
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
THRESHOLD = 0.3


def pieces(text: bytes) -> list[bytes]:
    """The whole text in pieces of ``PIECE`` bytes."""
    return [text[at : at + PIECE] for at in range(0, len(text), PIECE)]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary of the samples; the samples themselves where there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if len(dictionary) >= 8 else {}
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False, **options)


def size_difference(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Bytes that the bad examples cost more than the good ones, per byte of text; and how short the text is."""
    more = sum(len(bad.compress(piece)) - len(good.compress(piece)) for piece in pieces(text))
    return more / (len(text) + 20), 100 / (len(text) + 100)


def _features(texts: list[bytes], good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    found = np.array([size_difference(text, good, bad) for text in texts]).reshape(-1, 2)
    return np.column_stack([found, found[:, 0] * found[:, 1]])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> Callable[[], Callable[[list[bytes]], np.ndarray]]:
    """Learn from labelled texts; returns what makes a scorer of texts.

    ``labels`` has ``doc_id, quality`` (0 or 1).  The model sees at most
    ``per_class`` texts of each label, none of fold 0.  One piece from a
    random place of three texts in four goes to the dictionaries; the other
    texts, as a whole, calibrate the score.
    """
    sample = materialize(labelled_sample(docs, labels, "quality", per_class), "quality-sample")
    # at most per_class * PIECE characters of a label reach the driver
    place = F.pmod(F.xxhash64("doc_id", "part"), F.ceil(F.greatest(F.length("text"), F.lit(1)) / PIECE))
    piece = F.substring("text", (place * PIECE + 1).cast("int"), F.lit(PIECE))
    examples = sample.where("part > 0 AND text <> ''").select("label", piece.alias("piece")).collect()
    dictionaries = [build_dictionary([row["piece"].encode() for row in examples if row["label"] == label]) for label in (1, 0)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = [compressor(dictionary) for dictionary in dictionaries]
        for batch in batches:
            found = _features(text_bytes(batch.column(1)), *tools)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], names=["label", "a", "b", "c"])

    measured = sample.where("part = 0").select("label", "text").mapInArrow(measure, "label int, a double, b double, c double").collect()
    table = np.array(measured, float).reshape(-1, 4)
    curve = calibrate(table[:, 1:], table[:, 0], positive_share(labels, "quality"))

    def make_scorer() -> Callable[[list[bytes]], np.ndarray]:
        tools = [compressor(dictionary) for dictionary in dictionaries]
        return lambda texts: curve.score(_features(texts, *tools))

    return make_scorer


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> DataFrame:
    """Score every text for quality: ``doc_id, held_out, score, predicted``.

    ``score`` is the chance of label 1, and ``predicted`` is 1 from
    ``THRESHOLD`` on.  ``held_out`` marks fold 0, which the model never learns
    from.  Null and empty texts get the score of an empty text; without labels
    of both kinds every score is the known share of label 1.
    """
    return with_score(id_and_text(docs), "score", fit_quality(docs, labels, per_class)).select(
        "doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def keep_good_texts(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``THRESHOLD``."""
    name = free_name(docs, "score")
    return with_score(docs, name, fit_quality(docs, labels, per_class)).where(F.col(name) >= THRESHOLD).drop(name)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every stored document."""
    return score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
