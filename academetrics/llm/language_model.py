"""Score texts with a hashed maximum-entropy language model.

The probability of a word given the words before it is factored into that of
its class given their classes, times that of the word within its class.  A
class is a hash of how a word ends, so unseen words have one too.  The class
model is a softmax over hashed features: the class before, the one before
that (a skip), and both together.  Its training data are counts of class
trigrams over all training texts; every task turns its share of them into a
gradient, and the driver adds these up and updates the weights.  Within a
class, a softmax over word n-gram and skip features starts from the words'
smoothed frequencies (``word_context``).
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academetrics.llm.common import fold, id_and_text, small_batches, text_bytes
from academetrics.llm.word_context import SMOOTHING, feature_keys, shift_scores
from academetrics.operators.ordering import materialize
from academetrics.sources.tables import read_table

FOLDS = 10
CLASSES = 128
# Hashed features for pairs of classes.
PAIR_FEATURES = 2048
# Words whose counts every task knows and that have features of their own; the counts of the others are joined.
FREQUENT = 1 << 17
_REMEMBERED = 1_000_000
_GRADIENT_TASKS = 8
# Texts read at once; each of their different words is looked up once.
_TEXTS = 1024


def word_class(word: bytes) -> int:
    """The class of a word by its last three bytes; class 0 is the end of a text."""
    return 1 + crc32(word[-3:]) % (CLASSES - 1) if word else 0


class Lexicon(dict):
    """Numbers the words that a task meets, with their hash and class; the empty word ends a text."""

    def __init__(self) -> None:
        super().__init__()
        self.hashes = array("q")
        self.classes = array("q")

    def __missing__(self, word: bytes) -> int:
        self[word] = entry = len(self)
        self.hashes.append(text_hash(word))
        self.classes.append(word_class(word))
        return entry

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The word numbers of lower-cased texts, one after the other, and where each text ends."""
        # binary text is read as a string without a check, which ASCII functions don't need
        lowered = pc.ascii_lower(pa.array(texts, pa.large_binary()).view(pa.large_string()))
        split = pc.ascii_split_whitespace(lowered)
        words = split.flatten().dictionary_encode()
        different = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.__getitem__, different), np.int64, len(different))
        found, end = numbers[words.indices.to_numpy()], self[b""]
        # white space at the edge of a text leaves an empty word there
        kept = found != end
        upto = np.concatenate([[0], np.cumsum(kept)])[np.cumsum(pc.list_value_length(split).to_numpy())]
        return np.insert(found[kept], upto, end), upto + np.arange(1, len(upto) + 1)


def text_hash(text: bytes) -> int:
    """A signed 64-bit hash, as Spark's long columns hold it."""
    value = xxhash.xxh64_intdigest(text)
    return value - (1 << 64) if value >> 63 else value


def contexts(classes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The two classes before each token as one number; class 0 stands before a text."""
    before = np.concatenate([[0], classes[:-1]])
    skipped = np.concatenate([[0, 0], classes[:-2]])[: len(classes)]
    starts = np.concatenate([[0], ends[:-1]])
    before[starts] = 0
    skipped[starts] = 0
    second = starts + 1
    skipped[second[second < len(classes)]] = 0
    return skipped * CLASSES + before


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, class, n``: counts of words by hash, and of class trigrams (class -1)."""

    def batch(keys: np.ndarray, classes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        kept = counts > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[kept]), pa.array(classes[kept].astype(np.int32)), pa.array(counts[kept])], names=["key", "class", "n"]
        )

    def words() -> pa.RecordBatch:
        return batch(np.array(lexicon.hashes, np.int64), np.array(lexicon.classes, np.int64), counts[: len(lexicon)])

    lexicon, counts = Lexicon(), np.zeros(0, np.int64)
    trigrams = np.zeros(CLASSES**3, np.int64)
    for part in small_batches(batches, _TEXTS):
        entries, ends = lexicon.read(text_bytes(part.column(1)))
        more = np.bincount(entries, minlength=len(lexicon))
        more[: len(counts)] += counts[: len(more)]
        counts = more
        classes = np.array(lexicon.classes, np.int64)[entries]
        codes, times = np.unique(contexts(classes, ends) * CLASSES + classes, return_counts=True)
        trigrams[codes] += times
        if len(lexicon) > _REMEMBERED:
            yield words()
            lexicon, counts = Lexicon(), np.zeros(0, np.int64)
    if len(lexicon):
        yield words()
    yield batch(np.arange(len(trigrams)), np.full(len(trigrams), -1), trigrams)


class ClassModel:
    """A softmax over word classes with four hashed features of the context."""

    def __init__(self) -> None:
        self.weights = np.zeros((1 + 2 * CLASSES + PAIR_FEATURES, CLASSES), np.float32)

    @staticmethod
    def features(context: np.ndarray) -> np.ndarray:
        """One row of active features for each context: bias, last class, skip, and both hashed."""
        skipped, before = np.divmod(context, CLASSES)
        pair = (context * 0x9E3779B1 % (1 << 32)) % PAIR_FEATURES
        return np.column_stack([np.zeros_like(context), 1 + before, 1 + CLASSES + skipped, 1 + 2 * CLASSES + pair])

    def log_probabilities(self, context: np.ndarray) -> np.ndarray:
        """Natural logarithms of each class's probability in each context."""
        raw = self.weights[self.features(context)].sum(axis=1)
        raw -= raw.max(axis=1, keepdims=True)
        return raw - np.log(np.exp(raw).sum(axis=1, keepdims=True))

    def slope(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The gradient of the log-likelihood of trigram counts, and its diagonal curvature."""
        context, row = np.unique(codes // CLASSES, return_inverse=True)
        seen = np.zeros((len(context), CLASSES))
        np.add.at(seen, (row, codes % CLASSES), counts)
        chance = np.exp(self.log_probabilities(context))
        total = seen.sum(axis=1, keepdims=True)
        both = np.zeros((2, *self.weights.shape))
        for feature in self.features(context).T:
            np.add.at(both[0], feature, seen - total * chance)
            np.add.at(both[1], feature, total * chance * (1 - chance))
        return both.astype(np.float32)

    def fit(self, trigrams: DataFrame, rounds: int) -> None:
        """Update the weights ``rounds`` times from gradients computed by Spark tasks.

        There are at most ``CLASSES ** 3`` trigrams, read by a fixed number of
        tasks, so what comes to the driver in a round has a fixed size.
        """
        dealt = materialize(trigrams, "class-trigrams").coalesce(_GRADIENT_TASKS)
        for _ in range(rounds):
            model = self

            def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                total = np.zeros((2, *model.weights.shape), np.float32)
                parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
                if parts:
                    total = model.slope(*map(np.concatenate, zip(*parts)))
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

            found = [np.frombuffer(row["sums"], np.float32) for row in dealt.mapInArrow(gradient, "sums binary").collect()]
            slope, bend = np.sum(found, axis=0, dtype=np.float64).reshape(2, *self.weights.shape) if found else np.zeros((2, *self.weights.shape))
            # each context has four active features, which share the step
            step = (slope - 0.1 * self.weights) / (4 * (bend + 1.0))
            self.weights = self.weights + np.clip(step, -2, 2).astype(np.float32)


def score_texts(docs: DataFrame, training: DataFrame, rounds: int = 12) -> DataFrame:
    """The model's log10 probability of every text, learnt from the texts of ``training``.

    Both tables have ``doc_id`` and ``text``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are the lower-cased (A-Z) words between ASCII white space and one
    end per text, so a null or empty text has one token.  ``n_known`` counts
    tokens that the training texts hold, ``train_tokens`` is their total, and
    ``base_score`` is the text's probability under smoothed word frequencies.
    All unseen words of a class are one outcome of it, as all unseen words are
    one outcome of ``base_score``.  Repeated rows are scored one by one.
    """
    counted = id_and_text(training).mapInArrow(count_words, "key long, class int, n long")
    counts = materialize(counted.groupBy("key", "class").agg(F.sum("n").alias("n")), "word-counts")
    words = counts.where("class >= 0")
    sizes = np.zeros((CLASSES, 2))
    for name, total, distinct in words.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        sizes[name] = total, distinct
    total, distinct = sizes.sum(axis=0)
    model = ClassModel()
    model.fit(counts.where("class = -1").select("key", "n"), rounds)
    most = words.orderBy(F.desc("n"), "key").limit(FREQUENT).select("key", "n").collect()
    ranks = {row["key"]: rank for rank, row in enumerate(most, 1)}
    frequencies = np.array([0, *(row["n"] for row in most)], np.int64)
    smoothed = sizes[:, 0] + SMOOTHING * (sizes[:, 1] + 1)
    within = np.log10(smoothed)

    def read_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        lexicon, known, end = Lexicon(), np.zeros(0, np.int64), ranks.get(text_hash(b""), 0)
        for batch in small_batches(batches, _TEXTS):
            texts = text_bytes(batch.column(1))
            entries, ends = lexicon.read(texts)
            known = np.concatenate([known, np.array([ranks.get(value, 0) for value in lexicon.hashes[len(known) :]], np.int64)])
            keys = feature_keys(known[entries], np.array(lexicon.classes, np.int64)[entries], ends, end)
            yield np.array([text_hash(text) for text in texts], np.int64), ends, keys
            if len(lexicon) > _REMEMBERED:
                lexicon, known = Lexicon(), np.zeros(0, np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, task, done = Lexicon(), TaskContext.get().partitionId() << 40, 0
        known = np.zeros(0, np.int64)
        for batch in small_batches(batches, _TEXTS):
            texts = text_bytes(batch.column(1))
            entries, ends = lexicon.read(texts)
            new = [ranks.get(value, 0) for value in lexicon.hashes[len(known) :]]
            known = np.concatenate([known, frequencies[np.array(new, np.int64)]])
            classes = np.array(lexicon.classes, np.int64)[entries]
            context, row = np.unique(contexts(classes, ends), return_inverse=True)
            chance = model.log_probabilities(context)[row, classes] / np.log(10) - within[classes]
            count, starts = known[entries], np.concatenate([[0], ends[:-1]])
            common = np.where(count > 0, np.log10(count + SMOOTHING), 0.0)
            # the words of each text whose counts are still to be joined, with how often it has them
            rare = np.flatnonzero(count == 0)
            owner = np.searchsorted(ends, rare, side="right")
            pairs, times = np.unique(owner * len(lexicon) + entries[rare], return_counts=True)
            owner, word = np.divmod(pairs, len(lexicon))
            offsets = np.searchsorted(owner, np.arange(len(ends) + 1)).astype(np.int32)
            hashes = np.array(lexicon.hashes, np.int64)[word]
            structs = pa.StructArray.from_arrays([pa.array(hashes), pa.array(times)], names=["key", "times"])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(task + done + np.arange(len(ends))), batch.column(0), pa.array(ends - starts),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64), starts)), pa.array(np.add.reduceat(common, starts)),
                    pa.array(np.add.reduceat(chance, starts)), pa.ListArray.from_arrays(pa.array(offsets), structs),
                    pa.array([text_hash(text) for text in texts], pa.int64()),
                ],
                names=["row", "doc_id", "n_tokens", "known", "common", "chance", "rare", "text"],
            )
            done += len(ends)
            if len(lexicon) > _REMEMBERED:
                lexicon, known = Lexicon(), np.zeros(0, np.int64)

    schema = "row long, doc_id long, n_tokens long, known long, common double, chance double, rare array<struct<key: long, times: long>>, text long"
    partly = materialize(id_and_text(docs).mapInArrow(score, schema), "partly-scored")
    looked_up = (
        partly.select("row", F.explode("rare").alias("r")).select("row", "r.key", "r.times")
        .join(words.select("key", "n"), "key", "left")
        .groupBy("row").agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("uncommon"),
        )
    )
    shifts = shift_scores(id_and_text(training), id_and_text(docs), read_keys, frequencies, smoothed, int(total))
    by_frequency = F.col("common") + F.coalesce("uncommon", F.lit(0.0))
    return partly.drop("rare").join(looked_up, "row", "left").join(shifts, "text", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (by_frequency - F.col("n_tokens") * float(np.log10(total + SMOOTHING * (distinct + 1)))).alias("base_score"),
        (by_frequency + F.col("chance") + F.col("n_tokens") * F.coalesce("shift", F.lit(0.0))).alias("score"),
    )


def score_document_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all stored documents; those of fold 0 are held out from training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = (fold("doc_id", FOLDS) == 0).alias("held_out")
    scored = score_texts(docs, docs.where(fold("doc_id", FOLDS) != 0))
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
