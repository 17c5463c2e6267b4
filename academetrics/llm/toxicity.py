"""Toxicity of texts whose words may be disguised.

A disguised word (``1d10t``, ``i d i o t``, ``idiooot``) is what a noisy channel
made of a plain one.  Each character allows a few plain readings, and the
Viterbi algorithm picks the likeliest path through them under a character
trigram model.  The restored words are then scored: words and word beginnings
that toxic texts hold far more often than others carry weights, and the
heaviest words of a text decide.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academetrics.llm.common import fold, free_name, id_and_text, small_batches, text_bytes, with_score
from academetrics.llm.labelled import FOLDS, calibrate_table, labelled_texts, positive_share
from academetrics.operators.ordering import materialize
from academetrics.sources.tables import read_table

THRESHOLD = 0.5
# Letters that symbols stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c",
}
# Costs (natural logarithm) of reading a symbol as itself, of dropping one, and of a word border.
_LITERAL, _DROP, _BORDER = 6.0, 1.0, 1.0
_LETTERS = 60
_HEAVIEST = 3
_REMEMBERED = 500_000
_LONGEST_BEGINNING = 9
# Words, or features, that a task holds while it counts.
_COUNTED = 200_000

_SPACED = re.compile(r"(?<!\S)(?:\S[ \t]++){2,}\S(?!\S)")
_BEFORE = re.compile(r"[^\w@$(]*+")
_AFTER_BACKWARDS = re.compile(r"(?:([^\w])\1{2,}+|[^\w@$+])*+")
# Between the letter and its lookalike stand only symbols that are none, so a run is read once.
_DISGUISED = re.compile(
    r"[^\W\d_][^\w@$!|+€(]*+[\d@$!|+€(]|[\d@$!|+€(][^\w@$!|+€(]*+[^\W\d_]|([^\W\d_])\1\1|[^\W\d_][^\w\s][^\W\d_][^\w\s][^\W\d_]"
)


def without_edges(word: str) -> str:
    """The word without the symbols around it that cannot stand for letters."""
    if word.isalpha():
        return word
    word = word[_BEFORE.match(word).end() :]
    return word[: len(word) - _AFTER_BACKWARDS.match(word[::-1]).end()]


def trigram_counts(texts: Iterator[str]) -> Counter[str]:
    """Counts of the character trigrams of the plain words, with borders as spaces."""
    counts: Counter[str] = Counter()
    words: Counter[str] = Counter()
    for text in texts:
        words.update(text.lower().split())
    for word, n in words.items():
        word = without_edges(word)
        if word.isalpha():
            framed = f"  {word} "
            for at in range(len(framed) - 2):
                counts[framed[at : at + 3]] += n
    return counts


class Restorer:
    """Reads disguised words under a character model given as trigram counts."""

    def __init__(self, trigrams: Mapping[str, int]) -> None:
        self.trigrams = trigrams
        self.bigrams: Counter[str] = Counter()
        for trigram, n in trigrams.items():
            self.bigrams[trigram[:2]] += n

    def _cost(self, context: str, letter: str) -> float:
        return -math.log((self.trigrams.get(context + letter, 0) + 0.1) / (self.bigrams[context] + 0.1 * _LETTERS))

    @staticmethod
    def _readings(text: str) -> Iterator[list[tuple[str, float]]]:
        """For each character, or run of a letter, its plain readings and what each costs."""
        at = 0
        while at < len(text):
            char = text[at]
            end = at + 1
            while end < len(text) and text[end] == char:
                end += 1
            plain = LOOKALIKES.get(char, char if char.isalpha() else "")
            if char.isspace():
                yield [("", 0.0), (" ", _BORDER)]
            elif not plain:
                yield [(char, _LITERAL)] if char.isdigit() else [("", _DROP), (" ", _DROP + _BORDER)]
            else:
                options = [(letter, 0.0) for letter in plain]
                if end - at == 2:
                    options = [(letter * 2, 0.0) for letter in plain] + [(letter, _DROP) for letter in plain]
                elif end - at > 2:
                    options += [(letter * 2, 0.0) for letter in plain]
                if not char.isalpha():
                    options.append((char * min(end - at, 3), _LITERAL) if char.isdigit() else ("", _DROP * 3))
                yield options
            at = end

    def restore(self, text: str) -> str:
        """The likeliest plain reading of a disguised stretch of text, in lower case."""
        paths: dict[str, tuple[float, tuple | None]] = {"  ": (0.0, None)}
        for options in self._readings(text.lower()):
            reached: dict[str, tuple[float, tuple | None]] = {}
            for context, (cost, trail) in paths.items():
                for reading, extra in options:
                    total, now, path = cost + extra, context, trail
                    for letter in reading:
                        if letter == " " and now[1] == " ":
                            continue
                        total += self._cost(now, letter)
                        now = (now[1] + letter) if letter != " " else "  "
                        path = (path, letter)
                    if now not in reached or total < reached[now][0]:
                        reached[now] = (total, path)
            paths = reached
        trail = min((cost + self._cost(context, " ") * (context[1] != " "), i, path) for i, (context, (cost, path)) in enumerate(paths.items()))[2]
        letters = []
        while trail:
            trail, letter = trail
            letters.append(letter)
        return "".join(reversed(letters)).strip()

    def words(self, word: str) -> list[str]:
        """The plain words that one word of a text stands for."""
        core = without_edges(word)
        if not core or core.isalpha() and not _DISGUISED.search(core):
            return [core] if core else []
        return [core, *self.restore(core).split()] if _DISGUISED.search(core) else [core]

    def spaced(self, text: str) -> list[str]:
        """The words spelled out letter by letter, also read as one."""
        found = []
        for match in _SPACED.finditer(text):
            letters = re.sub(r"(\S)(?:\s+\1){2,}(?!\S)", r"\1", match[0])
            if len(letters) > 4:
                plain = self.restore(letters)
                found += [*plain.split(), plain.replace(" ", "")]
        return found


def word_features(word: str) -> list[str]:
    """The word, and its beginnings from four letters on."""
    return [word + "$", *(word[:n] for n in range(4, min(len(word), _LONGEST_BEGINNING) + 1))]


class WordWeights(dict):
    """The heaviest feature of each word, remembered for a while."""

    def __init__(self, restorer: Restorer, weights: Mapping[str, float]) -> None:
        super().__init__()
        self.restorer, self.weights = restorer, weights

    def of(self, plain: str) -> float:
        return max((self.weights.get(feature, 0.0) for feature in word_features(plain)), default=0.0)

    def __missing__(self, word: str) -> float:
        self[word] = weight = max(map(self.of, self.restorer.words(word)), default=0.0)
        return weight

    def heaviest(self, text: str) -> list[float]:
        """The largest weights of a text's different words, filled up with zeros."""
        if len(self) > _REMEMBERED:
            self.clear()
        text = text.lower()
        found = [weight for weight in map(self.__getitem__, set(text.split())) if weight]
        found += [weight for weight in map(self.of, set(self.restorer.spaced(text))) if weight]
        return (sorted(found, reverse=True) + [0.0] * _HEAVIEST)[:_HEAVIEST]


def _strings(batch: pa.RecordBatch, column: int) -> list[str]:
    return [text.decode("utf-8", "replace") for text in text_bytes(batch.column(column))]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, most_features: int = 100_000
) -> Callable[[], Callable[[list[bytes]], np.ndarray]]:
    """Learn from labelled texts; returns what makes a scorer of texts.

    ``labels`` has ``doc_id, toxic`` (0 or 1).  The character model, the word
    weights and the calibration learn from all labelled texts, as a whole,
    but for fold 0: one in four calibrates, the others give the counts.  The
    ``most_features`` heaviest features are kept.
    """
    texts = materialize(labelled_texts(docs, labels, "toxic"), "toxicity-texts")

    def trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in small_batches(batches, 2048):
            counts.update(trigram_counts(iter(_strings(batch, 0))))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(counts.values(), pa.int64())], names=["trigram", "n"])

    learning = texts.where("part > 0")
    common = learning.select("text").mapInArrow(trigrams, "trigram string, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    restorer = Restorer({row["trigram"]: row["n"] for row in common.orderBy(F.desc("n"), "trigram").limit(most_features).collect()})

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[int]] = {}
        known: dict[str, list[str]] = {}

        def counted() -> pa.RecordBatch:
            both = np.array(list(counts.values()), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(both[:, 0]), pa.array(both[:, 1])], names=["feature", "clean", "toxic"])

        for batch in small_batches(batches):
            for label, text in zip(batch.column(0).to_pylist(), _strings(batch, 1)):
                held: set[str] = set()
                text = text.lower()
                for word in set(text.split()):
                    if word not in known:
                        known[word] = [f for plain in restorer.words(word) for f in word_features(plain)]
                    held.update(known[word])
                held.update(f for plain in restorer.spaced(text) for f in word_features(plain))
                for feature in held:
                    counts.setdefault(feature, [0, 0])[label] += 1
            if len(counts) > _COUNTED or len(known) > _COUNTED:
                yield counted()
                counts.clear()
                known.clear()
        yield counted()

    sizes = {row["label"]: row["n"] for row in learning.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    weight = F.log((F.col("toxic") + 0.1) / (toxic + 0.2)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    weighted = (
        learning.select("label", "text").mapInArrow(features, "feature string, clean long, toxic long")
        .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("toxic >= 3").select("feature", weight.alias("weight")).where("weight > 0.5")
        .orderBy(F.desc("weight"), "feature").limit(most_features)
    )
    weights = {row["feature"]: row["weight"] for row in weighted.collect()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordWeights(restorer, weights)
        for batch in small_batches(batches):
            found = np.array([words.heaviest(text) for text in _strings(batch, 1)]).reshape(-1, _HEAVIEST)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], names=["label", "a", "b", "c"])

    measured = texts.where("part = 0").select(F.col("label").cast("long"), "text").mapInArrow(measure, "label long, a double, b double, c double")
    curve = calibrate_table(materialize(measured, "toxicity-measures"), ["a", "b", "c"], positive_share(labels, "toxic"))

    def make_scorer() -> Callable[[list[bytes]], np.ndarray]:
        words = WordWeights(restorer, weights)
        return lambda texts: curve.score(
            np.array([words.heaviest(text.decode("utf-8", "replace")) for text in texts]).reshape(-1, _HEAVIEST)
        )

    return make_scorer


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text for toxicity: ``doc_id, held_out, score, predicted``.

    ``score`` is the chance of label 1, and ``predicted`` is 1 from
    ``THRESHOLD`` on.  ``held_out`` marks fold 0, which the model never learns
    from.  Null and empty texts score as texts without any toxic word; without
    labels of both kinds every score is the known share of label 1.  Repeated
    rows are scored each.
    """
    return with_score(id_and_text(docs), "score", fit_toxicity(docs, labels)).select(
        "doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def keep_civil_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``THRESHOLD``."""
    name = free_name(docs, "score")
    return with_score(docs, name, fit_toxicity(docs, labels)).where(F.col(name) < THRESHOLD).drop(name)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every stored document."""
    return score_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
