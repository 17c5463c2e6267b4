"""Word features of the language model: how the word before changes the odds within a class.

Inside its class a word's weight is its frequency times ``exp(w)``, where
``w`` belongs to one feature: the word together with the word before it, or,
where that one is rare, with the word before the rare one (a skip).  All
features of one context and class are dealt to one Spark partition, which fits
their weights and then shifts the scores of the tokens sent to it.  Features
grow with the corpus; only the list of frequent words has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A feature is one number: 19 bits for the context, 7 for the class, 18 for the word.
WORD_BITS, CLASS_BITS, KEY_BYTES = 18, 7, 6
# Taken off the count of each feature, as a prior that favours few and small weights.
DISCOUNT = 0.5
SMOOTHING = 0.1
# Training tokens whose features share a partition.
_TOKENS = 1 << 22
_BUFFERED = 1 << 21
_MESSAGE = "bucket int, step int, batch long, keys binary, counts binary, texts binary"


def feature_keys(ranks: np.ndarray, classes: np.ndarray, ends: np.ndarray, end_rank: int) -> np.ndarray:
    """The feature of each token; ``ranks`` numbers frequent words from 1 on and is 0 for the others."""
    starts = np.concatenate([[0], ends[:-1]])
    before = np.concatenate([[0], ranks[:-1]])
    skipped = np.concatenate([[0, 0], ranks[:-2]])[: len(ranks)]
    before[starts] = end_rank
    second = starts + 1
    skipped[second[second < len(ranks)]] = end_rank
    context = np.where(before > 0, before, np.where(skipped > 0, skipped + (1 << WORD_BITS), 0))
    return ((context << CLASS_BITS | classes) << WORD_BITS) | ranks


def _packed(keys: np.ndarray) -> bytes:
    return keys.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // KEY_BYTES, 8), np.uint8)
    wide[:, :KEY_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, KEY_BYTES)
    return wide.view("<i8").ravel()


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


@dataclass
class WordWeights:
    """Fitted features: how much each shifts the log10 probability of its word."""

    keys: np.ndarray
    shifts: np.ndarray
    groups: np.ndarray
    group_shifts: np.ndarray

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray, frequencies: np.ndarray, sizes: np.ndarray) -> WordWeights:
        """Weights at which each feature is expected as often as it was seen, less the discount.

        ``frequencies`` holds the count of each ranked word and ``sizes`` the
        smoothed total of each class.  Features that would lower a word's odds
        get no weight, which moves the others; a few rounds settle that.  The
        norm of each context is exact for the weights found.
        """
        groups, group = np.unique(keys >> WORD_BITS, return_inverse=True)
        word = keys & ((1 << WORD_BITS) - 1)
        total = np.bincount(group, counts, len(groups))
        size = sizes[groups & ((1 << CLASS_BITS) - 1)]
        usual = frequencies[word] + SMOOTHING
        wanted = (counts - DISCOUNT) / total[group]
        used, odds = word > 0, np.ones(len(keys))
        for _ in range(5):
            norm = (size - np.bincount(group, usual * used, len(groups))) / (1 - np.bincount(group, wanted * used, len(groups)))
            odds = wanted * norm[group] / usual
            used &= odds > 1
        odds = np.where(used, odds, 1.0)
        norm = 1 + np.bincount(group, usual * (odds - 1), len(groups)) / size
        lower = -np.log10(norm)
        return cls(keys, np.log10(odds) + lower[group], groups, lower)

    def shift(self, keys: np.ndarray) -> np.ndarray:
        """The shift of each token's score; contexts that were never seen shift nothing."""
        if not len(self.keys):
            return np.zeros(len(keys))
        different, which = np.unique(keys, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, different), len(self.keys) - 1)
        found = np.where(self.keys[at] == different, self.shifts[at], 0.0)
        new = np.flatnonzero(self.keys[at] != different)
        group = different[new] >> WORD_BITS
        at = np.minimum(np.searchsorted(self.groups, group), len(self.groups) - 1)
        found[new] = np.where(self.groups[at] == group, self.group_shifts[at], 0.0)
        return found[which]


def _dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the keys by the partition of their context and class, and where each partition's begin."""
    mixed = (keys >> WORD_BITS).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    bucket = (mixed % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _messages(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * 6
    names = ["bucket", "step", "batch", "keys", "counts", "texts"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``text, tokens, shift`` of each text of a batch, from what the partitions answered, in order of batches."""

    def added() -> pa.RecordBatch:
        texts, tokens, shifts = (np.concatenate([np.frombuffer(row[i], t) for row in answers]) for i, t in enumerate((np.int64, np.uint32, np.float64)))
        texts, which = np.unique(texts, return_inverse=True)
        sums = [np.bincount(which, values, len(texts)) for values in (tokens, shifts)]
        return pa.RecordBatch.from_arrays([pa.array(texts), pa.array(sums[0].astype(np.int64)), pa.array(sums[1])], names=["text", "tokens", "shift"])

    last, answers = None, []
    for part in batches:
        for batch, *row in zip(*(column.to_pylist() for column in part.columns)):
            if answers and batch != last:
                yield added()
                answers = []
            last = batch
            answers.append(row)
    if answers:
        yield added()


def shift_scores(training: DataFrame, docs: DataFrame, read_keys, frequencies: np.ndarray, sizes: np.ndarray, train_tokens: int) -> DataFrame:
    """``text, shift``: what word features add to the log10 probability of each different text.

    ``training`` and ``docs`` have ``doc_id, text``.  ``read_keys`` turns their
    batches into ``(text hashes, ends, feature keys)``; ``text`` is that hash.
    """
    buckets = 1 + train_tokens // _TOKENS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
            order, starts = _dealt(keys, buckets)
            keys, counts = keys[order], counts[order].astype(np.uint32)
            parts = [(b, slice(*starts[b : b + 2])) for b in range(buckets) if starts[b] < starts[b + 1]]
            return _messages([(b, 0, 0, _packed(keys[part]), counts[part].tobytes(), b"") for b, part in parts])

        waiting, size = [], 0
        for _, _, keys in read_keys(batches):
            waiting.append(keys)
            size += len(keys)
            if size > _BUFFERED:
                yield counted()
                waiting, size = [], 0
        if waiting:
            yield counted()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, ends, keys in read_keys(batches):
            order, starts = _dealt(keys, buckets)
            owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[order]
            # named by its texts; equal batches are added up together
            keys, rows, name = keys[order], [], xxhash.xxh64_intdigest(texts.tobytes()) >> 1
            for b in range(buckets):
                part = slice(*starts[b : b + 2])
                if part.start < part.stop:
                    own, lengths = np.unique(owner[part], return_counts=True)
                    rows.append((b, 1, name, _packed(keys[part]), lengths.astype(np.uint32).tobytes(), texts[own].tobytes()))
            yield _messages(rows)

    def fit_and_shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shifted() -> pa.RecordBatch:
            lengths = np.concatenate([np.frombuffer(row[2], np.uint32) for row in waiting]).astype(np.int64)
            values = weights.shift(np.concatenate([_unpacked(row[1]) for row in waiting]))
            sums = np.add.reduceat(values, np.cumsum(lengths) - lengths)
            ends = np.cumsum([len(row[2]) // 4 for row in waiting])
            answers = [part.tobytes() for part in np.split(sums, ends[:-1])]
            columns = [[row[0] for row in waiting], [row[3] for row in waiting], [row[2] for row in waiting], answers]
            types = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["batch", "texts", "tokens", "shifts"])

        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        learnt: list[tuple[np.ndarray, np.ndarray]] = []
        weights, waiting, size = None, [], 0
        for batch in batches:
            for step, *row in zip(*(column.to_pylist() for column in batch.columns[1:])):
                if step == 0:
                    learnt.append((_unpacked(row[1]), np.frombuffer(row[2], np.uint32).astype(np.int64)))
                    size += len(learnt[-1][0])
                    if size > _BUFFERED:
                        keys, counts = _added(*map(np.concatenate, zip((keys, counts), *learnt)))
                        learnt, size = [], 0
                    continue
                if weights is None:
                    keys, counts = _added(*map(np.concatenate, zip((keys, counts), *learnt)))
                    weights, learnt, size = WordWeights.fit(keys, counts, frequencies, sizes), [], 0
                waiting.append(row)
                size += len(row[1]) // KEY_BYTES
                if size > _BUFFERED // 4:
                    yield shifted()
                    waiting, size = [], 0
        if waiting:
            yield shifted()

    # the features of a partition come before the tokens that they are for
    messages = training.mapInArrow(count, _MESSAGE).union(docs.mapInArrow(send, _MESSAGE))
    fitted = messages.repartitionById(buckets, "bucket").sortWithinPartitions("step")
    answers = fitted.mapInArrow(fit_and_shift, "batch long, texts binary, tokens binary, shifts binary")
    shifts = answers.repartition("batch").sortWithinPartitions("batch").mapInArrow(_add_up, "text long, tokens long, shift double")
    # equal texts were sent each and get equal shifts: the mean over all tokens sent is that of one text
    return shifts.groupBy("text").agg((F.sum("shift") / F.sum("tokens")).alias("shift"))
