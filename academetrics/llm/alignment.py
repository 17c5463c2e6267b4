"""Which tokens of two vocabularies cover the same text, and how often they do so.

Two tokenizations of one text are cut into groups where both have a border, and
tokens that overlap are linked.  The first pass over the documents finds the
linked id pairs and in how many documents of its own part each occurs.  A minimal
perfect hash numbers the distinct pairs, so their counts are plain vectors that
are added up in a tree.  The second pass aligns the documents again and looks up
the count of every link by its number, checked against the stored pair.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academetrics.llm.chunks import byte_vocabulary, chunks, crossing_signs
from academetrics.llm.common import id_and_text, small_batches, text_bytes
from academetrics.llm.perfect_hash import PerfectHash
from academetrics.llm.pieces import PieceModel
from academetrics.operators.ordering import materialize
from academetrics.sources.tables import read_table

# Distinct chunks whose alignment a task remembers before it starts anew.
REMEMBERED = 500_000
# Pairs held by a task before equal ones are added up, and counts in one stretch of a vector.
_HELD = 8_000_000
_STRETCH = 1 << 16
STATISTICS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class Tokenizers:
    """A byte-level vocabulary (A) and a SentencePiece merge model (B) that encode the same chunks."""

    def __init__(self, a_path: str, b_path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.a, a_tokens = byte_vocabulary(a_path)
        self.b = SentencePieceProcessor(model_file=b_path)
        model = PieceModel(b_path)
        self.b_text = model.text
        self.a_length = np.array([len(token) for token in a_tokens])
        self.b_length = np.array([len(token) for token in self.b_text])
        self.b_size = len(self.b_text)
        self.crossing = crossing_signs(model.pieces)
        # what B puts before a line end at the start of a text, and the line end
        self.lead = len(self.b.encode("\n"))

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each chunk.  B puts a space before a text; a chunk without one is encoded after a line end."""
        spaced = [word[0] == " " for word in words]
        b = self.b.encode([word[1:] if has else "\n" + word for word, has in zip(words, spaced)], num_threads=1)
        # a chunk that is one space is empty to B
        b = [(ids or self.b.encode("\n")[:1]) if has else ids[self.lead :] for ids, has in zip(b, spaced)]
        return [self.a.encode_ordinary(word) for word in words], b

    def exact(self, word: str, b_ids: list[int]) -> bool:
        return b"".join([self.b_text[i] for i in b_ids]) == word.encode()


@lru_cache(maxsize=1)
def tokenizers(a_path: str, b_path: str) -> Tokenizers:
    """The loaded vocabularies; a Python worker keeps them from task to task."""
    return Tokenizers(a_path, b_path)


class Alignment:
    """The links and groups of many chunks at once."""

    def __init__(self, both: Tokenizers, words: list[str]) -> None:
        a, b = both.encode(words)
        self.exact = np.array([both.exact(*pair) for pair in zip(words, b)], bool)
        a = [ids if exact else [] for ids, exact in zip(a, self.exact)]
        b = [ids if exact else [] for ids, exact in zip(b, self.exact)]
        self.n_a, self.n_b = (np.fromiter(map(len, ids), np.int64, len(words)) for ids in (a, b))
        self.a, self.b = (np.fromiter((i for one in ids for i in one), np.int64) for ids in (a, b))
        a_ends, b_ends = np.cumsum(both.a_length[self.a]), np.cumsum(both.b_length[self.b])
        # between two neighbouring borders of either kind lies one token of each: a link
        borders = np.union1d(a_ends, b_ends)
        self.pairs = self.a[np.searchsorted(a_ends, borders)] * both.b_size + self.b[np.searchsorted(b_ends, borders)]
        word_ends = np.append(0, a_ends)[np.cumsum(self.n_a)]
        self.n_links = np.diff(np.searchsorted(borders, word_ends, side="right"), prepend=0)
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        self.n_groups = np.diff(np.searchsorted(shared, word_ends, side="right"), prepend=0)
        self._cuts = np.searchsorted(a_ends, shared) + 1, np.searchsorted(b_ends, shared) + 1

    def groups(self) -> list[str]:
        """The groups of each chunk as text: ``a1,a2|b1;a3|b2``."""
        a, b = list(map(str, self.a.tolist())), list(map(str, self.b.tolist()))
        found, i, j = [], 0, 0
        for i_end, j_end in zip(*(cuts.tolist() for cuts in self._cuts)):
            found.append(",".join(a[i:i_end]) + "|" + ",".join(b[j:j_end]))
            i, j = i_end, j_end
        ends = np.cumsum(self.n_groups).tolist()
        return [";".join(found[start:end]) for start, end in zip([0, *ends], ends)]


class _Remembered(dict):
    """Numbers chunks in the order in which they are first met."""

    def __init__(self) -> None:
        super().__init__()
        self.waiting: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.waiting.append(word)
        return number


def _entries(memory: _Remembered, both: Tokenizers, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The chunk numbers of all texts in a row, and where each text ends."""
    numbers: list[int] = []
    ends = []
    for text in texts:
        if text:
            numbers.extend(map(memory.__getitem__, chunks(" " + text.decode("utf-8", "replace"), both.crossing)))
        ends.append(len(numbers))
    return np.array(numbers, np.int64), np.array(ends, np.int64)


def _count_pairs(a_path: str, b_path: str):
    """``pair, n``: in how many documents of the task each pair of ids is linked."""

    def totals(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        distinct, where = np.unique(np.concatenate(pairs), return_inverse=True)
        return distinct, np.bincount(where, np.concatenate(counts), len(distinct)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(a_path, b_path)
        memory, flat, starts, exact = _Remembered(), np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, bool)
        new: list[np.ndarray] = []
        pairs, counts, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in small_batches(batches, 1024):
            if len(memory) > REMEMBERED:
                memory, flat, starts, exact = _Remembered(), flat[:0], starts[:1], exact[:0]
            numbers, ends = _entries(memory, both, text_bytes(batch.column(1)))
            if memory.waiting:
                found = Alignment(both, memory.waiting)
                flat = np.concatenate([flat, found.pairs])
                starts = np.concatenate([starts, starts[-1] + np.cumsum(found.n_links)])
                exact = np.concatenate([exact, found.exact])
                memory.waiting = []
            new = []
            for start, end in zip([0, *ends.tolist()], ends.tolist()):
                own = np.unique(numbers[start:end])
                if len(own) and exact[own].all():
                    lengths = starts[own + 1] - starts[own]
                    at = np.repeat(starts[own + 1] - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
                    new.append(np.unique(flat[at]))
            if new:
                pairs += new
                counts += [np.ones(len(one), np.int64) for one in new]
                held += sum(map(len, new))
            if held > _HELD:
                one, n = totals(pairs, counts)
                pairs, counts, held = [one], [n], 0
        one, n = totals(pairs, counts)
        yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(n)], names=["pair", "n"])

    return count


def _vectors(number: PerfectHash):
    """A task's counts as a vector over the numbers of all pairs, cut into stretches."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(-(-number.size // _STRETCH) * _STRETCH, np.int64)
        for batch in batches:
            np.add.at(vector, number(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        task = TaskContext.get().partitionId()
        for at, stretch in enumerate(vector.reshape(-1, _STRETCH)):
            if stretch.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at], pa.int64()), pa.array([task], pa.int64()), pa.array([stretch.tobytes()])], names=["at", "branch", "counts"]
                )

    return spread


def _add_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the rows of one stretch and branch, which come one after the other."""
    key, total = None, None
    for batch in batches:
        for at, branch, counts in zip(*(column.to_pylist() for column in batch.columns)):
            if (at, branch) != key:
                if key is not None:
                    yield _stretch(*key, total)
                key, total = (at, branch), np.zeros(_STRETCH, np.int64)
            total += np.frombuffer(counts, np.int64)
    if key is not None:
        yield _stretch(*key, total)


def _stretch(at: int, branch: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([at], pa.int64()), pa.array([branch], pa.int64()), pa.array([total.tobytes()])], names=["at", "branch", "counts"]
    )


def sum_in_tree(vectors: DataFrame, width: int = 16) -> DataFrame:
    """Add up ``at, branch, counts`` rows per ``at``: first ``width`` branches at a time, then what is left."""
    for branch in (F.floor(F.col("branch") / width), F.lit(0)):
        grouped = vectors.select("at", branch.cast("long").alias("branch"), "counts").repartition("at", "branch")
        vectors = grouped.sortWithinPartitions("at", "branch").mapInArrow(_add_stretches, vectors.schema)
    return vectors


class PairCounts:
    """In how many documents each pair of ids is linked, by the pair's number."""

    def __init__(self, number: PerfectHash, pairs: np.ndarray, counts: np.ndarray, b_size: int) -> None:
        self.number, self.counts = number, counts
        self.pairs = np.empty_like(pairs)
        self.pairs[number(pairs)] = pairs
        self.b_size = b_size
        self.best = np.zeros(int(pairs.max(initial=0)) // b_size + 1, np.int64)
        np.maximum.at(self.best, self.pairs // b_size, counts)

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair; 0 for one that was never linked."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64)
        number = self.number(pairs)
        return np.where(self.pairs[number] == pairs, self.counts[number], 0)


def count_pairs(docs: DataFrame, a_path: str, b_path: str) -> PairCounts:
    """The first pass: how many documents hold each linked pair of ids.

    Only vocabulary pairs and their counts reach the driver, never more than
    one for each pair of ids that can share a character.
    """
    found = materialize(docs.mapInArrow(_count_pairs(a_path, b_path), "pair long, n long"), "linked-pairs")
    pairs = found.select("pair").distinct().toArrow().column(0).to_numpy()
    number = PerfectHash(pairs)
    counts = np.zeros(-(-number.size // _STRETCH) * _STRETCH, np.int64)
    vectors = found.mapInArrow(_vectors(number), "at long, branch long, counts binary")
    for row in sum_in_tree(vectors).toLocalIterator():
        counts[row["at"] * _STRETCH : (row["at"] + 1) * _STRETCH] = np.frombuffer(row["counts"], np.int64)
    return PairCounts(number, pairs, counts[: number.size], tokenizers(a_path, b_path).b_size)


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align the tokens of every text in two vocabularies.

    ``a_path`` is a byte-level vocabulary, ``b_path`` a SentencePiece model; A
    encodes the text with a space before it, as B does by itself.  Returns
    ``doc_id``, the numbers of tokens (``n_a, n_b``), groups and links, how many
    links are the most widespread of their A id (``n_best``), the sum of the
    links' document counts, and ``groups``, the aligned ids as text.  A text that
    is null, empty or not kept exactly by B has no tokens.  Repeated rows are
    documents of their own.
    """
    texts = id_and_text(docs)
    shared = docs.sparkSession.sparkContext.broadcast(count_pairs(texts, a_path, b_path))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, counted = tokenizers(a_path, b_path), shared.value
        memory, numbers_of, groups_of = _Remembered(), np.zeros((0, 7), np.int64), []
        for batch in small_batches(batches, 1024):
            if len(memory) > REMEMBERED:
                memory, numbers_of, groups_of = _Remembered(), numbers_of[:0], []
            numbers, ends = _entries(memory, both, text_bytes(batch.column(1)))
            if memory.waiting:
                found = Alignment(both, memory.waiting)
                counts = counted.of(found.pairs)
                best = counts == counted.best[np.minimum(found.pairs // counted.b_size, len(counted.best) - 1)]
                upto = np.append(0, np.cumsum(found.n_links))
                per_word = [np.diff(np.append(0, np.cumsum(values))[upto]) for values in (best, counts)]
                columns = [found.n_a, found.n_b, found.n_groups, found.n_links, *per_word, ~found.exact]
                numbers_of = np.concatenate([numbers_of, np.stack(columns, axis=1)])
                groups_of += found.groups()
                memory.waiting = []
            sums = np.zeros((len(numbers) + 1, 7), np.int64)
            np.cumsum(numbers_of[numbers], axis=0, out=sums[1:])
            own = np.diff(sums[ends], axis=0, prepend=sums[:1])
            broken = own[:, 6] > 0
            own[broken] = 0
            order = numbers.tolist()
            groups = [
                "" if lost else ";".join([groups_of[i] for i in order[start:end]])
                for start, end, lost in zip([0, *ends.tolist()], ends.tolist(), broken.tolist())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, own[:, :6].T), pa.array(groups, pa.string())], names=["doc_id", *STATISTICS, "groups"]
            )

    return texts.mapInArrow(align, f"doc_id long, {', '.join(f'{name} long' for name in STATISTICS)}, groups string")


def align_document_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alignment figures of every stored document, with a digest of its groups."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_documents(
        read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
    )
    return aligned.select("doc_id", *STATISTICS, F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
