"""Spelling variants: words one edit apart, and the common form of each.

Words within one edit share their first or their last half, so they meet in a
group of that half.  A group is scanned as a sorted list.  The rows of the edit
matrix stay as they are along the prefix that a word shares with the one before,
and only three cells of a row can hold a distance of one or less.  One scan
serves all words of the group at once: a row holds those still within reach of
the prefix, so a word skips every range whose prefix is more than an edit away.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academetrics.llm.common import id_and_text, small_batches, text_bytes
from academetrics.operators.ordering import materialize
from academetrics.sources.tables import read_table

# Letters that words consist of: those of Latin-1, with the two signs between them.
_RUN = re.compile("[a-zÀ-ÿ]+")
_DISTINCT = 1_000_000


def count_words(docs: DataFrame, slip_every: int = 0) -> DataFrame:
    """``word, n``: how often each run of Latin-1 letters occurs; only A-Z are lower-cased.

    With ``slip_every``, about one occurrence in so many loses a letter, chosen by
    a CRC-32 of the document's id and the word, as a typist would drop it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in small_batches(batches):
            for doc, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                found = Counter(_RUN.findall(text.lower().decode("utf-8", "replace")))
                if slip_every:
                    start = zlib.crc32(b"%d:" % doc if doc is not None else b":")
                    for word in list(found):
                        mark = zlib.crc32(word.encode(), start)
                        if mark % slip_every == 0:
                            at = mark % len(word)
                            counts[word[:at] + word[at + 1 :]] += found.pop(word)
                counts.update(found)
            if len(counts) > _DISTINCT:
                yield _word_counts(counts)
                counts.clear()
        yield _word_counts(counts)

    return id_and_text(docs).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _word_counts(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def near_in_list(words: list[bytes], shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs ``(query, found)`` of the words exactly one edit apart.

    ``words`` are sorted and distinct, and all begin with the same ``shared`` bytes.
    """
    size, longest = len(words), max(map(len, words))
    letters = np.zeros((size, longest + 3), np.uint8)  # query letters from column 1 on, zeros around
    for i, word in enumerate(words):
        letters[i, 1 : len(word) + 1] = np.frombuffer(word, np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, size)
    # row d: the queries in reach and their distances to the prefix of d letters at d - 1, d and d + 1 letters
    start = np.array([[1, 0, 1]] * size, np.int8)
    rows: list[tuple[np.ndarray, np.ndarray]] = [(np.arange(size), start)] * (shared + 1)
    queries, found = [], []
    before = b""
    for at, word in enumerate(words):
        common = shared
        most = min(len(before), len(word))
        while common < most and before[common] == word[common]:
            common += 1
        before = word
        del rows[common + 1 :]
        for depth in range(common, len(word)):
            alive, cells = rows[depth]
            wrong = letters[alive, depth : depth + 3] != word[depth]
            new = cells + wrong
            np.minimum(new[:, :2], cells[:, 1:] + 1, out=new[:, :2])
            np.minimum(new[:, 1], new[:, 0] + 1, out=new[:, 1])
            np.minimum(new[:, 2], new[:, 1] + 1, out=new[:, 2])
            near = new.min(axis=1) <= 1
            rows.append((alive[near], new[near]))
            if len(rows[-1][0]) == 1:  # the word itself, and no other has this prefix
                break
        else:
            alive, cells = rows[len(word)]
            gap = lengths[alive] - len(word)
            inside = np.abs(gap) <= 1
            hit = alive[inside][cells[inside, gap[inside] + 1] == 1]
            queries.append(hit)
            found.append(np.full(len(hit), at))
    return np.concatenate(queries or [np.zeros(0, int)]), np.concatenate(found or [np.zeros(0, int)])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each group: ``word, near, best_n, best`` for the words with a neighbour whose shorter word has ``least`` letters."""
    for batch in batches:
        out: tuple[list, list, list, list] = ([], [], [], [])
        for least, backwards, members in zip(*(column.to_pylist() for column in batch.columns)):
            half = least - least // 2 if backwards else least // 2
            entries = sorted((m["word"].encode("latin-1")[:: -1 if backwards else 1], m["n"]) for m in members)
            words = [word for word, _ in entries]
            query, found = near_in_list(words, half)
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            keep = np.minimum(lengths[query], lengths[found]) == least
            if backwards:  # pairs that share the first half too are found there
                first = least // 2
                keep &= np.fromiter((words[i][-first:] != words[j][-first:] for i, j in zip(query.tolist(), found.tolist())), bool, len(query))
            near: dict[int, list[tuple[int, str]]] = {}
            for i, j in zip(query[keep].tolist(), found[keep].tolist()):
                near.setdefault(i, []).append((-entries[j][1], words[j][:: -1 if backwards else 1].decode("latin-1")))
            for i, others in near.items():
                n, best = min(others)
                for column, value in zip(out, (words[i][:: -1 if backwards else 1].decode("latin-1"), len(others), -n, best)):
                    column.append(value)
        yield pa.RecordBatch.from_arrays(
            [pa.array(out[0], pa.string()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int64()), pa.array(out[3], pa.string())],
            names=["word", "near", "best_n", "best"],
        )


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best_n, best`` of every word with another one edit away.

    ``words`` has distinct ``word`` values of Latin-1 letters, two at least, and
    their ``n``.  ``best`` is the near word of largest ``n``, ties going to the
    smallest.
    """
    shorter = F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("least")
    sides = F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards")
    keyed = words.select("word", "n", shorter).where("least > 1").select("*", sides)
    half = F.expr("IF(backwards, right(word, least - least DIV 2), left(word, least DIV 2))")
    groups = (
        keyed.groupBy("least", "backwards", half.alias("half")).agg(F.collect_list(F.struct("word", "n")).alias("members"))
        .where("size(members) > 1").select("least", "backwards", "members")
    )
    found = groups.mapInArrow(_near_words, "word string, near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("_best")).select(
        "word", "n_near", (-F.col("_best.n")).alias("best_n"), F.col("_best.word").alias("best")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of each word end.  ``forms`` has ``word, form`` without circles.

    Each round doubles the steps taken, so a few rounds reach the end.
    """
    steps = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(steps.join(onward, "root", "left").select("word", "root", "next"), "roots")
        steps = longer.select("word", F.coalesce("next", "root").alias("root"))
        if longer.where("next IS NOT NULL").isEmpty():
            return steps


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The common form of each word: ``word, form, root, n, n_near, form_n``.

    A word's form is the most frequent word one edit away, if it occurs at least
    ``times`` as often as the word (two times at least, so that forms never lead
    in a circle).  ``root`` is the last of the forms of forms.  Words without a
    form are their own root.
    """
    if times < 2:
        raise ValueError("a form must occur at least twice as often as its variant")
    stored = materialize(words.select("word", "n"), "words")
    near = stored.join(near_words(stored), "word", "left")
    has_form = F.col("best_n") >= F.col("n") * times
    found = materialize(
        near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best")).alias("form"),
                    F.when(has_form, F.col("best_n")).alias("form_n")),
        "word-forms",
    )
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the words of all stored documents, with dropped letters as typing errors.

    Words have at least 6 letters and occur at least 5 times.
    """
    words = count_words(read_table(spark, base_dir, "documents"), slip_every=199)
    return spelling_variants(words.where("length(word) >= 6 AND n >= 5"))
