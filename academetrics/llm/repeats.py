"""Remove long passages that appeared earlier in the corpus.

A byte goes if a string of ``length`` bytes around it also starts earlier, in
a document with a smaller id or earlier in the same one.

Sorting the suffixes at every byte of a corpus would move hundreds of times
its size.  Two equal strings of ``length`` bytes choose the same anchor: the
place in them where a short hash is smallest.  So the strings are handled in
runs that share an anchor.  Runs that are equal as a whole, and anchors that
occur once, are settled by their hashes.  What is left are anchors seen in
different surroundings; only there the text itself is brought together, and
its suffixes are sorted to find which strings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academetrics.llm.common import free_name, id_and_text, small_batches, text_bytes
from academetrics.llm.suffix_sort import sort_suffixes
from academetrics.operators.ordering import materialize, with_positions
from academetrics.sources.tables import read_table

LENGTH = 100
# Bytes that are hashed to choose an anchor.
GRAM = 24
# Bytes of text handled at once, and runs remembered to settle repeats inside a task.
_BUFFER = 1 << 20
_RUNS = 1_500_000
# Surroundings of one anchor that one group sorts; those of a more common anchor are dealt string by string.
CROWD = 2000
_SUFFIXES = 200_000
# A null id comes after all others.
_LAST = (1 << 63) - 1
# The rows of one id are handled as one long text, in which each has a stretch of this many bytes.
_STRETCH = 1 << 32

_FACTOR = 0x9E3779B97F4A7C15
_POSITION = np.uint64((1 << 24) - 1)


class Hashes:
    """Polynomial hashes modulo 2**64 of any stretch of a text."""

    _table = np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)
    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, text: np.ndarray) -> None:
        size = len(text) + 1
        if len(Hashes._powers) < size:
            steps = np.full(max(size, _BUFFER + 4 * LENGTH), _FACTOR, np.uint64)
            steps[0] = 1
            Hashes._powers = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(_FACTOR, -1, 1 << 64)
            Hashes._inverses = np.cumprod(steps, dtype=np.uint64)
        self.sums = np.zeros(size, np.uint64)
        np.cumsum(self._table[text] * self._powers[: size - 1], dtype=np.uint64, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self._inverses[starts]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _count_mask(length: int) -> int:
    """The last bits of a run's hash, which hold its number of strings; they share an anchor, so there are at most ``length``."""
    return (1 << length.bit_length()) - 1


def anchored_runs(text: bytes, bounds: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``length`` bytes with one anchor, inside the texts between ``bounds``.

    Returns for each run the anchor's hash, a hash of all the run covers with
    the number of strings in its last bits, and the first string's start.
    """
    data = np.frombuffer(text, np.uint8)
    hashes = Hashes(data)
    at = np.arange(len(data) - gram + 1)
    grams = hashes.of(at, at + gram)
    anchor = (_least((grams & ~_POSITION) | at.astype(np.uint64), length - gram + 1) & _POSITION).astype(np.int64)
    inside = np.zeros(len(anchor) + 1, np.int64)
    last = bounds[1:] - length + 1  # strings that reach over the end of a text are none
    whole = last > bounds[:-1]
    inside[bounds[:-1][whole]] += 1
    inside[last[whole]] -= 1
    valid = np.cumsum(inside[:-1]) > 0
    first = valid.copy()
    first[1:] &= ~valid[:-1] | (anchor[1:] != anchor[:-1])
    stops = valid.copy()
    stops[:-1] &= ~valid[1:] | first[1:]
    starts, stops = np.flatnonzero(first), np.flatnonzero(stops)
    bits = length.bit_length()
    whole_run = (hashes.of(starts, stops + length) >> np.uint64(bits + 1)) << np.uint64(bits) | (stops - starts + 1).astype(np.uint64)
    return grams[anchor[starts]].view(np.int64), whole_run.view(np.int64), starts


def _segments(ids: list[int], rows: list[int], texts: list[bytes], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to buffers, with their bounds, ids and the place where each part starts in its text."""
    parts: list[bytes] = []
    owners: list[int] = []
    places: list[int] = []
    size = 0
    for doc, row, text in zip(ids, rows, texts):
        for at in range(0, len(text) - length + 1, _BUFFER):
            part = text[at : at + _BUFFER + length - 1]
            parts.append(part)
            owners.append(doc)
            places.append(row * _STRETCH + at)
            size += len(part)
            if size >= _BUFFER:
                yield b"".join(parts), np.cumsum([0, *map(len, parts)]), np.array(owners), np.array(places)
                parts, owners, places, size = [], [], [], 0
    if parts:
        yield b"".join(parts), np.cumsum([0, *map(len, parts)]), np.array(owners), np.array(places)


def merged(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans joined where they touch or overlap inside a document."""
    if not len(docs):
        return docs, starts, ends
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], ends[order]
    base = starts - starts % _STRETCH
    new = np.append(True, (docs[1:] != docs[:-1]) | (base[1:] != base[:-1]))
    span = int((ends - base).max()) + 1
    reach = np.maximum.accumulate(ends - base + np.cumsum(new) * span) - np.cumsum(new) * span + base
    first = new | np.append(True, starts[1:] > reach[:-1])
    at = np.flatnonzero(first)
    return docs[at], starts[at], reach[np.append(at[1:], len(docs)) - 1]


def _records(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["key", "run", "doc", "start"])


def _runs_of_task(length: int, gram: int):
    """Runs to compare with other tasks, and (``run`` < 0: minus the size) spans already known to repeat."""

    def settle(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        key, run, doc, start = map(np.concatenate, zip(*found))
        order = np.lexsort((start, doc, run, key))
        key, run, doc, start = key[order], run[order], doc[order], start[order]
        again = np.append(False, (key[1:] == key[:-1]) & (run[1:] == run[:-1]))
        yield _records(key[~again], run[~again], doc[~again], start[~again])
        docs, starts, ends = merged(doc[again], start[again], start[again] + (run[again] & _count_mask(length)) + length - 1)
        if len(docs):
            yield _records(docs * 31 + starts, starts - ends, docs, starts)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in small_batches(batches):
            for text, bounds, owners, places in _segments(batch.column(0).to_pylist(), batch.column(1).to_pylist(), text_bytes(batch.column(2)), length):
                key, run, start = anchored_runs(text, bounds, length, gram)
                part = np.searchsorted(bounds, start, side="right") - 1
                found.append((key, run, owners[part], start - bounds[part] + places[part]))
                size += len(key)
            if size > _RUNS:
                yield from settle(found)
                found, size = [], 0
        if found:
            yield from settle(found)

    return runs


def _compare_runs(length: int):
    """Rows sorted by anchor: spans that repeat (``key`` 0, ``run`` < 0), and runs whose anchor has other surroundings."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[int, int] | None = None
        alone: tuple[int, ...] | None = None  # the only run of the anchor so far
        for batch in batches:
            if not batch.num_rows:
                continue
            key, run, doc, start = (column.to_numpy() for column in batch.columns)
            known = run < 0
            spans = [(doc[known], start[known], start[known] - run[known])]
            key, run, doc, start = key[~known], run[~known], doc[~known], start[~known]
            if len(key):
                same_key = np.append(last is not None and key[0] == last[0], key[1:] == key[:-1])
                again = same_key & np.append(last is not None and run[0] == last[1], run[1:] == run[:-1])
                spans.append((doc[again], start[again], start[again] + (run[again] & _count_mask(length)) + length - 1))
                last = (int(key[-1]), int(run[-1]))
                rows = np.flatnonzero(~again)
                if len(rows):
                    anchors = key[rows]
                    follows = np.append(same_key[0] and anchors[0] == key[0], anchors[1:] == anchors[:-1])
                    shared = follows | np.append(follows[1:], False)
                    if follows[0] and alone:
                        yield _records(*np.array([alone], np.int64).T)
                    if follows[0] or anchors[0] != key[0] or not same_key[0]:
                        alone = None
                    if not shared[-1]:
                        alone = tuple(int(column[rows[-1]]) for column in (key, run, doc, start))
                    elif len(rows) > 1 or follows[0]:
                        alone = None
                    rows = rows[shared]
                    yield _records(key[rows], run[rows], doc[rows], start[rows])
            docs, starts, ends = merged(*map(np.concatenate, zip(*spans)))
            if len(docs):
                yield _records(np.zeros(len(docs), np.int64), starts - ends, docs, starts)

    return compare


def _surroundings(length: int):
    """``key, doc, start, text`` of each wanted run; for crowded anchors one row per string, by its own hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows: list[tuple[int, int, int, bytes]] = []
            for doc, text, wanted in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), batch.column(2).to_pylist()):
                for run in wanted:
                    start, count = run["start"], run["count"]
                    at = start % _STRETCH
                    part = text[at : at + count + length - 1]
                    if not run["crowded"]:
                        rows.append((run["key"], doc, start, part))
                        continue
                    at = np.arange(count)
                    own = Hashes(np.frombuffer(part, np.uint8)).of(at, at + length).view(np.int64).tolist()
                    rows += [(own[i], doc, start + i, part[i : i + length]) for i in range(count)]
            if rows:
                key, doc, start, part = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, pa.int64()), pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(part, pa.binary())],
                    names=["key", "doc", "start", "text"],
                )

    return cut


def repeated_strings(parts: list[bytes], docs: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Spans of the strings of ``length`` bytes in the parts that also start earlier in one of them."""
    counts = np.array([len(part) - length + 1 for part in parts])
    begins = np.cumsum([0, *map(len, parts)])[:-1]
    owner = np.repeat(np.arange(len(parts)), counts)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    order, new = sort_suffixes(b"".join(parts), begins[owner] + inner, length)
    doc, start = docs[owner[order]], starts[owner[order]] + inner[order]
    group = np.cumsum(new)
    ranked = np.lexsort((start, doc, group))
    again = np.ones(len(order), bool)
    again[np.flatnonzero(new)] = False  # in this order the first of each group is the earliest
    doc, start = doc[ranked][again], start[ranked][again]
    return merged(doc, start, start + length)


def _sort_surroundings(length: int):
    """Rows sorted by anchor: find the repeated strings of whole anchors at a time."""

    def spans(parts: list[tuple]) -> pa.RecordBatch:
        docs, starts, ends = repeated_strings([p[3] for p in parts], np.array([p[1] for p in parts]), np.array([p[2] for p in parts]), length)
        return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], names=["doc", "start", "end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size > _SUFFIXES and row[0] != parts[-1][0]:
                    yield spans(parts)
                    parts, size = [], 0
                if parts and len(row[3]) == length and row[0] == parts[-1][0] and row[3] == parts[-1][3]:
                    # the same string of a crowded anchor: rows come in order, so this one is later
                    yield pa.RecordBatch.from_arrays([pa.array([row[1]]), pa.array([row[2]]), pa.array([row[2] + length])], names=["doc", "start", "end"])
                    continue
                parts.append(row)
                size += len(row[3]) - length + 1
        if parts:
            yield spans(parts)

    return compare


def numbered_rows(docs: DataFrame, doc: str, row: str) -> DataFrame:
    """``docs`` with two more columns: ``doc``, the id or a number after all ids, and ``row``.

    Rows that share an id are numbered; the numbers are written down, so that
    they stay the same.  Others have number 0.
    """
    keyed = docs.withColumn(doc, F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)))
    shared = materialize(keyed.groupBy(doc).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(doc), "shared-ids")
    if shared.isEmpty():
        return keyed.withColumn(row, F.lit(0).cast("long"))
    single = keyed.join(shared, doc, "left_anti").withColumn(row, F.lit(0).cast("long"))
    return single.unionByName(with_positions(keyed.join(shared, doc, "left_semi"), [], row))


def repeated_spans(texts: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``doc, row, start, end`` of bytes in repeated strings; spans of a document may overlap.

    ``texts`` has ``doc, row, text``, as :func:`numbered_rows` numbers them.
    """
    runs = texts.mapInArrow(_runs_of_task(length, gram), "key long, run long, doc long, start long")
    compared = materialize(
        runs.repartition("key").sortWithinPartitions("key", "run", "doc", "start")
        .mapInArrow(_compare_runs(length), "key long, run long, doc long, start long"),
        "text-runs",
    )
    settled = compared.where("run < 0").select("doc", "start", (F.col("start") - F.col("run")).alias("end"))
    open_runs = compared.where("run >= 0")
    row = F.shiftright("start", _STRETCH.bit_length() - 1).alias("row")
    crowded = open_runs.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select("key", F.lit(True).alias("crowded"))
    wanted = open_runs.join(crowded, "key", "left").groupBy("doc", row).agg(
        F.collect_list(F.struct(
            "key", "start", F.col("run").bitwiseAND(_count_mask(length)).alias("count"), F.coalesce("crowded", F.lit(False)).alias("crowded")
        )).alias("wanted")
    )
    found = (
        texts.join(wanted, ["doc", "row"]).select("doc", "text", "wanted")
        .mapInArrow(_surroundings(length), "key long, doc long, start long, text binary")
        .repartition("key").sortWithinPartitions("key", "text", "doc", "start")
        .mapInArrow(_sort_surroundings(length), "doc long, start long, end long")
    )
    first = F.col("row") * _STRETCH
    return settled.unionByName(found).select("doc", row, "start", "end").select(
        "doc", "row", (F.col("start") - first).alias("start"), (F.col("end") - first).alias("end")
    )


def cut_spans(text: bytes, spans: list[dict] | None) -> tuple[list[dict], bytes]:
    """The spans joined and clipped to the text, and what they leave of it."""
    own: list[dict] = []
    for start, end in sorted((span["start"], min(span["end"], len(text))) for span in spans or []):
        if own and start <= own[-1]["end"]:
            own[-1]["end"] = max(own[-1]["end"], end)
        elif start < end:
            own.append({"start": start, "end": end})
    borders = [0, *(border for span in own for border in span.values()), len(text)]
    return own, b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2]))


def _with_spans(docs: DataFrame, length: int) -> tuple[DataFrame, str]:
    """The rows of ``docs`` with the spans that each loses in a new column."""
    doc, row, name = (free_name(docs, column) for column in ("doc", "row", "spans"))
    numbered = numbered_rows(docs, doc, row)
    texts = numbered.select(F.col(doc).alias("doc"), F.col(row).alias("row"), F.col("text").cast("string").alias("text"))
    found = repeated_spans(texts, length).groupBy(F.col("doc").alias(doc), F.col("row").alias(row))
    spans = found.agg(F.collect_list(F.struct("start", "end")).alias(name))
    return numbered.join(spans, [doc, row], "left").drop(doc, row), name


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the bytes of strings of ``length`` bytes that start earlier too.

    Returns ``doc_id, n_bytes, spans, kept``: the size of the UTF-8 text, the
    removed stretches (``start``, ``end``), and the bytes that are left.
    Strings are judged on the texts as given.  A null text is empty and a null
    id comes after all others.  Of rows that share an id, repeated ones too, one
    is taken as the first, so a repeated row keeps its text once.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = text_bytes(batch.column(1))
            spans, kept = zip(*map(cut_spans, texts, batch.column(2).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return _with_spans(id_and_text(docs), length)[0].mapInArrow(remove, schema)


def shorten_texts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of ``docs``, with all their columns, and their texts without what ``remove_repeats`` removes.

    A character cut in two goes as a whole.  Null texts become empty.
    """
    joined, name = _with_spans(docs, length)
    ordered = joined.select(*docs.columns, name)
    at = [column.lower() for column in docs.columns].index("text")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept = [cut_spans(*pair)[1].decode("utf-8", "ignore") for pair in zip(text_bytes(batch.column(at)), batch.column(-1).to_pylist())]
            columns = batch.columns[:-1]
            columns[at] = pa.array(kept, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return ordered.mapInArrow(shorten, docs.schema)


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every stored document loses to earlier passages of 100 bytes and more, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
