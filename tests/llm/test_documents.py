"""Operators on texts, against plain Python on small made-up documents."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from academetrics.llm import components, language_model, packing, pieces, repeats, sharding, simhash
from academetrics.operators import ordering

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards mix potions near old stone towers".split()


def prose(seed: int, words: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)] for i in range(words))


# Made up for the test: nulls, empty and white-space texts, copies, near copies, a shared passage, odd characters.
PASSAGE = "Every visitor must sign the register, leave the lamp at the door, and return the key before the bell rings twice at dusk."
TEXTS = {
    1: prose(1, 300), 2: None, 3: "", 4: " \n\t ", 5: prose(1, 300), 6: prose(1, 299) + " changed", 7: "One", 8: "one",
    9: prose(2, 60) + PASSAGE + prose(3, 40), 10: prose(4, 50) + PASSAGE, 11: "x" * 350, 12: "é日本語🙂 " * 60, 13: prose(5, 9000),
    14: "ΣΑΣ don't İ ▁   á 12345 <s>", 15: "é日本語🙂 " * 61,
}
COLUMNS = "doc_id long, text string, doc string, spans int, score string, node int, n_chars long, source string"


def rows(texts=TEXTS):
    """Documents with columns whose names the operators use themselves."""
    return [(i, text, "d", 1, "s", 2, len(text or ""), "all") for i, text in texts.items()]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_fingerprints_and_groups(docs):
    def expected(text):
        import xxhash

        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: expected(text) for i, text in TEXTS.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(simhash.simhash_components(docs))
    assert {i: int(row["fingerprint"], 16) for i, row in found.items()} == prints
    assert {i: row["component_id"] for i, row in found.items()} == group
    assert group[5] == 1 and group[8] == 7 and group[4] == 2


def test_covering_masks_leave_out_any_four_bits():
    masks = simhash.covering_masks(4)
    for seed in range(2000):
        bits = [(seed * 31 + k * (seed % 61 + 1) * 17 + k) % 64 for k in range(4)]
        assert any(all(not mask >> bit & 1 for bit in bits) for mask in masks)


def test_crowded_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    values = [(1 << (i % 60)) | (1 << (i // 60)) for i in range(200)]
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 4).collect()
    parent = {v: v for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        assert (a ^ b).bit_count() <= 64
        parent[find(a)] = find(b)
    assert len({find(v) for v in values}) == 1


def test_grouping_near_duplicates_broadcasts_no_table(spark, monkeypatch):
    """Each joined table grows with the documents, and a broadcast one would have to fit in the driver."""
    plans = []

    def recorded(df, purpose, write=ordering.materialize):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, purpose)

    monkeypatch.setattr(simhash, "materialize", recorded)
    monkeypatch.setattr(components, "materialize", recorded)
    docs = spark.createDataFrame([(i, f"{prose(1, 20)} {i}") for i in range(9)], "doc_id long, text string")
    plans.append(simhash.simhash_components(docs)._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in plan for plan in plans) >= 5
    assert not [plan for plan in plans if "Broadcast" in plan]


def brute_force_repeats(texts, length=100):
    seen, found = set(), {}
    for doc in sorted(texts):
        text = (texts[doc] or "").encode()
        gone = set()
        for at in range(len(text) - length + 1):
            part = text[at : at + length]
            if part in seen:
                gone.update(range(at, at + length))
            seen.add(part)
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        found[doc] = (len(gone), sum(1 for i in gone if i - 1 not in gone), kept)
    return found


@pytest.mark.parametrize("crowd", [2000, 1])
def test_repeated_passages_go(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    found = by_id(repeats.remove_repeats(docs))
    expected = brute_force_repeats(TEXTS)
    got = {i: (sum(s["end"] - s["start"] for s in r["spans"]), len(r["spans"]), bytes(r["kept"])) for i, r in found.items()}
    assert got == expected
    assert got[5][2] == b"" and got[10][0] >= len(PASSAGE) and got[11][0] == 349


def test_long_repeated_strings_go(spark):
    # Random letters, made up for the test, so that many neighbouring strings share an anchor.
    letters = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz ", k=20_000))
    texts = {1: letters, 2: letters, 3: "start " + letters[5000:12_000] + " end"}
    found = by_id(repeats.remove_repeats(spark.createDataFrame(rows(texts), COLUMNS).repartition(3), 300))
    assert {i: bytes(row["kept"]) for i, row in found.items()} == {i: kept for i, (_, _, kept) in brute_force_repeats(texts, 300).items()}


def test_one_copy_of_repeated_rows_stays(spark):
    # Made-up rows: one row three times, two equal rows without an id, and two texts that share an id.
    long, other, third = ("".join(f"{word} {i * 7919 % 1000} " for i in range(60)) for word in ("alpha", "beta", "gamma"))
    rows = [(5, long)] * 3 + [(None, other)] * 2 + [(7, third), (7, third + other), (8, None), (8, None), (8, "short")]
    kept = [(row["doc_id"], bytes(row["kept"]).decode()) for row in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(text for i, text in kept if i == 5) == ["", "", long]
    # the text of the row with an id comes first, so both rows without one lose theirs
    assert [text for i, text in kept if i is None] == ["", ""]
    assert sum(len(text) for i, text in kept if i == 7) == len(third + other)
    assert sorted(text for i, text in kept if i == 8) == ["", "", "short"]


def test_shortened_texts_keep_their_columns(docs):
    short = by_id(repeats.shorten_texts(docs))
    expected = brute_force_repeats(TEXTS)
    assert {i: row["text"] for i, row in short.items()} == {i: kept[2].decode("utf-8", "ignore") for i, kept in expected.items()}
    assert short[9].asDict().keys() == docs.first().asDict().keys() and short[9]["spans"] == 1


def test_packing_keeps_every_id_once(docs):
    path = packing.word_tokenizer_path()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    placed = packing.pack_documents(docs, path, max_tokens=256).collect()
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for i, text in TEXTS.items()}
    for i, all_ids in ids.items():
        own = sorted((r for r in placed if r["doc_id"] == i), key=lambda r: r["start"])
        assert [r["start"] for r in own] == list(range(0, len(all_ids), 256))
        for r in own:
            part = b"".join(n.to_bytes(4, "little") for n in all_ids[r["start"] : r["start"] + r["length"]])
            assert r["ids_crc32"] == zlib.crc32(part) and r["doc_tokens"] == len(all_ids)
    sequences = {r["sequence_id"] for r in placed}
    assert sequences == set(range(len(sequences)))
    for sequence in sequences:
        at = 0
        for r in sorted((r for r in placed if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256


@pytest.mark.parametrize("histogram", [{1: 10_000}, {4096: 3, 1: 5}, {3000: 7, 1000: 9, 96: 20, 5: 100}, {}])
def test_strips_place_every_piece_once(histogram):
    strips = packing.pack_lengths(histogram, 4096).tolist()
    used = Counter()
    for length, count in histogram.items():
        own = [s for s in strips if s[0] == length]
        for (_, rank, each, sequence, offset), after in zip(own, [s[1] for s in own[1:]] + [count]):
            for i in range(after - rank):
                used[sequence + i // each, offset + i % each * length] += length
    total = Counter()
    for (sequence, _), length in used.items():
        total[sequence] += length
    assert sum(used.values()) == sum(n * count for n, count in histogram.items())
    assert all(size <= 4096 for size in total.values())


def test_pieces_decode_exactly_and_are_those_of_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = by_id(pieces.encode_documents(docs, path))
    assert all(row["exact"] for row in found.values()) and found[2]["ids"] == [] and found[3]["n_tokens"] == 0
    library = SentencePieceProcessor(model_file=path)
    for i, text in TEXTS.items():
        if "▁" not in (text or ""):
            assert found[i]["ids"] == library.encode(text or "")
    search = pieces.PieceModel(path).search()
    for text in [prose(3, 400), "日" * 300 + "abc" * 200, " " * 77 + "a", "a" * 900, "x  y\n\n \t z" * 50]:
        assert search.encode(" " + text) == library.encode(text)
    assert search.widest < 10 * search.longest


def test_pieces_with_probabilities_are_the_likeliest():
    letters = "abcd"
    own = {"".join(p): -0.5 - (zlib.crc32("".join(p).encode()) % 900) / 100 for n in (1, 2, 3) for p in itertools.product(letters, repeat=n)}
    table = {piece: (i, score) for i, (piece, score) in enumerate(own.items())}
    search = pieces.StreamingViterbi(table, {value: 1000 + value for value in range(256)})
    score = dict(table.values())
    for seed in range(5):
        text = "".join((letters + "é")[zlib.crc32(f"{seed} {i}".encode()) % 5] for i in range(400))
        best = [0.0]
        for end in range(1, len(text) + 1):
            ways = [best[a] + own[text[a:end]] for a in range(max(0, end - 3), end) if text[a:end] in own]
            best.append(max(ways, default=best[end - 1] + 2 * search.byte_cost))
        assert math.isclose(sum(score.get(i, search.byte_cost) for i in search.encode(text)), best[-1])


def test_bytes_that_are_no_text_are_kept(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    broken = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF20C3' AS STRING) AS text")
    assert [row["exact"] for row in pieces.encode_documents(broken, path).collect()] == [True]


def test_language_model_counts_and_probabilities(docs):
    training = docs.where("doc_id % 3 <> 0")
    found = by_id(language_model.score_texts(docs, training, rounds=4))
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [""] for i, t in TEXTS.items()}
    counts = Counter(token for i, own in tokens.items() if i % 3 for token in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0
    assert found[13]["score"] > found[13]["base_score"]


def test_class_model_is_a_distribution():
    import numpy as np

    model = language_model.ClassModel()
    model.weights += np.random.default_rng(0).standard_normal(model.weights.shape).astype(np.float32)
    assert np.allclose(np.exp(model.log_probabilities(np.arange(500))).sum(axis=1), 1, atol=1e-4)


def test_words_within_a_class_are_a_distribution_in_every_context():
    import numpy as np

    from academetrics.llm import word_context

    random_numbers = np.random.default_rng(0)
    frequencies = np.concatenate([[0], np.sort(random_numbers.zipf(1.3, 300) % 5000 + 1)[::-1]])
    classes = np.concatenate([[0], random_numbers.integers(0, 4, 300)])
    unranked = 7.5  # what words without a rank weigh in each class
    sizes = np.array([(frequencies[1:][classes[1:] == c] + word_context.SMOOTHING).sum() + unranked for c in range(4)])

    ranks = random_numbers.integers(0, 301, 20_000)
    ranks[::5] = 3
    ends = np.array([0, 1, 2, 9_000, 20_000])[1:]
    keys = word_context.feature_keys(ranks, classes[ranks], ends, 1)
    weights = word_context.WordWeights.fit(*np.unique(keys, return_counts=True), frequencies, sizes)
    group = word_context.WORD_BITS
    for context in [*np.unique(keys >> group)[::40], 77 << word_context.CLASS_BITS | 2]:
        own = np.flatnonzero(classes[1:] == context % 4) + 1
        mass = ((frequencies[own] + word_context.SMOOTHING) * 10 ** weights.shift(context << group | own)).sum()
        assert math.isclose(mass + unranked * 10 ** weights.shift(np.array([context << group]))[0], sizes[context % 4], rel_tol=1e-9)


def test_features_take_the_nearest_frequent_word():
    import numpy as np

    from academetrics.llm import word_context

    ranks, classes = np.array([5, 0, 6, 0, 0, 7, 1, 8]), np.zeros(8, np.int64)
    context = word_context.feature_keys(ranks, classes, np.array([7, 8]), 1) >> word_context.WORD_BITS + word_context.CLASS_BITS
    skip = 1 << word_context.WORD_BITS
    assert context.tolist() == [1, 5, 5 + skip, 6, 6 + skip, 0, 7, 1]


def test_word_order_counts(spark, docs):
    """Made up for the test: phrases of the training texts, and the same words in another order."""
    phrases = spark.createDataFrame([(1, "lemon trees grow near the old harbour wall"), (2, "wall harbour old the near grow trees lemon")], "doc_id long, text string")
    training = docs.select("doc_id", "text").union(phrases.where("doc_id = 1").selectExpr("doc_id", "explode(array_repeat(text, 30)) AS text"))
    found = by_id(language_model.score_texts(phrases.union(phrases), training, rounds=2).distinct())
    assert len(found) == 2 and found[1]["score"] > found[2]["score"] + 3
    assert math.isclose(found[1]["base_score"], found[2]["base_score"])


def test_shards_have_nearly_equal_bytes(spark):
    many = {i: prose(i, 20 + i * 37 % 90) for i in range(600)} | {1000: None, 1001: ""}
    found = sharding.shard_documents(spark.createDataFrame(rows(many), COLUMNS), 7).collect()
    sizes, slots = Counter(), {}
    for row in found:
        assert row["size"] == len((many[row["doc_id"]] or "").encode()) + 16
        assert row["text_crc32"] == zlib.crc32((many[row["doc_id"]] or "").encode())
        sizes[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_rows_with_one_id_can_be_split(spark):
    state = spark.range(300).selectExpr("id AS row", "CAST(NULL AS LONG) AS doc_id", "7L AS d0", "0 AS node")
    splits = spark.range(1).selectExpr("0 AS node", "0 AS axis")
    assert sharding._keyed(state, splits, 1).select("key").distinct().count() > 290


def test_empty_tables_and_repeated_rows(docs, none):
    path = packing.word_tokenizer_path()
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    operators = [
        simhash.simhash_components, repeats.remove_repeats, repeats.shorten_texts, lambda d: packing.pack_documents(d, path),
        lambda d: pieces.encode_documents(d, model), lambda d: language_model.score_texts(d, d, rounds=1),
        lambda d: sharding.shard_documents(d, 3),
    ]
    few = docs.where("doc_id < 9")
    twice = few.union(few).union(few.selectExpr("CAST(NULL AS LONG) AS doc_id", *few.columns[1:]))
    for operator in operators:
        assert operator(none).count() == 0
        assert operator(twice).count() == twice.count()


def test_digest_of_repeated_text(spark, tmp_path):
    spark.createDataFrame(rows(), COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    found = by_id(repeats.repeated_text(spark, str(tmp_path)))
    assert found[5]["kept_sha256"] == hashlib.sha256(b"").hexdigest() and found[5]["n_removed"] == len(TEXTS[5])


def test_pieces_split_before_punctuation_that_none_reaches():
    pieces_of = {piece: (i, 0.0) for i, piece in enumerate([" la", "la", ".", ",", "..", " ("])}
    assert pieces.meeting_points(pieces_of).findall(" la, (la)..\nla") == [" la", ",", " (la", ")..", "\n", "la"]
    assert pieces.meeting_points({**pieces_of, "a,": (9, 0.0)}).findall(" la, la.") == [" la,", " la", "."]


def test_texts_read_together_look_up_each_word_once():
    """The texts, with bytes that are no valid UTF-8, are made up for the test."""
    class Counted(language_model.Lexicon):
        looked_up = 0

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

    texts = [b" La mi\tla ", b"", b"\x0b\x0c", b"mi \xff\xfe la\x1cso \xc2\xa0"] * 50
    lexicon = Counted()
    entries, ends = lexicon.read(texts)
    words = list(lexicon)
    assert [[words[i] for i in part] for part in np.split(entries, ends[:-1])] == [[*text.lower().split(), b""] for text in texts]
    assert lexicon.looked_up <= len(words) + 1
