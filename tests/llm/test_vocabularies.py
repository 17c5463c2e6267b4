"""Alignment of tokenizers, spelling variants and token files against plain versions."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from academetrics.llm import alignment, spelling, token_files
from academetrics.llm.chunks import byte_vocabulary
from academetrics.llm.perfect_hash import PerfectHash

# Made-up texts with white space, signs and scripts that tokenizers treat in their own way.
ODD = [
    "a  b", "  x", "x ", "tab\there", "a\r\nb;\r c", "it's 5's 'tis ','s", "x² m²n 5².", "▁lit a▁b", "é é \x00 \x1c!\x1d?", "\n\n  foo\n bar \n",
    "日本語 テキスト　全角 x", "<|endoftext|> </s> <s> <0x41>", " ", "\n", "a🙂🙂 x", "_a_ __b a_b", "don't 'quoted' \"q\" ...", "½ ½'s", None, "",
    "the same words here", "the same words here", "the same\nwords there " * 40,
]


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 % 101, text, "x") for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)


def test_numbers_are_minimal_and_perfect():
    for size in (0, 1, 2, 1000, 50_000):
        keys = np.unique(np.random.default_rng(size).integers(0, 1 << 62, size))
        number = PerfectHash.from_bytes(PerfectHash(keys).to_bytes())
        assert sorted(number(keys).tolist()) == list(range(len(keys)))


def plain_alignment(texts):
    a = Tokenizer.from_file(folder("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=folder("piece_bpe_32k.model"))
    a_bytes = byte_vocabulary(folder("byte_bpe_50k.tiktoken"))[1]
    links, found = [], []
    for text in texts:
        whole = f" {text}".encode() if text else b""
        a_ids = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b_ids = b.encode(text or "")
        b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if b"".join(b_parts) != whole:
            a_ids, b_ids, b_parts = [], [], []
        owners = [[k for k, part in enumerate(parts) for _ in part] for parts in ([a_bytes[i] for i in a_ids], b_parts)]
        pairs = sorted(set(zip(*owners)))  # tokens that share a byte
        groups, left = [], ([], [])
        for at, pair in enumerate(pairs):
            for side, k in zip(left, pair):
                if k not in side:
                    side.append(k)
            if at + 1 == len(pairs) or all(k != later for k, later in zip(pair, pairs[at + 1])):
                groups.append(",".join(str(a_ids[k]) for k in left[0]) + "|" + ",".join(str(b_ids[k]) for k in left[1]))
                left = ([], [])
        links.append([(a_ids[i], b_ids[j]) for i, j in pairs])
        found.append((len(a_ids), len(b_ids), len(groups), len(pairs), ";".join(groups)))
    counts = Counter(link for own in links for link in set(own))
    best = {a_id: max(n for (other, _), n in counts.items() if other == a_id) for a_id, _ in counts}
    return [(*f[:4], sum(counts[k] == best[k[0]] for k in own), sum(counts[k] for k in own), f[4]) for f, own in zip(found, links)]


def test_alignment(spark, docs, tmp_path):
    paths = folder("byte_bpe_50k.tiktoken"), folder("piece_bpe_32k.model")
    got = {row["doc_id"]: tuple(row)[1:] for row in alignment.align_documents(docs, *paths).collect()}
    assert got == {i * 3 % 101: row for i, row in enumerate(plain_alignment(ODD))}
    assert alignment.align_documents(docs.limit(0), *paths).collect() == []
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    digests = {row["doc_id"]: row["groups_sha256"] for row in alignment.align_document_table(spark, str(tmp_path)).collect()}
    assert digests == {i: row[6] and hashlib.sha256(row[6].encode()).hexdigest() for i, row in got.items()}


def one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    cuts = [longer[:i] + longer[i + 1 :] for i in range(len(longer))]
    if len(a) != len(b):
        return shorter in cuts
    return sum(x != y for x, y in zip(a, b)) == 1


@settings(max_examples=60, deadline=None)
@given(st.sets(st.text("ab", max_size=6), min_size=1, max_size=40))
def test_scan_of_a_sorted_list(endings):
    words = sorted(b"xyz" + ending.encode() for ending in endings)
    query, found = spelling.near_in_list(words, 3)
    expected = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_edit(a, b)}
    assert len(query) == len(expected) and set(zip(query.tolist(), found.tolist())) == expected


def test_spelling_variants(spark):
    counts = {"colour": 200, "color": 900, "colours": 30, "coloour": 3, "kolour": 39, "zzzzzz": 7, "señora": 50, "senora": 5, "ab": 9, "abc": 1, "colur": 40, "÷÷÷": 1}
    rows = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    assert rows == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert rows["coloour"][:2] == ("colour", "colour") and rows["colours"][1] == "colour"
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_and_slips_are_counted(spark):
    texts = [(i, f"Ünder the Árbol número {i} isn't ÷×x ÀB") for i in range(300)] + [(None, "Null id"), (7, None), (8, "")]
    expected: Counter = Counter()
    for doc, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            mark = zlib.crc32(f"{'' if doc is None else doc}:{word}".encode())
            expected[word[: mark % len(word)] + word[mark % len(word) + 1 :] if mark % 19 == 0 else word] += 1
    got = spelling.count_words(spark.createDataFrame(texts, "doc_id long, text string").repartition(4), slip_every=19).collect()
    assert {row["word"]: row["n"] for row in got} == expected


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_round_trip(spark, tmp_path, end_id):
    rows = [*((i * 7 - 40, text) for i, text in enumerate(ODD)), (None, "no id"), (9, "first of two"), (9, "first of two"), (-(1 << 63), "lowest")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    store = token_files.TokenStore(spark, str(tmp_path / "store"))
    store.write(docs, folder("byte_bpe_50k.tiktoken"), end_id, file_bytes=200)
    tokenizer = Tokenizer.from_file(folder("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id] for i, text in rows}
    assert store.places.select("file").distinct().count() > 2
    for doc in (-40, 9, None, -(1 << 63), 44):
        assert store.read(doc).tolist() == ids[doc]
    assert store.read(10) is None
    assert store.places.count() == len(rows)
    found = {row["doc_id"]: row["n_tokens"] for row in token_files.find_documents(store.index, docs.select("doc_id").union(spark.range(1000, 1005).toDF("doc_id"))).collect()}
    assert found == {i: len(own) for i, own in ids.items()}


def test_an_end_that_the_files_cannot_use_is_refused(docs, tmp_path):
    with pytest.raises(ValueError, match="above 127"):
        token_files.write_token_files(docs, folder("byte_bpe_50k.tiktoken"), str(tmp_path / "x"), end_id=200)


def test_stored_documents_in_token_files(spark, tmp_path):
    rows = [(5, "b c"), (1, "a"), (9, None), (9, "twice")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted((r["doc_id"], r["start"], r["n_tokens"]) for r in token_files.documents_in_token_files(spark, str(tmp_path)).collect())
    assert [row[0] for row in got] == [1, 5, 9, 9] and got[:2] == [(1, 0, 2), (5, 2, 3)]
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert token_files.documents_in_token_files(spark, str(tmp_path / "none")).collect() == []
