"""Text classifiers: held-out accuracy on made-up labelled texts."""

import itertools
import time
import zlib

import numpy as np
import pytest

from academetrics.llm import labelled, quality, toxicity

SYLLABLES = "ka lo mi ten ra su po vel dor in an es".split()


def text(i: int, words: int = 60) -> list[str]:
    return ["".join(SYLLABLES[(i * 13 + j * 7 + k * (i + j)) % 12] for k in range(1 + (i + j) % 3)) for j in range(words)]


@pytest.fixture(scope="module")
def tables(spark):
    """Made up for the test: bad texts carry symbols after words, toxic ones a rude word, sometimes disguised."""
    docs, labels = [(9001, None), (9002, "")], []
    for i in range(900):
        words = text(i)
        bad, rude = i % 4 == 0, i % 5 == 0
        if bad:
            words = [word + "$$$" for word in words]
        if rude:
            words[i % 50] = "stupid" if i % 3 else "idiot"
        docs.append((i, " ".join(words)))
        labels.append((i, int(not bad), int(rude)))
    return spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS score"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def accuracy(scored, labels, column):
    wanted = {row["doc_id"]: row[column] for row in labels.collect()}
    rows = {row["doc_id"]: row for row in scored.collect()}
    assert all(0 <= row["score"] <= 1 for row in rows.values()) and {9001, 9002} <= rows.keys()
    assert all(row["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, row in rows.items())
    held = [i for i in wanted if rows[i]["held_out"]]
    return sum(rows[i]["predicted"] == wanted[i] for i in held) / len(held)


def test_quality(tables):
    assert accuracy(quality.score_quality(*tables), tables[1], "quality") > 0.95
    kept = quality.keep_good_texts(*tables)
    assert kept.columns == tables[0].columns and 600 < kept.count() < 720


def test_toxicity(tables):
    assert accuracy(toxicity.score_toxicity(*tables), tables[1], "toxic") > 0.97


def test_toxicity_learns_from_every_labelled_text(spark):
    """Made up for the test: a rude word in 40 of 13,000 texts has a weight all the same."""
    rude = [i for i in range(13_000) if zlib.crc32(str(i).encode()) % 5][:40]
    docs = spark.createDataFrame([(i, f"kalo {'zorbag' if i in rude else 'stupid' if i % 2 else 'miten'}") for i in range(13_000)] + [(20_000, "kalo zorbag")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in rude or i % 2)) for i in range(13_000)], "doc_id long, toxic int")
    texts = labelled.labelled_texts(docs, labels, "toxic")
    assert texts.count() == sum(zlib.crc32(str(i).encode()) % 5 > 0 for i in range(13_000))
    scored = {row["doc_id"]: row["predicted"] for row in toxicity.score_toxicity(docs, labels).where("doc_id >= 12998").collect()}
    assert scored == {12998: 0, 12999: 1, 20_000: 1}


def test_labels_are_merged_at_any_size(tables):
    plan = labelled.labelled_texts(*tables, "toxic")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_calibration_of_a_table_equals_that_of_arrays(spark):
    rows = [(int(i % 7 > i % 3), float(i % 5), float(i % 3), 1.0) for i in range(200)]
    table = np.array(rows)
    wanted = labelled.calibrate(table[:, 1:], table[:, 0], 0.2)
    got = labelled.calibrate_table(spark.createDataFrame(rows, "label long, a double, b double, c double"), ["a", "b", "c"], 0.2)
    assert np.allclose(got.weights, wanted.weights, atol=1e-6)


def test_disguised_words_are_caught(spark, tables):
    docs, labels = tables
    disguised = {1: "1d10t", 2: "i d i o t", 3: "idiooot", 4: "$tupid", 5: "s.t.u.p.i.d", 6: "kalo"}
    more = spark.createDataFrame([(9100 + i, " ".join([*text(i), word, *text(i + 1)])) for i, word in disguised.items()], "doc_id long, text string")
    scored = {row["doc_id"]: row["predicted"] for row in toxicity.score_toxicity(docs.drop("score").union(more), labels).collect()}
    assert [scored[9100 + i] for i in disguised] == [1, 1, 1, 1, 1, 0]


def test_long_runs_take_no_time():
    restorer = toxicity.Restorer(toxicity.trigram_counts(iter(["stupid idiot introduction"])))
    words = toxicity.WordWeights(restorer, {"idiot$": 5.0})
    started = time.process_time()
    for symbol in ".-$_(!":
        run = symbol * 100_000
        for text in (f"introduction{run}5", run, f"{run}a", f"a{run}", f"{'.-' * 50_000}a{'$.' * 50_000}"):
            words.heaviest(text)
            toxicity.trigram_counts(iter([text]))
    assert len(words.heaviest("a " * 50_000 + "b c " * 20_000)) == 3
    assert time.process_time() - started < 20


def test_edges_of_words():
    edges = {"(word)": "(word", "...word...": "word", "$tupid!!!": "$tupid", "a$$": "a$$", "a$$$": "a", "word,": "word", "?": "", "c++": "c++"}
    assert {word: toxicity.without_edges(word) for word in edges} == edges


def test_restoring_finds_the_cheapest_reading():
    """The Viterbi reading costs no more than any other reading of a short word."""
    restorer = toxicity.Restorer(toxicity.trigram_counts(iter(["stupid idiot still soil list silo tool loot toil"])))

    def cost(reading: str, extra: float) -> float:
        context = "  "
        for letter in reading + " ":
            extra += restorer._cost(context, letter)
            context = context[1] + letter
        return extra

    for word in ("5t1ll", "1d10t", "t00l", "$01l", "s1l0"):
        options = list(restorer._readings(word))
        readings = [("".join(r for r, _ in choice), sum(c for _, c in choice)) for choice in itertools.product(*options)]
        best = min(readings, key=lambda reading: cost(*reading))[0]
        assert restorer.restore(word) == best.strip()


@pytest.mark.parametrize("score", [quality.score_quality, toxicity.score_toxicity])
def test_without_labels_or_rows(tables, score):
    docs, labels = tables
    assert score(docs.limit(0), labels).count() == 0
    assert {row["score"] for row in score(docs.limit(5), labels.limit(0)).collect()} == {0.5}
    twice = docs.limit(5).union(docs.limit(5)).selectExpr("IF(doc_id % 2 = 0, NULL, doc_id) AS doc_id", "text")
    assert score(twice, labels.union(labels)).count() == 10
