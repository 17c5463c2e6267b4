"""The corpus pipeline on a small made-up table with odd rows."""

import itertools
import random

import corpus_pipeline

WORDS = ["".join(parts) for parts in itertools.product("ka lo mi ten ra su po vel".split(), repeat=3)]


def text(i: int) -> list[str]:
    return random.Random(i).choices(WORDS, k=60)


def test_pipeline_keeps_what_it_should(spark, tmp_path):
    docs, labels = [], []
    for i in range(600):
        words = text(i)
        bad, rude = i % 4 == 0, i % 5 == 0
        words = [f"{word}$$$" for word in words] if bad else words
        if rude:
            words[i % 50] = "stupid"
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(not bad), int(rude)))
    good = " ".join(text(1001))
    docs += [(1001, good, "x"), (1001, good, "x"), (1002, good + " po", "x"), (1003, None, "x"), (1004, "", "x"), (None, " ".join(text(1005)), "x")]
    spark.createDataFrame(docs, "doc_id long, text string, sequence_id string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {row["doc_id"] for row in packed if row["doc_tokens"] > 60}
    clean = {i for i in range(600) if i % 4 and i % 5}
    assert len(left & clean) > 0.95 * len(clean) and len(left & set(range(600)) - clean) < 5
    assert {1001, None} <= left and 1002 not in {row["doc_id"] for row in packed}
    # of the repeated row one copy keeps its text; the other is left with its end token
    assert sorted(row["doc_tokens"] > 1 for row in packed if row["doc_id"] == 1001) == [False, True]
