"""Operators on embeddings against brute force on small made-up vectors."""

import numpy as np
import pytest

from academetrics.llm import neighbours, vector_dedup
from academetrics.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, uid string, dim int"


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 12))
    rows = []
    for i in range(400):
        vector = centres[i % 40] * (1 + i % 3) + rng.standard_normal(12) * [0.02, 0.15, 0.5][i % 3]
        rows.append((i, [float(np.float32(x)) for x in vector], i % 40 % 4, "u", 1))
    rows += [(500 + i, rows[7][1], rows[7][2], "u", 1) for i in range(30)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 12, [nan] + [1.0] * 11, [inf] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0], [2.0, 4.0]]
    rows += [(600 + i, vector, 1, "u", 1) for i, vector in enumerate(odd)] + [(700, rows[7][1], None, "u", 1)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


def usable(rows):
    return [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]


@pytest.mark.parametrize("block", [4096, 5])
def test_links_and_components(table, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rows, df = table
    links, group = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    good = [r for r in usable(rows) if r[2] is not None]
    pairs = []
    for a in good:
        for b in good:
            if a[0] < b[0] and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1]), np.array(b[1])
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                    pairs.append((a[0], b[0]))
                    links[a[0]] += 1
                    links[b[0]] += 1
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    found = vector_dedup.near_duplicate_vectors(df).collect()
    assert {r["vec_id"]: r["n_links"] for r in found} == links
    assert {r["vec_id"]: r["component_id"] for r in found} == group
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


@pytest.mark.parametrize("factor", [1.0, 0.3])
def test_nearest_neighbours(table, monkeypatch, factor):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 150)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 8)
    rows, df = table
    found = {}
    for r in sorted(neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10, factor).collect(), key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    good, hits = usable(rows), 0
    for query in (r for r in good if r[0] % 20 == 0):
        others = [r for r in good if r[0] != query[0] and len(r[1]) == len(query[1])]
        best = sorted(others, key=lambda r: (-float((np.array(r[1]) * np.array(query[1])).sum()), r[0]))[:10]
        hits += len({r[0] for r in best} & set(found[query[0]])) / len(best)
        assert factor < 1 or found[query[0]] == [r[0] for r in best]
    assert hits >= 0.9 * len(found)


@pytest.mark.parametrize("options", [{}, {"factor": 0.3}])
def test_one_long_vector_hides_no_neighbours(spark, options):
    vectors = np.random.default_rng(8).standard_normal((3000, 16)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[40] *= 10
    df = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10, **options).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = 0
    for query in range(0, 3000, 20):
        products = vectors.astype(float) @ vectors[query].astype(float)
        products[query] = -np.inf
        hits += len(found[query] & set(np.argsort(-products)[:10].tolist()))
    assert hits >= (0.95 if options else 1) * 1500


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_dedup.near_duplicate_vectors(none).count() == 0
    assert neighbours.nearest_neighbours(none, none).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {row["node"]: row["root"] for row in connected_components(links).collect()}
    assert len({roots[i] for i in range(61)}) == 1 and roots[100] == roots[101] != roots[0]
