import numpy as np
import pytest
from pyspark.sql import functions as F

from kvartal.llm import vector_duplicates
from kvartal.llm.components import connected_components
from kvartal.llm.vector_duplicates import link_vectors
from kvartal.llm.vector_search import top_products

NAN, INF = float("nan"), float("inf")
ODD = [None, [], [0.0] * 8, [1.0, None, 0.0], [NAN] * 8, [INF] + [0.0] * 7]


def components(n, pairs):
    label = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def clustered(seed, n, spread):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, 8))
    return centres[rng.integers(0, 12, n)] + spread * rng.standard_normal((n, 8))


def table(spark, vectors, first=0):
    rows = [(first + i, None if v is None else [x if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, component_id string").repartition(4)


def test_components_of_paths_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 90)] + [(95, 94), (94, 95), (97, 97)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    expected = components(100, pairs)
    assert got == {i: expected[i] for i in {x for p in pairs for x in p} - {97}}


@pytest.mark.parametrize("spread", [0.05, 0.25, 0.45])
def test_links_match_all_pairs(spark, spread, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK", 16)
    vectors = np.concatenate([clustered(1, 300, spread), clustered(1, 20, spread)])  # 20 vectors or more occur again
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    expected = components(len(unit), np.argwhere(near).tolist())
    got = {r["vec_id"]: r for r in link_vectors(table(spark, [*vectors.tolist(), *ODD])).collect()}
    assert len(got) == len(vectors) + len(ODD)
    assert [got[i]["component_id"] for i in range(len(unit))] == expected
    assert [got[i]["n_links"] for i in range(len(unit))] == (near.sum(axis=1) - 1).tolist()
    for i in range(len(unit), len(got)):
        assert (got[i]["n_links"], got[i]["component_id"]) == (0, i)


def dense_group(seed, n, cosine, pairs):
    """Unit vectors with about this cosine to each other, and the first ``pairs`` again at 0.91."""
    rng = np.random.default_rng(seed)
    own = rng.standard_normal((n, 63))
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    vectors = np.hstack([np.full((n, 1), cosine**0.5), (1 - cosine) ** 0.5 * own])
    aside = rng.standard_normal((pairs, 64))
    aside -= (aside * vectors[:pairs]).sum(axis=1, keepdims=True) * vectors[:pairs]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    return np.concatenate([vectors, 0.91 * vectors[:pairs] + (1 - 0.91**2) ** 0.5 * aside])


@pytest.mark.parametrize("plan", [(0, 1), (4, 16)])
def test_links_inside_a_dense_group(spark, monkeypatch, plan):
    monkeypatch.setattr(vector_duplicates, "BUCKET_BLOCK", 1000)
    monkeypatch.setattr(vector_duplicates, "plan_passes", lambda *_: plan)
    vectors = dense_group(3, 6000, 0.7, 200)
    near = np.argwhere(np.triu(vectors @ vectors.T >= 0.9, 1))
    assert len(near) >= 200
    got = {r["vec_id"]: r["component_id"] for r in link_vectors(table(spark, vectors.tolist())).collect()}
    assert sum(got[a] != got[b] for a, b in near.tolist()) == 0


def test_passes_follow_the_density():
    even = np.random.default_rng(4).standard_normal((500, 64))
    even /= np.linalg.norm(even, axis=1, keepdims=True)
    linked = 1 - np.arccos(0.9) / np.pi
    for n in (10**6, 10**8):
        bits, passes = vector_duplicates.plan_passes(even, n, 0.9)
        assert bits > 0 and (1 - linked**bits) ** passes <= vector_duplicates.MISSED
    assert vector_duplicates.plan_passes(even, 1000, 0.9) == (0, 1)
    assert vector_duplicates.plan_passes(dense_group(5, 500, 0.8, 0), 10**5, 0.9) == (0, 1)


def test_links_of_an_empty_table(spark):
    assert link_vectors(table(spark, []).limit(0)).count() == 0


def best(vectors, queries, k):
    whole = np.floor(1024 * vectors).astype(np.int64)
    return {
        (q, rank + 1): (i, s)
        for q in queries
        for rank, (s, i) in enumerate(sorted(((int(whole[q] @ whole[i]), i) for i in range(len(whole)) if i != q), key=lambda x: (-x[0], x[1]))[:k])
    }


@pytest.mark.parametrize("n", [5, 3000])
def test_search_matches_brute_force(spark, n):
    vectors = clustered(2, n, 0.1)
    vectors[n // 2 :] = np.round(vectors[n // 2 :], 1)  # ties
    found = top_products(table(spark, [*vectors.tolist(), *ODD[3:], None]), F.col("vec_id") % 100 == 0)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    assert got == best(vectors, range(0, n, 100), 10)


def test_search_of_odd_tables(spark):
    assert top_products(table(spark, [None, [NAN]]), F.lit(True)).count() == 0
    short = top_products(table(spark, [[1.0], [1.0, 1.0], []]), F.col("vec_id") == 1).collect()
    assert [(r["vec_id"], r["score"]) for r in short] == [(0, 1 << 20), (2, 0)]
