"""Vector searches against all pairs."""

from __future__ import annotations

import numpy as np

from stageflow.llm.vantage import VantageTree, nearest_by_cosine
from stageflow.llm.voronoi import _parts, largest_products

SCHEMA = "vec_id long, vector array<double>, rank string"


def vectors(spark, rows):
    """`rank` is an extra column with a clashing name."""
    return spark.createDataFrame([(i, [float(x) for x in v], "x") for i, v in enumerate(rows)], SCHEMA)


def expected(scores, queries, k):
    out = []
    for q in queries:
        others = sorted((i for i in range(len(scores)) if i != q), key=lambda i: (-scores[q][i], i))[:k]
        out += [(q, n + 1, i, scores[q][i]) for n, i in enumerate(others)]
    return out


def test_products_match_all_pairs(spark, monkeypatch):
    # Small limits, so that groups, blocks and parts are all used.
    monkeypatch.setattr("stageflow.llm.voronoi.QUERIES_TOGETHER", 8)
    monkeypatch.setattr("stageflow.llm.voronoi.VECTORS_TOGETHER", 100)
    rows = np.random.default_rng(0).integers(-9, 9, (400, 6)) + 40 * np.eye(6, dtype=int)[np.arange(400) % 6]
    rows[50:250] = rows[50]
    table = vectors(spark, rows)
    found = largest_products(table, table.where("vec_id % 5 = 0"), k=7)
    assert sorted(map(tuple, found.collect())) == expected((rows @ rows.T).tolist(), range(0, 400, 5), 7)


def test_products_of_few_and_huge_vectors(spark):
    table = vectors(spark, [[2**40, 1], [2**20], [0, 3]])
    found = sorted(map(tuple, largest_products(table, table).collect()))
    assert found == [(0, 1, 1, 2**60), (0, 2, 2, 3), (1, 1, 0, 2**60), (1, 2, 2, 0), (2, 1, 0, 3), (2, 2, 1, 0)]
    assert largest_products(table.limit(0), table.limit(0)).count() == 0


def test_factor_one_is_exact_and_recall_is_high(spark, monkeypatch):
    monkeypatch.setattr("stageflow.llm.vantage.SHARD", 900)
    monkeypatch.setattr("stageflow.llm.vantage.LEAF", 16)
    rows = np.random.default_rng(1).normal(size=(2000, 8))
    rows[100:110] = rows[100]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    table = vectors(spark, rows)
    queries = table.where("vec_id % 20 = 0")
    true = {(q, i) for q, _, i, _ in expected((unit @ unit.T).round(12).tolist(), range(0, 2000, 20), 5)}
    exact = nearest_by_cosine(table, queries, factor=1).collect()
    assert {(r["query_id"], r["vec_id"]) for r in exact} == true
    found = {(r["query_id"], r["vec_id"]) for r in nearest_by_cosine(table, queries).collect()}
    assert len(found & true) >= 0.9 * len(true)
    assert nearest_by_cosine(table.limit(0), table.limit(0)).count() == 0


def test_clustered_queries_visit_few_shards(spark, monkeypatch):
    monkeypatch.setattr("stageflow.llm.vantage.SHARD", 100)
    monkeypatch.setattr("stageflow.llm.vantage.LEAF", 8)
    # Clusters far apart, one of them a group of equal vectors larger than a shard.
    random = np.random.default_rng(2)
    rows = random.normal(size=(20, 16))[np.arange(2000) % 20] + 0.01 * random.normal(size=(2000, 16))
    rows[:500] = rows[0]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    table = vectors(spark, rows)
    found = nearest_by_cosine(table, table.where("vec_id % 50 = 0"), factor=1)
    true = expected((unit @ unit.T).round(9).tolist(), range(0, 2000, 50), 5)
    scores = {(r["query_id"], r["rank"]): round(r["score"], 9) for r in found.collect()}
    assert scores == {(q, rank): score for q, rank, _, score in true}

    tree = VantageTree(unit[500:], 16)
    visited, _ = tree.touched(unit[500:], tree.search(unit[500:], 6, 1)[1][:, -1])
    assert len(visited) < 0.25 * len(tree.leaves) * 1500


def test_parts_hold_bounded_numbers_of_vectors(monkeypatch):
    monkeypatch.setattr("stageflow.llm.voronoi.VECTORS_TOGETHER", 10)
    parts = _parts([(1, 0, 3), (0, 2, 4), (0, 3, 5), (1, 4, 35), (1, 5, 1)])
    assert parts.to_numpy().tolist() == [[0, 2, 0, 1], [0, 3, 0, 1], [1, 0, 1, 1], [1, 4, 2, 4], [1, 5, 6, 1]]
