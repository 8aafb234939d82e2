"""Vector searches against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from runledger.llm import ann_forest, exact_topk


def brute(vectors: np.ndarray, query: int, k: int) -> list[int]:
    scores = vectors @ vectors[query]
    return [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != query][:k]


def found(result) -> dict[int, list[int]]:
    out: dict[int, list[int]] = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


@pytest.mark.parametrize("scale", [3, 10**8])
def test_exact_search_finds_all_with_ties(spark, monkeypatch, scale):
    monkeypatch.setattr(exact_topk, "RANGE", 100)
    vectors = np.random.default_rng(1).integers(-3, 4, (350, 6)) * scale
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = found(exact_topk.top_matches(spark.createDataFrame(rows, "vec_id long, terms array<long>"), F.col("vec_id") % 20 == 0, 5))
    assert got == {q: brute(vectors, q, 5) for q in range(0, 350, 20)}


@pytest.mark.parametrize("scale", [1, 10**7])
def test_blocks_below_the_bound_are_left_out(scale):
    random = np.random.default_rng(5)
    vectors = np.sort(random.integers(0, 100, 4000))[:, None] + random.integers(0, 5, (4000, 8))
    vectors, queries = vectors * scale, random.integers(1, 9, (30, 8)) * scale
    query, at, score = exact_topk.search_blocks(queries, np.full(30, 4000), vectors, 10, block=100)
    assert len(query) < 30 * 400
    scores = queries @ vectors.T
    for q in range(30):
        tenth = np.sort(scores[q])[-10]
        assert set(at[query == q]) == set(np.flatnonzero(scores[q] >= tenth))
        assert (score[query == q] == scores[q][at[query == q]]).all()
        found = exact_topk.search_blocks(queries[q : q + 1], np.array([4000]), vectors, 10, 100, np.array([tenth + 1]))
        assert set(found[1]) == set(np.flatnonzero(scores[q] > tenth))


def test_scores_beyond_64_bits_are_refused():
    large = np.full((3, 4), 2**31)
    with pytest.raises(OverflowError):
        exact_topk.search_blocks(large, np.arange(3), large, 1)


@pytest.mark.parametrize("n", [10, 21])
def test_forest_finds_all_others_in_a_small_table(spark, n):
    vectors = np.random.default_rng(3).normal(size=(n, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    assert ann_forest.nearest(table, F.lit(True), 20).count() == n * min(n - 1, 20)


def test_forest_reaches_its_recall_and_handles_few_rows(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    got = found(ann_forest.nearest(table, F.col("vec_id") % 20 == 0, 10))
    assert np.mean([len(set(got[q]) & set(brute(vectors, q, 10))) / 10 for q in got]) >= 0.9 and len(got) == 30
    assert found(ann_forest.nearest(table.where("vec_id < 1"), F.lit(True), 10)) == {}
    assert ann_forest.nearest(table.where("false"), F.lit(True), 10).count() == 0
    assert exact_topk.top_matches(table.select("vec_id", F.col("vector").cast("array<long>").alias("terms")).where("false"), F.lit(True), 3).count() == 0


def test_clustered_vectors_need_few_leaves():
    random = np.random.default_rng(4)
    vectors = random.normal(size=(100, 32))[random.integers(0, 100, 8000)] + 0.3 * random.normal(size=(8000, 32))
    forest = ann_forest.Forest(vectors)
    forest.fit_visits(vectors, 10, 0.95)
    leaves, met, hits = forest.leaves(vectors), [], []
    for q, opened in zip(range(7, 8000, 80), forest.visits(vectors[7::80], 11)):
        seen = np.any([leaves[:, tree] == leaf for tree, leaf in opened], axis=0)
        met.append(seen.mean())
        hits.append(seen[brute(vectors, q, 10)].mean())
    assert np.mean(hits) >= 0.9 and np.mean(met) < 0.4
