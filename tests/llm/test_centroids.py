from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pytest

from runledger.llm.centroids import cluster_vectors, distances, embedding_clusters, encode


def brute_force(vectors: dict[int, list[int]], clusters: int, rounds: int, seed: int):
    """``{vec_id: (cluster, distance)}`` and the centroids, in plain integers."""
    drawn = sorted(vectors, key=lambda i: sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]
    centroids = [list(vectors[i]) for i in drawn]
    for last in [False] * rounds + [True]:
        found = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in vectors.items()}
        for n in range(0 if last else len(centroids)):
            members = [vectors[i] for i in vectors if found[i][1] == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return {i: (n, distance) for i, (distance, n) in found.items()}, centroids


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embedding_clusters_equal_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    given = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()}
    kept = {
        i: [int(np.floor(256 * float(x))) for x in v] for i, v in given.items()
        if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)
    }
    want, centroids = brute_force(kept, 40, 5, 2)
    rows = embedding_clusters(spark, root).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in rows} == want and len(rows) == len(want)
    for r in rows:
        assert r["cluster_inertia"] == sum(d for c, d in want.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for _, d in want.values())
        assert r["centroid_sha256"] == sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_encoding_loses_nothing():
    few, many = np.random.default_rng(1).integers(-3, 4, (4, 8)), np.random.default_rng(2).integers(-900, 900, (500, 8))
    for vectors in (np.repeat(few, 200, axis=0), many, many[:1]):
        blocks = encode(vectors)
        assert (np.hstack([entries[codes] for entries, codes in blocks]) == vectors).all()
        assert (distances(blocks, many[:7]) == ((vectors[:, None] - many[:7]) ** 2).sum(axis=2)).all()
    assert len(encode(np.repeat(few, 200, axis=0))) == 1  # repeated vectors become one block of four entries


def test_odd_vectors(spark):
    """Ties, repeated vectors and ids, nulls, other lengths, fewer vectors than clusters, and columns of the result's names."""
    vectors = {i: [i % 3, -(i % 3), 5] for i in range(30)}
    odd = [(90, None), (91, []), (92, [1, 2]), (93, [1, None, 2]), (94, [1, 2, 3, 4])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, terms array<long>").selectExpr("*", "'x' AS cluster", "0 AS distance")
    for clusters in (4, 50):
        found = cluster_vectors(rows.repartition(3), 3, clusters, 3, seed=7)
        want, centroids = brute_force(vectors, clusters, 3, 7)
        assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.vectors.collect()} == want
        assert found.centroids == centroids
    twice = cluster_vectors(rows.where("vec_id = 1").unionByName(rows.where("vec_id = 1")), 3, 2, 1)
    assert [tuple(r) for r in twice.vectors.collect()] == [(1, 0, 0)] * 2
    none = cluster_vectors(rows.where("vec_id > 89"), 3, 4, 2)
    assert none.vectors.count() == 0 and none.centroids == []


def test_too_large_components_are_an_error(spark):
    rows = spark.createDataFrame([(1, [2**40, 0]), (2, [0, 0])], "vec_id long, terms array<long>")
    with pytest.raises(Exception, match="do not fit 64 bits"):
        cluster_vectors(rows, 2, 2, 1)
