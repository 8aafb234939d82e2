"""Approximate nearest neighbours by inner product, through a forest of random-projection trees.

The trees are grown on a bounded sample; every vector is then filed in one leaf of each tree. A
query walks all trees through one shared priority queue, nearest side first, until it has visited
enough leaves, and the vectors there are scored exactly. How many leaves are enough is measured on the
sample: so many that the asked share of true neighbours is met. Clustered vectors need far fewer than even ones.

To find large inner products and not just near directions, vectors get one more component that
makes them equally long; a query's is zero.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.llm.vectors import highest, matrix, usable
from runledger.operators.sequence import dense_index
from runledger.workspace import materialize

TREES, DEPTH, SAMPLE = 6, 6, 20_000
RECALL, MEASURED = 0.95, 256
CHUNK = 8192
FOUND = "query_row long, query_id long, vec_id long, row_index long, score double"


class Forest:
    """Complete trees of ``DEPTH`` levels. Node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 7):
        self.width, self.depth = sample.shape[1], depth
        self.longest = float(np.sqrt((sample**2).sum(axis=1).max(initial=0)))
        random = np.random.default_rng(seed)
        drawn, sample = sample, self.lifted(sample)
        inner = 2**depth - 1
        self.normals, self.cuts = np.zeros((trees, inner, self.width + 1)), np.zeros((trees, inner))
        for tree in range(trees):
            held = {0: np.arange(len(sample))}
            for node in range(inner):
                here = held.pop(node)
                a, b = sample[random.choice(here, 2)] if len(here) else np.zeros((2, self.width + 1))
                normal = a - b if (a != b).any() else random.normal(size=self.width + 1)
                normal /= np.linalg.norm(normal)
                side = sample[here] @ normal
                cut = np.median(side) if len(here) else 0.0
                self.normals[tree, node], self.cuts[tree, node] = normal, cut
                held[2 * node + 1], held[2 * node + 2] = here[side <= cut], here[side > cut]
        self.sizes = [np.bincount(leaf, minlength=2 * inner + 1).tolist() for leaf in self.leaves(drawn).T]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        vectors = self.lifted(vectors)
        node = np.zeros((len(vectors), len(self.cuts)), np.int64)
        for tree, (normals, cuts) in enumerate(zip(self.normals, self.cuts)):
            side = vectors @ normals.T > cuts
            for _ in range(self.depth):
                node[:, tree] = 2 * node[:, tree] + 1 + side[np.arange(len(vectors)), node[:, tree]]
        return node

    def fit_visits(self, sample: np.ndarray, k: int, recall: float) -> None:
        """Set ``wanted``, the leaves to open for ``recall`` of the ``k`` nearest, measured on up to ``MEASURED`` of the sample."""
        self.wanted = len(self.cuts) * (self.cuts.shape[1] + 1)
        asked = np.arange(0, len(sample), -(-len(sample) // MEASURED) or 1)
        if len(sample) <= k + 1:
            return
        scores = sample[asked] @ sample.T
        scores[np.arange(len(asked)), asked] = -np.inf
        near, leaves, turns = np.argpartition(scores, -k, axis=1)[:, -k:], self.leaves(sample), []
        for opened, found in zip(self.visits(sample[asked], 0), near):
            turn = np.zeros((len(self.cuts), 2 * self.cuts.shape[1] + 1), np.int64)
            turn[tuple(np.array(opened).T)] = np.arange(1, len(opened) + 1)
            turns.append(turn[np.arange(len(self.cuts)), leaves[found]].min(axis=1))
        self.wanted = int(np.quantile(np.concatenate(turns), recall, method="higher"))

    def visits(self, queries: np.ndarray, least: int) -> list[list[tuple[int, int]]]:
        """For each query the ``(tree, leaf)`` pairs it opens, nearest first over all trees: ``wanted`` at least.

        It goes on until the leaves of one tree, which have no vector in common, hold ``least`` of the sample.
        """
        margins = np.einsum("qd,tnd->qtn", np.column_stack([queries, np.zeros(len(queries))]), self.normals) - self.cuts
        inner = self.cuts.shape[1]
        out = []
        for margin in margins:
            margin = margin.tolist()
            queue, opened = [(0.0, tree, 0) for tree in range(len(margin))], []
            met = [0] * len(margin)
            while queue and (len(opened) < self.wanted or max(met) < least):
                far, tree, node = heapq.heappop(queue)
                if node >= inner:
                    opened.append((tree, node))
                    met[tree] += self.sizes[tree][node]
                    continue
                side = margin[tree][node]
                heapq.heappush(queue, (max(far, side), tree, 2 * node + 1))
                heapq.heappush(queue, (max(far, -side), tree, 2 * node + 2))
            out.append(opened)
        return out


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products, summed in component order, so that equal vectors get equal scores."""
    out = np.zeros((len(queries), len(vectors)))
    columns = np.ascontiguousarray(vectors.T)
    for start in range(0, len(queries), 16):
        part = out[start : start + 16]
        for q, v in zip(queries[start : start + 16].T, columns):
            part += q[:, None] * v
    return out


def _file(forest: Forest, k: int):
    """A row per vector and tree, and a row per query and visited leaf; the query itself is one vector it meets."""
    def run(batches):
        for batch in batches:
            vectors = matrix(batch.column("vector"), forest.width)
            filed = forest.leaves(vectors)
            asks = np.flatnonzero(batch.column("asks").to_numpy(zero_copy_only=False))
            opened = forest.visits(vectors[asks], k + 1)
            rows = np.concatenate([np.repeat(np.arange(len(filed)), filed.shape[1]), np.repeat(asks, [len(o) for o in opened])])
            where = np.array([p for o in opened for p in o], np.int64).reshape(-1, 2)
            kept = batch.select(["vec_id", "row_index", "vector"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([np.tile(np.arange(filed.shape[1]), len(filed)), where[:, 0]])),
                    pa.array(np.concatenate([filed.ravel(), where[:, 1]])),
                    pa.array(np.arange(len(rows)) >= filed.size), *kept.columns,
                ],
                ["tree", "leaf", "is_query", "vec_id", "row_index", "vector"],
            )
    return run


def _rerank(k: int):
    def run(table: pa.Table) -> pa.Table:
        asked = table.column("is_query").to_numpy()
        vectors, rows, ids = matrix(table.column("vector")), table.column("row_index").to_numpy(), table.column("vec_id").to_numpy()
        stored, row, vec_id = vectors[~asked], rows[~asked], ids[~asked]
        parts = [[np.empty(0, np.int64)] * 4 + [np.empty(0)]]
        questions = np.flatnonzero(asked) if len(stored) else []
        for start in range(0, len(questions), 256):
            some = questions[start : start + 256]
            scores = inner_products(vectors[some], stored)
            scores[rows[some][:, None] == row] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k, None] if len(row) > k else -np.inf
            query, at = np.nonzero((scores >= least) & (scores > -np.inf))
            top = highest(query, scores[query, at], row[at], k)
            query, at = query[top], at[top]
            parts.append([rows[some][query], ids[some][query], vec_id[at], row[at], scores[query, at]])
        names = ("query_row", "query_id", "vec_id", "row_index", "score")
        return pa.table({n: np.concatenate(p) for n, p in zip(names, zip(*parts))})
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int, recall: float = RECALL) -> DataFrame:
    """Each query's ``k`` nearest vectors found: ``query_id, rank, vec_id, score`` (the inner product).

    ``vectors`` needs ``vec_id`` and ``vector`` (an array of finite doubles, not all zero); queries are
    the rows for which ``is_query`` holds, and a query finds every row but itself. Ties go to the
    smaller ``vec_id``. About a share of ``recall`` of the true neighbours is found. The forest is fitted on
about ``SAMPLE`` vectors and files all of them. A leaf is
    scored in chunks of about ``CHUNK`` vectors, however many equal vectors it holds.
    """
    source = vectors.select("vec_id", "vector", is_query.alias("asks"))
    numbered = dense_index(source, [F.col("vec_id"), F.col("vector")])
    n = numbered.count()
    drawn = numbered.where(F.pmod(F.xxhash64("row_index"), F.lit(max(n, 1))) < SAMPLE).orderBy("row_index").select("vector")
    sample = matrix(drawn.toArrow().column("vector"))
    forest = Forest(sample)
    forest.fit_visits(sample, k, recall)
    filed = materialize(numbered.mapInArrow(
        _file(forest, k), "tree long, leaf long, is_query boolean, vec_id long, row_index long, vector array<double>"
    ), vectors.sparkSession, "filed")
    # One row per leaf: how many chunks its vectors fill. A query meets every chunk of a leaf it opens.
    leaves = filed.where(~F.col("is_query")).groupBy("tree", "leaf").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
    own = F.array(F.pmod(F.xxhash64("row_index"), F.col("chunks")))
    dealt = filed.join(F.broadcast(leaves), ["tree", "leaf"]).withColumn(
        "chunk", F.explode(F.when(F.col("is_query"), every).otherwise(own))
    )
    found = dealt.groupBy("tree", "leaf", "chunk").applyInArrow(_rerank(k), FOUND).distinct()
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "row_index")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return nearest(vectors.where(F.exists("vector", lambda x: x != 0)), F.col("vec_id") % 20 == 0, 20)
