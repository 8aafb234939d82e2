"""Exact top-k inner-product search over integer vectors, pruned block by block.

Vectors are numbered in id order and cut into blocks of consecutive vectors. A block keeps the
greatest and least weight of each term, which bound any score in it. A query visits blocks in
order of that bound, scores them through their forward index (the block's vectors, whole), and
stops once the bound is below its k-th best score. It begins with the blocks around its own place and
carries the k-th best score found there to all others, which then return only what may still count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.llm.vectors import highest, matrix, usable
from runledger.operators.sequence import dense_index
from runledger.workspace import materialize

BLOCK, RANGE, QUERIES = 512, 8192, 4096
FOUND = "query_row long, query_id long, vec_id long, row_index long, score long"
LOWEST = np.iinfo(np.int64).min


def search_blocks(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, k: int, block: int = BLOCK, least_score=LOWEST):
    """``(query, vector, score)`` arrays that hold each query's ``k`` best scores and all ties with the last.

    ``own`` is the place of each query among ``vectors``, which it must not find, or a place outside.
    Scores below ``least_score`` (one for all or one for each query) are left out. A score beyond 64 bits
    raises an ``OverflowError``.
    """
    rough_queries, rough_vectors = queries.astype(np.float64), vectors.astype(np.float64)
    reach = np.abs(rough_queries).max(initial=0) * np.abs(rough_vectors).max(initial=0) * queries.shape[1]
    small = reach < 2**53
    if small:
        queries, vectors = rough_queries, rough_vectors
    kind, lowest = (np.float64, -np.inf) if small else (np.int64, LOWEST)
    starts = np.arange(0, len(vectors), block)
    most, least = np.maximum.reduceat(rough_vectors, starts), np.minimum.reduceat(rough_vectors, starts)
    bounds = np.maximum(rough_queries, 0) @ most.T + np.minimum(rough_queries, 0) @ least.T
    bounds += 0 if small else reach * queries.shape[1] * 1e-15  # more than rounding can take away
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.empty((len(queries), k), kind)
    best[:] = np.reshape(least_score, (-1, 1))
    found = []
    for step in range(len(starts)):
        at = order[:, step]
        open_ = bounds[np.arange(len(queries)), at] >= best[:, 0]
        if not open_.any():
            break
        for b in np.unique(at[open_]):
            asked = np.flatnonzero(open_ & (at == b))
            scores = queries[asked] @ vectors[starts[b] : starts[b] + block].T
            place = own[asked] - starts[b]
            inside = np.flatnonzero((place >= 0) & (place < scores.shape[1]))
            if not small:
                rough = rough_queries[asked] @ rough_vectors[starts[b] : starts[b] + block].T
                rough[inside, place[inside]] = 0
                if np.abs(rough).max() >= 2.0**63:
                    raise OverflowError("inner products of these vectors exceed 64 bits")
            scores[inside, place[inside]] = lowest
            both = np.concatenate([best[asked], scores], axis=1)
            best[asked] = np.sort(np.partition(both, both.shape[1] - k, axis=1)[:, -k:], axis=1)
            row, column = np.nonzero((scores >= best[asked, :1]) & (scores > lowest))
            found.append((asked[row], column + starts[b], scores[row, column]))
    query, vector, score = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3
    keep = score >= best[query, 0]
    return query[keep], vector[keep], score[keep].astype(np.int64)


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        asked = table.column("is_query").to_numpy()
        terms, rows, ids = matrix(table.column("terms")), table.column("row_index").to_numpy(), table.column("vec_id").to_numpy()
        order = np.argsort(rows[~asked], kind="stable")
        vectors, row, vec_id = terms[~asked][order], rows[~asked][order], ids[~asked][order]
        if not len(vectors) or not asked.any():
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_row", "query_id", "vec_id", "row_index", "score")})
        own = np.searchsorted(row, rows[asked])
        own[(own < len(row)) & (row[np.minimum(own, len(row) - 1)] != rows[asked])] = len(row)
        least_score = table.column("least_score").to_numpy()[asked]
        query, at, score = search_blocks(terms[asked], own, vectors, k, least_score=least_score)
        top = highest(query, score, row[at], k)
        query, at = query[top], at[top]
        return pa.table({
            "query_row": rows[asked][query], "query_id": ids[asked][query], "vec_id": vec_id[at],
            "row_index": row[at], "score": score[top],
        })
    return run


def _found_elsewhere(stored: DataFrame, asked: DataFrame, near: DataFrame, k: int, ranges: int, groups: int) -> DataFrame:
    """What queries find outside their own range that is no worse than the ``k`` matches ``near`` them."""
    reached = near.groupBy(F.col("query_row").alias("row_index")).agg(
        F.when(F.count("*") == k, F.min("score")).otherwise(LOWEST).alias("least_score")
    )
    parts = F.sequence(F.lit(0), F.lit(ranges - 1)).cast("array<long>")
    sent = asked.drop("least_score").join(reached, "row_index", "left").fillna(LOWEST, "least_score").withColumn(
        "part", F.explode(F.array_remove(parts, F.col("part")))
    ).withColumn("group", F.pmod(F.xxhash64("row_index"), F.lit(groups)).cast("int"))
    dealt = stored.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return dealt.unionByName(sent).groupBy("part", "group").applyInArrow(_search(k), FOUND)


def top_matches(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id, rank, vec_id, score``.

    ``vectors`` needs ``vec_id`` and ``terms`` (an array of long); a shorter vector counts as ending
    in zeros. Queries are the rows for which ``is_query`` holds. A query finds every row but itself, so
    a repeated id is a query and a result each time. Ties go to the smaller ``vec_id``. A task compares
    at most ``RANGE`` vectors with their own queries, or with about ``QUERIES`` others.
    """
    numbered = dense_index(vectors.select("vec_id", "terms", is_query.alias("asks")), [F.col("vec_id"), F.col("terms")])
    n, asking = numbered.agg(F.count("*"), F.count_if("asks")).first()
    ranges, groups = max(1, -(-n // RANGE)), max(1, -(-asking // QUERIES))
    placed = numbered.withColumn("part", F.floor(F.col("row_index") / RANGE))
    stored = placed.select("*", F.lit(False).alias("is_query"), F.lit(LOWEST).alias("least_score"))
    asked = placed.where("asks").select("*", F.lit(True).alias("is_query"), F.lit(LOWEST).alias("least_score"))
    found = stored.unionByName(asked).groupBy("part").applyInArrow(_search(k), FOUND)
    if ranges > 1:
        found = materialize(found, vectors.sparkSession, "near-matches")
        found = found.unionByName(_found_elsewhere(stored, asked, found, k, ranges, groups))
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "row_index")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def quantised_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest integer scores of every twentieth embedding, its components taken as ``floor(64 x)``."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_matches(embeddings.select("vec_id", terms.alias("terms")), F.col("vec_id") % 20 == 0, 20)
