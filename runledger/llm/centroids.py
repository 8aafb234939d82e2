"""Exact k-means over integer vectors through dictionaries of distinct subvectors.

Vectors are cut into chunks, and each chunk into blocks of neighbouring components. A block keeps its
distinct subvectors once, in a dictionary, and every vector as one code for each block; nothing is
rounded. In each round the distance of every dictionary entry to every centroid is computed once, and a
vector's distances are the sums of its codes' entries. New centroids come from how often each cluster uses
each code. All sums are exact integers, so results do not depend on how the vectors are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.vectors import matrix, usable
from runledger.workspace import materialize

CHUNK = 8192
_ENCODED = "ids array<long>, widths array<int>, entries array<int>, subvectors binary, codes binary"

Block = tuple[np.ndarray, np.ndarray]  # distinct subvectors, one a row, and each vector's code


def encode(vectors: np.ndarray) -> list[Block]:
    """Dictionary-encode the components, joining neighbouring blocks while that saves work in a round."""
    blocks = []
    for column in vectors.T:
        values, codes = np.unique(column, return_inverse=True)
        blocks.append((values[:, None], codes))
    work = lambda of: sum(entries.size + len(vectors) for entries, _ in of)
    while len(blocks) > 1:
        joined = [_joined(*pair) for pair in zip(blocks[::2], blocks[1::2])] + blocks[len(blocks) // 2 * 2 :]
        if work(joined) >= work(blocks):
            break
        blocks = joined
    return blocks


def _joined(left: Block, right: Block) -> Block:
    both, codes = np.unique(left[1] * len(right[0]) + right[1], return_inverse=True)
    return np.hstack([left[0][both // len(right[0])], right[0][both % len(right[0])]]), codes


def distances(blocks: list[Block], centroids: np.ndarray) -> np.ndarray:
    """The squared distance of every vector (rows) to every centroid (columns)."""
    total = np.zeros((len(blocks[0][1]), len(centroids)), np.int64)
    at = 0
    for entries, codes in blocks:
        part = centroids[:, at : at + entries.shape[1]]
        total += ((entries[:, None, :] - part) ** 2).sum(axis=2)[codes]
        at += entries.shape[1]
    return total


def _encoded(components: int):
    limit = int((2**62 / components) ** 0.5 / 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                vectors = matrix(part.column("terms"), components)
                if vectors.min() < -limit or vectors.max() > limit:
                    raise OverflowError(f"squared distances of components beyond {limit} do not fit 64 bits")
                blocks = encode(vectors)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays([0, part.num_rows], part.column("vec_id")),
                        pa.array([[entries.shape[1] for entries, _ in blocks]], pa.list_(pa.int32())),
                        pa.array([[len(entries) for entries, _ in blocks]], pa.list_(pa.int32())),
                        pa.array([b"".join(entries.tobytes() for entries, _ in blocks)], pa.binary()),
                        pa.array([b"".join(codes.astype(np.uint16).tobytes() for _, codes in blocks)], pa.binary()),
                    ],
                    ["ids", "widths", "entries", "subvectors", "codes"],
                )
    return run


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[Block]]]:
    """The ids and blocks of every encoded chunk."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids = batch.column("ids")[row].values
            widths, entries = (np.array(batch.column(c)[row].as_py(), np.int64) for c in ("widths", "entries"))
            subvectors = np.frombuffer(batch.column("subvectors")[row].as_py(), np.int64)
            codes = np.frombuffer(batch.column("codes")[row].as_py(), np.uint16).reshape(len(widths), len(ids))
            parts = np.split(subvectors, np.cumsum(widths * entries)[:-1])
            yield ids, [(part.reshape(-1, width), code) for part, width, code in zip(parts, widths, codes)]


def _sums(centroids: np.ndarray):
    """Each task's number of vectors and their sum, for every cluster."""
    def run(batches):
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, blocks in _chunks(batches):
            nearest = distances(blocks, centroids).argmin(axis=1)
            count += np.bincount(nearest, minlength=len(centroids))
            at = 0
            for entries, codes in blocks:
                used = np.bincount(nearest * len(entries) + codes, minlength=len(centroids) * len(entries))
                total[:, at : at + entries.shape[1]] += used.reshape(len(centroids), -1) @ entries
                at += entries.shape[1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(centroids)), pa.int32()), pa.array(count), pa.array(list(total), pa.list_(pa.int64()))],
            ["cluster", "n", "total"],
        )
    return run


def _nearest(centroids: np.ndarray):
    def run(batches):
        for ids, blocks in _chunks(batches):
            found = distances(blocks, centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(found.argmin(axis=1), pa.int32()), pa.array(found.min(axis=1))],
                ["vec_id", "cluster", "distance"],
            )
    return run


@dataclass
class Clustering:
    """``vectors`` has ``vec_id, cluster, distance``, one row for each vector; ``centroids`` one list for each cluster."""

    vectors: DataFrame
    centroids: list[list[int]]


def cluster_vectors(vectors: DataFrame, components: int, clusters: int, rounds: int, seed: int = 0) -> Clustering:
    """Assign integer vectors to their nearest centroids after ``rounds`` rounds of k-means.

    ``vectors`` needs ``vec_id`` and ``terms`` (an array of long). Vectors that are null, hold a null or do not
    have ``components`` components take no part. The first centroids are the vectors whose ``seed:vec_id``
    has the least SHA-256, in that order; with fewer vectors there are fewer clusters, with none an empty result.
    Each round replaces a centroid by the floor of its vectors' mean and leaves one without vectors as it is.
    Distances are squared; of equal ones the smaller cluster number wins. A repeated id is a vector each time.
    Components so large that a distance would not fit 64 bits raise an error.
    """
    spark = vectors.sparkSession
    whole = F.coalesce((F.size("terms") == components) & ~F.exists("terms", F.isnull), F.lit(False))
    kept = vectors.where(whole).select(F.col("vec_id").cast("long").alias("vec_id"), "terms")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(drawn, "terms").limit(clusters).collect()
    if not first:
        return Clustering(kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])
    centroids = [list(row["terms"]) for row in first]
    chunks = materialize(kept.mapInArrow(_encoded(components), _ENCODED), spark, "subvectors")
    for _ in range(rounds):
        parts = chunks.mapInArrow(_sums(np.array(centroids, np.int64)), "cluster int, n long, total array<long>")
        totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]) for i in range(components)])
        for cluster, n, *total in totals.where("n > 0").collect():
            centroids[cluster] = [value // n for value in total]
    found = chunks.mapInArrow(_nearest(np.array(centroids, np.int64)), "vec_id long, cluster int, distance long")
    return Clustering(materialize(found, spark, "clusters"), centroids)


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty clusters of all 64-component embeddings, taken as ``floor(256 x)``, after five rounds."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    found = cluster_vectors(embeddings.select("vec_id", terms.alias("terms")), components=64, clusters=40, rounds=5, seed=2)
    inertia = {row["cluster"]: row["n"] for row in found.vectors.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digests = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in found.centroids]
    facts = [(c, inertia.get(c, 0), sum(inertia.values()), digest) for c, digest in enumerate(digests)]
    of_cluster = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.vectors.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
