"""Exact ranked search for terms through bit-sliced Bloom signatures.

Documents of like length share a block. A block is a matrix of bits with a column for each document; every term
of a document sets four bits of its column, and as many again for each level that its frequency reaches. The
rows of a query term, ANDed, give the documents that may hold it and how often at most. Summed by weight, these
bitmaps give an upper bound of every document's score without reading a text.

A query first scores the few documents with the highest bounds. Then all whose bound reaches the k-th best of
these scores are scored exactly, from their whole texts; no other document can be among the best.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.llm.words import byte_values, hashed_words, mix
from runledger.operators.sequence import dense_index
from runledger.workspace import materialize

BITS_PER_ENTRY, BLOCK_CELLS, BLOCK_DOCUMENTS = 16, 1 << 25, 8192
HELD_ENTRIES = 3_000_000
QUERIES_AT_ONCE, TERMS_AT_ONCE, SEEDS = 256, 1024, 4

_SIGNS = [byte for byte in range(128) if not chr(byte).isalnum()]
_TERM_BYTES = byte_values(_SIGNS)
_LEVEL = np.uint64(0x9E3779B97F4A7C15)
# Frequencies from which a term counts as one level higher: 1, 2, 3, 4, 6, 8, 12, 16, 24, ...
_LEVELS = np.array([1, 2, *(step << n for n in range(40) for step in (3, 4))], np.int64)

_BLOCKS = "doc_ids array<long>, sizes array<long>, bits long, signature binary, terms array<long>, held array<long>"


def _each_document(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(row, terms in all, distinct terms, their frequencies)`` of each text."""
    for row, hashes, bounds in hashed_words(texts, _TERM_BYTES):
        for i in range(len(bounds) - 1):
            yield row + i, int(bounds[i + 1] - bounds[i]), *np.unique(hashes[bounds[i] : bounds[i + 1]], return_counts=True)


def _rows(terms: np.ndarray, level: np.ndarray | int, bits: int) -> np.ndarray:
    """The four rows of a matrix of ``bits`` rows that stand for each term at a level."""
    mixed = mix(terms + np.asarray(level + 1).astype(np.uint64) * _LEVEL)
    step = (mixed & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    return ((mixed >> np.uint64(32))[:, None] + np.arange(4, dtype=np.uint64) * step[:, None]) % np.uint64(bits)


def _block(documents: list[tuple], entries: np.ndarray) -> pa.RecordBatch:
    """One block of ``(doc_id, size, terms, frequencies, levels)``."""
    bits = BITS_PER_ENTRY * int(entries.max())
    cells = np.zeros((bits, len(documents)), bool)
    for column, (_, _, terms, _, levels) in enumerate(documents):
        level = np.arange(int(levels.sum())) - np.repeat(np.cumsum(levels) - levels, levels)
        cells[_rows(np.repeat(terms, levels), level, bits), column] = True
    terms, held = np.unique(np.concatenate([d[2] for d in documents]), return_counts=True)
    one = lambda values: pa.ListArray.from_arrays([0, len(values)], pa.array(values, pa.int64()))
    return pa.RecordBatch.from_arrays(
        [
            one([d[0] for d in documents]), one([d[1] for d in documents]), pa.array([bits], pa.int64()),
            pa.array([np.packbits(cells, axis=1).tobytes()], pa.binary()), one(terms.view(np.int64)), one(held),
        ],
        ["doc_ids", "sizes", "bits", "signature", "terms", "held"],
    )


def _blocks(documents: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Cut documents into blocks, the longest of a block having at most twice the entries of the shortest."""
    entries = np.array([d[4].sum() for d in documents])
    order = np.argsort(entries, kind="stable")
    start = 0
    while start < len(order):
        sizes = entries[order[start : start + BLOCK_DOCUMENTS]]
        fits = (sizes <= 2 * sizes[0]) & (BITS_PER_ENTRY * sizes * np.arange(1, len(sizes) + 1) <= BLOCK_CELLS)
        end = start + max(1, int(fits.sum()))
        yield _block([documents[i] for i in order[start:end]], entries[order[start:end]])
        start = end


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, entries = [], 0
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        for row, size, terms, frequencies in _each_document(batch.column("text")):
            if size:
                levels = np.searchsorted(_LEVELS, frequencies, "right")
                waiting.append((ids[row], size, terms, frequencies, levels))
                entries += len(terms)
                if entries > HELD_ENTRIES:
                    yield from _blocks(waiting)
                    waiting, entries = [], 0
    yield from _blocks(waiting)


def signatures(documents: DataFrame) -> DataFrame:
    """The blocks of all documents (``doc_id``, ``text``) that have a term, written to shared storage."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return materialize(texts.mapInArrow(_signatures, _BLOCKS), documents.sparkSession, "signatures")


@dataclass
class _Asked:
    """A group of queries: their distinct terms with weights, and where each query's terms stand among them."""

    terms: np.ndarray
    weights: np.ndarray
    queries: dict[int, np.ndarray]
    documents: int
    all_terms: int
    least: dict[int, int]  # the score that a document must be able to reach

    def lengths(self, sizes: np.ndarray) -> np.ndarray:
        """How much a document's length holds down its frequencies."""
        return 10 + 90 * sizes * self.documents // self.all_terms


def _worth(frequency: np.ndarray | int, length: np.ndarray | int) -> np.ndarray | int:
    return 1_000_000_000 * frequency // (1000 * frequency + 8 * length)


def upper_bounds(cells: np.ndarray, lengths: np.ndarray, asked: _Asked) -> np.ndarray:
    """The highest score that each document (columns) of a block may have for each query (rows)."""
    total = np.zeros((len(asked.queries), len(lengths)))
    for first in range(0, len(asked.terms), TERMS_AT_ONCE):
        terms = asked.terms[first : first + TERMS_AT_ONCE]
        most = np.zeros((len(terms), len(lengths)))
        left, before, level, reached = np.arange(len(terms)), None, 0, 0
        while len(left):
            here = np.bitwise_and.reduce(cells[_rows(terms[left], level, len(cells))], axis=1)
            if before is not None:
                here &= before
            some = here.any(axis=1)
            left, before = left[some], here[some]
            worth = _worth(int(_LEVELS[level + 1]) - 1, lengths)
            most[left] += np.unpackbits(before, axis=1, count=len(lengths)) * (worth - reached)
            reached, level = worth, level + 1
        most *= asked.weights[first : first + TERMS_AT_ONCE, None]
        for row, places in enumerate(asked.queries.values()):
            low, high = np.searchsorted(places, (first, first + len(terms)))
            total[row] += most[places[low:high] - first].sum(axis=0)
    return total.astype(np.int64)


def _bounded(asked: Broadcast, best: int | None):
    """Documents that may reach each query's least score, or only the ``best`` of each block."""
    def run(batches):
        model = asked.value
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes = (batch.column(c)[row].values for c in ("doc_ids", "sizes"))
                cells = np.frombuffer(batch.column("signature")[row].as_py(), np.uint8).reshape(batch.column("bits")[row].as_py(), -1)
                places, bounds, queries = [], [], []
                for query, bound in zip(model.queries, upper_bounds(cells, model.lengths(sizes.to_numpy()), model)):
                    at = np.flatnonzero(bound >= model.least.get(query, 1))
                    if best and len(at) > best:
                        at = at[np.argpartition(-bound[at], best)[:best]]
                    places.append(at)
                    bounds.append(bound[at])
                    queries.append(np.full(len(at), query))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(queries)), ids.take(pa.array(np.concatenate(places))), pa.array(np.concatenate(bounds))],
                    ["query", "doc_id", "bound"],
                )
    return run


def _scored(asked: Broadcast):
    def run(batches):
        model = asked.value
        for batch in batches:
            wanted, ids, rows = batch.column("queries").to_pylist(), batch.column("doc_id").to_pylist(), []
            for row, size, terms, frequencies in _each_document(batch.column("text")):
                if not size:
                    continue
                worth = _worth(frequencies, int(model.lengths(np.int64(size))))
                for query in wanted[row]:
                    places = model.queries[query]
                    at = np.minimum(np.searchsorted(terms, model.terms[places]), len(terms) - 1)
                    score = int(model.weights[places] @ np.where(terms[at] == model.terms[places], worth[at], 0))
                    rows.append((query, ids[row], score))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])
    return run


def _held(wanted: np.ndarray):
    """How many documents of each task hold each wanted term."""
    def run(batches):
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                terms, held = (batch.column(c)[row].values.to_numpy() for c in ("terms", "held"))
                at = np.minimum(np.searchsorted(terms.view(np.uint64), wanted), len(terms) - 1)
                total += np.where(terms.view(np.uint64)[at] == wanted, held[at], 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(total)], ["term", "n"])
    return run


def _query_terms(batches):
    for batch in batches:
        found = [terms.view(np.int64) for _, _, terms, _ in _each_document(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("query"), pa.array(found, pa.list_(pa.int64()))], ["query", "terms"])


def _best(documents: DataFrame, candidates: DataFrame, asked: Broadcast, k: int) -> DataFrame:
    """The ``k`` highest exact scores of each query among candidates ``query, doc_id``, from whole texts."""
    by_document = candidates.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("query").alias("queries"))
    # Once written, the candidates have a known size, by which Spark chooses whether to send them to all workers.
    wanted = materialize(by_document, documents.sparkSession, "candidates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scores = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id"))).select("doc_id", "text", "queries").mapInArrow(
        _scored(asked), "query long, doc_id long, score long"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = scores.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return materialize(ranked, documents.sparkSession, "ranked")


def ranked_documents(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest-scoring documents: ``item_id, rank, doc_id, score``.

    ``documents`` needs ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``. A term held by ``df`` of the
    ``N`` documents with a term weighs ``floor(1000 * ln((2 N + 2) / (2 df + 1)))``; a document's score sums weight
    times ``10^9 tf div (1000 tf + 8 m)`` over the query's distinct terms, ``m`` being ``10 + 90 n N div L`` for
    ``n`` terms in the document and ``L`` in all. Ties go to the smaller ``doc_id``, null last. Null texts and those
    without terms find and are found by nothing. Rows that repeat an id are documents or queries of their own.
    Queries are answered ``QUERIES_AT_ONCE`` at a time, each time against all documents.
    """
    spark = documents.sparkSession
    blocks = signatures(documents)
    count, total = blocks.agg(
        F.coalesce(F.sum(F.size("doc_ids")), F.lit(0)), F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)), F.lit(0))
    ).first()
    numbered = dense_index(queries.select("item_id", F.col("text").cast("string").alias("text")), [F.col("item_id"), F.col("text")])
    numbered = numbered.withColumnRenamed("row_index", "query")
    terms = materialize(numbered.select("query", "text").mapInArrow(_query_terms, "query long, terms array<long>"), spark, "queries")
    found = spark.createDataFrame([], "query long, doc_id long, score long, rank int")
    for first in range(0, numbered.count() if count else 0, QUERIES_AT_ONCE):
        group = terms.where(F.col("query").between(first, first + QUERIES_AT_ONCE - 1)).collect()
        sought = {row["query"]: np.array(row["terms"], np.int64).view(np.uint64) for row in group}
        wanted = np.unique(np.concatenate(list(sought.values())))
        held = np.zeros(len(wanted), np.int64)
        if len(wanted):
            parts = blocks.select("terms", "held").mapInArrow(_held(wanted), "term long, n long")
            for term, n in parts.groupBy("term").agg(F.sum("n")).collect():
                held[term] = n
        weight = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * int(n) + 1))) for n in held], np.int64)
        places = {query: np.searchsorted(wanted, terms) for query, terms in sought.items()}
        asked = _Asked(wanted, weight, places, count, total, {})
        sent = spark.sparkContext.broadcast(asked)
        order = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id")
        highest = blocks.mapInArrow(_bounded(sent, SEEDS * k), "query long, doc_id long, bound long")
        seeds = highest.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SEEDS * k)
        reached = _best(documents, seeds, sent, k).where(F.col("rank") == k).collect()
        asked.least = {row["query"]: row["score"] for row in reached}
        sent = spark.sparkContext.broadcast(asked)
        able = blocks.mapInArrow(_bounded(sent, None), "query long, doc_id long, bound long")
        found = found.unionByName(_best(documents, able, sent, k))
    return found.join(numbered.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    documents, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_documents(documents, items, 10)
