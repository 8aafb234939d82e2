"""Exact similarity self-join of documents on their word shingles, through a token-group matrix.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. Similar
documents are partitioned into groups; the matrix says which tokens occur in which group; a
document is compared only with the groups whose token union it overlaps enough.

The matrix's tokens are *blocks*: every shingle set is cut by hash range into so many blocks that
two sets above the threshold, which differ in few shingles, must have an equal block. A block holds
several shingles, so a passage that many documents share does not fill the matrix, and documents
without a near copy drop out before anything is joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.components import components
from runledger.llm.words import hashed_words, mix, shingles
from runledger.workspace import materialize

TILE = 512
BROADCAST_ROWS = 2_000_000


class _Blocks:
    """How shingle sets are cut. Sizes fall into levels a factor ``1 / threshold`` wide, so linked
    sets are at most one level apart; a set is cut for its own level and for the next."""

    def __init__(self, percent: int):
        self.percent = percent
        self.step = math.log(100 / percent) * (1 + 1e-9)
        self.apart = 2 * (100 - percent) / (100 + percent)

    def of(self, tokens: np.ndarray) -> tuple[np.ndarray, int]:
        """The blocks of a set, and how many of them it shares at least with any set it links to."""
        own = int(math.log(len(tokens)) / self.step)
        (low, few), (high, more) = self._at(tokens, own), self._at(tokens, own + 1)
        return np.unique(np.concatenate([low, high])).view(np.int64), min(few, more)

    def _at(self, tokens: np.ndarray, level: int) -> tuple[np.ndarray, int]:
        differ = int(self.apart * math.exp(self.step * (level + 1)) + 1e-6)
        equal = 1 + (differ > 0) + differ // 5
        blocks = differ + equal
        salt = np.uint64(level << 32)
        place = ((tokens >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(place, prepend=np.uint64(2**40)))
        out = mix(np.add.reduceat(mix(tokens), first) + salt)
        empty = blocks - len(first)
        if empty < equal:
            return out, equal - empty
        # So many blocks are empty that they may be the only equal ones: they count as well. A linked set
        # with fewer empty blocks does not give them out, so that only one block is sure to be shared.
        places = np.setdiff1d(np.arange(blocks, dtype=np.uint64), place)
        return np.concatenate([out, mix(mix(np.array([salt + np.uint64(1)])) + places)]), 1


def _set_key(tokens: np.ndarray) -> int:
    total = mix(tokens).sum(dtype=np.uint64, keepdims=True)
    return int(mix(total + np.uint64(len(tokens))).view(np.int64)[0])


def _each_set(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for row, hashes, bounds in hashed_words(batch.column("text")):
        for i in range(len(bounds) - 1):
            yield row + i, shingles(hashes[bounds[i] : bounds[i + 1]], size)


def _document_sets(size: int, percent: int):
    def run(batches):
        cut = _Blocks(percent)
        for batch in batches:
            sets = [(len(t), _set_key(t), cut.of(t)[1] if len(t) else 0) for _, t in _each_set(batch, size)]
            columns = zip(*sets) if sets else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)],
                ["doc_id", "n_shingles", "set_key", "equal_blocks"],
            )
    return run


def _set_blocks(size: int, percent: int):
    """Block rows of each different set, once per task however often the set occurs."""
    def run(batches):
        cut, done = _Blocks(percent), set()
        for batch in batches:
            blocks, keys = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for _, tokens in _each_set(batch, size):
                if len(tokens) and (key := _set_key(tokens)) not in done:
                    done.add(key)
                    blocks.append(cut.of(tokens)[0])
                    keys.append(np.full(len(blocks[-1]), key))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(blocks)), pa.array(np.concatenate(keys))], ["block", "set_key"]
            )
    return run


def _repeated(batches):
    """Of rows sorted by ``(block, set_key)``, those whose block occurs with more than one set.

    Only the last row is kept from batch to batch, however many rows a block has.
    """
    last = None  # block, set_key, whether it was passed on
    for batch in batches:
        block, key = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if not len(block):
            continue
        if last:
            block, key = np.r_[last[0], block], np.r_[last[1], key]
        new = np.r_[True, (block[1:] != block[:-1]) | (key[1:] != key[:-1])]
        at = np.flatnonzero(new)
        block, key = block[at], key[at]
        same = block[1:] == block[:-1]
        keep = np.r_[False, same] | np.r_[same, False]
        passed = bool(keep[-1])
        if last and last[2]:
            passed = passed or len(block) == 1
            keep[0] = False
        last = (block[-1], key[-1], passed)
        yield pa.RecordBatch.from_arrays([pa.array(block[keep]), pa.array(key[keep])], ["block", "set_key"])


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the least index of a set that it reaches through links among ``sets``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[token] > 1
    column = np.cumsum(count > 1) - 1
    owner, token = owner[shared], column[token[shared]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        lo, hi = np.searchsorted(token, [start, start + width])
        part = np.zeros((len(sets), min(width, int(token[hi - 1]) - start + 1)), np.float32)
        part[owner[lo:hi], token[lo:hi] - start] = 1
        common += part @ part.T
    links = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
    np.fill_diagonal(links, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(links, label, len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _links(size: int, percent: int):
    """Links within each run of rows of one ``tile``; rows are sorted by it."""
    def of(ids: list[int], sets: list[np.ndarray]) -> tuple[list[int], list[int]]:
        if len(ids) < 2:
            return [], []
        root = linked(sets, percent)
        pairs = [(ids[i], ids[r]) for i, r in enumerate(root) if i != r]
        return [a for a, _ in pairs], [b for _, b in pairs]

    def batch_of(a, b):
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def run(batches):
        tile, ids, sets = None, [], []
        for batch in batches:
            tiles, docs = batch.column("tile").to_pylist(), batch.column("doc_id").to_pylist()
            a, b = [], []
            for i, tokens in _each_set(batch, size):
                if tiles[i] != tile:
                    found = of(ids, sets)
                    a += found[0]
                    b += found[1]
                    tile, ids, sets = tiles[i], [], []
                ids.append(docs[i])
                sets.append(tokens)
            yield batch_of(a, b)
        yield batch_of(*of(ids, sets))
    return run


def _placed(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """``block, set_key, own``: the shared blocks with the group their set belongs to.

    A set belongs to the group of its most common block. Copies that differ in that very block would lie in many groups
    and each be compared with most of them, so they are gathered, twice, as a group that was joined holds more blocks.
    """
    common = shared.groupBy("block").agg(F.count("*").alias("n"))
    rows = shared.join(common, "block")
    own = rows.groupBy("set_key").agg(F.max(F.struct("n", "block")).alias("own"))
    top = rows.join(own, "set_key").select("block", "set_key", "own", (F.col("block") == F.col("own.block")).alias("top"))
    placed = materialize(top, shared.sparkSession, "first-placed")
    for _ in range(2):
        placed = materialize(_gathered(placed, classes), shared.sparkSession, "placed")
    return placed


def _gathered(placed: DataFrame, classes: DataFrame) -> DataFrame:
    """Sets moved to the highest group in which their ``top`` block occurs, if it holds as many of their blocks as a
    linked set must."""
    highest = placed.groupBy("block").agg(F.max("own").alias("home"))
    higher = placed.where("top").join(highest, "block").where("home > own").select("set_key", "home")
    held = placed.select("block", F.col("own").alias("home")).distinct()
    moved = placed.select("block", "set_key").join(higher, "set_key").join(held, ["block", "home"]).groupBy("set_key", "home").agg(
        F.count("*").alias("n")
    ).join(classes, "set_key").where(F.col("n") >= F.col("equal_blocks")).select("set_key", "home")
    return placed.join(moved, "set_key", "left").select("block", "set_key", F.coalesce("home", "own").alias("own"), "top")


def _overlaps(placed: DataFrame) -> DataFrame:
    """``set_key, other``: a row for each block that a set shares with a higher group."""
    matrix = placed.select("block", F.col("own").alias("other")).distinct()
    return placed.join(matrix, "block").where(F.col("other") > F.col("own")).select("set_key", "other")


def _occupants(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """``group_id, set_key``: the members of every group and the sets for which it opens.

    The matrix holds each group's distinct blocks; a set is compared with each higher group that holds as many of its
    blocks as any linked set must share with it.
    """
    placed = _placed(shared, classes)
    overlap = _overlaps(placed).groupBy(F.col("other.block").alias("group_id"), "set_key").agg(F.count("*").alias("n"))
    visits = overlap.join(classes, "set_key").where(F.col("n") >= F.col("equal_blocks")).select("group_id", "set_key")
    return visits.unionByName(placed.select(F.col("own.block").alias("group_id"), "set_key")).distinct()


def _tiles(occupants: DataFrame, tile: int) -> DataFrame:
    """``tile, set_key``: every two sets of a group meet in a tile of about ``2 * tile`` sets at most."""
    counts = occupants.groupBy("group_id").agg(F.count("*").alias("n")).where("n > 1")
    part = F.pmod(F.xxhash64("set_key"), F.col("parts"))
    parts = occupants.join(counts, "group_id").withColumn("parts", F.ceil(F.col("n") / tile)).withColumn("part", part)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return parts.select("group_id", "set_key", "part", other.alias("other")).select(
        F.xxhash64("group_id", F.least("part", "other"), F.greatest("part", "other")).alias("tile"), "set_key"
    )


def sent_if_small(rows: DataFrame) -> DataFrame:
    """Written ``rows`` of a few numbers each, sent to all workers if at most ``BROADCAST_ROWS``.

    A join with them then leaves the texts on the other side where they are read.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80, tile: int = TILE) -> DataFrame:
    """Classes of documents connected by links; ``documents`` needs ``doc_id`` and ``text``.

    Documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets of distinct
    ``shingle_words``-word shingles; a shorter text is one shingle, and a text that is null or has
    no words is linked with nothing. Equal sets are one class from the start and are compared once.
    No link between different sets is lost. Rows that repeat a ``doc_id`` are all returned; they
    share the smallest component of any of them.

    Returns ``doc_id, n_shingles, component_id``, where ``component_id`` is the smallest ``doc_id``
    reachable. Groups of more than ``tile`` different sets are compared tile by tile, each tile in
    a task of its own.
    """
    spark: SparkSession = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = materialize(
        texts.mapInArrow(
            _document_sets(shingle_words, percent), "doc_id long, n_shingles long, set_key long, equal_blocks long"
        ), spark, "sets"
    )
    classes = sets.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.min("equal_blocks").alias("equal_blocks")
    )
    blocks = texts.mapInArrow(_set_blocks(shingle_words, percent), "block long, set_key long")
    shared = materialize(
        blocks.repartition("block").sortWithinPartitions("block", "set_key").mapInArrow(
            _repeated, "block long, set_key long"
        ),
        spark, "shared-blocks",
    )
    tiles = _tiles(_occupants(shared, classes), tile).join(classes, "set_key").select("tile", F.col("first_id").alias("doc_id"))
    compared = texts.join(sent_if_small(materialize(tiles, spark, "tiles")), "doc_id").repartition("tile").sortWithinPartitions("tile", "doc_id")
    links = materialize(compared.mapInArrow(_links(shingle_words, percent), "a long, b long"), spark, "near-links")
    equal = sets.where("n_shingles > 0").join(classes, "set_key").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    found = components(links.unionByName(equal.where("a <> b")))
    return sets.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the class of documents it is a near copy of: three words, 90 %."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=3, percent=90)
