"""Best-fit packing of tokenised documents into fixed-length sequences, improved by local search."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.tokens import encoder, tokenizer_file
from runledger.workspace import materialize

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 50_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(capacity: int, tokenizer: Broadcast):
    def run(batches):
        for batch in batches:
            rows, doc_ids = [], batch.column("doc_id").to_pylist()
            for row, ids in encoder(tokenizer).encode(batch.column("text")):
                start, number = 0, 0
                while start < len(ids):
                    end = len(ids) - (len(ids) - start - 1) // capacity * capacity
                    rows.append((doc_ids[row], number, start, end - start, zlib.crc32(ids[start:end].astype("<u4"))))
                    start, number = end, number + 1
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )
    return run


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put each length, longest first, into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(i)
        else:
            room, at = capacity, len(bins)
            bins.append([i])
        if room > size:
            by_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins


def local_search(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty bins by moving documents, or exchanging one or two for one, into fuller bins.

    The emptiest bin gives: a document moves to another underfull bin, or one or two documents go
    there for a shorter one. The gap filled is the widest possible. Each step raises the sum of squared fills, so
    the search ends: when no step is left or the bins are as few as the total length allows.
    """
    least = -(-int(lengths.sum()) // capacity)
    fill = np.array([lengths[b].sum() for b in bins], np.int64)
    spare = len(bins) - least
    under = np.flatnonzero(fill < capacity)
    if spare <= 0 or len(under) < 2:
        return bins
    item = np.array([i for b in under for i in bins[b]], np.int64)
    owner = np.repeat(under, [len(bins[b]) for b in under])
    size = lengths[item]
    # Place -1 of each bin is an empty document: to exchange for it is to move.
    item, owner, size = np.r_[item, np.full(len(under), -1)], np.r_[owner, under], np.r_[size, np.zeros(len(under), np.int64)]
    while spare > 0:
        live = under[fill[under] > 0]
        giver = live[np.argmin(fill[live])]
        while fill[giver]:
            own = np.flatnonzero((owner == giver) & (item >= 0))
            room = np.where((owner == giver) | (fill[owner] < fill[giver]) | (fill[owner] == 0), -1, capacity - fill[owner])
            best = (0, None, None)
            offers = {int(size[list(g)].sum()): g for n in (2, 1) for g in combinations(own.tolist(), n)}
            for offered, given in offers.items():
                gain = offered - size
                gain[(gain > room) | (gain <= 0)] = 0
                at = int(np.argmax(gain))
                if gain[at] > best[0]:
                    best = (int(gain[at]), given, at)
            gain, given, at = best
            if not gain:
                break
            taker = owner[at]
            owner[list(given)] = taker
            if item[at] >= 0:
                owner[at] = giver
            fill[taker] += gain
            fill[giver] -= gain
        if fill[giver]:
            break
        spare -= 1
    moved: dict[int, list[int]] = {int(b): [] for b in under}
    for i, b in zip(item.tolist(), owner.tolist()):
        if i >= 0:
            moved[b].append(i)
    return [b for k, old in enumerate(bins) if (b := moved.get(k, old))]


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = table.column("length").to_numpy()
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        base = table.column("pack_group")[0].as_py() << 32
        for number, members in enumerate(local_search(best_fit(lengths, capacity), lengths, capacity)):
            sequence[members] = base + number
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        return table.drop_columns(["pack_group"]).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset)
        )
    return run


def pack_documents(documents: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Pack every document's token ids into sequences of at most ``capacity`` tokens.

    ``documents`` needs ``doc_id`` and ``text``. A document is its text's ids and an end id, so a
    null or empty text has one token. Only longer documents are cut, into full pieces after a first
    that may be shorter. Repeated rows are packed each. Returns a row per piece: ``doc_id``,
    ``piece``, ``start`` and ``length`` (its span of the document's ids), ``ids_crc32``,
    ``sequence_id`` and ``offset`` (its place there).

    Pieces are dealt at random into groups of about ``GROUP_PIECES`` and packed group by group, so
    no task grows with the input; a group leaves about one sequence that is not full.
    """
    spark: SparkSession = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = materialize(texts.mapInArrow(_cut(capacity, tokenizer_file(spark, tokenizer)), PIECE), spark, "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInArrow(_pack(capacity), f"{PIECE}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document and its place in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
