"""A word-pair language model in a log-frequency Bloom filter.

Pairs are counted over all texts. The most frequent ones, at most ``PAIRS``, go into a filter that is sent to the
workers: every such pair under one entry, and under one more for each power of two that its count in the training
texts reaches. Asking for one entry after the other gives the count back, to a factor of two. All other pairs of the
scored texts are brought together and counted exactly where they meet. None of them is frequent, so no pair makes
a large group. The model has the counts of at most ``WORDS`` words; those of rarer ones come from a join.

Pairs travel in packed form: those of a slice of texts that belong to one part of the hash space are one row,
with five bytes for a pair. The number of parts grows with the corpus, and with it the bits that tell pairs apart.

A text's score is a sum over its tokens. As every token but the last is also the one before another,
and the end stands before the first, what depends on a single word's count is summed by word, and only
the rest by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.words import hashed_words, mix
from runledger.workspace import materialize

WORDS, PAIRS = 1 << 21, 1 << 22
SEGMENTS, BITS_PER_ENTRY = 64, 16
SMOOTHING = 1000.0
COUNTED_AT_ONCE, PART_TOKENS = 1_000_000, 1 << 20
END = np.uint64(0x1D8E4E27C47D124F)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_TRAINED = 1 << 32  # counts hold occurrences in training texts in units of this, beside those in all texts


def tokens_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """As :func:`hashed_words`, with the end of text as one more token of each row."""
    for row, words, bounds in hashed_words(texts):
        yield row, np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def pairs_of(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before; a text's first follows an end."""
    before = np.r_[END, tokens[:-1]]
    before[bounds[:-1]] = END
    return mix(before * _PAIR + tokens)


def _counts(batches: Iterator[pa.RecordBatch], grams_of) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct grams of a task in ascending order, with their counts, in runs of bounded size."""
    def summed(parts):
        keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, place, np.concatenate([n for _, n in parts]))
        return keys, total

    held, size = [], 0
    for batch in batches:
        trained = batch.column("trained").to_numpy(zero_copy_only=False)
        for first, tokens, bounds in tokens_of(batch.column("text")):
            worth = np.where(trained[first : first + len(bounds) - 1], 1 + _TRAINED, 1)
            held.append((grams_of(tokens, bounds), np.repeat(worth, np.diff(bounds))))
            size += len(tokens)
            if size > COUNTED_AT_ONCE:
                held = [summed(held)]
                size = len(held[0][0])
                if size > COUNTED_AT_ONCE // 2:
                    yield held[0]
                    held, size = [], 0
    if held:
        yield summed(held)


def _word_counts(batches):
    for keys, counts in _counts(batches, lambda tokens, bounds: tokens):
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts // _TRAINED)], ["gram", "n"])


def part_bits(tokens: int) -> int:
    """Into how many parts, as a power of two, pairs are dealt: about ``PART_TOKENS`` tokens each."""
    return max(1, (tokens // PART_TOKENS).bit_length())


def _packed(keys: np.ndarray, bits: int) -> bytes:
    """Five bytes for each key of a part."""
    return ((keys << np.uint64(bits)) >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(data: bytes, part: int, bits: int) -> np.ndarray:
    """The keys of a part, the bits that were not packed being 0."""
    raw = np.zeros((len(data) // 5, 8), np.uint8)
    raw[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return ((raw.view(np.uint64).ravel() << np.uint64(24)) >> np.uint64(bits)) | np.uint64(part << (64 - bits))


def _by_part(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the keys by part, the parts that occur, and where each begins and ends in that order."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    return order, parts, np.append(starts, len(keys))


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers byte by byte, so that the upper bytes of small ones compress to nothing."""
    return np.ascontiguousarray(values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32).ravel().astype(np.int64)


def _pair_parts(bits: int):
    def run(batches):
        for keys, counts in _counts(batches, pairs_of):
            order, parts, ends = _by_part(keys, bits)
            columns = [
                [make(values[a:b]) for a, b in zip(ends, ends[1:])]
                for values, make in ((keys, lambda k: _packed(k, bits)), (counts % _TRAINED, _planes), (counts // _TRAINED, _planes))
            ]
            yield pa.RecordBatch.from_arrays([pa.array(parts), *(pa.array(c, pa.binary()) for c in columns)], ["part", "keys", "n", "trained"])
    return run


def _repeated_pairs(bits: int):
    """The pairs of one part that occur more than once."""
    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        keys = np.concatenate([_unpacked(k, part, bits) for k in table.column("keys").to_pylist()])
        grams, place = np.unique(keys, return_inverse=True)
        n, trained = (np.bincount(place, np.concatenate([_from_planes(v) for v in table.column(c).to_pylist()])).astype(np.int64) for c in ("n", "trained"))
        again = n > 1
        return pa.table({"gram": grams[again].view(np.int64), "n": n[again], "trained": trained[again]})
    return run


def _least_count(counts: DataFrame, fewer_than: int, total: int) -> int:
    """The lowest count such that ``fewer_than`` rows of ``counts`` (column ``n``) reach it, or more."""
    highest = 10_000
    rows = {row["step"]: row["count"] for row in counts.groupBy(F.least("n", F.lit(highest)).alias("step")).count().collect()}
    reaching, least = 0, highest + 1
    while least > 1 and reaching + rows.get(least - 1, 0) < fewer_than:
        least -= 1
        reaching += rows.get(least, 0)
    return least if least <= highest else max(least, total // fewer_than + 1)


def _places(grams: np.ndarray, level: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of a segment's ``size`` 64-bit cells holds each gram at a level, and its four bits there."""
    mixed = mix(grams + np.uint64((level + 1) * int(_PAIR) % 2**64))
    bits = np.uint64(1) << (mixed & np.uint64(63))
    for shift in (6, 12, 18):
        bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
    return ((mixed >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32), bits


def _entries(trained: np.ndarray) -> np.ndarray:
    """Entries of pairs in the filter: one, and one for each power of two up to the count in training texts."""
    return 1 + np.where(trained > 0, np.floor(np.log2(np.maximum(trained, 1))) + 1, 0).astype(np.int64)


def _segment(size: int):
    def run(table: pa.Table) -> pa.Table:
        grams = table.column("gram").to_numpy().view(np.uint64)
        entries = _entries(table.column("trained").to_numpy())
        cells = np.zeros(size, np.uint64)
        for level in range(int(entries.max())):
            np.bitwise_or.at(cells, *_places(grams[entries > level], level, size))
        return pa.table({"segment": table.column("segment")[:1].cast(pa.int64()), "cells": pa.array([cells.tobytes()], pa.binary())})
    return run


@dataclass
class PairModel:
    tokens: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    cells: np.ndarray
    part_bits: int

    def word_counts(self, tokens: np.ndarray) -> np.ndarray:
        """Exact training counts, or 0 for words that are rare or unknown."""
        if not len(self.words):
            return np.zeros(len(tokens), np.int64)
        place = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[place] == tokens, self.counts[place], 0)

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        """About how often each pair occurs in training texts; -1 if it is not in the filter."""
        kept = np.uint64(24 - self.part_bits)  # a packed pair has lost its last bits
        pairs = (pairs >> kept) << kept
        levels, size = np.full(len(pairs), -1), len(self.cells) // SEGMENTS
        asked = np.arange(len(pairs))
        segment = (pairs >> np.uint64(58)) * np.uint64(size)
        level = 0
        while len(asked):
            cell, bits = _places(pairs[asked], level, size)
            asked = asked[self.cells[cell + segment[asked]] & bits == bits]
            levels[asked] = level
            level += 1
        return np.where(levels < 1, np.minimum(levels, 0), 2.0 ** (levels - 1) * 1.4)

    def gains(self, seen: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What a pair seen so often adds to the score of a word of these counts."""
        return np.log10(1 + seen * (self.tokens + self.distinct + 1) / (SMOOTHING * (counts + 1)))


def learn_pairs(texts: DataFrame) -> tuple[Broadcast, DataFrame, DataFrame]:
    """Count all of ``texts`` (``text, trained``): the model, ``gram, n`` of every single token in training texts,
    and ``gram, n, trained`` of every pair that occurs more than once."""
    spark = texts.sparkSession
    texts = texts.select("text", "trained")
    singles = materialize(
        texts.where("trained").mapInArrow(_word_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), spark, "word-counts"
    )
    tokens, distinct = singles.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Words that occur once are left to the join at any size of the corpus, as are such pairs.
    common = singles.where(F.col("n") >= max(2, _least_count(singles, WORDS, tokens))).toArrow()
    words, counts = (common.column(c).to_numpy() for c in ("gram", "n"))
    order = np.argsort(words.view(np.uint64))
    bits = part_bits(tokens)
    packed = texts.mapInArrow(_pair_parts(bits), "part long, keys binary, n binary, trained binary")
    repeated = materialize(packed.groupBy("part").applyInArrow(_repeated_pairs(bits), "gram long, n long, trained long"), spark, "pair-counts")
    occurrences = repeated.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = repeated.where(F.col("n") >= _least_count(repeated, PAIRS, occurrences))
    levels = F.when(F.col("trained") > 0, F.floor(F.log2("trained")) + 2).otherwise(1)
    size = int(frequent.agg(F.coalesce(F.sum(levels), F.lit(0))).first()[0]) * BITS_PER_ENTRY // 64 // SEGMENTS + 16
    segment = F.shiftrightunsigned("gram", 58).alias("segment")
    built = frequent.select("gram", "trained", segment).groupBy("segment").applyInArrow(_segment(size), "segment long, cells binary")
    cells = np.zeros((SEGMENTS, size), np.uint64)
    for row in built.toLocalIterator():
        cells[row["segment"]] = np.frombuffer(row["cells"], np.uint64)
    model = PairModel(tokens, distinct, words.view(np.uint64)[order], counts[order], cells.ravel(), bits)
    return spark.sparkContext.broadcast(model), singles, repeated


_SCORED = (
    "slice long, place long, doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double, "
    "rare array<struct<gram: long, pair: long>>, part long, keys binary, n binary, places binary"
)
_NAMES = [column.split()[0] for column in _SCORED.replace("<gram: long, pair: long>", "").split(", ")]


def _rows(count: int, /, **columns: pa.Array) -> pa.RecordBatch:
    """``count`` rows of :data:`_SCORED`; columns that are not given are null."""
    kinds = {"doc_id": pa.int64(), "trained": pa.bool_(), "base_score": pa.float64(), "score": pa.float64()}
    kinds |= {"rare": pa.list_(pa.struct({"gram": pa.int64(), "pair": pa.int64()}))} | {c: pa.binary() for c in ("keys", "n", "places")}
    return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(count, kinds.get(c, pa.int64()))) for c in _NAMES], _NAMES)


def _score(model: Broadcast):
    """Texts as far as the model knows their tokens, and all other pairs of each slice of texts, part by part."""
    def run(batches):
        known, number = model.value, TaskContext.get().partitionId() << 32
        unit = np.log10(known.tokens + known.distinct + 1)
        for batch in batches:
            trained = batch.column("trained").to_numpy(zero_copy_only=False)
            for first, tokens, bounds in tokens_of(batch.column("text")):
                at, n = bounds[:-1], len(bounds) - 1
                counts, pairs = known.word_counts(tokens), pairs_of(tokens, bounds)
                seen, pair = counts > 0, known.pair_counts(pairs)
                before = np.r_[np.int64(0), counts[:-1]]
                before[at] = known.word_counts(np.array([END]))[0]
                most = np.minimum(counts, np.where(before > 0, before, counts))  # no pair is more frequent than its words
                gains = np.where(seen & (pair > 0), known.gains(np.minimum(np.maximum(pair, 0), most), counts), 0.0)
                base = np.where(seen, np.log10(counts + 1) - unit, 0.0)
                single = np.where(seen, np.log10((counts + 1) / (counts / SMOOTHING + 1)) - unit, 0.0)
                rare = ~seen
                spans = pa.array(np.r_[0, np.cumsum(np.add.reduceat(rare.astype(np.int64), at))], pa.int32())
                grams = pa.StructArray.from_arrays([pa.array(tokens[rare].view(np.int64)), pa.array(pairs[rare].view(np.int64))], ["gram", "pair"])
                yield _rows(
                    n, slice=pa.array(np.full(n, number)), place=pa.array(np.arange(n)), doc_id=batch.column("doc_id").slice(first, n),
                    trained=batch.column("trained").slice(first, n), n_tokens=pa.array(np.diff(bounds)),
                    n_known=pa.array(np.add.reduceat(seen.astype(np.int64), at)), base_score=pa.array(np.add.reduceat(base, at)),
                    score=pa.array(np.add.reduceat(single + gains, at)), rare=pa.ListArray.from_arrays(spans, grams),
                )
                place = np.repeat(np.arange(n), np.diff(bounds))
                for learnt in (True, False):
                    open_ = np.flatnonzero(seen & (pair < 0) & (trained[first : first + n][place] == learnt))
                    order, parts, ends = _by_part(pairs[open_], known.part_bits)
                    open_, spans = open_[order], list(zip(ends, ends[1:])) if len(parts) else []
                    yield _rows(
                        len(parts), slice=pa.array(np.full(len(parts), number)), part=pa.array(parts), trained=pa.array([learnt] * len(parts), pa.bool_()),
                        keys=pa.array([_packed(pairs[open_[a:b]], known.part_bits) for a, b in spans], pa.binary()),
                        n=pa.array([_planes(counts[open_[a:b]]) for a, b in spans], pa.binary()),
                        places=pa.array([_planes(np.diff(place[open_[a:b]], prepend=0)) for a, b in spans], pa.binary()),
                    )
                number += 1
    return run


def _count_open(model: Broadcast):
    """Count the pairs of one part, and sum up what they add to each text of each slice."""
    def run(table: pa.Table) -> pa.Table:
        known, part = model.value, table.column("part")[0].as_py()
        keys = [_unpacked(k, part, known.part_bits) for k in table.column("keys").to_pylist()]
        trained = np.repeat(table.column("trained").to_numpy(), [len(k) for k in keys])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        seen = np.bincount(place, trained)[place]
        gains = known.gains(seen, np.concatenate([_from_planes(n) for n in table.column("n").to_pylist()]))
        places, sums, end = [], [], 0
        for packed in table.column("places").to_pylist():
            at = np.cumsum(_from_planes(packed))
            total = np.bincount(at, gains[end : end + len(at)])
            end += len(at)
            here = np.flatnonzero(total)
            places.append(_planes(np.diff(here, prepend=0)))
            sums.append(total[here].tobytes())
        return pa.table({"slice": table.column("slice"), "places": pa.array(places, pa.binary()), "sums": pa.array(sums, pa.binary())})
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """What all parts add to each text of one slice."""
    at = np.concatenate([np.cumsum(_from_planes(p)) for p in table.column("places").to_pylist()])
    total = np.bincount(at, np.concatenate([np.frombuffer(s) for s in table.column("sums").to_pylist()]))
    return pa.table({"slice": pa.repeat(table.column("slice")[0], len(total)), "place": np.arange(len(total)), "more_open": total})


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """Score whole texts by a model of those for which ``training`` holds.

    ``documents`` needs ``doc_id`` and ``text``; a null or empty text is the end token alone. Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by single words with one added to each count) and ``score`` (by word pairs, smoothed
    by single words). Rows that repeat an id are all scored and returned; an empty table gives an empty result.
    """
    spark: SparkSession = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.coalesce(training, F.lit(False)).alias("trained"),
    )
    model, counts, repeated = learn_pairs(texts)
    scored = materialize(texts.mapInArrow(_score(model), _SCORED), spark, "scored")
    answers = scored.where("part IS NOT NULL").select("part", "slice", "trained", "keys", "n", "places").groupBy("part").applyInArrow(
        _count_open(model), "slice long, places binary, sums binary"
    )
    more = answers.groupBy("slice").applyInArrow(_add_up, "slice long, place long, more_open double")
    cells, n = float(model.value.tokens + model.value.distinct + 1), F.col("n")
    kept = 24 - model.value.part_bits
    pair = F.shiftleft(F.shiftrightunsigned("pair", kept), kept).alias("pair")
    rare = scored.where("place IS NOT NULL").select("slice", "place", "trained", F.inline("rare")).select("slice", "place", "trained", "gram", pair)
    # A pair that is not among the repeated ones occurs here alone.
    seen = F.coalesce(F.col("of_pair"), F.col("trained").cast("long"))
    found = rare.join(counts, "gram", "left").join(
        repeated.select(F.col("gram").alias("pair"), F.col("trained").alias("of_pair")), "pair", "left"
    ).select("slice", "place", F.coalesce("n", F.lit(0)).alias("n"), seen.alias("seen")).groupBy("slice", "place").agg(
        F.sum((n > 0).cast("long")).alias("more_known"), F.sum(F.log10((n + 1) / cells)).alias("more_base"),
        F.sum(F.log10((n + 1) / cells / (n / SMOOTHING + 1)) + F.log10(1 + F.col("seen") * cells / (SMOOTHING * (n + 1)))).alias("more_score"),
    )
    rows = scored.where("place IS NOT NULL").drop("trained", "rare", "part", "keys", "n", "places")
    sums = lambda name, *more: sum((F.coalesce(m, F.lit(0)) for m in more), F.col(name)).alias(name)
    return rows.join(found, ["slice", "place"], "left").join(more, ["slice", "place"], "left").select(
        "doc_id", "n_tokens", sums("n_known", "more_known"), F.lit(model.value.tokens).cast("long").alias("train_tokens"),
        sums("base_score", "more_base"), sums("score", "more_score", "more_open"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by a model of six sevenths of them, chosen by a checksum of their id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), ~held_out)
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
