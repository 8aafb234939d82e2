"""Mix documents so that sources reach target sizes, by entropy balancing.

Each document gets a rate, how often the mix takes it. Of all rates that meet the targets, the ones
nearest to taking every word once (in relative entropy) are exponentials of a sum of multipliers,
one per margin value. The multipliers solve a smooth convex problem; each Newton iteration sums its
gradient and curvature over the distributed table of cells. With sources as the only margin no multiplier
depends on another, so each source's row takes its own Newton steps, however many sources there are.
Rates are then rounded to whole copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.ngram_join import sent_if_small
from runledger.llm.words import WORD_PATTERN
from runledger.operators.sequence import dense_index, rank_within
from runledger.workspace import materialize

MARGIN_VALUES = 4096
MOST_REPEATS = 3.0


def limited_share(sources: DataFrame, most: float = MOST_REPEATS) -> Column:
    """Each source's part by ``weight`` of the total ``source_size``; none gets over ``most`` times its own.

    What exceeds a limit is shared anew by weight among the others until none is above.
    """
    weight, limit, level = F.col("weight"), most * F.col("source_size"), 0.0
    while True:
        full = weight * level > limit
        left, open_ = sources.agg(
            F.sum("source_size") - F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(~full, weight))
        ).first()
        if not open_ or left / open_ <= level * (1 + 1e-12):
            return F.least(weight * level, limit)
        level = left / open_


def _rate(size: Column, target: Column) -> Column:
    """How often to take a source of ``size`` to reach ``target``; once if either is zero."""
    @F.arrow_udf("double")
    def solve(sizes: pa.Array, targets: pa.Array) -> pa.Array:
        size, goal = (c.to_numpy(zero_copy_only=False).astype(float) for c in (sizes, targets))
        free = (size > 0) & (goal > 0)
        size, goal = np.where(free, size, 1.0), np.where(free, goal, 1.0)
        multiplier = np.zeros(len(size))
        while (np.abs(miss := 1 - goal / (size * np.exp(multiplier))) > 1e-12).any():
            multiplier -= np.clip(miss, -2, 2)
        return pa.array(np.exp(multiplier))
    return solve(size, target)


def _moments(columns: list[str], multipliers: list[dict]):
    """Per task: the size taken for each margin value and for each two that share cells."""
    def run(batches):
        sums: dict[tuple, float] = {}
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in columns)))
            for key, size in zip(keys, batch.column("size").to_pylist()):
                own = [(i, k) for i, k in enumerate(key) if k in multipliers[i]]
                taken = size * np.exp(sum(multipliers[i][k] for i, k in own))
                for i, a in own:
                    for j, b in own:
                        sums[i, a, j, b] = sums.get((i, a, j, b), 0.0) + taken
        kinds = (pa.int32(), pa.string(), pa.int32(), pa.string())
        keys = list(zip(*sums)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(k, t) for k, t in zip(keys, kinds)), pa.array(list(sums.values()), pa.float64())],
            ["i", "a", "j", "b", "taken"],
        )
    return run


def balance(cells: DataFrame, targets: dict[str, dict], tolerance: float = 1e-9) -> list[dict]:
    """Multipliers, per column of ``targets``, whose exponentials meet the target sizes.

    ``cells`` has the target columns (strings) and ``size``. A value of zero size or target is left
    out and keeps the rate that its other columns give. There may be ``MARGIN_VALUES`` values at most.
    """
    columns = list(targets)
    wanted = {(i, v): t for i, c in enumerate(columns) for v, t in targets[c].items() if t > 0}
    if len(wanted) > MARGIN_VALUES:
        raise ValueError(f"{len(wanted)} values to balance; at most {MARGIN_VALUES} are supported")
    place = {key: n for n, key in enumerate(wanted)}
    goal, found = np.array(list(wanted.values())), np.zeros(len(wanted))
    for _ in range(100 if len(goal) else 0):
        multipliers = [{v: found[n] for (j, v), n in place.items() if i == j} for i in range(len(columns))]
        moments = cells.mapInArrow(_moments(columns, multipliers), "i int, a string, j int, b string, taken double")
        curve = np.zeros((len(goal), len(goal)))
        for i, a, j, b, taken in moments.groupBy("i", "a", "j", "b").agg(F.sum("taken")).collect():
            curve[place[i, a], place[j, b]] = taken
        miss = curve.diagonal() - goal
        if np.abs(miss).max() <= tolerance * goal.max():
            break
        found -= np.clip(np.linalg.lstsq(curve, miss, rcond=1e-12)[0], -2, 2)
    else:
        if len(goal):
            raise ValueError("the targets contradict each other")
    return multipliers if len(goal) else [{} for _ in columns]


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _copies() -> Column:
    """Whole copies of the row at ``rank``, so that the first n rows get ``n * rate``, rounded."""
    until = lambda rank: F.floor(F.col("_rate") * rank + 0.5)
    return (until(F.col("rank")) - until(F.col("rank") - 1)).cast("int")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = MOST_REPEATS) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to every document.

    ``documents`` needs ``source`` and ``size`` (its words). Sources in code-point order, null last,
    weigh as ``weights`` says, over and over, and share the total size; none gets over ``most`` times
    its own. No document is taken more than ``most`` times, rounded up.

    Within a source the rates are rounded in order of size, which keeps the error below its largest
    document; then one document, of the size nearest to what is still missing or too much, is taken
    once more or once less. Equal rows are dealt with one by one.
    """
    spark = documents.sparkSession
    order = F.struct((-F.col("size")).alias("size"), F.xxhash64(*documents.columns).alias("hash")).alias("_order")
    ranked = rank_within(documents.select(F.struct("*").alias("document"), "source", "size", order), "source", "_order")
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.col("row_index") % len(weights) + 1).cast("int")
    sources = dense_index(sizes, [F.col("source").asc_nulls_last()]).withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn)
    )
    targets = sources.select(F.col("source").alias("_source"), "source_size", limited_share(sources, most).alias("target"))
    plan = sent_if_small(materialize(targets.withColumn("_rate", _rate(F.col("source_size"), F.col("target"))), spark, "source-plan"))
    rounded = ranked.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("copies", _copies())
    taken = rounded.groupBy(F.col("source").alias("_of"), "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
    missing = sent_if_small(materialize(taken.select("_of", (F.col("target") - F.col("taken")).alias("missing")), spark, "missing"))
    step = F.when(F.col("missing") > 0, 1).otherwise(-1)
    gain = F.abs("missing") - F.abs(F.abs("missing") - F.col("size"))
    fits = (gain > 0) & (F.col("copies") + step).between(0, int(most))
    open_ = rounded.join(missing, F.col("source").eqNullSafe(F.col("_of"))).where(fits)
    best = open_.groupBy("source").agg(F.max_by(F.struct("rank", step.alias("step")), F.struct(gain, "rank")).alias("best"))
    changes = sent_if_small(materialize(
        best.select(F.col("source").alias("_of"), F.col("best.rank").alias("_rank"), F.col("best.step").alias("_step")), spark, "changes"
    ))
    changed = F.col("source").eqNullSafe(F.col("_of")) & (F.col("rank") == F.col("_rank"))
    return rounded.join(changes, changed, "left").select(
        "document.*", "source_size", "target", (F.col("copies") + F.coalesce("_step", F.lit(0))).alias("copies")
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of all documents takes of each, in words."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = materialize(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), spark, "sizes")
    return mix_sources(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
