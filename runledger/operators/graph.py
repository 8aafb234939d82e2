"""Dependency-graph operators over ``(src, dst)`` edge DataFrames.

All algorithms are iterative DataFrame joins: each round joins only the rows that changed in the
previous round (semi-naive evaluation) and is checkpointed into the shared checkpoint folder, so
the plan stays short and a lost executor recomputes one round, not the whole history. The number
of rounds is the length of the longest chain, not the number of nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.workspace import materialize, materialize_counted


def _cut(df: DataFrame) -> DataFrame:
    """Write one round's result to the shared checkpoint folder and continue from the files."""
    return materialize(df, df.sparkSession, "graph")


def dependency_pairs(ops: DataFrame) -> DataFrame:
    """Distinct ``(id, depends_on)`` for each string element of a row's ``dependencies`` JSON array."""
    deps = F.try_variant_get(F.try_parse_json(F.col("dependencies")), "$", "array<variant>")
    exploded = ops.select("id", F.explode(deps).alias("d"))
    is_text = F.schema_of_variant(F.col("d")) == F.lit("STRING")
    return (
        exploded.where(is_text)
        .select("id", F.variant_get(F.col("d"), "$", "string").alias("depends_on"))
        .distinct()
    )


def graph(ops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (distinct ids) and edges ``src -> dst`` between known nodes, self edges included.

    Both are written out once, since every round of an iteration reads them again.
    """
    nodes = _cut(ops.select("id").where(F.col("id").isNotNull()).distinct())
    pairs = dependency_pairs(ops)
    edges = pairs.join(nodes.select(F.col("id").alias("depends_on")), "depends_on", "left_semi").select(
        F.col("id").alias("src"), F.col("depends_on").alias("dst")
    )
    return nodes, _cut(edges)


def longest_chains(nodes: DataFrame, edges: DataFrame, weight: str | None = None) -> DataFrame:
    """Per node: ``depth`` (edges on the longest chain below it) and ``path`` (summed weights on it).

    A node with no out-edges has depth 0 and path = its weight. A node is resolved once all its
    successors are; nodes on a cycle or reaching one never resolve and get NULL. ``nodes`` has
    ``id`` and, when ``weight`` is given, that column. A round touches only nodes with a resolved
    successor, not all that are still open.
    """
    w = F.col(weight).cast("double") if weight else F.lit(0.0)
    weighted = nodes.select(F.col("id").alias("src"), w.alias("w"))
    outdeg = edges.groupBy("src").agg(F.count("*").alias("outdeg"))
    links = _cut(edges.join(weighted.join(outdeg, "src"), "src"))
    fresh = _cut(weighted.join(outdeg, "src", "left_anti").select(
        F.col("src").alias("id"), F.lit(0).alias("depth"), F.col("w").alias("path")
    ))
    resolved, waiting = fresh, None
    while True:
        reached = links.join(fresh.withColumnRenamed("id", "dst"), "dst").select(
            "src", "w", "outdeg", F.lit(1).cast("bigint").alias("done"), "depth", "path"
        )
        merged = (reached.unionByName(waiting) if waiting else reached).groupBy("src", "w", "outdeg").agg(
            F.sum("done").alias("done"), F.max("depth").alias("depth"), F.max("path").alias("path")
        )
        touched, n_ready = materialize_counted(
            merged.withColumn("_ready", F.col("done") == F.col("outdeg")), edges.sparkSession, "graph", "_ready"
        )
        if n_ready == 0:
            return nodes.select("id").join(resolved, "id", "left").select("id", "depth", "path")
        fresh = touched.where("_ready").select(
            F.col("src").alias("id"), (F.col("depth") + 1).alias("depth"), (F.col("w") + F.col("path")).alias("path")
        )
        waiting = touched.where(~F.col("_ready")).drop("_ready")
        resolved = resolved.unionByName(fresh)


def reachable(edges: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Distinct ``(src, dst)`` where ``dst`` is reachable from ``src`` by one or more edges.

    With ``starts`` (a DataFrame of ``id``) only pairs whose ``src`` is a start are produced.
    """
    base = _cut(edges.select("src", "dst").distinct())
    frontier = base if starts is None else _cut(base.join(starts.select(F.col("id").alias("src")), "src", "left_semi"))
    closure = frontier
    while True:
        step = frontier.join(base.select(F.col("src").alias("dst"), F.col("dst").alias("next")), "dst").select(
            "src", F.col("next").alias("dst")
        ).distinct()
        frontier, n_new = materialize_counted(step.join(closure, ["src", "dst"], "left_anti"), edges.sparkSession,
                                              "closure")
        if n_new == 0:
            return closure
        closure = closure.unionByName(frontier)


def trim_acyclic(edges: DataFrame) -> DataFrame:
    """Edges among nodes that can lie on a cycle: repeatedly drop nodes with no in- or out-edge."""
    current, n_current = materialize_counted(edges.select("src", "dst").distinct(), edges.sparkSession, "core")
    while True:
        has_out = current.select(F.col("src").alias("id")).distinct()
        has_in = current.select(F.col("dst").alias("id")).distinct()
        both = has_out.join(has_in, "id")
        kept = current.join(both.select(F.col("id").alias("src")), "src", "left_semi").join(
            both.select(F.col("id").alias("dst")), "dst", "left_semi"
        )
        kept, n_kept = materialize_counted(kept, edges.sparkSession, "core")
        if n_kept == n_current:
            return kept
        current, n_current = kept, n_kept


def least_reaching(marks: DataFrame, edges: DataFrame) -> DataFrame:
    """Per node, the least mark that reaches it along the edges, from ``marks`` (``id``, ``mark``); others are left out."""
    known = _cut(marks.select("id", "mark", F.lit(True).alias("_new")))
    while True:
        news = known.where("_new").select(F.col("id").alias("src"), "mark")
        offers = edges.join(news, "src").groupBy(F.col("dst").alias("id")).agg(F.min("mark").alias("offer"))
        better = F.col("offer").isNotNull() & (F.col("mark").isNull() | (F.col("offer") < F.col("mark")))
        known, n_new = materialize_counted(
            known.join(offers, "id", "full").select("id", F.least("mark", "offer").alias("mark"), better.alias("_new")),
            edges.sparkSession, "marks", "_new",
        )
        if n_new == 0:
            return known.select("id", "mark")


def strongly_connected(edges: DataFrame) -> DataFrame:
    """Nodes on a directed cycle with the least id of their strongly connected component and its size.

    Every node takes the least id that reaches it. The nodes that in turn reach that id, through nodes with
    the same one, are its component. Components found are removed until no cycle is left, so the tables hold
    one row per node and edge, however large a component is.
    """
    core = trim_acyclic(edges)
    found = core.select(F.col("src").alias("id"), F.col("dst").alias("mark")).where(F.lit(False))
    while not core.isEmpty():
        ends = core.select(F.col("src").alias("id")).union(core.select("dst")).distinct()
        least = least_reaching(ends.withColumn("mark", F.col("id")), core)
        sources, targets = (least.select(F.col("id").alias(end), F.col("mark").alias(f"{end}_mark")) for end in ("src", "dst"))
        inner = _cut(core.join(sources, "src").join(targets, "dst").where("src_mark = dst_mark").select("src", "dst"))
        back = inner.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        members = least_reaching(least.where("id = mark"), back)
        found = found.unionByName(members)
        core = trim_acyclic(inner.join(members.select(F.col("id").alias("src")), "src", "left_anti").join(
            members.select(F.col("id").alias("dst")), "dst", "left_anti"
        ))
    sizes = found.groupBy("mark").agg(F.count("*").alias("size"))
    loops = edges.where("src = dst").select(F.col("src").alias("id"), F.lit(True).alias("loop")).distinct()
    return found.join(sizes, "mark").join(loops, "id", "left").where("size > 1 or loop").select(
        "id", F.col("mark").alias("cycle_id"), "size"
    )
