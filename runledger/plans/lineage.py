"""Lineage reports over the dependencies operations declare on one another.

Nodes are the distinct operation ids; an edge goes from an operation to each id named in its
``dependencies`` array (over all its rows). Edges to ids that are no operation are reported by
``dependency_edges`` and ignored by the graph algorithms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators import graph as G
from runledger.sources import tables as T


def _ops(spark, root):
    return T.stored(spark, root, "operations")


def dependency_edges(spark: SparkSession, root: str) -> DataFrame:
    """Every declared dependency as an edge, flagged ``known`` when it names a stored operation."""
    ops = _ops(spark, root)
    ids = ops.select(F.col("id").alias("depends_on")).distinct().withColumn("known", F.lit(True))
    return G.dependency_pairs(ops).join(ids, "depends_on", "left").select(
        "id", "depends_on", F.coalesce("known", F.lit(False)).alias("known")
    )


def operation_depth(spark: SparkSession, root: str) -> DataFrame:
    """Length of the longest chain of upstream dependencies behind each operation (NULL on cycles)."""
    nodes, edges = G.graph(_ops(spark, root))
    return G.longest_chains(nodes, edges).select("id", F.col("depth").cast("int").alias("depth"))


def upstream_closure(spark: SparkSession, root: str) -> DataFrame:
    """How many operations each operation depends on, directly and transitively."""
    nodes, edges = G.graph(_ops(spark, root))
    direct = edges.groupBy(F.col("src").alias("id")).agg(F.countDistinct("dst").alias("direct"))
    closure = G.reachable(edges).where(F.col("src") != F.col("dst"))
    upstream = closure.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("upstream"))
    return nodes.join(direct, "id", "left").join(upstream, "id", "left").select(
        "id", F.coalesce("direct", F.lit(0)).alias("direct"), F.coalesce("upstream", F.lit(0)).alias("upstream")
    )


def failure_blast_radius(spark: SparkSession, root: str) -> DataFrame:
    """For each failed operation, how many operations depend on it directly and transitively."""
    ops = _ops(spark, root)
    nodes, edges = G.graph(ops)
    failed = ops.where(F.col("operation_status") == "FAILED").select("id").distinct()
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    direct = reverse.join(failed.select(F.col("id").alias("src")), "src", "left_semi").groupBy(
        F.col("src").alias("id")).agg(F.countDistinct("dst").alias("direct"))
    down = (
        G.reachable(reverse, failed).where(F.col("src") != F.col("dst"))
        .groupBy(F.col("src").alias("id")).agg(F.count("*").alias("downstream"))
    )
    return failed.join(direct, "id", "left").join(down, "id", "left").select(
        "id", F.coalesce("direct", F.lit(0)).alias("direct"), F.coalesce("downstream", F.lit(0)).alias("downstream")
    )


def critical_path(spark: SparkSession, root: str) -> DataFrame:
    """Per task run, the longest duration-weighted chain of dependent operations."""
    ops = _ops(spark, root)
    weights = ops.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.coalesce(F.max("operation_duration"), F.lit(0.0)).alias("weight"))
    _, edges = G.graph(ops)
    paths = G.longest_chains(weights, edges, "weight")
    members = ops.where(F.col("task_run_id").isNotNull() & F.col("id").isNotNull()).select(
        "task_run_id", "id").distinct()
    return members.join(paths, "id").groupBy("task_run_id").agg(
        F.count("*").alias("operations"),
        F.when(F.count("path") == F.count("*"), F.max("path")).alias("critical_seconds"),
    )


def dependency_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Operations caught in circular dependencies, with their component's least id and size."""
    return G.strongly_connected(G.graph(_ops(spark, root))[1])
