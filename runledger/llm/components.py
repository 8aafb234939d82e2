"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.workspace import materialize


def components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``links`` (columns ``a``, ``b``, both long).

    ``component`` is the smallest node reachable. In each round a node takes the smallest label
    among its neighbours and then that label's own label, so the number of rounds grows with the
    logarithm of a chain's length. Minima are combined before each shuffle, so a node with very many links
    costs one row per task. Every round is written to shared storage.
    """
    spark = links.sparkSession
    pairs = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    pairs = materialize(pairs.where("a <> b").distinct(), spark, "links")
    labels = materialize(
        pairs.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")),
        spark, "labels",
    )
    while True:
        seen = pairs.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("offered")
        )
        lower = labels.join(seen, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "offered").alias("component")
        )
        lower = materialize(lower, spark, "labels")
        jump = lower.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        changed = lower.where("before <> component").limit(1).count()
        if not changed:
            return lower.select("node", "component")
        labels = materialize(
            lower.join(jump, "component").select("node", F.col("beyond").alias("component")), spark, "labels"
        )
