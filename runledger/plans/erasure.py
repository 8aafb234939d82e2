"""Erasing an account from the stored tables and from the landed pages they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.entities import ENTITIES
from runledger.functions import json as J
from runledger.operators.merge import delete_where
from runledger.operators.pages import parse_files
from runledger.sources import tables as T
from runledger.workspace import new_folder


def pages_without(pages: DataFrame, account: str) -> DataFrame:
    """Landed pages without an account's records, with ``rewritten`` true where some were removed.

    Of a body that is a JSON object, the elements of ``results`` whose ``accountId`` is the account are taken out; the rest
    keeps its content, and the file stays. A file with any other body is dropped if it contains the account's text.
    """
    files, results = parse_files(pages), J.results_array(F.col("doc"))
    theirs = lambda rec: F.coalesce(F.try_variant_get(rec, "$.accountId", "string") == account, F.lit(False))
    hit = F.col("parsed") & F.coalesce(F.exists(results, theirs), F.lit(False))
    left = F.to_json(F.filter(results, lambda rec: ~theirs(rec)))
    others = F.map_filter(F.try_variant_get("doc", "$", "map<string,variant>"), lambda k, v: k != "results")
    rest = F.regexp_replace(F.to_json(others), r"^\{", "")
    body = F.concat(F.lit('{"results":'), left, F.when(rest == "}", rest).otherwise(F.concat(F.lit(","), rest)))
    return files.where(F.col("parsed") | ~F.contains("body", F.lit(account))).withColumn("rewritten", hit).select(
        *[F.when(hit, body).otherwise(F.col(c)).alias(c) if c == "body" else c for c in T.LANDED_PAGES_SCHEMA.names], "rewritten"
    )


def erase(spark: SparkSession, pages: DataFrame, stored: dict[str, DataFrame], account: str, output_root: str) -> DataFrame:
    """Write the four tables without an account under ``output_root``; how many rows or files each lost and kept.

    The inputs stay as they are. Loading the new pages into the new tables brings back no row of the account.
    """
    counts = []
    for name, table in stored.items():
        path = T.table_path(output_root, ENTITIES[name].table)
        T.write_table(delete_where(table, F.col("account_id") == account), path)
        kept = spark.read.parquet(path).count()
        counts.append((ENTITIES[name].table, table.count() - kept, kept))
    path = T.table_path(output_root, "landed_pages")
    T.write_table(pages_without(pages, account), path)
    kept = spark.read.parquet(path).where("NOT rewritten").count()
    counts.append(("landed_pages", pages.count() - kept, kept))
    return spark.createDataFrame(counts, "table_name string, removed long, kept long")


def largest_account(runs: DataFrame) -> str | None:
    """The account with the most pipeline runs; of equals, the least."""
    first = runs.where("account_id IS NOT NULL").groupBy("account_id").count().orderBy(F.desc("count"), "account_id").first()
    return first["account_id"] if first else None


def erase_account(spark: SparkSession, root: str) -> DataFrame:
    """Erase the account with the most pipeline runs from new copies of the tables and landed pages."""
    stored = {name: T.stored(spark, root, name) for name in ENTITIES}
    account = largest_account(stored["pipeline_runs"])
    if account is None:
        return spark.createDataFrame([], "table_name string, removed long, kept long")
    return erase(spark, T.landed_pages(spark, root), stored, account, new_folder(spark, "erased"))
