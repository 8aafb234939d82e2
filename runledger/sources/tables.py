"""Readers and writers for the landed pages, the load requests and the typed entity tables.

Every read declares its schema, so nothing is inferred and column pruning and filter pushdown
reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from runledger.entities import ENTITIES, EntitySpec

LANDED_PAGES_SCHEMA = StructType(
    [
        StructField("file_path", StringType(), False),
        StructField("entity", StringType(), False),
        StructField("load_id", LongType(), False),
        StructField("page", IntegerType(), False),
        StructField("landed_at", TimestampNTZType(), False),
        StructField("body", StringType(), False),
    ]
)

LOAD_REQUESTS_SCHEMA = StructType(
    [
        StructField("load_id", LongType(), False),
        StructField("entity", StringType(), False),
        StructField("requested_at", TimestampNTZType(), False),
        StructField("page_from", IntegerType(), False),
        StructField("page_to", IntegerType(), False),
        StructField("per_page", IntegerType(), False),
    ]
)


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed response files, one row each: where it landed, which load and page, and its body."""
    return spark.read.schema(LANDED_PAGES_SCHEMA).parquet(path)


def read_load_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOAD_REQUESTS_SCHEMA).parquet(path)


def read_entity_table(spark: SparkSession, path: str | list[str], spec: EntitySpec) -> DataFrame:
    """A typed entity table with its declared schema, columns in table order; it may lie in several folders."""
    return spark.read.schema(spec.schema).parquet(*([path] if isinstance(path, str) else path)).select(*spec.columns)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields input splits for less than half of them.

    Landed bodies are large text, so a file with few row groups would otherwise be parsed by a
    handful of tasks. A scan that already has enough splits is left as it is (no shuffle).
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def landed_pages(spark: SparkSession, root: str, parse: bool = True) -> DataFrame:
    """The landed-pages table; spread over all cores when its bodies are going to be parsed."""
    pages = read_landed_pages(spark, table_path(root, "landed_pages"))
    return spread(pages) if parse else pages


def load_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_load_requests(spark, table_path(root, "load_requests"))


def stored(spark: SparkSession, root: str, entity: str) -> DataFrame:
    spec = ENTITIES[entity]
    return read_entity_table(spark, table_path(root, spec.table), spec)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as Parquet, packed with zstd; by default refuse to touch an existing location."""
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw landed files laid out as ``.../entity=<e>/load_id=<n>/page-<6 digits>[-<copy>].json``.

    Each file becomes one row with the columns of :data:`LANDED_PAGES_SCHEMA`; the load and page
    come from the path and ``landed_at`` from the file's modification time.
    """
    raw = spark.read.text(os.path.join(path, "entity=*", "load_id=*", "*.json"), wholetext=True)
    file_path = F.col("_metadata.file_path")
    return raw.select(
        file_path.alias("file_path"),
        F.regexp_extract(file_path, r"entity=([^/]+)/", 1).alias("entity"),
        F.regexp_extract(file_path, r"load_id=(\d+)/", 1).cast("bigint").alias("load_id"),
        F.regexp_extract(file_path, r"page-(\d+)", 1).cast("int").alias("page"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("body"),
    )


_DDL_TYPES = {
    "string": "STRING",
    "timestamp_ntz": "TIMESTAMP_NTZ",
    "decimal(38,0)": "DECIMAL(38,0)",
    "double": "DOUBLE",
}


def table_ddl(name: str, path: str, spec: EntitySpec) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for an entity table with its declared types and NOT NULL id."""
    cols = []
    for field in spec.schema.fields:
        kind = _DDL_TYPES[field.dataType.simpleString()]
        default = " DEFAULT localtimestamp()" if field.name == "loaded_at" else ""
        cols.append(f"`{field.name}` {kind}{'' if field.nullable else ' NOT NULL'}{default}")
    return f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet LOCATION '{path}'"


def create_if_missing(spark: SparkSession, name: str, path: str, spec: EntitySpec) -> DataFrame:
    """Create the typed table unless it exists; existing rows are kept. Returns the table."""
    spark.sql(table_ddl(name, path, spec))
    return spark.table(name)


def insert_rows(spark: SparkSession, name: str, rows: DataFrame, spec: EntitySpec) -> None:
    """Append rows to a catalog table in its column order."""
    rows.select(*spec.columns).write.insertInto(name)
