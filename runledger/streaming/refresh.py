"""Incremental refresh: keep an entity table current from landing files as they arrive.

Landed files arrive as rows of the landed-pages schema in Parquet files dropped into a landing
folder (one or more landed files per dropped file). A Structured Streaming query with a declared
schema stages every new landed file (parse, flatten, type) and appends its records to a history that is
never rewritten; its checkpoint makes a restart neither skip nor repeat a file. Publishing applies the batch load
rules: loads take effect by ``load_id``, never by arrival, and a load that fails (even after part of it was
taken in) contributes nothing.

Records, stored rows and the current table are dealt into buckets by id. Beside the records, the history keeps one
small row per file: whether it is valid, whether it holds a bad record, and the buckets its records are in. A
new file or load request can change the outcome only of its own load, so a publish reads these small rows,
finds the buckets of such loads, and reads and writes those buckets alone. A version is a list that names the folder
of every bucket; buckets that did not change keep theirs. Publishing with nothing new writes nothing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from runledger.entities import EntitySpec
from runledger.operators.merge import without_keys
from runledger.operators.places import with_places
from runledger.plans.loads import accepted_records, load_report, winners
from runledger.plans.staging import stage
from runledger.sources.tables import LANDED_PAGES_SCHEMA, read_entity_table

FILES = (
    "file_path string, load_id long, page int, valid boolean, n_records long, position int, problem string, "
    "bad_fields array<string>, buckets array<int>"
)
SLICES = 8  # tasks that write a large bucket


def _with_numbers(schema: StructType, *names: str) -> StructType:
    """``schema`` with integer columns that come from folder names."""
    return StructType(schema.fields + [StructField(name, IntegerType()) for name in names])


@dataclass
class IncrementalRefresh:
    """One entity's refresh: where files land, where history, checkpoint and versions live.

    The number of ``buckets`` is fixed with the first file taken in. Choose it so that a bucket of the current
    table fills about one file.
    """

    spec: EntitySpec
    landing_dir: str
    state_dir: str
    files_per_trigger: int = 1000
    buckets: int = 16

    def folder(self, *names: str) -> str:
        return os.path.join(self.state_dir, *names)

    def bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def stream(self, spark: SparkSession) -> DataFrame:
        """Landed files of this entity as a stream, oldest landing first."""
        return (
            spark.readStream.schema(LANDED_PAGES_SCHEMA)
            .option("maxFilesPerTrigger", self.files_per_trigger)
            .parquet(self.landing_dir)
            .where(F.col("entity") == self.spec.name)
        )

    def take_in(self, spark: SparkSession) -> None:
        """Stage every landed file not yet taken in and append it to the history; then stop."""
        query = (
            self._staged(self.stream(spark))
            .writeStream.foreachBatch(self._append)
            .option("checkpointLocation", self.folder("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _staged(self, pages: DataFrame) -> DataFrame:
        return stage(pages, [self.spec]).drop("body_md5", "bad_record")

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the history: its records by bucket, then a row for each of its files.

        The file rows are written last. A batch that has them is complete and not written again; of one that
        was cut short, the records are overwritten.
        """
        spark, name = batch.sparkSession, f"batch_id={batch_id}"
        if self._exists(spark, self.folder("files", name, "_SUCCESS")):
            return
        rows = self.folder("records", name)
        batch.withColumn("bucket", self.bucket(F.col("id"))).repartition("bucket").write.partitionBy("bucket").mode("overwrite").option("compression", "zstd").parquet(rows)
        written = spark.read.schema(_with_numbers(batch.schema, "bucket")).parquet(rows)
        bad = F.col("problem").isNotNull() | (F.size("bad_fields") > 0)
        written.groupBy("file_path", "load_id", "page").agg(
            F.first("valid").alias("valid"), F.max("n_records").alias("n_records"), F.min("position").alias("position"),
            F.max(F.when(bad, "bad record")).alias("problem"), F.array().cast("array<string>").alias("bad_fields"),
            F.collect_set(F.when(F.col("position").isNotNull(), F.col("bucket"))).alias("buckets"),
        ).write.mode("overwrite").parquet(self.folder("files", name))

    def files(self, spark: SparkSession) -> DataFrame:
        """One row per landed file taken in so far, with the ``batch_id`` that took it in."""
        path, schema = self.folder("files"), f"{FILES}, batch_id long"
        return spark.read.schema(schema).parquet(path) if self._exists(spark, path) else spark.createDataFrame([], schema)

    def records(self, spark: SparkSession, buckets: list[int]) -> DataFrame:
        """The staged records of some buckets; no others are read."""
        schema = self._staged(spark.createDataFrame([], LANDED_PAGES_SCHEMA)).schema
        path = self.folder("records")
        if not self._exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(_with_numbers(schema, "batch_id", "bucket")).parquet(path).where(F.col("bucket").isin(buckets))

    def publish(self, spark: SparkSession, requests: DataFrame, stored: DataFrame) -> DataFrame:
        """Bring the buckets of changed loads up to date and return the current table.

        ``stored`` is the table before any load. It is dealt into buckets by the first publish and not read later.
        """
        requests = requests.where(F.col("entity") == self.spec.name)
        covered = requests.select("load_id", "requested_at")
        files = self.files(spark)
        through = files.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
        number, before = self._latest(spark)
        if before is None:
            self._write(self._dealt(stored.select(*self.spec.columns)), self.folder("base"))
            places, changed = {}, list(range(self.buckets))
        else:
            places = {row["bucket"]: row["folder"] for row in spark.read.parquet(self.folder("versions", before, "buckets")).collect()}
            known = spark.read.schema(covered.schema).parquet(self.folder("versions", before, "requests"))
            last = spark.read.parquet(self.folder("versions", before, "through")).first()[0]
            touched = files.where(F.col("batch_id") > last).select("load_id").unionByName(
                covered.exceptAll(known).unionByName(known.exceptAll(covered)).select("load_id")).distinct()
            found = files.join(touched, "load_id", "left_semi").select(F.explode("buckets").alias("bucket")).distinct()
            changed = [row["bucket"] for row in found.collect()]
            if not changed and last == through:
                return self._read(spark, places)
        version = f"v={number + 1:08d}"
        if changed:
            base = read_entity_table(spark, self.folder("base"), self.spec) if len(changed) == self.buckets else self._base(spark, changed)
            records, report = self.records(spark, changed), load_report(files, requests)
            latest = winners(records, report, requests, self.spec).select(*self.spec.columns)
            self._write(self._merged(with_places(base), latest, accepted_records(records, report, self.spec)), self.folder("current", version))
        places |= {bucket: version for bucket in changed}
        covered.write.mode("overwrite").parquet(self.folder("versions", version, "requests"))
        spark.createDataFrame(list(places.items()), "bucket int, folder string").coalesce(1).write.mode("overwrite").parquet(
            self.folder("versions", version, "buckets"))
        spark.createDataFrame([(through,)], "through long").coalesce(1).write.mode("overwrite").parquet(self.folder("versions", version, "through"))
        return self._read(spark, places)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Rows with their bucket, all of an id in one task; a large bucket is shared by several tasks."""
        share = F.pmod(F.hash("id"), F.lit(SLICES)).alias("slice")
        return rows.select("*", self.bucket(F.col("id")).alias("bucket"), share).repartition("bucket", "slice")

    def _merged(self, base: DataFrame, latest: DataFrame, ids: DataFrame | None = None) -> DataFrame:
        """Base rows whose id has no landed record, and the latest records; ``ids`` may give the ids of these.

        Base rows lie by bucket already and are written by the tasks that read them.
        """
        kept = without_keys(base, latest if ids is None else ids)
        return kept.withColumn("bucket", self.bucket(F.col("id"))).unionByName(self._dealt(latest).drop("slice"))

    def _write(self, dealt: DataFrame, path: str) -> None:
        dealt.drop("slice").write.partitionBy("bucket").mode("overwrite").option("compression", "zstd").parquet(path)

    def _base(self, spark: SparkSession, buckets: list[int]) -> DataFrame:
        schema = _with_numbers(self.spec.schema, "bucket")
        return spark.read.schema(schema).parquet(self.folder("base")).where(F.col("bucket").isin(buckets)).select(*self.spec.columns)

    def _read(self, spark: SparkSession, places: dict[int, str]) -> DataFrame:
        """The current table: every bucket from the version that wrote it last. An empty bucket has no folder."""
        folders = [self.folder("current", version, f"bucket={bucket}") for bucket, version in places.items()]
        there = [folder for folder in folders if self._exists(spark, folder)]
        return read_entity_table(spark, there, self.spec) if there else spark.createDataFrame([], self.spec.schema)

    def refresh(self, spark: SparkSession, requests: DataFrame, stored: DataFrame) -> DataFrame:
        """Take in new files and publish the current table."""
        self.take_in(spark)
        return self.publish(spark, requests, stored)

    def _exists(self, spark: SparkSession, path: str) -> bool:
        fs, place = self._fs(spark, path)
        return fs.exists(place)

    def _fs(self, spark: SparkSession, path: str):
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p

    def _latest(self, spark: SparkSession) -> tuple[int, str | None]:
        """The number and name of the newest complete version; one is complete once ``through``, its last part, is."""
        fs, path = self._fs(spark, self.folder("versions"))
        names = sorted((s.getPath().getName() for s in fs.listStatus(path)), reverse=True) if fs.exists(path) else []
        for name in names:
            if self._exists(spark, self.folder("versions", name, "through", "_SUCCESS")):
                return int(name[2:]), name
        return 0, None
