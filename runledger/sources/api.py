"""Live source: fetch pages of one entity from the pipeline-metadata API on the executors.

Each requested ``(load_id, page)`` becomes one row of a DataFrame spread over the cluster; the
pages are fetched in parallel inside ``mapInPandas`` tasks, each request on a
connection of its own. A failed request (transport error, timeout or HTTP error status, after bounded
retries) yields the API's error envelope as the page body, so a failure is a row and the job
carries on. The bearer token is read on the executor from an environment variable and is never
stored in a row. A live source is not repeatable, so pages are landed before anything reads them.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from runledger.sources.tables import LANDED_PAGES_SCHEMA, load_requests, read_landed_pages
from runledger.workspace import new_folder

# The fetch functions travel to the Python workers by value, so executors need no installed copy
# of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN_ENV = "RUNLEDGER_API_TOKEN"
BASE_URL_CONF = "runledger.api.base_url"
TIMEOUT_SECONDS = 30
RETRIES = 3


def error_envelope(entity: str, text: str) -> str:
    """The API's error shape: the error text, its code and an empty list named after the entity."""
    return json.dumps({"error": text, "error_code": "API_ERROR", entity: []})


def page_url(base_url: str, entity: str, page: int, per_page: int) -> str:
    query = urllib.parse.urlencode({"page": page, "per_page": per_page})
    return f"{base_url.rstrip('/')}/api/engine/public/{entity}?{query}"


def http_fetch(base_url: str | None, entity: str, page: int, per_page: int) -> str:
    """GET one page with a timeout and bounded retries; the error envelope on failure."""
    if not base_url:
        return error_envelope(entity, "no API base URL configured")
    request = urllib.request.Request(page_url(base_url, entity, page, per_page))
    token = os.environ.get(TOKEN_ENV)
    if token:
        request.add_header("Authorization", f"Bearer {token}")
    last = "request failed"
    for attempt in range(RETRIES):
        try:
            with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
                return response.read().decode("utf-8")
        except urllib.error.HTTPError as exc:
            last = f"HTTP {exc.code}: {exc.reason}"
            if exc.code < 500 and exc.code != 429:
                break
        except (OSError, http.client.HTTPException, UnicodeDecodeError) as exc:
            last = str(exc)
        time.sleep(min(2 ** attempt, 10))
    return error_envelope(entity, last)


def requested_pages(requests: DataFrame) -> DataFrame:
    """One row per requested ``(load_id, page)`` of every load request."""
    return requests.select("load_id", "entity", "per_page", F.explode(F.sequence("page_from", "page_to")).alias("page"))


def fetch_pages(requests: DataFrame, base_url: str | None,
                fetch: Callable[[str | None, str, int, int], str] = http_fetch,
                partitions: int | None = None, copy: int | None = None) -> DataFrame:
    """Fetch every requested page in parallel; rows in the landed-pages schema.

    Pass ``copy`` when pages are fetched again, so that their file paths differ from the first ones.
    """
    suffix = "" if copy is None else f"-{copy}"
    pages = requested_pages(requests)
    n = partitions or pages.sparkSession.sparkContext.defaultParallelism
    pages = pages.repartition(n, "load_id", "page")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies, landed = [], []
            for entity, page, per_page in zip(batch["entity"], batch["page"], batch["per_page"]):
                bodies.append(fetch(base_url, entity, int(page), int(per_page)))
                landed.append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
            yield pd.DataFrame({
                "file_path": [f"landing/entity={e}/load_id={lid}/page-{int(p):06d}{suffix}.json"
                              for e, lid, p in zip(batch["entity"], batch["load_id"], batch["page"])],
                "entity": batch["entity"],
                "load_id": batch["load_id"],
                "page": batch["page"].astype("int32"),
                "landed_at": landed,
                "body": bodies,
            })

    return pages.mapInPandas(run, LANDED_PAGES_SCHEMA)


def land_pages(pages: DataFrame, landing_dir: str) -> None:
    """Append fetched pages to a landing folder, where loads and streams pick them up."""
    pages.write.mode("append").parquet(landing_dir)


def fetch_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every requested page of the load requests from the API and land it; the landed rows.

    The API base URL comes from the session setting ``runledger.api.base_url``.
    """
    base_url = spark.conf.get(BASE_URL_CONF, None)
    landing = new_folder(spark, "landing")
    land_pages(fetch_pages(load_requests(spark, root), base_url), landing)
    return read_landed_pages(spark, landing)


class PageBlock(InputPartition):
    """Pages that one task fetches in turn."""

    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


class _PageReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.entity, self.base_url = options["entity"], options.get("base_url")
        self.load_id, self.per_page = int(options.get("load_id", 0)), int(options.get("per_page", 100))
        self.first = int(options.get("page", 1))
        self.last, self.block = int(options.get("last_page", self.first)), int(options.get("pages_per_task", 10))

    def partitions(self) -> list[PageBlock]:
        starts = range(self.first, self.last + 1, self.block)
        return [PageBlock(start, min(start + self.block - 1, self.last)) for start in starts]

    def read(self, partition: PageBlock) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            body = http_fetch(self.base_url, self.entity, page, self.per_page)
            path = f"landing/entity={self.entity}/load_id={self.load_id}/page-{page:06d}.json"
            yield path, self.entity, self.load_id, page, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body


class MetadataApi(DataSource):
    """``spark.read.format("pipeline_metadata_api")``: pages of one entity as rows of the landed-pages schema.

    Options: ``entity``; ``page`` (1) and ``last_page`` (the same); ``per_page`` (100); ``base_url``; ``load_id`` to stamp
    rows with (0); ``pages_per_task`` (10). A failed request gives its error envelope as the body.
    """

    @classmethod
    def name(cls) -> str:
        return "pipeline_metadata_api"

    def schema(self):
        return LANDED_PAGES_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _PageReader(dict(self.options))


def fetch_entity(spark: SparkSession, entity: str, page: int = 1, per_page: int = 100, last_page: int | None = None,
                 load_id: int = 0, base_url: str | None = None) -> DataFrame:
    """One page of an entity, or all up to ``last_page``, in pages of ``per_page`` records.

    Every read of the result asks the API again, so write it before reading it twice.
    """
    spark.dataSource.register(MetadataApi)
    options = {"entity": entity, "page": page, "last_page": last_page or page, "per_page": per_page, "load_id": load_id}
    reader = spark.read.format(MetadataApi.name()).options(**options)
    return (reader.option("base_url", base_url) if base_url else reader).load()


def fetch_entity_page(spark: SparkSession, root: str) -> DataFrame:
    """Fetch the first page of the newest load request again: the response or its error envelope."""
    newest = load_requests(spark, root).orderBy(F.desc("load_id")).first()
    if newest is None:
        return spark.createDataFrame([], LANDED_PAGES_SCHEMA)
    landing = new_folder(spark, "landing")
    land_pages(fetch_entity(spark, newest["entity"], newest["page_from"], newest["per_page"], load_id=newest["load_id"],
                            base_url=spark.conf.get(BASE_URL_CONF, None)), landing)
    return read_landed_pages(spark, landing)
