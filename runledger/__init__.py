"""runledger: pipeline-run metadata pages turned into typed, queryable Spark tables.

Pages of JSON records fetched from a pipeline-metadata API (pipeline runs, task runs and
operations) are validated, flattened, typed, reduced to the latest version per id and merged
into Parquet tables, in batch or incrementally with Structured Streaming. Reports over the
stored tables (failure rates, lineage graphs, data quality, forecasts) are plain DataFrame jobs.
"""

from runledger.entities import ENTITIES, OPERATIONS, PIPELINE_RUNS, TASK_RUNS, EntitySpec, entity

__all__ = ["ENTITIES", "OPERATIONS", "PIPELINE_RUNS", "TASK_RUNS", "EntitySpec", "entity"]
