"""Declarative specs of the three entity tables.

Each spec lists the camelCase JSON keys of a record in table order with the kind of value they
hold. Column names, the stored schema, the typed projection and the merge are all generated from
these lists, so the three loaders share one code path.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Kinds of field values and the Spark type each is stored as. JSON-valued fields are kept as
# JSON text, so stored tables stay comparable, hashable and readable by any Parquet engine.
STRING = "string"
TIMESTAMP = "timestamp"
COUNTER = "counter"
DOUBLE = "double"
JSON = "json"

COUNTER_TYPE = DecimalType(38, 0)

SPARK_TYPES = {
    STRING: StringType(),
    TIMESTAMP: TimestampNTZType(),
    COUNTER: COUNTER_TYPE,
    DOUBLE: DoubleType(),
    JSON: StringType(),
}


def snake_case(key: str) -> str:
    """camelCase JSON key to the snake_case column name (``pipelineRunId`` -> ``pipeline_run_id``)."""
    return re.sub(r"(?<!^)([A-Z])", r"_\1", key).lower()


@dataclass(frozen=True)
class Field:
    key: str
    kind: str
    name: str = ""  # column name, if not the key in snake_case

    @property
    def column(self) -> str:
        return self.name or snake_case(self.key)

    @property
    def spark_type(self):
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class EntitySpec:
    name: str  # entity name used in landing paths and load requests
    label: str  # plural label used in load messages
    table: str  # name of the stored table
    fields: tuple[Field, ...]
    change_column: str  # column that tells when a record last changed

    @property
    def columns(self) -> list[str]:
        """Stored columns in table order, ``loaded_at`` last."""
        return [f.column for f in self.fields] + ["loaded_at"]

    @property
    def record_columns(self) -> list[str]:
        return [f.column for f in self.fields]

    @property
    def keys(self) -> list[str]:
        return [f.key for f in self.fields]

    def fields_of(self, *kinds: str) -> list[Field]:
        return [f for f in self.fields if f.kind in kinds]

    @property
    def schema(self) -> StructType:
        """Declared schema of the stored table; ``id`` and ``loaded_at`` are never null."""
        cols = [StructField(f.column, f.spark_type, nullable=f.key != "id") for f in self.fields]
        cols.append(StructField("loaded_at", TimestampNTZType(), nullable=False))
        return StructType(cols)


def _fields(spec: str) -> tuple[Field, ...]:
    out = []
    for item in spec.split():
        key, _, kind = item.partition(":")
        out.append(Field(key, kind or STRING))
    return tuple(out)


# Record keys of each entity in table order, with their kinds (string unless marked).
PIPELINE_RUNS = EntitySpec(
    name="pipeline_runs",
    label="pipeline runs",
    table="stored_pipeline_runs",
    fields=_fields(
        "id pipelineId pipelineName accountId envId envName runStatus message "
        "createdAt:timestamp updatedAt:timestamp completedAt:timestamp startedAt:timestamp "
        "branch commit pipelineVersionNumber:counter"
    ),
    change_column="updated_at",
)

TASK_RUNS = EntitySpec(
    name="task_runs",
    label="task runs",
    table="stored_task_runs",
    fields=_fields(
        "id pipelineRunId taskName taskId accountId pipelineId integration integrationJob "
        "status message externalStatus externalMessage platformLink "
        "taskParameters:json runParameters:json connectionId numberOfAttempts:counter "
        "createdAt:timestamp updatedAt:timestamp completedAt:timestamp startedAt:timestamp"
    ),
    change_column="updated_at",
)

OPERATIONS = EntitySpec(
    name="operations",
    label="operations",
    table="stored_operations",
    fields=_fields(
        "id accountId pipelineRunId taskRunId insertedAt:timestamp message operationName "
        "operationStatus operationType externalStatus externalDetail externalId integration "
        "integrationJob startedAt:timestamp completedAt:timestamp dependencies:json "
        "operationDuration:double rowsAffected:counter"
    ),
    change_column="inserted_at",
)

ENTITIES = {spec.name: spec for spec in (PIPELINE_RUNS, TASK_RUNS, OPERATIONS)}


def entity(name: str) -> EntitySpec:
    try:
        return ENTITIES[name]
    except KeyError:
        raise ValueError(f"unknown entity {name!r}; expected one of {sorted(ENTITIES)}") from None
