"""Storage layout of the bronze, silver and gold tables."""

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow import schemas
from wardflow.sources import files
from wardflow.sources.runs import RunStore, RunTable, WriteListener
from wardflow.sources.tables import Partitioning, Table

BY_RECEIVED_DATE = Partitioning.by_date_of("received_at", "received_date")
BY_ACTIVITY_DATE = Partitioning.by_date_of("activity_time", "activity_date")

_GOLD_PARTITIONING = {
    "fact_patient_flow": Partitioning.by_column("admission_date", schemas.FACT_KEYS),
    # One partition per job lets each job update its high-water mark independently. The job name is
    # hashed because it can be empty, too long for a directory, or differ from another only in case.
    "job_marks": Partitioning(
        "job_key", lambda: F.concat(F.lit("job-"), F.sha1("job_name")), rebalance=False
    ),
}
# These tables grow with every new patient, so a run upserts only the changed rows by key.
_GOLD_KEYS = {
    "dim_patient": ["surrogate_key"],
    "patient_department_state": ["patient_id"],
}

# The tables holding the state that a gold run needs to process its events.
STATE_TABLES = (
    "dim_patient",
    "dim_department",
    "patient_department_state",
    "open_sessions",
    "bed_state",
)
# Partition index for imported facts whose admission date cannot be verified from their key.
UNVERIFIED_FACTS = "unverified_facts"

GoldTables = Mapping[str, Table | RunTable]


def bronze_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, schemas.BRONZE, BY_RECEIVED_DATE)


def silver_table(
    spark: SparkSession, path: str, extra_fields: StructType | None = None
) -> Table:
    """Return the silver table with ``extra_fields`` merged into its latest declared schema."""
    versions = files.list_children(spark, f"{path}/_columns")
    schema_json = (
        json.loads(files.read_text(spark, f"{path}/_columns/{versions[-1]}"))
        if versions
        else None
    )
    declared_schema = (
        StructType.fromJson(schema_json) if schema_json else schemas.SILVER
    )
    columns = {field.name: field for field in declared_schema}
    for field in extra_fields or ():
        if columns.setdefault(field.name, field).dataType != field.dataType:
            raise ValueError(
                f"types cannot change: {columns[field.name].simpleString()}"
            )
    return Table(spark, path, StructType(list(columns.values())), BY_ACTIVITY_DATE)


def declare_silver_table(
    spark: SparkSession, path: str, extra_fields: StructType | None
) -> Table:
    """Return the silver table for writing, persisting its schema for readers if it has evolved."""
    table = silver_table(spark, path, extra_fields)
    if table.schema != silver_table(spark, path).schema:
        temp_path = f"{path}/_columns/.{uuid.uuid4().hex}"
        files.write_text(spark, temp_path, table.schema.json())
        files.move(spark, temp_path, f"{path}/_columns/{len(table.schema):05}.json")
    return table


def silver_events_table(spark: SparkSession, path: str) -> Table:
    """Return the silver table with the schema that downstream jobs read."""
    return Table(spark, path, schemas.SILVER_EVENTS, BY_ACTIVITY_DATE)


def gold_store(
    spark: SparkSession, root: str, after_write: WriteListener | None = None
) -> RunStore:
    """Return a writable store of the gold tables, each located at ``<root>/<name>``."""
    tables = {
        name: RunTable(
            Table(spark, f"{root}/{name}", schema, _GOLD_PARTITIONING.get(name)),
            _GOLD_KEYS.get(name, ()),
        )
        for name, schema in {
            **schemas.GOLD,
            UNVERIFIED_FACTS: schemas.FACT_LOCATOR,
        }.items()
    }
    return RunStore(spark, root, tables, after_write)


def gold_tables(spark: SparkSession, root: str) -> dict[str, RunTable]:
    """Return the seven gold tables by name, as of the last committed run."""
    tables = gold_store(spark, root).tables()
    return {name: tables[name] for name in schemas.GOLD}
