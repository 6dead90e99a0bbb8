"""Batch jobs that read a whole bronze table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardflow.operators import cleaning
from wardflow.schemas import BIGINT, EVENT, STRING, TIMESTAMP, schema
from wardflow.sources import files
from wardflow.sources.layers import BY_RECEIVED_DATE, bronze_table, silver_table
from wardflow.sources.tables import Table

QUARANTINE_SCHEMA = schema(
    seq=BIGINT, reason=STRING, raw_json=STRING, received_at=TIMESTAMP
)
PARSED_EVENTS_SCHEMA = schema(schema(seq=BIGINT), EVENT)


def backfill_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    extra_fields: StructType | None = None,
) -> Table:
    """Clean all of bronze in one batch, so old events are not dropped as late.

    Output date partitions overwrite the existing ones, so the job is idempotent.
    """
    files.require_disjoint_paths(spark, bronze=bronze_path, silver=silver_path)
    if files.exists(spark, f"{silver_path}/_spark_metadata"):
        raise ValueError(
            f"{silver_path} belongs to a stream, whose log would hide a backfill"
        )
    silver = silver_table(spark, silver_path, extra_fields)
    silver.replace(
        cleaning.clean_events(bronze_table(spark, bronze_path).read(), extra_fields)
    )
    return silver


def quarantine_bronze(
    spark: SparkSession, bronze_path: str, quarantine_path: str
) -> Table:
    """Quarantine invalid messages with their failure reasons, for producers to correct.

    Each received-date partition is fully overwritten, so reruns add no duplicates.
    """
    files.require_disjoint_paths(spark, bronze=bronze_path, quarantine=quarantine_path)
    quarantine = Table(spark, quarantine_path, QUARANTINE_SCHEMA, BY_RECEIVED_DATE)
    quarantine.replace(
        cleaning.find_invalid_messages(bronze_table(spark, bronze_path).read())
    )
    return quarantine


def parsed_events_table(
    spark: SparkSession, path: str, extra_fields: StructType | None = None
) -> Table:
    """Return the table of uncleaned events. Missing ``extra_fields`` are read as typed nulls."""
    return Table(
        spark, path, schema(PARSED_EVENTS_SCHEMA, extra_fields or StructType())
    )


def append_parsed_events(
    bronze: DataFrame, path: str, extra_fields: StructType | None = None
) -> None:
    """Parse and append a batch, uncleaned. It may add columns; existing files are not rewritten."""
    table = parsed_events_table(bronze.sparkSession, path, extra_fields)
    table.append(cleaning.parse_events(bronze, extra_fields))
