"""Persisted daily sketches of distinct patients, mergeable over any longer period."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wardflow.analytics.sketches import build_daily_patient_sketches
from wardflow.schemas import BIGINT, BINARY, DATE, schema
from wardflow.sources import files
from wardflow.sources.layers import silver_events_table
from wardflow.sources.tables import Partitioning, Table

PATIENT_SKETCHES_SCHEMA = schema(
    hospital_id=BIGINT, activity_date=DATE, patients=BINARY
)


def store_patient_sketches(
    spark: SparkSession, silver_path: str, sketches_path: str, since: date | None = None
) -> Table:
    """Write daily sketches per hospital. If ``since`` is set, earlier partitions are untouched."""
    files.require_disjoint_paths(spark, silver=silver_path, sketches=sketches_path)
    predicate = F.col("activity_date") >= since if since else None
    table = Table(
        spark,
        sketches_path,
        PATIENT_SKETCHES_SCHEMA,
        Partitioning.by_column("activity_date"),
    )
    table.replace(
        build_daily_patient_sketches(
            silver_events_table(spark, silver_path).read(predicate)
        )
    )
    return table
