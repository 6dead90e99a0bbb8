"""Snapshot directories, which store each table as a ``<name>.parquet`` file or subdirectory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardflow import schemas
from wardflow.sources.layers import GoldTables
from wardflow.sources.tables import Table

SNAPSHOT_SCHEMAS = {
    "broker_messages": schemas.BROKER_MESSAGES,
    "bronze_messages": schemas.BRONZE,
    "silver_events": schemas.SILVER_EVENTS,
    "ward_beds": schemas.WARD_BEDS,
    **schemas.GOLD,
}


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to a snapshot's tables by name."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> Table:
        return Table(
            self.spark, f"{self.folder}/{name}.parquet", SNAPSHOT_SCHEMAS[name]
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def gold_tables(self) -> GoldTables:
        return {name: self.table(name) for name in schemas.GOLD}
