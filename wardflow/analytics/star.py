"""Star schema access for reports: deduplicated stays joined to their dimension attributes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.schemas import WARD_KEY
from wardflow.sources.layers import GoldTables

STAR_TABLES = ("fact_patient_flow", "dim_patient", "dim_department")


@dataclass(frozen=True)
class Star:
    """The fact table and its two dimensions as stored, including exact duplicate rows.

    Both dimensions grow with the hospital network, so no join hints are used. Spark broadcasts a
    dimension while it is small, and otherwise splits skewed join partitions.
    """

    fact_patient_flow: DataFrame
    dim_patient: DataFrame
    dim_department: DataFrame

    @classmethod
    def read(cls, gold: GoldTables) -> "Star":
        return cls(*(gold[name].read() for name in STAR_TABLES))

    def stays(self, *columns: str) -> DataFrame:
        """Return deduplicated stays, selecting and shuffling only ``fact_key`` and ``columns``."""
        return self.fact_patient_flow.select("fact_key", *columns).distinct()

    def ward_stays(self, *columns: str) -> DataFrame:
        """Join :meth:`stays` to the ward dimension, dropping stays with no matching ward."""
        return self.with_ward(self.stays("department_sk", *columns))

    def with_ward(self, stays: DataFrame, how: str = "inner") -> DataFrame:
        wards = self.dim_department.select(
            F.col("surrogate_key").alias("department_sk"), *WARD_KEY
        )
        return stays.join(wards.distinct(), "department_sk", how)

    def with_patient(
        self, stays: DataFrame, columns: list[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``columns`` from the patient version each stay references, current or not."""
        versions = self.dim_patient.select(
            F.col("surrogate_key").alias("patient_sk"), *columns
        )
        return stays.join(versions.distinct(), "patient_sk", how)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query that references the three tables through ``{table}`` placeholders."""
        tables = {name: getattr(self, name) for name in STAR_TABLES}
        return self.fact_patient_flow.sparkSession.sql(query, **tables)
