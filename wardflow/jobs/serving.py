"""SQL serving layer for the star schema: typed tables over the gold directories, and KPI views.

For live gold, each of the three tables exposes the partitions listed in one single-row view. A
query resolves that view once, and a refresh changes nothing else visible to readers. Every query
therefore reads a snapshot of one complete run, and a concurrent run can neither block nor fail it.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.analytics.kpis import ALL_KPIS, DASHBOARD_KPIS, Kpi
from wardflow.analytics.star import STAR_TABLES
from wardflow.functions.times import timestamp_literal
from wardflow.schemas import DATE, DOUBLE, STRING, TIMESTAMP, schema
from wardflow.sources import files
from wardflow.sources.layers import GoldTables
from wardflow.sources.runs import RunStore, RunTable
from wardflow.sources.tables import Table

_GROUPING_SCHEMA = schema(department=STRING, admission_date=DATE, gender=STRING)
DASHBOARD_SCHEMA = schema(schema(view_name=STRING), _GROUPING_SCHEMA, kpi_value=DOUBLE)
DASHBOARD_HISTORY_SCHEMA = schema(
    schema(refreshed_at=TIMESTAMP, moment=STRING), DASHBOARD_SCHEMA
)

_SERVED_FOLDERS = "served_folders"

_STAR_QUERY = """
    SELECT f.fact_key, p.patient_id, p.gender, p.age, d.department, d.hospital_id, f.bed_id,
           f.admission_date, f.admission_time, f.discharge_time, f.length_of_stay_hours,
           f.is_currently_admitted
    FROM {fact_patient_flow} AS f
    JOIN {dim_patient} AS p ON p.surrogate_key = f.patient_sk
    JOIN {dim_department} AS d ON d.surrogate_key = f.department_sk
    WHERE p.is_current
"""


@dataclass(frozen=True)
class Serving:
    """A catalog database over a live ``gold`` store or static tables. It stores no data itself."""

    spark: SparkSession
    database: str
    gold: RunStore | GoldTables

    def publish(self, database_location: str | None = None) -> "Serving":
        """Create the database, its external tables and its views. Idempotent."""
        self.publish_tables(database_location)
        self.publish_views()
        return self

    def publish_tables(self, database_location: str | None = None) -> None:
        """Register the three star schema tables as external tables with explicit column types."""
        location = self._location(database_location) if database_location else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} {location}"
        )
        if not isinstance(self.gold, RunStore):
            for name in STAR_TABLES:
                self._declare(name, self.gold[name])
            self.refresh()
            return
        for name in STAR_TABLES:
            self._declare(f"stored_{name}", self.gold.declared[name].layout, "run")
        self.refresh()
        for name in STAR_TABLES:
            self._define_view(name, self._served_rows(name, self.gold.declared[name]))

    def publish_views(self) -> None:
        """Define the KPI views. They reference tables by name, so refreshes apply automatically."""
        for kpi in ALL_KPIS:
            self._define_view(
                kpi.view_name, kpi.query(shared=True).format_map(self._table_names())
            )

    def refresh(self) -> None:
        """Expose the latest complete gold run, switching dimensions and facts atomically."""
        if not isinstance(self.gold, RunStore):
            for name in STAR_TABLES:
                if self.gold[name].partitioning:
                    self.spark.catalog.recoverPartitions(self._name(name))
                self.spark.catalog.refreshTable(self._name(name))
            return
        tables = self.gold.tables()
        folders = {name: tables[name].folders or [] for name in STAR_TABLES}
        for name in STAR_TABLES:
            self._register(f"stored_{name}", tables[name])
        columns = (
            f"split('{' '.join(folders[name])}', ' ') AS {name}" for name in STAR_TABLES
        )
        self._define_view(_SERVED_FOLDERS, f"SELECT {', '.join(columns)}")

    def read(self, table_or_view: str) -> DataFrame:
        return self.spark.table(self._name(table_or_view))

    def star(self) -> DataFrame:
        """Join stays to their ward and patient version, excluding those on superseded versions."""
        return self.spark.sql(_STAR_QUERY.format_map(self._table_names()))

    def dashboard(self) -> DataFrame:
        """Query all dashboard KPIs in a single statement, returning one row per view and group."""

        def build_kpi_query(kpi: Kpi) -> str:
            groups = [
                name if name in kpi.by else f"NULL AS {name}"
                for name in _GROUPING_SCHEMA.names
            ]
            return (
                f"SELECT '{kpi.view_name}' AS view_name, {', '.join(groups)}, "
                f"double({kpi.measure}) AS kpi_value FROM {self._name(kpi.view_name)}"
            )

        return self.spark.sql(" UNION ALL ".join(map(build_kpi_query, DASHBOARD_KPIS)))

    def record_dashboard(
        self, history_path: str, refreshed_at: datetime, label: str
    ) -> Table:
        """Append a dashboard snapshot to a history table, since the views retain no history."""
        history = Table(self.spark, history_path, DASHBOARD_HISTORY_SCHEMA)
        metadata = {
            "refreshed_at": timestamp_literal(refreshed_at),
            "moment": F.lit(label),
        }
        history.append(self.dashboard().withColumns(metadata))
        return history

    def _served_rows(self, name: str, table: RunTable) -> str:
        partitioning = table.layout.partitioning
        partition_cols = ["run", partitioning.column] if partitioning else ["run"]
        folder = " || '/' || ".join(f"'{col}=' || {col}" for col in partition_cols)
        position = f"array_position((SELECT {name} FROM {self._name(_SERVED_FOLDERS)}), {folder})"
        from_where = f"FROM {self._name(f'stored_{name}')} WHERE {position}"
        if table.key:
            return table.merge_query(
                f"(SELECT * {from_where} = 1)", f"(SELECT * {from_where} > 1)"
            )
        return f"SELECT {', '.join(table.layout.schema.names)} {from_where} > 0"

    def _register(self, name: str, run_table: RunTable) -> None:
        """Register the directories of ``run_table`` as partitions and drop those of deleted runs.

        Superseded partitions remain until their run is deleted, as in-flight queries may need them.
        """

        def build_specs(paths: set[str]) -> list[str]:
            specs = (
                path.replace("=", "='").replace("/", "', ") for path in sorted(paths)
            )
            return [f"PARTITION ({spec}')" for spec in specs]

        table = self._name(name)
        existing = {
            folder for (folder,) in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        if to_add := build_specs({*(run_table.folders or ())} - existing):
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(to_add)}")
        runs = set(files.list_children(self.spark, run_table.layout.path))
        if to_drop := build_specs(
            {folder for folder in existing if folder.split("/")[0] not in runs}
        ):
            self.spark.sql(f"ALTER TABLE {table} DROP {', '.join(to_drop)}")

    def _define_view(self, name: str, query: str) -> None:
        """Create the view, or alter it if it exists, since replacing it would briefly drop it."""
        command = "ALTER" if self._exists(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self._name(name)} AS {query}")

    def _declare(self, name: str, table: Table, *outer_cols: str) -> None:
        if self._exists(name):
            self._require_location(name, table.path)
            return
        table_schema = schema(table.schema, **dict.fromkeys(outer_cols, STRING))
        partition_cols = (
            [*outer_cols, table.partitioning.column]
            if table.partitioning
            else outer_cols
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self._name(name)} ({table_schema.toDDL()}) USING parquet "
            f"{partition_clause} {self._location(table.path)}"
        )

    def _exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._name(name))

    def _require_location(self, name: str, path: str) -> None:
        """Validate the location: an unrelated table of this name must not be served or dropped."""
        metadata = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._name(name)}"
        ).collect()
        locations = [row.data_type for row in metadata if row.col_name == "Location"]
        expected_path = files.qualify_path(self.spark, path)
        if [files.qualify_path(self.spark, location) for location in locations] != [
            expected_path
        ]:
            raise ValueError(
                f"{self._name(name)} exists and is not a table over {expected_path}"
            )

    def _name(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def _table_names(self) -> dict[str, str]:
        return {name: self._name(name) for name in STAR_TABLES}

    def _location(self, path: str) -> str:
        escaped = (
            files.qualify_path(self.spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        return f"LOCATION '{escaped}'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
