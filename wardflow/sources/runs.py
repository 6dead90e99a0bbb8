"""Atomic multi-table commits with snapshot isolation for readers.

A run writes its changes once, to new immutable directories ``<table>/run=<id>``. It then commits a
numbered manifest listing the directories that make up each table. Readers therefore see all of a
run or none of it, and a crashed run needs no recovery, because no manifest references its output.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.sieve import build_bloom_probe_sql, build_bloom_filter_sql
from wardflow.operators.keyed import split_by_possible_match
from wardflow.schemas import STRING, schema
from wardflow.sources import files
from wardflow.sources.tables import Table, conform_columns, create_empty_df

log = logging.getLogger(__name__)

# Hash keys and IDs are hex strings, which Spark's default codec cannot compress but zstd halves.
_COMPRESSION = "zstd"

# Callback invoked with a table's name after the table is written.
WriteListener = Callable[[str], None]


class RunStage(Protocol):
    """Callable that stages rows within a run. See :meth:`RunTable.write` for ``carried``."""

    def __call__(
        self, name: str, rows: DataFrame, carried: DataFrame | None = None
    ) -> DataFrame: ...


@dataclass(frozen=True)
class RunTable:
    """A table version made up of ``folders``, oldest first, under the path of ``layout``.

    A run upserts its rows by ``key``. Without a key it overwrites the affected partitions, or the
    whole table if unpartitioned. ``folders`` is None until a run has written the table.
    """

    layout: Table
    key: Sequence[str] = ()
    folders: Sequence[str] | None = None

    def exists(self) -> bool:
        return self.folders is not None

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no run has written {self.layout.path}")
        return self._read(self.folders)

    def read_or_empty(self) -> DataFrame:
        return self._read(self.folders or ())

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to, without listing any other directory."""
        partitions = self.layout.partitioning.folders_of(rows)
        return self._read(
            [
                folder
                for folder in self.folders or ()
                if _parse_partition(folder) in partitions
            ]
        )

    def read_near(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Read a superset of the rows in a keyed table that match ``rows`` on ``columns``.

        Only candidate keys are merged across directories, however much earlier runs changed.
        """

        def prefilter(df: DataFrame) -> DataFrame:
            return split_by_possible_match(df, rows, columns)[0]

        if len(self.folders or ()) < 2:
            return prefilter(self.read_or_empty())
        base, *deltas = self.folders
        candidates = prefilter(self._scan(self.folders))
        if set(columns) <= set(self.key):
            return self._newest(candidates, base)
        # A candidate may have been superseded by a version with different values in these columns.
        updates, _ = split_by_possible_match(self._scan(deltas), candidates, self.key)
        return prefilter(
            self._newest(prefilter(self._scan([base])).unionByName(updates), base)
        )

    def merge_query(self, base: str, deltas: str) -> str:
        """Build merge-on-read SQL that upserts the latest row per key in ``deltas`` into ``base``.

        Only the base rows that pass a Bloom filter of the delta keys are shuffled.
        """
        columns = ", ".join(self.layout.schema.names)
        maybe_updated, unchanged = (
            f"SELECT /*+ BROADCAST(sieve) */ {columns} FROM {base} "
            f"LEFT {join_type} JOIN ({build_bloom_filter_sql(deltas, self.key)}) AS sieve ON {build_bloom_probe_sql(self.key)}"
            for join_type in ("SEMI", "ANTI")
        )
        row_versions = f"""(
            SELECT {columns}, run FROM {deltas}
            UNION ALL SELECT {columns}, NULL AS run FROM ({maybe_updated})
        )"""
        return f"{unchanged} UNION ALL {self._newest_query(row_versions)}"

    def write(
        self, rows: DataFrame, run: str, carried: DataFrame | None = None
    ) -> tuple[list[str], DataFrame]:
        """Write ``rows`` to the new directory ``run``; return all directories and the written rows.

        ``carried`` holds additional rows carried over from the table's existing partitions. They
        are already clustered by partition, so they are copied without a shuffle. The returned rows
        are read back from storage and exclude any compacted in from earlier runs.
        """
        target = self.part(run)
        folders = list(self.folders or ())
        if carried is not None:
            rows = target.gathered(rows)
            target = replace(
                target, partitioning=replace(target.partitioning, rebalance=False)
            )
            rows = rows.unionByName(target.gathered(carried))
        target.append(rows)
        written = target.read()
        if target.partitioning:
            partitions = files.list_children(target.spark, target.path)
            retained = [
                folder
                for folder in folders
                if _parse_partition(folder) not in partitions
            ]
            return (
                retained + [f"{run}/{partition}" for partition in partitions],
                written,
            )

        retained = self._outweighing_later_ones(folders) if self.key else []
        if self.key and (to_compact := folders[len(retained) :]):
            # The file listing of ``written`` is already cached, so it excludes the files added here.
            existing = self._newest(self._scan(to_compact), to_compact[0])
            target.append(
                existing.join(written.hint("merge"), list(self.key), "left_anti")
            )
        return [*retained, run], written

    def part(self, run: str) -> Table:
        return replace(
            self.layout, path=f"{self.layout.path}/{run}", compression=_COMPRESSION
        )

    def _outweighing_later_ones(self, folders: list[str]) -> list[str]:
        """Return the leading directories that are each larger than all later ones combined.

        Compacting the rest keeps the number of directories logarithmic.
        """
        paths = (self.part(folder).path for folder in folders)
        sizes = [
            sum(files.get_file_sizes(self.layout.spark, path).values())
            for path in paths
        ]
        compaction_starts = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return folders[: next(compaction_starts, len(folders))]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        spark = self.layout.spark
        if not folders:
            return create_empty_df(spark, self.layout.schema)
        if self.key and len(folders) > 1:
            relations = {
                "first": self._scan(folders[:1]),
                "later": self._scan(folders[1:]),
            }
            return spark.sql(self.merge_query("{first}", "{later}"), **relations)
        return self._scan(folders).to(self.layout.schema)

    def _newest(self, df: DataFrame, base: str) -> DataFrame:
        """Merge rows from the ``base`` directory and its deltas in one pass, with a full shuffle."""
        run = F.nullif("run", F.lit(base.removeprefix("run=")))
        row_versions = df.withColumn("run", run)
        return self.layout.spark.sql(
            self._newest_query("{rivals}"), rivals=row_versions
        )

    def _newest_query(self, row_versions: str) -> str:
        """Build SQL for the latest row per key in ``row_versions``; ``run`` is null for base rows.

        A key has about one row per directory, so a window carries no skew risk. Unlike a sort
        aggregate, it also lets Spark recognise the same plan in several views and run it once.
        """
        columns = ", ".join(self.layout.schema.names)
        key_columns = ", ".join(self.key)
        has_null_key = " OR ".join(f"{name} IS NULL" for name in self.key)
        return f"""
            SELECT {columns} FROM (
                SELECT *, first(run) OVER newest AS _newest, row_number() OVER newest AS _place
                FROM {row_versions}
                WINDOW newest AS (PARTITION BY {key_columns} ORDER BY run DESC ROWS UNBOUNDED PRECEDING)
            ) WHERE if(run IS NULL, _newest IS NULL OR {has_null_key}, _place = 1)
        """

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.layout.spark.read.schema(schema(self.layout.schema, run=STRING))
        paths = (self.part(folder).path for folder in folders)
        return reader.option("basePath", self.layout.path).parquet(*paths)


@dataclass(frozen=True)
class RunStore:
    """Transactional store for the ``declared`` tables, with its manifests under ``root``.

    Supports one writer at a time. ``after_write`` is called as soon as a run writes each table.
    """

    spark: SparkSession
    root: str
    declared: Mapping[str, RunTable]
    after_write: WriteListener | None = None

    def tables(self) -> dict[str, RunTable]:
        """Return the tables as of the last committed run, isolated from later runs."""
        return self._tables(self._latest_record()["folders"])

    def progress(self) -> dict[str, int]:
        """Return each stream's last committed batch ID, regardless of later writes by other jobs."""
        return self._latest_record()["progress"]

    @contextmanager
    def change(
        self,
        label: str,
        progress: Mapping[str, int] | None = None,
        afresh: Collection[str] = (),
    ) -> Iterator[RunStage]:
        """Commit the block's writes as one run. The tables named in ``afresh`` start out empty.

        Rows staged under a table's name update that table. Rows staged under any other name are
        intermediate results and are deleted on exit. A stream passes its query ID and batch ID as
        ``progress``, which is committed with the data.
        """
        previous = self._latest_record()
        run_number = previous["number"] + 1
        run = f"run={run_number:010}-{uuid.uuid4().hex[:8]}"
        work_dir = f"{self._work}/{run}"
        folders = {
            name: dirs
            for name, dirs in previous["folders"].items()
            if name not in afresh
        }
        tables = self._tables(folders)

        def stage(
            name: str, rows: DataFrame, carried: DataFrame | None = None
        ) -> DataFrame:
            if name not in tables:
                nullable_schema = rows.schema.toNullable()
                temp_table = Table(
                    self.spark,
                    f"{work_dir}/{name}",
                    nullable_schema,
                    compression=_COMPRESSION,
                )
                temp_table.append(rows)
                return temp_table.read()
            folders[name], written = tables[name].write(rows, run, carried)
            log.info("%s: wrote %s", label, name)
            if self.after_write:
                self.after_write(name)
            return written

        try:
            yield stage
            if folders != previous["folders"]:
                progress = {**previous["progress"], **(progress or {})}
                manifest = dict(
                    number=run_number, label=label, folders=folders, progress=progress
                )
                files.write_text(
                    self.spark, f"{work_dir}/record.json", json.dumps(manifest)
                )
                files.move(
                    self.spark,
                    f"{work_dir}/record.json",
                    f"{self._records}/{run_number:010}.json",
                )
        finally:
            files.remove(self.spark, work_dir)

    def superseded(self, keep: int) -> list[str]:
        """Return the paths unreferenced by the last ``keep`` runs, for a retention job to delete.

        Retain enough runs to cover the longest query and the view refresh interval.
        """
        if keep < 1:
            raise ValueError("at least the last run must be kept")
        manifest_names = files.list_children(self.spark, self._records)
        retained = [self._record(name) for name in manifest_names[-keep:]]
        first_uncommitted = f"run={retained[-1]['number'] + 1 if retained else 0:010}"
        paths = [f"{self._records}/{name}" for name in manifest_names[:-keep]]
        orphaned_runs = (
            run
            for run in files.list_children(self.spark, self._work)
            if run < first_uncommitted
        )
        paths += [f"{self._work}/{run}" for run in orphaned_runs]
        for name, table in self.declared.items():
            referenced = {
                folder
                for manifest in retained
                for folder in manifest["folders"].get(name, ())
            }
            referenced_runs = {folder.partition("/")[0] for folder in referenced}
            for run in files.list_children(self.spark, table.layout.path):
                if run in referenced or run >= first_uncommitted:
                    continue
                partitions = files.list_children(self.spark, table.part(run).path)
                candidates = (
                    [f"{run}/{part}" for part in partitions]
                    if run in referenced_runs
                    else [run]
                )
                paths += [
                    table.part(part).path
                    for part in candidates
                    if part not in referenced
                ]
        return paths

    @property
    def _records(self) -> str:
        return f"{self.root}/runs"

    @property
    def _work(self) -> str:
        return f"{self.root}/work"

    def _tables(self, folders: Mapping[str, Sequence[str]]) -> dict[str, RunTable]:
        declared = self.declared.items()
        return {
            name: replace(table, folders=folders.get(name)) for name, table in declared
        }

    def _latest_record(self) -> dict:
        names = files.list_children(self.spark, self._records)
        return (
            self._record(names[-1])
            if names
            else {"number": 0, "folders": {}, "progress": {}}
        )

    def _record(self, name: str) -> dict:
        return json.loads(files.read_text(self.spark, f"{self._records}/{name}"))


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]
