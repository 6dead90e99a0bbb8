"""Compaction of the small files that streaming appends leave in a date-partitioned table.

The affected partitions are first copied to a staging directory and recorded in a manifest. Only
then are they overwritten from the staged copy, so the overwrite can be retried after a crash.
"""

import json
import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources import files
from wardflow.sources.layers import BY_ACTIVITY_DATE

TARGET_FILE_BYTES = 256 << 20

_SINK_LOG_VERSION = "v1"


def compact_table(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    *,
    date_column: str = BY_ACTIVITY_DATE.column,
    after_overwrite: Callable[[], None] | None = None,
) -> list[str]:
    """Rewrite each date partition as files of about ``target_bytes``, or one file if it fits.

    Row data is unchanged, and partitions that are already compact are skipped. An interrupted
    compaction is completed first. Returns the dates that were rewritten.

    Requires exclusive access to the table: stop its writer, and let downstream streams catch up
    and stop. All of them can resume afterwards without receiving duplicate rows.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be positive")
    compactor = _Compactor(spark, path, date_column, after_overwrite)
    rewritten_dates = compactor.finish()
    # Merged files compress better, so another pass may reduce the file count further.
    while file_counts := compactor.better_file_counts(
        target_bytes, no_more_for=rewritten_dates
    ):
        compactor.copy_aside(file_counts)
        rewritten_dates |= compactor.finish()
        files.remove(spark, compactor.copy)
    return sorted(rewritten_dates)


@dataclass(frozen=True)
class _Compactor:
    spark: SparkSession
    path: str
    date_column: str
    after_overwrite: Callable[[], None] | None

    @property
    def copy(self) -> str:
        return f"{self.path}/_compaction/rows"

    @property
    def note(self) -> str:
        return f"{self.path}/_compaction/pending.json"

    @property
    def sink_log(self) -> str:
        """Path of the streaming file sink's metadata log, which lists files visible to readers."""
        return f"{self.path}/_spark_metadata"

    def better_file_counts(
        self, target_bytes: int, no_more_for: set[str]
    ) -> dict[str, int]:
        """Return the target file count for each date whose files are far from the target size."""
        files_df = self.spark.read.format("binaryFile").load(self.path)
        stats_df = files_df.groupBy(self._date_of_file()).agg(
            F.count("*"), F.sum("length")
        )
        file_counts = {}
        for date, count, size in stats_df.collect():
            target = math.ceil(size / target_bytes)
            too_many = count > target and (
                target == 1 or 2 * size < count * target_bytes
            )
            too_few = size > 2 * count * target_bytes and date not in no_more_for
            if date and (too_many or too_few):
                file_counts[date] = target
        return file_counts

    def copy_aside(self, file_counts: dict[str, int]) -> None:
        """Stage the given partitions with their files' merged schema, then write the manifest."""
        schema_reader = self.spark.read.options(
            mergeSchema=True, ignoreCorruptFiles=True
        )
        merged_schema = schema_reader.parquet(*map(self._folder, file_counts)).schema
        df = self.spark.read.schema(merged_schema).parquet(self.path)

        date = self._date_of_file()
        dates = F.lit(list(file_counts))
        offsets = [0, *accumulate(file_counts.values())][:-1]
        offset = F.map_from_arrays(dates, F.lit(offsets))[date]
        count = F.map_from_arrays(dates, F.lit(list(file_counts.values())))[date]
        file_id = offset + F.pmod(
            F.hash("_metadata.file_name", "_metadata.row_index"), count
        )
        staged_df = df.filter(date.isin(*file_counts)).select(
            F.struct(*(df[f"`{name}`"] for name in merged_schema.names)).alias("row"),
            date.alias("date"),
            file_id.alias("file"),
        )
        staged_df.write.mode("overwrite").parquet(self.copy)
        manifest = {
            "file_counts": file_counts,
            "log": self._log_without(set(file_counts)),
        }
        files.write_text(self.spark, self.note, json.dumps(manifest))

    def finish(self) -> set[str]:
        """Overwrite any pending partitions from staging. A truncated manifest is ignored."""
        try:
            manifest = json.loads(files.read_text(self.spark, self.note))
        except json.JSONDecodeError:
            return set()
        dates = set(manifest["file_counts"])
        self._overwrite(
            self.spark.read.parquet(self.copy), sum(manifest["file_counts"].values())
        )
        if self.after_overwrite:
            self.after_overwrite()
        if manifest["log"]:
            self._write_log(manifest["log"], dates)
        files.write_text(self.spark, self.note, "")
        return dates

    def _overwrite(self, staged_df: DataFrame, file_count: int) -> None:
        df = staged_df.repartitionById(file_count, "file").select(
            "row.*", F.col("date").alias(self.date_column)
        )
        writer = df.write.partitionBy(self.date_column).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def _log_without(self, dates: set[str]) -> dict[str, list[str]]:
        """Return each active log file's entries, oldest first, excluding those for ``dates``."""
        names = files.list_children(self.spark, self.sink_log)
        logs = {}
        for name in sorted(names, key=lambda name: -int(name.removesuffix(".compact"))):
            version, *lines = files.read_text(
                self.spark, f"{self.sink_log}/{name}"
            ).splitlines()
            if version != _SINK_LOG_VERSION:
                raise ValueError(f"{self.sink_log} has the unknown version {version}")
            logs = {
                name: [line for line in lines if self._date_in(line) not in dates],
                **logs,
            }
            if name.endswith(".compact"):
                break
        return logs

    def _write_log(self, logs: dict[str, list[str]], dates: set[str]) -> None:
        """Log compacted files with mtime 0, so new streams read them and existing ones do not."""
        metadata = {
            "isDir": False,
            "modificationTime": 0,
            "blockReplication": 1,
            "action": "add",
        }
        logs[next(reversed(logs))] += [
            json.dumps({"path": uri, "size": size, "blockSize": size, **metadata})
            for date in dates
            for uri, size in files.get_file_sizes(
                self.spark, self._folder(date)
            ).items()
        ]
        for name, lines in logs.items():
            text = "\n".join([_SINK_LOG_VERSION, *lines])
            files.write_text(self.spark, f"{self.sink_log}/{name}", text)

    @property
    def _date_pattern(self) -> str:
        return f"/{self.date_column}=([^/]+)/[^/]+$"

    def _date_in(self, log_line: str) -> str:
        return re.search(self._date_pattern, json.loads(log_line)["path"])[1]

    def _date_of_file(self) -> Column:
        return F.regexp_extract("_metadata.file_path", self._date_pattern, 1)

    def _folder(self, date: str) -> str:
        return f"{self.path}/{self.date_column}={date}"
