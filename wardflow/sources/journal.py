"""Write-ahead journal for crash-recoverable updates to multiple Parquet tables.

A transaction first writes the new table contents to a staging directory, reading only unmodified
tables. It then records that staging is complete, and only then overwrites the target tables with
the staged data. A crash before that record is written leaves the tables unchanged; after it,
recovery repeats the copy. Transactions reuse the staging directory, so the journal does not grow.

A journal supports one writer at a time. Readers are not isolated from an in-progress publish.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardflow.session import run_in_parallel
from wardflow.sources import files
from wardflow.sources.scratch import Stage
from wardflow.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Journal:
    """Crash recovery for ``tables``, which are updated in place so no old versions accumulate."""

    spark: SparkSession
    folder: str
    tables: Mapping[str, Table]

    @contextmanager
    def change(
        self, label: str, progress: Mapping[str, int] | None = None
    ) -> Iterator[Stage]:
        """Recover any interrupted transaction, then stage a new one and publish it on exit.

        Rows staged under a table's name overwrite that table, or the affected partitions. Rows
        staged under any other name are intermediate results. Read the tables inside the block. A
        stream passes its query ID and batch ID as ``progress``, which is committed with the data.
        """
        self.recover()
        staged_tables: list[str] = []

        def stage(name: str, df: DataFrame) -> DataFrame:
            staging_table = self._staging(name, df.schema.toNullable())
            staging_table.replace(df)
            if name in self.tables:
                staged_tables.append(name)
            return staging_table.read()

        yield stage
        if staged_tables:
            record = {
                "id": uuid.uuid4().hex,
                "label": label,
                "tables": staged_tables,
                "progress": {**self.progress(), **(progress or {})},
            }
            self._write_record("staged", record)
            self._publish(record)

    def recover(self) -> None:
        """Publish a transaction that was fully staged but not fully published."""
        record = self._read_record("staged")
        if record and record != self._read_record("published"):
            log.warning("finishing the interrupted change %r", record["label"])
            self._publish(record)

    def progress(self) -> dict[str, int]:
        """Return each stream's last published batch ID, regardless of later writes by other jobs."""
        return self._read_record("published").get("progress", {})

    def _publish(self, record: dict) -> None:
        run_in_parallel(
            self.spark, *(partial(self._copy, name) for name in record["tables"])
        )
        log.info("%s: wrote %s", record["label"], ", ".join(record["tables"]))
        self._write_record("published", record)

    def _copy(self, name: str) -> None:
        table = self.tables[name]
        table.replace(self._staging(name, table.schema).read())

    def _staging(self, name: str, schema: StructType) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema)

    def _write_record(self, state: str, record: dict) -> None:
        files.write_text(self.spark, f"{self.folder}/{state}.json", json.dumps(record))

    def _read_record(self, state: str) -> dict:
        """Return the journal record, or an empty dict if it is missing or truncated by a crash."""
        try:
            return json.loads(
                files.read_text(self.spark, f"{self.folder}/{state}.json")
            )
        except json.JSONDecodeError:
            return {}
