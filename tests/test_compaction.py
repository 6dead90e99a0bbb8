"""Tests for how compaction affects a streaming table's rows, files, writer and readers."""

from collections import Counter
from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.messy_snapshot import hash_key
from tests.support import (
    append_data_file,
    make_admission,
    get_file_mtimes,
    collect_sorted_rows,
)
from wardflow.jobs.compaction import compact_table
from wardflow.schemas import SILVER_EVENTS, STRING, schema
from wardflow.sources.layers import BY_ACTIVITY_DATE, silver_events_table
from wardflow.sources.tables import Table
from wardflow.streaming.runtime import AVAILABLE_NOW_TRIGGER, TriggerConfig, start

SCHEMA_WITH_NOTE = schema(SILVER_EVENTS, note=STRING)


@dataclass
class SilverHarness:
    spark: SparkSession
    root: Path
    sent: list[tuple] = field(default_factory=list)

    @property
    def path(self):
        return str(self.root / "ward events")

    def append(self, *batches, columns=SILVER_EVENTS):
        """Stream each batch of events into the table as a separate micro-batch."""
        for events in batches:
            append_data_file(self.root / "inbox", columns, events)
            self.sent += [(event["seq"], event.get("note")) for event in events]
        source_table = Table(self.spark, str(self.root / "inbox"), columns)
        stream_df = source_table.stream(**TriggerConfig(max_batch_bytes=1).file_options)
        self._run(
            Table(self.spark, self.path, columns, BY_ACTIVITY_DATE).stream_writer(
                stream_df
            ),
            "in",
        )

    def tail(self, reader_name):
        """Run the named reader on available data and return every ``seq`` it has read so far."""
        sink_table = Table(self.spark, str(self.root / reader_name), SILVER_EVENTS)
        self._run(
            sink_table.stream_writer(
                silver_events_table(self.spark, self.path).stream()
            ),
            reader_name,
        )
        return collect_sorted_rows(sink_table.read(), "seq")

    def assert_complete(self):
        stored_df = Table(self.spark, self.path, SCHEMA_WITH_NOTE).read()
        assert Counter(collect_sorted_rows(stored_df, "seq", "note")) == Counter(
            self.sent
        )

    def files_per_day(self):
        return Counter(
            Path(file_path).parent.name[-1]
            for file_path in get_file_mtimes(self.path, "*.parquet")
        )

    def _run(self, writer, checkpoint_name):
        checkpoint_path = str(self.root / "checkpoints" / checkpoint_name)
        start(
            self.spark, writer, checkpoint_path, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()


@pytest.fixture
def silver(spark, tmp_path):
    return SilverHarness(spark, tmp_path)


def make_admission_on_day(day, seq, **overrides):
    return make_admission(seq, hash_key(seq), None, f"2025-03-0{day}", **overrides)


def test_compacts_small_files_without_breaking_streams(spark, silver):
    silver.append(
        *([make_admission_on_day(1 + seq % 2, seq)] * 2 for seq in range(11)),
        [make_admission_on_day(3, 11)],
    )
    silver.append(
        [make_admission_on_day(1, 12, note="added later")], columns=SCHEMA_WITH_NOTE
    )
    silver.tail("old reader")
    skipped_partition_mtimes = get_file_mtimes(
        f"{silver.path}/activity_date=2025-03-03"
    )

    assert compact_table(spark, silver.path) == ["2025-03-01", "2025-03-02"]
    assert silver.files_per_day() == dict.fromkeys("123", 1)
    assert (
        get_file_mtimes(f"{silver.path}/activity_date=2025-03-03")
        == skipped_partition_mtimes
    )
    compacted_mtimes = get_file_mtimes(silver.path)
    assert (
        compact_table(spark, silver.path) == []
        and get_file_mtimes(silver.path) == compacted_mtimes
    )

    silver.append(*([make_admission_on_day(1, seq)] for seq in range(13, 21)))
    silver.assert_complete()
    expected = sorted((seq,) for seq, _ in silver.sent)
    assert silver.tail("old reader") == silver.tail("new reader") == expected


def test_splits_large_partition_into_files_near_target_size(spark, silver):
    silver.append([make_admission_on_day(1, seq) for seq in range(6_000)])
    assert compact_table(spark, silver.path, 60_000) == ["2025-03-01"]
    file_sizes = [path.stat().st_size for path in Path(silver.path).rglob("*.parquet")]
    assert len(file_sizes) > 3 and all(30_000 < size < 90_000 for size in file_sizes)
    assert compact_table(spark, silver.path, 60_000) == []
    silver.assert_complete()


def test_retry_recovers_partially_overwritten_partition(spark, silver):
    def corrupt_table_and_crash():
        for path in Path(silver.path).glob("activity_date=*/*.parquet"):
            path.unlink()
        Path(silver.path, "_spark_metadata", "1").write_text("v1\n{")
        raise InterruptedError

    silver.append([make_admission_on_day(1, 1)], [make_admission_on_day(1, 2)])
    with pytest.raises(InterruptedError):
        compact_table(spark, silver.path, after_overwrite=corrupt_table_and_crash)
    assert compact_table(spark, silver.path) == ["2025-03-01"]
    silver.assert_complete()
