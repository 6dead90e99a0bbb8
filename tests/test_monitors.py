"""Batch-by-batch tests for the streaming queries that read from silver."""

from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tests.support import (
    append_data_file,
    make_admission,
    parse_utc,
    make_discharge,
    make_event,
    get_file_mtimes,
    create_df,
    collect_sorted_rows,
)
from wardflow import schemas
from wardflow.jobs.gold_maintenance import rekey_patients
from wardflow.sources.layers import gold_tables
from wardflow.sources.tables import Table
from wardflow.streaming.gold import start_gold
from wardflow.streaming.hourly_activity import (
    read_hourly_activity,
    start_hourly_activity,
)
from wardflow.streaming.overstay_alerts import (
    read_overstay_alerts,
    start_overstay_alerts,
)
from wardflow.streaming.runtime import TriggerConfig
from wardflow.streaming.stay_matching import read_completed_stays, start_stay_matching
from wardflow.streaming.ward_board import (
    board_store,
    read_ward_board,
    register_beds,
    start_ward_board,
)


@dataclass
class StreamHarness:
    spark: SparkSession
    root: Path

    @property
    def output(self):
        return str(self.root / "output")

    def deliver(self, start_stream, *events, **options):
        """Append events to silver and run the given stream to completion."""
        if events:
            append_data_file(self.root / "silver", schemas.SILVER_EVENTS, events)
        silver_path = str(self.root / "silver")
        checkpoint_path = str(self.root / "checkpoint")
        query = start_stream(
            self.spark, silver_path, self.output, checkpoint_path, **options
        )
        query.awaitTermination()
        return query

    def make_unreadable(self, pattern):
        """Corrupt the matching Parquet files so that any query reading them fails."""
        paths = list(Path(self.output).glob(f"{pattern}/*.parquet"))
        assert paths
        for path in paths:
            path.write_bytes(b"unreadable")

    def forget_completion_of(self, batch_id):
        """Delete a batch's checkpoint commit to simulate a crash just after it was applied."""
        for commit_file in (self.root / "checkpoint" / "commits").glob(f"*{batch_id}*"):
            commit_file.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def get_state_row_counts(query):
    return [operator.numRowsTotal for operator in query.lastProgress.stateOperators]


def test_gold_batch_is_applied_exactly_once_after_crash_and_replay(
    spark, feed, monkeypatch
):
    original_append = Table.append

    def fail_on_fact_append(table, df):
        if "output/fact_patient_flow" in table.path:
            raise OSError("storage is unavailable")
        original_append(table, df)

    events = [
        make_admission(1, "gone", "b1", "2025-03-01"),
        make_discharge(2, "gone", "b1", "2025-03-02"),
        make_admission(3, "here", "b2", "2025-03-01"),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", fail_on_fact_append)
        feed.deliver(start_gold, *events)
    feed.deliver(start_gold)
    fact_table = gold_tables(spark, feed.output)["fact_patient_flow"]
    assert collect_sorted_rows(fact_table.read(), "bed_id", "length_of_stay_hours") == [
        ("b1", 24.0),
        ("b2", None),
    ]

    feed.forget_completion_of(0)
    rekey_patients(spark, feed.output)
    mtimes_before = get_file_mtimes(feed.output)
    assert feed.deliver(start_gold).lastProgress.numInputRows == 3
    assert get_file_mtimes(feed.output) == mtimes_before


@pytest.mark.parametrize("start", [start_gold, start_hourly_activity])
def test_stream_sensitive_to_batch_boundaries_rejects_max_batch_bytes(feed, start):
    with pytest.raises(ValueError, match="take the backlog whole"):
        feed.deliver(
            start,
            make_admission(1, "p", "b", "2025-03-01"),
            pace=TriggerConfig(max_batch_bytes=1),
        )


def test_hourly_activity_updates_counts_and_evicts_closed_windows(spark, feed):
    admission = make_admission(1, "p", "b", "2025-03-01 10:30")
    feed.deliver(start_hourly_activity, admission)
    assert collect_sorted_rows(read_hourly_activity(spark, feed.output)) == [
        (1, parse_utc("2025-03-01 10"), 1, 0, 0)
    ]
    query = feed.deliver(
        start_hourly_activity,
        {**admission, "seq": 2},
        make_admission(3, "late", "b", "2025-03-01 10:20"),
        make_discharge(4, "p", "b", "2025-03-01 10:21"),
        make_event(5, None, None, None, "2025-03-01 15:00"),
    )
    assert collect_sorted_rows(read_hourly_activity(spark, feed.output)) == [
        (1, parse_utc("2025-03-01 10"), 1, 1, 0),
        (1, parse_utc("2025-03-01 15"), 0, 0, 1),
    ]
    assert get_state_row_counts(query) == [1, 1]


def test_ward_board_does_not_overwrite_newer_event_with_older(spark, feed):
    def register_icu_beds(bed_ids):
        bed_state_df = create_df(
            spark, schemas.BED_STATE, [(bed_id, "p", None) for bed_id in "ab"]
        )
        ward_beds_df = create_df(
            spark, schemas.WARD_BEDS, [(bed_id, 1, "ICU") for bed_id in bed_ids]
        )
        register_beds(ward_beds_df, bed_state_df, feed.output)

    def process_and_read_board(*events):
        feed.deliver(start_ward_board, *events)
        return collect_sorted_rows(
            read_ward_board(spark, feed.output), "occupied_beds", "last_event_at"
        )

    register_icu_beds("abc")
    assert process_and_read_board(
        make_event(1, "Transfer", "p", "c", "2025-03-09")
    ) == [(2, None)]
    assert process_and_read_board(make_discharge(2, None, "a", "2025-03-05")) == [
        (1, parse_utc("2025-03-05"))
    ]
    next_batch = [
        make_admission(3, "p", "a", "2025-03-04"),
        make_admission(4, "q", "d", "2025-03-06"),
    ]
    assert process_and_read_board(*next_batch) == [(1, parse_utc("2025-03-05"))]
    register_icu_beds("abcd")
    assert process_and_read_board() == [(2, parse_utc("2025-03-06"))]


def test_ward_board_writes_only_affected_beds_and_wards(spark, feed):
    beds = create_df(
        spark, schemas.WARD_BEDS, [(f"b{n}", n % 100, "ICU") for n in range(1000)]
    )
    register_beds(beds, create_df(spark, schemas.BED_STATE, []), feed.output)
    feed.deliver(start_ward_board, make_admission(1, "p", "b107", "2025-03-01"))
    tables = board_store(spark, feed.output).tables()
    beds, wards = (
        collect_sorted_rows(table.part(table.folders[-1]).read())
        for table in tables.values()
    )
    assert wards == [(7, "ICU", 1, 9, parse_utc("2025-03-01"))]
    assert len(beds) == 1 and read_ward_board(spark, feed.output).count() == 100


def test_stay_is_emitted_once_when_discharge_arrives_before_admission(spark, feed):
    admission = make_admission(1, "p", "b", "2025-03-01")
    discharge = make_discharge(2, "p", "b", "2025-03-31")
    feed.deliver(
        start_stay_matching,
        discharge,
        make_discharge(3, "p", "b", "2025-03-31 00:00:00.000001"),
    )
    assert read_completed_stays(spark, feed.output).isEmpty()
    feed.deliver(start_stay_matching, admission, admission, discharge)
    feed.forget_completion_of(1)
    feed.deliver(start_stay_matching, admission, discharge)
    assert collect_sorted_rows(
        read_completed_stays(spark, feed.output), "length_of_stay_hours"
    ) == [(720.0,)]


def test_stay_matching_prunes_partitions_outside_match_window(spark, feed):
    old_stay = [
        make_admission(1, "p", "b", "2025-03-01"),
        make_discharge(2, "p", "b", "2025-03-02"),
    ]
    feed.deliver(
        start_stay_matching, *old_stay, make_admission(3, "p", "b", "2025-05-02")
    )
    feed.make_unreadable("seen_events/activity_date=2025-03-*")
    feed.deliver(start_stay_matching, make_discharge(4, "p", "b", "2025-06-01"))
    stay_hours = collect_sorted_rows(
        read_completed_stays(spark, feed.output), "length_of_stay_hours"
    )
    assert stay_hours == [(24.0,), (720.0,)]


def test_stay_matching_handles_hot_patient_bed_key(spark, feed):
    def make_timestamp(offset_seconds):
        return str(parse_utc("2025-03-01") + timedelta(seconds=offset_seconds))

    hot_key_events = [
        make_discharge(n, "p", "b", make_timestamp(n)) for n in range(50_000)
    ]
    hot_key_events += [
        make_admission(n + 1, "p", "b", make_timestamp(n))
        for n in range(49_999, 99_999)
    ]
    feed.deliver(start_stay_matching, *hot_key_events)
    assert collect_sorted_rows(
        read_completed_stays(spark, feed.output), "length_of_stay_hours"
    ) == [(0.0,)]


def test_alerts_prune_old_resolved_date_partitions(spark, feed):
    overstay_events = [
        make_admission(1, "p", "a", "2025-03-01"),
        make_discharge(2, "p", "a", "2025-03-05"),
    ]
    feed.deliver(
        start_overstay_alerts,
        *overstay_events,
        make_admission(3, "q", "b", "2025-03-01"),
    )
    feed.make_unreadable("*/*_date=2025-03-05")
    feed.deliver(start_overstay_alerts, make_discharge(4, "q", "b", "2025-03-06"))
    resolved_df = spark.read.parquet(
        f"{feed.output}/watch_list/resolved_date=2025-03-06"
    )
    assert collect_sorted_rows(resolved_df.dropna(), "patient_id", "status") == [
        ("q", "raised")
    ]


def test_alerts_are_raised_on_event_time_then_resolved_or_retracted(spark, feed):
    def process_and_read_alerts(*events):
        feed.deliver(start_overstay_alerts, *events)
        return collect_sorted_rows(
            read_overstay_alerts(spark, feed.output), "patient_id", "resolved_at"
        )

    admissions = [
        make_admission(1, "slow", "a", "2025-03-01"),
        make_admission(2, "unreported", "b", "2025-03-01"),
    ]
    out_of_order_discharge = make_discharge(3, "overtaken", "c", "2025-03-02")
    assert (
        process_and_read_alerts(
            *admissions,
            out_of_order_discharge,
            make_event(4, None, None, None, "2025-03-03 02"),
        )
        == []
    )
    past_threshold_event = make_event(5, None, None, None, "2025-03-03 02:00:01")
    assert process_and_read_alerts(past_threshold_event) == [
        ("slow", None),
        ("unreported", None),
    ]
    assert process_and_read_alerts(
        make_discharge(6, "slow", "a", "2025-03-04"),
        make_discharge(7, "unreported", "b", "2025-03-03 02:00"),
        make_admission(8, "overtaken", "c", "2025-03-01"),
    ) == [("slow", parse_utc("2025-03-04"))]
