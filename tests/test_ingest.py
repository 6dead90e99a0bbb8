"""Tests for broker-to-silver streaming and batch jobs: restarts, reruns and schema evolution."""

import json

import pytest

from tests.support import (
    append_data_file,
    assert_matches_sql,
    parse_utc,
    get_file_mtimes,
    create_df,
    collect_sorted_rows,
    run_sql,
    settings,
)
from wardflow import schemas
from wardflow.jobs import silver
from wardflow.plans import ingest, ingest_sql
from wardflow.sources.broker import ARCHIVE
from wardflow.sources.layers import bronze_table, silver_table
from wardflow.streaming.ingest import start_bronze, start_silver
from wardflow.streaming.runtime import AVAILABLE_NOW_TRIGGER, TriggerConfig

NEW_FIELD_SCHEMA = schemas.schema(admission_source=schemas.STRING)


@pytest.fixture
def land(spark, tmp_path):
    """Publish records, run the bronze stream to completion, and return (seq values, query)."""

    def run(positions, pace=AVAILABLE_NOW_TRIGGER, **options):
        for partition, offset in positions:
            record = (
                offset,
                "wards",
                partition,
                offset,
                b"{}",
                parse_utc("2025-04-12"),
            )
            append_data_file(tmp_path / "topic", schemas.BROKER_MESSAGES, [record])
        source_options = {"path": str(tmp_path / "topic"), **options}
        bronze_path = str(tmp_path / "bronze")
        checkpoint_path = str(tmp_path / "checkpoint")
        query = start_bronze(
            spark, ARCHIVE, source_options, bronze_path, checkpoint_path, pace=pace
        )
        query.awaitTermination()
        return [
            seq
            for (seq,) in collect_sorted_rows(
                bronze_table(spark, bronze_path).read(), "seq"
            )
        ], query

    return run


@pytest.fixture
def clean(spark, tmp_path):
    """Append messages to bronze and run the silver stream to completion."""

    def run(*messages, **options):
        append_data_file(tmp_path / "bronze", schemas.BRONZE, messages)
        paths = (str(tmp_path / name) for name in ("bronze", "silver", "checkpoint"))
        query = start_silver(spark, *paths, **options)
        query.awaitTermination()
        return query

    return run


def make_message(seq, clock):
    payload = {
        "activity_time": f"2025-04-01T{clock}Z",
        "age": seq,
        "admission_source": "walk-in",
    }
    return seq, json.dumps(payload), parse_utc("2025-04-02")


def test_bronze_resumes_without_data_loss_or_duplicates(land, tmp_path):
    assert land([(0, 1), (0, 2)])[0] == [1, 2]
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    assert land([(0, 9)])[0] == [1, 2, 9]
    assert land([])[0] == [1, 2, 9]


def test_bronze_splits_backlog_by_max_batch_bytes(land):
    ingested_seqs, query = land(
        [(0, 1), (0, 2), (0, 3)], TriggerConfig(max_batch_bytes=1)
    )
    assert ingested_seqs == [1, 2, 3]
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]


def test_latest_starting_offsets_skips_only_initial_backlog(land):
    assert land([(0, 10), (0, 11)], startingOffsets="latest")[0] == []
    assert land([(0, 50), (1, 3)], startingOffsets="latest")[0] == [3, 50]


def test_silver_drops_late_and_duplicate_events_across_restarts(spark, clean, tmp_path):
    clean(make_message(1, "08:00"), make_message(2, "10:30"))
    second_batch = [
        make_message(3, "10:19"),
        make_message(4, "10:20"),
        make_message(5, "10:21"),
        make_message(6, "10:30"),
    ]
    query = clean(*second_batch, make_message(7, "15:00"))
    silver_df = silver_table(spark, str(tmp_path / "silver")).read()
    assert collect_sorted_rows(silver_df, "seq") == [(1,), (2,), (5,), (7,)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_silver_supports_new_column_after_restart(spark, clean, tmp_path):
    clean(make_message(1, "08:00"))
    clean(
        make_message(2, "08:00"),
        make_message(3, "09:00"),
        extra_fields=NEW_FIELD_SCHEMA,
    )
    clean(make_message(4, "10:00"))
    silver_df = silver_table(spark, str(tmp_path / "silver")).read()
    assert collect_sorted_rows(silver_df, "seq", "admission_source") == [
        (1, None),
        (3, "walk-in"),
        (4, None),
    ]
    with pytest.raises(ValueError, match="types cannot change"):
        clean(extra_fields=schemas.schema(admission_source=schemas.INT))


def test_silver_first_arrival_wins_keeps_lowest_seq(spark, clean, tmp_path):
    for seq in (5, 9, 2, 7):
        messages = [make_message(seq + 1, "08:00"), make_message(seq, "08:00")]
        append_data_file(tmp_path / "bronze", schemas.BRONZE, messages)
    clean(first_arrival_wins=True)
    assert collect_sorted_rows(
        silver_table(spark, str(tmp_path / "silver")).read(), "seq", "age"
    ) == [(2, 2)]


def test_silver_rejects_max_batch_bytes_to_avoid_late_events(clean):
    with pytest.raises(ValueError, match="which events count as late"):
        clean(make_message(1, "08:00"), pace=TriggerConfig(max_batch_bytes=1))


def test_silver_file_count_does_not_grow_with_state_partitions(spark, clean, tmp_path):
    messages = [make_message(seq, f"08:{seq:02}") for seq in range(60)]
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        clean(*messages, files_per_date=3)
    assert 1 < len(get_file_mtimes(tmp_path / "silver", "*.parquet")) <= 3


def test_silver_stream_keeps_one_intact_message_per_on_time_event(spark, messy):
    streamed_df = ingest.silver_clean_stream(spark, messy)
    assert_matches_sql(
        streamed_df.select(schemas.EVENT_KEY), messy, ingest_sql.STREAMED_SILVER_EVENTS
    )
    candidates = run_sql(messy, ingest_sql.STREAMED_SILVER_CHOICES)
    assert set(collect_sorted_rows(streamed_df)) <= set(collect_sorted_rows(candidates))


@pytest.mark.parametrize("job", [silver.backfill_silver, silver.quarantine_bronze])
def test_batch_job_is_idempotent(spark, messy, tmp_path, job):
    bronze_path = f"{messy}/bronze_messages.parquet"
    output_path = str(tmp_path / "output")
    first_run_rows = collect_sorted_rows(job(spark, bronze_path, output_path).read())
    assert (
        first_run_rows
        and collect_sorted_rows(job(spark, bronze_path, output_path).read())
        == first_run_rows
    )


def test_backfill_rejects_streaming_sink_table(spark, clean, tmp_path):
    clean(make_message(1, "08:00"))
    with pytest.raises(ValueError, match="belongs to a stream"):
        silver.backfill_silver(
            spark, str(tmp_path / "bronze"), str(tmp_path / "silver")
        )


def test_append_with_new_column_does_not_rewrite_existing_files(spark, tmp_path):
    path = str(tmp_path / "events")
    silver.append_parsed_events(
        create_df(spark, schemas.BRONZE, [make_message(1, "08:00")]), path
    )
    mtimes_before = get_file_mtimes(path, "*.parquet")
    new_batch_df = create_df(spark, schemas.BRONZE, [make_message(2, "09:00")])
    silver.append_parsed_events(new_batch_df, path, NEW_FIELD_SCHEMA)
    assert mtimes_before.items() < get_file_mtimes(path, "*.parquet").items()
    events_df = silver.parsed_events_table(spark, path, NEW_FIELD_SCHEMA).read()
    assert collect_sorted_rows(events_df, "seq", "admission_source") == [
        (1, None),
        (2, "walk-in"),
    ]
