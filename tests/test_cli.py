"""Tests for the CLI, invoked as a scheduler would invoke it."""

from unittest.mock import MagicMock

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_matches_sql, get_sample_snapshot_path
from wardflow import cli
from wardflow.plans import monitors_sql, reports_sql, serving_sql
from wardflow.streaming.stay_matching import read_completed_stays


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(command):
        paths = {"tmp": tmp_path, "sample": get_sample_snapshot_path("sf0.001")}
        cli.main([arg.format(**paths) for arg in command.split()])

    return run_cli


def test_layers_run_as_separate_commands(spark, run, tmp_path):
    source_args = "--archive {sample}/broker_messages.parquet"
    run(
        "bronze " + source_args + " --bronze {tmp}/bronze --checkpoint {tmp}/checkpoint"
    )
    run("backfill --bronze {tmp}/bronze --silver {tmp}/silver")
    run("gold --silver {tmp}/silver --gold {tmp}/gold --run-time 2025-04-21")
    run("report avg_treatment_duration --root {tmp} --save {tmp}/report")
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_matches_sql(
        report_df, get_sample_snapshot_path("sf0.001"), serving_sql.END_TO_END_RUN
    )
    date_range_args = "--first-day 2025-01-01 --last-day 2025-04-10"
    run("report ward_daily_census --root {tmp} --save {tmp}/census " + date_range_args)
    census_df = spark.read.parquet(str(tmp_path / "census"))
    assert census_df.select("census_date").distinct().count() == 100


def test_monitor_processes_available_data_and_exits(spark, run, tmp_path):
    source_args = "--silver {sample}/silver_events.parquet"
    run(
        "monitor stay-matching "
        + source_args
        + " --output {tmp}/out --checkpoint {tmp}/c"
    )
    stays_df = read_completed_stays(spark, str(tmp_path / "out"))
    assert_matches_sql(
        stays_df, get_sample_snapshot_path("sf0.001"), monitors_sql.STREAM_STAY_MATCHING
    )


def test_plan_saves_result_and_fails_if_output_exists(spark, run, tmp_path):
    command = "plan ward_capacity_occupancy --snapshot {sample} --save {tmp}/result"
    run(command)
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(
        saved_df,
        get_sample_snapshot_path("sf0.001"),
        reports_sql.WARD_CAPACITY_OCCUPANCY,
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run(command)


def test_rejects_incomplete_kafka_config(run):
    with pytest.raises(SystemExit, match="--password-file"):
        run(
            "bronze --servers broker.invalid:9093 --bronze {tmp}/b --checkpoint {tmp}/c"
        )


@pytest.mark.parametrize(
    "command, job, offsets",
    [
        ("bronze --bronze {tmp}/b --checkpoint {tmp}/c", "start_bronze", "latest"),
        ("run-once --root {tmp}", "Lakehouse", "earliest"),
        ("run-once --root {tmp} --starting-offsets latest", "Lakehouse", "latest"),
    ],
)
def test_passes_kafka_options_to_job(run, tmp_path, monkeypatch, command, job, offsets):
    # These are dummy credentials.
    (tmp_path / "secret").write_text("made-up\n")
    source_args = "--servers broker.invalid:9093 --topic wards --username u --password-file {tmp}/secret"
    monkeypatch.setattr(cli, job, mock_job := MagicMock())
    run(
        f"{command} {source_args} --login-module other.Login --source-option kafka.client.id=a=b"
    )
    options = mock_job.call_args.args[2]
    assert (options["startingOffsets"], options["kafka.client.id"]) == (offsets, "a=b")
    assert options["kafka.sasl.jaas.config"].startswith("other.Login required")
