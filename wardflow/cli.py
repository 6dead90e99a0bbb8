"""Run the patient-flow jobs, streams and reports from a shell or a scheduler."""

import argparse
import logging
import time
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardflow.jobs.compaction import TARGET_FILE_BYTES, compact_table
from wardflow.jobs.gold import run_gold
from wardflow.jobs.gold_maintenance import (
    adopt_gold,
    rebuild_gold,
    rekey_patients,
    repair_lifecycle,
)
from wardflow.jobs.lakehouse import Lakehouse
from wardflow.jobs.patient_sketches import store_patient_sketches
from wardflow.jobs.reports import REPORTS, ReportContext
from wardflow.jobs.serving import Serving
from wardflow.jobs.silver import backfill_silver, quarantine_bronze
from wardflow.plans.catalog import all_plans
from wardflow.schemas import WARD_BEDS
from wardflow.session import build_session
from wardflow.sources.broker import (
    ARCHIVE,
    KAFKA,
    PLAIN_LOGIN_MODULE,
    build_kafka_options,
)
from wardflow.sources.layers import gold_store, gold_tables
from wardflow.sources.snapshot import Snapshot
from wardflow.sources.tables import Table
from wardflow.streaming.gold import start_gold
from wardflow.streaming.hourly_activity import start_hourly_activity
from wardflow.streaming.ingest import start_bronze, start_silver
from wardflow.streaming.overstay_alerts import start_overstay_alerts
from wardflow.streaming.runtime import TriggerConfig
from wardflow.streaming.stay_matching import start_stay_matching
from wardflow.streaming.ward_board import board_store, register_beds, start_ward_board

Command = Callable[[SparkSession, Namespace], None]

_MONITORS = {
    "hourly-activity": start_hourly_activity,
    "stay-matching": start_stay_matching,
    "overstay-alerts": start_overstay_alerts,
}
_STORES = {"gold": gold_store, "ward-board": board_store}


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _parse_option(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_ARGUMENTS = {
    "monitor": {"choices": _MONITORS},
    "report": {"choices": REPORTS},
    "plan": {"choices": all_plans()},
    "store": {"choices": _STORES},
    "--archive": {
        "help": "folder of archived broker messages, to read instead of Kafka"
    },
    "--servers": {"help": "Kafka bootstrap servers"},
    "--topic": {"help": "Kafka topic"},
    "--username": {"help": "SASL user name"},
    "--password-file": {"type": Path, "help": "file that holds the SASL password"},
    "--login-module": {
        "default": PLAIN_LOGIN_MODULE,
        "help": "class that performs the SASL login",
    },
    "--starting-offsets": {
        "help": "where a new checkpoint begins: earliest, latest or Kafka JSON"
    },
    "--source-option": {
        "type": _parse_option,
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "any other option of the source; may be repeated",
    },
    "--root": {"required": True, "help": "folder that holds bronze, silver and gold"},
    "--bronze": {"required": True, "help": "bronze table"},
    "--silver": {"required": True, "help": "silver table"},
    "--gold": {"required": True, "help": "folder of the gold tables"},
    "--ward-beds": {"required": True, "help": "table that registers each ward's beds"},
    "--snapshot": {
        "required": True,
        "help": "folder that holds each table as NAME.parquet",
    },
    "--output": {"required": True, "help": "folder that the job keeps its tables in"},
    "--checkpoint": {
        "required": True,
        "help": "folder for the stream's progress and state",
    },
    "--save": {
        "help": "new folder to write the result to, instead of showing its first rows"
    },
    "--database": {
        "default": "wardflow",
        "help": "catalog database for the tables and views",
    },
    "--interval": {"help": "keep running at this interval, such as '10 seconds'"},
    "--max-batch-bytes": {
        "type": int,
        "help": "split a backlog into micro-batches of this size",
    },
    "--refresh-seconds": {
        "type": float,
        "default": 300,
        "help": "pause between gold runs",
    },
    "--extra-fields": {
        "help": "more message fields to keep, such as 'admission_source string'"
    },
    "--run-time": {
        "type": _parse_utc_time,
        "help": "ISO-8601 time to use instead of now",
    },
    "--since": {"type": date.fromisoformat, "help": "first day to summarize again"},
    "--first-day": {
        "type": date.fromisoformat,
        "help": "first day of a report's period",
    },
    "--last-day": {"type": date.fromisoformat, "help": "last day of a report's period"},
    "--first-arrival-wins": {
        "action": "store_true",
        "help": "keep each event's earliest message",
    },
    "--files-per-date": {
        "type": int,
        "help": "most files that a micro-batch adds to a date",
    },
    "--target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "size of merged files",
    },
    "--keep-runs": {
        "type": int,
        "default": 100,
        "help": "latest runs that must stay readable",
    },
}
_KAFKA_ARGS = ("--servers", "--topic", "--username", "--password-file")
_SOURCE_ARGS = (
    "--archive",
    *_KAFKA_ARGS,
    "--login-module",
    "--starting-offsets",
    "--source-option",
)
_SILVER_ARGS = ("--extra-fields", "--first-arrival-wins", "--files-per-date")
_STREAM_ARGS = ("--checkpoint", "--interval")
_RATE_LIMITED_STREAM_ARGS = (*_STREAM_ARGS, "--max-batch-bytes")

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[name] = (handler, arguments)
        return handler

    return register


@_register_command("bronze", *_SOURCE_ARGS, "--bronze", *_RATE_LIMITED_STREAM_ARGS)
def _bronze(spark: SparkSession, args: Namespace) -> None:
    """Ingest broker messages into bronze."""
    stream = start_bronze(
        spark,
        *_build_source_config(args),
        args.bronze,
        args.checkpoint,
        pace=_build_trigger_config(args),
    )
    stream.awaitTermination()


@_register_command("silver", "--bronze", "--silver", *_SILVER_ARGS, *_STREAM_ARGS)
def _silver(spark: SparkSession, args: Namespace) -> None:
    """Clean new bronze messages and write them to silver."""
    start_silver(
        spark,
        args.bronze,
        args.silver,
        args.checkpoint,
        extra_fields=_parse_extra_fields(args),
        first_arrival_wins=args.first_arrival_wins,
        files_per_date=args.files_per_date,
        pace=TriggerConfig(args.interval),
    ).awaitTermination()


@_register_command("compact", "--silver", "--target-bytes")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in silver. Requires exclusive access to the table."""
    compact_table(spark, args.silver, args.target_bytes)


@_register_command("backfill", "--bronze", "--silver", "--extra-fields")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill silver from all of bronze in one batch."""
    backfill_silver(spark, args.bronze, args.silver, _parse_extra_fields(args))


@_register_command("quarantine", "--bronze", "--output")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine invalid bronze messages with their failure reasons."""
    quarantine_bronze(spark, args.bronze, args.output)


@_register_command("gold", "--silver", "--gold", "--run-time")
def _gold(spark: SparkSession, args: Namespace) -> None:
    """Merge silver events newer than the high-water mark into gold."""
    run_gold(spark, args.silver, args.gold, args.run_time)


@_register_command("gold-stream", "--silver", "--gold", *_STREAM_ARGS)
def _gold_stream(spark: SparkSession, args: Namespace) -> None:
    """Merge each silver micro-batch into gold, regardless of event time."""
    trigger_config = TriggerConfig(args.interval)
    start_gold(
        spark, args.silver, args.gold, args.checkpoint, pace=trigger_config
    ).awaitTermination()


@_register_command("adopt", "--snapshot", "--gold")
def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize the gold tables from a snapshot."""
    adopt_gold(spark, Snapshot(spark, args.snapshot).gold_tables(), args.gold)


@_register_command("rekey", "--gold")
def _rekey(spark: SparkSession, args: Namespace) -> None:
    """Update stays to reference the current patient version."""
    rekey_patients(spark, args.gold)


@_register_command("rebuild", "--silver", "--gold", "--run-time")
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild gold by replaying all silver events."""
    rebuild_gold(spark, args.silver, args.gold, args.run_time)


@_register_command("repair", "--gold", "--run-time", "--save")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Reconcile facts, open sessions and bed state."""
    _save_or_show(repair_lifecycle(spark, args.gold, args.run_time), args)


@_register_command("superseded", "store", "--output", "--keep-runs")
def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of earlier runs that a retention job may delete."""
    for path in _STORES[args.store](spark, args.output).superseded(args.keep_runs):
        print(path)


@_register_command("publish", "--gold", "--database")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish or refresh the SQL tables and KPI views in the session catalog."""
    Serving(spark, args.database, gold_store(spark, args.gold)).publish()


@_register_command(
    "run-once", *_SOURCE_ARGS, "--root", "--database", "--run-time", "--save"
)
def _run_once(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline once, from broker ingestion to the dashboard."""
    lakehouse = Lakehouse(
        spark, *_build_source_config(args, "earliest"), args.root, args.database
    )
    _save_or_show(lakehouse.run_once(args.run_time).dashboard(), args)


@_register_command(
    "live", *_SOURCE_ARGS, "--root", "--database", "--interval", "--refresh-seconds"
)
def _live(spark: SparkSession, args: Namespace) -> None:
    """Keep the bronze and silver streams running and periodically refresh gold and the views."""
    lakehouse = Lakehouse(spark, *_build_source_config(args), args.root, args.database)
    with lakehouse.live(TriggerConfig(args.interval or "10 seconds")) as pipeline:
        while True:
            pipeline.refresh()
            time.sleep(args.refresh_seconds)


@_register_command(
    "monitor", "monitor", "--silver", "--output", *_RATE_LIMITED_STREAM_ARGS
)
def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Run a monitoring stream for hourly counts, completed stays or overstay alerts."""
    start_monitor = _MONITORS[args.monitor]
    start_monitor(
        spark,
        args.silver,
        args.output,
        args.checkpoint,
        pace=_build_trigger_config(args),
    ).awaitTermination()


@_register_command("register-beds", "--ward-beds", "--gold", "--output")
def _register_beds(spark: SparkSession, args: Namespace) -> None:
    """Initialize the ward occupancy board, or recompute it after the bed registry changes."""
    bed_state = gold_tables(spark, args.gold)["bed_state"].read()
    register_beds(
        Table(spark, args.ward_beds, WARD_BEDS).read(), bed_state, args.output
    )


@_register_command("ward-board", "--silver", "--output", *_RATE_LIMITED_STREAM_ARGS)
def _ward_board(spark: SparkSession, args: Namespace) -> None:
    """Run the stream that updates the ward occupancy board."""
    stream = start_ward_board(
        spark,
        args.silver,
        args.output,
        args.checkpoint,
        pace=_build_trigger_config(args),
    )
    stream.awaitTermination()


@_register_command("patient-sketches", "--silver", "--output", "--since")
def _patient_sketches(spark: SparkSession, args: Namespace) -> None:
    """Store a mergeable sketch of distinct patients per hospital and day."""
    store_patient_sketches(spark, args.silver, args.output, args.since)


@_register_command(
    "report", "report", "--root", "--run-time", "--first-day", "--last-day", "--save"
)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Compute a report over the live layers."""
    now = args.run_time or datetime.now(UTC)
    context = ReportContext(spark, args.root, now, args.first_day, args.last_day)
    _save_or_show(REPORTS[args.report](context), args)


@_register_command("plan", "plan", "--snapshot", "--save")
def _plan(spark: SparkSession, args: Namespace) -> None:
    """Run any job or report against a snapshot without modifying it."""
    _save_or_show(all_plans()[args.plan](spark, args.snapshot), args)


def _build_source_config(
    args: Namespace, default_kafka_offsets: str = "latest"
) -> tuple[str, dict[str, str]]:
    kafka_args = (args.servers, args.topic, args.username, args.password_file)
    extra_options = dict(args.source_option or ())
    if args.archive and not any(kafka_args):
        starting_offsets = args.starting_offsets or "earliest"
        return ARCHIVE, {
            "path": args.archive,
            "startingOffsets": starting_offsets,
            **extra_options,
        }
    if args.archive or not all(kafka_args):
        raise SystemExit(f"give either --archive or all of {', '.join(_KAFKA_ARGS)}")
    options = build_kafka_options(
        args.servers,
        args.topic,
        args.username,
        args.password_file.read_text().strip(),
        starting_offsets=args.starting_offsets or default_kafka_offsets,
        login_module=args.login_module,
    )
    return KAFKA, options | extra_options


def _build_trigger_config(args: Namespace) -> TriggerConfig:
    return TriggerConfig(args.interval, args.max_batch_bytes)


def _parse_extra_fields(args: Namespace) -> StructType | None:
    return StructType.fromDDL(args.extra_fields) if args.extra_fields else None


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardflow").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or build_session(f"wardflow {args.command}"),
        args,
    )
