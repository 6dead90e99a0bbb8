"""Tests for table I/O, the journal, scratch directories and the Kafka source."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from tests.support import parse_utc, create_df, collect_sorted_rows
from wardflow import schemas
from wardflow.schemas import BIGINT, STRING, schema
from wardflow.sources import broker, files, scratch
from wardflow.sources.journal import Journal
from wardflow.sources.tables import Partitioning, Table, conform_columns

KEY_VALUE_SCHEMA = schema(key=STRING, value=BIGINT)


def test_conform_columns_adds_typed_nulls_and_drops_extra_columns(spark):
    conformed_df = conform_columns(
        create_df(spark, "extra int, value int", [(1, 2)]), KEY_VALUE_SCHEMA
    )
    assert conformed_df.dtypes == [("key", "string"), ("value", "bigint")]
    assert collect_sorted_rows(conformed_df) == [(None, 2)]


def test_missing_table_requires_read_or_empty_and_is_created_once(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    assert (
        table.read_or_empty().schema == KEY_VALUE_SCHEMA
        and table.read_or_empty().isEmpty()
    )
    with pytest.raises(AnalysisException):
        table.read()
    table.create_if_absent(create_df(spark, KEY_VALUE_SCHEMA, [("first", 1)]))
    table.create_if_absent(create_df(spark, KEY_VALUE_SCHEMA, [("second", 2)]))
    assert collect_sorted_rows(table.read_or_empty()) == [("first", 1)]


def test_create_if_absent_ignores_directory_left_by_failed_write(spark, tmp_path):
    (tmp_path / "table" / "_temporary" / "0").mkdir(parents=True)
    table = Table(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    table.create_if_absent(create_df(spark, KEY_VALUE_SCHEMA, [("first", 1)]))
    assert collect_sorted_rows(table.read()) == [("first", 1)]


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = Table(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, Partitioning.by_column("key")
    )
    table.append(
        create_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2), ("b", 3), (None, 4)])
    )
    updates_df = create_df(spark, KEY_VALUE_SCHEMA, [("b", 5), (None, 6)])
    assert collect_sorted_rows(table.read_partitions_of(updates_df)) == [
        (None, 4),
        ("b", 2),
        ("b", 3),
    ]
    table.replace(updates_df)
    assert collect_sorted_rows(table.read()) == [(None, 6), ("a", 1), ("b", 5)]


@pytest.mark.parametrize("record", ["staged.json", "published.json"])
def test_journal_recovers_from_truncated_record(spark, tmp_path, record):
    table = Table(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    journal = Journal(spark, str(tmp_path / "journal"), {"table": table})
    for value in (1, 2):
        with journal.change("add a row", {f"stream {value}": value}) as stage:
            stage(
                "table",
                table.read_or_empty().union(
                    create_df(spark, KEY_VALUE_SCHEMA, [("a", value)])
                ),
            )
        assert journal.progress() == {"stream 1": 1, f"stream {value}": value}
        files.write_text(spark, f"{journal.folder}/{record}", '{"id": ')
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]


def test_staging_failure_leaves_tables_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    journal = Journal(spark, str(tmp_path / "journal"), {"table": table})
    with pytest.raises(InterruptedError), journal.change("abandoned") as stage:
        stage("table", create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
        raise InterruptedError
    journal.recover()
    assert not table.exists()


@pytest.mark.parametrize(
    "other", ["/lake/bronze", "file:/lake/bronze/", "/lake/bronze/silver"]
)
def test_overlapping_paths_are_rejected(spark, other):
    files.require_disjoint_paths(
        spark, bronze="/lake/bronze", silver="/lake/bronze_clean"
    )
    with pytest.raises(ValueError, match="separate locations"):
        files.require_disjoint_paths(spark, bronze="/lake/bronze", silver=other)


def make_mock_session(master, conf):
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.generate_scratch_path(session, "test").startswith(
        "hdfs:///shared/test-"
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_local_session_falls_back_to_temp_dir():
    assert Path(scratch.get_checkpoint_dir(make_mock_session("local[2]", {}))).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_mock_session(master, {}))


def test_kafka_options_use_sasl_and_latest_offsets_and_tolerate_data_loss():
    # These are dummy credentials.
    options = broker.build_kafka_options(
        "broker.invalid:9093", "wards", "reader", 'not"a\\secret'
    )
    assert options.pop("kafka.sasl.jaas.config") == (
        "org.apache.kafka.common.security.plain.PlainLoginModule required "
        r'username="reader" password="not\"a\\secret";'
    )
    assert options == {
        "kafka.bootstrap.servers": "broker.invalid:9093",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "subscribe": "wards",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }


def test_kafka_records_get_unique_sequence_numbers_in_offset_order(spark):
    kafka_schema = (
        "value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    positions = [(0, 5), (1, 5), (0, 6), (0, 2**40)]
    records = [
        (b"{}", "wards", *position, parse_utc("2025-04-12")) for position in positions
    ]
    messages_df = broker.from_kafka_records(create_df(spark, kafka_schema, records))
    assert messages_df.schema.simpleString() == schemas.BROKER_MESSAGES.simpleString()
    position_by_seq = {
        seq: position for seq, _, *position, _, _ in collect_sorted_rows(messages_df)
    }
    assert list(map(tuple, position_by_seq.values())) == positions
