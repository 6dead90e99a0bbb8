"""Streaming sources for broker messages: a live Kafka topic or its Parquet archive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.sources.tables import Table

KAFKA = "kafka"
ARCHIVE = "parquet"

PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"

# Number of low bits of `seq` reserved for the Kafka partition. The higher bits hold the offset.
_PARTITION_BITS = 16


def build_kafka_options(
    bootstrap_servers: str,
    topic: str,
    username: str,
    password: str,
    *,
    starting_offsets: str = "latest",
    login_module: str = PLAIN_LOGIN_MODULE,
) -> dict[str, str]:
    """Build Kafka source options to subscribe to one topic over TLS with SASL/PLAIN.

    Records that expire before they are read do not fail the stream; use
    :func:`wardflow.analytics.feed.find_offset_gaps` to identify the missing offsets afterwards.
    """
    jaas_config = f"{login_module} required username={_quote_jaas_value(username)} password={_quote_jaas_value(password)};"
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": jaas_config,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
    }


def read_broker_stream(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    checkpoint_path: str,
) -> DataFrame:
    """Stream broker messages from Kafka or an archive, with the same schema for both.

    The ``path`` option sets the archive location. Like Kafka, an archive supports
    ``startingOffsets`` (``earliest``, its default, or ``latest``), which applies only when
    starting from a new checkpoint.
    """
    if source_format == KAFKA:
        return from_kafka_records(
            spark.readStream.format(KAFKA).options(**options).load()
        )
    if source_format == ARCHIVE:
        return _read_archive_stream(spark, dict(options), checkpoint_path)
    raise ValueError(
        f"unknown source format {source_format!r}; use {KAFKA!r} or {ARCHIVE!r}"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert one topic's Kafka records to broker messages with a deterministic ``seq``."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias("seq"),
        "topic",
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("received_at"),
    )


def _read_archive_stream(
    spark: SparkSession, options: dict[str, str], checkpoint_path: str
) -> DataFrame:
    archive = Table(spark, options.pop("path"), schemas.BROKER_MESSAGES)
    starting_offsets = options.pop("startingOffsets", "earliest")
    if starting_offsets not in ("earliest", "latest"):
        raise ValueError(
            f"an archive starts at 'earliest' or 'latest', not {starting_offsets!r}"
        )
    messages = archive.stream(**options)
    if starting_offsets == "earliest":
        return messages

    partition_cols = ["topic", "partition_no"]
    latest_offsets = (
        archive.read()
        .groupBy(partition_cols)
        .agg(F.max("msg_offset").alias("backlog_end"))
    )
    initial_offsets = Table(
        spark, f"{checkpoint_path}/subscription", latest_offsets.schema
    )
    initial_offsets.create_if_absent(latest_offsets)
    is_new = F.col("backlog_end").isNull() | (
        F.col("msg_offset") > F.col("backlog_end")
    )
    new_messages = messages.join(initial_offsets.read(), partition_cols, "left").filter(
        is_new
    )
    return new_messages.select(messages.columns)


def _quote_jaas_value(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'
