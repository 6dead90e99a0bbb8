"""Parse and clean broker messages into events, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow import schemas
from wardflow.functions import rules
from wardflow.functions.messages import parse_message
from wardflow.functions.times import parse_iso_time
from wardflow.operators.keyed import earliest_per_key
from wardflow.operators.stream_dedup import (
    WATERMARK_TIME,
    dedup_within_micro_batch,
    stream_dedup,
)

ARRIVAL_ORDER = ["received_at", "seq"]


def decode_payload(messages: DataFrame) -> DataFrame:
    """Decode payloads into unvalidated bronze rows, replacing invalid UTF-8 bytes with U+FFFD."""
    text = F.make_valid_utf8(F.col("payload").cast("string"))
    return messages.select("seq", text.alias("raw_json"), "received_at")


def parse_fields(
    bronze: DataFrame, extra_fields: StructType | None = None
) -> DataFrame:
    """Add the message fields and any ``extra_fields`` as columns, ignoring unknown fields."""
    message_schema = schemas.schema(schemas.MESSAGE, extra_fields or StructType())
    parsed = bronze.withColumn(
        "_message", parse_message(F.col("raw_json"), message_schema)
    )
    return parsed.select(
        *bronze.columns, *(f"_message.`{name}`" for name in message_schema.names)
    )


def parse_event_time(events: DataFrame) -> DataFrame:
    return events.withColumn("activity_time", parse_iso_time(F.col("activity_time")))


def parse_events(
    bronze: DataFrame, extra_fields: StructType | None = None
) -> DataFrame:
    """Add typed event columns to every bronze row. Unparseable values become null."""
    return parse_event_time(parse_fields(bronze, extra_fields))


def clamp_event_time(
    events: DataFrame, as_of: Column | str = "received_at"
) -> DataFrame:
    """Replace a null or future ``activity_time`` with ``as_of``.

    Defaults to the arrival time rather than the wall clock, so replays are deterministic.
    """
    return events.withColumn("activity_time", F.least("activity_time", as_of))


def normalize_gender(events: DataFrame) -> DataFrame:
    return events.withColumn("gender", rules.standard_gender(F.col("gender")))


def flag_unknown_gender(events: DataFrame) -> DataFrame:
    return events.withColumn("unknown_gender", rules.is_unknown_gender(F.col("gender")))


def flag_invalid_age(
    events: DataFrame, min_age: int = rules.MIN_AGE, max_age: int = rules.MAX_AGE
) -> DataFrame:
    return events.withColumn(
        "invalid_age", rules.is_invalid_age(F.col("age"), min_age, max_age)
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a batch by event key, keeping the first message to arrive."""
    return earliest_per_key(events, schemas.EVENT_KEY, ARRIVAL_ORDER)


def clean_events(
    bronze: DataFrame,
    extra_fields: StructType | None = None,
    lateness_seconds: int = rules.ALLOWED_LATENESS_SECONDS,
    keep_first_arrival: bool = False,
) -> DataFrame:
    """Build silver rows: parse, clamp times, deduplicate, normalize gender and flag invalid values.

    Invalid and unparseable messages are kept, and late events are dropped only when streaming.
    Batch deduplication keeps the first message per event. Streaming keeps an arbitrary one from the
    first micro-batch containing the event, unless ``keep_first_arrival`` is set, which adds a shuffle.
    """
    events = clamp_event_time(parse_events(bronze, extra_fields).drop("raw_json"))
    if events.isStreaming:
        if keep_first_arrival:
            events = dedup_within_micro_batch(events, schemas.EVENT_KEY, ARRIVAL_ORDER)
        events = stream_dedup(events, schemas.EVENT_KEY, lateness_seconds).drop(
            WATERMARK_TIME
        )
    else:
        events = deduplicate_events(events)
    return flag_invalid_age(flag_unknown_gender(normalize_gender(events)))


def with_patient(events: DataFrame) -> DataFrame:
    """Drop events with a null ``patient_id``, such as the unparseable messages kept in silver."""
    return events.filter(F.isnotnull("patient_id"))


def find_invalid_messages(bronze: DataFrame) -> DataFrame:
    """Return one row per distinct invalid message and validation failure ``reason``."""
    activity_type = F.col("activity_type")
    activity_time = F.col("activity_time")
    failure_conditions = {
        "no_patient": F.isnull("patient_id"),
        "no_bed": F.isnull("bed_id"),
        "no_ward": F.isnull("department") | F.isnull("hospital_id"),
        "unknown_activity": activity_type.isNull()
        | ~activity_type.isin(rules.ADMISSION, rules.DISCHARGE),
        "no_time": activity_time.isNull(),
        "future_time": activity_time > F.col("received_at"),
        "invalid_age": rules.is_invalid_age(F.col("age")),
        "unknown_gender": rules.is_unknown_gender(F.col("gender")),
    }
    is_unreadable = F.least(*map(F.isnull, schemas.EVENT.names))
    unreadable_reason = F.when(is_unreadable, F.lit(["unreadable"]))
    reason = F.explode(
        F.coalesce(unreadable_reason, rules.all_matching_labels(failure_conditions))
    ).alias("reason")
    return (
        parse_events(bronze).select("seq", reason, "raw_json", "received_at").distinct()
    )
