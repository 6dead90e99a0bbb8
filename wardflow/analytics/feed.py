"""Feed quality reports: data loss, repaired values, late events and schema drift upstream of gold."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import rules
from wardflow.functions.messages import extract_field_names
from wardflow.functions.times import (
    timestamp_literal,
    period_number,
    seconds_between,
    utc_date,
)
from wardflow.operators import cleaning
from wardflow.operators.keyed import null_safe_join
from wardflow.operators.quantiles import discrete_percentile, ranked_values
from wardflow.operators.running import previous, with_running
from wardflow.schemas import EVENT_KEY, MESSAGE
from wardflow.sources.scratch import materialize


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive records in each broker partition."""
    offset = F.col("msg_offset")
    prev_offset = F.col("before")
    partition_cols = ["topic", "partition_no"]
    order_cols = ["msg_offset", "received_at"]
    records = messages.select(*partition_cols, *order_cols)
    lagged_records = with_running(
        records, partition_cols, order_cols, before=previous(offset)
    )
    return lagged_records.filter(offset - prev_offset > 1).select(
        *partition_cols,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_records"),
        F.col("received_at").alias("resumed_at"),
    )


def compute_daily_quality(bronze: DataFrame) -> DataFrame:
    """Count the messages that cleaning repairs, flags or drops, by arrival date and hospital."""
    event_time = F.col("activity_time")
    group_cols = ["received_date", "hospital_id"]
    quality_flags = {
        "repaired_times": event_time.isNull() | (event_time > F.col("received_at")),
        "unknown_genders": rules.is_unknown_gender(F.col("gender")),
        "invalid_ages": rules.is_invalid_age(F.col("age")),
        "missing_ages": F.isnull("age"),
    }
    flagged_events = cleaning.parse_events(bronze).withColumns(
        {"received_date": utc_date("received_at"), **quality_flags}
    )
    event_cols = [*group_cols, *EVENT_KEY, *cleaning.ARRIVAL_ORDER]
    messages = materialize(
        cleaning.clamp_event_time(flagged_events).select(*event_cols, *quality_flags)
    )

    counts = messages.groupBy(group_cols).agg(
        F.count("*").alias("messages"),
        *(F.count_if(name).alias(name) for name in quality_flags),
    )
    deduplicated_events = cleaning.deduplicate_events(messages.select(event_cols))
    deduplicated_counts = deduplicated_events.groupBy(group_cols).agg(
        F.count("*").alias("kept")
    )
    duplicate_count = F.col("messages") - F.coalesce("kept", F.lit(0))
    return null_safe_join(counts, deduplicated_counts, group_cols, "left").select(
        *counts.columns, duplicate_count.alias("duplicates")
    )


def compute_field_drift(bronze: DataFrame) -> DataFrame:
    """Return the share of distinct JSON objects containing each top-level field, by arrival date."""
    payloads = bronze.select(
        "seq",
        utc_date("received_at").alias("received_date"),
        extract_field_names(F.col("raw_json")).alias("fields"),
    )
    # Producers use few distinct schemas, so aggregating first leaves few rows to explode.
    schema_counts = materialize(
        payloads.distinct().groupBy("received_date", "fields").count()
    )
    schema_counts = schema_counts.filter(F.isnotnull("fields"))
    daily_totals = schema_counts.groupBy("received_date").agg(
        F.sum("count").alias("objects")
    )
    field_counts = (
        schema_counts.withColumn("field_name", F.explode("fields"))
        .groupBy("received_date", "field_name")
        .agg(F.sum("count").alias("messages"))
    )
    return field_counts.join(daily_totals, "received_date").select(
        *field_counts.columns,
        (F.col("messages") / F.col("objects")).alias("share"),
        F.col("field_name").isin(MESSAGE.names).alias("is_expected"),
    )


def profile_columns(events: DataFrame) -> DataFrame:
    """Return each column's type, non-null and null counts, and first non-null arrival time."""

    def profile_column(name: str, data_type: str) -> Column:
        is_not_null = F.col(f"`{name}`").isNotNull()
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count_if(is_not_null).alias("filled_rows"),
            F.count_if(~is_not_null).alias("null_rows"),
            F.min(F.when(is_not_null, F.col("received_at"))).alias("first_filled_at"),
        )

    profiles = F.array(*(profile_column(*column) for column in events.dtypes))
    return events.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def compute_arrival_delays(events: DataFrame) -> DataFrame:
    """Return arrival delay statistics, in seconds, for each hospital's distinct events."""
    distinct_events = events.select(
        "seq", "hospital_id", "activity_time", "received_at"
    ).distinct()
    delay = F.greatest(seconds_between("activity_time", "received_at"), F.lit(0))
    is_late = F.col("value") > rules.ALLOWED_LATENESS_SECONDS
    return (
        ranked_values(distinct_events, ["hospital_id"], delay)
        .groupBy("hospital_id")
        .agg(
            F.sum("frequency").alias("events"),
            F.sum(F.when(is_late, F.col("frequency")).otherwise(0)).alias(
                "over_ten_minutes"
            ),
            discrete_percentile(50).alias("p50_seconds"),
            discrete_percentile(99).alias("p99_seconds"),
            F.max("value").alias("max_seconds"),
        )
    )


def reconcile_silver(
    bronze: DataFrame,
    cutoffs: Sequence[datetime],
    lateness_seconds: int = rules.ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Reconcile bronze and silver row counts for the micro-batches delimited by ``cutoffs``.

    The stream silently drops late and duplicate rows; this batch job computes those counts.
    """
    events = cleaning.clamp_event_time(cleaning.parse_events(bronze))
    batch_number = period_number("received_at", cutoffs).alias("delivery")
    event_counts = materialize(
        events.groupBy(batch_number, *EVENT_KEY).agg(F.count("*").alias("rows"))
    )

    watermark = F.timestamp_millis(
        F.unix_millis("newest_before") - lateness_seconds * 1000
    )
    is_late = F.coalesce(F.col("activity_time") <= watermark, F.lit(False))
    # The watermark never decreases, so an event is written in its first micro-batch or not at all.
    # Each window partition has at most one row per micro-batch.
    is_first = F.col("delivery") == F.min("delivery").over(
        Window.partitionBy(EVENT_KEY)
    )
    bronze_rows = F.sum("rows")
    late_rows = F.sum(F.when(is_late, F.col("rows")).otherwise(0))
    silver_rows = F.count_if(F.col("is_first") & ~is_late)
    return (
        _with_prior_max_event_time(event_counts, "delivery", len(cutoffs) + 1)
        .withColumn("is_first", is_first)
        .groupBy("delivery", watermark.alias("watermark"))
        .agg(
            bronze_rows.alias("bronze_rows"),
            late_rows.alias("late_rows"),
            (bronze_rows - late_rows - silver_rows).alias("duplicate_rows"),
            silver_rows.alias("silver_rows"),
        )
    )


def find_events_behind_watermark(
    events: DataFrame, watermark: datetime, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return the events that gold skips because they are at or before their run's watermark.

    Assumes one run at each of ``cutoffs``, followed by a final run.
    """
    events_with_run = cleaning.with_patient(events).withColumn(
        "run_no", period_number("received_at", cutoffs)
    )
    run_watermark = F.greatest("newest_before", timestamp_literal(watermark))
    return (
        _with_prior_max_event_time(events_with_run, "run_no", len(cutoffs) + 1)
        .filter(F.col("activity_time") <= run_watermark)
        .select("seq", "run_no", run_watermark.alias("mark"), *EVENT_KEY)
        .distinct()
    )


def _with_prior_max_event_time(
    events: DataFrame, period_col: str, num_periods: int
) -> DataFrame:
    """Add ``newest_before``, the maximum event time across all earlier periods."""
    later_periods = F.explode(F.sequence(F.col(period_col) + 1, F.lit(num_periods + 1)))
    prior_max_by_period = (
        events.groupBy(period_col)
        .agg(F.max("activity_time").alias("newest"))
        .select(later_periods.alias(period_col), "newest")
        .groupBy(period_col)
        .agg(F.max("newest").alias("newest_before"))
    )
    return events.join(F.broadcast(prior_max_by_period), period_col, "left")
