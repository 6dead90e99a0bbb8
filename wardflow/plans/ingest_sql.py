"""DuckDB SQL equivalents of the plans in :mod:`wardflow.plans.ingest`."""

from wardflow.plans.tables_sql import (
    BROKER,
    BRONZE,
    EVENT_ROWS,
    EVENTS,
    GOLD_WATERMARK,
    SILVER_BATCH_NUMBER,
)

_FIELDS = "patient_id, gender, age, department, hospital_id, bed_id, activity_type, activity_time"
_EVENT_KEY = "patient_id, bed_id, activity_type, activity_time"
_UNKNOWN_GENDER = "coalesce(upper(gender) NOT IN ('M', 'MALE', 'F', 'FEMALE'), TRUE)"
_BRONZE_DELIVERY = """
    CASE WHEN received_at <= TIMESTAMP '2025-04-04' THEN 1
         WHEN received_at <= TIMESTAMP '2025-04-08' THEN 2 ELSE 3 END
"""


def _with_json_body(bronze: str) -> str:
    return f"""(
        SELECT *, CASE WHEN json_type(try_cast(raw_json AS JSON)) = 'OBJECT'
                       THEN try_cast(raw_json AS JSON) END AS body
        FROM {bronze}
    )"""


def _integer_field_sql(field: str, sql_type: str) -> str:
    return f"""
        CASE WHEN json_type(body, '{field}') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(body ->> '{field}' AS {sql_type}) END
    """


def parse_events_sql(bronze: str) -> str:
    return rf"""(
        SELECT seq, raw_json, received_at,
               body ->> 'patient_id' AS patient_id, body ->> 'gender' AS gender,
               {_integer_field_sql("age", "INTEGER")} AS age, body ->> 'department' AS department,
               {_integer_field_sql("hospital_id", "BIGINT")} AS hospital_id, body ->> 'bed_id' AS bed_id,
               body ->> 'activity_type' AS activity_type,
               try_cast(nullif(iso.clock, '') AS TIMESTAMP) - to_minutes(
                   if(iso.sign = '-', -1, 1)
                   * (60 * ('0' || iso.hours)::INTEGER + ('0' || iso.minutes)::INTEGER)
               ) AS activity_time,
               body ->> 'admission_source' AS admission_source
        FROM (
            SELECT *, regexp_extract(
                body ->> 'activity_time',
                '^(\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d[:.\d]*)(?:Z|([+-])(\d\d):?(\d\d)?)?$',
                ['clock', 'sign', 'hours', 'minutes']
            ) AS iso
            FROM {_with_json_body(bronze)}
        )
    )"""


def _clean_events_sql(bronze: str) -> str:
    return f"""(
        SELECT patient_id,
               CASE WHEN upper(gender) IN ('M', 'MALE') THEN 'Male'
                    WHEN upper(gender) IN ('F', 'FEMALE') THEN 'Female'
                    ELSE 'Unknown' END AS gender,
               age, department, hospital_id, bed_id, activity_type,
               if(activity_time <= received_at, activity_time, received_at) AS activity_time,
               {_UNKNOWN_GENDER} AS unknown_gender, age < 1 OR age > 110 AS invalid_age,
               seq, received_at
        FROM {parse_events_sql(bronze)}
    )"""


def _deduplicate_events_sql(events: str) -> str:
    return f"""
        SELECT * FROM {events}
        QUALIFY row_number() OVER (PARTITION BY {_EVENT_KEY} ORDER BY received_at, seq) = 1
    """


def with_lateness(events: str, batch_number_expr: str) -> str:
    """Build SQL adding the batch number (``delivery``), its ``watermark`` and ``is_late``."""
    return f"""(
        WITH delivered AS (SELECT *, {batch_number_expr} AS delivery FROM {events})
        SELECT *, coalesce(activity_time <= watermark, FALSE) AS is_late
        FROM (
            SELECT *, (
                SELECT date_trunc('millisecond', max(activity_time)) - INTERVAL 10 MINUTE
                FROM delivered earlier WHERE earlier.delivery < d.delivery
            ) AS watermark
            FROM delivered d
        )
    )"""


def silver_backfill_sql(bronze: str) -> str:
    return _deduplicate_events_sql(_clean_events_sql(bronze))


def silver_stream_sql(bronze: str, batch_number_expr: str) -> str:
    return _deduplicate_events_sql(f"""(
            SELECT * EXCLUDE (delivery, watermark, is_late)
            FROM {with_lateness(_clean_events_sql(bronze), batch_number_expr)} WHERE NOT is_late
        )""")


BROKER_MIDPOINT_TIME = f"""(
    SELECT make_timestamp((epoch_us(min(received_at)) + epoch_us(max(received_at))) // 2)
    FROM {BROKER}
)"""

BRONZE_INGEST = f"SELECT seq, decode(payload) AS raw_json, received_at FROM {BROKER}"

BRONZE_LIVE_BROKER = f"""
    {BRONZE_INGEST} m
    WHERE msg_offset > ALL (
        SELECT msg_offset FROM {BROKER} backlog
        WHERE backlog.received_at <= {BROKER_MIDPOINT_TIME}
          AND backlog.topic = m.topic AND backlog.partition_no = m.partition_no
    )
"""

PARSE_EVENTS = f"SELECT seq, {_FIELDS} FROM {parse_events_sql(BRONZE)}"

SILVER_BACKFILL = silver_backfill_sql(BRONZE)

SILVER_SCHEMA_EVOLUTION = f"""
    SELECT seq, {_FIELDS},
           if(received_at > TIMESTAMP '2025-04-08', admission_source, NULL) AS admission_source,
           NULL::VARCHAR AS discharge_reason
    FROM {parse_events_sql(BRONZE)}
"""

BRONZE_QUARANTINE = f"""
    SELECT DISTINCT seq, reason, raw_json, received_at
    FROM (
        SELECT *, unnest(CASE
            WHEN coalesce(patient_id, gender, age::VARCHAR, department, hospital_id::VARCHAR,
                          bed_id, activity_type, activity_time::VARCHAR) IS NULL
            THEN ['unreadable']
            ELSE [
                if(patient_id IS NULL, 'no_patient', NULL),
                if(bed_id IS NULL, 'no_bed', NULL),
                if(department IS NULL OR hospital_id IS NULL, 'no_ward', NULL),
                if(activity_type IN ('Admission', 'Discharge'), NULL, 'unknown_activity'),
                if(activity_time IS NULL, 'no_time', NULL),
                if(activity_time > received_at, 'future_time', NULL),
                if(age < 1 OR age > 110, 'invalid_age', NULL),
                if({_UNKNOWN_GENDER}, 'unknown_gender', NULL)
            ] END) AS reason
        FROM {parse_events_sql(BRONZE)}
    )
    WHERE reason IS NOT NULL
"""

BROKER_OFFSET_GAPS = f"""
    SELECT topic, partition_no, before + 1 AS first_missing, msg_offset - 1 AS last_missing,
           msg_offset - before - 1 AS missing_records, received_at AS resumed_at
    FROM (
        SELECT *, lag(msg_offset) OVER (
            PARTITION BY topic, partition_no ORDER BY msg_offset, received_at
        ) AS before
        FROM {BROKER}
    )
    WHERE msg_offset - before > 1
"""

FEED_QUALITY_DAILY = f"""
    SELECT received_at::DATE AS received_date, hospital_id, count(*) AS messages,
           count(*) FILTER (activity_time IS NULL OR activity_time > received_at) AS repaired_times,
           count(*) FILTER ({_UNKNOWN_GENDER}) AS unknown_genders,
           count(*) FILTER (age < 1 OR age > 110) AS invalid_ages,
           count(*) FILTER (age IS NULL) AS missing_ages,
           count(*) FILTER (arrival > 1) AS duplicates
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY patient_id, bed_id, activity_type, least(activity_time, received_at)
            ORDER BY received_at, seq
        ) AS arrival
        FROM {parse_events_sql(BRONZE)}
    )
    GROUP BY ALL
"""

PAYLOAD_FIELD_DRIFT = f"""
    WITH objects AS (
        SELECT seq, received_at::DATE AS received_date, body,
               count(*) OVER (PARTITION BY received_at::DATE) AS objects
        FROM {_with_json_body(f"(SELECT DISTINCT * FROM {BRONZE})")} WHERE body IS NOT NULL
    )
    SELECT received_date, field_name, count(DISTINCT seq) AS messages,
           count(DISTINCT seq) / max(objects) AS share,
           list_contains(string_split('{_FIELDS}', ', '), field_name) AS is_expected
    FROM (SELECT *, unnest(json_keys(body)) AS field_name FROM objects)
    GROUP BY received_date, field_name
"""

ARRIVAL_DELAY_PROFILE = f"""
    SELECT hospital_id, count(*) AS events, count(*) FILTER (delay > 600) AS over_ten_minutes,
           quantile_disc(delay, 0.5) AS p50_seconds, quantile_disc(delay, 0.99) AS p99_seconds,
           max(delay) AS max_seconds
    FROM (
        SELECT hospital_id, greatest(date_diff('second', activity_time, received_at), 0) AS delay
        FROM {EVENTS}
    )
    GROUP BY hospital_id
"""

SILVER_RECONCILIATION = f"""
    SELECT delivery, watermark, count(*) AS bronze_rows, count(*) FILTER (is_late) AS late_rows,
           count(*) FILTER (NOT is_late AND arrival > 1) AS duplicate_rows,
           count(*) FILTER (NOT is_late AND arrival = 1) AS silver_rows
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {_EVENT_KEY}, is_late ORDER BY delivery) arrival
        FROM {with_lateness(_clean_events_sql(BRONZE), _BRONZE_DELIVERY)}
    )
    GROUP BY ALL
"""

# Streaming deduplication may keep any of an event's duplicates within a batch, so the expected
# event keys and the candidate rows are defined separately.
STREAMED_SILVER_EVENTS = (
    f"SELECT {_EVENT_KEY} FROM ({silver_stream_sql(BRONZE, _BRONZE_DELIVERY)})"
)
STREAMED_SILVER_CHOICES = f"""
    SELECT * EXCLUDE (delivery, watermark, is_late)
    FROM {with_lateness(_clean_events_sql(BRONZE), _BRONZE_DELIVERY)} WHERE NOT is_late
    QUALIFY delivery = min(delivery) OVER (PARTITION BY {_EVENT_KEY})
"""

EVENTS_LOST_BEHIND_MARK = f"""
    WITH seen AS (SELECT *, {SILVER_BATCH_NUMBER} AS run_no FROM {EVENTS} WHERE patient_id IS NOT NULL)
    SELECT * FROM (
        SELECT seq, run_no,
               greatest(
                   {GOLD_WATERMARK},
                   (SELECT max(activity_time) FROM seen earlier WHERE earlier.run_no < s.run_no)
               ) AS mark,
               {_EVENT_KEY}
        FROM seen s
    )
    WHERE activity_time <= mark
"""

SILVER_COMPACTION = f"FROM {EVENT_ROWS}"

_SILVER_TYPES = {
    "string": "patient_id gender department bed_id activity_type admission_source note",
    "int": "age",
    "bigint": "hospital_id seq",
    "boolean": "unknown_gender invalid_age",
    "timestamp": "activity_time received_at",
}
_COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count({name}) AS filled_rows,
           count(*) - count({name}) AS null_rows,
           min(received_at) FILTER ({name} NOTNULL) AS first_filled_at
    FROM silver
    """
    for data_type, column_names in _SILVER_TYPES.items()
    for name in column_names.split()
)

SILVER_COLUMN_DISCOVERY = f"""
    WITH added AS (
        SELECT DISTINCT seq,
               if({_BRONZE_DELIVERY} = 2, body ->> 'admission_source', NULL) AS admission_source,
               if({_BRONZE_DELIVERY} = 3, body ->> 'note', NULL) AS note
        FROM {_with_json_body(BRONZE)}
    ),
    silver AS MATERIALIZED (FROM ({silver_stream_sql(BRONZE, _BRONZE_DELIVERY)}) JOIN added USING (seq))
    {_COLUMN_PROFILES}
"""
