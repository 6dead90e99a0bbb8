"""DuckDB SQL fragments for the snapshot tables, with times converted to naive UTC timestamps.

The reference queries express each plan's result as simply as possible, using the self-joins and
full-partition windows that the Spark code avoids. They share no logic or constants with that code.
"""


def _build_table_subquery(table_name: str, *timestamp_cols: str) -> str:
    replacements = ", ".join(
        f"make_timestamp(epoch_us({column})) AS {column}" for column in timestamp_cols
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table_name})"


def hours_between(start: str, end: str) -> str:
    return f"(epoch(date_trunc('second', {end})) - epoch(date_trunc('second', {start}))) / 3600"


BROKER = _build_table_subquery("broker_messages", "received_at")
BRONZE = _build_table_subquery("bronze_messages", "received_at")
EVENT_ROWS = _build_table_subquery("silver_events", "activity_time", "received_at")
FACTS = _build_table_subquery(
    "fact_patient_flow", "admission_time", "discharge_time", "event_ingestion_time"
)
PATIENT_ROWS = _build_table_subquery("dim_patient", "effective_from", "effective_to")
PATIENT_WARDS = _build_table_subquery("patient_department_state", "activity_time")
JOB_WATERMARKS = _build_table_subquery("job_marks", "last_processed_ts")

EVENTS = f"(SELECT DISTINCT * FROM {EVENT_ROWS})"
SESSIONS = f"(SELECT DISTINCT * FROM {_build_table_subquery('open_sessions', 'admission_time')})"
OCCUPANCIES = (
    f"(SELECT DISTINCT * FROM {_build_table_subquery('bed_state', 'occupied_since')})"
)
STAYS = f"(SELECT DISTINCT * FROM {FACTS})"
PATIENT_VERSIONS = f"(SELECT DISTINCT * FROM {PATIENT_ROWS})"
WARDS = "(SELECT DISTINCT * FROM dim_department)"

WARD_STAYS = f"""(
    SELECT s.*, w.hospital_id, w.department
    FROM {STAYS} s JOIN {WARDS} w ON w.surrogate_key = s.department_sk
)"""

GOLD_WATERMARK = f"""(
    SELECT coalesce(max(last_processed_ts), TIMESTAMP '1900-01-01')
    FROM {JOB_WATERMARKS} WHERE job_name = 'patient_flow_gold'
)"""

SILVER_BATCH_NUMBER = """
    CASE WHEN received_at <= TIMESTAMP '2025-03-11' THEN 1
         WHEN received_at <= TIMESTAMP '2025-03-21' THEN 2 ELSE 3 END
"""
