"""DuckDB reference queries for :mod:`wardflow.plans.serving`."""

from wardflow.plans import gold_sql, ingest_sql
from wardflow.plans.tables_sql import BROKER, FACTS, PATIENT_VERSIONS, WARD_STAYS

_DISTINCT_BED_COUNT = "nullif(count(DISTINCT bed_id), 0)"
_OPEN_STAY_FILTER = "FILTER (is_currently_admitted)"

# View name -> (source, grouping columns, measure expression, measure alias).
_VIEWS = {
    "bed_occupancy": (
        "current_stays",
        "gender",
        f"100 * count(bed_id) {_OPEN_STAY_FILTER} / {_DISTINCT_BED_COUNT}",
        "bed_occupancy_percent",
    ),
    "bed_turnover_rate": (
        "current_stays",
        "gender",
        f"count(DISTINCT fact_key) / {_DISTINCT_BED_COUNT}",
        "bed_turnover_rate",
    ),
    "patient_demographics": (
        "current_stays",
        "gender",
        f"count(*) {_OPEN_STAY_FILTER}",
        "total_patients",
    ),
    "avg_treatment_duration": (
        "star",
        "department, gender",
        "avg(length_of_stay_hours)",
        "avg_treatment_duration",
    ),
    "patient_volume_trend": (
        "current_stays",
        "admission_date, gender",
        "count(DISTINCT fact_key)",
        "patient_count",
    ),
    "department_inflow": (
        "star",
        "department, gender",
        f"count(*) {_OPEN_STAY_FILTER}",
        "patient_count",
    ),
    "overstay_patients": (
        "star WHERE length_of_stay_hours > 50",
        "department, gender",
        "count(DISTINCT patient_sk)",
        "overstay_count",
    ),
}


def _build_star_ctes(facts: str, patients: str, wards: str) -> str:
    return f"""
        WITH current_stays AS (
            SELECT s.*, patient_id, gender, age
            FROM {facts} s JOIN {patients} ON surrogate_key = patient_sk WHERE is_current
        ), star AS (
            SELECT s.*, department, hospital_id
            FROM current_stays s JOIN {wards} ON surrogate_key = department_sk
        )
    """


def _build_star_ctes_after_run(run_number: int) -> str:
    return _build_star_ctes(
        f"facts{run_number}", f"patients{run_number}", f"wards{run_number}"
    )


def _build_view_query(source: str, group_cols: str, measure: str, alias: str) -> str:
    return f"SELECT {group_cols}, {measure} AS {alias} FROM {source} GROUP BY ALL"


_SNAPSHOT_STAR_CTES = _build_star_ctes(FACTS, "dim_patient", "dim_department")
_PANELS = " UNION ALL BY NAME ".join(
    _build_view_query(
        source,
        f"'vw_{view}' AS view_name, {group_cols}",
        f"({measure})::DOUBLE",
        "kpi_value",
    )
    for view, (source, group_cols, measure, _) in _VIEWS.items()
)
_DASHBOARD = (
    f"SELECT view_name, department, admission_date, gender, kpi_value FROM ({_PANELS})"
)

BED_OCCUPANCY = _SNAPSHOT_STAR_CTES + _build_view_query(*_VIEWS["bed_occupancy"])
BED_OCCUPANCY_BY_DEPARTMENT = _SNAPSHOT_STAR_CTES + _build_view_query(
    "star", "department", *_VIEWS["bed_occupancy"][2:]
)
BED_TURNOVER_RATE = _SNAPSHOT_STAR_CTES + _build_view_query(
    *_VIEWS["bed_turnover_rate"]
)
PATIENT_DEMOGRAPHICS = _SNAPSHOT_STAR_CTES + _build_view_query(
    *_VIEWS["patient_demographics"]
)
AVG_TREATMENT_DURATION = _SNAPSHOT_STAR_CTES + _build_view_query(
    *_VIEWS["avg_treatment_duration"]
)
PATIENT_VOLUME_TREND = _SNAPSHOT_STAR_CTES + _build_view_query(
    *_VIEWS["patient_volume_trend"]
)
DEPARTMENT_INFLOW = _SNAPSHOT_STAR_CTES + _build_view_query(
    *_VIEWS["department_inflow"]
)
OVERSTAY_PATIENTS = _SNAPSHOT_STAR_CTES + _build_view_query(
    *_VIEWS["overstay_patients"]
)

SERVING_TABLES = f"""
    {_SNAPSHOT_STAR_CTES}
    SELECT fact_key, patient_id, gender, age, department, hospital_id, bed_id, admission_date,
           admission_time, discharge_time, length_of_stay_hours, is_currently_admitted
    FROM star
"""

SERVING_VIEWS = _SNAPSHOT_STAR_CTES + _DASHBOARD

SERVING_REFRESH_AFTER_RUN = (
    f"{gold_sql.ONE_RUN} FROM ({_build_star_ctes_after_run(1)} {_DASHBOARD})"
)

SERVING_READS_DURING_RUN = f"""
    {gold_sql.ONE_RUN}
    SELECT unnest(['running', 'crashed']) AS moment, * FROM ({_build_star_ctes_after_run(0)} {_DASHBOARD})
    UNION ALL
    SELECT 'finished', * FROM ({_build_star_ctes_after_run(1)} {_DASHBOARD})
"""

KPI_CUBE_FULL_HISTORY = f"""
    SELECT grouping(hospital_id) = 0 AS by_hospital, grouping(department) = 0 AS by_department,
           grouping(gender) = 0 AS by_gender, hospital_id, department, gender,
           count(*) AS stays, count(*) {_OPEN_STAY_FILTER} AS open_stays, count(DISTINCT bed_id) AS beds_used,
           count(DISTINCT patient_sk) FILTER (length_of_stay_hours > 50) AS overstay_count,
           avg(length_of_stay_hours) AS avg_hours
    FROM {WARD_STAYS} JOIN {PATIENT_VERSIONS} ON surrogate_key = patient_sk
    GROUP BY CUBE (hospital_id, department, gender) HAVING count(*) > 0
"""

_INGESTED_BRONZE = f"({ingest_sql.BRONZE_INGEST})"

END_TO_END_RUN = f"""
    {gold_sql.EMPTY_STATE}
    {gold_sql.run(1, f"({ingest_sql.silver_backfill_sql(_INGESTED_BRONZE)})", "TIMESTAMP '2025-04-21'")}
    FROM ({_build_star_ctes_after_run(1)} {_build_view_query(*_VIEWS["avg_treatment_duration"])})
"""

_MIDWAY = ingest_sql.BROKER_MIDPOINT_TIME
_END = f"(SELECT max(received_at) FROM {BROKER})"

# The live run is deterministic only if all messages for the same event have the same values.
LIVE_DASHBOARD_HISTORY = f"""
    {gold_sql.EMPTY_STATE},
    silver AS MATERIALIZED ({ingest_sql.silver_stream_sql(_INGESTED_BRONZE, f"if(received_at <= {_MIDWAY}, 1, 2)")})
    {gold_sql.run(1, f"(FROM silver WHERE received_at <= {_MIDWAY})", _MIDWAY)}
    {gold_sql.run(2, "silver", _END)}
    SELECT {_MIDWAY} AS refreshed_at, 'finished' AS moment, *
    FROM ({_build_star_ctes_after_run(1)} {_DASHBOARD})
    UNION ALL
    SELECT {_END}, 'running', * FROM ({_build_star_ctes_after_run(1)} {_DASHBOARD}) WHERE EXISTS (FROM batch2)
    UNION ALL
    SELECT {_END}, 'finished', * FROM ({_build_star_ctes_after_run(2)} {_DASHBOARD})
"""
