"""DuckDB SQL equivalents of the plans in :mod:`wardflow.plans.monitors`."""

from wardflow.plans.ingest_sql import with_lateness
from wardflow.plans.tables_sql import EVENTS, SILVER_BATCH_NUMBER, hours_between

_ADMISSIONS_AND_DISCHARGES = f"""
    WITH in_beds AS (FROM {EVENTS} WHERE patient_id IS NOT NULL AND bed_id IS NOT NULL),
    admissions AS (
        SELECT DISTINCT patient_id, bed_id, activity_time AS admission_time
        FROM in_beds WHERE activity_type = 'Admission'
    ), discharges AS (
        SELECT DISTINCT patient_id, bed_id, activity_time AS discharge_time
        FROM in_beds WHERE activity_type = 'Discharge'
    )
"""

STREAM_HOURLY_ACTIVITY = f"""
    SELECT hospital_id, date_trunc('hour', activity_time) AS hour_start,
           count(*) FILTER (activity_type = 'Admission') AS admissions,
           count(*) FILTER (activity_type = 'Discharge') AS discharges,
           count(*) - admissions - discharges AS other_events
    FROM (
        SELECT DISTINCT hospital_id, patient_id, bed_id, activity_type, activity_time
        FROM {with_lateness(EVENTS, SILVER_BATCH_NUMBER)} WHERE NOT is_late
    )
    GROUP BY hospital_id, hour_start
"""

STREAM_WARD_OCCUPANCY = f"""
    WITH last_events AS (
        SELECT bed_id, activity_time, activity_type = 'Admission' AS is_admission
        FROM {EVENTS} WHERE activity_type IN ('Admission', 'Discharge')
        QUALIFY row_number() OVER (PARTITION BY bed_id ORDER BY activity_time DESC, seq DESC) = 1
    ), beds AS (
        SELECT *, coalesce(is_admission, EXISTS (FROM bed_state WHERE bed_id = w.bed_id)) AS taken
        FROM ward_beds w LEFT JOIN last_events USING (bed_id)
    )
    SELECT hospital_id, department, count(*) FILTER (taken) AS occupied_beds,
           count(*) FILTER (NOT taken) AS free_beds, max(activity_time) AS last_event_at
    FROM beds GROUP BY ALL
"""

STREAM_STAY_MATCHING = f"""
    {_ADMISSIONS_AND_DISCHARGES}
    SELECT *, {hours_between("admission_time", "discharge_time")} AS length_of_stay_hours
    FROM admissions JOIN discharges USING (patient_id, bed_id)
    WHERE discharge_time BETWEEN admission_time AND admission_time + INTERVAL 720 HOUR
"""

STREAM_OVERSTAY_ALERTS = f"""
    {_ADMISSIONS_AND_DISCHARGES}
    FROM (
        SELECT *, admission_time + INTERVAL 50 HOUR AS due_at, (
            SELECT min(discharge_time) FROM discharges d
            WHERE d.patient_id = a.patient_id AND d.bed_id = a.bed_id
              AND discharge_time >= admission_time
        ) AS resolved_at
        FROM admissions a
    )
    WHERE due_at < (SELECT max(activity_time) FROM {EVENTS})
      AND (resolved_at IS NULL OR resolved_at > due_at)
"""
