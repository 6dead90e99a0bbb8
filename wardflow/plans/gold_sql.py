"""DuckDB SQL equivalents of the plans in :mod:`wardflow.plans.gold`.

Each run is a chain of CTEs whose names are suffixed with the run number. Suffix 0 is the initial
state before the first run.
"""

from wardflow.plans.tables_sql import (
    EVENTS,
    FACTS,
    GOLD_WATERMARK,
    JOB_WATERMARKS,
    OCCUPANCIES,
    PATIENT_WARDS,
    SESSIONS,
    SILVER_BATCH_NUMBER,
    STAYS,
    PATIENT_VERSIONS,
    WARDS,
    hours_between,
)

_RUN_TIMES = (
    "TIMESTAMP '2025-03-11'",
    "TIMESTAMP '2025-03-21'",
    "TIMESTAMP '2025-03-31'",
)

# Maps each gold table to its CTE name prefix and the SQL for its deduplicated rows.
_STATE = {
    "dim_patient": ("patients", PATIENT_VERSIONS),
    "dim_department": ("wards", WARDS),
    "patient_department_state": ("patient_wards", PATIENT_WARDS),
    "open_sessions": ("sessions", SESSIONS),
    "bed_state": ("beds", OCCUPANCIES),
    "fact_patient_flow": ("facts", STAYS),
}


def _initial_state_sql(condition: str, high_water_mark: str) -> str:
    ctes = (
        f"{prefix}0 AS (FROM {source_sql} WHERE {condition})"
        for prefix, source_sql in _STATE.values()
    )
    return f"WITH {', '.join(ctes)}, mark0 AS (SELECT {high_water_mark} AS mark)"


STORED_STATE = _initial_state_sql("TRUE", GOLD_WATERMARK)
EMPTY_STATE = _initial_state_sql("FALSE", "TIMESTAMP '1900-01-01'")


def run(n: int, events: str, run_time: str, use_mark: bool = True) -> str:
    """Build the CTEs for run ``n`` over ``events``, to be appended to the previous run's CTEs."""
    incremental_filter = f"activity_time > (FROM mark{n - 1})" if use_mark else "TRUE"
    return f""",
    batch{n} AS MATERIALIZED (FROM {events} WHERE patient_id IS NOT NULL AND {incremental_filter}),
    mark{n} AS (SELECT coalesce(max(activity_time), (FROM mark{n - 1})) AS mark FROM batch{n}),
    {_dimensions_sql(n, run_time)}, {_admissions_sql(n)}, {_discharges_sql(n)}, {_facts_sql(n, run_time)}
    """


def _dimensions_sql(n: int, run_time: str) -> str:
    return f"""
    latest{n} AS MATERIALIZED (
        SELECT *, sha256(gender || '||' || coalesce(age::VARCHAR, 'NA')) AS _hash FROM batch{n}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY patient_id ORDER BY activity_time DESC, seq DESC
        )
    ),
    changed{n} AS MATERIALIZED (
        SELECT patient_id, gender, age, _hash FROM latest{n} l
        WHERE NOT EXISTS (
            FROM patients{n - 1} p
            WHERE p.is_current AND p.patient_id = l.patient_id AND p._hash = l._hash
        )
    ),
    patients{n} AS MATERIALIZED (
        SELECT p.* REPLACE (
            if(p.is_current AND c.patient_id NOTNULL, {run_time}, p.effective_to) AS effective_to,
            p.is_current AND c.patient_id IS NULL AS is_current
        )
        FROM patients{n - 1} p LEFT JOIN changed{n} c ON c.patient_id = p.patient_id
        UNION ALL BY NAME
        SELECT *, {run_time} AS effective_from, TRUE AS is_current,
               sha256(patient_id || '||' || {run_time}) AS surrogate_key
        FROM changed{n}
    ),
    wards{n} AS MATERIALIZED (
        FROM wards{n - 1}
        UNION ALL
        SELECT sha256(concat_ws('||', department, hospital_id)), * FROM (
            SELECT department, hospital_id FROM batch{n}
            EXCEPT SELECT department, hospital_id FROM wards{n - 1}
        )
    ),
    patient_wards{n} AS MATERIALIZED (
        SELECT patient_id, department, hospital_id, activity_time
        FROM (FROM patient_wards{n - 1} UNION ALL BY NAME FROM latest{n})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY patient_id ORDER BY activity_time DESC, seq NULLS LAST
        )
    )"""


def _admissions_sql(n: int) -> str:
    def conflict_condition_sql(key: str) -> str:
        return f"row_number() OVER (PARTITION BY {key}, outcome ORDER BY admission_time, seq) > 1"

    return f"""
    screened{n} AS (
        SELECT seq, patient_id, bed_id, activity_time AS admission_time,
               CASE WHEN seq > min(seq) OVER (PARTITION BY patient_id, bed_id, activity_time)
                    THEN 'duplicate'
                    WHEN patient_id IN (SELECT patient_id FROM sessions{n - 1}) THEN 'patient_busy'
                    WHEN bed_id IN (SELECT bed_id FROM beds{n - 1}) THEN 'bed_busy'
               END AS outcome
        FROM batch{n} WHERE activity_type = 'Admission' AND bed_id IS NOT NULL
    ),
    by_patient{n} AS (
        SELECT * REPLACE (
            coalesce(outcome, if({conflict_condition_sql("patient_id")}, 'patient_conflict', NULL))
            AS outcome
        )
        FROM screened{n}
    ),
    decisions{n} AS (
        SELECT * REPLACE (
            coalesce(outcome, if({conflict_condition_sql("bed_id")}, 'bed_conflict', 'accepted'))
            AS outcome
        )
        FROM by_patient{n}
    ),
    accepted{n} AS MATERIALIZED (
        SELECT patient_id, bed_id, admission_time FROM decisions{n} WHERE outcome = 'accepted'
    )"""


def _discharges_sql(n: int) -> str:
    return f"""
    all_sessions{n} AS MATERIALIZED (FROM sessions{n - 1} UNION FROM accepted{n}),
    matches{n} AS MATERIALIZED (
        SELECT s.*, d.activity_time AS discharge_time, d.seq,
               {hours_between("s.admission_time", "d.activity_time")} AS length_of_stay_hours
        FROM all_sessions{n} s JOIN batch{n} d USING (patient_id, bed_id)
        WHERE d.activity_type = 'Discharge' AND d.activity_time >= s.admission_time
        QUALIFY 1 = row_number() OVER (
            PARTITION BY s.patient_id, s.bed_id, s.admission_time ORDER BY d.activity_time, d.seq
        )
    ),
    sessions{n} AS MATERIALIZED (
        FROM all_sessions{n} EXCEPT SELECT patient_id, bed_id, admission_time FROM matches{n}
    ),
    all_beds{n} AS (
        FROM beds{n - 1} UNION SELECT bed_id, patient_id, admission_time FROM accepted{n}
    ),
    beds{n} AS MATERIALIZED (FROM all_beds{n} ANTI JOIN matches{n} USING (bed_id, patient_id))"""


def _facts_sql(n: int, run_time: str) -> str:
    return f"""
    opened{n} AS (
        SELECT sha256(patient_id || '||' || admission_time) AS fact_key,
               (SELECT max(surrogate_key) FROM patients{n} p
                WHERE p.is_current AND p.patient_id = a.patient_id) AS patient_sk,
               (SELECT max(surrogate_key)
                FROM patient_wards{n} l JOIN wards{n} w USING (department, hospital_id)
                WHERE l.patient_id = a.patient_id) AS department_sk,
               admission_time, NULL::TIMESTAMP AS discharge_time,
               admission_time::DATE AS admission_date, NULL::DOUBLE AS length_of_stay_hours,
               TRUE AS is_currently_admitted, bed_id, {run_time} AS event_ingestion_time
        FROM accepted{n} a
    ),
    closed{n} AS (
        SELECT sha256(patient_id || '||' || admission_time) AS closed_key,
               min(discharge_time) AS closed_at, min(length_of_stay_hours) AS hours
        FROM matches{n} GROUP BY ALL
    ),
    inserted{n} AS (
        FROM facts{n - 1}
        UNION ALL FROM opened{n} WHERE fact_key NOT IN (SELECT fact_key FROM facts{n - 1})
    ),
    facts{n} AS MATERIALIZED (
        SELECT f.* REPLACE (
            coalesce(closed_at, discharge_time) AS discharge_time,
            coalesce(hours, length_of_stay_hours) AS length_of_stay_hours,
            is_currently_admitted AND closed_key IS NULL AS is_currently_admitted,
            if(closed_key IS NULL, event_ingestion_time, {run_time}) AS event_ingestion_time
        )
        FROM inserted{n} f LEFT JOIN closed{n} ON closed_key = fact_key
    )"""


ONE_RUN = STORED_STATE + run(1, EVENTS, _RUN_TIMES[-1])
_FIRST_RUN = EMPTY_STATE + run(1, EVENTS, _RUN_TIMES[-1])

FIRST_RUN_ADMISSIONS = f"""
    {_FIRST_RUN}
    SELECT seq, admission_time::DATE AS admission_date FROM decisions1 WHERE outcome = 'accepted'
"""

GOLD_FIRST_RUN = f"{_FIRST_RUN} FROM facts1"
GOLD_INCREMENTAL_RUN = f"{ONE_RUN} FROM facts1"
GOLD_DIM_PATIENT = f"{ONE_RUN} FROM patients1"
GOLD_DIM_DEPARTMENT = f"{ONE_RUN} FROM wards1"
GOLD_PATIENT_DEPARTMENT = f"{ONE_RUN} FROM patient_wards1"
GOLD_ADMISSION_DECISIONS = f"{ONE_RUN} FROM decisions1"
GOLD_DISCHARGE_MATCHES = f"{ONE_RUN} SELECT * EXCLUDE (seq) FROM matches1"
GOLD_OPEN_SESSIONS = f"{ONE_RUN} FROM sessions1"
GOLD_BED_STATE = f"{ONE_RUN} FROM beds1"

GOLD_DRY_RUN = f"""
    {ONE_RUN}
    SELECT *, fact_key NOT IN (SELECT fact_key FROM facts0) AS is_new
    FROM (FROM facts1 EXCEPT FROM facts0)
"""

GOLD_SCHEDULED_RUNS = f"""
    {STORED_STATE}
    {run(1, f"(FROM {EVENTS} WHERE {SILVER_BATCH_NUMBER} <= 1)", _RUN_TIMES[0])}
    {run(2, f"(FROM {EVENTS} WHERE {SILVER_BATCH_NUMBER} <= 2)", _RUN_TIMES[1])}
    {run(3, EVENTS, _RUN_TIMES[2])}
    FROM facts3
"""

STREAM_GOLD_RUNS = f"""
    {STORED_STATE}
    {run(1, f"(FROM {EVENTS} WHERE {SILVER_BATCH_NUMBER} = 1)", _RUN_TIMES[0], use_mark=False)}
    {run(2, f"(FROM {EVENTS} WHERE {SILVER_BATCH_NUMBER} = 2)", _RUN_TIMES[1], use_mark=False)}
    {run(3, f"(FROM {EVENTS} WHERE {SILVER_BATCH_NUMBER} = 3)", _RUN_TIMES[2], use_mark=False)}
    FROM facts3
"""

GOLD_HIGH_WATER_MARK = f"""
    SELECT job_name, max(last_processed_ts) AS last_processed_ts
    FROM (
        FROM {JOB_WATERMARKS}
        UNION ALL
        SELECT 'patient_flow_gold', activity_time FROM {EVENTS}
        WHERE patient_id IS NOT NULL AND activity_time > {GOLD_WATERMARK}
    )
    GROUP BY job_name
"""


def _table_diff_sql(table_name: str, before: str, after: str) -> str:
    return f"""
        SELECT '{table_name}' AS table_name,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM {after})) AS row_count,
               (SELECT count(*) FROM (FROM {after} EXCEPT FROM {before})) AS rows_added,
               (SELECT count(*) FROM (FROM {before} EXCEPT FROM {after})) AS rows_removed
    """


GOLD_RUN_RECOVERY = ONE_RUN + " UNION ALL ".join(
    [
        *(
            _table_diff_sql(table, f"{prefix}0", f"{prefix}1")
            for table, (prefix, _) in _STATE.items()
        ),
        _table_diff_sql("job_marks", JOB_WATERMARKS, f"({GOLD_HIGH_WATER_MARK})"),
    ]
)

UNMATCHED_DISCHARGES = f"""
    {ONE_RUN}
    SELECT seq, patient_id, bed_id, activity_time,
           CASE WHEN bed_id IS NULL THEN 'no_bed'
                WHEN NOT EXISTS (FROM all_sessions1 s WHERE s.patient_id = d.patient_id)
                THEN 'no_session'
                WHEN NOT EXISTS (
                    FROM all_sessions1 s WHERE s.patient_id = d.patient_id AND s.bed_id = d.bed_id
                ) THEN 'wrong_bed'
                WHEN NOT EXISTS (
                    FROM all_sessions1 s WHERE s.patient_id = d.patient_id AND s.bed_id = d.bed_id
                                           AND s.admission_time <= d.activity_time
                ) THEN 'before_admission'
                ELSE 'already_discharged' END AS reason
    FROM batch1 d
    WHERE activity_type = 'Discharge' AND seq NOT IN (SELECT seq FROM matches1)
"""

FACT_REKEY_PATIENTS = f"""
    SELECT * REPLACE (
        coalesce((
            SELECT max(newer.surrogate_key)
            FROM dim_patient cited JOIN dim_patient newer USING (patient_id)
            WHERE cited.surrogate_key = s.patient_sk AND NOT cited.is_current AND newer.is_current
        ), patient_sk) AS patient_sk
    )
    FROM {STAYS} s
"""

GOLD_INTEGRITY_AUDIT = f"""
    WITH facts AS (FROM {FACTS}),
         open_facts AS (FROM facts WHERE is_currently_admitted),
         sessions AS (FROM {SESSIONS}),
         beds AS (SELECT *, occupied_since AS admission_time FROM {OCCUPANCIES})
    SELECT DISTINCT * FROM (
        SELECT 'repeated_fact' AS rule, fact_key AS subject
        FROM facts GROUP BY fact_key HAVING count(*) > 1
        UNION ALL SELECT 'unknown_patient', fact_key
        FROM facts ANTI JOIN dim_patient ON surrogate_key = patient_sk
        UNION ALL SELECT 'unknown_department', fact_key
        FROM facts ANTI JOIN dim_department ON surrogate_key = department_sk
        UNION ALL SELECT 'negative_stay', fact_key
        FROM facts WHERE discharge_time < admission_time
        UNION ALL SELECT 'fact_without_session', fact_key
        FROM open_facts ANTI JOIN sessions USING (bed_id, admission_time)
        UNION ALL SELECT 'several_current_versions', patient_id
        FROM dim_patient WHERE is_current GROUP BY patient_id HAVING count(*) > 1
        UNION ALL SELECT 'patient_in_several_beds', patient_id
        FROM sessions GROUP BY patient_id HAVING count(DISTINCT bed_id) > 1
        UNION ALL SELECT 'session_without_fact', patient_id
        FROM sessions ANTI JOIN open_facts USING (bed_id, admission_time)
        UNION ALL SELECT 'session_without_bed', patient_id
        FROM sessions ANTI JOIN beds USING (patient_id, bed_id, admission_time)
        UNION ALL SELECT 'bed_with_several_patients', bed_id
        FROM beds GROUP BY bed_id HAVING count(DISTINCT patient_id) > 1
        UNION ALL SELECT 'bed_without_session', bed_id
        FROM beds ANTI JOIN sessions USING (patient_id, bed_id, admission_time)
    )
    WHERE subject IS NOT NULL
"""

GOLD_LIFECYCLE_REPAIR = f"""
    WITH claims AS (
        SELECT *, 'sessions' AS source FROM {SESSIONS}
        UNION ALL SELECT patient_id, bed_id, occupied_since, 'beds' FROM {OCCUPANCIES}
        UNION ALL SELECT patient_id, bed_id, admission_time, 'facts'
        FROM {STAYS} JOIN {PATIENT_VERSIONS} ON surrogate_key = patient_sk WHERE is_currently_admitted
    ),
    triples AS (
        SELECT patient_id, bed_id, admission_time,
               sha256(patient_id || '||' || admission_time) AS fact_key,
               bool_and(source <> 'sessions') AS session_restored,
               bool_and(source <> 'beds') AS bed_restored
        FROM claims WHERE patient_id NOTNULL AND bed_id NOTNULL GROUP BY ALL
    )
    SELECT t.patient_id, t.bed_id, t.admission_time, t.fact_key,
           if(f.fact_key NOTNULL, f.patient_sk, (
               SELECT max(surrogate_key) FROM dim_patient p
               WHERE p.is_current AND p.patient_id = t.patient_id
           )) AS patient_sk,
           if(f.fact_key NOTNULL, f.department_sk, (
               SELECT max(surrogate_key)
               FROM patient_department_state l JOIN dim_department USING (department, hospital_id)
               WHERE l.patient_id = t.patient_id
           )) AS department_sk,
           session_restored, bed_restored, f.fact_key IS NULL AS fact_restored
    FROM triples t LEFT JOIN {STAYS} f ON f.fact_key = t.fact_key
    WHERE coalesce(f.is_currently_admitted, TRUE)
"""
