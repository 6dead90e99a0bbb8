"""DuckDB reference queries for :mod:`wardflow.plans.reports`."""

from wardflow.plans.tables_sql import (
    EVENTS,
    OCCUPANCIES,
    STAYS,
    PATIENT_VERSIONS,
    WARD_STAYS,
    WARDS,
    hours_between,
)

_AS_OF = "TIMESTAMP '2025-03-01'"
_SELECT_WITH_END_TIME = (
    "SELECT *, coalesce(discharge_time, TIMESTAMP '9999-12-31') AS end_time"
)

STAYS_FROM_EVENTS = f"""
    WITH turns AS (
        FROM {EVENTS}
        WHERE patient_id NOTNULL AND bed_id NOTNULL AND activity_type IN ('Admission', 'Discharge')
        QUALIFY activity_type <> lag(activity_type, 1, 'Discharge') OVER (
            PARTITION BY patient_id, bed_id ORDER BY activity_time, seq
        )
    )
    SELECT seq AS admission_seq, patient_id, bed_id, department, hospital_id,
           activity_time AS admission_time,
           lead(activity_time) OVER (
               PARTITION BY patient_id, bed_id ORDER BY activity_time, seq
           ) AS discharge_time,
           {hours_between("admission_time", "discharge_time")} AS length_of_stay_hours
    FROM turns QUALIFY activity_type = 'Admission'
"""

PATIENT_HISTORY_REBUILD = f"""
    WITH starts AS (
        FROM {EVENTS} WHERE patient_id IS NOT NULL
        WINDOW events AS (PARTITION BY patient_id ORDER BY activity_time, seq)
        QUALIFY gender IS DISTINCT FROM lag(gender) OVER events
             OR age IS DISTINCT FROM lag(age) OVER events
    )
    SELECT patient_id, row_number() OVER versions AS version_no, gender, age,
           activity_time AS effective_from, lead(activity_time) OVER versions AS effective_to,
           effective_to IS NULL AS is_current
    FROM starts WINDOW versions AS (PARTITION BY patient_id ORDER BY activity_time, seq)
"""

STAY_PATIENT_AS_OF = f"""
    SELECT fact_key, cited.patient_id, v.surrogate_key AS version_sk, v.gender, v.age,
           v.surrogate_key <> patient_sk AS version_changed
    FROM {STAYS} s
    LEFT JOIN {PATIENT_VERSIONS} cited ON cited.surrogate_key = patient_sk
    LEFT JOIN {PATIENT_VERSIONS} v
        ON v.patient_id = cited.patient_id AND v.effective_from <= event_ingestion_time
       AND coalesce(v.effective_to, TIMESTAMP '9999-12-31') > event_ingestion_time
    QUALIFY 1 = row_number() OVER (
        PARTITION BY fact_key ORDER BY v.effective_from DESC, v.surrogate_key DESC
    )
"""

READMISSION_RATES = f"""
    WITH stays AS (
        SELECT s.*, patient_id FROM {STAYS} s JOIN {PATIENT_VERSIONS} ON surrogate_key = patient_sk
        WHERE patient_id IS NOT NULL
    )
    SELECT department, count(*) AS discharges, count(*) FILTER (came_back) AS readmitted,
           readmitted / discharges AS readmission_rate
    FROM (
        SELECT department, EXISTS (
            FROM stays later
            WHERE later.patient_id = s.patient_id AND later.admission_time > s.discharge_time
              AND later.admission_time <= s.discharge_time + INTERVAL 720 HOUR
        ) AS came_back
        FROM stays s JOIN {WARDS} ON surrogate_key = department_sk
        WHERE discharge_time >= admission_time
    )
    GROUP BY department
"""

OPEN_OVERSTAYS = f"""
    SELECT fact_key, patient_id, hospital_id, department, bed_id,
           {hours_between("admission_time", _AS_OF)} AS hours_so_far,
           row_number() OVER (
               PARTITION BY hospital_id, department ORDER BY admission_time, fact_key
           ) AS ward_rank
    FROM {STAYS} s
    LEFT JOIN {PATIENT_VERSIONS} v ON v.surrogate_key = patient_sk
    LEFT JOIN {WARDS} w ON w.surrogate_key = department_sk
    WHERE is_currently_admitted AND hours_so_far > 50
"""

STAY_LENGTH_PERCENTILES = f"""
    SELECT department, count(*) AS stays,
           quantile_cont(length_of_stay_hours, 0.5) AS p50_hours,
           quantile_cont(length_of_stay_hours, 0.9) AS p90_hours,
           quantile_cont(length_of_stay_hours, 0.99) AS p99_hours,
           max(length_of_stay_hours) AS max_hours
    FROM {WARD_STAYS} WHERE isfinite(length_of_stay_hours) AND length_of_stay_hours >= 0
    GROUP BY department
"""

STAY_SURVIVAL_CURVE = f"""
    WITH stays AS (
        SELECT department, discharge_time,
               epoch_us(coalesce(discharge_time, {_AS_OF})) - epoch_us(admission_time) AS micros,
               (micros // 86400000000)::INTEGER AS stay_day
        FROM {WARD_STAYS} WHERE micros >= 0
    ), days AS (
        SELECT department, stay_day, (
            SELECT count(*) FROM stays s
            WHERE s.department IS NOT DISTINCT FROM d.department AND s.stay_day >= d.stay_day
        ) AS at_risk, count(*) AS discharged
        FROM stays d WHERE discharge_time IS NOT NULL GROUP BY department, stay_day
    )
    SELECT *, product(1 - discharged / at_risk) OVER (PARTITION BY department ORDER BY stay_day)
              AS still_in_share
    FROM days
"""

DAILY_THROUGHPUT = f"""
    WITH days AS (
        SELECT hospital_id, department, moment::DATE AS flow_date,
               count(*) FILTER (kind = 'admission_time') AS admissions,
               count(*) FILTER (kind = 'discharge_time') AS discharges
        FROM {WARD_STAYS} UNPIVOT (moment FOR kind IN (admission_time, discharge_time))
        GROUP BY ALL
    )
    SELECT *, admissions - discharges AS net_change,
           sum(admissions) OVER (
               PARTITION BY hospital_id, department ORDER BY flow_date
               RANGE INTERVAL 6 DAY PRECEDING
           ) / 7 AS admissions_7d_avg
    FROM days
"""

WARD_DAILY_CENSUS = f"""
    SELECT hospital_id, department, day_start::DATE AS census_date,
           count(*) FILTER (admission_time <= day_end AND end_time > day_end) AS midnight_census,
           sum(greatest(
               epoch_us(least(end_time, day_end)) - epoch_us(greatest(admission_time, day_start)), 0
           )) / 3600000000 AS occupied_hours
    FROM (
        SELECT *, day_start + INTERVAL 1 DAY AS day_end
        FROM (
            {_SELECT_WITH_END_TIME}, unnest(range(TIMESTAMP '2025-01-25', {_AS_OF}, INTERVAL 1 DAY)) day_start
            FROM {WARD_STAYS}
        )
    )
    GROUP BY ALL
"""

WARD_PEAK_OCCUPANCY = f"""
    SELECT hospital_id, department, patients::BIGINT AS peak_patients, moment AS first_peak_at
    FROM (
        SELECT *, sum(if(kind = 'admission_time', 1, -1)) OVER (
            PARTITION BY hospital_id, department ORDER BY moment
        ) AS patients
        FROM ({_SELECT_WITH_END_TIME} FROM {WARD_STAYS} WHERE end_time > admission_time)
        UNPIVOT (moment FOR kind IN (admission_time, discharge_time))
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY hospital_id, department ORDER BY patients DESC, moment
    )
"""

WARD_CAPACITY_OCCUPANCY = """
    SELECT hospital_id, department, count(*) AS beds, count(*) FILTER (taken) AS occupied_beds,
           beds - occupied_beds AS free_beds, 100 * occupied_beds / beds AS occupancy_percent
    FROM (SELECT *, bed_id IN (SELECT bed_id FROM bed_state) AS taken FROM ward_beds)
    GROUP BY hospital_id, department
"""

DEPARTMENT_AGE_MIX = f"""
    SELECT department, if(age BETWEEN 1 AND 110, age // 10 * 10, NULL) AS age_decade,
           count(*) AS stays, count(*) FILTER (is_currently_admitted) AS open_stays,
           count(*) / sum(count(*)) OVER (PARTITION BY department) AS share
    FROM {WARD_STAYS} LEFT JOIN {PATIENT_VERSIONS} ON surrogate_key = patient_sk
    GROUP BY department, age_decade
"""

DEPARTMENT_WEEKLY_LOAD = f"""
    SELECT department, (slot // 24 + 1)::INTEGER AS weekday, (slot % 24)::INTEGER AS hour_of_day,
           count(*) FILTER (isodow(admission_time) * 24 - 24 + hour(admission_time) = slot)
               AS admissions,
           count(*) FILTER (isodow(discharge_time) * 24 - 24 + hour(discharge_time) = slot)
               AS discharges
    FROM (SELECT *, unnest(range(168)) AS slot FROM {WARD_STAYS})
    GROUP BY ALL
"""

BED_IDLE_TIME = f"""
    SELECT bed_id, count(*) AS stays, count(idle) AS turnovers, avg(idle) AS avg_idle_hours,
           max(idle) AS max_idle_hours
    FROM (
        SELECT bed_id,
               lead(admission_time) OVER (PARTITION BY bed_id ORDER BY admission_time, fact_key)
                   AS next_admission,
               CASE WHEN admission_time <= discharge_time AND discharge_time <= next_admission
                    THEN (epoch_us(next_admission) - epoch_us(discharge_time)) / 3600000000
               END AS idle
        FROM {STAYS} WHERE bed_id IS NOT NULL
    )
    GROUP BY bed_id
"""

DOUBLE_BOOKED_STAYS = f"""
    WITH stays AS ({_SELECT_WITH_END_TIME} FROM {STAYS} WHERE end_time > admission_time)
    SELECT s.fact_key, s.bed_id, s.admission_time, count(*) AS stays_in_bed
    FROM stays s JOIN stays earlier USING (bed_id)
    WHERE (earlier.admission_time, earlier.fact_key) < (s.admission_time, s.fact_key)
      AND earlier.end_time > s.admission_time
    GROUP BY ALL
"""

BLOCKED_BEDS = f"""
    SELECT b.*, count(DISTINCT (a.patient_id, a.activity_time)) AS later_admissions,
           min(a.activity_time) AS blocked_since
    FROM {OCCUPANCIES} b JOIN {EVENTS} a USING (bed_id)
    WHERE a.activity_type = 'Admission' AND a.patient_id <> b.patient_id
      AND a.activity_time > b.occupied_since
      AND NOT EXISTS (
          FROM {EVENTS} d
          WHERE d.activity_type = 'Discharge' AND d.patient_id = b.patient_id
            AND d.bed_id = b.bed_id AND d.activity_time >= b.occupied_since
      )
    GROUP BY ALL
"""

UNREGISTERED_BEDS = f"""
    SELECT bed_id, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at,
           bool_or(is_stored) AS is_occupied
    FROM (
        SELECT bed_id, occupied_since AS seen_at, TRUE AS is_stored FROM {OCCUPANCIES}
        UNION ALL
        SELECT bed_id, activity_time, FALSE FROM {EVENTS}
        WHERE patient_id IS NOT NULL AND activity_type IN ('Admission', 'Discharge')
    )
    WHERE bed_id IS NOT NULL AND bed_id NOT IN (SELECT bed_id FROM ward_beds)
    GROUP BY bed_id
"""

DEPARTMENT_TRANSITIONS = f"""
    WITH steps AS (
        SELECT patient_id, department AS from_department, admission_time, discharge_time,
               lead(department) OVER in_order AS to_department,
               lead(admission_time) OVER in_order AS next_admission
        FROM {STAYS} JOIN {PATIENT_VERSIONS} v ON v.surrogate_key = patient_sk
        LEFT JOIN {WARDS} w ON w.surrogate_key = department_sk
        WHERE patient_id IS NOT NULL
        WINDOW in_order AS (PARTITION BY patient_id ORDER BY admission_time, fact_key)
    )
    SELECT from_department, to_department, count(*) AS moves,
           count(DISTINCT patient_id) AS patients,
           count(*) / sum(count(*)) OVER (PARTITION BY from_department) AS share,
           avg((epoch_us(next_admission) - epoch_us(discharge_time)) / 3.6e9) AS avg_gap_hours
    FROM steps WHERE discharge_time BETWEEN admission_time AND next_admission
    GROUP BY from_department, to_department
"""
