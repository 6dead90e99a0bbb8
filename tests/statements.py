"""Map each plan that is expressible in SQL to its reference query."""

from wardflow.plans import (
    gold,
    gold_sql,
    ingest,
    ingest_sql,
    monitors,
    monitors_sql,
    reports,
    reports_sql,
    serving,
    serving_sql,
)

SQL_BY_PLAN = {
    ingest.bronze_ingest: ingest_sql.BRONZE_INGEST,
    ingest.bronze_live_broker: ingest_sql.BRONZE_LIVE_BROKER,
    ingest.parse_events: ingest_sql.PARSE_EVENTS,
    ingest.silver_backfill: ingest_sql.SILVER_BACKFILL,
    ingest.silver_schema_evolution: ingest_sql.SILVER_SCHEMA_EVOLUTION,
    ingest.silver_column_discovery: ingest_sql.SILVER_COLUMN_DISCOVERY,
    ingest.silver_compaction: ingest_sql.SILVER_COMPACTION,
    ingest.bronze_quarantine: ingest_sql.BRONZE_QUARANTINE,
    ingest.broker_offset_gaps: ingest_sql.BROKER_OFFSET_GAPS,
    ingest.feed_quality_daily: ingest_sql.FEED_QUALITY_DAILY,
    ingest.payload_field_drift: ingest_sql.PAYLOAD_FIELD_DRIFT,
    ingest.arrival_delay_profile: ingest_sql.ARRIVAL_DELAY_PROFILE,
    ingest.silver_reconciliation: ingest_sql.SILVER_RECONCILIATION,
    ingest.events_lost_behind_mark: ingest_sql.EVENTS_LOST_BEHIND_MARK,
    gold.gold_first_run: gold_sql.GOLD_FIRST_RUN,
    gold.gold_incremental_run: gold_sql.GOLD_INCREMENTAL_RUN,
    gold.gold_scheduled_runs: gold_sql.GOLD_SCHEDULED_RUNS,
    gold.gold_run_recovery: gold_sql.GOLD_RUN_RECOVERY,
    gold.stream_gold_runs: gold_sql.STREAM_GOLD_RUNS,
    gold.gold_dry_run: gold_sql.GOLD_DRY_RUN,
    gold.fact_rekey_patients: gold_sql.FACT_REKEY_PATIENTS,
    gold.gold_lifecycle_repair: gold_sql.GOLD_LIFECYCLE_REPAIR,
    gold.gold_dim_patient: gold_sql.GOLD_DIM_PATIENT,
    gold.gold_dim_department: gold_sql.GOLD_DIM_DEPARTMENT,
    gold.gold_patient_department: gold_sql.GOLD_PATIENT_DEPARTMENT,
    gold.gold_admission_decisions: gold_sql.GOLD_ADMISSION_DECISIONS,
    gold.gold_discharge_matches: gold_sql.GOLD_DISCHARGE_MATCHES,
    gold.unmatched_discharges: gold_sql.UNMATCHED_DISCHARGES,
    gold.gold_open_sessions: gold_sql.GOLD_OPEN_SESSIONS,
    gold.gold_bed_state: gold_sql.GOLD_BED_STATE,
    gold.gold_high_water_mark: gold_sql.GOLD_HIGH_WATER_MARK,
    gold.gold_integrity_audit: gold_sql.GOLD_INTEGRITY_AUDIT,
    serving.bed_occupancy: serving_sql.BED_OCCUPANCY,
    serving.bed_occupancy_by_department: serving_sql.BED_OCCUPANCY_BY_DEPARTMENT,
    serving.bed_turnover_rate: serving_sql.BED_TURNOVER_RATE,
    serving.patient_demographics: serving_sql.PATIENT_DEMOGRAPHICS,
    serving.avg_treatment_duration: serving_sql.AVG_TREATMENT_DURATION,
    serving.patient_volume_trend: serving_sql.PATIENT_VOLUME_TREND,
    serving.department_inflow: serving_sql.DEPARTMENT_INFLOW,
    serving.overstay_patients: serving_sql.OVERSTAY_PATIENTS,
    serving.kpi_cube_full_history: serving_sql.KPI_CUBE_FULL_HISTORY,
    serving.serving_tables: serving_sql.SERVING_TABLES,
    serving.serving_views: serving_sql.SERVING_VIEWS,
    serving.serving_refresh_after_run: serving_sql.SERVING_REFRESH_AFTER_RUN,
    serving.serving_reads_during_run: serving_sql.SERVING_READS_DURING_RUN,
    serving.end_to_end_run: serving_sql.END_TO_END_RUN,
    monitors.stream_hourly_activity: monitors_sql.STREAM_HOURLY_ACTIVITY,
    monitors.stream_ward_occupancy: monitors_sql.STREAM_WARD_OCCUPANCY,
    monitors.stream_stay_matching: monitors_sql.STREAM_STAY_MATCHING,
    monitors.stream_overstay_alerts: monitors_sql.STREAM_OVERSTAY_ALERTS,
    reports.stays_from_events: reports_sql.STAYS_FROM_EVENTS,
    reports.patient_history_rebuild: reports_sql.PATIENT_HISTORY_REBUILD,
    reports.stay_patient_as_of: reports_sql.STAY_PATIENT_AS_OF,
    reports.readmission_rates: reports_sql.READMISSION_RATES,
    reports.department_transitions: reports_sql.DEPARTMENT_TRANSITIONS,
    reports.open_overstays: reports_sql.OPEN_OVERSTAYS,
    reports.stay_length_percentiles: reports_sql.STAY_LENGTH_PERCENTILES,
    reports.stay_survival_curve: reports_sql.STAY_SURVIVAL_CURVE,
    reports.daily_throughput: reports_sql.DAILY_THROUGHPUT,
    reports.ward_daily_census: reports_sql.WARD_DAILY_CENSUS,
    reports.ward_peak_occupancy: reports_sql.WARD_PEAK_OCCUPANCY,
    reports.ward_capacity_occupancy: reports_sql.WARD_CAPACITY_OCCUPANCY,
    reports.department_age_mix: reports_sql.DEPARTMENT_AGE_MIX,
    reports.department_weekly_load: reports_sql.DEPARTMENT_WEEKLY_LOAD,
    reports.bed_idle_time: reports_sql.BED_IDLE_TIME,
    reports.double_booked_stays: reports_sql.DOUBLE_BOOKED_STAYS,
    reports.blocked_beds: reports_sql.BLOCKED_BEDS,
    reports.unregistered_beds: reports_sql.UNREGISTERED_BEDS,
}
