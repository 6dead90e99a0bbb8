"""Registry of named reports over the live layers under one root directory."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.analytics import audit, beds, cube, feed, kpis, sketches, stays, wards
from wardflow.analytics.star import Star
from wardflow.models import admissions, stay_outcomes
from wardflow.operators import history
from wardflow.operators.strict_replay import replay_lifecycle
from wardflow.sources.layers import (
    bronze_table,
    gold_tables,
    silver_events_table,
    silver_table,
)


@dataclass(frozen=True)
class ReportContext:
    """Report inputs: the bronze, silver and gold layers under ``root``, and the as-of time.

    Date-range reports cover ``first_day`` to ``last_day``, which default to the earliest admission
    date and yesterday.
    """

    spark: SparkSession
    root: str
    now: datetime
    first_day: date | None = None
    last_day: date | None = None

    @property
    def bronze(self) -> DataFrame:
        return bronze_table(self.spark, f"{self.root}/bronze").read()

    @property
    def silver(self) -> DataFrame:
        return silver_table(self.spark, f"{self.root}/silver").read()

    @property
    def events(self) -> DataFrame:
        return silver_events_table(self.spark, f"{self.root}/silver").read()

    @property
    def star(self) -> Star:
        return Star.read(gold_tables(self.spark, f"{self.root}/gold"))

    def gold(self, name: str) -> DataFrame:
        return gold_tables(self.spark, f"{self.root}/gold")[name].read()

    def period(self) -> tuple[date, date]:
        last_day = self.last_day or self.now.date() - timedelta(days=1)
        earliest = F.least(F.min("admission_date"), F.lit(last_day))
        return (
            self.first_day or self.gold("fact_patient_flow").agg(earliest).first()[0],
            last_day,
        )


Report = Callable[[ReportContext], DataFrame]


def _wrap_star_report(report: Callable[[Star], DataFrame]) -> Report:
    return lambda ctx: report(ctx.star)


REPORTS: dict[str, Report] = {
    "feed_quality_daily": lambda ctx: feed.compute_daily_quality(ctx.bronze),
    "payload_field_drift": lambda ctx: feed.compute_field_drift(ctx.bronze),
    "silver_column_discovery": lambda ctx: feed.profile_columns(ctx.silver),
    "arrival_delay_profile": lambda ctx: feed.compute_arrival_delays(ctx.events),
    "frequent_event_ids": lambda ctx: sketches.find_frequent_ids(ctx.events),
    "stays_from_events": lambda ctx: history.stays_from_events(ctx.events),
    "patient_history_rebuild": lambda ctx: history.patient_history(ctx.events),
    "strict_lifecycle_replay": lambda ctx: replay_lifecycle(ctx.events),
    "stays_lost_to_batching": lambda ctx: audit.measure_batching_losses(ctx.events),
    "linked_bed_groups": lambda ctx: beds.find_connected_beds(ctx.events),
    "blocked_beds": lambda ctx: beds.find_blocked_beds(
        ctx.gold("bed_state"), ctx.events
    ),
    "gold_integrity_audit": lambda ctx: audit.find_integrity_violations(
        ctx.star, ctx.gold("open_sessions"), ctx.gold("bed_state")
    ),
    **{kpi.name: _wrap_star_report(kpi.compute) for kpi in kpis.ALL_KPIS},
    "kpi_cube_full_history": _wrap_star_report(cube.kpi_cube),
    "approx_bed_kpis": _wrap_star_report(sketches.approx_bed_kpis),
    "approx_stay_quantiles": _wrap_star_report(sketches.approx_stay_quantiles),
    "stay_length_percentiles": _wrap_star_report(stays.length_percentiles),
    "stay_survival_curve": lambda ctx: stays.compute_survival_curve(ctx.star, ctx.now),
    "open_overstays": lambda ctx: stays.find_open_overstays(ctx.star, ctx.now),
    "readmission_rates": _wrap_star_report(stays.readmission_rates),
    "department_transitions": _wrap_star_report(stays.department_transitions),
    "stay_patient_as_of": _wrap_star_report(stays.patient_as_of_last_write),
    "daily_throughput": _wrap_star_report(wards.daily_throughput),
    "ward_daily_census": lambda ctx: wards.compute_daily_census(
        ctx.star, *ctx.period()
    ),
    "ward_peak_occupancy": _wrap_star_report(wards.peak_occupancy),
    "department_age_mix": _wrap_star_report(wards.age_mix),
    "department_weekly_load": _wrap_star_report(wards.weekly_load),
    "bed_idle_time": _wrap_star_report(beds.idle_time),
    "double_booked_stays": _wrap_star_report(beds.double_booked_stays),
    "stay_length_model": _wrap_star_report(stay_outcomes.score_stay_lengths),
    "overstay_risk_model": _wrap_star_report(stay_outcomes.score_overstay_risks),
    "admission_forecast": lambda ctx: admissions.forecast_admissions(
        admissions.daily_admissions(ctx.star), ctx.now.date()
    ),
}
