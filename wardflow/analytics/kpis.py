"""The dashboard KPIs. One definition serves both the published SQL view and the DataFrame API.

The KPIs see a stay only while the patient version that it cites is current, and they take the
tables as stored: a row stored twice counts twice wherever rows, not distinct values, are counted.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from wardflow.analytics.star import Star
from wardflow.functions.rules import OVERSTAY_HOURS
from wardflow.schemas import WARD_KEY

_PATIENT_ATTRIBUTES = ("gender", "age")
# What the published KPIs read of a stay, besides its keys.
_SERVED_COLUMNS = "bed_id, admission_date, length_of_stay_hours, is_currently_admitted"


def build_star_join_sql(
    attributes: Sequence[str], current_only: bool = True, shared: bool = False
) -> str:
    """SQL for the facts with the dimension columns among ``attributes`` and a ``weight``.

    The weight is the number of rows that a plain join would make of the fact. Counting the copies
    in a dimension first gives the same figures without ever multiplying a hot key's rows. The ward
    dimension is joined only if one of its columns is asked for.

    A ``shared`` join has just the columns of the published KPIs and is the same for each of them,
    so a statement that reads several shuffles or broadcasts each table once.
    """
    patient = [name for name in attributes if name in _PATIENT_ATTRIBUTES]
    ward = [name for name in attributes if name in WARD_KEY]
    versions = (
        "(SELECT * FROM {dim_patient} WHERE is_current)"
        if current_only
        else "{dim_patient}"
    )
    if shared:
        return _build_shared_join_sql(versions, by_ward=bool(ward))
    joins = {"p": _build_weighted_join_sql("p", versions, patient, "patient_sk")}
    if ward:
        joins["d"] = _build_weighted_join_sql(
            "d", "{dim_department}", ward, "department_sk"
        )
    weight = " * ".join(f"{alias}.copies" for alias in joins)
    columns = ", ".join(["f.*", *patient, *ward, f"{weight} AS weight"])
    return (
        f"SELECT {columns} FROM {{fact_patient_flow}} AS f {' '.join(joins.values())}"
    )


def _build_weighted_join_sql(
    alias: str, source: str, attributes: Sequence[str], foreign_key: str
) -> str:
    """As in :func:`wardflow.operators.keyed.lookup`, the null-safe test lets a hot key be split."""
    counted = _build_group_count_sql(source, attributes)
    return f"JOIN ({counted}) AS {alias} ON {alias}.surrogate_key <=> f.{foreign_key}"


def _build_group_count_sql(source: str, attributes: Sequence[str]) -> str:
    columns = ", ".join(["surrogate_key", *attributes])
    keyed = f"{source} WHERE surrogate_key IS NOT NULL"
    return f"SELECT {columns}, count(*) AS copies FROM {keyed} GROUP BY {columns}"


def _build_shared_join_sql(versions: str, by_ward: bool) -> str:
    """A stay leaves the joins as one value, so no KPI's columns or filter make their plan differ.

    Patients are never broadcast: their files are many times smaller than their rows in memory.
    Keys are only matched and counted, so 128-bit digests, a quarter of their size, stand for them.
    """
    wards = f"""
        SELECT {_build_key_hash_sql("surrogate_key", "ward")}, department, count(*) AS copies
        FROM {{dim_department}} WHERE surrogate_key IS NOT NULL GROUP BY ALL
    """
    patients = f"""
        SELECT {_build_key_hash_sql("surrogate_key", "version")}, gender, count(*) AS copies
        FROM {versions} WHERE surrogate_key IS NOT NULL GROUP BY ALL
    """
    keys = ", ".join(
        _build_key_hash_sql(key, key)
        for key in ("fact_key", "patient_sk", "department_sk")
    )
    stay = f"fact_key_1, fact_key_2, patient_sk_1, patient_sk_2, {_SERVED_COLUMNS}"
    stays = f"""
        SELECT /*+ MERGE(p) */ inline(array(struct({stay}, gender, copies, wards)))
        FROM (SELECT {keys}, {_SERVED_COLUMNS} FROM {{fact_patient_flow}})
        LEFT JOIN (
            SELECT ward_1, ward_2, collect_list(struct(department, copies)) AS wards
            FROM ({wards}) GROUP BY ALL
        ) ON ward_1 <=> department_sk_1 AND ward_2 <=> department_sk_2
        JOIN ({patients}) AS p ON version_1 <=> patient_sk_1 AND version_2 <=> patient_sk_2
    """
    return f"""
        SELECT {_SERVED_COLUMNS}, gender,
               if(fact_key_1 IS NULL, NULL, struct(fact_key_1, fact_key_2)) AS fact_key,
               struct(patient_sk_1, patient_sk_2) AS patient_sk,
               {"department, copies * ward_copies" if by_ward else "copies"} AS weight
        FROM ({stays})
        {"LATERAL VIEW inline(wards) d AS department, ward_copies" if by_ward else ""}
    """


def _build_key_hash_sql(key: str, name: str) -> str:
    """SQL for the columns ``<name>_1`` and ``<name>_2``: two differently seeded hashes of a key."""
    halves = (
        f"if({key} IS NULL, NULL, xxhash64({n}, {key})) AS {name}_{n}" for n in (1, 2)
    )
    return ", ".join(halves)


@dataclass(frozen=True)
class Kpi:
    """The aggregate ``formula``, named ``measure``, over the stays that meet ``condition``."""

    name: str
    by: tuple[str, ...]
    measure: str
    formula: str
    condition: str = "TRUE"

    @property
    def view_name(self) -> str:
        return f"vw_{self.name}"

    def grouped_by(self, *by: str) -> "Kpi":
        """The same measure by other fact, patient or ward columns."""
        return replace(self, by=by)

    def query(self, current_only: bool = True, shared: bool = False) -> str:
        """The KPI's SQL, with the three table names as placeholders in braces."""
        columns = ", ".join([*self.by, f"{self.formula} AS {self.measure}"])
        stays = build_star_join_sql(self.by, current_only, shared)
        return f"SELECT {columns} FROM ({stays}) WHERE {self.condition} GROUP BY ALL"

    def compute(self, star: Star, current_only: bool = True) -> DataFrame:
        """The KPI's rows. Without ``current_only``, stays of since-changed patients count too."""
        return star.sql(self.query(current_only))


OPEN_STAYS_SQL = "sum(if(is_currently_admitted, weight, 0))"
OPEN_STAYS_WITH_BED_SQL = (
    "sum(if(is_currently_admitted AND bed_id IS NOT NULL, weight, 0))"
)
BEDS_USED_SQL = "count(DISTINCT bed_id)"
STAY_COUNT_SQL = "count(DISTINCT fact_key)"
MEAN_STAY_HOURS_SQL = (
    "sum(length_of_stay_hours * weight)"
    " / sum(weight) FILTER (WHERE length_of_stay_hours IS NOT NULL)"
)


def build_overstay_kpi(hours: float = OVERSTAY_HOURS) -> Kpi:
    """Patients with a finished stay of more than ``hours``; open stays have no length yet."""
    return Kpi(
        "overstay_patients",
        by=("department", "gender"),
        measure="overstay_count",
        formula="count(DISTINCT patient_sk)",
        condition=f"length_of_stay_hours > {float(hours)}",
    )


# Occupancy and turnover divide by the beds that a group has ever used, not by capacity.
BED_OCCUPANCY = Kpi(
    "bed_occupancy",
    by=("gender",),
    measure="bed_occupancy_percent",
    formula=f"try_divide(100 * {OPEN_STAYS_WITH_BED_SQL}, {BEDS_USED_SQL})",
)
BED_OCCUPANCY_BY_DEPARTMENT = replace(
    BED_OCCUPANCY, name="bed_occupancy_by_department", by=("department",)
)
BED_TURNOVER_RATE = Kpi(
    "bed_turnover_rate",
    by=("gender",),
    measure="bed_turnover_rate",
    formula=f"try_divide({STAY_COUNT_SQL}, {BEDS_USED_SQL})",
)
PATIENT_DEMOGRAPHICS = Kpi(
    "patient_demographics",
    by=("gender",),
    measure="total_patients",
    formula=OPEN_STAYS_SQL,
)
AVG_TREATMENT_DURATION = Kpi(
    "avg_treatment_duration",
    by=("department", "gender"),
    measure="avg_treatment_duration",
    formula=MEAN_STAY_HOURS_SQL,
)
PATIENT_VOLUME_TREND = Kpi(
    "patient_volume_trend",
    by=("admission_date", "gender"),
    measure="patient_count",
    formula=STAY_COUNT_SQL,
)
DEPARTMENT_INFLOW = Kpi(
    "department_inflow",
    by=("department", "gender"),
    measure="patient_count",
    formula=OPEN_STAYS_SQL,
)
OVERSTAY_PATIENTS = build_overstay_kpi()

DASHBOARD_KPIS = (
    BED_OCCUPANCY,
    BED_TURNOVER_RATE,
    PATIENT_DEMOGRAPHICS,
    AVG_TREATMENT_DURATION,
    PATIENT_VOLUME_TREND,
    DEPARTMENT_INFLOW,
    OVERSTAY_PATIENTS,
)
ALL_KPIS = (*DASHBOARD_KPIS, BED_OCCUPANCY_BY_DEPARTMENT)
