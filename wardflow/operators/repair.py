"""Reconcile open stays across ``open_sessions``, ``bed_state`` and ``fact_patient_flow``."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.keys import patient_key
from wardflow.operators import facts
from wardflow.operators.gold_step import State
from wardflow.operators.keyed import flag_matches, lookup, drop_null_keys, anti_join
from wardflow.schemas import OPEN_SESSIONS, PATIENT_BED_KEY

_STAY = OPEN_SESSIONS.names


def find_open_stays(gold: State) -> DataFrame:
    """Return the stays that are open in any table and have no closed fact, with ``fact_key``."""
    fact = gold["fact_patient_flow"]
    open_facts = facts.with_patient_id(
        fact.filter("is_currently_admitted"), gold["dim_patient"]
    )
    candidates = (
        gold["open_sessions"]
        .unionByName(_stays_from_bed_state(gold))
        .unionByName(open_facts.select(_STAY))
    )
    stays = _with_fact_key(drop_null_keys(candidates, PATIENT_BED_KEY).distinct())
    return anti_join(stays, fact.filter(~F.col("is_currently_admitted")), ["fact_key"])


def build_missing_facts(stays: DataFrame, gold: State, run_time: datetime) -> DataFrame:
    """Build an open fact row for each missing fact key, using the maximum ``bed_id`` on conflict."""
    missing = anti_join(stays, gold["fact_patient_flow"], ["fact_key"])
    deduped = missing.groupBy("patient_id", "admission_time").agg(
        F.max("bed_id").alias("bed_id")
    )
    lookups = (
        gold[name]
        for name in ("patient_department_state", "dim_patient", "dim_department")
    )
    return facts.enrich_facts(facts.open_fact_rows(deduped, run_time), *lookups)


def build_repair_report(
    sessions: DataFrame, fact: DataFrame, prior_state: State
) -> DataFrame:
    """Return each repaired session with its fact's keys, flagging tables it was missing from."""
    keys = fact.filter("is_currently_admitted").select(
        "fact_key", "patient_sk", "department_sk"
    )
    stays = lookup(_with_fact_key(sessions), keys, ["fact_key"])
    for flag, table, join_keys in (
        ("session_restored", prior_state["open_sessions"], _STAY),
        ("bed_restored", _stays_from_bed_state(prior_state), _STAY),
        ("fact_restored", prior_state["fact_patient_flow"], ["fact_key"]),
    ):
        stays = flag_matches(stays, table, join_keys, flag).withColumn(
            flag, ~F.col(flag)
        )
    return stays


def _stays_from_bed_state(gold: State) -> DataFrame:
    return gold["bed_state"].withColumnRenamed("occupied_since", "admission_time")


def _with_fact_key(stays: DataFrame) -> DataFrame:
    return stays.withColumn("fact_key", patient_key("admission_time"))
