"""Jobs that initialize, rebuild or repair the gold tables. Each commits as one atomic run."""

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.operators import dimensions, facts, marks, rebuild, repair
from wardflow.operators.cleaning import with_patient
from wardflow.operators.keyed import semi_join, drop_duplicate_rows
from wardflow.operators.lifecycle import state_tables
from wardflow.session import run_in_parallel
from wardflow.sources import files
from wardflow.sources.layers import (
    UNVERIFIED_FACTS,
    GoldTables,
    gold_store,
    gold_tables,
    silver_events_table,
)


def adopt_gold(
    spark: SparkSession,
    source: GoldTables,
    gold_root: str,
    names: Iterable[str] | None = None,
    *,
    keep_copies: bool = False,
) -> GoldTables:
    """Import external gold tables into the layout under ``gold_root`` and return all seven tables.

    Existing tables are skipped. Exact duplicate rows, left by interrupted runs of other systems,
    are deduplicated unless ``keep_copies`` is set. Facts that may be in the wrong date partition
    are recorded now, so later runs do not have to scan every partition for them.
    """
    store = gold_store(spark, gold_root)
    with store.change("adoption") as stage:
        existing = {name for name, table in store.tables().items() if table.exists()}
        imported = {
            name: source[name].read()
            for name in names or source
            if name not in existing
        }
        if not keep_copies:
            imported = {name: drop_duplicate_rows(df) for name, df in imported.items()}
        if "fact_patient_flow" in imported:
            fact = source["fact_patient_flow"]
            versions = source["dim_patient"]
            imported[UNVERIFIED_FACTS] = facts.find_unverified_facts(
                fact.read(), versions.read_or_empty()
            )
        run_in_parallel(
            spark, *(partial(stage, name, df) for name, df in imported.items())
        )
    return gold_tables(spark, gold_root)


def rekey_patients(spark: SparkSession, gold_root: str) -> None:
    """Rekey stays to their patient's current version so that they reappear in the views.

    Only admission-date partitions with superseded keys are rewritten, so a rerun rewrites none.
    """
    store = gold_store(spark, gold_root)
    with store.change("rekey patients") as stage:
        gold = store.tables()
        fact = gold["fact_patient_flow"]
        superseded = stage(
            "superseded", facts.superseded_patient_keys(gold["dim_patient"].read())
        )
        affected = fact.read_partitions_of(
            semi_join(fact.read(), superseded, ["patient_sk"])
        )
        stage("fact_patient_flow", facts.rekey_facts(affected, superseded))


def rebuild_gold(
    spark: SparkSession,
    silver_path: str,
    gold_root: str,
    run_time: datetime | None = None,
) -> None:
    """Rebuild the gold tables from all of silver, as if it were processed event by event.

    This recovers stays and patient versions lost to batch boundaries and the high-water mark. Each
    stay references the patient version and ward as of admission. Only other jobs' high-water marks
    are preserved, and incremental runs can resume from the result.
    """
    run_time = run_time or datetime.now(UTC)
    files.require_disjoint_paths(spark, silver=silver_path, gold=gold_root)
    events = with_patient(silver_events_table(spark, silver_path).read())
    batch = marks.since_high_water(events, marks.INITIAL_MARK)
    store = gold_store(spark, gold_root)
    with store.change(
        f"rebuild {run_time}", afresh=store.declared.keys() - {"job_marks"}
    ) as stage:
        stays, versions, high_water, *_ = run_in_parallel(
            spark,
            lambda: stage("stays", rebuild.stays_with_wards(events)),
            lambda: stage("dim_patient", rebuild.patient_versions(events)),
            lambda: marks.get_max_timestamp(batch),
            lambda: stage("dim_department", dimensions.distinct_departments(batch)),
            lambda: stage(
                "patient_department_state", dimensions.latest_per_patient(batch)
            ),
        )
        tables = state_tables(stays.filter(F.isnull("discharge_time")))
        tables["fact_patient_flow"] = rebuild.facts_as_of_admission(
            stays, versions, run_time
        )
        run_in_parallel(
            spark, *(partial(stage, name, df) for name, df in tables.items())
        )
        stage(
            "job_marks",
            marks.build_high_water_row(spark, high_water or marks.INITIAL_MARK),
        )


def repair_lifecycle(
    spark: SparkSession, gold_root: str, run_time: datetime | None = None
) -> DataFrame:
    """Reconcile open stays across facts, open sessions and bed state, and drop duplicate rows.

    A stay found in any of the three is restored in the others, unless its fact is closed. Only
    affected tables and partitions are rewritten. Returns each open stay with what was restored.
    """
    run_time = run_time or datetime.now(UTC)
    store = gold_store(spark, gold_root)
    with store.change(f"repair {run_time}") as stage:
        gold = store.tables()
        before = {name: gold[name].read_or_empty() for name in schemas.GOLD}
        stays = stage("open_stays", repair.find_open_stays(before))

        def repair_state(name: str, df: DataFrame) -> None:
            if (
                not before[name]
                .exceptAll(df)
                .union(df.exceptAll(before[name]))
                .isEmpty()
            ):
                stage(name, df)

        def repair_facts() -> None:
            missing = stage(
                "lost_facts", repair.build_missing_facts(stays, before, run_time)
            )
            keys = schemas.FACT_LOCATOR.names
            duplicates = (
                before["fact_patient_flow"].groupBy(keys).count().filter("count > 1")
            )
            affected = stage(
                "faulty_facts", missing.select(keys).union(duplicates.select(keys))
            )
            if not affected.isEmpty():
                existing_facts = gold["fact_patient_flow"].read_partitions_of(affected)
                stage(
                    "fact_patient_flow", existing_facts.distinct().unionByName(missing)
                )

        state_repairs = (
            partial(repair_state, *table) for table in state_tables(stays).items()
        )
        run_in_parallel(spark, repair_facts, *state_repairs)
    after = store.tables()
    sessions = after["open_sessions"]
    fact = after["fact_patient_flow"]
    return repair.build_repair_report(
        sessions.read_or_empty(), fact.read_or_empty(), before
    )
