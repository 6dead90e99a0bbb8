"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_admission,
    parse_utc,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    settings,
)
from wardflow import schemas
from wardflow.analytics import kpis
from wardflow.analytics.star import Star
from wardflow.jobs.gold import read_new_events
from wardflow.operators.keyed import latest_per_key, lookup
from wardflow.operators.running import MIN_SLICE_ROWS_SETTING
from wardflow.operators.stream_dedup import dedup_within_arrow_batch
from wardflow.operators.temporal import range_join
from wardflow.plans import serving
from wardflow.sources.layers import silver_events_table
from wardflow.sources.tables import conform_columns

# Simulate large tables: disable broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.shuffle.partitions": "64",
}
FULL_SCAN_METADATA_CONF = {"spark.sql.maxMetadataStringLength": "2000"}
KPIS = [*kpis.ALL_KPIS, kpis.BED_OCCUPANCY.grouped_by("hospital_id")]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).cast("string")
    payload = F.sha2(F.col("id").cast("string"), 256)
    return spark.range(0, 30_000, 1, 8).select(
        key.alias("key"), payload.alias("payload"), "id"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_against_aggregate_uses_skew_join(spark, skewed, how):
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = lookup(skewed, skewed.groupBy("key").agg(F.min("id")), ["key"], how)
        assert "skew=true" in get_final_plan(joined_df)


@pytest.mark.parametrize(
    "report",
    [Star.ward_stays, *(kpi.compute for kpi in KPIS)],
    ids=["ward_stays", *("/".join([kpi.name, *kpi.by]) for kpi in KPIS)],
)
def test_dimension_joins_use_skew_optimization(spark, skewed, report):
    source_df = skewed.withColumns(
        {
            "surrogate_key": F.col("id").cast("string"),
            "patient_sk": F.expr("string(if(id % 3 = 0, 0, id))"),
            "department_sk": F.expr("string(if(id % 3 = 1, 0, id))"),
            **dict.fromkeys(["gender", "department"], F.reverse("key")),
            **dict.fromkeys(["fact_key", "bed_id"], F.col("payload")),
            "hospital_id": F.length("key"),
            "length_of_stay_hours": F.col("id").cast("double"),
            "is_currently_admitted": F.col("payload") < "8",
            "is_current": F.lit(True),
        }
    )
    table_schemas = (
        schemas.FACT_PATIENT_FLOW,
        schemas.DIM_PATIENT,
        schemas.DIM_DEPARTMENT,
    )
    star = Star(
        *(conform_columns(source_df, table_schema) for table_schema in table_schemas)
    )
    with settings(spark, LARGE_TABLE_CONF):
        skew_flags = re.findall(
            r"SortMergeJoin(\(skew=true\))?", get_final_plan(report(star))
        )
    assert skew_flags and all(skew_flags)


def test_range_join_on_hot_key_scales_with_input_rows_and_matches(spark):
    left_df = spark.range(60_000, 120_000).selectExpr("'hot' AS key", "id AS low")
    right_df = spark.range(60_003).selectExpr("'hot' AS key", "id AS time")
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "10000"}):
        joined_df = range_join(
            left_df, right_df, ["key"], F.col("low"), F.col("low") + 10**6, "time"
        )
    assert "_slice" in get_final_plan(joined_df)
    pairs = [
        (low - 60_000, time - 60_000) for _, low, time in collect_sorted_rows(joined_df)
    ]
    assert pairs == [(0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 2)]


def test_range_join_returns_matches_spanning_multiple_arrays(spark):
    left_df = create_df(spark, "key string, low long", [("hot", 5), ("other", 5)])
    right_df = spark.range(20_000).selectExpr("'hot' AS key", "id AS time")
    joined_df = range_join(
        left_df, right_df, ["key"], F.col("low"), F.col("low") + 9_000, "time"
    )
    assert collect_sorted_rows(joined_df) == [
        ("hot", 5, time) for time in range(5, 9_006)
    ]


def test_latest_per_key_uses_partial_aggregation_before_shuffle(skewed):
    plan = get_final_plan(latest_per_key(skewed, ["key"], ["id"]))
    assert "partial_max" in plan and "Window" not in plan


def test_arrow_batch_dedup_reduces_hot_key_without_shuffle(spark, skewed):
    input_df = skewed.select(F.nullif("key", F.lit("0")).alias("key"), "id")
    deduped_df = dedup_within_arrow_batch(input_df, ["key"])
    assert "Exchange" not in get_final_plan(deduped_df)
    assert deduped_df.filter(F.isnull("key")).count() == input_df.rdd.getNumPartitions()
    assert collect_sorted_rows(
        deduped_df.groupBy("key").min("id")
    ) == collect_sorted_rows(input_df.groupBy("key").min("id"))


def test_gold_read_prunes_silver_partitions_and_pushes_down_watermark(spark, tmp_path):
    silver = silver_events_table(spark, str(tmp_path / "silver"))
    events = [
        make_admission(day, "p", "b", f"2025-03-0{day} 12:00") for day in range(1, 6)
    ]
    silver.append(create_df(spark, schemas.SILVER_EVENTS, events))
    with settings(spark, FULL_SCAN_METADATA_CONF):
        batch_df = read_new_events(spark, silver.path, parse_utc("2025-03-04 06:00"))
        plan = get_final_plan(batch_df)
    assert batch_df.count() == 2
    assert re.search(r"PartitionFilters: \[[^\]]*activity_date#\d+ >= 2025-03-04", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(activity_time", plan)


def test_kpi_uses_column_pruning_and_predicate_pushdown(spark, messy):
    with settings(spark, FULL_SCAN_METADATA_CONF):
        plan = get_final_plan(serving.overstay_patients(spark, messy))
    assert (
        "struct<patient_sk:string,department_sk:string,length_of_stay_hours:double>"
        in plan
    )
    assert (
        "GreaterThan(length_of_stay_hours,50.0)" in plan
        and "EqualTo(is_current,true)" in plan
    )
