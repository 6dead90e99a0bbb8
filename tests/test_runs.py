"""Tests for run-versioned tables: snapshot isolation, writes, compaction and retention."""

import shutil
from pathlib import Path

import pytest

from tests.support import get_file_mtimes, create_df, collect_sorted_rows
from wardflow.schemas import BIGINT, STRING, schema
from wardflow.sources.runs import RunStore, RunTable
from wardflow.sources.tables import Partitioning, Table

KEY_VALUE_SCHEMA = schema(key=STRING, value=BIGINT)


@pytest.fixture
def store(spark, tmp_path):
    table_definitions = {
        "whole": RunTable(Table(spark, f"{tmp_path}/whole", KEY_VALUE_SCHEMA)),
        "keyed": RunTable(Table(spark, f"{tmp_path}/keyed", KEY_VALUE_SCHEMA), ["key"]),
        "split": RunTable(
            Table(
                spark,
                f"{tmp_path}/split",
                KEY_VALUE_SCHEMA,
                Partitioning.by_column("key"),
            )
        ),
    }
    return RunStore(spark, str(tmp_path), table_definitions)


def run(store, rows, table_names=("whole", "keyed", "split"), **options):
    with store.change("test", **options) as stage:
        for name in table_names:
            stage(name, create_df(store.spark, KEY_VALUE_SCHEMA, rows))


def collect_tables(tables):
    return {name: collect_sorted_rows(table.read()) for name, table in tables.items()}


def test_run_overwrites_tables_keys_or_partitions_with_snapshot_isolation(store):
    run(store, [("a", 1), ("b", 2)])
    previous_snapshot = store.tables()
    run(store, [("b", 3), ("c", 4)])
    merged_rows = [("a", 1), ("b", 3), ("c", 4)]
    assert collect_tables(store.tables()) == {
        "whole": merged_rows[1:],
        "keyed": merged_rows,
        "split": merged_rows,
    }
    assert collect_tables(previous_snapshot) == dict.fromkeys(
        previous_snapshot, [("a", 1), ("b", 2)]
    )
    run(store, [], afresh=store.declared)
    assert collect_tables(store.tables()) == dict.fromkeys(previous_snapshot, [])


def test_failed_run_commits_nothing_and_cleans_up_intermediate_results(spark, store):
    with pytest.raises(InterruptedError), store.change("test", {"stream": 1}) as stage:
        stage(
            "whole",
            stage("intermediate", create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])),
        )
        raise InterruptedError
    assert store.progress() == {} and not get_file_mtimes(f"{store.root}/work")
    with pytest.raises(FileNotFoundError):
        store.tables()["whole"].read()


def test_concurrent_run_that_commits_second_fails(spark, store):
    with pytest.raises(FileExistsError), store.change("slow") as stage:
        stage("whole", create_df(spark, KEY_VALUE_SCHEMA, [("slow", 1)]))
        run(store, [("fast", 1)], ["whole"])
    assert collect_sorted_rows(store.tables()["whole"].read()) == [("fast", 1)]


def test_small_upserts_are_compacted_without_rewriting_large_base(store):
    expected = {f"key {i}": 0 for i in range(20_000)}
    run(store, expected.items(), ["keyed"])
    (base_dir,) = store.tables()["keyed"].folders
    for i in range(12):
        upserts = {f"key {i % 5}": i, f"new {i}": i}
        run(store, upserts.items(), ["keyed"])
        expected |= upserts
    table = store.tables()["keyed"]
    assert table.folders[0] == base_dir and len(table.folders) <= 5
    assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_deleting_superseded_paths_preserves_retained_runs(spark, store):
    for rows in ([("a", 1), ("b", 1)], [("b", 2)], [("b", 3)]):
        run(store, rows)
    previous_snapshot = store.tables()
    run(store, [("b", 4)])
    expected = [collect_tables(previous_snapshot), collect_tables(store.tables())]
    with store.change("under way") as stage:
        stage("whole", create_df(spark, KEY_VALUE_SCHEMA, [("b", 5)]))
        for path in map(Path, store.superseded(keep=2)):
            shutil.rmtree(path) if path.is_dir() else path.unlink()
        assert [
            collect_tables(previous_snapshot),
            collect_tables(store.tables()),
        ] == expected
    assert collect_sorted_rows(store.tables()["whole"].read()) == [("b", 5)]
    assert len(get_file_mtimes(f"{store.root}/split", "*.parquet")) == 3


def test_upsert_deduplicates_only_matched_keys(store):
    run(store, [(None, 1), ("a", 1), ("a", 1), ("b", 1), ("b", 1)], ["keyed"])
    run(store, [(None, 2), ("b", 2), ("b", 2)], ["keyed"])
    expected = [(None, 1), (None, 2), ("a", 1), ("a", 1), ("b", 2)]
    assert collect_sorted_rows(store.tables()["keyed"].read()) == expected


def test_lookup_excludes_superseded_rows(spark, store):
    run(store, [("a", 1), ("b", 1), ("c", 2), ("d", 2)], ["keyed"])
    run(store, [("b", 2), ("c", 1), ("d", 3)], ["keyed"])
    matched_df = store.tables()["keyed"].read_near(
        create_df(spark, KEY_VALUE_SCHEMA, [(None, 1)]), ["value"]
    )
    assert collect_sorted_rows(matched_df) == [("a", 1), ("c", 1)]


def test_key_lookup_preserves_nulls_and_duplicates_like_full_scan(spark, store):
    run(store, [(None, 1), ("a", 1), ("a", 1), ("b", 1), ("b", 1), ("c", 1)], ["keyed"])
    run(store, [(None, 2), ("b", 2), ("b", 2), ("d", 2)], ["keyed"])
    lookup_keys_df = create_df(spark, KEY_VALUE_SCHEMA, [(None, 0), ("a", 0), ("b", 0)])
    matched_df = store.tables()["keyed"].read_near(lookup_keys_df, ["key"])
    assert collect_sorted_rows(matched_df) == [
        (None, 1),
        (None, 2),
        ("a", 1),
        ("a", 1),
        ("b", 2),
    ]


def test_compaction_preserves_nulls_and_duplicates_and_computes_new_rows_once(
    spark, store
):
    bulk_rows = [(f"key {i}", 2) for i in range(2_000)]
    run(store, [(None, 1), ("a", 1), ("a", 1), ("b", 1), ("c", 1)], ["keyed"])
    run(store, [(None, 2), ("b", 2), *bulk_rows], ["keyed"])
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    new_rows = [(None, 3), ("c", 3), ("c", 3)]
    with store.change("folding") as stage:
        staged_df = stage(
            "keyed",
            create_df(spark, KEY_VALUE_SCHEMA, new_rows).mapInArrow(
                count_rows, KEY_VALUE_SCHEMA
            ),
        )
    table = store.tables()["keyed"]
    edge_case_rows = [
        (None, 1),
        (None, 2),
        (None, 3),
        ("a", 1),
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("c", 3),
    ]
    assert len(table.folders) == 1 and collect_sorted_rows(
        table.read()
    ) == edge_case_rows + sorted(bulk_rows)
    assert (
        row_counter.value == len(new_rows)
        and collect_sorted_rows(staged_df) == new_rows
    )
