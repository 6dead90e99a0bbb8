"""Data skew tests: tasks stay balanced when a third of the documents are identical."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import get_final_plan, settings
from tests.test_scaling import LARGE_TABLE_CONF
from wardflow.llm import capture_index, substrings, warc
from wardflow.llm.simhash import near_duplicate_groups
from wardflow.llm.word_vectors import top_k_candidates

NUM_DOCUMENTS = 6_000
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def docs(spark):
    content_seed = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    words = F.transform(
        F.sequence(F.lit(1), F.lit(30)), lambda i: F.hex(F.hash(content_seed, i))
    )
    columns = F.xxhash64("id").alias("doc_id"), F.array_join(words, " ").alias("text")
    with settings(spark, LARGE_TABLE_CONF | NO_COALESCE_CONF):
        yield spark.range(0, NUM_DOCUMENTS, 1, 8).select(*columns)


def test_near_duplicate_grouping_uses_skew_join(docs):
    groups = near_duplicate_groups(docs)
    assert "skew=true" in get_final_plan(groups)
    assert (
        len({row.component_id for row in groups.collect()})
        == 2 * NUM_DOCUMENTS // 3 + 1
    )


def test_duplicate_window_hash_is_shuffled_once_per_batch(docs, monkeypatch):
    shuffle_inputs = []
    map_batches = substrings.map_batches

    def spy_map_batches(*args):
        shuffle_inputs.append(map_batches(*args))
        return shuffle_inputs[-1]

    monkeypatch.setattr(substrings, "map_batches", spy_map_batches)
    cleaned_df = substrings.remove_repeated_passages(docs)
    assert cleaned_df.filter("n_removed = 30").count() == NUM_DOCUMENTS // 3 - 1
    for hashes in shuffle_inputs:
        assert (
            hashes.groupBy(hashes.columns[0]).count().agg(F.max("count")).first()[0]
            <= 64
        )


def test_hot_url_captures_are_distributed_across_archives_and_shards(
    spark, docs, tmp_path
):
    pages = docs.selectExpr(
        "doc_id AS page_id", "'a.example/' || md5(text) AS url", "text AS html"
    )
    captures = warc.write_archives(pages, str(tmp_path), datetime.now(UTC))
    assert (
        captures.groupBy("file").count().agg(F.max("count")).first()[0]
        < NUM_DOCUMENTS / 10
    )
    capture_index.write_index(captures, str(tmp_path))
    assert (
        spark.read.parquet(f"{tmp_path}/shards").filter("first_key = last_key").count()
        > 10
    )


def test_top_k_candidates_prunes_terms_and_reuses_exchange(spark):
    terms = spark.range(1, 20_000, 1, 8).withColumnRenamed("id", "term")
    counts = terms.groupBy(F.hex("term")).agg(
        F.sum(F.floor(10**6 / F.col("term"))).alias("count")
    )
    candidates = top_k_candidates(counts, 100)
    assert "ReusedExchange" in get_final_plan(candidates)
    top_counts = sorted((row["count"] for row in candidates.collect()), reverse=True)
    assert (
        top_counts[:100] == [10**6 // rank for rank in range(1, 101)]
        and len(top_counts) < 110
    )
