"""Shared helpers for reading text columns and applying Python functions in bounded batches."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from wardflow.session import is_local

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Number of distinct words a task buffers in memory before flushing.
WORDS_IN_MEMORY = 500_000


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def encode_utf8(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary").alias(column)


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return rows.where(F.col("doc_id").isNotNull())


def apply_batch_udf(
    function: Callable[[pa.Array], Sequence], result_type: str, column: str = "text"
) -> Column:
    """Apply ``function`` as an Arrow UDF that maps a batch of UTF-8 bytes to one value per text."""
    _prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        values = pa.array(function(texts), arrow_type)
        release_arrow_memory()
        return values

    return F.arrow_udf(apply, spark_type)(encode_utf8(column))


def per_text(
    function: Callable[[bytes], Any], result_type: str, column: str = "text"
) -> Column:
    return apply_batch_udf(
        lambda texts: list(map(function, texts.to_pylist())), result_type, column
    )


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    _prepare_workers(rows.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from function(batches)
        release_arrow_memory()

    return rows.mapInArrow(apply, schema)


def map_rows(
    rows: DataFrame,
    function: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
    rows_per_batch: int = 2048,
) -> DataFrame:
    """Stream each partition's rows, as dicts, through a generator."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Batches) -> Batches:
        results = function(row for batch in batches for row in batch.to_pylist())
        while chunk := list(islice(results, rows_per_batch)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return map_batches(rows, apply, schema)


def count_terms(
    docs: DataFrame, count_batch: Callable[[pa.Array], pa.Table]
) -> DataFrame:
    """Sum ``count`` by ``term`` across all text batches, pre-aggregating within each partition."""

    def merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(counts).group_by("term", use_threads=False)
        sums = groups.aggregate([("count", "sum")]).select(["term", "count_sum"])
        return sums.rename_columns(["term", "count"]).to_batches()

    def count_partition(batches: Batches) -> Batches:
        counts = []
        for batch in batches:
            if sum(map(len, counts)) >= 2 * WORDS_IN_MEMORY:
                yield from merge_counts(counts)
                counts = []
            counts.append(count_batch(batch["text"]))
        yield from merge_counts(counts) if counts else ()

    partial_counts = map_batches(
        docs.select(encode_utf8()), count_partition, "term binary, count long"
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    Null labels and labels with no matching document are ignored. Rows are deduplicated by id,
    keeping the minimum label and the maximum text. ``max_rows`` bounds the broadcast size.
    """
    docs = select_docs_with_id(docs)
    sampled_labels = (
        labels.select("doc_id", F.col(label_column).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_docs = docs.join(F.broadcast(sampled_labels), "doc_id")
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def release_arrow_memory() -> None:
    """Release unused Arrow memory; otherwise even an idle worker retains its peak allocation."""
    pa.default_memory_pool().release_unused()


def _prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts and add this package to local workers' PYTHONPATH.

    A batch size already set on the session is kept. On a cluster, ``--py-files`` ships the package.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    if is_local(spark):
        environment = spark.sparkContext.environment
        root = str(Path(__file__).parents[2])
        paths = [
            path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))
