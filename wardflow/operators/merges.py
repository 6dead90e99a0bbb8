"""Table merges as pure transforms that take a table and its changes and return the new contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.keyed import null_safe_join


def insert_missing(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert the source rows whose keys are not in the target, using null-safe equality.

    Each side is read once. ``keys`` are nearly unique, so the window is not at risk of skew.
    """
    stored = target.withColumn("_is_stored", F.lit(True))
    combined = stored.unionByName(source.withColumn("_is_stored", F.lit(False)))
    flagged = combined.withColumn(
        "_is_taken", F.max("_is_stored").over(Window.partitionBy(*keys))
    )
    return flagged.filter("_is_stored OR NOT _is_taken").select(target.columns)


def delete_matching(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the target rows whose keys are in the source, which must have one row per key."""
    return null_safe_join(target, source.select(*keys), keys, "left_anti")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert the source rows, replacing any target rows with the same keys (null-safe)."""
    return delete_matching(target, source, keys).unionByName(source)


def update_matching(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching target rows with the source's non-key columns.

    The source must have one row per key. A target produced by :func:`insert_missing` on the same
    keys is not shuffled again.
    """
    update_cols = [name for name in source.columns if name not in keys]
    updates = source.select(*keys, F.struct(*update_cols).alias("_new"))
    joined = target.join(updates, list(keys), "left")
    new = F.col("_new")
    values = {
        name: F.when(new.isNotNull(), new[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return joined.withColumns(values).select(target.columns)
