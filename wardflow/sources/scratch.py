"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wardflow.session import is_local
from wardflow.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame under a name and returns it as read back from storage.
Stage = Callable[[str, DataFrame], DataFrame]

_setup_lock = threading.Lock()
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions default to a temporary one."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_SETTING} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="wardflow-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write a Parquet table, for state passed between iterations.

    A checkpoint retains Spark's size estimate for its plan, and every join multiplies these
    estimates. After a few iterations they have millions of digits and query planning stalls. A
    Parquet table's size comes from its files instead.
    """
    path = generate_scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _scratch_paths[stored_df] = path
    return stored_df


def release(*stored_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`store`. They must not be read again."""
    for df in stored_dfs:
        files.remove(df.sparkSession, _scratch_paths.pop(df))


def checkpoint_stage(_name: str, rows: DataFrame) -> DataFrame:
    """Stage ``rows`` as a checkpoint, for callers without their own staging directory."""
    return materialize(rows)
