"""Helpers for building small inputs and comparing results."""

import io
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardflow.session import build_session
from wardflow.sources.snapshot import SNAPSHOT_SCHEMAS


def start_session(temp_dir: Path) -> SparkSession:
    """Start a local session in a non-UTC time zone to catch time-zone-dependent results."""
    conf = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        # On small inputs the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    spark = build_session("wardflow-tests", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_snapshot_path(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_utc(text: str) -> datetime:
    """Parse a naive UTC datetime, as used by :func:`collect_sorted_rows` and :func:`create_df`."""
    return datetime.fromisoformat(text)


def create_arrow_table(
    schema: StructType, rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def make_event(
    seq: int, activity: str, patient: str, bed: str, time: str, **overrides
) -> dict:
    """Build a silver event. Arrival time defaults to event time unless set in ``overrides``."""
    defaults = {"gender": "Female", "age": 40, "department": "ICU", "hospital_id": 1}
    key_fields = {
        "seq": seq,
        "activity_type": activity,
        "patient_id": patient,
        "bed_id": bed,
    }
    return {
        **defaults,
        **key_fields,
        "activity_time": parse_utc(time),
        "received_at": parse_utc(time),
        **overrides,
    }


def make_admission(seq: int, patient: str, bed: str, time: str, **overrides) -> dict:
    return make_event(seq, "Admission", patient, bed, time, **overrides)


def make_discharge(seq: int, patient: str, bed: str, time: str, **overrides) -> dict:
    return make_event(seq, "Discharge", patient, bed, time, **overrides)


def append_data_file(
    table_dir: str | Path, schema: StructType, rows: Iterable[Sequence | Mapping]
) -> None:
    """Write ``rows`` to a new Parquet file in ``table_dir``."""
    Path(table_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(schema, rows),
        Path(table_dir) / f"{uuid.uuid4().hex}.parquet",
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    )
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(map(_values_match, found, wanted)), (
            found,
            wanted,
        )
    assert len(actual) == len(expected)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SNAPSHOT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of ``sql``."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def get_file_mtimes(directory: str | Path, pattern: str = "*") -> dict[str, int]:
    """Map each matching file's path, relative to ``directory``, to its modification time."""
    paths = (path for path in Path(directory).rglob(pattern) if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_explain_output(df, "simple").partition("== Initial Plan ==")[0]


def get_explain_output(df: DataFrame, mode: str) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total size in bytes of the shuffle files it writes."""
    (local_dir,) = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    # Poll while the action runs, since Spark may delete unneeded shuffle files at any time.
    baseline, observed = get_shuffle_file_sizes(), {}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.1).not_done:
            observed |= get_shuffle_file_sizes()
    future.result()
    return sum(
        size
        for path, size in (observed | get_shuffle_file_sizes()).items()
        if path not in baseline
    )


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits its output."""

    def emit_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("failure made up for the test")

    return df.mapInArrow(emit_then_fail, df.schema)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks to simulate losing the local executor."""
    context = spark.sparkContext._jsc.sc()
    context.env().mapOutputTracker().removeOutputsOnExecutor(context.env().executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
