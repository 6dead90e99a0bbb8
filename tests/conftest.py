from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.messy_snapshot import generate_messy_tables, write_snapshot
from tests.support import settings, start_session
from wardflow.operators.running import MIN_SLICE_ROWS_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return the path to a snapshot with nulls, duplicates, ties and conflicting records."""
    return write_snapshot(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1)
    )


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the row threshold for oversized groups so that small inputs trigger slicing."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "5"}):
        yield
