"""Test plans that are fully expressible in SQL against their reference queries."""

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator
from tests.support import (
    create_arrow_table,
    collect_sorted_rows,
    get_sample_snapshot_path,
)
from wardflow.llm import plans, plans_sql

SQL_BY_PLAN = {
    plans.substring_dedup: plans_sql.SUBSTRING_DEDUP,
    plans.warc_round_trip: plans_sql.WARC_ROUND_TRIP,
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def snapshot(request, tmp_path_factory):
    if request.param == "sample":
        return get_sample_snapshot_path("sf0.01")
    data_dir = tmp_path_factory.mktemp("odd")
    long_text = TextGenerator(16).prose(60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 20,
        "b " * 21,
        long_text,
        f"x {long_text[999:]} y",
    ]
    table_schemas = {
        "documents": "doc_id long, source string, text string",
        "pages": "page_id long, url string, html string",
    }
    rows = [(n, f"https://example.org/{n % 5}", text) for n, text in enumerate(texts)]
    for name, ddl in table_schemas.items():
        pq.write_table(
            create_arrow_table(StructType.fromDDL(ddl), rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(spark, snapshot, plan):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{snapshot}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_BY_PLAN[plan]).to_arrow_table()
    actual = plan(spark, snapshot).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
