"""Check each plan against its reference SQL, if any, and run every plan on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.messy_snapshot import write_snapshot
from tests.statements import SQL_BY_PLAN
from tests.support import assert_matches_sql, get_sample_snapshot_path, settings
from wardflow.operators.running import MIN_SLICE_ROWS_SETTING
from wardflow.plans.catalog import all_plans

PLANS = all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if plan in SQL_BY_PLAN]


class SnapshotPlanRunner:
    """Run the selected plans concurrently, since scheduling overhead dominates small jobs."""

    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, data_dir):
        def check_plan(plan):
            if sql := SQL_BY_PLAN.get(plan):
                assert_matches_sql(plan(spark, data_dir), data_dir, sql)
            else:
                assert plan(spark, data_dir).collect() == []

        selected_tests = [item for item in request.session.items if item.cls is cls]
        plan_names = [test.callspec.params["name"] for test in selected_tests]
        pool = ThreadPoolExecutor(max_workers=4)
        yield {name: pool.submit(check_plan, PLANS[name]) for name in plan_names}
        pool.shutdown(cancel_futures=True)

    def test_result(self, outcomes, name):
        outcomes[name].result()


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
class TestMessyTablesInTinySlices(SnapshotPlanRunner):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, spark, messy):
        with settings(spark, {MIN_SLICE_ROWS_SETTING: "5"}):
            yield messy


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
class TestSampleTables(SnapshotPlanRunner):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls):
        return get_sample_snapshot_path("sf0.01")


@pytest.mark.parametrize("name", PLANS)
class TestEmptyTables(SnapshotPlanRunner):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory):
        return write_snapshot(tmp_path_factory.mktemp("empty"), {})
