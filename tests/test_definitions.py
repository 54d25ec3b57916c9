"""Tests that every query expressible in SQL matches its reference SQL definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbflow.definitions import list_query_names, build_query_sql
from kerbflow.queries import all_queries
from tests.comparing import assert_tables_equal, run_sql

QUERIES = all_queries()


@pytest.fixture(scope="module")
def town_results(spark, town_dir, request):
    """Yield a future per selected query. Planning dominates runtime, so they run concurrently."""

    def run_query(name):
        result_df = QUERIES[name](spark, town_dir)
        return result_df, result_df.toArrow()

    selected_tests = (
        item for item in request.session.items if "town_results" in item.fixturenames
    )
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & list_query_names()))
def test_query_matches_sql_on_dirty_data(town_dir, town_results, name):
    result_df, arrow_table = town_results[name].result()
    assert_tables_equal(arrow_table, run_sql(build_query_sql(name), town_dir))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node for node in ("Cartesian", "NestedLoop", "BatchEvalPython") if node in plan
    ]


@pytest.mark.parametrize(
    "name",
    ["kpi_weekly", "gravity_od_model"],
)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_tables_equal(
        QUERIES[name](spark, sample_dir), run_sql(build_query_sql(name), sample_dir)
    )
