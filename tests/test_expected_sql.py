"""Every query that has a SQL statement returns that statement's rows, on rough source tables."""

import pytest

from tests.support.results import assert_same_rows, get_expected_columns, run_duckdb
from tillhouse.catalog import QUERIES
from tillhouse.expected_sql import expected_sql, statements
from tillhouse.jobs.silver import orders_upsert, silver_layer_run
from tillhouse.parallel import JobPool

EXACT_QUERIES = [name for name in QUERIES if name in statements()]
# Together, these queries cover every lake read path.
LAKE_QUERIES = [
    *(name for name in QUERIES if name.startswith("report_")),
    "customer_history_lookup",
    "customer_rfm",
    "daily_revenue_trend",
    "fact_point_in_time",
    "history_integrity",
    "net_revenue_by_month",
    "orphan_keys",
    "quarantine_worklist",
    "revenue_cube",
    "stock_cover",
]


def run_selected_queries(request, test_func, data_dir):
    """Run a test's selected queries concurrently, since a single small query leaves most cores idle."""
    spark = request.getfixturevalue("spark")
    cases = [item for item in request.session.items if item.function is test_func]

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        assert result_df.dtypes == get_expected_columns(name)
        return result_df.toArrow()

    with JobPool(spark, 4) as pool:
        query_names = [case.callspec.params["name"] for case in cases]
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def source_results(request, rough_dir):
    return run_selected_queries(request, test_query_on_source_tables, rough_dir)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_on_source_tables(name, source_results, rough_dir):
    expected = run_duckdb(rough_dir, expected_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(source_results[name].result(), expected)
