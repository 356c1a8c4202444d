"""Check every query with an exact result against its SQL definition or row-by-row reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfmargin.queries import all_queries, sql_definitions
from tests import row_by_row
from tests.columns import EXPECTED_COLUMNS
from tests.tables import assert_same_rows, collect_records, run_sql

QUERIES = all_queries()
SQL_DEFINITIONS = sql_definitions()
ROW_BY_ROW_QUERIES = sorted(name for name in QUERIES if hasattr(row_by_row, name))
# These queries are tested separately because they are approximate or have more than one valid result.
INEXACT_QUERIES = {
    "approx_profit_quantiles",
    "approx_refresh_coverage",
    "continuous_discovery",
    "learn_fee_estimates",
    "learn_true_match",
    "request_batches",
}


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected query. Queries run concurrently because Spark is mostly idle on small tables."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    with ThreadPoolExecutor(6) as pool:
        query_names = [test.callspec.params["name"] for test in tests]
        yield {
            name: pool.submit(
                lambda query: collect_records(query(spark, folder)), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ROW_BY_ROW_QUERIES)
def test_query_matches_row_by_row_reference(results, folder, name):
    actual_rows = results[name].result()
    assert actual_rows
    expected_rows = getattr(row_by_row, name)(row_by_row.Tables(folder))
    assert_same_rows(
        actual_rows,
        [
            {column: row.get(column) for column in EXPECTED_COLUMNS[name].split()}
            for row in expected_rows
        ],
    )


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(results, folder, name):
    actual_rows = results[name].result()
    assert actual_rows
    assert_same_rows(actual_rows, run_sql(folder, SQL_DEFINITIONS[name]))
