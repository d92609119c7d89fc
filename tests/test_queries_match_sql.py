"""Tests that each query with a SQL equivalent returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from candlemill.cli import discover_queries
from candlemill.queries import sql
from tests.comparing import assert_same_rows, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & sql.list_statements())


@pytest.fixture(scope="module")
def results(request, spark, data_folder):
    """Yield futures for the selected queries, run concurrently as one leaves most cores idle."""
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = [test.callspec.params["name"] for test in module_tests]
    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        name: pool.submit(
            lambda query: query(spark, data_folder).toArrow(), QUERIES[name]
        )
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(results, data_folder, name):
    assert_same_rows(results[name].result(), run_sql(name, data_folder))
