"""Test text queries that have a SQL equivalent against that SQL run in DuckDB."""

import duckdb
import pytest

from candlemill.llm import queries, statements
from tests.comparing import assert_same_rows

SQL_BY_QUERY = {
    queries.ranked_search: statements.RANKED_SEARCH_SQL,
    queries.infilling_samples: statements.INFILLING_SAMPLES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, data_folder, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_folder}/{table}.parquet").create_view(table)
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert len(expected)
    assert_same_rows(query(spark, data_folder), expected)
