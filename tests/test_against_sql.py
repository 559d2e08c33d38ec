"""Check that every query with an equivalent DuckDB SQL statement returns the same result as that statement."""

import pytest

from orderlens.catalog import all_queries, get_equivalent_sql
from orderlens.session import session_settings
from tests.compare import assert_same_table, duckdb_result

QUERIES_WITH_SQL = [
    query for query in all_queries().values() if get_equivalent_sql(query)
]


def assert_matches_sql(spark, query, data_dir):
    statement = get_equivalent_sql(query)
    is_ordered = "ORDER BY" in statement.rpartition(")")[2]
    assert_same_table(
        query(spark, data_dir), duckdb_result(data_dir, statement), ordered=is_ordered
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(spark, awkward_data, query):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_matches_sql(spark, query, awkward_data)


@pytest.mark.exhaustive
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_shop_data(spark, medium_data, query):
    assert_matches_sql(spark, query, medium_data)


@pytest.mark.exhaustive
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_data, query):
    assert_matches_sql(spark, query, empty_data)
