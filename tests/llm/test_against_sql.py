"""Check corpus queries that have a SQL equivalent against DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from orderlens.catalog import get_equivalent_sql
from orderlens.llm import queries
from tests.compare import assert_same_table


@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, queries.repeated_lines, queries.url_verdicts]
)
def test_query_matches_equivalent_sql(spark, medium_data, query):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{medium_data}/{name}.parquet").create_view(name)
    assert_same_table(
        query(spark, medium_data), pa.table(connection.sql(get_equivalent_sql(query)))
    )
