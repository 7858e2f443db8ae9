"""Compare every built-in query that can be expressed in SQL with its DuckDB reference result."""

from importlib import resources

from sensorloom import queries
from tests.queries import on_edge_case_tables
from tests.support import assert_rows, run_duckdb

QUERY_NAMES = sorted(
    path.name.removesuffix(".sql")
    for path in (resources.files(queries) / "sql").iterdir()
)


@on_edge_case_tables(*map(queries.list_queries().get, QUERY_NAMES))
def test_query_matches_reference_sql(result, folder, query):
    expected = run_duckdb(queries.load_expected_sql(query.__name__), folder)
    assert result.column_names == expected.column_names
    assert_rows(result, expected)
