"""Tests that each query with a reference SQL statement returns the same rows as DuckDB."""

from collections.abc import Iterator
from concurrent.futures import wait
from importlib import import_module

import pytest

from protkin.plans.catalog import QUERIES
from tests.support import assert_same_rows, create_duckdb_connection, fetch_sql_rows

SQL_STATEMENTS = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name, statement in SQL_STATEMENTS.items() if statement]
REPORT_ROW_COUNTS = {"lsh_recall_report": 4, "lsh_comparisons_saved": 1}


@pytest.fixture(scope="module", autouse=True)
def start_selected_queries(request, results) -> Iterator[None]:
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    futures = [results.start(case["name"], case["data"]) for case in cases]
    yield
    wait([future for future in futures if not future.cancel()])


@pytest.mark.parametrize("data", ["given", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dirs, name, data):
    with create_duckdb_connection(data_dirs[data]) as connection:
        expected = fetch_sql_rows(connection, SQL_STATEMENTS[name])
    assert (
        expected or data != "odd"
    ), "the odd tables should give every query something to find"
    assert_same_rows(results(name, data), expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_reference_sql_handle_empty_tables(results, name, data):
    assert len(results(name, data)) == REPORT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("data", ["given"])
@pytest.mark.parametrize("name", ["highly_connected_nodes", "organism_first_page"])
def test_sorted_queries_match_reference_row_order(results, data_dirs, name, data):
    with create_duckdb_connection(data_dirs[data]) as connection:
        assert results(name, data) == fetch_sql_rows(connection, SQL_STATEMENTS[name])
