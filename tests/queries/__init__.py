"""Tests for the built-in queries. Each test selects its query with one of these decorators and receives its ``result``."""

import pytest


def on_edge_case_tables(*queries):
    """Run the queries on the ``folder`` fixture's tables, for exact-result checks."""
    return _parametrize_results(queries, with_odd_rows=True)


def on_stored_tables(*queries):
    """Run the queries on the ``stored`` fixture's tables, for model-quality checks."""
    return _parametrize_results(queries, with_odd_rows=False)


def _parametrize_results(queries, with_odd_rows: bool):
    params = [
        pytest.param((query, with_odd_rows), id=query.__name__) for query in queries
    ]
    return pytest.mark.parametrize("result", params, indirect=True)
