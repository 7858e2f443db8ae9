"""Run the selected tests' queries concurrently, since Spark scheduling overhead dominates on small tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import get_executed_plan

UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="package")
def started(request, spark, folder, stored):
    """Yield futures for all queries the selected tests need. Drop any catalog tables they create on teardown."""

    def run_query(query_fn, with_edge_cases: bool) -> pa.Table:
        df = query_fn(spark, folder if with_edge_cases else stored)
        assert not [
            operator
            for operator in UNSCALABLE_OPERATORS
            if operator in get_executed_plan(df)
        ]
        return df.toArrow()

    query_params = [
        item.callspec.params["result"]
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    executor = ThreadPoolExecutor(4)
    existing_tables = {table.name for table in spark.catalog.listTables()}
    yield {
        param: executor.submit(run_query, *param)
        for param in dict.fromkeys(query_params)
    }
    executor.shutdown(cancel_futures=True)
    for table in spark.catalog.listTables():
        if not table.isTemporary and table.name not in existing_tables:
            spark.sql(f"DROP TABLE `{table.name}`")


@pytest.fixture
def result(request, started) -> pa.Table:
    """Return the result of the query selected with ``on_edge_case_tables`` or ``on_stored_tables``."""
    return started[request.param].result()


@pytest.fixture
def query(request):
    """Return the query function that produced ``result``."""
    return request.node.callspec.params["result"][0]
