import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import data_folder, start_session


def pytest_addoption(parser):
    parser.addoption(
        "--size",
        help="check the ready-made queries on this folder of TEST_DATA_DIR, such as sf0.01",
    )


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def stored(request) -> str:
    """Return the path to the unmodified tables, used for model quality tests."""
    return data_folder(request.config.getoption("size") or "sf0.001")


@pytest.fixture(scope="session")
def folder(request, stored, tmp_path_factory) -> str:
    """Return the data path for exact-result tests. Defaults to the smallest dataset plus edge-case rows."""
    return (
        stored
        if request.config.getoption("size")
        else write_edge_case_tables(stored, tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins so Spark plans small tables like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
