"""Built-in queries and jobs for an air-quality network and a fleet of smoke detectors.

Each takes a SparkSession and the directory containing the Parquet tables, and returns a DataFrame. Saved models
and output tables go to a new directory under ``spark.checkpoint.dir``. The queries also serve as usage examples.

Where a query can be expressed in SQL, ``sql/<name>.sql`` holds the DuckDB equivalent, and tests compare the results.
"""

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "extracts",
    "exploration",
    "series",
    "preparing",
    "classifiers",
    "regressors",
    "forecasting",
    "clusters",
    "neighbours",
    "jobs",
    "reruns",
    "serving",
    "monitoring",
    "streams",
)


def list_queries() -> dict[str, Query]:
    """Return all queries (the public functions of the ``TOPICS`` modules), keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_expected_sql(name: str) -> str:
    """Load the reference SQL that produces a query's expected result."""
    return (resources.files(__name__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
