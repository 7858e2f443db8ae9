"""Shared test helpers."""

import datetime as dt
import math
import os
import re
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators.small_tables import small_table
from sensorloom.session import get_session

NAN, INF = math.nan, math.inf
START = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)


def data_folder(scale_factor: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def start_session(tmp_dir: Path) -> SparkSession:
    """Start a local Spark session. The time zone is deliberately not UTC, since results must not depend on it."""
    session = get_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny jobs, for which the JVM's optimizing JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def at(hours: float = 0, **timedelta_kwargs: float) -> dt.datetime:
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return START + dt.timedelta(hours=hours, **timedelta_kwargs)


def table(schema: str, rows) -> DataFrame:
    return small_table(SparkSession.active(), list(rows), schema)


def _normalize_value(value):
    if isinstance(value, dt.datetime):
        return (
            value.replace(tzinfo=dt.UTC)
            if value.tzinfo is None
            else value.astimezone(dt.UTC)
        )
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return 3, [_sort_key(item) for item in value]
    if value is None or value != value:
        return (0, 0) if value is None else (1, 0)
    return 2, round(value, 6) if isinstance(value, float) else value


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples of Python values, with timestamps normalized to UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    arrow_table = arrow_table.select(columns) if columns else arrow_table
    return sorted(
        (
            _normalize_value(list(row))
            for row in zip(*(column.to_pylist() for column in arrow_table.columns))
        ),
        key=_sort_key,
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-8) or (
            found != found and wanted != wanted
        )
    return found == wanted


def assert_rows(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the result matches the expected rows within floating-point tolerance, ignoring row order."""
    if isinstance(expected, DataFrame | pa.Table):
        expected = collect_sorted_rows(expected)
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted(
        (_normalize_value(list(row)) for row in expected), key=_sort_key
    )
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _values_match(a, b)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; found and expected: {mismatches[:2]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", sql):
                connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def fill_non_finite(pdf: pd.DataFrame, columns: list[str]) -> np.ndarray:
    return np.nan_to_num(pdf[columns].to_numpy(float), nan=0.0, posinf=0.0, neginf=0.0)


def standardize(pdf: pd.DataFrame, columns: list[str]) -> np.ndarray:
    values = fill_non_finite(pdf, columns)
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), 1.0
    )


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances by brute force."""
    return np.sqrt(
        sum(
            (points[:, [axis]] - other_points[:, axis]) ** 2
            for axis in range(points.shape[1])
        )
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_sorted_pandas(result: DataFrame | pa.Table, *sort_cols: str) -> pd.DataFrame:
    """Convert the result to pandas and sort by the given columns, defaulting to the first column."""
    pdf = (result.toArrow() if isinstance(result, DataFrame) else result).to_pandas()
    return pdf.sort_values(list(sort_cols or pdf.columns[:1]), ignore_index=True)


def assert_close(found, expected, tolerance: float = 1e-7) -> None:
    np.testing.assert_allclose(
        np.asarray(found, float),
        np.asarray(expected, float),
        rtol=tolerance,
        atol=tolerance,
    )
