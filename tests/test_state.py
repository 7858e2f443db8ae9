"""Step state round-trips through save and load without persisting redundant columns."""

from dataclasses import replace

from pyspark.sql import functions as F

from sensorloom.plans.state import JobState
from sensorloom.preparation import FEATURES, SERIES, TIME
from sensorloom.preparation.recipes import Preparation
from tests.support import assert_rows, at, table


def test_prepared_data_round_trips_without_persisting_derived_columns(spark, tmp_path):
    df = table(
        "id int, station int, ds timestamp, y double",
        [(n, n % 2, at(n), n / 3) for n in range(40)],
    )
    prepared = Preparation(
        "y", key="id", time="ds", series_by=["station"], horizons="2h"
    ).fit(df)
    modified = replace(
        prepared, rows=prepared.rows.withColumn(FEATURES, F.array(F.lit(7.0)))
    )
    state = JobState(
        spark, {"state": str(tmp_path), "experiment": "dust", "steps": [{}, {}]}
    )
    state.begin(None)
    for step, saved in enumerate([prepared, modified], 1):
        state.save(step, {"prepared": saved})
        loaded = state.load(step)["prepared"]
        assert (loaded.rows.columns, loaded.n_train, loaded.n_test) == (
            saved.rows.columns,
            saved.n_train,
            saved.n_test,
        )
        assert_rows(loaded.rows, saved.rows)
    (table_path,) = tmp_path.glob("**/step-1/table-*")
    assert not {FEATURES, TIME, SERIES} & set(
        spark.read.parquet(str(table_path)).columns
    )
