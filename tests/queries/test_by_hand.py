"""Test built-in queries against hand-computed results on small datasets with ties, nulls and NaN."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorloom.functions import json_values
from sensorloom.queries import exploration, extracts, monitoring
from sensorloom.session import DUPLICATE_JSON_KEYS_SETTING
from tests.support import (
    INF,
    NAN,
    assert_rows,
    at,
    get_executed_plan,
    collect_sorted_rows,
)


@pytest.fixture
def ask(spark, stored, tmp_path):
    """Return a function that runs a query on tables given as (column names, rows). Unlisted columns are null."""

    def run_query(query, **tables):
        for table_name, (columns, rows) in tables.items():
            schema = pa.schema(
                field.with_nullable(True)
                for field in pq.read_schema(f"{stored}/{table_name}.parquet")
            )
            records = [dict(zip(columns.split(), row)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                tmp_path / f"{table_name}.parquet",
            )
        return query(spark, str(tmp_path))

    return run_query


def test_document_field_discovery(ask):
    documents = [
        (
            "air",
            at(2),
            '{"_id": 1, "a": 1, "A": "2", "in": {"b.c": null, "none": {}}, "list": [{"x": 1}]}',
        ),
        ("air", at(1), '{"a": "text", "a": null}'),
        ("air", at(0), '[{"a": 1}]'),
        ("air", at(0), '{"a": 1'),
        ("rain", at(3), '{"a": 1.5}'),
    ]
    result = ask(
        extracts.document_field_discovery,
        sensor_documents=("collection_name stored_at doc_json", documents),
    )
    air_fields = [
        ("a", 2, 1, 1, at(1)),
        ("A", 1, 0, 0, at(2)),
        ("in.b.c", 1, 0, 1, at(2)),
        ("list", 1, 0, 0, at(2)),
    ]
    assert_rows(
        result, [*(("air", *row) for row in air_fields), ("rain", "a", 1, 1, 0, at(3))]
    )


def test_flatten_json_attributes_ignores_many_undeclared_keys(ask):
    rows = [(i, json.dumps({"battery": i, f"key{i}": 1})) for i in range(20_000)]
    result = ask(
        extracts.flatten_json_attributes, air_readings=("reading_id attrs", rows)
    )
    assert_rows(result, [(i, True, i, *[None] * 6) for i in range(20_000)])


def test_flatten_json_attributes_preserves_schema_without_attributes(ask):
    result = ask(
        extracts.flatten_json_attributes,
        air_readings=("reading_id attrs", [(1, None), (2, "[1]")]),
    )
    assert_rows(result, [(reading_id, False, *[None] * 7) for reading_id in (1, 2)])


def test_json_parsing_preserves_session_config(spark):
    session = spark.newSession()
    session.conf.unset(DUPLICATE_JSON_KEYS_SETTING)
    json_values.with_parsed_json(
        session.range(1).selectExpr("'{}' AS text"), "text", "document"
    ).count()
    assert session.conf.get(DUPLICATE_JSON_KEYS_SETTING, None) is None


def test_run_step_summary(ask):
    steps = [{"outcome": outcome} for outcome in ("ok", "failed", "FAILED", None, "ok")]
    result = ask(
        monitoring.run_step_summary,
        training_runs=("experiment_id steps", [(1, steps), (1, None), (2, [])]),
    )
    assert_rows(result, [(1, 2, 5, 4, 1, 60.0), (2, 1, 0, 0, 0, 0.0)])


def test_latest_run_per_experiment(ask):
    runs = [
        (1, "a", "tree", "completed", at(5)),
        (1, "Z", None, "failed", at(5)),
        (1, "0", "tree", "running", at(4)),
    ]
    result = ask(
        monitoring.latest_run_per_experiment,
        training_runs=("experiment_id run_id model_name run_status start_time", runs),
    )
    assert_rows(result, [(1, "Z", None, "failed", at(5), "runs:/Z/model", 3)])


def test_trend_lines(ask):
    points = [
        (1, NAN, 1.0),
        (1, 1.0, None),
        (1, 2.0, 5.0),
        (2, None, 3.0),
        (2, INF, 4.0),
    ]
    result = ask(
        exploration.trend_lines, air_readings=("station_id pm2_5 pm10", points)
    )
    assert_rows(
        result,
        [
            (1, 3, 2.0, 0.0, 0.0, 2.0, 0.0, 4.0),
            (2, 2, None, None, 0.0, 0.0, None, None),
        ],
    )


def test_dashboard_pie_totals(ask):
    filters = [{"col": "aqi_level", "val": "UL"}, {"col": "unknown", "val": "x"}]
    charts = [
        (1, "pie", "district", ["pm10", "co2"], None),
        (2, "donut", "district", ["PM10"], filters),
    ]
    result = ask(
        exploration.dashboard_pie_totals,
        dashboard_charts=(
            "chart_id chart_type x_axis_col y_axis_cols text_filters",
            [*charts, (3, "bar", "district")],
        ),
        stations=("station_id district", [(1, "North"), (2, "north ")]),
        air_readings=(
            "station_id pm10 aqi_level",
            [*[(1, 2.0, "Good")] * 2, (2, NAN), (3, 5.0)],
        ),
    )
    pie_rows = [(1, "North", 2, 4.0), (1, "north ", 1, 0.0), (1, "null", 1, 5.0)]
    assert_rows(result, [*pie_rows, (2, "north ", 1, None), (2, "null", 1, None)])


def test_station_report_snapshots(ask):
    tied_rows = [(1, reading_id, at(seconds=119), NAN, 1.5) for reading_id in range(60)]
    result = ask(
        exploration.station_report_snapshots,
        stations=("station_id station_name", [(1, "🌫" * 51)]),
        air_readings=(
            "station_id reading_id dateissuedutc pm10 pm2_5",
            [*tied_rows, (1, 70), (2, 80, at(0), INF)],
        ),
    )
    latest_rows = [
        (1, line, 60 - line, "2025-01-01 00:01", "🌫" * 47 + "...", 0.0, 1.5)
        for line in range(1, 51)
    ]
    assert_rows(result, [*latest_rows, (2, 1, 80, "2025-01-01 00:00", None, 0.0, 0.0)])


def test_step_preview(ask):
    ts = at(microseconds=1999)
    iso_ts = "2025-01-01T00:00:00.001Z"
    readings = [
        (1, None, 1.0, 2.0, 3.0, "Fair "),
        (3, ts, NAN, -INF, None, None),
        (2, ts, 0.0, 0.0, 0.0, ""),
    ]
    result = ask(
        exploration.step_preview,
        air_readings=("reading_id dateissuedutc pm10 pm2_5 co2 aqi_level", readings),
    )
    timestamped_rows = [
        (1, 2, iso_ts, 0.0, 0.0, 0.0, "", 3),
        (2, 3, iso_ts, 0.0, None, 0.0, "0", 3),
    ]
    assert_rows(result, [*timestamped_rows, (3, 1, "0", 1.0, 2.0, 3.0, "Fair ", 3)])


def test_forecasts_join_to_latest_reading_per_timestamp(ask):
    resent_rows = [
        (1, at(0), at(1), 9, 100.0),
        (1, at(0), at(2), 1, 50.0),
        (1, at(0), at(2), 2, 0.0),
    ]
    resent_rows += [(1, at(1), at(1), 3, 4.0)]
    invalid_rows = [
        (1, at(2), at(2), 4, 7.0),
        (1, at(2), at(3), 5, NAN),
        (1, None, at(3), 6, 1.0),
    ]
    forecasts = [
        (1, at(0), "r", "1h", 1.0),
        (1, at(1), "r", "1h", 1.0),
        (1, at(2), "r", "1h", 7.0),
    ]
    forecasts += [
        (1, None, "r", "1h", 1.0),
        (1, at(0), "r", "1h", INF),
        *[(1, at(1), None, None, 6.0)] * 2,
    ]
    result = ask(
        monitoring.forecast_error_metrics,
        air_readings=(
            "station_id dateissuedutc received_at reading_id pm10",
            resent_rows + invalid_rows,
        ),
        saved_forecasts=(
            "station_id dateissuedutc run_id forecast_horizon prediction",
            forecasts,
        ),
    )
    assert_rows(
        result,
        [
            ("r", "1h", 2, 5.0, 5**0.5, 2.0, -0.25),
            ("Unknown", "Unknown", 2, 4.0, 2.0, 2.0, None),
        ],
    )


def test_heatmap_returns_global_row_for_empty_input(ask):
    result = ask(
        exploration.correlation_heatmap, stations=("", []), air_readings=("", [])
    )
    assert collect_sorted_rows(result) == [("all", "Global", 0, 0, 0, 0, 0)]


def test_heatmap_shuffles_once(spark, stored):
    assert (
        get_executed_plan(exploration.correlation_heatmap(spark, stored)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_actual_vs_predicted_does_not_rescan_readings(spark, stored):
    assert "pm10" not in get_executed_plan(
        monitoring.actual_vs_predicted(spark, stored)
    )
