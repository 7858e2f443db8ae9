"""Test filters, averages, charts, correlations, display, metrics, drift and JSON flattening on synthetic rows."""

import datetime as dt

import numpy as np
import pytest

from sensorloom.functions.times import instant
from sensorloom.operators import charts, correlation, display, drift, explore, metrics
from sensorloom.operators.alerts import count_labels
from sensorloom.operators.charts import Chart, DateRange
from sensorloom.operators.json_fields import declare_fields, flatten_json
from sensorloom.plans.reports import refresh_dashboards
from sensorloom.queries.tables import air_readings
from sensorloom.sources.versioned import VersionedTable
from tests.support import (
    INF,
    NAN,
    assert_rows,
    at,
    get_executed_plan,
    collect_sorted_rows,
    table,
)


@pytest.fixture(scope="module")
def readings():
    rows = [
        ("North", at(0), 1.0),
        ("north", at(0.5), 2.0),
        ("North", at(1), 6.0),
        ("North", at(2), 0.0),
    ]
    rows += [
        ("North", at(48, microseconds=-1), NAN),
        ("North", at(48), 9.0),
        (None, at(3), 4.0),
        ("North", None, 5.0),
    ]
    return table("district string, time timestamp, `PM2.5` double", rows)


def test_averages_weight_readings_equally_and_exclude_dropouts(readings):
    result = explore.explore(
        readings,
        "time",
        ["PM2.5"],
        [("district", "NOR"), ("", "x")],
        None,
        "2025-01-02",
        "day",
    )
    assert_rows(result, [(at(0), 4, 3.0), (at(24), 1, None)])
    assert (
        explore.explore(readings, "time", ["PM2.5"], [("district", "north")]).count()
        == 7
    )
    with pytest.raises(ValueError, match="Unknown time grain"):
        explore.explore(readings, "time", ["PM2.5"], grain="year")


def test_explore_pushes_down_date_filter_and_prunes_columns(spark, stored):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    daily_df = explore.explore(
        air_readings(spark, stored),
        "dateissuedutc",
        ["co2"],
        start="2025-03-01",
        grain="day",
    )
    plan = get_executed_plan(daily_df)
    assert "GreaterThanOrEqual(dateissuedutc" in plan
    assert "ReadSchema: struct<dateissuedutc:timestamp,co2:double>" in plan
    assert plan.count("Exchange") == 1


def test_category_totals(readings):
    totals = explore.category_totals(readings, "district", "PM2.5")
    assert_rows(totals, [("North", 6, 21.0), ("north", 1, 2.0), ("null", 1, 4.0)])
    assert {
        total
        for _, _, total in collect_sorted_rows(
            explore.category_totals(readings, "district")
        )
    } == {None}


def test_live_date_ranges():
    latest = instant("2024-03-31 00:01")
    saved = {"range_start": dt.date(2024, 1, 1), "range_end": dt.date(2024, 3, 31)}
    assert Chart(1, 1, "line", "time").live_range(latest) == DateRange(
        "default", dt.date(2024, 2, 29), latest.date()
    )
    assert Chart(1, 1, "line", "time").live_range(None) == DateRange(
        "default", None, None
    )
    assert Chart(1, 1, "line", "time", **saved).live_range(latest).origin == "saved"
    assert (
        Chart(1, 1, "line", "time", **saved)
        .live_range(latest + dt.timedelta(seconds=1))
        .origin
        == "extended"
    )


def test_empty_charts_and_rules_return_no_rows(readings):
    assert charts.chart_ranges(readings, [], "time").count() == 0
    assert (
        charts.time_chart_rows(readings, [], "time", ["PM2.5"], ["district"]).count()
        == 0
    )
    assert charts.pie_chart_rows(readings, [], ["PM2.5"], ["district"]).count() == 0
    assert count_labels(readings, {}, ["district"]).count() == 0


def test_refresh_overwrites_snapshots_only_for_given_charts(spark, readings, tmp_path):
    def refresh(*saved_charts: Chart):
        snapshots = VersionedTable(spark, str(tmp_path))
        refreshed = refresh_dashboards(
            readings, saved_charts, "time", ["PM2.5"], ["district"], snapshots
        )
        return refreshed.select("chart_id", "mean_value")

    def make_chart(chart_id: int, district_filter: str, grain: str = "month") -> Chart:
        return Chart(
            chart_id,
            1,
            "line",
            "time",
            ["PM2.5"],
            [("district", district_filter)],
            grain=grain,
        )

    initial_df = refresh(
        make_chart(1, ""),
        make_chart(2, ""),
        make_chart(3, ""),
        make_chart(4, "", "fortnight"),
    )
    assert_rows(initial_df, [(1, 4.4), (2, 4.4), (3, 4.4)])
    assert_rows(
        refresh(make_chart(1, "null"), make_chart(2, "nowhere")), [(1, 4.0), (3, 4.4)]
    )


def test_correlation_matrix_excludes_non_finite_values_pairwise():
    rows = [
        (1e9 + 1, 2.0, 0.1, 7.0),
        (1e9 + 2, 4.0, 0.1, 7.0),
        (1e9 + 3, 7.0, 0.1, 7.0),
        (1e9 + 9, INF, 0.1, 8.0),
    ]
    df = table("x double, `y.1` double, flat double, mostly double", rows).repartition(
        3
    )
    matrix = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(correlation.correlation_matrix(df))
    }
    assert matrix["x", "y.1"] == pytest.approx(
        (3, np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1])
    )
    assert matrix["y.1", "x"] == matrix["x", "y.1"]
    assert (matrix["flat", "flat"], matrix["mostly", "y.1"], len(matrix)) == (
        (4, None),
        (3, None),
        16,
    )
    assert_rows(
        correlation.correlation_matrix(df.limit(0), ["x"]), [("x", "x", 0, None)]
    )


def test_chart_correlations_treat_missing_values_as_zero():
    rows = [("", 1.0, None), (None, 2.0, 4.0), ("b", 0.1, 1.0), ("b", 0.1, 2.0)]
    df = table("kind string, x double, y double", rows)
    assert_rows(
        correlation.correlate_by(df, "x", ["y"], "kind"),
        [("Unknown", 2, 1.0), ("b", 2, 0.0)],
    )


@pytest.mark.parametrize("number", [2, 500])
def test_shallow_and_deep_pagination(spark, number):
    assert [
        row.id
        for row in display.get_page(spark.range(24_980), ["id"], number).collect()
    ] == list(range((number - 1) * 50, min(number * 50, 24_980)))


@pytest.mark.parametrize(
    ("size", "kept"), [(20, list(range(20))), (21, [0, 1, 2, 3, 4, 16, 17, 18, 19, 20])]
)
def test_head_and_tail_truncates_only_long_tables(spark, size, kept):
    snippet = display.head_and_tail(spark.range(size), [], ["id"])
    assert collect_sorted_rows(snippet, "id", "line_number") == [
        (i, i + 1) for i in kept
    ]


def test_f1_is_zero_for_classes_missing_from_labels_or_predictions():
    df = table(
        "truth string, guess string", [("a", "a"), ("a", "c"), ("b", "a"), (None, "a")]
    )
    report_cols = ["class_label", "class_f1", "accuracy", "weighted_f1"]
    report = metrics.classification_report(df, "truth", "guess").select(report_cols)
    assert_rows(
        report,
        [("a", 0.5, 1 / 3, 1 / 3), ("b", 0.0, 1 / 3, 1 / 3), ("c", 0.0, 1 / 3, 1 / 3)],
    )


def test_r2_is_undefined_for_constant_target():
    rows = [(1, 1.0, 4.0), (1, 3.0, 2.0), (1, NAN, 1.0), (2, 0.1, 0.1), (2, 0.1, 0.1)]
    errors = metrics.regression_errors(
        table("g int, y double, p double", rows), "y", "p", ["g"]
    )
    assert_rows(errors, [(1, 2, 5.0, 5**0.5, 2.0, -4.0), (2, 2, 0.0, 0.0, 0.0, None)])


def test_drift_is_zero_for_equal_data_and_large_for_shifted_data():
    baseline_rows = [(at(), float(i), float(i), 1.0) for i in range(100)]
    current_rows = [
        (at(200), value, value + 50, None) for _, value, _, _ in baseline_rows
    ]
    df = table(
        "time timestamp, same double, moved double, gone double",
        baseline_rows + current_rows,
    )
    measure_cols = ["same", "moved", "gone"]
    distances = drift.ks_distances(df, "time", measure_cols, at(1))
    assert_rows(
        distances, [("same", 0.0, False), ("moved", 0.5, True), ("gone", None, False)]
    )
    weekly = drift.weekly_stability(df, "time", measure_cols, at(1))
    assert_rows(
        weekly.selectExpr("measure", "psi = 0", "drifted"),
        [("same", True, False), ("moved", False, True)],
    )
    assert drift.weekly_stability(df, "time", measure_cols, at(-1)).count() == 0


def test_flatten_json_detects_json_columns_and_preserves_plain_text():
    # The truncated document is synthetic test data.
    rows = [
        ('{"a": {"b": 1}, "t": [1, 2]}', '[1, {"k": "v"}]', "plain"),
        ('{"a": {"b": "x"}', "[2]", '{"a": 1}'),
    ]
    rows += [
        ('{"a": {"b": 2.5}, "a_b": true, "late": "new"}', None, "text"),
        (None, "[3]", None),
    ]
    flat_df = flatten_json(
        table("doc string, pair string, note string", rows),
        declare_fields("doc", {"never": "string"}),
    )
    assert {
        name: [value for (value,) in collect_sorted_rows(flat_df.select(name).dropna())]
        for name in flat_df.columns
    } == {
        "note": ["plain", "text", '{"a": 1}'],
        "doc_never": [],
        "doc_a_b": [1.0, 2.5],
        "doc_a_b_": [True],
        "doc_late": ["new"],
        "doc_t": ["[1,2]"],
        "doc_parsed": [False, False, True, True],
        "pair_0": [1.0, 2.0, 3.0],
        "pair_1_k": ["v"],
        "pair_parsed": [False] * 4,
    }
