"""Test column expressions on synthetic rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorloom.functions import json_values, times
from sensorloom.functions.columns import find_time_column, numeric_columns
from sensorloom.functions.horizons import Horizon, horizon_hours, parse_horizons
from sensorloom.functions.numeric import finite, finite_or_zero, measured, round_half_up
from sensorloom.functions.rules import (
    rule_label,
    rules_from_settings,
    filter_applicable_rules,
)
from sensorloom.functions.text import contains_text, shortened, words
from tests.support import (
    INF,
    NAN,
    assert_rows,
    at,
    get_executed_plan,
    collect_sorted_rows,
    table,
)


def apply(column_fn, data_type: str, values: list) -> list:
    """Apply ``column_fn`` to a 'PM2.5' column holding ``values`` and return the results in input order."""
    df = table(f"id int, `PM2.5` {data_type}", enumerate(values))
    return [
        value
        for _, value in collect_sorted_rows(
            df.select("id", column_fn("PM2.5").alias("result"))
        )
    ]


def test_numeric_helpers_handle_missing_values_and_dropouts():
    values = [1.5, 0.0, None, NAN, INF, -INF]
    assert apply(finite, "double", values) == [1.5, 0.0, None, None, None, None]
    assert apply(finite_or_zero, "double", values) == [1.5, 0, 0, 0, 0, 0]
    assert apply(measured, "double", values) == [1.5, None, None, None, None, None]
    assert apply(measured, "string", ["2.5", "", "n/a", "0"]) == [2.5, None, None, None]


def test_round_half_up_tolerates_floating_point_error():
    values = [1.0005, 1.0004999999999997, -2.0005, 0.00049, -0.0001, 1e20]
    assert apply(lambda name: round_half_up(finite(name)), "double", values) == [
        1.001,
        1.001,
        -2.0,
        0,
        0,
        1e20,
    ]


@pytest.mark.parametrize(
    ("grain", "starts"),
    [
        ("hour", ["2025-03-02 23:00", "1969-12-31 23:00"]),
        ("day", ["2025-03-02", "1969-12-31"]),
        ("week", ["2025-02-24", "1969-12-29"]),
        ("month", ["2025-03-01", "1969-12-01"]),
    ],
)
def test_buckets_are_utc_and_weeks_start_on_monday(grain, starts):
    timestamps = [
        times.instant("2025-03-02 23:59:59.999999"),
        times.instant("1969-12-31 23:30"),
    ]
    assert apply(
        lambda name: times.bucket_start(name, grain), "timestamp", timestamps
    ) == list(map(times.instant, starts))


def test_timestamps_format_in_utc_during_dst_transition():
    timestamps = [
        times.instant("2025-03-09 02:30:05.678999"),
        times.instant("1969-12-31 23:59:59.5"),
        None,
    ]
    assert apply(times.minute_text, "timestamp", timestamps) == [
        "2025-03-09 02:30",
        "1969-12-31 23:59",
        None,
    ]
    iso_strings = apply(
        lambda name: times.format_iso(name, milliseconds=True), "timestamp", timestamps
    )
    assert iso_strings == ["2025-03-09T02:30:05.678Z", "1969-12-31T23:59:59.500Z", None]


def test_all_time_column_types_can_be_converted_and_shifted():
    schema = "seconds long, millis double, text string, day date, wall timestamp_ntz"
    new_year = (
        1735689600,
        1735689600e3,
        "2025-01-01 05:30:00+05:30",
        at().date(),
        dt.datetime(2025, 1, 1),
    )
    df = table(schema, [new_year])
    assert_rows(
        df.select([times.as_timestamp(df, name).alias(name) for name in df.columns]),
        [[at()] * 5],
    )
    shifted_df = df.select(
        [times.advanced(df, name, 2).alias(name) for name in df.columns]
    )
    assert_rows(shifted_df, [(1735696800, 1735696800e3, at(2), at(2), at(2))])


def test_columns_are_detected_by_data_type_and_conventional_name():
    df = table("a int, flag boolean, made timestamp, price decimal(5,2), DS string", [])
    assert numeric_columns(df) == ["a", "price"]
    assert (find_time_column(df), find_time_column(df.drop("DS"))) == ("DS", "made")
    with pytest.raises(ValueError, match="No usable time column"):
        find_time_column(df.select("a"))


def test_horizons_parse_from_string_or_list():
    assert parse_horizons(" 1H,2d, 6,1h,") == parse_horizons(["1h", "2d", 6])
    assert parse_horizons("2d,6") == [Horizon("2d", 48), Horizon("6", 6)]
    for invalid in ("0h", "30m", "-1", "1.5h", "10000"):
        with pytest.raises(ValueError, match="Invalid horizon"):
            parse_horizons(invalid)
    entries = ["2d", "007", "0h", "30m", "1h\n", ""]
    assert apply(lambda name: horizon_hours(F.col(f"`{name}`")), "string", entries) == [
        48,
        7,
        None,
        None,
        None,
        None,
    ]


def test_last_matching_rule_takes_precedence_and_nan_never_matches(caplog):
    rules = rules_from_settings(
        {"PM2.5": {">": 10, "<=": -1, "!=": 3, "label": 2}, "ozone": {">": 0}}
    )
    rules += rules_from_settings(
        [{"feature": "PM2.5", "comparison": ">=", "threshold": 50}]
    )
    label = rule_label(filter_applicable_rules(rules, ["PM2.5"]), default=7)
    assert apply(
        lambda _: label, "double", [10.0, 11.0, -1.0, 50.0, INF, NAN, None]
    ) == [7, 2, 2, 1, 1, 7, 7]
    assert "ozone" in caplog.text and "!=" in caplog.text


def test_text_helpers():
    assert apply(
        lambda name: contains_text(name, "BRÜ"), "string", ["Oshbrück", "bru", None]
    ) == [True, False, False]
    assert apply(lambda name: contains_text(name, "UL"), "double", [None, 1.0]) == [
        True,
        False,
    ]
    assert apply(
        lambda name: contains_text(name, "n_%"), "string", ["north", "an_%"]
    ) == [False, True]
    assert apply(shortened, "string", ["🌫" * 50, "🌫" * 51, None]) == [
        "🌫" * 50,
        "🌫" * 47 + "...",
        None,
    ]
    assert apply(words, "string", ["Ça va? 3x ΔΥΟ_drei", "12"]) == [
        ("ça", "va", "x", "δυο", "drei"),
        (),
    ]


def read_leaf(extractor, path: list, docs: list[str]) -> list:
    parsed = json_values.with_parsed_json(
        table("id int, `the.text` string", enumerate(docs)), "the.text", "document"
    )
    return [
        value
        for _, value in collect_sorted_rows(
            parsed.select(
                "id", extractor(json_values.get_json_path(parsed.document, *path))
            )
        )
    ]


def test_json_leaves_are_strictly_typed():
    # The malformed documents are synthetic test data.
    docs = [
        '{"a": 1}',
        '{"a": 1.0}',
        '{"a": "1"}',
        '{"a": true}',
        '{"A": 1}',
        '{"a": 1, "a": 2}',
        '{"a": 1}]',
        '{"a"',
    ]
    assert read_leaf(json_values.number, ["a"], docs) == [
        1,
        1,
        None,
        None,
        None,
        2,
        None,
        None,
    ]
    assert read_leaf(json_values.integer, ["a"], docs) == [
        1,
        None,
        None,
        None,
        None,
        2,
        None,
        None,
    ]
    assert read_leaf(json_values.string, ["a"], docs) == [
        None,
        None,
        "1",
        None,
        None,
        None,
        None,
        None,
    ]
    assert read_leaf(json_values.number_or_numeric_text, ["a"], docs) == [
        1,
        1,
        1,
        None,
        None,
        2,
        None,
        None,
    ]


def test_json_path_supports_arbitrary_keys():
    path = ["", 'say "why?"', "it's", "a.b[0]", 1]
    doc = '{"": {"say \\"why?\\"": {"it\'s": {"a.b[0]": [4, 5]}}}}'
    assert read_leaf(json_values.number, path, [doc]) == [5]


def test_filters_do_not_reparse_json(spark, stored):
    parsed = json_values.with_parsed_json(
        spark.read.parquet(f"{stored}/air_readings.parquet"), "attrs", "document"
    )
    battery = parsed.select(
        json_values.number(json_values.get_json_path(parsed.document, "battery")).alias(
            "battery"
        )
    )
    assert (
        get_executed_plan(battery.filter("battery < 10 OR battery > 90")).count(
            "from_json"
        )
        == 1
    )
