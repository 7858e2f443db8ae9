"""Tests for feature scaling, target encoding, train/test splits and presets."""

import pytest
from pyspark.sql import functions as F

from sensorloom import persistence
from sensorloom.preparation import FEATURES, SPLIT
from sensorloom.preparation.presets import preparation
from sensorloom.preparation.recipes import Preparation
from sensorloom.preparation.scaler import Scaler
from sensorloom.preparation.splits import is_test
from sensorloom.preparation.targets import ClassTarget, NumberTarget
from tests.support import INF, NAN, assert_rows, at, collect_sorted_rows, table


def test_saved_scaler_matches_features_by_name(spark, tmp_path):
    fitted = Scaler.fit(
        table("`PM2.5` double, flat double", [(NAN, 0.1), (4.0, 0.1)]),
        ["PM2.5", "flat"],
    )
    persistence.save(spark, fitted, str(tmp_path))
    scaler = persistence.load(spark, str(tmp_path))
    df = table("extra int, flat double, `PM2.5` int", [(9, 1.1, 8)])
    assert scaler == Scaler(["PM2.5", "flat"], [2.0, 0.1], [2.0, 1.0])
    assert_rows(df.select(scaler.scaled(df)), [(3.0, 1.0)])
    with pytest.raises(ValueError, match="Missing fitted features: flat"):
        scaler.transform(df.drop("flat"))


@pytest.mark.parametrize(
    ("data_type", "ascending"),
    [
        ("string", ["", "Fair", "Fair ", "good", "é"]),
        ("int", [-1, 2, 10]),
        ("boolean", [False, True]),
    ],
)
def test_labels_are_indexed_in_sorted_order_and_decoded_to_original_type(
    data_type, ascending
):
    df = table(f"`the label` {data_type}", [(label,) for label in ascending[::-1]])
    target = ClassTarget.fit(df, "the label")
    assert_rows(
        df.select(target.encode().alias("index"), target.decode(target.encode())),
        enumerate(ascending),
    )


def test_random_split_is_independent_of_row_order_and_labels(spark):
    df = spark.range(2000).selectExpr(
        "concat('k', id) AS key", "id % 7 AS x", "id % 3 AS y"
    )

    def collect_test_keys(source_df, **settings):
        return collect_sorted_rows(
            Preparation("y", **settings)
            .fit(source_df)
            .rows.filter(is_test())
            .select("key")
        )

    for key in ("key", None):
        test_keys = collect_test_keys(df, key=key)
        assert 340 < len(test_keys) < 460
        assert test_keys == collect_test_keys(
            df.withColumn("y", F.lit(1)).repartition(5), key=key
        )
        assert test_keys != collect_test_keys(df, key=key, seed=1)


@pytest.mark.parametrize(("size", "held_out"), [(1, 1), (15, 3), (16, 4)])
@pytest.mark.parametrize("series_by", [(), ("station",)])
def test_ordered_split_holds_out_last_20_percent_rounded_up(size, held_out, series_by):
    df = table(
        "id int, station int, time timestamp",
        [(i, 1, at(i // 4)) for i in range(size)] + [(99, 1, None)],
    )
    prepared = Preparation(key="id", split="ordered", series_by=series_by).fit(df)
    assert collect_sorted_rows(prepared.rows, "id", SPLIT) == [
        (i, "train" if i < size - held_out else "test") for i in range(size)
    ]


def test_target_determines_task_type_and_is_excluded_from_features(caplog):
    rows = [(1, 1.0, 2.0, "a", None), (2, 3.0, INF, "b", "")]
    df = table("id int, x double, y double, level string, note string", rows)
    numeric, categorical = (
        preparation("default", target=name, key="id").fit(df) for name in ("y", "level")
    )
    assert isinstance(
        numeric.fitted.targets[0], NumberTarget
    ) and numeric.fitted.encoder.names == ["x"]
    assert isinstance(
        categorical.fitted.targets[0], ClassTarget
    ) and categorical.fitted.encoder.names == ["x", "y"]
    assert (
        collect_sorted_rows(numeric.rows, "note"),
        collect_sorted_rows(categorical.rows, "note"),
    ) == ([("Unknown",)], [("",), ("Unknown",)])
    assert isinstance(
        preparation("classes", target="x").fit(df).fitted.targets[0], ClassTarget
    )
    assert (
        Preparation("absent").fit(df).fitted.targets == []
        and "without a target" in caplog.text
    )


def test_full_preset_reapplies_json_flattening_when_scoring():
    df = table(
        "timestamp timestamp, y double, attrs string",
        [(at(i), i, f'{{"b": {i % 2}}}') for i in range(10)],
    )
    prepared = preparation("full", target="y", horizons="4h").fit(df)
    assert prepared.fitted.encoder.names == ["y", "attrs_b"]
    assert_rows(
        prepared.rows.groupBy(SPLIT).count(), [("train", 4), ("test", 2), ("latest", 4)]
    )
    scoring_df = table("attrs string, y double", [('{"b": 2, "c": 5}', 4.5)])
    assert_rows(prepared.fitted.transform(scoring_df).select(FEATURES), [([0.0, 3.0],)])


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"target": "y", "horizons": "1d"}, "No row has a target"),
        ({"horizons": "1h"}, "need a target"),
        ({"split": "ordered", "time": "when"}, "No usable time column"),
        ({"features": ["z"]}, "Missing features"),
        ({"key": "id"}, "no key column"),
        ({"split": "shuffled"}, "split must be one of"),
        ({"preset": "fancy"}, "Unknown preparation"),
    ],
)
def test_invalid_settings_are_rejected(settings, message):
    with pytest.raises(ValueError, match=message):
        preparation(**settings).fit(
            table("time timestamp, y double", [(at(i), i) for i in range(5)])
        )
