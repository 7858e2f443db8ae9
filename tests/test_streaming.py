"""Streaming output is independent of micro-batch boundaries, even after a crash between a write and its commit."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sensorloom.functions.rules import Rule
from sensorloom.models.predictor import train
from sensorloom.models.registry import available_models
from sensorloom.operators.partitioning import lookup_join
from sensorloom.operators.series import Series
from sensorloom.plans.scoring import Scorer
from sensorloom.plans.streams import start_stream
from sensorloom.plans.training import train_and_save_model
from sensorloom.preparation.recipes import Preparation
from sensorloom.queries.streams import stream_rule_alerts
from sensorloom.sources.versioned import VersionedTable
from sensorloom.streaming import alerts, forecast_errors, ingest, summaries
from sensorloom.streaming.feeds import backfill_feed, read_feed
from sensorloom.streaming.output import StreamOutput, await_all
from sensorloom.tracking import RunHistory
from tests.support import NAN, assert_rows, at, collect_sorted_rows, table

READING_SCHEMA = "id int, station int, time timestamp, arrived timestamp, x double"
STATION_SERIES = Series("time", ["station"])
BATCHES = [
    [(1, 1, at(50), at(50), 1.0), (2, 2, None, at(50), 9.0)],
    [
        (3, 1, at(0), at(2), 8.0),
        (4, 1, at(50.5), at(51), 4.0),
        (5, 3, at(1), at(4), NAN),
    ],
    [(6, 1, at(0.5), at(0), 0.0)],
]


@pytest.fixture
def output(spark, tmp_path):
    return StreamOutput(spark, str(tmp_path / "job"))


@pytest.fixture
def deliver(spark, output, tmp_path):
    """Return a function that runs a streaming job one micro-batch at a time, restarting it after each.

    The second batch's checkpoint commit is deleted after the write to simulate a crash, so Spark replays that batch.
    """

    def run_batches(job, schema: str, batches: list, *args, **kwargs) -> None:
        for batch_id, rows in enumerate(batches):
            table(schema, rows).write.mode("append").parquet(f"{tmp_path}/feed")
            await_all(
                job(
                    read_feed(spark, f"{tmp_path}/feed", schema),
                    output,
                    *args,
                    **kwargs,
                )
            )
            if batch_id == 1:
                for commit_file in list(
                    Path(output.folder).glob("checkpoints/*/commits/1")
                ):
                    commit_file.unlink()
                    commit_file.with_name(".1.crc").unlink()
                await_all(
                    job(
                        read_feed(spark, f"{tmp_path}/feed", schema),
                        output,
                        *args,
                        **kwargs,
                    )
                )

    return run_batches


def test_rule_alerts(deliver, output):
    stations_df = table("station int, name string", [(1, "Harbour")])
    deliver(
        alerts.raise_rule_alerts,
        READING_SCHEMA,
        BATCHES,
        [Rule("x", ">", 5)],
        stations_df,
        ["station"],
    )
    assert collect_sorted_rows(
        output.read(alerts.ALERTS), "id", "name", "fired_value"
    ) == [(2, None, 9), (3, "Harbour", 8)]


def test_stream_uses_salted_join_when_lookup_is_too_large_to_broadcast(deliver, output):
    def start_job(feed_df, sink):
        stations_df = table("station int, name string", [(1, "Harbour")])
        return [
            sink.append(
                lookup_join(feed_df, stations_df, ["station"], broadcast_bytes=0),
                "named",
            )
        ]

    deliver(start_job, READING_SCHEMA, BATCHES[:1])
    assert collect_sorted_rows(output.read("named"), "id", "name") == [
        (1, "Harbour"),
        (2, None),
    ]


def test_predictions_are_appended_exactly_once(spark, deliver, output):
    train_df = spark.range(10).selectExpr("id AS x", "2 * id + 1 AS y")
    deliver(
        alerts.score_feed,
        READING_SCHEMA,
        BATCHES,
        Scorer("run", train(Preparation("y").fit(train_df), "linear")),
    )
    expected = [(1, 3.0), (2, 19.0), (3, 17.0), (4, 9.0), (5, 1.0), (6, 1.0)]
    assert_rows(output.read(alerts.PREDICTIONS).select("id", "prediction"), expected)
    with pytest.raises(ValueError, match="in batches instead"):
        deliver(
            alerts.score_feed,
            READING_SCHEMA,
            BATCHES,
            Scorer("run", train(Preparation("y").fit(train_df), "knn")),
        )


@pytest.mark.parametrize(
    "name", ["random_forest", "dense_network", "isolation_forest", "summary_clusters"]
)
def test_streaming_predictions_match_batch_for_all_model_families(
    spark, deliver, output, name
):
    target = "y" if name in available_models()["regression"] else None
    prepared = Preparation(target, features=["x"]).fit(
        spark.range(20).selectExpr("id AS x", "id % 3 AS y")
    )
    scorer = Scorer("run", train(prepared, name, {"n_estimators": 2, "epochs": 1}))
    deliver(alerts.score_feed, READING_SCHEMA, BATCHES[:1], scorer)
    expected_df = scorer.score(table(READING_SCHEMA, BATCHES[0]))
    assert_rows(
        output.read(alerts.PREDICTIONS).drop("prediction_time"),
        expected_df.drop("prediction_time"),
    )


def test_anomaly_alerts_are_deduplicated_regardless_of_lateness(spark, deliver, output):
    normal_df = spark.range(100).select((F.col("id") % 10).alias("x"))
    predictor = train(Preparation(test_share=0).fit(normal_df), "elliptic")
    batches = [
        [(1, 50.0), (1, 50.0), (2, 5.0)],
        [(3, -50.0), (4, NAN), (5, 9.0)],
        [(1, 50.0), (3, -50.0)],
    ]
    deliver(alerts.raise_anomaly_alerts, "id int, x double", batches, predictor, "id")
    assert collect_sorted_rows(output.read(alerts.ALERTS), "id") == [(1,), (3,)]


def test_averages_include_on_time_readings_from_any_batch(deliver, output):
    deliver(
        summaries.keep_averages,
        READING_SCHEMA,
        BATCHES,
        STATION_SERIES,
        "arrived",
        ["x"],
    )
    averages_df = output.read(summaries.AVERAGES).select(
        "station", "bucket_start", "n_readings", "x"
    )
    assert_rows(averages_df, [(1, at(0), 2, 8.0), (1, at(50), 2, 2.5)])
    assert collect_sorted_rows(output.read(summaries.SET_ASIDE), "id") == [(2,), (5,)]


def test_failure_in_one_of_two_sinks_causes_no_data_loss_or_duplicates(
    deliver, output, monkeypatch
):
    def inject_failure(*args) -> None:
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(VersionedTable, "merge", inject_failure)
        deliver(
            summaries.keep_averages,
            READING_SCHEMA,
            BATCHES[:1],
            STATION_SERIES,
            "arrived",
            ["x"],
        )
    deliver(
        summaries.keep_averages,
        READING_SCHEMA,
        BATCHES[2:],
        STATION_SERIES,
        "arrived",
        ["x"],
    )
    assert collect_sorted_rows(output.read(summaries.SET_ASIDE), "id") == [(2,)]
    assert collect_sorted_rows(
        output.read(summaries.AVERAGES), "bucket_start", "n_readings"
    ) == [(at(0), 1), (at(50), 1)]


def test_freshness_does_not_regress_on_out_of_order_events(deliver, output):
    deliver(
        summaries.keep_freshness, READING_SCHEMA, BATCHES, STATION_SERIES, now=at(52)
    )
    expected = [
        (1, 4, at(50.5), 1.5, False),
        (2, 1, None, None, None),
        (3, 1, at(1), 51.0, True),
    ]
    assert_rows(output.read(summaries.FRESHNESS), expected)


def test_state_store_settings_do_not_leak_into_session_config(spark, tmp_path):
    table(READING_SCHEMA, BATCHES[0]).write.parquet(f"{tmp_path}/feed")
    output = StreamOutput(spark, f"{tmp_path}/job", state_partitions=2)
    (query,) = summaries.keep_freshness(
        read_feed(spark, f"{tmp_path}/feed", READING_SCHEMA), output, STATION_SERIES
    )
    await_all([query])
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_late_row_rewrites_one_partition_even_if_bucket_count_changes(deliver, output):
    schema = "station int, time timestamp, made int"
    args = (["station"], "time", ["made"])
    rows = [(station, at(hour), 1) for station in range(40) for hour in (0, 24)]
    deliver(summaries.keep_newest, schema, [rows], *args, key_buckets=4)
    files_before = set(output.read(summaries.CURRENT).inputFiles())
    deliver(summaries.keep_newest, schema, [[(0, at(0), 2)]], *args, key_buckets=9)
    assert (
        len(files_before) == 8
        and len(files_before - set(output.read(summaries.CURRENT).inputFiles())) == 1
    )
    assert_rows(output.read(summaries.CURRENT), [(0, at(0), 2), *rows[1:]])


def test_late_arriving_older_version_does_not_overwrite_latest(deliver, output):
    batches = [
        [(1, at(0), 2), (1, at(30), 1)],
        [(1, at(0), 1), (1, at(30), 3), (1, None, 9)],
        [(2, at(0), None)] * 2,
    ]
    schema = "station int, time timestamp, made int"
    deliver(summaries.keep_newest, schema, batches, ["station"], "time", ["made"])
    assert_rows(
        output.read(summaries.CURRENT),
        [(1, at(0), 2), (1, at(30), 3), (2, at(0), None)],
    )


def test_documents_are_parsed_into_date_partitions_or_quarantined(deliver, output):
    # All documents, including the malformed ones, are synthetic test data.
    first_batch = [
        (1, '{"s": "a", "t": "2025-01-01T23:00:00-02:00", "x": "1.5"}'),
        (2, '{"s": "a"'),
    ]
    second_batch = [
        (3, '{"s": "a", "t": 1735689600000, "x": "n/a"}'),
        (4, '{"s": 1, "t": 1}'),
        (5, '{"s": "a", "t": 0}'),
    ]
    layout = ingest.DocumentLayout("text", "s", "t", {"x": "x"})
    deliver(
        ingest.ingest_documents,
        "id int, text string",
        [first_batch, second_batch],
        layout,
    )
    expected_readings = [
        (1, "a", at(25), 1.5, at(25).date()),
        (3, "a", at(0), None, at(0).date()),
    ]
    assert_rows(output.read(ingest.READINGS), expected_readings)
    assert Path(output.path(ingest.READINGS), "measured_on=2025-01-02").is_dir()
    expected_quarantined = [
        (*first_batch[1], "malformed"),
        (*second_batch[1], "no_station"),
        (*second_batch[2], "bad_time"),
    ]
    assert_rows(output.read(ingest.QUARANTINE), expected_quarantined)


def test_empty_output_table_is_readable(deliver, output):
    deliver(
        ingest.ingest_documents,
        "id int, text string",
        [[(1, "")]],
        ingest.DocumentLayout("text", "s", "t", {}),
    )
    assert output.read(ingest.READINGS).select("station", "measured_on").count() == 0


@pytest.mark.parametrize("wait", [None, "30 days"])
def test_forecasts_join_actuals_regardless_of_arrival_order(deliver, output, wait):
    def start_job(feed_df, sink):
        return forecast_errors.join_forecasts_with_actuals(
            feed_df.drop("actual"),
            feed_df.drop("prediction"),
            sink,
            STATION_SERIES,
            wait,
        )

    batches = [
        [(1, at(0), 5.0, None), (1, at(99), None, 2.0)],
        [(1, at(0), None, 4.0), (1, at(99), 1.0, None)],
    ]
    batches += [[(1, at(0), 5.0, None), (2, at(0), 7.0, None), (1, at(0), NAN, None)]]
    deliver(
        start_job,
        "station int, time timestamp, prediction double, actual double",
        batches,
    )
    errors_df = output.read(forecast_errors.ERRORS_TABLE).select(
        "time", "forecast_error"
    )
    assert_rows(errors_df, [(at(0), 1.0), (at(0), 1.0), (at(99), -1.0)])


def test_every_stream_type_starts_from_settings(spark, tmp_path):
    # The document is synthetic test data.
    schema = f"{READING_SCHEMA}, text string, prediction double"
    table(
        schema, [(1, 1, at(0), at(0), 99.0, '{"s": "a", "t": 1}', 5.0)]
    ).write.parquet(f"{tmp_path}/feed")
    train_and_save_model(
        RunHistory(spark, f"{tmp_path}/history"),
        "normal",
        spark.range(20).toDF("x"),
        "elliptic",
    )
    model = {"history": f"{tmp_path}/history", "experiment": "normal"}
    series = {"time": "time", "by": ["station"]}
    measurements = {
        "folder": f"{tmp_path}/feed",
        "schema": "station int, time timestamp, x double",
    }
    streams = {
        alerts.ALERTS: {"type": "anomaly_alerts", "model": model, "key": "id"},
        alerts.PREDICTIONS: {"type": "predictions", "model": model},
        summaries.FRESHNESS: {"type": "freshness", "series": series},
        summaries.CURRENT: {
            "type": "newest",
            "key": ["station"],
            "time": "time",
            "order": ["id"],
        },
        ingest.READINGS: {
            "type": "documents",
            "text": "text",
            "sender": "s",
            "time": "t",
            "measures": {},
        },
        "errors": {
            "type": "forecast_errors",
            "measurements": measurements,
            "value": "x",
            "series": series,
        },
    }
    base_settings = {
        "feed": {"folder": f"{tmp_path}/feed", "schema": schema},
        "output": {"folder": f"{tmp_path}/job"},
    }
    await_all(
        [
            query
            for stream in streams.values()
            for query in start_stream(spark, {**base_settings, "stream": stream})
        ]
    )
    assert [
        StreamOutput(spark, f"{tmp_path}/job").read(name).count() for name in streams
    ] == [1] * len(streams)


@pytest.mark.parametrize("n_files", [1, 7])
def test_backfill_uses_multiple_batches_and_stages_data_only_when_needed(
    spark, output, tmp_path, n_files
):
    df = spark.range(70, numPartitions=n_files).selectExpr(
        "id", "timestamp_seconds(nullif(id % 9, 0)) AS arrived"
    )
    df.write.parquet(f"{tmp_path}/stored")
    feed_df = backfill_feed(
        spark,
        f"{tmp_path}/stored",
        "id long, arrived timestamp",
        "arrived",
        f"{tmp_path}/cut",
    )
    query = output.append(feed_df, "copy")
    query.awaitTermination()
    assert_rows(output.read("copy"), df)
    assert len(query.recentProgress) >= 3 and (tmp_path / "cut").exists() == (
        n_files == 1
    )


def test_backfill_recovers_from_partial_write_and_limits_batch_bytes(
    spark, output, tmp_path
):
    df = spark.range(70, numPartitions=1).selectExpr(
        "id", "timestamp_seconds(id) AS arrived"
    )
    df.write.parquet(f"{tmp_path}/stored")
    df.limit(5).write.parquet(f"{tmp_path}/cut/interrupted")
    args = "id long, arrived timestamp", "arrived"
    await_all(
        [
            output.append(
                backfill_feed(spark, f"{tmp_path}/stored", *args, f"{tmp_path}/cut"),
                "copy",
            )
        ]
    )
    assert_rows(output.read("copy"), df)

    df.repartition(9).write.parquet(f"{tmp_path}/many")
    query = output.append(
        backfill_feed(
            spark, f"{tmp_path}/many", *args, f"{tmp_path}/no", batch_bytes=9
        ),
        "slow",
    )
    await_all([query])
    assert len(query.recentProgress) == 9


def test_stream_rule_alerts_resumes_from_checkpoint(spark, stored, tmp_path):
    (tmp_path / "air_readings.parquet").mkdir()
    shutil.copyfile(f"{stored}/stations.parquet", tmp_path / "stations.parquet")
    alert_counts = []
    for file_names in ("abc", "d"):
        for name in file_names:
            shutil.copyfile(
                f"{stored}/air_readings.parquet",
                tmp_path / "air_readings.parquet" / f"{name}.parquet",
            )
        alert_counts.append(
            stream_rule_alerts(spark, str(tmp_path), home=f"{tmp_path}/home").count()
        )
    assert alert_counts[0] > 0 and alert_counts[1] * 3 == alert_counts[0] * 4
