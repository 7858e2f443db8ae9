"""End-to-end job tests covering run tracking, failure handling, resuming from checkpoints and the CLI."""

import json
from pathlib import Path

import pytest
import yaml

from sensorloom import cli, persistence
from sensorloom.models.rules import RuleClassifier
from sensorloom.plans.alerts import append_new_alerts
from sensorloom.plans.job import load_step, preview_step, run_job
from sensorloom.plans.scoring import Scorer
from sensorloom.plans.steps import STEPS
from sensorloom.sources.versioned import VersionedStore, VersionedTable
from sensorloom.tracking import Run, RunHistory
from tests.support import (
    INF,
    NAN,
    assert_rows,
    at,
    to_sorted_pandas,
    collect_sorted_rows,
    table,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("source")
    rows = [
        (i, at(i), float(i % 10), 2.0 * (i % 10) + 1, "high" if i % 10 > 4 else "low")
        for i in range(100)
    ]
    table(
        "id long, time timestamp, x double, y double, level string", rows
    ).write.parquet(f"{source_dir}/readings.parquet")
    return {"store": {"type": "parquet", "path": str(source_dir)}, "table": "readings"}


def make_job_settings(
    source, base_dir: Path, prepare: dict, train: dict, **predict
) -> dict:
    steps = [
        {"type": "extract", **source},
        {"type": "prepare", "key": "id", "features": ["x"], **prepare},
        {"type": "train", **train},
        {"type": "predict", **predict},
        {
            "type": "save",
            "store": {"type": "versioned", "path": f"{base_dir}/tables"},
            "table": "predictions",
        },
    ]
    return {"experiment": "trial", "history": f"{base_dir}/history", "steps": steps}


def saved(spark, base_dir: Path, table_name: str = "predictions"):
    return VersionedStore(spark, f"{base_dir}/tables").read(table_name)


def get_job_metrics(job) -> dict[str, float]:
    return dict(
        collect_sorted_rows(job.history.metrics(), "metric_name", "metric_value")
    )


def test_job_records_run_and_saves_original_values(spark, source, tmp_path):
    job = run_job(
        spark,
        make_job_settings(
            source, tmp_path, {"target": "level"}, {"params": {"n_estimators": 3}}
        ),
    )
    result = to_sorted_pandas(saved(spark, tmp_path), "id")
    metrics = get_job_metrics(job)
    assert result.columns[0] == "prediction"
    assert (result.prediction == result.level).all() and (
        result.x == result.id % 10
    ).all()
    assert set(zip(result.run_id, result.model_type)) == {
        (job.run.run_id, "random_forest")
    }
    assert (
        metrics["n_test"],
        metrics["test_accuracy"],
        metrics["test_f1_weighted"],
    ) == (len(result), 1, 1)
    assert collect_sorted_rows(job.history.runs(), "run_status", "task_type") == [
        ("completed", "classification")
    ]
    assert {("n_estimators", "3"), ("source_table", "readings")} < set(
        collect_sorted_rows(job.history.params().drop("run_id"))
    )
    artifact_dir = Path(job.history.artifact(job.run.run_id, ""))
    assert json.loads((artifact_dir / "feature_importance.json").read_text()) == {
        "x": 1.0
    }
    assert (artifact_dir / "correlation_matrix.csv").read_text() == ",x\nx,1.0\n"


@pytest.mark.parametrize(
    ("train", "logged"),
    [
        (
            {"model": "kmeans", "params": {"n_clusters": 2}},
            {"n_clusters", "silhouette_score", "davies_bouldin_score"},
        ),
        (
            {"model": "elliptic", "params": {"contamination": 0.3}},
            {"n_anomalous", "n_normal"},
        ),
    ],
)
def test_unsupervised_jobs_run_without_target(spark, source, tmp_path, train, logged):
    job = run_job(spark, make_job_settings(source, tmp_path, {}, train, scope="all"))
    assert logged < set(get_job_metrics(job)) and saved(spark, tmp_path).count() == 100


@pytest.mark.parametrize("future_rows", [True, False])
def test_forecasts_are_saved_as_future_rows_or_columns(
    spark, source, tmp_path, caplog, future_rows
):
    prepare = {"target": "y", "horizons": "1h,3h", "now": at(105).isoformat()}
    job = run_job(
        spark,
        make_job_settings(
            source,
            tmp_path,
            prepare,
            {"model": "decision_tree"},
            future_rows=future_rows,
        ),
    )
    latest_df = saved(spark, tmp_path).where("id = 99")
    if future_rows:
        expected = [(at(99), 19.0, None), (at(100), None, 1.0), (at(102), None, 5.0)]
        assert_rows(latest_df.select("time", "y", "prediction"), expected)
    else:
        assert_rows(
            latest_df.select("split", "prediction_3h", "timestamp_3h"),
            [("latest", 5.0, at(102))],
        )
    assert "6.0 hours old" in caplog.text and get_job_metrics(job)[
        "test_r2_score_3h"
    ] == pytest.approx(1)


def test_failed_run_records_failing_step(spark, source, tmp_path):
    with pytest.raises(ValueError, match="Unknown model"):
        run_job(
            spark,
            make_job_settings(
                source, tmp_path, {"target": "y"}, {"model": "crystal_ball"}
            ),
        )
    run = RunHistory(spark, f"{tmp_path}/history").runs().first()
    assert run.run_status == "failed" and [step.outcome for step in run.steps] == [
        "ok",
        "ok",
        "failed",
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("steps", "message"),
    [
        ([{"type": "polish"}], "Unknown step type"),
        ([{"type": "train"}], "earlier prepare step"),
        ([{"type": "extract"}], "source is missing"),
        ([{"type": "save", "store": {"type": "catalog"}}], "table's name is missing"),
        ([{"type": "label"}], "rules is missing"),
        ([], "steps is missing"),
        ([{"type": "train"}] * 2, "only one train step"),
    ],
)
def test_invalid_job_settings_are_rejected(spark, tmp_path, steps, message):
    with pytest.raises(ValueError, match=message):
        run_job(
            spark, {"experiment": "trial", "history": str(tmp_path), "steps": steps}
        )


def test_paused_job_resumes_without_rereading_source_and_saves_once(
    spark, source, tmp_path, monkeypatch
):
    settings = make_job_settings(
        source, tmp_path, {"target": "y", "split": "ordered"}, {"model": "linear"}
    )
    settings["state"] = f"{tmp_path}/state"
    with pytest.raises(ValueError, match="output of step 1 is missing"):
        run_job(spark, settings, start_at=3)
    paused_job = run_job(spark, settings, stop_after=2)
    assert collect_sorted_rows(paused_job.history.runs(), "run_status") == [("paused",)]
    assert load_step(spark, settings, 1)["rows"].count() == 100

    for completed_step in ("extract", "prepare"):
        monkeypatch.setitem(
            STEPS,
            completed_step,
            lambda *_, **__: pytest.fail("A finished step was repeated"),
        )
    assert run_job(spark, settings).run.run_id == paused_job.run.run_id
    assert_rows(
        saved(spark, tmp_path).select("id", "prediction"),
        [(i, 2.0 * (i % 10) + 1) for i in range(80, 100)],
    )
    assert collect_sorted_rows(
        paused_job.history.runs(), "run_status", "model_name"
    ) == [("completed", "linear")]


def make_alert_settings(source, base_dir: Path) -> dict:
    steps = [
        {"type": "extract", "arrival": "time", **source},
        {"type": "label", "rules": {"x": {">": 8}}},
        {
            "type": "save",
            "store": {"type": "parquet", "path": str(base_dir)},
            "table": "alerts",
        },
    ]
    return {
        "experiment": "trial",
        "history": f"{base_dir}/history",
        "state": f"{base_dir}/state",
        "steps": steps,
    }


def count_rows_and_alerts(spark, base_dir: Path, job) -> tuple[int, int]:
    run_df = spark.read.parquet(f"{base_dir}/alerts.parquet").where(
        f"run_id = '{job.run.run_id}'"
    )
    return tuple(run_df.selectExpr("count(*)", "sum(prediction)").first())


def test_changed_steps_rerun_and_completed_job_restarts(spark, source, tmp_path):
    readings_df = spark.read.parquet(f"{source['store']['path']}/readings.parquet")
    readings_df.write.parquet(f"{tmp_path}/readings.parquet")
    settings = make_alert_settings(
        source | {"store": {"type": "parquet", "path": str(tmp_path)}}, tmp_path
    )
    run_job(spark, settings, stop_after=2)
    readings_df.write.mode("append").parquet(f"{tmp_path}/readings.parquet")

    settings["steps"][1]["rules"] = {"x": {">": 1}}
    with pytest.raises(ValueError, match="settings of step 2 have changed"):
        run_job(spark, settings, start_at=3)
    assert count_rows_and_alerts(spark, tmp_path, run_job(spark, settings)) == (100, 80)
    settings["steps"][1]["rules"] = {"x": {">": 6}}
    assert count_rows_and_alerts(
        spark, tmp_path, run_job(spark, settings, start_at=2)
    ) == (100, 30)
    assert count_rows_and_alerts(spark, tmp_path, run_job(spark, settings)) == (200, 60)
    assert collect_sorted_rows(
        preview_step(spark, settings, 2, ["id"], 1), "id", "total_rows"
    ) == [(0, 200)]


def test_scheduled_run_is_idempotent_after_post_save_crash(spark, source, tmp_path):
    def crash_after_save(step_type: str) -> None:
        if step_type == "save":
            raise RuntimeError("power cut")

    settings = make_alert_settings(source, tmp_path)
    with pytest.raises(RuntimeError, match="power cut"):
        run_job(spark, settings, run_time=at(20), after_step=crash_after_save)
    jobs = [run_job(spark, settings, run_time=at(hour)) for hour in (20, 50, 20, -1)]
    assert [count_rows_and_alerts(spark, tmp_path, job) for job in jobs] == [
        (20, 2),
        (50, 5),
        (20, 2),
        (0, None),
    ]
    assert spark.read.parquet(f"{tmp_path}/alerts.parquet").count() == 70
    assert collect_sorted_rows(
        jobs[0].history.metrics(), "metric_name", "metric_value"
    ) == [("n_saved", n) for n in (0, 20, 50)]


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"mode": "merge"}, "Unknown mode"),
        ({"store": {"type": "catalog"}}, "append twice"),
    ],
)
def test_invalid_output_settings_are_rejected_before_any_step_runs(
    spark, source, tmp_path, change, message
):
    settings = make_alert_settings(source, tmp_path)
    settings["steps"][-1] |= change
    with pytest.raises(ValueError, match=message):
        run_job(spark, settings)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("kind", ["catalog", "documents", "versioned"])
def test_save_step_logs_row_count(spark, tmp_path, kind):
    spark.sql("CREATE DATABASE IF NOT EXISTS saving")
    store = {"type": kind, "path": f"{tmp_path}/tables"} | (
        {"database": "saving"} if kind == "catalog" else {}
    )
    steps = [
        {"type": "save", "store": store, "table": "t", "mode": mode}
        for mode in ("append", "append", "replace")
    ]
    job = run_job(
        spark,
        {"experiment": "trial", "history": str(tmp_path), "steps": steps},
        {"rows": spark.range(7)},
    )
    assert (
        collect_sorted_rows(job.history.metrics(), "metric_name", "metric_value")
        == [("n_saved", 7)] * 3
    )


@pytest.mark.parametrize("method", ["sampled", "exact"])
def test_run_logs_silhouette_params(spark, source, tmp_path, method):
    train = {
        "model": "kmeans",
        "params": {"n_clusters": 2},
        "silhouette": {"method": method, "scored": 500},
    }
    job = run_job(spark, make_job_settings(source, tmp_path, {}, train))
    logged_params = set(collect_sorted_rows(job.history.params().drop("run_id")))
    assert {("silhouette_method", method), ("silhouette_scored", "500")} < logged_params


@pytest.mark.parametrize("step", [2, 3])
def test_step_that_crashed_after_writing_artifacts_can_be_retried(
    spark, source, tmp_path, monkeypatch, step
):
    settings = make_job_settings(
        source,
        tmp_path,
        {"target": "y", "split": "ordered"},
        {"model": "decision_tree"},
    )
    settings["state"] = f"{tmp_path}/state"
    original_save = persistence.save

    def crash_before_checkpoint(session, state, folder: str) -> None:
        if folder.endswith(f"step-{step}"):
            raise RuntimeError("power cut")
        original_save(session, state, folder)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(persistence, "save", crash_before_checkpoint)
        run_job(spark, settings)
    job = run_job(spark, settings)
    assert collect_sorted_rows(job.history.runs(), "run_status", "model_name") == [
        ("completed", "decision_tree")
    ]
    assert saved(spark, tmp_path).count() == 20


def test_scorer_defaults_to_latest_run_with_model(spark, source, tmp_path):
    history = RunHistory(spark, f"{tmp_path}/history")
    with pytest.raises(ValueError, match="does not exist"):
        Scorer.load(history, "trial")
    older_job = run_job(
        spark, make_job_settings(source, tmp_path, {"target": "x"}, {"model": "linear"})
    )
    run_job(
        spark, make_job_settings(source, tmp_path, {"target": "y"}, {"model": "linear"})
    )
    history.record(Run("trial"), "failed")
    input_df = table("other string, x int", [("a", 20)])
    assert_rows(
        Scorer.load(history, "trial")
        .score(input_df)
        .select("other", "x", "prediction"),
        [("a", 20, 41.0)],
    )
    pinned_scorer = Scorer.load(history, run_id=f"runs:/{older_job.run.run_id}/model")
    assert_rows(pinned_scorer.score(input_df).select("prediction"), [(20.0,)])
    comparison_df = history.compare("trial", ["test_mse"])
    assert collect_sorted_rows(comparison_df, "recency", "model_name") == [
        (1, ""),
        (2, "linear"),
        (3, "linear"),
    ]


def test_job_scores_with_model_from_earlier_run(spark, source, tmp_path):
    settings = make_job_settings(source, tmp_path, {"target": "y"}, {"model": "linear"})
    extract_step, *training_steps, _, save_step = settings["steps"]
    training_job = run_job(spark, settings | {"steps": [extract_step, *training_steps]})
    run_job(spark, settings | {"steps": [extract_step, {"type": "score"}, save_step]})
    result = to_sorted_pandas(saved(spark, tmp_path))
    assert len(result) == 100 and set(result.run_id) == {training_job.run.run_id}
    assert result.prediction.tolist() == pytest.approx(result.y.tolist())
    trial_job = run_job(
        spark,
        settings
        | {
            "steps": [
                extract_step,
                {"type": "score", "trial_rows": 7, "drop_target": True},
            ]
        },
    )
    assert trial_job["rows"].count() == 7 and "y" not in trial_job["rows"].columns


def test_forecast_starts_after_last_observation_not_training_cutoff(
    spark, source, tmp_path
):
    train = {
        "task": "time_series",
        "model": "arima",
        "params": {"order": (0, 0, 0), "seasonal_order": (0, 1, 0, 10)},
    }
    prepare = {"target": "y", "features": [], "split": "ordered", "test_share": 0.13}
    settings = make_job_settings(source, tmp_path, prepare, train)
    settings["steps"][3] = {"type": "forecast", "periods": 3}
    run_job(spark, settings)
    assert_rows(
        saved(spark, tmp_path).select("time", "prediction"),
        [(at(100), 1.0), (at(101), 3.0), (at(102), 5.0)],
    )


def test_only_finite_metrics_are_logged(spark, tmp_path):
    history = RunHistory(spark, str(tmp_path))
    history.log_metrics(
        Run("trial"), {"kept": 0, "nan": NAN, "infinite": INF, "missing": None}
    )
    assert collect_sorted_rows(history.metrics(), "metric_name", "metric_value") == [
        ("kept", 0)
    ]


def test_alert_runs_process_each_reading_exactly_once(spark, tmp_path):
    alerts = VersionedTable(spark, str(tmp_path))
    rules = RuleClassifier({"x": {">": 1}})
    readings_df = table(
        "arrived timestamp, x double",
        [(at(0), 1.0), (at(1), 2.0), (at(2), NAN), (at(3), 5.0)],
    )
    initial_df = readings_df.where("x != 5")
    run_numbers = [
        append_new_alerts(initial_df, "arrived", rules, alerts, cutoff)
        for cutoff in (at(1), at(1), at(0))
    ]
    assert run_numbers == [1, None, None]
    assert [
        append_new_alerts(df, "arrived", rules, alerts)
        for df in (initial_df, initial_df, readings_df)
    ] == [2, None, 3]
    assert_rows(
        alerts.read().drop("x"),
        [(at(0), 0, 1), (at(1), 1, 2), (at(2), 0, 2), (at(3), 1, 3)],
    )


def test_cli_commands_end_to_end(spark, source, tmp_path, caplog, capsys):
    store = {"type": "versioned", "path": f"{tmp_path}/tables"}
    settings = {
        "experiment": "trial",
        "history": f"{tmp_path}/history",
        "source": source,
        "drift": {"time": "time", "cutoff": "2025-01-03", "measures": ["id", "x"]},
        "prepare": {"target": "y", "features": ["x"]},
        "train": {
            "task": "regression",
            "model": "LinearRegression",
            "params": {"max_depth": 10},
        },
        "requests": {
            "key": "id",
            "body": "body",
            "fields": {"X": "number"},
            "columns": {"X": "x"},
        },
        "alerts": {
            "arrival": "time",
            "rules": {"x": {">": 8}},
            "path": f"{tmp_path}/tables/alerts",
        },
        "explore": {
            "folder": f"{tmp_path}/export",
            "time": "time",
            "measures": ["x"],
            "grain": "month",
        },
    }

    def run_cli(command: str, **overrides) -> int:
        config_path = tmp_path / f"{len(list(tmp_path.glob('*.yaml')))}.yaml"
        config_path.write_text(yaml.safe_dump(settings | overrides))
        return cli.main([command, str(config_path)], spark)

    assert (
        run_cli("retrain") == 0
        and "Drift since 2025-01-03 in: id" in caplog.text
        and "max_depth" in caplog.text
    )
    assert run_cli("score", output={"store": store, "table": "scored"}) == 0
    assert (
        saved(spark, tmp_path, "scored").where("abs(prediction - y) < 1e-9").count()
        == 100
    )

    # The request bodies are synthetic test data.
    requests_df = table("id int, body string", [(1, '{"data": [{"X": 4}]}'), (2, "{")])
    VersionedStore(spark, store["path"]).append(requests_df, "asked")
    output = {"store": store, "table": "answers", "rejected_table": "rejected"}
    assert (
        run_cli(
            "score-requests", source={"store": store, "table": "asked"}, output=output
        )
        == 0
    )
    assert_rows(
        saved(spark, tmp_path, "answers").select("id", "x", "prediction"),
        [(1, 4.0, 9.0)],
    )
    assert collect_sorted_rows(saved(spark, tmp_path, "rejected")) == [
        (2, "{", "the body is not a JSON object")
    ]

    assert (
        run_cli("alerts") == 0
        and saved(spark, tmp_path, "alerts").where("prediction = 1").count() == 10
    )
    assert run_cli("explore") == 0
    assert [path.read_text() for path in tmp_path.glob("export/*.csv")] == [
        "bucket,x\n2025-01-01T00:00:00Z,5.0\n"
    ]
    assert (
        run_cli("runs") == run_cli("inventory") == 0
        and "completed" in capsys.readouterr().out
    )
    assert (
        cli.main(
            ["inventory", f"{tmp_path}/0.yaml", "--output", f"{tmp_path}/listed"], spark
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/listed").count() == 5
    assert (
        run_cli("train", train={"model": "crystal_ball"})
        == run_cli("retrain", drift=None)
        == 1
    )
