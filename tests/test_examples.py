"""Test that the example configs and documentation work as described."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sensorloom import cli, queries
from sensorloom.sources.versioned import VersionedTable
from sensorloom.streaming.output import StreamOutput
from tests.support import read_pandas, collect_sorted_rows

ROOT = Path(__file__).parents[1]
EXAMPLES = ROOT / "examples"


@pytest.fixture
def run_example(spark, stored, tmp_path):
    """Run an example with the command on its first line, redirecting relative paths to test directories."""
    path_map = {
        "path: data": f"path: {stored}",
        ": work/": f": {tmp_path}/",
        ": landing/": f": {tmp_path}/landing/",
    }

    def run(name: str, command: str | None = None, *options: str) -> None:
        config_text = (EXAMPLES / f"{name}.yaml").read_text()
        for relative, absolute in path_map.items():
            config_text = config_text.replace(relative, absolute)
        (tmp_path / f"{name}.yaml").write_text(config_text)
        documented_command = config_text.removeprefix(
            "# python -m sensorloom "
        ).split()[0]
        assert (
            cli.main(
                [command or documented_command, f"{tmp_path}/{name}.yaml", *options],
                spark,
            )
            == 0
        )

    return run


def test_forecast_job_can_be_stopped_previewed_and_completed(
    spark, run_example, tmp_path, capsys
):
    run_example("forecast_job", "run", "--stop-after", "2")
    run_example("forecast_job", "preview", "--step", "2")
    assert "target_24h" in capsys.readouterr().out
    run_example("forecast_job")
    horizons = (
        VersionedTable(spark, f"{tmp_path}/tables/dust_forecasts")
        .read()
        .select("forecast_horizon")
    )
    assert collect_sorted_rows(horizons.distinct()) == [(None,), ("1h",), ("24h",)]


def test_next_day_job_forecasts_24_hours_per_station(run_example, tmp_path):
    run_example("next_day_job")
    forecasts = read_pandas(f"{tmp_path}/exports", "next_day_dust")
    assert set(forecasts.groupby("station_id").dateissuedutc.nunique()) == {24}
    assert 0 < forecasts.prediction.median() < 200


def test_trained_model_scores_tables_and_requests(run_example, stored, tmp_path):
    for name in ("train", "score", "score_requests"):
        run_example(name)
    scored = read_pandas(f"{tmp_path}/exports", "alarm_predictions")
    labels = (
        read_pandas(stored, "smoke_readings")
        .groupby("serial_number")
        .fire_alarm.first()
    )
    assert (
        len(scored) == len(labels)
        and (scored.prediction == scored.serial_number.map(labels)).mean() > 0.85
    )
    responses, rejected = (
        read_pandas(f"{tmp_path}/exports", name)
        for name in ("answers", "rejected_requests")
    )
    assert responses.request_id.nunique() + len(rejected) == len(
        read_pandas(stored, "prediction_requests")
    )


def test_alerts_exports_and_dashboards(spark, run_example, stored, tmp_path):
    for name in ("daily_alerts", "daily_alerts", "explore", "dashboards"):
        run_example(name)
    assert VersionedTable(spark, f"{tmp_path}/tables/alerts").read().count() == len(
        read_pandas(stored, "air_readings")
    )
    assert spark.read.csv(f"{tmp_path}/exports/roadside-days", header=True).count() > 10
    assert (
        not VersionedTable(spark, f"{tmp_path}/tables/chart_snapshots").read().isEmpty()
    )


def test_streams_process_new_files_incrementally(spark, run_example, stored, tmp_path):
    landing_dir = tmp_path / "landing" / "air_readings"
    counts = []
    landing_dir.mkdir(parents=True)
    for batch_name in ("first", "second"):
        shutil.copyfile(
            f"{stored}/air_readings.parquet", landing_dir / f"{batch_name}.parquet"
        )
        run_example("live_alerts")
        run_example("live_averages")
        alerts = StreamOutput(spark, f"{tmp_path}/streams/alerts").read("alerts")
        averages = StreamOutput(spark, f"{tmp_path}/streams/averages").read("averages")
        counts.append(
            (
                alerts.count(),
                averages.groupBy().sum("n_readings").first()[0],
                averages.count(),
            )
        )
    n_alerts, n_readings, n_hours = counts[0]
    assert n_alerts > 0 and counts[1] == (2 * n_alerts, 2 * n_readings, n_hours)


def test_readme_code_runs(stored, capsys):
    (code,) = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    patched_code = code.replace("get_session()", "session").replace(
        '"data/', f'"{stored}/'
    )
    exec(patched_code, {"session": SparkSession.active()})
    assert "|prediction|" in capsys.readouterr().out


def test_all_builtin_queries_are_documented():
    documented_queries = re.findall(
        r"^- `(\w+)`", (ROOT / "docs" / "queries.md").read_text(), re.MULTILINE
    )
    assert documented_queries == list(queries.list_queries())


def test_builtin_queries_run_by_name(spark, stored, tmp_path):
    assert (
        cli.main(
            ["query", "trend_lines", stored, "--output", f"{tmp_path}/lines.parquet"],
            spark,
        )
        == 0
    )
    assert (
        len(read_pandas(str(tmp_path), "lines"))
        == read_pandas(stored, "air_readings").station_id.nunique()
    )
    assert cli.main(["query", "horoscope", stored], spark) == 1
