"""The command line: ``python -m sensorloom <command> <settings file>``. See ``examples/`` for settings."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorloom import queries
from sensorloom.models.rules import RuleClassifier
from sensorloom.operators.charts import load_charts
from sensorloom.plans.alerts import append_new_alerts
from sensorloom.plans.job import preview_step, run_job
from sensorloom.plans.reports import (
    export_analysis,
    refresh_dashboards,
    refresh_raw_charts,
)
from sensorloom.plans.scoring import RequestLayout, Scorer, score_requests, score_table
from sensorloom.plans.settings import Settings, load_settings, section
from sensorloom.plans.streams import start_stream
from sensorloom.plans.training import train_from_settings
from sensorloom.session import get_session
from sensorloom.sources.connect import open_store, read_source
from sensorloom.sources.versioned import VersionedTable
from sensorloom.streaming.output import await_all
from sensorloom.tracking import RunHistory
from sensorloom.validation import require_one_of, require_non_empty

log = logging.getLogger(__name__)


def _read_source(spark: SparkSession, settings: Settings) -> DataFrame:
    return read_source(spark, **section(settings, "source"))


def _load_scorer(spark: SparkSession, settings: Settings, run_id: str | None) -> Scorer:
    return Scorer.load(
        RunHistory(spark, settings.get("history")), settings.get("experiment"), run_id
    )


def _write_or_show(df: DataFrame, rows: int | None, output: str | None) -> None:
    """Write all of ``df`` to ``output`` as Parquet if set; otherwise show ``rows`` rows (all by default)."""
    if output:
        df.write.parquet(output)
    else:
        df.show(df.count() if rows is None else rows, truncate=False)


def _run_pipeline(
    spark: SparkSession, settings: Settings, **how: int | str | None
) -> None:
    """Run the configured steps, resume after the last persisted step, or rerun a step."""
    log.info("Recorded run %s", run_job(spark, settings, **how).run.run_id)


def _preview(
    spark: SparkSession,
    settings: Settings,
    step: int,
    order: Sequence[str] | None,
    run_time: str | None,
    rows: int | None,
    output: str | None,
) -> None:
    """Show the first rows of a step's persisted output."""
    _write_or_show(
        preview_step(spark, settings, step, order, rows, run_time), rows, output
    )


def _train(spark: SparkSession, settings: Settings) -> None:
    """Train a model and record it as a new run."""
    log.info("Recorded run %s", train_from_settings(spark, settings).run.run_id)


def _retrain(spark: SparkSession, settings: Settings) -> None:
    """Check new data for drift, then retrain the model."""
    log.info(
        "Recorded run %s",
        train_from_settings(spark, settings, check_drift=True).run.run_id,
    )


def _score(spark: SparkSession, settings: Settings, run_id: str | None) -> None:
    """Score a table with a saved model and append the predictions."""
    output = section(settings, "output")
    store = open_store(spark, output.get("store"))
    score_table(
        _load_scorer(spark, settings, run_id),
        _read_source(spark, settings),
        store,
        output.get("table"),
    )


def _score_requests(
    spark: SparkSession, settings: Settings, run_id: str | None
) -> None:
    """Score a table of JSON requests and quarantine the invalid ones."""
    output = section(settings, "output")
    layout = RequestLayout(**section(settings, "requests"))
    store = open_store(spark, output.get("store"))
    tables = (output.get("table"), output.get("rejected_table"))
    score_requests(
        _load_scorer(spark, settings, run_id),
        _read_source(spark, settings),
        layout,
        store,
        *tables,
    )


def _run_alerts(spark: SparkSession, settings: Settings, until: str | None) -> None:
    """Apply threshold rules to label the readings that arrived since the last run."""
    alert_settings = section(settings, "alerts")
    classifier = RuleClassifier(
        require_non_empty(alert_settings.get("rules"), "set of rules")
    )
    arrival_col = require_non_empty(alert_settings.get("arrival"), "arrival column")
    append_new_alerts(
        _read_source(spark, settings),
        arrival_col,
        classifier,
        VersionedTable(spark, alert_settings.get("path")),
        until,
    )


def _run_stream(spark: SparkSession, settings: Settings) -> None:
    """Start a streaming job, or resume it from its checkpoint."""
    await_all(start_stream(spark, settings))


def _explore(spark: SparkSession, settings: Settings) -> None:
    """Filter, average by time grain and export as CSV."""
    export_analysis(_read_source(spark, settings), **section(settings, "explore"))


def _refresh_dashboards(spark: SparkSession, settings: Settings) -> None:
    """Refresh the snapshots of all saved time series charts."""
    options = dict(section(settings, "dashboards"))
    charts = load_charts(read_source(spark, **section(settings, "charts")))
    path, raw_path, key = (
        options.pop(name, None) for name in ("path", "raw_path", "key")
    )
    readings_df = _read_source(spark, settings)
    refresh_dashboards(
        readings_df, charts, snapshots=VersionedTable(spark, path), **options
    )
    if raw_path:
        options["key"] = require_non_empty(key, "key of the readings")
        refresh_raw_charts(
            readings_df, charts, snapshots=VersionedTable(spark, raw_path), **options
        )


def _show_inventory(
    spark: SparkSession, settings: Settings, rows: int | None, output: str | None
) -> None:
    """Show the source's tables, columns and row counts."""
    _write_or_show(
        open_store(spark, section(settings, "source").get("store")).inventory(),
        rows,
        output,
    )


def _show_runs(
    spark: SparkSession,
    settings: Settings,
    metrics: Sequence[str],
    rows: int | None,
    output: str | None,
) -> None:
    """Show the experiment's runs, newest first, with their metrics."""
    history = RunHistory(spark, settings.get("history"))
    runs_df = history.compare(
        require_non_empty(settings.get("experiment"), "experiment's name"), metrics
    )
    _write_or_show(runs_df.drop("steps").orderBy("recency"), rows, output)


def _query(
    spark: SparkSession, name: str, folder: str, rows: int, output: str | None
) -> None:
    """Run a built-in query on a directory of sensor network tables."""
    available_queries = queries.list_queries()
    _write_or_show(
        available_queries[require_one_of(name, available_queries, "query")](
            spark, folder
        ),
        rows,
        output,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sensorloom")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable[..., None], has_settings: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, plugins=[])
        subparser.add_argument(
            "--conf", action="append", default=[], help="a Spark setting, as name=value"
        )
        if has_settings:
            subparser.add_argument("settings", help="a YAML or JSON settings file")
            subparser.add_argument(
                "--plugins",
                nargs="+",
                help="modules that register models or preparations",
            )
        return subparser

    run_parser = add_command("run", _run_pipeline)
    run_parser.add_argument(
        "--start-at",
        type=int,
        help="the step to start at or redo; earlier outputs must be stored",
    )
    run_parser.add_argument("--stop-after", type=int, help="the last step to run")
    preview_parser = add_command("preview", _preview)
    preview_parser.add_argument(
        "--step", type=int, default=1, help="the step's number, from 1"
    )
    preview_parser.add_argument(
        "--order", nargs="+", help="the columns to sort by; by default the first"
    )
    add_command("train", _train)
    add_command("retrain", _retrain)
    for scoring_parser in (
        add_command("score", _score),
        add_command("score-requests", _score_requests),
    ):
        scoring_parser.add_argument(
            "--run-id", help="by default the experiment's newest run"
        )
    add_command("alerts", _run_alerts).add_argument(
        "--until", help="an ISO time; by default everything that has arrived"
    )
    add_command("stream", _run_stream)
    add_command("explore", _explore)
    add_command("dashboards", _refresh_dashboards)
    inventory_parser = add_command("inventory", _show_inventory)
    history_parser = add_command("runs", _show_runs)
    history_parser.add_argument(
        "--metrics", nargs="+", default=["test_accuracy", "test_rmse", "test_r2_score"]
    )
    query_parser = add_command("query", _query, has_settings=False)
    query_parser.add_argument("name", help="such as time_grain_averages")
    query_parser.add_argument("folder", help="the folder with the Parquet tables")
    for pipeline_parser in (run_parser, preview_parser):
        pipeline_parser.add_argument(
            "--run-time", help="the ISO time of a scheduled run; each time has one run"
        )
    for display_parser, default_rows in (
        (preview_parser, None),
        (inventory_parser, None),
        (history_parser, None),
        (query_parser, 20),
    ):
        display_parser.add_argument(
            "--rows", type=int, default=default_rows, help="how many rows to show"
        )
        display_parser.add_argument(
            "--output",
            help="a new folder for the result as Parquet, instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the requested command and return the exit code: 0 on success and 1 on failure."""
    args = vars(_build_parser().parse_args(argv))
    name, action, plugins, conf = (
        args.pop(key) for key in ("command", "action", "plugins", "conf")
    )
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("sensorloom").setLevel(logging.INFO)
        spark = get_session(
            f"sensorloom {name}", dict(setting.split("=", 1) for setting in conf)
        )
    try:
        for module in plugins:
            importlib.import_module(module)
        if "settings" in args:
            args["settings"] = load_settings(spark, args["settings"])
        action(spark, **args)
    except Exception:
        log.exception("The %s command failed", name)
        return 1
    return 0
