"""Reports on training run history and logged metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.numeric import is_finite
from sensorloom.operators.ordering import last_per_key
from sensorloom.operators.windows import LENGTH, POSITION, with_group_positions


def latest_runs(runs_df: DataFrame, experiment_col: str = "experiment_id") -> DataFrame:
    """Return each experiment's latest run with ``model_uri`` and ``n_runs``, breaking ties by lowest ``run_id``."""
    sort_key = F.struct(-F.unix_micros("start_time"), "run_id")
    run_struct = F.struct(*[name for name in runs_df.columns if name != experiment_col])
    latest_df = runs_df.groupBy(experiment_col).agg(
        F.min_by(run_struct, sort_key).alias("run"), F.count("*").alias("n_runs")
    )
    model_uri = F.concat(F.lit("runs:/"), F.col("run.run_id"), F.lit("/model"))
    return latest_df.select(
        experiment_col, "run.*", model_uri.alias("model_uri"), "n_runs"
    )


def final_metrics(metrics_df: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Pivot the last finite value of each metric in ``metric_names`` into a column, with one row per run.

    ``n_metrics`` counts all of the run's metrics that have a finite value.
    """
    finite_df = metrics_df.filter(is_finite("metric_value"))
    latest_df = last_per_key(
        finite_df,
        ["run_id", "metric_name"],
        ["metric_step", "logged_ms", "metric_value"],
    )
    metric_cols = [
        F.max(F.when(F.col("metric_name") == name, F.col("metric_value"))).alias(name)
        for name in metric_names
    ]
    return latest_df.groupBy("run_id").agg(
        F.count("*").alias("n_metrics"), *metric_cols
    )


def compare_runs(
    runs_df: DataFrame,
    metrics_df: DataFrame,
    metric_names: Sequence[str],
    experiment_col: str = "experiment_id",
) -> DataFrame:
    """Return every run with its final metrics and its ``recency`` rank within the experiment (1 is the latest)."""
    indexed_df = with_group_positions(
        runs_df, [experiment_col], [F.desc("start_time"), "run_id"]
    )
    ranked_df = indexed_df.withColumn("recency", F.col(POSITION) + 1).drop(
        POSITION, LENGTH
    )
    defaults = {
        name: "" for name in ("run_name", "model_name") if name in runs_df.columns
    }
    return ranked_df.join(
        final_metrics(metrics_df, metric_names), "run_id", "left"
    ).fillna({"n_metrics": 0, **defaults})


def step_summary(
    runs_df: DataFrame, experiment_col: str = "experiment_id"
) -> DataFrame:
    """Count the planned, executed and failed job steps per experiment, and compute the success percentage."""
    outcomes = F.coalesce(F.col("steps.outcome"), F.array())
    counts_df = runs_df.groupBy(experiment_col).agg(
        F.count("*").alias("n_runs"),
        F.sum(F.size(outcomes)).alias("total_steps"),
        F.sum(F.size(F.array_compact(outcomes))).alias("executed_steps"),
        F.sum(F.size(F.filter(outcomes, lambda outcome: outcome == "failed"))).alias(
            "failed_steps"
        ),
    )
    success_pct = F.try_divide(
        100.0 * (F.col("executed_steps") - F.col("failed_steps")), F.col("total_steps")
    )
    return counts_df.withColumn("success_pct", F.coalesce(success_pct, F.lit(0.0)))
