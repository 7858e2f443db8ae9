"""Shared configuration for the built-in jobs."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sensorloom.plans.settings import Settings
from sensorloom.sources.connect import read_source
from sensorloom.storage import new_folder_path

READINGS_QUERY = "SELECT * EXCEPT (attrs) FROM air_readings"
LABELLED_ALARMS_QUERY = (
    "SELECT DISTINCT * FROM smoke_readings WHERE fire_alarm IN (0, 1)"
)


def sql_source(folder: str, query: str, **options: Any) -> dict[str, Any]:
    """Build a source config that runs a SQL query over the Parquet tables in ``folder``."""
    return {"store": {"type": "parquet", "path": folder}, "query": query, **options}


def build_job_with_save(
    spark: SparkSession, name: str, steps: list[Settings], table: str, store_type: str
) -> dict[str, Any]:
    """Build a job config with a save step appended. The run history and output table go to a new directory."""
    job_dir = new_folder_path(spark, name)
    save_step = {
        "type": "save",
        "store": {"type": store_type, "path": f"{job_dir}/tables"},
        "table": table,
    }
    return {
        "experiment": name,
        "history": f"{job_dir}/history",
        "steps": [*steps, save_step],
    }


def build_training_job(
    spark: SparkSession,
    name: str,
    source: Settings | None,
    prepare_config: Settings,
    train_config: Settings,
    store_type: str = "parquet",
    **predict_config: Any,
) -> dict[str, Any]:
    """Build a job config with extract, prepare, train, predict and save steps.

    Without a ``source``, the extract step is omitted and the input rows must be supplied at run time.
    """
    steps = [{"type": "extract", **source}] if source else []
    steps += [
        {"type": "prepare", **prepare_config},
        {"type": "train", **train_config},
        {"type": "predict", **predict_config},
    ]
    return build_job_with_save(spark, name, steps, "predictions", store_type)


def read_job_output(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the table written by a job's final save step."""
    save_step = settings["steps"][-1]
    return read_source(spark, save_step["store"], table=save_step["table"])
