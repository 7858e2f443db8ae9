"""Jobs that reuse their own state or output: step reruns, scheduled runs, previews and table overwrites."""

import uuid
from contextlib import suppress
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.numeric import measured
from sensorloom.functions.times import instant
from sensorloom.operators.partitioning import lookup_join
from sensorloom.operators.small_tables import with_totals
from sensorloom.plans.job import load_step, preview_step, run_job
from sensorloom.plans.steps import Job
from sensorloom.plans.training import train_and_save_model
from sensorloom.queries.job_settings import (
    READINGS_QUERY,
    read_job_output,
    sql_source,
    build_training_job,
)
from sensorloom.queries.tables import (
    AIR_PREPARATION,
    MEASURED_AT,
    NEW_DATA_FROM,
    air_readings,
)
from sensorloom.session import run_concurrently
from sensorloom.sources.connect import read_source
from sensorloom.storage import materialize, new_folder_path
from sensorloom.tracking import RunHistory

RUN_TIMES = ["2025-03-29T14:30:00Z", "2025-03-30T14:30:00Z", "2025-03-31T14:30:00Z"]


def _job_number(jobs: list[Job]) -> Column:
    """Return the 1-based position in ``jobs`` of the job that wrote each row."""
    return F.array_position(
        F.lit([job.run.run_id for job in jobs]), F.col("run_id")
    ).cast("int")


def _interrupt_after_save(step_type: str) -> None:
    if step_type == "save":
        raise InterruptedError("Stopped after saving, as a drill")


def redo_changed_step(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full AQI ridge job, then rerun from the changed step with a higher alpha and again with fewer features."""
    source = sql_source(
        folder,
        f"{READINGS_QUERY} WHERE {MEASURED_AT} IS NOT NULL AND abs(aqi) < double('inf')",
    )
    prepare_config = {
        **AIR_PREPARATION,
        "target": "aqi",
        "split": "ordered",
        "correlations": False,
    }
    settings = build_training_job(
        spark,
        "index-attempts",
        source,
        prepare_config,
        {"model": "ridge", "params": {"alpha": 1}},
    )
    settings["state"] = new_folder_path(spark, "job-state")
    _, prepare_step, train_step, *_ = settings["steps"]

    attempts = [run_job(spark, settings)]
    train_step["params"] = {"alpha": 1000}
    attempts.append(run_job(spark, settings, start_at=3))
    prepare_step["features"] = ["pm10", "co2"]
    attempts.append(run_job(spark, settings, start_at=2))
    output_df = read_job_output(spark, settings)
    return output_df.select(
        _job_number(attempts).alias("attempt"), "reading_id", "aqi", "prediction"
    )


def scheduled_retraining_job(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain a 1h PM10 forecast in three daily runs. The second is interrupted after saving and restarted."""
    source = sql_source(folder, READINGS_QUERY, arrival="received_at")
    forecast_config = {"target": "pm10", "horizons": "1h", "series_by": ["station_id"]}
    prepare_config = {**AIR_PREPARATION, **forecast_config, "correlations": False}
    settings = build_training_job(
        spark,
        "daily-dust",
        source,
        prepare_config,
        {"model": "linear"},
        future_rows=False,
    )
    settings["state"] = new_folder_path(spark, "job-state")
    runs = []
    for run_time in RUN_TIMES:
        if run_time == RUN_TIMES[1]:
            with suppress(InterruptedError):
                run_job(
                    spark, settings, run_time=run_time, after_step=_interrupt_after_save
                )
        runs.append(run_job(spark, settings, run_time=run_time))
    output_df = read_job_output(spark, settings).withColumn(
        "prediction", F.col("prediction_1h")
    )
    return output_df.select(
        _job_number(runs).alias("run_number"),
        "reading_id",
        "station_id",
        "split",
        "prediction",
    )


def prediction_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the score step separately and join all AQI predictions to a preview of the latest 20,000 rows."""
    history = RunHistory(spark, new_folder_path(spark, "index-history"))
    training_job = train_and_save_model(
        history,
        "index",
        air_readings(spark, folder),
        "linear",
        target="aqi",
        **AIR_PREPARATION,
    )
    steps = [
        {
            "type": "extract",
            **sql_source(folder, "SELECT * EXCEPT (aqi_level) FROM air_readings"),
        },
        {"type": "score", "run_id": training_job.run.run_id, "drop_target": True},
    ]
    settings = {"experiment": "scoring", "history": history.path, "steps": steps}
    settings["state"] = new_folder_path(spark, "job-state")
    run_job(spark, settings, stop_after=1)
    run_job(spark, settings, start_at=2)

    preview_df = materialize(
        preview_step(spark, settings, 2, [F.desc_nulls_last(MEASURED_AT), "reading_id"])
    )
    preview_exprs = [
        "line_number AS preview_line",
        f"{MEASURED_AT} AS preview_issued",
        "pm10 AS preview_pm10",
    ]
    scored_df = load_step(spark, settings, 2)["rows"].select("reading_id", "prediction")
    joined_df = lookup_join(
        scored_df, preview_df.selectExpr("reading_id", *preview_exprs), ["reading_id"]
    )
    return with_totals(joined_df, preview_df.select("total_rows"))


def replace_saved_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write a Parquet table and a catalog table, overwrite each with its own cleaned rows, append and read back."""
    base_path = new_folder_path(spark, "replaced-tables")
    table_name = f"readings_{uuid.uuid4().hex}"
    stores = {
        "files": {"type": "parquet", "path": f"{base_path}/files"},
        "catalog": {"type": "catalog", "path": base_path},
    }
    readings_df = air_readings(spark, folder)
    is_before_cutoff = F.col("received_at") < instant(NEW_DATA_FROM)

    def clean_readings(df: DataFrame, save_number: int) -> DataFrame:
        valid_df = df.filter(measured("pm10").isNotNull()).select(
            "reading_id", "station_id", MEASURED_AT, "pm10"
        )
        return valid_df.withColumn("save_number", F.lit(save_number))

    def write_and_read_back(store_name: str) -> DataFrame:
        def save(df: DataFrame, **write_options: str) -> None:
            step = {
                "type": "save",
                "store": stores[store_name],
                "table": table_name,
                **write_options,
            }
            run_job(
                spark,
                {
                    "experiment": store_name,
                    "history": f"{base_path}/history",
                    "steps": [step],
                },
                {"rows": df},
            )

        save(readings_df.filter(is_before_cutoff))
        save(
            clean_readings(read_source(spark, stores[store_name], table=table_name), 2),
            mode="replace",
        )
        save(clean_readings(readings_df.filter(~is_before_cutoff), 3))
        output_df = read_source(spark, stores[store_name], table=table_name)
        return output_df.select(
            F.lit(store_name).alias("store"),
            "*",
            F.lit(len(output_df.columns)).alias("n_columns"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, write_and_read_back, list(stores)),
    )
