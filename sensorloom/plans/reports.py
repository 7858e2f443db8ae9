"""Reporting jobs: dashboard snapshots, spreadsheet exports and report tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import columns
from sensorloom.functions.times import as_timestamp, format_iso
from sensorloom.operators.charts import Chart, raw_chart_rows, time_chart_rows
from sensorloom.operators.explore import Day, TextFilter, explore
from sensorloom.sources.exports import export_csv
from sensorloom.sources.versioned import VersionedTable
from sensorloom.storage import materialize


def refresh_dashboards(
    readings: DataFrame,
    charts: Sequence[Chart],
    time: str,
    measures: Sequence[str],
    filter_columns: Sequence[str],
    snapshots: VersionedTable,
) -> DataFrame:
    """Overwrite the snapshots of the given charts in a single commit and return the snapshot table."""
    chart_df = time_chart_rows(readings, charts, time, measures, filter_columns)
    snapshots.replace_parts(
        chart_df, F.col("chart_id"), [chart.chart_id for chart in charts]
    )
    return snapshots.read()


def refresh_raw_charts(
    readings: DataFrame,
    charts: Sequence[Chart],
    time: str,
    key: str,
    measures: Sequence[str],
    filter_columns: Sequence[str],
    snapshots: VersionedTable,
) -> DataFrame:
    """Like ``refresh_dashboards``, but for charts of unaggregated readings."""
    chart_df = raw_chart_rows(readings, charts, time, key, measures, filter_columns)
    snapshots.replace_parts(
        chart_df, F.col("chart_id"), [chart.chart_id for chart in charts]
    )
    return snapshots.read()


def export_analysis(
    rows: DataFrame,
    folder: str,
    time: str,
    measures: Sequence[str],
    filters: Sequence[TextFilter] = (),
    start: Day = None,
    end: Day = None,
    grain: str = "day",
) -> DataFrame:
    """Filter and average with ``explore``, write the result as CSV in ascending ``bucket`` order, and return it."""
    analysis_df = explore(rows, time, measures, filters, start, end, grain)
    bucket = format_iso(
        as_timestamp(rows, time) if grain == "raw" else "bucket_start"
    ).alias("bucket")
    export_df = materialize(analysis_df.select(bucket, *columns(measures)))
    export_csv(export_df, folder, ["bucket"])
    return export_df
