"""Exploratory analysis queries: averages, dashboards, correlations, previews and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.times import GRAINS
from sensorloom.operators import charts, correlation, display, explore
from sensorloom.operators.alerts import count_labels, load_rule_sets
from sensorloom.operators.ordering import last_per_key
from sensorloom.plans.reports import (
    export_analysis,
    refresh_dashboards,
    refresh_raw_charts,
)
from sensorloom.queries.tables import (
    CHANNELS,
    MEASURED_AT,
    MEASURES,
    POLLUTANTS,
    air_readings,
    read,
    with_station_attributes,
)
from sensorloom.sources.exports import export_correlations, export_csv
from sensorloom.sources.versioned import VersionedTable
from sensorloom.storage import materialize, new_folder_path

CHART_MEASURES = [*MEASURES, "aqi"]
CHART_CATEGORIES = ["district", "site_type", "aqi_level"]
FINE_DUST_COVARIATES = ["pm10", "co2", "temperature", "humidity"]


def _load_readings_with_stations(spark: SparkSession, folder: str) -> DataFrame:
    return with_station_attributes(
        air_readings(spark, folder), folder, "district", "site_type"
    )


def _load_saved_charts(spark: SparkSession, folder: str) -> list[charts.Chart]:
    return charts.load_charts(read(spark, folder, "dashboard_charts"))


def explore_and_export(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate six weeks of pollution at northern roadside stations by day and export it for spreadsheet use."""
    return export_analysis(
        _load_readings_with_stations(spark, folder),
        new_folder_path(spark, "export"),
        MEASURED_AT,
        POLLUTANTS,
        filters=[("district", "north"), ("site_type", "TRAF")],
        start="2025-02-01",
        end="2025-03-15",
        grain="day",
    )


def time_grain_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Average each station's measures by hour, day, week and month, excluding sensor dropouts."""
    measures = ["pm10", "pm2_5", "co2", "humidity"]
    averages = explore.average_by_grains(
        air_readings(spark, folder), MEASURED_AT, measures, GRAINS, ["station_id"]
    )
    return averages.drop("n_readings")


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh every saved time-series chart from all readings and return the stored snapshots."""
    snapshots = VersionedTable(spark, new_folder_path(spark, "chart-snapshots"))
    readings = _load_readings_with_stations(spark, folder)
    specs = _load_saved_charts(spark, folder)
    return refresh_dashboards(
        readings, specs, MEASURED_AT, CHART_MEASURES, CHART_CATEGORIES, snapshots
    )


def raw_chart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh every saved time-series chart of unaggregated readings and return the stored snapshots."""
    snapshots = VersionedTable(spark, new_folder_path(spark, "raw-chart-snapshots"))
    readings = _load_readings_with_stations(spark, folder)
    specs = _load_saved_charts(spark, folder)
    return refresh_raw_charts(
        readings,
        specs,
        MEASURED_AT,
        "reading_id",
        CHART_MEASURES,
        CHART_CATEGORIES,
        snapshots,
    )


def dashboard_latest_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest five points per measure of every saved time-series chart, for a dashboard summary."""
    readings = _load_readings_with_stations(spark, folder)
    specs = _load_saved_charts(spark, folder)
    points = charts.time_chart_rows(
        readings, specs, MEASURED_AT, CHART_MEASURES, CHART_CATEGORIES
    )
    return display.last_n_per_group(points, ["chart_id", "measure"], ["bucket_start"])


def dashboard_pie_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the slice totals for every saved pie or donut chart."""
    readings = _load_readings_with_stations(spark, folder)
    specs = _load_saved_charts(spark, folder)
    return charts.pie_chart_rows(readings, specs, CHART_MEASURES, CHART_CATEGORIES)


def chart_date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each time-series chart's current date range and the number of readings in it."""
    return charts.chart_ranges(
        air_readings(spark, folder), _load_saved_charts(spark, folder), MEASURED_AT
    )


def trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a trend line per station for a scatter plot of PM10 against PM2.5."""
    return explore.trend_lines(
        air_readings(spark, folder), "pm2_5", "pm10", ["station_id"]
    )


def rule_set_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings by station and label for each stored set of threshold rules."""
    rule_sets = load_rule_sets(read(spark, folder, "alert_rules"), CHART_MEASURES)
    return count_labels(air_readings(spark, folder), rule_sets, ["station_id"])


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the detector channels and the alarm, and export them as a square CSV matrix."""
    columns = [*CHANNELS, "cnt", "fire_alarm"]
    correlations = materialize(
        correlation.correlation_matrix(read(spark, folder, "smoke_readings"), columns)
    )
    export_correlations(
        correlations,
        columns,
        f"{new_folder_path(spark, 'correlations')}/correlation_matrix.csv",
    )
    return correlations


def correlation_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate PM2.5 with its covariates, overall and per district."""
    readings = with_station_attributes(air_readings(spark, folder), folder, "district")
    return correlation.heatmap(readings, "pm2_5", FINE_DUST_COVARIATES, "district")


def correlation_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate PM2.5 with PM10 and CO2 across stations for each minute."""
    return correlation.correlate_by(
        air_readings(spark, folder), "pm2_5", ["pm10", "co2"], MEASURED_AT
    )


def hourly_average_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate PM2.5 with its covariates using network-wide hourly averages for February and March."""
    period = {"start": "2025-02-01", "end": "2025-03-31", "grain": "hour"}
    hourly_means = explore.explore(
        air_readings(spark, folder), MEASURED_AT, MEASURES, **period
    )
    wide_df = correlation.correlate(hourly_means, "pm2_5", FINE_DUST_COVARIATES).toDF(
        "n_hours", *FINE_DUST_COVARIATES
    )
    return wide_df.unpivot("n_hours", FINE_DUST_COVARIATES, "target", "r").select(
        "target", "n_hours", "r"
    )


def last_reading_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate resent and corrected readings by station and timestamp, keeping the last one received."""
    key_cols = ["station_id", MEASURED_AT]
    order_cols = ["received_at", "reading_id"]
    readings = (
        air_readings(spark, folder)
        .filter(F.col(MEASURED_AT).isNotNull())
        .select(*key_cols, *order_cols, *MEASURES)
    )
    return last_per_key(readings, key_cols, order_cols, count="n_versions").drop(
        "received_at"
    )


def step_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return an editor preview of the first 5,000 extracted rows, with the total row count."""
    readings = air_readings(spark, folder).withColumnRenamed(MEASURED_AT, "issued")
    preview_df = readings.select("reading_id", "issued", *POLLUTANTS, "aqi_level")
    return display.preview(preview_df, [F.asc_nulls_last("issued"), "reading_id"])


def newest_first_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate all readings, newest first, with 50 rows per page."""
    readings = air_readings(spark, folder).select(
        "reading_id", "station_id", MEASURED_AT
    )
    return display.paginate(readings, [F.desc_nulls_last(MEASURED_AT), "reading_id"])


def station_head_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's first and last five readings as a summary of its chart."""
    readings = air_readings(spark, folder).filter(F.col(MEASURED_AT).isNotNull())
    head_tail = display.head_and_tail(
        readings, ["station_id"], [MEASURED_AT, "reading_id"]
    )
    return head_tail.select(
        "reading_id",
        "station_id",
        "section",
        "line_number",
        "n_readings",
        MEASURED_AT,
        "pm2_5",
    )


def station_report_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Format each station's latest 50 readings for its printed report and export them as CSV."""
    readings = air_readings(spark, folder).filter(F.col(MEASURED_AT).isNotNull())
    latest_df = display.last_n_per_group(
        readings, ["station_id"], [MEASURED_AT, "reading_id"], display.REPORT_ROWS
    )
    enriched_df = with_station_attributes(
        latest_df, folder, "station_name"
    ).withColumnRenamed(MEASURED_AT, "issued")
    report_cols = ["issued", "station_name", "pm10", "pm2_5"]
    formatted_df = display.format_report_cells(enriched_df, report_cols)
    report_df = materialize(
        formatted_df.select("station_id", "line_number", "reading_id", *report_cols)
    )
    export_csv(
        report_df,
        new_folder_path(spark, "station-reports"),
        ["station_id", "line_number"],
    )
    return report_df
