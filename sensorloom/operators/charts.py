"""Refresh saved dashboard charts over the full dataset.

Readings are scanned once and pre-aggregated by hour and filter column, regardless of the number of charts. Each
chart is then derived from that small aggregate. Charts of raw readings also share a single scan.
"""

import calendar
import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import column, columns
from sensorloom.functions.numeric import finite_or_zero
from sensorloom.functions.text import to_display_string
from sensorloom.functions.times import (
    GRAINS,
    as_timestamp,
    bucket_start,
    instant,
    get_max_timestamp,
)
from sensorloom.operators.display import to_json_safe_number
from sensorloom.operators.explore import (
    GrainAverage,
    TextFilter,
    matches_filters,
    within_dates,
)
from sensorloom.operators.ordering import running_totals
from sensorloom.operators.small_tables import collect_small
from sensorloom.storage import materialize

log = logging.getLogger(__name__)

MAX_CHARTS = 5000
PIE_TYPES = ("pie", "donut")
EXTEND_THRESHOLD = dt.timedelta(seconds=60)

_RANGE_FIELDS = (
    "chart_id bigint, origin string, start_date date, end_date date, n_readings bigint"
)
_POINT_FIELDS = "measure string, point_value double"


@dataclass(frozen=True)
class DateRange:
    """A chart's date range. ``origin`` is 'default', 'saved' or 'extended'; a bound of None means unbounded."""

    origin: str
    start: dt.date | None
    end: dt.date | None


@dataclass(frozen=True)
class Chart:
    """A chart's saved settings. These are unvalidated user input and may reference columns that do not exist."""

    chart_id: int
    dashboard_id: int
    chart_type: str
    x_axis: str | None
    y_axes: Sequence[str | None] = ()
    filters: Sequence[TextFilter] = ()
    range_start: dt.date | None = None
    range_end: dt.date | None = None
    grain: str | None = None

    def passes(self, filter_cols: Sequence[str]) -> Column:
        """Build a predicate from the chart's filters on ``filter_cols``. Filters on other columns are ignored."""
        return matches_filters(
            (name, text) for name, text in self.filters if name in filter_cols
        )

    def live_range(self, latest_ts: dt.datetime | None) -> DateRange:
        """Return the saved range, extended to cover newer data, or the last month of data if no range is saved."""
        if self.range_start is None and self.range_end is None:
            return DateRange(
                "default",
                latest_ts and _month_before(latest_ts.date()),
                latest_ts and latest_ts.date(),
            )
        if (
            latest_ts
            and self.range_end
            and latest_ts - instant(self.range_end) > EXTEND_THRESHOLD
        ):
            return DateRange("extended", self.range_start, latest_ts.date())
        return DateRange("saved", self.range_start, self.range_end)


def _month_before(day: dt.date) -> dt.date:
    year, month = (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def load_charts(charts_df: DataFrame) -> list[Chart]:
    """Load charts from a table of saved chart settings."""
    return [
        Chart(
            row.chart_id,
            row.dashboard_id,
            row.chart_type,
            row.x_axis_col,
            row.y_axis_cols or (),
            [(entry["col"], entry["val"]) for entry in row.text_filters or () if entry],
            row.range_start,
            row.range_end,
            row.time_grain,
        )
        for row in collect_small(charts_df, MAX_CHARTS, "saved charts")
    ]


def _explode_chart_entries(entries: Sequence[Column], fields: str) -> Column:
    """Explode the non-null entries into one row each."""
    return F.inline(F.array_compact(F.array(*entries).cast(f"array<struct<{fields}>>")))


def chart_ranges(
    readings: DataFrame, charts: Sequence[Chart], time_col: str
) -> DataFrame:
    """Return the effective date range, its origin and its reading count for each chart over ``time_col``."""
    timestamp = as_timestamp(readings, time_col)
    per_day = readings.groupBy(bucket_start(timestamp, "day").alias("day"))
    daily_df = materialize(
        per_day.agg(F.count("*").alias("count"), F.max(timestamp).alias("newest"))
    )
    latest_ts = get_max_timestamp(daily_df, "newest")
    ranges = {
        chart.chart_id: chart.live_range(latest_ts)
        for chart in charts
        if chart.x_axis == time_col
    }

    def build_entry(chart_id: int, date_range: DateRange) -> Column:
        n_readings = F.sum(
            F.when(
                within_dates(F.col("day"), date_range.start, date_range.end),
                F.col("count"),
            )
        )
        range_cols = map(
            F.lit, (chart_id, date_range.origin, date_range.start, date_range.end)
        )
        return F.struct(*range_cols, F.coalesce(n_readings, F.lit(0))).cast(
            f"struct<{_RANGE_FIELDS}>"
        )

    entries = F.array(
        *[build_entry(chart_id, date_range) for chart_id, date_range in ranges.items()]
    )
    counts_df = daily_df.agg(
        entries.cast(f"array<struct<{_RANGE_FIELDS}>>").alias("charts")
    )
    return counts_df.select(F.inline("charts"))


def filter_time_charts(charts: Sequence[Chart], time_col: str) -> list[Chart]:
    """Return the charts that average over ``time_col``. Unsupported grains are logged and skipped without failing."""
    time_charts = [chart for chart in charts if chart.x_axis == time_col]
    for chart in time_charts:
        if chart.grain not in GRAINS:
            log.info(
                "Chart %s has time grain %r and is not averaged",
                chart.chart_id,
                chart.grain,
            )
    return [chart for chart in time_charts if chart.grain in GRAINS]


def time_chart_rows(
    readings: DataFrame,
    charts: Sequence[Chart],
    time_col: str,
    measures: Sequence[str],
    filter_cols: Sequence[str],
) -> DataFrame:
    """Return ``mean_value`` per chart, bucket and measure. End dates are ignored so that dashboards show new data."""
    charts = filter_time_charts(charts, time_col)
    aggregator = GrainAverage(
        [name for name in measures if any(name in chart.y_axes for chart in charts)]
    )
    hourly_df = materialize(aggregator.start(readings, time_col, "hour", filter_cols))
    latest_ts = get_max_timestamp(hourly_df, "bucket_start")

    def build_entry(chart: Chart) -> Column:
        predicate = chart.passes(filter_cols) & within_dates(
            F.col("bucket_start"), chart.live_range(latest_ts).start
        )
        chart_measures = F.lit(
            [name for name in measures if name in chart.y_axes]
        ).cast("array<string>")
        ids = F.lit(chart.chart_id).cast("bigint"), F.lit(chart.dashboard_id).cast(
            "bigint"
        )
        return F.when(
            predicate,
            F.struct(*ids, chart_measures, bucket_start("bucket_start", chart.grain)),
        )

    fields = "chart_id bigint, dashboard_id bigint, wanted array<string>, bucket_start timestamp"
    exploded_df = hourly_df.select(
        *columns(aggregator.amounts),
        _explode_chart_entries([build_entry(chart) for chart in charts], fields),
    )
    means = aggregator.finish(
        aggregator.merge(
            exploded_df, ["chart_id", "dashboard_id", "wanted", "bucket_start"]
        )
    )
    mean_by_measure = F.create_map(
        *[expr for name in aggregator.measures for expr in (F.lit(name), column(name))]
    )
    return means.withColumn("measure", F.explode("wanted")).select(
        "chart_id",
        "bucket_start",
        "measure",
        "dashboard_id",
        mean_by_measure.cast("map<string, double>")[F.col("measure")].alias(
            "mean_value"
        ),
    )


def raw_chart_rows(
    readings: DataFrame,
    charts: Sequence[Chart],
    time_col: str,
    key_col: str,
    measures: Sequence[str],
    filter_cols: Sequence[str],
) -> DataFrame:
    """Return ``point_value`` per reading and measure for each time chart whose grain is 'raw' or unset.

    ``point_number`` starts at 1 for each chart, ordered by time and then by the unique ``key_col``. Numbering is
    range-partitioned so that a large chart does not run in one task. As in ``time_chart_rows``, end dates are ignored.
    """
    charts = [
        chart
        for chart in charts
        if chart.x_axis == time_col and chart.chart_type not in PIE_TYPES
    ]
    charts = [
        chart
        for chart in charts
        if chart.grain in ("raw", None) and set(measures) & set(chart.y_axes)
    ]
    latest_ts = get_max_timestamp(readings, time_col)

    def build_entry(chart: Chart) -> Column:
        predicate = chart.passes(filter_cols) & within_dates(
            as_timestamp(readings, time_col), chart.live_range(latest_ts).start
        )
        points = [
            F.struct(F.lit(name), to_json_safe_number(name))
            for name in measures
            if name in chart.y_axes
        ]
        points_array = F.array(
            *[point.cast(f"struct<{_POINT_FIELDS}>") for point in points]
        )
        return F.when(
            predicate, F.struct(F.lit(chart.chart_id).cast("bigint"), points_array)
        )

    entries = _explode_chart_entries(
        [build_entry(chart) for chart in charts],
        f"chart_id bigint, points array<struct<{_POINT_FIELDS}>>",
    )
    exploded_df = readings.filter(column(time_col).isNotNull()).select(
        *columns([key_col, time_col]), F.lit(1).alias("_readings"), entries
    )
    numbered_df = running_totals(
        exploded_df, ["chart_id"], [time_col, key_col], ["_readings"]
    ).select("*", F.inline("points"))
    point_number = F.col("_readings_so_far").alias("point_number")
    return numbered_df.select(
        "chart_id",
        column(key_col),
        "measure",
        column(time_col),
        point_number,
        "point_value",
    )


def pie_chart_rows(
    readings: DataFrame,
    charts: Sequence[Chart],
    measures: Sequence[str],
    category_cols: Sequence[str],
) -> DataFrame:
    """Return the filtered row count and the sum of the first measure for each pie or donut chart and category."""
    pie_charts = [
        chart
        for chart in charts
        if chart.chart_type in PIE_TYPES and chart.x_axis in category_cols
    ]
    sum_cols = [
        name
        for name in measures
        if any(name in chart.y_axes[:1] for chart in pie_charts)
    ]
    summary = readings.groupBy(*columns(category_cols)).agg(
        F.count("*").alias("n_readings"),
        *[F.sum(finite_or_zero(name)).alias(name) for name in sum_cols],
    )

    def build_entry(chart: Chart) -> Column:
        measure = next(iter(chart.y_axes), None)
        total = column(measure) if measure in sum_cols else F.lit(None).cast("double")
        slice_ = F.struct(
            F.lit(chart.chart_id).cast("bigint"),
            to_display_string(chart.x_axis),
            total.alias("total"),
        )
        return F.when(chart.passes(category_cols), slice_)

    slices = _explode_chart_entries(
        [build_entry(chart) for chart in pie_charts],
        "chart_id bigint, category string, total double",
    )
    return (
        summary.select("n_readings", slices)
        .groupBy("chart_id", "category")
        .agg(F.sum("n_readings").alias("n_readings"), F.sum("total").alias("total"))
    )
