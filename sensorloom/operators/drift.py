"""Detect distribution drift between a model's training data and new data."""

import datetime as dt
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import columns
from sensorloom.functions.numeric import finite, sql_double
from sensorloom.functions.times import as_timestamp, bucket_start, instant, utc_date
from sensorloom.operators.ordering import running_totals
from sensorloom.operators.small_tables import collect_small, small_table
from sensorloom.storage import materialize

KS_DRIFT_THRESHOLD = 0.1
PSI_DRIFT_THRESHOLD = 0.2
PSI_BUCKETS = 10
PSI_MIN_PROPORTION = 0.0001

TimestampLike = str | dt.datetime

# Scan both samples' quantiles in ascending order and track the largest difference in cumulative counts.
# The difference is evaluated only between distinct values.
_MAX_CDF_DIFF_SQL = """
aggregate(
    sort_array(concat(
        transform(old.quantiles, value -> struct(value AS value, 1 AS step)),
        transform(new.quantiles, value -> struct(value AS value, -1 AS step))
    )),
    struct(double('-inf') AS value, 0 AS lead, 0 AS widest),
    (seen, next) -> struct(
        next.value AS value,
        seen.lead + next.step AS lead,
        if(next.value > seen.value, greatest(seen.widest, abs(seen.lead)), seen.widest) AS widest
    ),
    seen -> seen.widest
)"""


def _select_measure_values(
    df: DataFrame,
    time_col: str,
    measures: Sequence[str],
    cutoff: TimestampLike,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select rows with a timestamp, adding an ``is_new`` flag and an array of finite ``values`` in measure order."""
    timestamp = as_timestamp(df, time_col)
    is_new = (timestamp >= instant(cutoff)).alias("is_new")
    values = F.array(*map(finite, measures)).alias("values")
    return df.filter(timestamp.isNotNull()).select(
        *columns(by), timestamp.alias("time"), is_new, values
    )


def _unpivot_measures(
    df: DataFrame, time_col: str, measures: Sequence[str], cutoff: TimestampLike
) -> DataFrame:
    """Unpivot to one row per finite ``value``. ``measure`` is a list index until ``_with_measure_names`` is applied."""
    exploded_values = F.posexplode("values").alias("measure", "value")
    return (
        _select_measure_values(df, time_col, measures, cutoff)
        .select("time", "is_new", exploded_values)
        .dropna(subset="value")
    )


def _with_measure_names(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return df.withColumn("measure", F.get(F.lit(list(measures)), "measure"))


def ks_distances(
    df: DataFrame, time_col: str, measures: Sequence[str], cutoff: TimestampLike
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance ``ks`` for each ``measure``.

    Compares values before ``cutoff`` with values at or after it. If either sample is empty, ``ks`` is null and
    ``drifted`` is false. Only distinct values are sorted.
    """
    grouped = _unpivot_measures(df, time_col, measures, cutoff).groupBy(
        "measure", "value"
    )
    counts_df = grouped.agg(
        F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new")
    )
    cumulative_df = running_totals(counts_df, ["measure"], ["value"], ["old", "new"])
    cdf_diff = F.abs(
        F.try_divide("old_so_far", "old_total")
        - F.try_divide("new_so_far", "new_total")
    )
    placeholders = [(index, None) for index in range(len(measures))]
    diffs_df = small_table(
        df.sparkSession, placeholders, "measure int, gap double"
    ).union(cumulative_df.select("measure", cdf_diff))
    ks_df = _with_measure_names(
        diffs_df.groupBy("measure").agg(F.max("gap").alias("ks")), measures
    )
    return ks_df.withColumn(
        "drifted", F.coalesce(F.col("ks") > KS_DRIFT_THRESHOLD, F.lit(False))
    )


def approximate_ks_distances(
    df: DataFrame,
    time_col: str,
    measures: Sequence[str],
    cutoff: TimestampLike,
    by: Sequence[str],
    n_quantiles: int = 100,
) -> DataFrame:
    """Return ``n_old``, ``n_new`` and an approximate ``ks`` for each group and measure with values in both samples.

    The error is at most 1.2 / ``n_quantiles``. A mergeable sketch reduces each sample to evenly spaced quantiles,
    so one pass is enough and shuffle size does not grow with group size.
    """
    percentiles = ", ".join(
        sql_double((index + 0.5) / n_quantiles) for index in range(n_quantiles)
    )
    sketch_exprs = [
        f"struct(count({value}) AS n, percentile_approx({value}, array({percentiles}), {10 * n_quantiles}) AS quantiles)"
        for value in (f"values[{index}]" for index in range(len(measures)))
    ]
    keys = columns(by)
    sketches_df = (
        _select_measure_values(df, time_col, measures, cutoff, by)
        .groupBy(*keys, "is_new")
        .agg(F.array(*map(F.expr, sketch_exprs)).alias("sketches"))
        .select(*keys, "is_new", F.posexplode("sketches").alias("measure", "sketch"))
    )
    paired_df = sketches_df.groupBy(*keys, "measure").agg(
        F.expr("max(sketch) FILTER (WHERE NOT is_new) AS old"),
        F.expr("max(sketch) FILTER (WHERE is_new) AS new"),
    )
    output_exprs = [
        "old.n AS n_old",
        "new.n AS n_new",
        f"{_MAX_CDF_DIFF_SQL} / {n_quantiles} AS ks",
    ]
    return _with_measure_names(
        paired_df.filter("old.n > 0 AND new.n > 0").select(
            *keys, "measure", *map(F.expr, output_exprs)
        ),
        measures,
    )


def _bucket_edges(baseline_df: DataFrame, n_measures: int) -> dict[int, list[float]]:
    """Compute the nine exact decile edges of each measure. A frequent value can produce duplicate edges."""
    counts_df = baseline_df.groupBy("measure", "value").agg(F.count("*").alias("n"))
    decile_sql, prev_decile_sql = (
        f"least(({rank}) * {PSI_BUCKETS} div n_total, {PSI_BUCKETS - 1})"
        for rank in ("n_so_far", "n_so_far - n")
    )
    cumulative_df = running_totals(counts_df, ["measure"], ["value"], ["n"])
    deciles_df = cumulative_df.selectExpr(
        "measure", "value", f"{decile_sql} - {prev_decile_sql} AS times"
    ).filter("times > 0")
    edges = defaultdict(list)
    for measure, value, n_repeats in collect_small(
        deciles_df, n_measures * PSI_BUCKETS, "deciles"
    ):
        edges[measure] += [value] * n_repeats
    return edges


def _bucket_number(edges: dict[int, list[float]]) -> Column:
    """Return the bucket index: the number of edges strictly below ``value``, or null if the measure has no baseline."""
    cases = []
    for measure, measure_edges in edges.items():
        bucket_sql = " + ".join(
            f"int(value > {sql_double(edge)})" for edge in measure_edges
        )
        cases.append(f"WHEN {measure} THEN {bucket_sql}")
    return F.expr(f"CASE measure {' '.join(cases)} END" if cases else "int(NULL)")


def weekly_stability(
    df: DataFrame, time_col: str, measures: Sequence[str], cutoff: TimestampLike
) -> DataFrame:
    """Compare each week from ``cutoff`` onwards with the baseline of all data before ``cutoff``, per measure.

    Returns the count, mean and population standard deviation of both periods, and the population stability index
    ``psi`` over the baseline's decile buckets.
    """
    observations_df = _unpivot_measures(df, time_col, measures, cutoff)
    edges = _bucket_edges(observations_df.filter("NOT is_new"), len(measures))
    week_start = F.when(F.col("is_new"), utc_date(bucket_start("time", "week"))).alias(
        "week_start"
    )
    min_proportion = sql_double(PSI_MIN_PROPORTION)
    proportions = [
        f"greatest(count_if(bucket = {bucket}) / count(*), {min_proportion})"
        for bucket in range(PSI_BUCKETS)
    ]
    stats_df = materialize(
        observations_df.withColumn("bucket", _bucket_number(edges))
        .groupBy("measure", week_start)
        .agg(
            F.count("*"),
            F.avg("value"),
            F.stddev_pop("value"),
            F.array(*map(F.expr, proportions)).alias("shares"),
        )
    )

    is_baseline = F.col("week_start").isNull()
    baseline_df = (
        stats_df.filter(is_baseline)
        .drop("week_start")
        .toDF("measure", "n_base", "mean_base", "std_base", "p")
    )
    weekly_df = stats_df.filter(~is_baseline).toDF(
        "measure", "week_start", "n_week", "mean_week", "std_week", "q"
    )
    psi_terms = F.zip_with("p", "q", lambda p, q: (q - p) * F.log(q / p))
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    stat_cols = [
        f"{name}_{period}"
        for name in ("n", "mean", "std")
        for period in ("base", "week")
    ]
    psi_df = weekly_df.join(baseline_df, "measure").select(
        "measure", "week_start", *stat_cols, psi.alias("psi")
    )
    return _with_measure_names(psi_df, measures).withColumn(
        "drifted", F.col("psi") > PSI_DRIFT_THRESHOLD
    )
