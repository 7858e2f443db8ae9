"""Deterministic train/test splits, independent of partitioning and row order."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.hashing import uniform
from sensorloom.operators.ordering import key_at_rank
from sensorloom.operators.series import Series
from sensorloom.operators.windows import LENGTH, POSITION, with_group_positions
from sensorloom.preparation import ROW_ID, SPLIT

TRAIN, TEST, LATEST = "train", "test", "latest"


def is_train() -> Column:
    return F.expr(f"{SPLIT} = '{TRAIN}'")


def is_test() -> Column:
    return F.expr(f"{SPLIT} = '{TEST}'")


def _to_fraction(test_share: float) -> Fraction:
    """Convert to an exact fraction (0.2 to 1/5), so floating-point error cannot round a row count up by one."""
    if not 0 <= test_share < 1:
        raise ValueError(
            f"The test share must be at least 0 and below 1, not {test_share}"
        )
    return Fraction(test_share).limit_denominator(10_000)


def split_at_random(df: DataFrame, test_share: float, seed: int) -> DataFrame:
    """Hold out approximately ``test_share`` of the rows, selected by a hash of the row id."""
    is_held_out = uniform(ROW_ID, seed=seed) < float(_to_fraction(test_share))
    return df.withColumn(SPLIT, F.when(is_held_out, TEST).otherwise(TRAIN))


def split_by_position(position: Column, n_usable: Column, test_share: float) -> Column:
    """Mark the last ``test_share`` (rounded up) of a series' first ``n_usable`` rows 'test', and later rows 'latest'."""
    train_share = 1 - _to_fraction(test_share)
    n_train = F.call_function(
        "div", n_usable * train_share.numerator, F.lit(train_share.denominator)
    )
    return (
        F.when(position >= n_usable, LATEST)
        .when(position >= n_train, TEST)
        .otherwise(TRAIN)
    )


def split_chronologically(
    df: DataFrame, series: Series, test_share: float
) -> DataFrame:
    """Hold out the last ``test_share`` (rounded up) of each series. Rows without a timestamp are dropped."""
    timestamped_df = series.timed(df)
    sort_cols = series.order(df)
    if not series.by:
        return timestamped_df.withColumn(
            SPLIT,
            F.when(_is_in_tail(timestamped_df, sort_cols, test_share), TEST).otherwise(
                TRAIN
            ),
        )
    split_expr = split_by_position(F.col(POSITION), F.col(LENGTH), test_share)
    return (
        with_group_positions(timestamped_df, series.by, sort_cols)
        .withColumn(SPLIT, split_expr)
        .drop(POSITION, LENGTH)
    )


def _is_in_tail(df: DataFrame, sort_cols: list[Column], test_share: float) -> Column:
    """Flag the test rows of a single series by comparing with the first held-out sort key, avoiding a global sort."""
    n_rows = df.count()
    n_test = math.ceil(n_rows * _to_fraction(test_share))
    if not n_test:
        return F.lit(False)
    boundary_key = key_at_rank(df, sort_cols, ROW_ID, n_rows - n_test, n_rows)
    at_or_after_boundary = F.lit(True)
    for sort_col, value in zip(reversed(sort_cols), reversed(boundary_key)):
        at_or_after_boundary = (sort_col > value) | (
            (sort_col == value) & at_or_after_boundary
        )
    return at_or_after_boundary
