"""Skew-resistant operators match plain windows and joins without sending a hot key to a single partition."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorloom.operators import ordering, partitioning, windows
from sensorloom.operators.ordering import INDEX
from sensorloom.operators.small_tables import collect_small
from tests.support import assert_rows, get_executed_plan, table


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some have a null key."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 1 THEN id % 50 END").alias(
        "key"
    )
    return spark.range(15_000, numPartitions=5).select(
        "id", key, (F.hash("id") % 40).alias("value")
    )


def max_partition_size(df, computed_col: str) -> int:
    """Return the largest partition's row count. Aggregating ``computed_col`` stops Spark from pruning it."""
    sizes_df = df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max(computed_col))
    return max(size for _, size, _ in sizes_df.collect())


def test_with_index_matches_global_row_number(skewed):
    order_by = [F.desc_nulls_last("key"), "value", "id"]
    expected_df = skewed.withColumn(
        INDEX, F.row_number().over(Window.orderBy(*order_by)) - 1
    )
    assert_rows(ordering.with_index(skewed, order_by), expected_df)
    assert ordering.with_index(skewed.limit(0), order_by).count() == 0


def test_detect_hot_keys_flags_only_skewed_keys(skewed):
    assert_rows(
        skewed.filter(partitioning.detect_hot_keys(skewed, ["key"]))
        .select("key")
        .distinct(),
        [(0,)],
    )
    assert partitioning.detect_hot_keys(skewed, ["id"]) is None
    assert partitioning.detect_hot_keys(skewed.limit(0), ["key"]) is None


@pytest.mark.parametrize("hot_key", [0, None])
def test_group_positions_match_window_for_hot_and_regular_keys(
    skewed, many_partitions, hot_key
):
    df = skewed.replace({0: hot_key}, subset="key")
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*",
        F.row_number().over(window.orderBy("value", "id")) - 1,
        F.count("*").over(window),
    )
    positions_df = windows.with_group_positions(df, ["key"], ["value", "id"])
    assert_rows(positions_df, expected_df)
    assert max_partition_size(positions_df, windows.POSITION) < 15_000 / 4


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_selective_lookup_join_filters_most_unmatched_rows_before_shuffle(
    skewed, monkeypatch, how
):
    original_join = partitioning.balanced_join
    shuffled_counts = []

    def spy_join(fact_df, *args):
        shuffled_counts.append(fact_df.count())
        return original_join(fact_df, *args)

    monkeypatch.setattr(partitioning, "balanced_join", spy_join)
    lookup_df = table(
        "id int, note string",
        [(row_id, "x") for row_id in [None, 0, *range(0, 15_000, 30)]],
    )
    joined_df = partitioning.selective_lookup_join(
        skewed, lookup_df, ["id"], how, broadcast_bytes=8192
    )
    assert_rows(joined_df, skewed.join(lookup_df, "id", how))
    assert 500 <= sum(shuffled_counts) < 600


def test_running_totals_accumulate_across_partitions(skewed, many_partitions):
    window = Window.partitionBy("key")
    df = skewed.dropna()
    totals_df = ordering.running_totals(df, ["key"], ["id"], ["value"]).select(
        "id", "value_so_far", "value_total"
    )
    assert_rows(
        totals_df,
        df.select(
            "id", F.sum("value").over(window.orderBy("id")), F.sum("value").over(window)
        ),
    )


def test_first_n_per_group_applies_limit_before_shuffle(skewed):
    top_df = ordering.first_n_per_group(skewed, ["key"], [F.desc("id")], 2, "place")
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert_rows(
        top_df.filter("key = 0").select("id", "place"), [(14_997, 1), (14_994, 2)]
    )


def test_last_per_key_returns_entire_row_including_nulls():
    df = table(
        "key int, version int, value double",
        [(1, 1, 5.0), (1, 2, None), (1, None, 9.0), (None, 1, 3.0)],
    )
    assert_rows(
        ordering.last_per_key(df, ["key"], ["version"], count="n"),
        [(1, 2, None, 3), (None, 1, 3.0, 1)],
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-2, 2), st.integers(0, 40)), min_size=30, max_size=200
    ),
    st.floats(0, 0.999),
)
def test_key_at_rank_is_exact_with_duplicate_keys(keys, quantile):
    df = table(
        "id int, a long, b long", [(row_id, *key) for row_id, key in enumerate(keys)]
    )
    rank = int(len(keys) * quantile)
    assert (
        ordering.key_at_rank(df, ["a", "b"], "id", rank, len(keys), probe_rows=16)
        == sorted(keys)[rank]
    )


def test_key_at_rank_handles_large_table_and_rejects_out_of_range_rank(skewed):
    assert ordering.key_at_rank(
        skewed, [-F.col("id")], "id", 12_000, 15_000, probe_rows=400
    ) == (-2999,)
    with pytest.raises(ValueError, match="no place 15000"):
        ordering.key_at_rank(skewed, ["id"], "id", 15_000, 15_000)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_plain_joins(skewed, how):
    lookup_df = table(
        "key int, name string",
        [(0, "hot"), (0, "twice"), (5, "cold"), (None, "none"), (99, "unused")],
    )
    assert_rows(
        partitioning.balanced_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_lookup_join_broadcasts_small_tables_and_otherwise_salts_hot_keys(
    spark, skewed, many_partitions
):
    lookup_df = spark.range(50).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 100).alias("name")
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        partitioning.lookup_join(skewed, lookup_df, ["key"], broadcast_bytes=10_000)
    )
    shuffled_df = partitioning.lookup_join(
        skewed, lookup_df, ["key"], broadcast_bytes=5_000
    )
    assert "Broadcast" not in get_executed_plan(shuffled_df)
    assert max_partition_size(shuffled_df, "name") < 15_000 / 4


def test_collect_small_raises_when_row_limit_is_exceeded(skewed):
    with pytest.raises(ValueError, match="at most 10 rules"):
        collect_small(skewed, 10, "rules")
