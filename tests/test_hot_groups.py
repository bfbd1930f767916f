"""Tests for operators that split skewed groups across tasks, compared against standard windows and joins."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyline.operators.history import (
    with_history,
    with_rolling_sum,
    deduplicate_within_groups,
)
from tallyline.operators.lookup import Lookup
from tallyline.operators.ranking import with_rank
from tallyline.scratch import create_small_df
from tallyline.session import BLOCK_ROWS_KEY, BROADCAST_BYTES_KEY, overridden
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which about 75% of the rows have the key `hot`."""
    rng = Random(3)
    keys = rng.choices(["hot", "warm", "cold", "other"], [75, 20, 1, 4], k=2000)
    records = [(key, i * i - 500, rng.randint(0, 9)) for i, key in enumerate(keys)]
    return create_small_df(
        spark,
        rng.sample(records, len(records)),
        "key string, position bigint, value int",
    )


def largest_partition_share(df) -> float:
    partition_sizes = (
        df.select(F.spark_partition_id().alias("partition"), "*")
        .toPandas()["partition"]
        .value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("block_rows", [1, 50, 100_000])
def test_history_matches_window_functions(spark, rows, block_rows):
    window = Window.partitionBy("key").orderBy("position")
    value_col = F.col("value")
    expected_df = rows.select(
        "*", F.sum(value_col).over(window) - value_col, F.lag(value_col).over(window)
    )
    with overridden(spark, {BLOCK_ROWS_KEY: block_rows}):
        result_df = with_history(
            rows.union(rows),
            ["key"],
            ["position"],
            sums={"sum": value_col},
            previous={"last": value_col},
            drop_copies=True,
        )
        assert_rows_equal(result_df, collect_sorted_rows(expected_df))


def test_history_with_max_block_count(spark):
    df = spark.range(25_000).withColumn("key", F.col("id") < 0)
    with overridden(spark, {BLOCK_ROWS_KEY: 1}):
        numbered_df = with_history(df, ["key"], ["id"], sums={"earlier": F.lit(1)})
        assert collect_sorted_rows(
            numbered_df.agg(F.count_if(F.col("earlier") == F.col("id")))
        ) == [(25_000,)]


def test_history_spreads_hot_key_across_partitions(spark, rows):
    with overridden(spark, {BLOCK_ROWS_KEY: 25, **NO_COALESCE_CONF}):
        assert (
            largest_partition_share(
                with_history(rows, ["key"], ["position"], sums={"sum": F.col("value")})
            )
            < 0.3
        )


def test_deduplicating_large_group_keeps_partition_size_bounded(spark):
    ids_df = spark.range(1_200_000).union(spark.range(300_000).selectExpr("7L AS id"))
    with overridden(spark, {"spark.sql.shuffle.partitions": 1}):
        deduplicated_df = deduplicate_within_groups(
            ids_df.withColumn("key", F.col("id") < 0), ["key"], ["id"]
        )
        partition_sizes = [
            size
            for _, size in deduplicated_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 1_200_000 and max(partition_sizes) < 700_000


@pytest.mark.parametrize("block_rows", [2, 7])
def test_rolling_sum_spans_block_boundaries(spark, rows, block_rows):
    window = Window.partitionBy("key").orderBy("position")
    numbered_df = rows.withColumn("number", F.row_number().over(window))
    expected_df = numbered_df.withColumn(
        "recent", F.sum("value").over(window.rowsBetween(-4, 0))
    )
    with overridden(spark, {BLOCK_ROWS_KEY: block_rows}):
        assert_rows_equal(
            with_rolling_sum(numbered_df, ["key"], "number", "value", 5, "recent"),
            collect_sorted_rows(expected_df),
        )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rank_matches_window_function(rows, as_if_huge, keys):
    metrics_df = rows.selectExpr(
        "key", "nullif(value - 3, 4) AS first", "position % 40 AS second"
    )
    window = Window.partitionBy(*keys).orderBy(
        F.desc_nulls_last("first"), F.desc("second")
    )
    expected_df = metrics_df.withColumn("place", F.rank().over(window))
    assert_rows_equal(
        with_rank(metrics_df, keys, ["first", "second"], "place"),
        collect_sorted_rows(expected_df),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, rows, as_if_huge, how):
    lookup_df = create_small_df(
        spark,
        [("hot", 1), ("cold", 2), ("unused", 3), (None, 4)],
        "key string, label int",
    )
    with_nulls_df = rows.withColumn("key", F.nullif("key", F.lit("warm")))
    assert_rows_equal(
        Lookup(lookup_df, ["key"]).join_to(with_nulls_df, how),
        collect_sorted_rows(with_nulls_df.join(lookup_df, "key", how)),
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, rows):
    lookup_df = create_small_df(
        spark, [("hot", "x" * 500), ("cold", "")], "key string, label string"
    )
    with overridden(spark, {BROADCAST_BYTES_KEY: 1000}):
        assert "Exchange hashpartitioning" not in get_physical_plan(
            Lookup(lookup_df, ["key"]).join_to(rows)
        )
    with overridden(
        spark, {BROADCAST_BYTES_KEY: 400, BLOCK_ROWS_KEY: 25, **NO_COALESCE_CONF}
    ):
        joined_df = Lookup(lookup_df, ["key"]).join_to(rows)
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert largest_partition_share(joined_df) < 0.3
