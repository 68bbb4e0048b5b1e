"""Tests for skew-resistant ordering and joins that spread a large group or hot key across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, row_number, spark_partition_id, when

from cellweek.operators.joins import lookup_join
from cellweek.operators.ordering import (
    forward_fill,
    add_row_numbers,
    add_running_totals,
    get_top_k_per_group,
)
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    get_executed_plan,
    settings,
)


@pytest.fixture(autouse=True)
def many_blocks(spark):
    with settings(
        spark, CLUSTER_LIKE_SETTINGS | {"spark.sql.shuffle.partitions": "12"}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about half the rows share one key and a quarter have a null key."""
    rng = random.Random(3)
    rows = [
        (i, rng.choice(["hot", "hot", None, f"key {i % 50}"]), rng.randint(-5, 9))
        for i in range(4000)
    ]
    return spark.createDataFrame(rows, "id long, key string, amount long")


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_running_totals_match_window_function(skewed):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        F.sum("amount").over(window.orderBy(desc("id"))),
        F.sum("amount").over(window),
    )
    actual_df = add_running_totals(skewed, ["key"], [desc("id")], {"amount": "amount"})
    assert_same_rows(actual_df.collect(), expected_df.collect())
    assert (
        get_max_partition_fraction(actual_df.filter("running_amount IS NOT NULL")) < 0.4
    )


def test_row_numbers_are_consecutive_across_partitions(skewed):
    rows = add_row_numbers(skewed, [desc("amount"), "id"]).collect()
    sorted_rows = sorted(rows, key=lambda row: (-row.amount, row.id))
    assert [row.position for row in sorted_rows] == list(range(1, 4001))


def test_numbering_sorted_rows_adds_no_shuffle_or_sort(skewed):
    plan = get_executed_plan(add_row_numbers(skewed, ["id"])).partition(
        "== Initial Plan =="
    )[0]
    post_scan_plan = plan.partition("FileScan")[0]
    assert (
        "BroadcastHashJoin" in post_scan_plan
        and "Exchange" not in post_scan_plan
        and "Sort" not in post_scan_plan
    )


def test_grouped_row_numbers_match_window_function(skewed):
    expected_df = skewed.select(
        "*", row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    )
    assert_same_rows(
        add_row_numbers(skewed, [desc("id")], groups=["key"]).collect(),
        expected_df.collect(),
    )


def test_forward_fill_spans_all_null_partitions(skewed):
    sparse_df = skewed.withColumn(
        "amount", when(col("id").isin(40, 41, 42, 43, 3000, 3001), col("id"))
    )
    last_non_null = last("amount", True).over(Window.partitionBy("key").orderBy("id"))
    actual_df = forward_fill(sparse_df, ["key"], ["id"], "amount")
    assert_same_rows(
        actual_df.collect(), sparse_df.withColumn("amount", last_non_null).collect()
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_executed_plan(
        get_top_k_per_group(skewed, ["key"], ["id"], 3, "rank")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("key 7", 2), ("unused", 3), (None, 4)], "key string, n int"
    )
    actual_df = lookup_join(
        skewed, lookup_df, ["key"], how, spread_by="id", rows_per_slice=15
    )
    assert_same_rows(actual_df.collect(), skewed.join(lookup_df, "key", how).collect())


def test_salted_join_spreads_hot_and_null_keys(spark, skewed):
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, n int")
    assert get_max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.45
    assert (
        get_max_partition_fraction(
            lookup_join(skewed, lookup_df, ["key"], spread_by="id", rows_per_slice=15)
        )
        < 0.2
    )
