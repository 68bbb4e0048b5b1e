"""Tests for exact duplicate counting that shuffles full rows only for duplicate candidates."""

from functools import partial
from unittest.mock import patch

import pytest

from cellweek.operators import profiling
from cellweek.plans.profiling import inspect_raw_reports


@pytest.fixture
def mostly_single(spark):
    """Return 5,000 distinct rows plus duplicates: the first 10 occur three times and the next 10 twice."""
    ids_df = spark.range(5000).union(spark.range(20)).union(spark.range(10))
    return ids_df.selectExpr(
        "id AS hash", "if(id % 2 = 0, NULL, sha2(string(id), 512)) AS `a.row`"
    )


def test_prefilter_returns_only_duplicate_candidates(mostly_single):
    candidates = profiling.possible_copies(mostly_single).collect()
    assert sorted(row.hash for row in candidates) == sorted(
        [*range(20), *range(20), *range(10)]
    )


def test_duplicate_counts_are_exact_despite_prefilter_false_positives(mostly_single):
    with patch.object(
        profiling, "possible_copies", partial(profiling.possible_copies, words=1)
    ):
        assert profiling.count_duplicate_rows(mostly_single).collect() == [
            (5030, 5000, 30, 20)
        ]


def test_hash_collisions_are_not_counted_as_duplicates(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), (None, "NA"), ("", None)], "one string, two string"
    )
    assert (
        profiling.possible_copies(profiling.normalize_missing_values(df)).count() == 4
    )
    assert profiling.count_duplicate_rows(df).collect() == [(4, 3, 1, 1)]


def test_raw_profiling_compares_only_duplicate_candidates(spark, small_data):
    with patch.object(
        profiling, "possible_copies", wraps=profiling.possible_copies
    ) as prefilter_spy:
        inspect_raw_reports(spark, small_data)
    (df,) = prefilter_spy.call_args.args
    assert profiling.possible_copies(df).count() < df.count() / 10


def test_hash_aggregation_partitions_scale_with_row_count(mostly_single):
    with patch.object(profiling, "HASHES_PER_TASK", 500):
        for df, num_partitions in (
            (mostly_single, 11),
            (mostly_single.union(mostly_single), 21),
        ):
            plan = (
                profiling.possible_copies(df)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
            assert (
                f", {num_partitions}), REPARTITION_BY_NUM"
                in plan.partition("partial_count")[2]
            )
        assert profiling.count_duplicate_rows(mostly_single).collect() == [
            (5030, 5000, 30, 20)
        ]
