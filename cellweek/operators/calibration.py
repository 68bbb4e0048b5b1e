"""Probability calibration: reliability tables and isotonic regression."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from cellweek.functions.kernels import pool_adjacent_violators
from cellweek.operators.ordering import BLOCK_COLUMN, forward_fill, assign_range_blocks
from cellweek.sources.scratch import materialize

# Number of adjacent blocks whose pools one task merges at each level of the isotonic fit.
MERGE_WIDTH = 64


def calibration_table(
    scored_df: DataFrame, group_columns: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compare mean probability with observed rate in right-closed bins, including empty bins."""
    bin_index = sum(
        (col("probability") > edge / num_bins).cast("int")
        for edge in range(1, num_bins)
    )
    per_bin_df = scored_df.groupBy(*group_columns, lit(bin_index + 1).alias("bin")).agg(
        count("*").alias("row_count"),
        avg("probability").alias("mean_probability"),
        avg("actual").alias("observed_rate"),
    )
    abs_error = F.abs(col("mean_probability") - col("observed_rate"))
    bin_entry = struct("bin", struct("row_count", "mean_probability", "observed_rate"))
    per_model_df = per_bin_df.groupBy(*group_columns).agg(
        map_from_entries(collect_list(bin_entry)).alias("filled"),
        (F.sum(abs_error * col("row_count")) / F.sum("row_count")).alias(
            "calibration_error"
        ),
    )
    bin_stats = try_element_at("filled", "bin")
    return per_model_df.withColumn(
        "bin", explode(sequence(lit(1), lit(num_bins)))
    ).select(
        *group_columns,
        "bin",
        zeroifnull(bin_stats["row_count"]).alias("row_count"),
        bin_stats["mean_probability"].alias("mean_probability"),
        bin_stats["observed_rate"].alias("observed_rate"),
        "calibration_error",
    )


def count_by_score(scored_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Count rows and positives per group and distinct probability."""
    return scored_df.groupBy(*group_columns, "probability").agg(
        count("*").alias("row_count"), F.sum("actual").alias("positives")
    )


def fit_isotonic(
    counts_df: DataFrame, group_columns: Sequence[str], merge_width: int = MERGE_WIDTH
) -> DataFrame:
    """Fit an exact isotonic regression to the output of ``count_by_score``.

    The result is a step function: each step starts at ``probability`` and has the value ``calibrated``.

    Adjacent violators can be pooled in any order with the same result, so each Arrow batch of sorted
    scores is pooled independently and the few remaining pools are merged by a tree reduction over
    adjacent blocks. Increasing rates over n rows allow only about n^(2/3) pools.
    """
    group_columns = list(group_columns)
    sort_keys = [*group_columns, "probability"]

    def pool_violators(pdf: pd.DataFrame) -> pd.DataFrame:
        row_counts = pdf["row_count"].to_numpy()
        positives = pdf["positives"].to_numpy()
        pool_starts = pool_adjacent_violators(
            row_counts, positives, ~pdf.duplicated(group_columns).to_numpy()
        )
        return pdf.iloc[pool_starts].assign(
            row_count=np.add.reduceat(row_counts, pool_starts),
            positives=np.add.reduceat(positives, pool_starts),
        )

    def pool_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (pool_violators(batch) for batch in batches if len(batch))

    def sort_and_pool(pdf: pd.DataFrame) -> pd.DataFrame:
        return pool_violators(pdf.sort_values("probability"))

    blocks_df = assign_range_blocks(counts_df, sort_keys).sortWithinPartitions(
        *sort_keys
    )
    pools_df = materialize(blocks_df.mapInPandas(pool_batches, blocks_df.schema))
    max_block_id = pools_df.agg(zeroifnull(F.max(BLOCK_COLUMN))).first()[0]
    while True:
        regrouped_df = pools_df.withColumn(
            BLOCK_COLUMN, floor(col(BLOCK_COLUMN) / merge_width)
        )
        pools_df = regrouped_df.groupBy(*group_columns, BLOCK_COLUMN).applyInPandas(
            sort_and_pool, regrouped_df.schema
        )
        max_block_id //= merge_width
        if max_block_id == 0:
            return pools_df.select(
                *sort_keys, expr("positives / row_count AS calibrated")
            )


def apply_calibration(
    scored_df: DataFrame, steps_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Add a ``calibrated`` column to seen or unseen scores, using the steps from ``fit_isotonic``.

    Scores below a model's first step get that step's value. Scores from unknown models get null.
    """
    lower_bounds_df = steps_df.groupBy(*group_columns).agg(
        F.min("calibrated").alias("calibrated")
    )
    breakpoints_df = steps_df.unionByName(
        lower_bounds_df.withColumn("probability", lit(float("-inf")))
    )
    # Steps have a null salt, so they sort before equal scores. The salt lets tied scores span partitions.
    salted_df = scored_df.withColumn("_spread", xxhash64(*scored_df.columns))
    combined_df = salted_df.unionByName(breakpoints_df, allowMissingColumns=True)
    filled_df = forward_fill(
        combined_df, group_columns, ["probability", "_spread"], "calibrated"
    )
    return filled_df.where(isnotnull("_spread")).select(
        *scored_df.columns, "calibrated"
    )
