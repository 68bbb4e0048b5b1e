"""Single-pass approximate aggregations using fixed-size sketches.

Each input task produces a sketch, and a large table produces too many for one task to merge, so they
are merged in two stages.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    substring_index,
    when,
    xxhash64,
)

from cellweek.functions.aggregates import total
from cellweek.operators.cleaning import coerce_numeric
from cellweek.operators.frames import explode_variants, fill_missing_groups

MERGE_TASKS = 256

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# A KLL sketch of this size has a normalized rank error below 0.0004 with 99% confidence.
KLL_SIZE = 8192


def _group_by_merge_task(table: DataFrame, *groups: str) -> GroupedData:
    merge_bucket = pmod(spark_partition_id(), MERGE_TASKS)
    return table.withColumn("_merger", merge_bucket).groupBy("_merger", *groups)


def approx_percentiles(
    table: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of numeric values in string columns, with a rank error of up to about 0.0004."""
    partial_sketches = _group_by_merge_task(coerce_numeric(table, columns)).agg(
        *(kll_sketch_agg_double(name, KLL_SIZE).alias(name) for name in columns)
    )
    merged = (
        partial_sketches.unpivot([], list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
        .withColumn("value_count", kll_sketch_get_n_double("sketch"))
    )
    fractions = lit([level / 100 for level in percentiles])
    estimates = when(
        col("value_count") > 0, kll_sketch_get_quantile_double("sketch", fractions)
    )
    per_column = merged.select(
        "column_name", "value_count", estimates.alias("estimates")
    )
    per_level = explode_variants(
        {"percentile": level, "estimate": get("estimates", index)}
        for index, level in enumerate(percentiles)
    )
    return (
        fill_missing_groups(per_column, "column_name", columns, ["value_count"])
        .select("*", per_level)
        .select("column_name", "percentile", "value_count", "estimate")
    )


def approx_distinct_counts(incidents: DataFrame) -> DataFrame:
    """Estimate distinct cases, locations and cell-weeks per year; the 'all' row merges the yearly sketches."""
    distinct_keys = {
        "cases": col("report_no"),
        "locations": xxhash64("lat", "lon"),
        "cell_weeks": xxhash64("week_start", "lat_grid", "lon_grid"),
    }
    partial_sketches = _group_by_merge_task(incidents, "year").agg(
        count("*").alias("reports"),
        *(
            hll_sketch_agg(key, HLL_PRECISION).alias(name)
            for name, key in distinct_keys.items()
        ),
    )
    aggregates = [
        total("reports").alias("reports"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_keys
        ),
    ]
    yearly_counts = partial_sketches.groupBy(
        col("year").cast("string").alias("period")
    ).agg(*aggregates)
    return yearly_counts.unionByName(
        partial_sketches.agg(lit("all").alias("period"), *aggregates)
    )


def approx_frequent_locations(
    incidents: DataFrame, share: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Return every (lat, lon) pair with at least ``share`` of the incidents, and none below ``share - error``.

    A frequent-items sketch with capacity m over n rows never undercounts a reported item, and overcounts by
    at most 3.5 n / m.
    """
    capacity = ceil(3.5 / error)
    partial_sketches = _group_by_merge_task(incidents).agg(
        expr(f"approx_top_k_accumulate(concat_ws(',', lat, lon), {capacity})").alias(
            "sketch"
        ),
        count("*").alias("total_reports"),
    )
    # Group by a constant so empty input yields no rows; a global merge of zero sketches would fail.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        F.sum("total_reports").alias("total_reports"),
    )
    max_candidates = ceil(1 / (share - error))
    top_locations = merged.select(
        "total_reports",
        inline(expr(f"approx_top_k_estimate(sketch, {max_candidates})")),
    )
    return top_locations.filter(col("count") / col("total_reports") >= share).select(
        substring_index("item", ",", 1).cast("double").alias("lat"),
        substring_index("item", ",", -1).cast("double").alias("lon"),
        col("count").alias("estimated_reports"),
        "total_reports",
    )
