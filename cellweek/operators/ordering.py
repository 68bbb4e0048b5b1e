"""Running totals and row numbers over arbitrarily large groups.

A window function processes an entire group in one task. These operators range-partition the rows into
blocks instead: each block is aggregated independently, and only the block totals are accumulated in order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    last,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cellweek.sources.scratch import materialize

BLOCK_COLUMN = "_block"


def assign_range_blocks(table: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into evenly sized blocks whose IDs follow the sort order.

    The range boundaries are sampled, so materialize the result if more than one plan reads it.
    """
    return table.repartitionByRange(*order).withColumn(
        BLOCK_COLUMN, spark_partition_id()
    )


class _SortedSegments:
    """Sorted rows split into one segment per group and block, with window specs over the segments.

    ``with_ids`` adds an ``_id`` column that is consecutive within each segment.
    """

    def __init__(
        self,
        table: DataFrame,
        groups: Sequence[str],
        order: Sequence[Column | str],
        with_ids: bool = False,
    ):
        blocks = assign_range_blocks(table, [*groups, *order])
        if with_ids:
            blocks = blocks.sortWithinPartitions(*groups, *order).withColumn(
                "_id", monotonically_increasing_id()
            )
        # Use a struct as the join key so that null group values still compare equal.
        self.rows = (
            materialize(blocks)
            .withColumn("_part", struct(*groups, BLOCK_COLUMN))
            .drop(BLOCK_COLUMN)
        )
        self.whole_group = Window.partitionBy(*(f"_part.{name}" for name in groups))
        start = Window.unboundedPreceding
        self.earlier_parts = self.whole_group.orderBy(
            f"_part.{BLOCK_COLUMN}"
        ).rowsBetween(start, -1)
        self.part_so_far = (
            Window.partitionBy("_part").orderBy(*order).rowsBetween(start, 0)
        )


def add_running_totals(
    table: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column | str],
) -> DataFrame:
    """Add each measure's inclusive running sum as ``running_NAME`` and its group total as ``total_NAME``.

    ``order`` must be unique within each group.
    """
    segments = _SortedSegments(table, groups, order)
    segment_totals = segments.rows.groupBy("_part").agg(
        *(F.sum(measures[name]).alias(name) for name in measures)
    )
    offsets = segment_totals.select(
        "_part",
        *(
            F.sum(name).over(segments.earlier_parts).alias(f"running_{name}")
            for name in measures
        ),
        *(
            F.sum(name).over(segments.whole_group).alias(f"total_{name}")
            for name in measures
        ),
    )
    running_totals = {
        f"running_{name}": zeroifnull(f"running_{name}")
        + F.sum(measure).over(segments.part_so_far)
        for name, measure in measures.items()
    }
    return (
        segments.rows.join(offsets, "_part").withColumns(running_totals).drop("_part")
    )


def forward_fill(
    table: DataFrame, groups: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Fill each null in ``column`` with the last preceding non-null value in its group."""
    segments = _SortedSegments(table, groups, order)
    last_values = segments.rows.groupBy("_part").agg(
        max_by(column, when(isnotnull(column), struct(*order))).alias(column)
    )
    previous_values = last_values.select(
        "_part", last(column, True).over(segments.earlier_parts).alias("_carried")
    )
    filled_value = coalesce(last(column, True).over(segments.part_so_far), "_carried")
    return (
        segments.rows.join(previous_values, "_part")
        .withColumn(column, filled_value)
        .drop("_part", "_carried")
    )


def add_row_numbers(
    table: DataFrame,
    order: Sequence[Column | str],
    output_column: str = "position",
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers within each group, or across the whole table.

    The rows are sorted once and shuffled again only if there are too many groups to broadcast.
    """
    segments = _SortedSegments(table, groups, order, with_ids=True)
    segment_sizes = segments.rows.groupBy("_part").agg(
        count("*").alias("rows"), F.min("_id").alias("first_id")
    )
    first_row_number = zeroifnull(F.sum("rows").over(segments.earlier_parts)) + 1
    offsets = segment_sizes.select(
        "_part", (first_row_number - col("first_id")).alias("_shift")
    )
    # Without groups there is one offset per shuffle partition, so broadcasting is safe. With groups,
    # Spark chooses the join strategy from the materialized size.
    with_offsets = segments.rows.join(
        materialize(offsets) if groups else broadcast(offsets), "_part"
    )
    return with_offsets.withColumn(output_column, col("_id") + col("_shift")).drop(
        "_part", "_id", "_shift"
    )


def get_top_k_per_group(
    table: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark applies the window group limit in each task before the shuffle, so even a very large group
    shuffles at most ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return table.withColumn(rank_column, rank).filter(col(rank_column) <= k)
