"""Split a corpus into contiguous shards of approximately equal byte size.

Rows are range-partitioned by id. Each partition computes a local prefix sum of row sizes, and only the
partition totals are accumulated globally, which gives every row its exact byte offset in the corpus.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    octet_length,
    spark_partition_id,
    zeroifnull,
)

from cellweek.errors import ValidationError
from cellweek.llm.documents import (
    nest_columns,
    document_key,
    text_or_empty,
    unnest_columns,
)
from cellweek.sources.scratch import materialize


def stored_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for the trailing separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def _with_prefix_sums(sized_df: DataFrame) -> DataFrame:
    """Add the exclusive prefix sums ``bytes_before`` and ``rows_before`` in key order, and ``total_bytes``."""
    # Salt with the source partition id so that skewed keys can be split across partitions.
    ranged_df = sized_df.withColumn("origin", spark_partition_id()).repartitionByRange(
        "key", "origin"
    )
    partitioned_df = materialize(
        ranged_df.withColumn("part", spark_partition_id()).drop("origin")
    )

    preceding_partitions = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = partitioned_df.groupBy("part").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    offsets = partition_totals.select(
        "part",
        zeroifnull(F.sum("bytes").over(preceding_partitions)).alias("bytes_before"),
        zeroifnull(F.sum("rows").over(preceding_partitions)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total_bytes"),
    )
    preceding_rows = (
        Window.partitionBy("part")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Safe to broadcast: the offsets have one row per shuffle partition, regardless of data size.
    return partitioned_df.join(broadcast(offsets), "part").withColumns(
        {
            "bytes_before": col("bytes_before")
            + zeroifnull(F.sum("size").over(preceding_rows)),
            "rows_before": col("rows_before") + count("*").over(preceding_rows),
        }
    )


def assign_shards(
    docs: DataFrame, shard_count: int, *columns: Column | str
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot`` (its zero-based position within the shard).

    Shards are contiguous ranges in doc_id order. The corpus is divided into ``shard_count`` equal byte
    ranges and each row is assigned by its midpoint, so no shard deviates from the target size by more than
    the largest row. ``columns`` selects the columns to keep (default: all); omit the text to shuffle only
    a few numbers per row. Output columns replace existing columns of the same name.

    Null and empty texts have size 1. Texts are never split, so shards may be empty if a text exceeds the
    target size or there are fewer rows than shards. Null ids sort last and ties are broken by text hash.
    Duplicate rows get consecutive positions. Empty input returns no rows.
    """
    if shard_count < 1:
        raise ValidationError("there must be at least one shard")
    sized_df = nest_columns(docs, *columns, key=document_key(), size=stored_size())
    # Range partitioning needs a sampling pass; materializing a narrow projection avoids rescanning the texts.
    cumulative_df = _with_prefix_sums(materialize(sized_df) if columns else sized_df)
    # Decimals keep the product exact where it would overflow a long.
    shard = expr(
        f"int((2 * cast(bytes_before AS decimal(20)) + size) * {shard_count:d} DIV (2 * total_bytes))"
    )
    sharded_df = materialize(
        cumulative_df.select("row", "size", "rows_before", shard.alias("shard"))
    )
    shard_starts = sharded_df.groupBy("shard").agg(
        F.min("rows_before").alias("first_row")
    )
    return unnest_columns(
        sharded_df.join(broadcast(shard_starts), "shard"),
        size=col("size"),
        shard=col("shard"),
        slot=col("rows_before") - col("first_row"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``.

    Multiple tasks can write each shard, so shard size is not limited by the capacity of a single task.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
