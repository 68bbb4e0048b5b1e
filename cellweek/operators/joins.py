"""A many-to-one join that handles key skew by broadcasting or salting."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cellweek.operators.frames import estimate_size_in_bytes

ROWS_PER_SALT_BUCKET = 20_000
MAX_SALT_BUCKETS = 65_536

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 1/50,000 of the rows and is
# joined without salting.
MAX_HOT_KEYS = 50_000


def lookup_join(
    table: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    key_sizes: DataFrame | None = None,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join ``table`` to a lookup with one row per key; ``how`` is inner, left, left_semi or left_anti.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise each hot key's rows
    are salted with a hash of ``spread_by``, and its lookup row is replicated to every salt bucket. Rows
    with a null key match nothing and are also salted. Pass ``key_sizes``, the join keys with a ``count``
    column, to avoid an extra counting pass.
    """
    join_keys = list(join_keys)
    broadcast_threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_size_in_bytes(lookup) <= broadcast_threshold:
        return table.join(broadcast(lookup), join_keys, how)

    if key_sizes is None:
        key_sizes = table.groupBy(*join_keys).count()
    required_buckets = least(ceil(col("count") / rows_per_slice), lit(MAX_SALT_BUCKETS))
    hot_keys = broadcast(
        key_sizes.filter(col("count") > rows_per_slice)
        .orderBy(desc("count"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(*join_keys, required_buckets.alias("_slices"))
    )
    num_buckets = coalesce("_slices", lit(1))
    has_null_key = reduce(or_, (isnull(key) for key in join_keys))
    salted_table = table.join(hot_keys, join_keys, "left").withColumn(
        "_slice",
        pmod(
            xxhash64(spread_by),
            when(has_null_key, MAX_SALT_BUCKETS).otherwise(num_buckets),
        ),
    )
    replicated_lookup = lookup.join(hot_keys, join_keys, "left").withColumn(
        "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    joined = salted_table.drop("_slices").join(
        replicated_lookup.drop("_slices"), [*join_keys, "_slice"], how
    )
    return joined.drop("_slice")
