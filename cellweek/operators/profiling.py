"""Exact data profiling for raw tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    broadcast,
    ceil,
    count,
    count_if,
    datediff,
    expr,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    nanvl,
    percentile,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cellweek.functions.aggregates import max_by_weight, total
from cellweek.functions.text import (
    MISSING_TOKENS,
    is_missing,
    null_if_missing,
    quoted,
    to_number,
)
from cellweek.operators.cleaning import parse_event_time
from cellweek.operators.frames import (
    evaluate_once,
    explode_variants,
    scalar_aggregate,
    union_tables,
    fill_missing_groups,
)
from cellweek.operators.ordering import add_running_totals

# The duplicate-row bitmap is broadcast, so it is capped at this many 64-bit words regardless of table size.
DUPLICATE_FILTER_WORDS = 2**19

# Nearly all hashes are unique, so an aggregation task holds about one entry per input row.
HASHES_PER_TASK = 500_000


def normalize_missing_values(table: DataFrame) -> DataFrame:
    """Replace missing-value tokens and NaN with null in every column."""
    # With IN lists, the generated code for a dozen columns is too large for the JVM to compile.
    tokens = lit(list(MISSING_TOKENS))
    string_columns = {name: F.col(quoted(name)) for name in get_string_columns(table)}
    string_columns = {
        name: when(~array_contains(tokens, col), col)
        for name, col in string_columns.items()
    }
    float_columns = {
        name: nanvl(quoted(name), lit(None))
        for name, dtype in table.dtypes
        if dtype in ("float", "double")
    }
    return table.withColumns(string_columns | float_columns)


def get_string_columns(table: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in table.dtypes if dtype == "string"]


def infer_types(table: DataFrame) -> DataFrame:
    """Cast string columns to bigint or double if all non-missing values are numeric, using one full scan."""
    columns = {name: null_if_missing(name) for name in get_string_columns(table)}

    def infer_column_type(name: str) -> Column:
        non_null_count = count(columns[name])
        dtype = when(
            count(columns[name].try_cast("bigint")) == non_null_count, "bigint"
        ).otherwise("double")
        return when(
            (non_null_count > 0) & (count(to_number(name)) == non_null_count), dtype
        )

    _, *dtypes = table.agg(count("*"), *map(infer_column_type, columns)).first()
    return table.withColumns(
        {
            name: columns[name].cast(dtype)
            for name, dtype in zip(columns, dtypes)
            if dtype
        }
    )


def count_values(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute (column_name, value, count) for columns of the same type in a single pass."""
    values = table.unpivot([], list(map(quoted, names)), "column_name", "value")
    return values.groupBy("column_name", "value").count()


def summarize_table(table: DataFrame) -> DataFrame:
    """Return each column's data type and its missing and non-missing value counts."""
    non_null_counts = array(*(count(quoted(name)) for name in table.columns))
    counts = normalize_missing_values(table).agg(
        count("*").alias("row_count"), non_null_counts.alias("present")
    )
    per_column = explode_variants(
        {
            "column_name": name,
            "data_type": dtype,
            "present_count": get("present", index),
        }
        for index, (name, dtype) in enumerate(table.dtypes)
    )
    return counts.select("row_count", per_column).select(
        "column_name",
        "data_type",
        "row_count",
        (F.col("row_count") - F.col("present_count")).alias("missing_count"),
        "present_count",
    )


def describe_categorical(table: DataFrame) -> DataFrame:
    """Return the distinct count and most frequent value of each string column."""
    names = get_string_columns(table)
    counts = count_values(table, names).filter(~is_missing("value"))
    stats = counts.groupBy("column_name").agg(
        F.sum("count").alias("value_count"),
        count("*").alias("distinct_count"),
        max_by_weight("value", "count").alias("top_value"),
        F.max("count").alias("top_count"),
    )
    return fill_missing_groups(
        stats, "column_name", names, ["value_count", "distinct_count"]
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Combine ``summarize_table`` and ``describe_categorical``, reading each column only once."""
    stats = describe_categorical(table).withColumnRenamed(
        "value_count", "present_count"
    )
    profile = stats.withColumns(
        {"data_type": lit("string"), "row_count": scalar_aggregate(table, count("*"))}
    )
    return summarize_table(table.drop(*get_string_columns(table))).unionByName(
        profile.withColumn("missing_count", expr("row_count - present_count")),
        allowMissingColumns=True,
    )


def possible_copies(table: DataFrame, words: int = DUPLICATE_FILTER_WORDS) -> DataFrame:
    """Return all duplicated rows plus a few false positives, shuffling only row hashes.

    Each repeated hash sets one bit in a bitmap of at most ``words`` integers (a power of two), and rows
    whose bit is set are kept. A denser bitmap yields more false positives, but never false negatives.
    """
    rows = table.select(struct(*map(quoted, table.columns)).alias("row")).withColumn(
        "hash", xxhash64("row")
    )
    bit_cols = {
        "word": expr(f"shiftright(hash, 6) & {words - 1}"),
        "bit": expr("shiftleft(1L, int(hash & 63))"),
    }
    hashes = rows.select("hash").repartition(
        1 + table.count() // HASHES_PER_TASK, "hash"
    )
    duplicate_hashes = hashes.groupBy("hash").count().filter("count > 1")
    bitmap = (
        duplicate_hashes.withColumns(bit_cols)
        .groupBy("word")
        .agg(bit_or("bit").alias("bits"))
    )
    return (
        rows.withColumns(bit_cols)
        .join(broadcast(bitmap), "word")
        .filter("bits & bit != 0")
        .select("row.*")
    )


def count_duplicate_rows(
    table: DataFrame, ignore_columns: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return a one-row summary of duplicate counts, treating missing values as equal.

    Candidate duplicates are compared by value rather than by hash, so the counts are exact.
    """
    candidates = possible_copies(normalize_missing_values(table.drop(*ignore_columns)))
    groups = candidates.groupBy(struct(*map(quoted, candidates.columns))).agg(
        count("*").alias("_copies")
    )
    counts = groups.agg(
        total(F.col("_copies") - 1).alias("duplicate_rows"),
        count_if(F.col("_copies") > 1).alias("repeated_groups"),
    )
    return counts.withColumn(
        "row_count", zeroifnull(scalar_aggregate(table, count("*")))
    ).selectExpr(
        "row_count",
        "row_count - duplicate_rows AS distinct_rows",
        "duplicate_rows",
        "repeated_groups",
    )


def _interpolate_percentile(fraction: float) -> Column:
    """Compute an exact, linearly interpolated percentile from running and total row counts."""
    rank = (F.col("total_rows") - 1) * fraction
    lower, upper = (
        F.min(when(F.col("running_rows") > round_fn(rank), F.col("value")))
        for round_fn in (floor, ceil)
    )
    return lower + F.max(rank - floor(rank)) * (upper - lower)


def describe_numeric_from_counts(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute exact numeric statistics per group from each distinct ``text`` value and its ``count``.

    The built-in ``percentile`` would collect a column's distinct values in one task; here they stay
    distributed across sorted blocks. Each distinct string is parsed only once.
    """
    parsed = evaluate_once(counts.withColumn("value", to_number("text")), "value")
    ranked = add_running_totals(
        parsed.filter(isnotnull("value")),
        groups,
        ["value", "text"],
        {"rows": "count", "sum": F.col("value") * F.col("count")},
    )
    mean = F.col("total_sum") / F.col("total_rows")
    sum_of_squares = F.sum(F.col("count") * F.pow(F.col("value") - mean, 2))
    return ranked.groupBy(*groups).agg(
        F.sum("count").alias("value_count"),
        F.max(mean).alias("mean"),
        sqrt(try_divide(sum_of_squares, F.sum("count") - 1)).alias("stddev"),
        F.min("value").alias("minimum"),
        *(
            _interpolate_percentile(level / 100).alias(f"p{level}")
            for level in (25, 50, 75)
        ),
        F.max("value").alias("maximum"),
    )


def describe_numeric(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the exact count, mean, stddev, min, max and quartiles of numeric values in string columns."""
    stats = describe_numeric_from_counts(
        count_values(table, names).withColumnRenamed("value", "text"), ["column_name"]
    )
    return fill_missing_groups(stats, "column_name", names, ["value_count"])


def audit_date_parsing(
    table: DataFrame, source: str = "date_occ", formats: Sequence[str] | None = None
) -> DataFrame:
    """Return one row with the number of unparsable dates and the range of parsed timestamps."""
    parsed = parse_event_time(table, source, formats)
    dates = parsed.select(
        F.col("occurred_at").alias("time"), is_missing(source).alias("missing")
    )
    return dates.agg(
        count("*").alias("row_count"),
        count_if(isnull("time")).alias("unparsable_count"),
        count_if("missing").alias("missing_count"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )


def audit_date_formats(parsed: DataFrame) -> DataFrame:
    """Return the row count and timestamp range for each date format (``layout``)."""
    return parsed.groupBy("layout").agg(
        count("*").alias("row_count"),
        F.min("occurred_at").alias("earliest"),
        F.max("occurred_at").alias("latest"),
    )


def get_head_or_tail(
    table: DataFrame, side: str, rows: int = 5, order: str = "row_id"
) -> DataFrame:
    """Return the 'first' or 'last' rows by a unique ID.

    The IDs are collected first, so the scan of the other columns can skip data without those rows.
    """
    ids = table.select(order).orderBy(order, ascending=side == "first").take(rows)
    return table.filter(F.col(order).isin([row[order] for row in ids]))


def preview_rows(table: DataFrame, rows: int = 5, order: str = "row_id") -> DataFrame:
    """Return the first and last rows in file order, numbered within each ``side``."""
    head_and_tail = union_tables(
        [
            get_head_or_tail(table, side, rows, order).withColumn("side", lit(side))
            for side in ("first", "last")
        ]
    )
    position = row_number().over(Window.partitionBy("side").orderBy(order))
    return head_and_tail.select(
        "side", position.alias("position"), *map(quoted, table.columns)
    )


def compute_reporting_delay(incidents: DataFrame) -> DataFrame:
    """Summarize the delay in days between an incident and receipt of its report, per year and area.

    Delays are whole days, so their low cardinality bounds the memory used by the exact percentile.
    """
    delay = datediff("received_at", "occurred_at")
    percentiles = percentile(delay, [0.5, 0.95])
    return incidents.groupBy("year", "area").agg(
        count("*").alias("reports"),
        count_if(datediff("received_at", "week_start") >= 7).alias("late_reports"),
        count_if(delay < 0).alias("early_reports"),
        percentiles[0].alias("median_days"),
        percentiles[1].alias("p95_days"),
        F.max(delay).alias("max_days"),
    )
