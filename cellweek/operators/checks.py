"""Table-level data quality checks that run before training."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import NumericType

from cellweek.errors import ValidationError
from cellweek.functions.aggregates import total
from cellweek.functions.dates import parse_week_label
from cellweek.operators.frames import explode_variants
from cellweek.operators.rules import enforce_no_violations
from cellweek.sources.inputs import create_small_dataframe
from cellweek.spec import CELL_WEEK_KEY, MODEL_FEATURES, FeatureSpec


def check_feature_table(df: DataFrame, spec: FeatureSpec = MODEL_FEATURES) -> DataFrame:
    """Report columns that prevent encoding because they are missing, unexpected, non-numeric or contain nulls."""
    column_types = {field.name: field.dataType for field in df.schema}
    present_columns = [name for name in spec.names if name in column_types]
    mistyped_columns = [
        name
        for name in present_columns
        if name in spec.numeric and not isinstance(column_types[name], NumericType)
    ]
    schema_violations_df = create_small_dataframe(
        df.sparkSession,
        [
            *(
                (name, "absent", None)
                for name in spec.names
                if name not in column_types
            ),
            *(
                (name, "unexpected", None)
                for name in column_types
                if name not in spec.names
            ),
            *((name, "not_numeric", None) for name in mistyped_columns),
        ],
        "column_name string, problem string, null_count bigint",
    )
    if not present_columns:
        return schema_violations_df
    null_counts_df = df.agg(
        *(count_if(isnull(name)).alias(name) for name in present_columns)
    )
    null_violations_df = null_counts_df.unpivot(
        [], present_columns, "column_name", "null_count"
    ).filter("null_count > 0")
    return schema_violations_df.unionByName(
        null_violations_df.withColumn("problem", lit("has_nulls"))
    )


def check_group_consistency(labelled_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return cell-weeks whose reports have conflicting counts or labels. If ``strict``, raise when any exist."""
    variants_df = labelled_df.groupBy(
        *CELL_WEEK_KEY, "incident_count", "hotspot"
    ).count()
    stats_df = variants_df.groupBy(*CELL_WEEK_KEY).agg(
        F.sum("count").alias("reports"),
        count_distinct("incident_count").alias("count_values"),
        count_distinct("hotspot").alias("label_values"),
        F.min("incident_count").alias("min_count"),
        F.max("incident_count").alias("max_count"),
    )
    conflicts_df = stats_df.filter("count_values > 1 OR label_values > 1")
    return enforce_no_violations(
        conflicts_df, "cell-weeks disagree on count or label", strict, examples=10
    )


def check_split(
    df: DataFrame, year_exprs: Mapping[str, Column], cutoff_years: Sequence[int]
) -> DataFrame:
    """Check that the train/test split is chronological for each year definition and cutoff (first test year)."""
    exploded_df = df.select(
        "week_start",
        explode_variants(
            {"basis": name, "year": year_exprs[name]} for name in year_exprs
        ),
    )
    # The aggregate's size is bounded by the date range: one row per basis, year and week.
    weekly_counts_df = exploded_df.groupBy("basis", "year", "week_start").count()
    candidates_df = create_small_dataframe(
        df.sparkSession,
        [(basis, cutoff) for basis in year_exprs for cutoff in cutoff_years],
        "basis string, cutoff_year int",
    )
    is_train = col("year") < col("cutoff_year")
    week = col("week_start")
    last_train_week = F.max(when(is_train, week)).over(
        Window.partitionBy(*candidates_df.columns)
    )
    return (
        candidates_df.join(weekly_counts_df, "basis", "left")
        .withColumn("last_train_week", last_train_week)
        .groupBy(*candidates_df.columns)
        .agg(
            total("count", is_train).alias("train_rows"),
            total("count", ~is_train).alias("test_rows"),
            F.max("last_train_week").alias("last_train_week"),
            F.min(when(~is_train, week)).alias("first_test_week"),
            total("count", ~is_train & (week < col("last_train_week"))).alias(
                "early_test_rows"
            ),
        )
        .withColumn("passed", col("early_test_rows") == 0)
    )


def require_valid_splits(splits_df: DataFrame, expected_row_count: int) -> None:
    """Raise if any split reported by ``check_split`` is not chronological or does not cover every row."""
    is_incomplete = col("train_rows") + col("test_rows") != expected_row_count
    enforce_no_violations(
        splits_df.filter(~col("passed") | is_incomplete),
        "splits are out of order or lose rows",
    )


def parse_week_start(
    df: DataFrame, week_column: str = "week", on_error: str = "raise"
) -> DataFrame:
    """Parse week labels into ``week_start``. ``on_error`` handles unparseable rows: 'raise', 'drop' or 'keep'."""
    if on_error not in ("raise", "drop", "keep"):
        raise ValidationError(
            f"on_error must be 'raise', 'drop' or 'keep', not {on_error!r}"
        )
    parsed_df = df.withColumn("week_start", parse_week_label(week_column))
    if on_error == "raise":
        invalid_labels_df = (
            parsed_df.filter(isnull("week_start")).select(week_column).distinct()
        )
        enforce_no_violations(invalid_labels_df, "week labels cannot be read")
    return (
        parsed_df.filter(isnotnull("week_start")) if on_error == "drop" else parsed_df
    )
