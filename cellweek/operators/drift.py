"""Detect data drift between a model's training data and later inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    try_divide,
    when,
)

from cellweek.functions.aggregates import total
from cellweek.operators.frames import (
    scalar_aggregate,
    unpivot_typed_values,
    fill_missing_groups,
)
from cellweek.operators.ordering import add_running_totals
from cellweek.operators.profiling import count_values
from cellweek.spec import MODEL_FEATURES, FeatureSpec

# Maps each drop-down field on the form to the feature column it populates.
FORM_FIELD_COLUMNS = {
    "area_name": "area_name",
    "category": "dominant_category",
    "premise": "dominant_premise",
}


def category_vocabulary(train: DataFrame, choices: DataFrame) -> DataFrame:
    """Derive the form's drop-down options from the training data and compare them with the current ``choices``."""
    form_fields = train.select(
        *(col(source).alias(name) for name, source in FORM_FIELD_COLUMNS.items())
    )
    train_counts = count_values(form_fields, form_fields.columns).toDF(
        "list_name", "choice", "count"
    )
    current_choices = choices.select("list_name", "choice").filter(
        col("list_name").isin(*FORM_FIELD_COLUMNS)
    )
    combined = train_counts.unionByName(
        current_choices, allowMissingColumns=True
    ).filter(isnotnull("choice"))
    entries = combined.groupBy("list_name", "choice").agg(
        total("count").alias("train_rows"), bool_or(isnull("count")).alias("offered")
    )
    in_train = col("train_rows") > 0
    numbered = add_running_totals(
        entries, ["list_name"], ["choice"], {"new": in_train.cast("int")}
    )
    return numbered.select(
        "list_name",
        "choice",
        when(~in_train, "retired")
        .when(col("offered"), "kept")
        .otherwise("added")
        .alias("status"),
        when(in_train, col("running_new").cast("int")).alias("position"),
        "train_rows",
    )


def unseen_categories(
    train: DataFrame, df: DataFrame, spec: FeatureSpec = MODEL_FEATURES
) -> DataFrame:
    """Return categorical values in ``df`` that are absent from ``train``; nulls in ``df`` count as empty strings."""
    columns = list(spec.categorical)
    unseen = count_values(df.fillna("", columns), columns).join(
        count_values(train, columns), ["column_name", "value"], "left_anti"
    )
    return unseen.select(
        "column_name",
        col("value").alias("unseen_value"),
        col("count").alias("row_count"),
        (col("count") / scalar_aggregate(df, count("*"))).alias("share"),
    )


def feature_drift(features: DataFrame, spec: FeatureSpec = MODEL_FEATURES) -> DataFrame:
    """Compute the exact distance between each feature's train and test distributions.

    Uses the Kolmogorov-Smirnov statistic for numeric features and total variation distance for categorical ones.
    """
    splits = ("train", "test")
    values = features.select(
        "split", unpivot_typed_values(features, {name: name for name in spec.names})
    )
    counts = values.groupBy(
        col("column_name").alias("input_column"), "number", "text"
    ).agg(*(count_if(col("split") == split).alias(split) for split in splits))
    cumulative = add_running_totals(
        counts, ["input_column"], ["number", "text"], dict(zip(splits, splits))
    )
    pmf_diff, cdf_diff = (
        F.abs(
            try_divide(f"{prefix}train", "total_train")
            - try_divide(f"{prefix}test", "total_test")
        )
        for prefix in ("", "running_")
    )
    is_numeric = col("input_column").isin(*spec.numeric)
    distance = when(is_numeric, F.max(cdf_diff)).otherwise(F.sum(pmf_diff) / 2)
    stats = cumulative.groupBy("input_column").agg(
        *(count_if(col(split) > 0).alias(f"{split}_values") for split in splits),
        # Cap at 1, since summing many proportions can exceed it through floating-point error.
        when(distance > 1, 1.0).otherwise(distance).alias("distance"),
    )
    count_columns = ["train_values", "test_values"]
    return fill_missing_groups(stats, "input_column", spec.names, count_columns).select(
        "input_column",
        when(is_numeric, "numeric").otherwise("categorical").alias("kind"),
        *count_columns,
        "distance",
    )
