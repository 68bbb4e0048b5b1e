"""Validating and summarising the feature-importance files of multiple forest models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
    zeroifnull,
)

from cellweek.functions.text import is_missing, strip, to_number
from cellweek.operators.frames import require_columns
from cellweek.operators.ordering import get_top_k_per_group
from cellweek.operators.rules import explode_violations, apply_validation_rules
from cellweek.spec import LEAKAGE_COLUMNS, MODEL_FEATURES, FeatureSpec


def validate_importances(lines: DataFrame) -> DataFrame:
    """Add each line's stripped ``name``, numeric ``weight`` and rule violations (``problems``)."""
    require_columns(
        lines, ["line_id", "forest_id", "feature", "importance"], "importance lines"
    )
    parsed_lines = lines.withColumns(
        {"name": strip("feature"), "weight": to_number("importance")}
    )
    rules = {
        "feature": when(is_missing("feature"), "missing").when(
            col("name") == "", "blank"
        ),
        "importance": when(isnull("weight"), "not_numeric"),
    }
    return apply_validation_rules(parsed_lines, rules)


def check_importances(validated_lines: DataFrame) -> DataFrame:
    """Return one row per line and field with a missing or blank name or a non-numeric weight."""
    violations = explode_violations(validated_lines, ["line_id", "forest_id"])
    return violations.select("line_id", "field", "forest_id", "reason", "raw_value")


def importance_summary(validated_lines: DataFrame) -> DataFrame:
    """Return the feature count and importance sum, max and min for each file with no invalid lines."""
    file_stats = validated_lines.groupBy("forest_id").agg(
        count("*").alias("feature_count"),
        F.sum("weight").alias("importance_sum"),
        F.max("weight").alias("highest"),
        F.min("weight").alias("lowest"),
        F.max(size("problems")).alias("faults"),
    )
    return file_stats.filter("faults = 0").drop("faults")


def top_features(validated_lines: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most important features of each file with no invalid lines."""
    # Invalid lines sort first, so the top k lines are enough to decide whether to reject a file.
    lines = validated_lines.select(
        "forest_id", "line_id", "name", "weight", size("problems").alias("faults")
    )
    order = [desc("faults"), desc("weight"), "name", "line_id"]
    top_features = get_top_k_per_group(
        lines, ["forest_id"], order, k, "importance_rank"
    )
    with_file_faults = top_features.withColumn(
        "faults", F.max("faults").over(Window.partitionBy("forest_id"))
    )
    return with_file_faults.filter("faults = 0").selectExpr(
        "forest_id",
        "importance_rank",
        "line_id",
        "name AS feature",
        "weight AS importance",
    )


def check_leakage(lines: DataFrame) -> DataFrame:
    """Find forests trained on a column that causes target leakage."""
    name = col("name")
    matches = [
        when(
            name.isin(column, f"num__{column}") | name.startswith(f"cat__{column}_"),
            column,
        )
        for column in sorted(LEAKAGE_COLUMNS, key=len, reverse=True)
    ]
    return (
        lines.withColumn("name", strip("feature"))
        .select(
            "forest_id",
            "line_id",
            explode(array(coalesce(*matches))).alias("leaked_column"),
        )
        .filter(isnotnull("leaked_column"))
        .groupBy("forest_id", "leaked_column")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def aggregate_importance_by_input(
    validated_lines: DataFrame, spec: FeatureSpec = MODEL_FEATURES
) -> DataFrame:
    """Sum the importances of encoded features by input column, and summarise them across valid files."""
    name = col("name")
    input_column = coalesce(
        when(size("problems") > 0, "_refused"),
        *(when(name == f"num__{column}", column) for column in spec.numeric),
        *(
            when(name.startswith(f"cat__{column}_"), column)
            for column in spec.categorical
        ),
        lit("other"),
    )
    input_names = [*spec.names, "other"]
    by_forest = validated_lines.withColumn("owner", input_column).groupBy("forest_id")
    weights = by_forest.pivot("owner", [*input_names, "_refused"]).agg(
        F.sum(zeroifnull("weight"))
    )
    weight = zeroifnull("weight")
    return (
        weights.filter(isnull("_refused"))
        .unpivot([], input_names, "input_column", "weight")
        .groupBy("input_column")
        .agg(
            count("weight").alias("forests_using"),
            avg(weight).alias("mean_weight"),
            F.min(weight).alias("min_weight"),
            F.max(weight).alias("max_weight"),
        )
    )
