"""Data quality checks. Each returns its findings, or raises on any violation when ``strict`` is set."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, year

from cellweek.functions.aggregates import total
from cellweek.operators import checks, features, importances, predictions, requests
from cellweek.operators.frames import union_tables
from cellweek.operators.rules import enforce_no_violations, explode_violations
from cellweek.plans import derived
from cellweek.sources.inputs import read_table
from cellweek.spec import CELL_WEEK_KEY

log = logging.getLogger("cellweek")


def check_feature_table(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("form_requests", "prediction_history", "holdout_scores"),
    strict: bool = False,
) -> DataFrame:
    """Validate the columns of stored tables against the model's input features before encoding."""
    violations = [
        checks.check_feature_table(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    ]
    return enforce_no_violations(
        union_tables(violations), "columns cannot be encoded", strict
    )


def check_leakage(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Detect target leakage in random forests from the feature names in their importance files."""
    violations = importances.check_leakage(
        read_table(spark, data_dir, "importance_lines")
    )
    return enforce_no_violations(violations, "columns leak into forests", strict)


def check_split(
    spark: SparkSession,
    data_dir: str,
    cutoff_years: Sequence[int] = (2021, 2022, 2023, 2024),
    strict: bool = False,
) -> DataFrame:
    """Verify that no test row predates a training row, for each cutoff by year occurred and year received."""
    incidents = derived.load_incidents_with_cell_week(spark, data_dir, ["received_at"])
    first_values = features.get_first_values(
        incidents, CELL_WEEK_KEY, ["year", "received_at"]
    )
    year_columns = {"occurred": col("year"), "received": year("received_at")}
    results = checks.check_split(first_values, year_columns, cutoff_years)
    if strict:
        checks.require_valid_splits(results, first_values.count())
    return results


def check_requests(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate form requests, returning one row per request and invalid field."""
    violations = requests.check_requests(read_table(spark, data_dir, "form_requests"))
    return enforce_no_violations(
        violations, "request fields break the form's rules", strict
    )


def check_prediction_records(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the prediction history, returning one row per record and invalid prediction field."""
    validated = predictions.validate_records(
        read_table(spark, data_dir, "prediction_history")
    )
    return enforce_no_violations(
        explode_violations(validated, ["log_id"]),
        "prediction fields are invalid",
        strict,
    )


def check_importances(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate feature importance files, returning one row per line and invalid field."""
    validated = importances.validate_importances(
        read_table(spark, data_dir, "importance_lines")
    )
    return enforce_no_violations(
        importances.check_importances(validated),
        "importance fields are invalid",
        strict,
    )


def parse_week_start(
    spark: SparkSession, data_dir: str, on_error: str = "keep"
) -> DataFrame:
    """Parse start dates from the week labels in the holdout scores, with a row count per label.

    Depending on ``on_error``, unparsable labels get a null date ('keep'), fail the job ('raise'), or are
    dropped with their row count logged ('drop').
    """
    scores = read_table(spark, data_dir, "holdout_scores").fillna("", ["week_label"])
    label_counts = scores.groupBy("week_label").agg(count("*").alias("row_count"))
    parsed = checks.parse_week_start(label_counts, "week_label", on_error)
    if on_error == "drop":
        dropped_count = scores.count() - parsed.agg(total("row_count")).first()[0]
        log.warning("dropped %d rows with an unreadable week label", dropped_count)
    return parsed.select("week_label", "week_start", "row_count")
