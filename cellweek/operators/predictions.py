"""Validation, filtering and aggregation of prediction logs.

Timestamps, probabilities and coordinates may be strings or typed values, so these operators support
external logs as well as the log written by the scoring jobs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from cellweek.functions.aggregates import total
from cellweek.functions.dates import log_time, truncate_to_week
from cellweek.functions.text import to_number
from cellweek.operators.cleaning import coerce_numeric
from cellweek.operators.frames import (
    evaluate_once,
    explode_variants,
    scalar_aggregate,
    require_columns,
)
from cellweek.operators.ordering import add_row_numbers
from cellweek.operators.requests import RECORD_COLUMNS
from cellweek.operators.rules import get_valid_rows, apply_validation_rules
from cellweek.sources.inputs import create_small_dataframe
from cellweek.sources.scratch import materialize
from cellweek.spec import CELL_KEY, CELL_WEEK_KEY, MODEL_FEATURES, PREDICTION_COLUMNS


def parse_history(history: DataFrame) -> DataFrame:
    """Parse ``predicted_at`` and ``probability``, setting unparsable values to null."""
    return history.withColumns(
        {
            "predicted_at": log_time("predicted_at"),
            "probability": to_number("probability"),
        }
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Add a ``problems`` column listing missing prediction fields and invalid classes or probabilities."""
    require_columns(
        records, [*MODEL_FEATURES.names, *PREDICTION_COLUMNS], "prediction records"
    )
    not_null_rules = {name: when(isnull(name), "absent") for name in PREDICTION_COLUMNS}
    probability = col("_chance")
    rules = not_null_rules | {
        "prediction": not_null_rules["prediction"].when(
            ~col("prediction").isin(0, 1), "out_of_range"
        ),
        "probability": not_null_rules["probability"]
        .when(probability.isNull(), "not_numeric")
        .when(~probability.between(0, 1), "out_of_range"),
    }
    return apply_validation_rules(
        records.withColumn("_chance", to_number("probability")), rules
    ).drop("_chance")


def assign_log_ids(records: DataFrame) -> DataFrame:
    """Add ``log_id = -1 - request_id`` to scored requests, avoiding collisions with existing log IDs."""
    return records.select((-1 - col("request_id")).alias("log_id"), "*")


def union_history(history: DataFrame, records: DataFrame) -> DataFrame:
    """Append scored requests to the history with matching types and a ``log_id`` key, keeping duplicates."""
    typed_dfs = [
        coerce_numeric(parse_history(df), CELL_KEY)
        for df in (history, assign_log_ids(records))
    ]
    return typed_dfs[0].unionByName(typed_dfs[1], allowMissingColumns=True)


def add_origin_key(log: DataFrame, origin: str, id_column: str) -> DataFrame:
    """Convert a log to a union-compatible schema with a composite ``key`` of (origin, source_id).

    Coordinates are cast to strings to preserve invalid values in unvalidated logs.
    """
    key = struct(lit(origin).alias("origin"), col(id_column).alias("source_id"))
    typed = parse_history(log).withColumns(
        {name: col(name).cast("string") for name in CELL_KEY}
    )
    return typed.select(key.alias("key"), *RECORD_COLUMNS)


def newest_first_order(id_column: str = "log_id") -> list[Column]:
    """Return the sort keys for displaying a parsed history: newest first, with ties broken by ID."""
    return [desc_nulls_last("predicted_at"), col(id_column)]


def filter_history(
    history: DataFrame,
    label: str | None = None,
    area: str | None = None,
    probability: tuple[float, float] = (0.0, 1.0),
    dates: tuple[date | str, date | str] | None = None,
    id_column: str = "log_id",
) -> DataFrame:
    """Return matching records, numbered newest first. Ranges are inclusive; None disables a filter."""
    for name, filter_value in (("prediction_label", label), ("area_name", area)):
        if filter_value is not None:
            history = history.filter(col(name) == filter_value)
    typed = evaluate_once(parse_history(history), "predicted_at", "probability")
    filtered = typed.filter(col("probability").between(*probability))
    if dates is not None:
        filtered = filtered.filter(to_date("predicted_at").between(*dates))
    numbered = add_row_numbers(
        filtered.select(id_column, *RECORD_COLUMNS), newest_first_order(id_column)
    )
    return numbered.select(id_column, "position", *RECORD_COLUMNS)


def _kpi_aggregates() -> list[Column]:
    return [
        count("*").alias("total_predictions"),
        count_if(col("prediction") == 1).alias("hotspot_predictions"),
        count_if(col("prediction") == 0).alias("non_hotspot_predictions"),
    ]


def history_kpis(history: DataFrame) -> DataFrame:
    """Return one row with total and per-class prediction counts and the mean probability."""
    return parse_history(history).agg(
        *_kpi_aggregates(),
        count("probability").alias("numeric_probabilities"),
        avg("probability").alias("average_probability"),
    )


def compute_session_kpis(history: DataFrame) -> DataFrame:
    """Compute each session's KPIs and time range from a batch or streaming DataFrame."""
    sessions = parse_history(history.filter(isnotnull("session_id"))).groupBy(
        "session_id"
    )
    return sessions.agg(
        *_kpi_aggregates(),
        avg("probability").alias("average_probability"),
        F.min("predicted_at").alias("first_at"),
        F.max("predicted_at").alias("last_at"),
    )


def compute_bin_edges(min_value: float, max_value: float, bins: int) -> list[float]:
    """Return the edges of equal-width, right-closed bins, padded slightly to include the minimum."""
    if min_value == max_value:
        margin = 0.001 * abs(min_value) or 0.001
        min_value, max_value, padding = min_value - margin, max_value + margin, 0.0
    else:
        padding = 0.001 * (max_value - min_value)
    bin_width = (max_value - min_value) / bins
    return [
        min_value - padding,
        *(min_value + index * bin_width for index in range(1, bins)),
        max_value,
    ]


def probability_histogram(history: DataFrame, bins: int = 10) -> DataFrame:
    """Count probabilities in equal-width bins over their observed range."""
    values = history.select(to_number("probability").alias("value"))
    min_value, max_value = values.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        schema = "bin int, lower_edge double, upper_edge double, row_count bigint"
        return create_small_dataframe(history.sparkSession, [], schema)
    edges = compute_bin_edges(min_value, max_value, bins)
    intervals = list(zip(edges, edges[1:]))
    value = col("value")
    counts = array(
        *(count_if((value > lower) & (value <= upper)) for lower, upper in intervals)
    )
    return values.agg(counts.alias("counts")).select(
        explode_variants(
            {
                "bin": index + 1,
                "lower_edge": lower,
                "upper_edge": upper,
                "row_count": get("counts", index),
            }
            for index, (lower, upper) in enumerate(intervals)
        )
    )


def predictions_per_day(history: DataFrame) -> DataFrame:
    """Count records per calendar day, excluding those without a parsable timestamp."""
    days = history.select(to_date(log_time("predicted_at")).alias("prediction_date"))
    counts = days.groupBy("prediction_date").agg(
        count("prediction_date").alias("predictions")
    )
    return counts.filter("predictions > 0")


def prediction_map_points(history: DataFrame, id_column: str = "log_id") -> DataFrame:
    """Return the location and label of each record with numeric coordinates, including zero."""
    points = history.select(
        id_column,
        to_number("lat_grid").alias("lat"),
        to_number("lon_grid").alias("lon"),
        coalesce("prediction_label", lit("UNKNOWN")).alias("prediction_label"),
    )
    return (
        evaluate_once(points, "lat", "lon")
        .dropna(subset=["lat", "lon"])
        .select(*points.columns)
    )


def get_history_facets(history: DataFrame) -> DataFrame:
    """Return area search facets, numbered by name, each with the full history's first and last date."""
    entries = history.select(
        coalesce("area_name", lit("")).alias("area_name"),
        to_date(log_time("predicted_at")).alias("day"),
    )
    areas = materialize(
        entries.groupBy("area_name").agg(
            count("*").alias("predictions"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )
    return add_row_numbers(areas, ["area_name"]).select(
        "area_name",
        col("position").cast("int"),
        "predictions",
        scalar_aggregate(areas, F.min("first")).alias("first_date"),
        scalar_aggregate(areas, F.max("last")).alias("last_date"),
    )


def get_latest_per_session(history: DataFrame, id_column: str = "log_id") -> DataFrame:
    """Return the latest record and the record count for each session."""
    detail_columns = ["area_name", *PREDICTION_COLUMNS]
    sessions = parse_history(history.filter(isnotnull("session_id"))).groupBy(
        "session_id"
    )
    latest = sessions.agg(
        F.max(struct("predicted_at", id_column, *detail_columns)).alias("latest"),
        count("*").alias("session_predictions"),
    )
    output_columns = [
        f"latest.{name}" for name in (id_column, "predicted_at", *detail_columns)
    ]
    return latest.select("session_id", *output_columns, "session_predictions")


def evaluate_prediction_outcomes(
    history: DataFrame, cell_weeks: DataFrame
) -> DataFrame:
    """Compute a weekly confusion matrix and Brier score for valid predictions against observed labels.

    Predictions are pre-aggregated per cell-week for both possible labels, so the join is one-to-one.
    """
    records = coerce_numeric(
        parse_history(get_valid_rows(validate_records(history))), CELL_KEY
    )
    keyed = evaluate_once(
        records.withColumn("week_start", truncate_to_week("predicted_at")),
        *CELL_WEEK_KEY,
    )
    cell_week_predictions = (
        keyed.dropna(subset=CELL_WEEK_KEY)
        .groupBy(*CELL_WEEK_KEY)
        .agg(
            F.sum("prediction").alias("flagged"),
            F.sum(1 - col("prediction")).alias("cleared"),
            F.sum(F.pow("probability", 2)).alias("error_if_cold"),
            F.sum(F.pow(col("probability") - 1, 2)).alias("error_if_hot"),
        )
    )
    is_hotspot = col("hotspot").eqNullSafe(1)
    prediction_count = col("flagged") + col("cleared")
    squared_error = when(is_hotspot, col("error_if_hot")).otherwise(
        col("error_if_cold")
    )
    weekly_metrics = (
        cell_week_predictions.join(
            cell_weeks.select(*CELL_WEEK_KEY, "hotspot"), CELL_WEEK_KEY, "left"
        )
        .groupBy("week_start")
        .agg(
            total(prediction_count).alias("predictions"),
            total(prediction_count, isnotnull("hotspot")).alias("matched"),
            total("cleared", ~is_hotspot).alias("tn"),
            total("flagged", ~is_hotspot).alias("fp"),
            total("cleared", is_hotspot).alias("fn"),
            total("flagged", is_hotspot).alias("tp"),
            (F.sum(squared_error) / F.sum(prediction_count)).alias("brier_score"),
        )
    )
    return weekly_metrics.join(cell_weeks.select("week_start").distinct(), "week_start")
