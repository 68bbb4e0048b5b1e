"""Validation and type conversion of scoring requests from the form and from API calls."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    col,
    isnull,
    lit,
    map_keys,
    size,
    when,
)

from cellweek.functions.dates import (
    MONTHS,
    WEEKDAYS,
    truncate_to_week,
    month_number,
    truncate_to_seconds,
)
from cellweek.functions.records import (
    parse_json_object,
    extract_json_strings,
    get_last_json_value,
)
from cellweek.functions.text import to_number
from cellweek.operators.cleaning import coerce_numeric
from cellweek.operators.frames import evaluate_once, require_columns
from cellweek.operators.rules import explode_violations, apply_validation_rules
from cellweek.spec import (
    CELL_KEY,
    HISTORY_FEATURES,
    MODEL_FEATURES,
    PREDICTION_COLUMNS,
    FeatureSpec,
)

# Maps each numeric form field to (type, min, max); both bounds are inclusive.
NUMERIC_FORM_FIELDS = {
    "year": ("int", 2020, 2100),
    "hour": ("int", 0, 23),
    "area": ("int", 1, 25),
    "lat_grid": ("double", 33, 35),
    "lon_grid": ("double", -119, -117),
    **dict.fromkeys(HISTORY_FEATURES, ("bigint", 0, 2**63 - 1)),
}
FORM_FIELD_CHOICES = {"month": MONTHS, "day_of_week": WEEKDAYS}

# Payload keys that indicate target leakage.
TARGET_COLUMNS = ["incident_count", "hotspot"]

REQUEST_COLUMNS = ["request_id", "session_id", "submitted_at", *MODEL_FEATURES.names]
RECORD_COLUMNS = ["predicted_at", *MODEL_FEATURES.names, *PREDICTION_COLUMNS]


def review_requests(
    requests: DataFrame, limits: Mapping[str, tuple] = NUMERIC_FORM_FIELDS
) -> DataFrame:
    """Validate form requests, adding a ``problems`` column. ``limits`` follows ``NUMERIC_FORM_FIELDS``."""
    require_columns(requests, ["request_id", *MODEL_FEATURES.names], "form requests")
    numeric_columns = {f"_{name}": to_number(name) for name in limits}
    rules = {
        name: when(isnull(f"_{name}"), "not_numeric").when(
            ~col(f"_{name}").between(min_value, max_value), "out_of_range"
        )
        for name, (_, min_value, max_value) in limits.items()
    } | {
        name: when(col(name).isin(*choices), None).otherwise("unknown_name")
        for name, choices in FORM_FIELD_CHOICES.items()
    }
    return apply_validation_rules(requests.withColumns(numeric_columns), rules).drop(
        *numeric_columns
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request and invalid field. Only violations are shuffled for deduplication."""
    return explode_violations(review_requests(requests), ["request_id"]).distinct()


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Cast form fields to their types, mapping month names to 1-12 and truncating integer fields."""
    numeric_columns = {
        name: to_number(name).try_cast(dtype)
        for name, (dtype, _, _) in NUMERIC_FORM_FIELDS.items()
    }
    return requests.withColumns(numeric_columns | {"month": month_number("month")})


def get_requested_cell_weeks(requests: DataFrame) -> DataFrame:
    """Return each distinct request's submission week and cell, without snapping coordinates to the grid."""
    request_keys = requests.select(
        "request_id",
        truncate_to_week("submitted_at").alias("week_start"),
        *(to_number(name).alias(name) for name in CELL_KEY),
    )
    return evaluate_once(request_keys, *CELL_KEY).dropna(subset=CELL_KEY).distinct()


def validate_calls(calls: DataFrame, spec: FeatureSpec = MODEL_FEATURES) -> DataFrame:
    """Parse each call's JSON ``payload`` into typed features, a validation ``status`` and ``offending_keys``."""
    require_columns(calls, ["call_id", "payload"], "scoring calls")
    members = col("members")
    numeric_values = {name: get_last_json_value(members, name) for name in spec.numeric}
    parsed = evaluate_once(
        calls.withColumn("members", parse_json_object("payload")), "members"
    )
    extracted = parsed.withColumns(
        numeric_values | extract_json_strings("payload", spec.categorical)
    )
    typed = coerce_numeric(extracted, spec.numeric)

    payload_keys = map_keys(members)
    expected_keys = lit(list(spec.names))
    unparsable_keys = array(*(when(isnull(name), name) for name in spec.numeric))
    violations = {
        "leakage": array_intersect(payload_keys, lit(TARGET_COLUMNS)),
        "missing_input": array_except(expected_keys, payload_keys),
        "unexpected_input": array_except(payload_keys, expected_keys),
        "not_numeric": array_intersect(unparsable_keys, expected_keys),
    }
    status = when(members.isNull(), "malformed")
    offending_keys = when(members.isNull(), None)
    for reason in violations:
        invalid_keys = col(f"_{reason}")
        status = status.when(size(invalid_keys) > 0, reason)
        offending_keys = offending_keys.when(size(invalid_keys) > 0, invalid_keys)
    # Subexpressions are not shared across conditional branches, so precompute the key comparisons.
    return typed.withColumns(
        {f"_{reason}": invalid_keys for reason, invalid_keys in violations.items()}
    ).select(
        "call_id",
        status.otherwise("ok").alias("status"),
        offending_keys.alias("offending_keys"),
        *spec.names,
    )


def format_predictions(scored: DataFrame) -> DataFrame:
    """Add a text label for the predicted class and round the probability to six decimal places."""
    label = when(col("prediction") == 1, "HOTSPOT").otherwise("NOT A HOTSPOT")
    return scored.withColumns(
        {"prediction_label": label, "probability": F.round("probability", 6)}
    )


def build_prediction_records(
    scored: DataFrame, timestamp: Column | str = "submitted_at"
) -> DataFrame:
    """Build log records for scored form requests, with timestamps truncated to seconds."""
    records = format_predictions(scored).withColumn(
        "predicted_at", truncate_to_seconds(timestamp)
    )
    return records.select("request_id", "session_id", *RECORD_COLUMNS)
