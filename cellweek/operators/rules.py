"""Row-level validation: apply rules, list violations and raise on failures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    get,
    inline,
    lit,
    size,
    struct,
    when,
)

from cellweek.errors import ValidationError
from cellweek.operators.frames import evaluate_once


def apply_validation_rules(table: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``problems``, an array of (field, reason, raw_value) structs.

    ``rules`` maps each field to an expression that returns the failure reason, or null if the value is valid.
    """
    field_results = [
        struct(
            lit(field).alias("field"),
            get("problems", index).alias("reason"),
            col(field).cast("string").alias("raw_value"),
        )
        for index, field in enumerate(rules)
    ]
    reasons = evaluate_once(
        table.withColumn("problems", array(*rules.values())), "problems"
    )
    # Most rows are valid, so skip building the per-field structs for them.
    results = when(array_max("problems").isNull(), array()).otherwise(
        array(*field_results)
    )
    return reasons.withColumn(
        "problems", F.filter(results, lambda result: result["reason"].isNotNull())
    )


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return rows that passed validation, dropping the ``problems`` column."""
    return validated.filter(size("problems") == 0).drop("problems")


def get_invalid_rows(validated: DataFrame) -> DataFrame:
    """Return rows that failed validation, keeping the ``problems`` column."""
    return validated.filter(size("problems") > 0)


def explode_violations(validated: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return one row per violation."""
    return validated.select(*id_columns, inline("problems"))


def enforce_no_violations(
    violations: DataFrame, message: str, strict: bool = True, examples: int = 5
) -> DataFrame:
    """Return ``violations``. In strict mode, raise ``ValidationError`` with a count and sample if any exist."""
    if strict:
        sample = [row.asDict() for row in violations.take(examples)]
        if sample:
            raise ValidationError(
                f"{violations.count()} {message}, for example {sample}"
            )
    return violations
