"""Profiling of delivered CSV files with unknown schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    isnull,
    posexplode_outer,
    when,
)

from cellweek.functions.aggregates import max_by_weight, total
from cellweek.functions.records import split_csv_line, unquote
from cellweek.functions.text import is_missing, null_if_missing, to_number
from cellweek.operators.deliveries import LINE_KEYS
from cellweek.operators.frames import evaluate_once, require_columns
from cellweek.operators.joins import lookup_join
from cellweek.operators.profiling import describe_numeric_from_counts

FILE_COLUMN_KEYS = ["file_id", "position"]
SKIPPED_STATUSES = ["unreadable", "empty", "malformed"]


def count_field_values(lines: DataFrame) -> DataFrame:
    """Count occurrences of each ``text`` value per file and ``position``, parsing every line once.

    ``status`` is 'header' for column names and 'ok' for data values. Other lines are only counted, as 'empty',
    'malformed' or, if their file has no usable header, 'unreadable'.
    """
    require_columns(lines, [*LINE_KEYS, "line_text"], "delivered lines")
    lines = lines.filter("line_no >= 1").select(*LINE_KEYS, "line_text")
    headers = lines.filter("line_no = 1 AND line_text != ''")
    header_widths = headers.select(
        "file_id", array_size(split_csv_line("line_text")).alias("width")
    )
    with_width = lookup_join(lines, header_widths, ["file_id"], spread_by="line_no")
    status = (
        when(isnull("width"), "unreadable")
        .when(col("line_no") == 1, "header")
        .when(col("line_text") == "", "empty")
        .when(array_size("fields") == col("width"), "ok")
        .otherwise("malformed")
    )
    parsed_lines = evaluate_once(
        with_width.withColumn("fields", split_csv_line("line_text")), "fields"
    )
    exploded_fields = posexplode_outer(when(status.isin("header", "ok"), col("fields")))
    fields = parsed_lines.select(
        "file_id", status.alias("status"), exploded_fields.alias("index", "field")
    )
    position = (col("index") + 1).alias("position")
    text = unquote(col("field")).alias("text")
    return fields.groupBy("file_id", "status", position, text).count()


def file_audit(value_counts: DataFrame) -> DataFrame:
    """Report whether each file is readable and count its skipped lines by reason."""
    status = col("status")
    return value_counts.groupBy("file_id").agg(
        bool_or(status == "header").alias("readable"),
        total("count", status.isin(SKIPPED_STATUSES)).alias("skipped_lines"),
        *(
            total("count", status == reason).alias(f"{reason}_lines")
            for reason in SKIPPED_STATUSES
        ),
    )


def profile_file_columns(value_counts: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, and compute its statistics.

    A column without values has a null type. Numeric statistics cover the numeric values of any column,
    while the most frequent value is reported only for string columns.
    """
    values = value_counts.filter("status = 'ok'").select(
        *FILE_COLUMN_KEYS, "text", "count"
    )
    text = null_if_missing("text")
    is_integer = text.rlike(r"\A *[+-]?\d+ *\z") & text.try_cast("bigint").isNotNull()
    count_aggs = {
        "row_count": total("count"),
        "missing_count": total("count", is_missing("text")),
        "number_count": total("count", to_number("text").isNotNull()),
    }
    non_missing_count = count_aggs["row_count"] - count_aggs["missing_count"]
    inferred_type = (
        when(count_aggs["number_count"] < non_missing_count, "string")
        .when(total("count", is_integer) < non_missing_count, "double")
        .when(non_missing_count > 0, "bigint")
    )
    string_aggs = {
        "distinct_count": count(text),
        "top_value": max_by_weight(text, "count"),
        "top_count": F.max(when(text.isNotNull(), col("count"))),
    }
    column_stats = values.groupBy(*FILE_COLUMN_KEYS).agg(
        inferred_type.alias("inferred_type"),
        *(agg.alias(name) for name, agg in count_aggs.items()),
        *(
            when(inferred_type == "string", agg).alias(name)
            for name, agg in string_aggs.items()
        ),
    )
    numeric_stats = describe_numeric_from_counts(values, FILE_COLUMN_KEYS).drop(
        "value_count"
    )
    headers = value_counts.filter("status = 'header'").select(
        *FILE_COLUMN_KEYS, col("text").alias("column_name")
    )
    profiles = (
        headers.join(column_stats, FILE_COLUMN_KEYS, "left")
        .join(numeric_stats, FILE_COLUMN_KEYS, "left")
        .fillna(0, list(count_aggs))
    )
    return profiles.select(
        *headers.columns,
        "inferred_type",
        *count_aggs,
        *numeric_stats.drop(*FILE_COLUMN_KEYS).columns,
        *string_aggs,
    )
