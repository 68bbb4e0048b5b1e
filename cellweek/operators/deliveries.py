"""Parse delivered CSV files whose schema varies from file to file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    isnull,
    size,
    transform,
    try_element_at,
    when,
)

from cellweek.functions.records import split_csv_line, unquote
from cellweek.functions.text import null_if_missing
from cellweek.operators.frames import evaluate_once, require_columns
from cellweek.operators.joins import lookup_join
from cellweek.spec import REPORT_FIELDS, REPORT_HEADERS

LINE_KEYS = ["file_id", "line_no"]


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return the field count and the positions of the nine required columns for each file with a valid header."""
    names = transform(split_csv_line("line_text"), unquote).alias("names")
    headers = evaluate_once(
        lines.filter("line_no = 1").select("file_id", names), "names"
    )
    positions = array(*(array_position("names", header) for header in REPORT_HEADERS))
    required = F.filter("names", lambda name: name.isin(*REPORT_HEADERS))
    is_valid_header = (array_min(positions) > 0) & (
        size(required) == len(REPORT_HEADERS)
    )
    return headers.filter(is_valid_header).select(
        "file_id",
        size("names").alias("width"),
        positions.cast("array<int>").alias("places"),
    )


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Add a parse ``status`` to each data line and extract the nine raw report columns where it is 'ok'."""
    require_columns(lines, [*LINE_KEYS, "line_text"], "delivered lines")
    records = lines.filter("line_no > 1 AND line_text != ''")
    with_layout = lookup_join(
        records,
        parse_file_headers(lines),
        ["file_id"],
        spread_by="line_no",
        key_sizes=lines.groupBy("file_id").count(),
    )
    status = (
        when(isnull("width"), "bad_header")
        .when(size("fields") == col("width"), "ok")
        .otherwise("malformed")
    )
    is_valid = col("status") == "ok"
    field_exprs = {
        name: when(is_valid, try_element_at("fields", col("places")[index]))
        for index, name in enumerate(REPORT_FIELDS)
    }
    return (
        evaluate_once(
            with_layout.withColumn("fields", split_csv_line("line_text")), "fields"
        )
        .withColumn("status", status)
        .withColumns(field_exprs)
        .withColumns({name: unquote(col(name)) for name in REPORT_FIELDS})
        .withColumns({name: null_if_missing(name) for name in REPORT_FIELDS})
        .select(*LINE_KEYS, "status", *REPORT_FIELDS, "line_text")
    )
