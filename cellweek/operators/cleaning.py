"""Convert raw text reports to typed incidents. All transformations are row-level and support batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    expr,
    hour,
    isnotnull,
    isnull,
    lit,
    month,
    when,
    year,
)

from cellweek.functions.aggregates import total
from cellweek.functions.dates import (
    DATE_FORMATS,
    parse_hhmm_hour,
    parse_report_timestamp,
    parse_timestamp,
    weekday_name,
)
from cellweek.functions.text import is_missing, null_if_missing, quoted, to_number
from cellweek.operators.frames import evaluate_once, scalar_aggregate, require_columns
from cellweek.session import get_date_formats
from cellweek.spec import REPORT_FEATURES, REPORT_FIELDS, UNKNOWN_CODE, UNKNOWN_TEXT

CLEAN_COLUMNS = ["row_id", "occurred_at", *REPORT_FEATURES, "lat", "lon"]
CODE_COLUMNS = ["area", "category_code"]
NAME_COLUMNS = ["area_name", "category", "premise"]


def parse_event_time(
    reports: DataFrame, source: str = "date_occ", formats: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``source`` into ``occurred_at``. Rows with unparseable dates are kept with a null timestamp.

    ``formats`` lists additional date formats to accept and defaults to the session configuration.
    """
    formats = get_date_formats(reports.sparkSession) if formats is None else formats
    return reports.withColumn("occurred_at", parse_report_timestamp(source, formats))


def parse_event_time_with_fallback(
    reports: DataFrame, formats: Sequence[str] = DATE_FORMATS, source: str = "date_occ"
) -> DataFrame:
    """Parse ``occurred_at`` with the first matching format; set ``layout`` to it, 'missing' or 'unreadable'."""
    parsed = reports.withColumns(
        {
            "layout": when(is_missing(source), "missing"),
            "occurred_at": lit(None).cast("timestamp_ntz"),
        }
    )
    for fmt in formats:
        parsed = parsed.withColumn(
            "occurred_at", coalesce("occurred_at", parse_timestamp(source, fmt))
        )
        parsed = parsed.withColumn(
            "layout", coalesce("layout", when(isnotnull("occurred_at"), fmt))
        )
    return parsed.fillna("unreadable", ["layout"])


def calendar_features(reports: DataFrame, time: str = "occurred_at") -> DataFrame:
    """Add the year, month, day and weekday name."""
    return reports.withColumns(
        {
            "year": year(time),
            "month": month(time),
            "day": dayofmonth(time),
            "day_of_week": weekday_name(time),
        }
    )


def hour_from_hhmm(reports: DataFrame, source: str = "time_occ") -> DataFrame:
    """Add ``hour`` parsed from an HHMM column, or null if the value is invalid."""
    return reports.withColumn("hour", parse_hhmm_hour(source))


def resolve_hour(reports: DataFrame, time: str = "occurred_at") -> DataFrame:
    """Fill null hours from the incident timestamp, falling back to -1."""
    return reports.withColumn("hour", coalesce("hour", hour(time), lit(UNKNOWN_CODE)))


def coerce_numeric(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Convert string columns to numeric; unparseable values become null."""
    return table.withColumns({name: to_number(name) for name in names})


def has_coordinates(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that both coordinates are present and non-zero; exports use 0 for an unknown location."""
    return expr(
        f"coalesce(nanvl({quoted(lat)}, 0) != 0 AND nanvl({quoted(lon)}, 0) != 0, false)"
    )


def filter_valid_coordinates(reports: DataFrame) -> DataFrame:
    """Drop reports with missing or zero coordinates. Out-of-range coordinates are kept."""
    return reports.filter(has_coordinates())


def fill_defaults(
    reports: DataFrame, text: str = UNKNOWN_TEXT, code: int = UNKNOWN_CODE
) -> DataFrame:
    """Truncate numeric codes to integers and fill missing codes and names with the given defaults."""
    codes = {
        name: coalesce(col(name).try_cast("int"), lit(code)) for name in CODE_COLUMNS
    }
    names = {name: coalesce(null_if_missing(name), lit(text)) for name in NAME_COLUMNS}
    return reports.withColumns(codes | names)


def clean_incidents(raw: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Parse raw reports and drop those without coordinates. Duplicates and ``extra_columns`` are kept."""
    require_columns(raw, ["row_id", *REPORT_FIELDS, *extra_columns], "raw reports")
    return clean_dated_incidents(parse_event_time(raw), extra_columns)


def clean_dated_incidents(
    reports: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply the ``clean_incidents`` steps to raw reports whose ``occurred_at`` is already parsed."""
    return (
        reports.transform(coerce_numeric, ["lat", "lon"])
        .transform(evaluate_once, "occurred_at", "lat", "lon")
        .transform(filter_valid_coordinates)
        .transform(calendar_features)
        .transform(hour_from_hhmm)
        .transform(resolve_hour)
        .transform(coerce_numeric, CODE_COLUMNS)
        .transform(fill_defaults)
        .select(*CLEAN_COLUMNS, *extra_columns)
    )


def without_coordinates(raw: DataFrame) -> DataFrame:
    """Return the raw reports that cleaning drops for lack of coordinates, unchanged."""
    parsed = raw.withColumns({"_lat": to_number("lat"), "_lon": to_number("lon")})
    return (
        evaluate_once(parsed, "_lat", "_lon")
        .filter(~has_coordinates("_lat", "_lon"))
        .drop("_lat", "_lon")
    )


def cleaning_report(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Return a single row that reconciles raw and cleaned row counts and summarizes the cleaned data."""
    bound_aggs = {
        "min_lat": F.min,
        "max_lat": F.max,
        "min_lon": F.min,
        "max_lon": F.max,
    }
    # Pre-aggregate by area and category so the two distinct counts do not expand every report into three rows.
    per_area_category = clean.groupBy("area_name", "category").agg(
        count("*").alias("rows_out"),
        count_if(isnull("occurred_at")).alias("undated_rows"),
        count_if(col("hour") == UNKNOWN_CODE).alias("unknown_hour_rows"),
        *(
            agg_func(name.partition("_")[2]).alias(name)
            for name, agg_func in bound_aggs.items()
        ),
    )
    stats = per_area_category.agg(
        *(
            total(name).alias(name)
            for name in ("rows_out", "undated_rows", "unknown_hour_rows")
        ),
        *(agg_func(name).alias(name) for name, agg_func in bound_aggs.items()),
        count_distinct("area_name").alias("area_names"),
        count_distinct("category").alias("categories"),
    )
    return stats.withColumn("rows_in", scalar_aggregate(raw, count("*"))).select(
        "rows_in",
        "rows_out",
        (col("rows_in") - col("rows_out")).alias("rows_removed"),
        *stats.columns[1:],
    )
