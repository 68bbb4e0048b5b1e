"""Expressions for wall-clock timestamps and Monday-to-Sunday weeks, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    extract,
    lit,
    make_dt_interval,
    regexp_extract,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
)

from cellweek.functions.text import as_column, quoted

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

DATE_FORMATS = ("month_first", "iso", "day_first")

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_REPORT_TIME = (
    rf"(\d\d?)/(\d\d?)/({_YEAR}) (0?[1-9]|1[0-2])(:[0-5]?\d:[0-5]?\d) [AaPp][Mm]"
)


def _parse_with_pattern(name: str, pattern: str) -> Column:
    # Parse as UTC to preserve times that fall in a DST gap in the session time zone.
    utc_timestamp = try_to_timestamp(
        concat(col(quoted(name)), lit(" Z")), lit(f"{pattern} X")
    )
    return timestamp_add(
        "MICROSECOND",
        unix_micros(utc_timestamp),
        lit("1970-01-01").cast("timestamp_ntz"),
    )


def _parse_slash_timestamp(text_sql: str, month_day_groups: str = "$1-$2") -> Column:
    # Rewriting to ISO format and casting is faster than pattern parsing and is unaffected by DST gaps.
    iso_sql = rf"regexp_replace({text_sql}, r'(?s)\A(?:{_REPORT_TIME}\z|.*)', '$3-{month_day_groups} $4$5')"
    am_pm_offset = f"int(contains({text_sql}, 'P') OR contains({text_sql}, 'p')) - int(contains({text_sql}, ' 12:'))"
    return expr(
        f"try_cast({iso_sql} AS timestamp_ntz) + ({am_pm_offset}) * INTERVAL 12 HOURS"
    )


def parse_report_timestamp(name: str, formats: Sequence[str] = ()) -> Column:
    """Parse a ``M/D/YYYY h:m:s AM`` timestamp, falling back to the first matching Spark pattern in ``formats``.

    Returns null for unrecognized formats and invalid dates.
    """
    return coalesce(
        _parse_slash_timestamp(quoted(name)),
        *(_parse_with_pattern(name, pattern) for pattern in formats),
    )


def parse_timestamp(name: str, date_format: str) -> Column:
    """Parse the entire string using one of ``DATE_FORMATS`` or a Spark pattern, returning null on failure.

    ``M/D/YYYY`` and ``D/M/YYYY`` may be followed by `` h:m:s AM``, and ``YYYY-MM-DD`` by a ``T`` or a space
    and ``HH:MM:SS``. The time defaults to midnight.
    """
    text_sql = quoted(name)
    with_default_time = (
        f"if(contains({text_sql}, ' '), {text_sql}, {text_sql} || ' 12:00:00 AM')"
    )
    match date_format:
        case "month_first":
            return _parse_slash_timestamp(with_default_time)
        case "day_first":
            return _parse_slash_timestamp(with_default_time, "$2-$1")
        case "iso":
            matches_format = (
                rf"{text_sql} RLIKE r'\A{_ISO_DATE}(?:[T ]\d\d:\d\d:[0-5]\d)?\z'"
            )
            return expr(
                f"try_cast(if({matches_format}, {text_sql}, NULL) AS timestamp_ntz)"
            )
    return _parse_with_pattern(name, date_format)


def log_time(name: str) -> Column:
    """Strictly parse a ``YYYY-MM-DD HH:MM:SS`` timestamp, returning null if it is invalid.

    A ``timestamp_ntz`` column is validated against the same rules without being cast to a string.
    """
    col_sql = quoted(name)
    matches_format = rf"{col_sql} RLIKE r'\A{_ISO_DATE} \d\d:\d\d:\d\d\z'"
    timestamp = f"try_cast({col_sql} AS timestamp_ntz)"
    is_valid_ntz = f"year({timestamp}) BETWEEN 1 AND 9999 AND extract(SECOND FROM {timestamp}) = second({timestamp})"
    is_valid = (
        f"if(typeof({col_sql}) = 'timestamp_ntz', {is_valid_ntz}, {matches_format})"
    )
    return expr(f"try_cast(if({is_valid}, {col_sql}, NULL) AS timestamp_ntz)")


def truncate_to_seconds(timestamp: Column | str) -> Column:
    """Drop the fractional seconds from a timestamp."""
    timestamp = as_column(timestamp)
    return timestamp - make_dt_interval(secs=extract(lit("second"), timestamp) % 1)


def parse_hhmm_hour(name: str) -> Column:
    """Extract the hour from an unpadded HHMM string, ignoring non-digits. Returns null unless it is 0 to 23."""
    digits = f"nullif(regexp_replace({quoted(name)}, '[^0-9]+', ''), '')"
    # Indexing into the valid hours checks the range without evaluating the expression twice.
    return expr(f"get(sequence(0, 23), int(left(lpad({digits}, 4, '0'), 2)))")


def weekday_name(name: str) -> Column:
    """Return the full English name of the day of the week."""
    return expr(f"get(array{WEEKDAYS}, weekday({quoted(name)}))")


def month_number(name: str) -> Column:
    """Return the month number (1 to 12) for an exact English month name, otherwise null."""
    return expr(f"int(nullif(array_position(array{MONTHS}, {quoted(name)}), 0))")


def truncate_to_week(name: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return expr(f"trunc(date({quoted(name)}), 'week')")


def week_label(week_start_col: str) -> Column:
    """Format a Monday-to-Sunday week as ``YYYY-MM-DD/YYYY-MM-DD``."""
    return expr(
        f"concat(string({quoted(week_start_col)}), '/', string(date_add({quoted(week_start_col)}, 6)))"
    )


def parse_week_label(label: Column | str) -> Column:
    """Parse the date before the first slash of a week label, returning null if it is not a valid ISO date."""
    return regexp_extract(label, rf"\A({_ISO_DATE})(?:/|\z)", 1).try_cast("date")
