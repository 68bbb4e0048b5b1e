"""DuckDB SQL helpers for parsing raw values, shared by the other ``*_sql`` modules."""

MISSING_VALUES = "('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN', 'nan')"
CELL_KEY = "lat_grid, lon_grid"
CELL_WEEK_KEY = f"week_start, {CELL_KEY}"
HISTORY_FEATURES = "lag_1, lag_2, lag_3, rolling_4, total_previous"
FEATURE_COLUMNS = f"year, month, day_of_week, hour, area, area_name, {CELL_KEY}, dominant_category, dominant_premise, {HISTORY_FEATURES}"
NUMERIC_FEATURES = f"year, month, hour, area, {CELL_KEY}, {HISTORY_FEATURES}".split(
    ", "
)
CATEGORICAL_FEATURES = [
    "day_of_week",
    "area_name",
    "dominant_category",
    "dominant_premise",
]
RAW_FIELDS = (
    "date_occ, time_occ, area, area_name, category_code, category, premise, lat, lon"
)


def union_all(queries) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def present(text: str) -> str:
    """Return SQL that replaces missing-value markers with NULL."""
    return f"CASE WHEN {text} NOT IN {MISSING_VALUES} THEN {text} END"


def parse_number(text: str) -> str:
    """Return SQL that parses a string as a finite number (NULL if invalid)."""
    value = f"TRY_CAST(trim({text}) AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END)"


def _parse_timestamp(text: str, pattern: str, timestamp_format: str) -> str:
    value = f"try_strptime({text}, '{timestamp_format}')"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') AND year({value}) > 0 THEN {value} END)"


def parse_report_timestamp(text: str) -> str:
    """Return SQL that parses a report's date string as a timestamp (NULL if invalid)."""
    pattern = r"\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d? [AP]M"
    return _parse_timestamp(f"upper({text})", pattern, "%m/%d/%Y %I:%M:%S %p")


def parse_slash_timestamp(text: str, date_format: str) -> str:
    """Return SQL that parses a slash-separated date with an optional 12-hour time (NULL if invalid)."""
    date_pattern = r"\d\d?/\d\d?/\d{4}"
    with_time = _parse_timestamp(
        f"upper({text})",
        date_pattern + r" \d\d?:\d\d?:\d\d? [AP]M",
        f"{date_format} %I:%M:%S %p",
    )
    return f"coalesce({with_time}, {_parse_timestamp(text, date_pattern, date_format)})"


def parse_iso_timestamp(text: str) -> str:
    """Return SQL that parses an ISO date with an optional 24-hour time (NULL if invalid)."""
    with_time = parse_log_timestamp(f"replace({text}, 'T', ' ')")
    date_only = _parse_timestamp(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d")
    return f"coalesce({with_time}, {date_only})"


def parse_log_timestamp(text: str) -> str:
    """Return SQL that parses a log entry's timestamp (NULL if invalid)."""
    return _parse_timestamp(
        text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"
    )


def parse_week_label_start(label: str) -> str:
    """Return SQL that parses the start date of a week label (NULL if invalid)."""
    return (
        _parse_timestamp(f"split_part({label}, '/', 1)", r"\d{4}-\d\d-\d\d", "%Y-%m-%d")
        + "::DATE"
    )


def truncate_to_week(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the Monday that starts its week."""
    return f"date_trunc('week', {timestamp})::DATE"


def corner(degrees: str, cell_size: float = 0.01) -> str:
    """Return SQL that snaps a coordinate to the south or west edge of its grid cell."""
    return f"round(floor({degrees} / {cell_size}::DOUBLE) * {cell_size}::DOUBLE, 4)"


def percentage(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage, rounded half up to two decimals using integer arithmetic."""
    return f"((20000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0))::DOUBLE / 100"
