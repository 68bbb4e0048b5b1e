"""DuckDB SQL equivalents of the individual pipeline steps."""

from cellweek.plans.checks_sql import MONTH_NAMES
from cellweek.plans.features_sql import (
    CELL_HISTORY,
    CELL_WEEK_PROFILES,
    DETAIL_COLUMNS,
    SPLIT,
)
from cellweek.plans.hotspots_sql import (
    FIRST_REPORTS,
    LABELLED_CELL_WEEKS,
    assign_cell_weeks_sql,
)
from cellweek.plans.ingest_sql import CLEAN_INCIDENTS, clean_reports_sql
from cellweek.plans.training_sql import DESIGN_MATRIX
from cellweek.plans.values_sql import (
    CELL_KEY,
    HISTORY_FEATURES,
    FEATURE_COLUMNS,
    CELL_WEEK_KEY,
    NUMERIC_FEATURES,
    parse_number,
    parse_report_timestamp,
)

# Clean with placeholder coordinates so that no report is dropped; the second query also blanks the dates.
_ALL_TYPED = clean_reports_sql(
    "(SELECT * REPLACE ('1' AS lat, '1' AS lon) FROM incident_reports)"
)
_TYPED_WITHOUT_DATES = clean_reports_sql(
    "(SELECT * REPLACE ('1' AS lat, '1' AS lon, '' AS date_occ) FROM incident_reports)"
)

EVENT_TIMES = f"SELECT row_id, date_occ, {parse_report_timestamp('date_occ')} AS occurred_at FROM incident_reports"

CALENDAR_FIELDS = (
    f"SELECT row_id, occurred_at, year, month, day, day_of_week FROM ({_ALL_TYPED})"
)

PARSED_HOURS = f"""
SELECT row_id, time_occ, nullif(hour, -1) AS hour FROM ({_TYPED_WITHOUT_DATES}) JOIN incident_reports USING (row_id)
"""

RESOLVED_HOURS = f"""
SELECT row_id, time_occ, occurred_at, hour FROM ({_ALL_TYPED}) JOIN incident_reports USING (row_id)
"""

RAW_NUMBERS = f"""
SELECT row_id, {parse_number("area")} AS area, {parse_number("category_code")} AS category_code,
    {parse_number("lat")} AS lat, {parse_number("lon")} AS lon
FROM incident_reports
"""

VALID_COORDINATES = f"SELECT row_id, lat, lon FROM ({CLEAN_INCIDENTS})"

FILLED_DEFAULTS = f"SELECT row_id, area, category_code, area_name, category, premise FROM ({_ALL_TYPED})"

INCIDENT_WEEKS = f"SELECT row_id, occurred_at, week_start, week FROM ({assign_cell_weeks_sql(CLEAN_INCIDENTS)})"

INCIDENT_CELLS = f"SELECT row_id, lat, lon, {CELL_KEY} FROM ({assign_cell_weeks_sql(CLEAN_INCIDENTS)})"

WEEKLY_COUNTS = f"SELECT {CELL_WEEK_KEY}, incident_count FROM ({LABELLED_CELL_WEEKS})"

THRESHOLD = f"SELECT max(threshold) AS threshold FROM ({LABELLED_CELL_WEEKS})"

DOMINANT_VALUES = f"SELECT * EXCLUDE (year, month) FROM ({CELL_WEEK_PROFILES})"

FIRST_VALUES = f"SELECT {CELL_WEEK_KEY}, year, month FROM ({FIRST_REPORTS})"

FIRST_REPORT_DETAILS = f"SELECT {CELL_WEEK_KEY}, incident_count, row_id, {DETAIL_COLUMNS} FROM ({FIRST_REPORTS})"

SORTED_FIRST_REPORT_DETAILS = (
    f"{FIRST_REPORT_DETAILS} ORDER BY week_start, year, month, day, hour, {CELL_KEY}"
)

SPLIT_ASSIGNMENTS = f"SELECT *, {SPLIT} FROM ({FIRST_VALUES})"

LAGS = (
    f"SELECT {CELL_WEEK_KEY}, incident_count, lag_1, lag_2, lag_3 FROM ({CELL_HISTORY})"
)

ROLLING_SUMS = (
    f"SELECT {CELL_WEEK_KEY}, incident_count, rolling_4 FROM ({CELL_HISTORY})"
)

CUMULATIVE_SUMS = (
    f"SELECT {CELL_WEEK_KEY}, incident_count, total_previous FROM ({CELL_HISTORY})"
)

COMPLETE_HISTORIES = f"SELECT {CELL_WEEK_KEY}, incident_count, {HISTORY_FEATURES} FROM ({CELL_HISTORY}) WHERE complete"

_Z_SCORES = ", ".join(
    f"max(encoded_value) FILTER (feature = 'num__{name}') AS num__{name}"
    for name in NUMERIC_FEATURES
)

STANDARDIZED_INPUTS = f"SELECT {CELL_WEEK_KEY}, split, {_Z_SCORES} FROM ({DESIGN_MATRIX}) GROUP BY {CELL_WEEK_KEY}, split"

ACTIVE_INDICATORS = f"""
SELECT {CELL_WEEK_KEY}, split, position - {len(NUMERIC_FEATURES)} AS position, feature
FROM ({DESIGN_MATRIX}) WHERE starts_with(feature, 'cat__')
"""

_INTEGER_CASTS = ", ".join(
    f"TRY_CAST(trunc({parse_number(name)}) AS {sql_type}) AS {name}"
    for columns, sql_type in (("year, hour, area", "INT"), (HISTORY_FEATURES, "BIGINT"))
    for name in columns.split(", ")
)

TYPED_REQUESTS = f"""
SELECT * REPLACE (
    list_position({MONTH_NAMES}, month) AS month, {_INTEGER_CASTS},
    {parse_number("lat_grid")} AS lat_grid, {parse_number("lon_grid")} AS lon_grid
)
FROM (SELECT DISTINCT request_id, {FEATURE_COLUMNS} FROM form_requests)
"""
