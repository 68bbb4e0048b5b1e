"""DuckDB SQL equivalents of the data-quality checks."""

from cellweek.plans.hotspots_sql import FIRST_REPORTS
from cellweek.plans.values_sql import (
    CATEGORICAL_FEATURES,
    HISTORY_FEATURES,
    NUMERIC_FEATURES,
    parse_week_label_start,
    parse_number,
    present,
    union_all,
)

_INPUTS = NUMERIC_FEATURES + CATEGORICAL_FEATURES

STRIPPED_FEATURE = r"regexp_replace(feature, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')"


def _column_problems_sql(table: str) -> str:
    return f"""
    WITH stored AS (DESCRIBE {table}), wanted AS (SELECT unnest({_INPUTS}) AS column_name), nulls AS (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\\0' FROM {table})
        ON COLUMNS(*) INTO NAME column_name VALUE null_count
    )
    SELECT '{table}' AS table_name, * FROM (
        SELECT column_name, 'has_nulls' AS problem, null_count
        FROM nulls JOIN wanted USING (column_name) WHERE null_count > 0
        UNION ALL SELECT column_name, 'absent', NULL FROM wanted ANTI JOIN stored USING (column_name)
        UNION ALL SELECT column_name, 'unexpected', NULL FROM stored ANTI JOIN wanted USING (column_name)
        UNION ALL SELECT column_name, 'not_numeric', NULL FROM stored
        WHERE column_name IN {NUMERIC_FEATURES} AND column_type NOT IN ('INTEGER', 'BIGINT', 'DOUBLE')
    )
    """


COLUMN_PROBLEMS = union_all(
    map(_column_problems_sql, ("form_requests", "prediction_history", "holdout_scores"))
)

_LEAKAGE_CASES = " ".join(
    f"WHEN name IN ('{column}', 'num__{column}') OR starts_with(name, 'cat__{column}_') THEN '{column}'"
    for column in ("incident_count", "hotspot", "week_start", "week")
)

LEAKED_COLUMNS = f"""
SELECT forest_id, CASE {_LEAKAGE_CASES} END AS leaked_column, count(*) AS line_count,
    min(line_id) AS first_line_id
FROM (SELECT *, {STRIPPED_FEATURE} AS name FROM importance_lines)
WHERE leaked_column IS NOT NULL GROUP BY ALL
"""

SPLIT_CHECKS = f"""
WITH firsts AS MATERIALIZED (
    SELECT week_start, year AS occurred, year(received_at) AS received
    FROM ({FIRST_REPORTS}) JOIN incident_reports USING (row_id)
)
""" + union_all(
    f"""
    SELECT '{basis}' AS basis, {cutoff} AS cutoff_year, count(*) FILTER (trains) AS train_rows,
        count(*) FILTER (NOT trains) AS test_rows, max(latest) AS last_train_week,
        min(week_start) FILTER (NOT trains) AS first_test_week,
        count(*) FILTER (NOT trains AND week_start < latest) AS early_test_rows,
        early_test_rows = 0 AS passed
    FROM (
        SELECT week_start, {basis} < {cutoff} AS trains, max(week_start) FILTER (trains) OVER () AS latest
        FROM firsts
    )
    """ for basis in ("occurred", "received") for cutoff in range(2021, 2025)
)

MONTH_NAMES = "[monthname(make_date(2024, m, 1)) FOR m IN range(1, 13)]"
_DAY_NAMES = "[dayname(make_date(2024, 1, d)) FOR d IN range(1, 8)]"
_LIMITS = {
    "year": "2020 AND 2100",
    "hour": "0 AND 23",
    "area": "1 AND 25",
    "lat_grid": "33 AND 35",
    "lon_grid": "-119 AND -117",
    **dict.fromkeys(HISTORY_FEATURES.split(", "), "0 AND 9223372036854775807"),
}


def _violations_sql(table: str, id_columns: str, cases_by_field: dict[str, str]) -> str:
    return union_all(f"""
        SELECT DISTINCT {id_columns}, '{field}' AS field, CASE {cases} END AS reason,
            {field}::VARCHAR AS raw_value
        FROM {table} WHERE reason IS NOT NULL
        """ for field, cases in cases_by_field.items())


def _numeric_cases_sql(field: str, bounds: str) -> str:
    return f"""WHEN {parse_number(field)} IS NULL THEN 'not_numeric'
        WHEN {parse_number(field)} NOT BETWEEN {bounds} THEN 'out_of_range'"""


REQUEST_VIOLATIONS = _violations_sql(
    "form_requests",
    "request_id",
    {field: _numeric_cases_sql(field, bounds) for field, bounds in _LIMITS.items()}
    | {
        field: f"WHEN {field} IS NULL OR NOT list_contains({valid_names}, {field}) THEN 'unknown_name'"
        for field, valid_names in (("month", MONTH_NAMES), ("day_of_week", _DAY_NAMES))
    },
)

RECORD_VIOLATIONS = _violations_sql(
    "prediction_history",
    "log_id",
    {
        "prediction": """WHEN prediction IS NULL THEN 'absent'
            WHEN prediction NOT IN (0, 1) THEN 'out_of_range'""",
        "prediction_label": "WHEN prediction_label IS NULL THEN 'absent'",
        "probability": f"WHEN probability IS NULL THEN 'absent' {_numeric_cases_sql('probability', '0 AND 1')}",
    },
)

_IMPORTANCE_LINE_VIOLATIONS = _violations_sql(
    "importance_lines",
    "line_id, forest_id",
    {
        "feature": f"""WHEN {present("feature")} IS NULL THEN 'missing'
            WHEN {STRIPPED_FEATURE} = '' THEN 'blank'""",
        "importance": f"WHEN {parse_number('importance')} IS NULL THEN 'not_numeric'",
    },
)

IMPORTANCE_VIOLATIONS = f"SELECT line_id, field, forest_id, reason, raw_value FROM ({_IMPORTANCE_LINE_VIOLATIONS})"

WEEK_LABEL_STARTS = f"""
SELECT week_label, {parse_week_label_start("week_label")} AS week_start, count(*) AS row_count
FROM (SELECT coalesce(week_label, '') AS week_label FROM holdout_scores) GROUP BY week_label
"""
