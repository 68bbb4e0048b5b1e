"""DuckDB SQL equivalents of the exact profiling jobs."""

from cellweek.plans.hotspots_sql import DATED_INCIDENTS
from cellweek.plans.ingest_sql import CLEAN_INCIDENTS
from cellweek.plans.values_sql import (
    RAW_FIELDS,
    parse_number,
    present,
    parse_report_timestamp,
    union_all,
)

_STRING_COLUMNS = f"{RAW_FIELDS}, district, victim_age, address, narrative".split(", ")
_COLUMN_TYPES = {
    "row_id": "bigint",
    "report_no": "bigint",
    "received_at": "timestamp_ntz",
}

TABLE_OVERVIEW = union_all(f"""
    SELECT '{name}' AS column_name, '{_COLUMN_TYPES.get(name, "string")}' AS data_type,
        count(*) AS row_count, count(*) - count(v) AS missing_count, count(v) AS present_count
    FROM (SELECT {name if name in _COLUMN_TYPES else present(name)} AS v FROM incident_reports)
    """ for name in [*_COLUMN_TYPES, *_STRING_COLUMNS])

TEXT_STATISTICS = union_all(f"""
    SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count,
        count(*) AS distinct_count, first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count
    FROM (SELECT {present(name)} AS v, count(*) AS n FROM incident_reports GROUP BY v)
    WHERE v IS NOT NULL
    """ for name in _STRING_COLUMNS)

COLUMN_PROFILE = f"""
SELECT * EXCLUDE (value_count) FROM ({TABLE_OVERVIEW}) LEFT JOIN ({TEXT_STATISTICS}) USING (column_name)
"""

CLEAN_NULL_COUNTS = f"""
UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\\0' FROM ({CLEAN_INCIDENTS}))
ON COLUMNS(*) INTO NAME column_name VALUE missing_count
"""

CLEAN_DISTINCT_COUNTS = f"WITH clean AS ({CLEAN_INCIDENTS}) " + union_all(
    f"SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_count FROM clean"
    for name in ("day_of_week", "area_name", "category", "premise")
)

FIRST_AND_LAST_ROWS = union_all(f"""
    SELECT '{side}' AS side, row_number() OVER (ORDER BY row_id)::INT AS position, *
    FROM (SELECT row_id, report_no, {RAW_FIELDS} FROM incident_reports ORDER BY row_id {sort_order} LIMIT 5)
    """ for side, sort_order in (("first", "ASC"), ("last", "DESC")))

DUPLICATE_ROW_COUNT = f"""
SELECT coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS distinct_rows,
    row_count - distinct_rows AS duplicate_rows, count(*) FILTER (n > 1) AS repeated_groups
FROM (
    SELECT count(*) AS n FROM incident_reports
    GROUP BY report_no, received_at, {", ".join(map(present, _STRING_COLUMNS))}
)
"""

NUMERIC_STATISTICS = union_all(
    f"""
    SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS stddev,
        min(v) AS minimum, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
        quantile_cont(v, 0.75) AS p75, max(v) AS maximum
    FROM (SELECT {parse_number(name)} AS v FROM incident_reports)
    """
    for name in (
        "time_occ",
        "area",
        "district",
        "category_code",
        "victim_age",
        "lat",
        "lon",
    )
)

DATE_PARSE_AUDIT = f"""
SELECT count(*) AS row_count, count(*) - count(t) AS unparsable_count,
    count(*) - count({present("date_occ")}) AS missing_count, min(t) AS earliest, max(t) AS latest
FROM (SELECT date_occ, {parse_report_timestamp("date_occ")} AS t FROM incident_reports)
"""

REPORTING_DELAY = f"""
SELECT year, area, count(*) AS reports, count(*) FILTER (received_at >= week_start + 7) AS late_reports,
    count(*) FILTER (delay < 0) AS early_reports, quantile_cont(delay::DOUBLE, 0.5) AS median_days,
    quantile_cont(delay::DOUBLE, 0.95) AS p95_days, max(delay)::INT AS max_days
FROM (
    SELECT d.*, received_at, received_at::DATE - occurred_at::DATE AS delay
    FROM ({DATED_INCIDENTS}) d JOIN incident_reports USING (row_id)
)
GROUP BY year, area
"""
