"""DuckDB SQL equivalents of the feature jobs."""

from cellweek.plans.hotspots_sql import (
    FIRST_REPORTS,
    LABELLED_CELL_WEEKS,
    label_cell_weeks_sql,
    assign_cell_weeks_sql,
)
from cellweek.plans.ingest_sql import CLEAN_INCIDENTS
from cellweek.plans.values_sql import (
    CELL_KEY,
    HISTORY_FEATURES,
    CELL_WEEK_KEY,
    truncate_to_week,
    parse_number,
    union_all,
)

SPLIT = "CASE WHEN year < 2024 THEN 'train' ELSE 'test' END AS split"
DETAIL_COLUMNS = "year, month, day, day_of_week, hour, area, area_name, category_code, category, premise"

_MODE_SOURCE_COLUMNS = [
    "day_of_week",
    "hour",
    "area",
    "area_name",
    "category",
    "premise",
]
_MODE_PROJECTION = "day_of_week, hour, area, area_name, category AS dominant_category, premise AS dominant_premise"


def _history_features_sql(counts_query: str) -> str:
    return f"""
    SELECT *, lag(incident_count, 1) OVER w AS lag_1, lag(incident_count, 2) OVER w AS lag_2,
        lag(incident_count, 3) OVER w AS lag_3,
        sum(incident_count) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)::BIGINT AS rolling_4,
        sum(incident_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::BIGINT
            AS total_previous
    FROM ({counts_query}) WINDOW w AS (PARTITION BY {CELL_KEY} ORDER BY week_start)
    """


def _profiles_sql(clean_query: str) -> str:
    frequency_exprs = ", ".join(
        f"count(*) OVER (PARTITION BY {CELL_WEEK_KEY}, {name}) AS {name}_votes"
        for name in _MODE_SOURCE_COLUMNS
    )
    mode_exprs = ", ".join(
        f"first({name} ORDER BY {name}_votes DESC, {name}) AS {name}"
        for name in _MODE_SOURCE_COLUMNS
    )
    return f"""
    SELECT {CELL_WEEK_KEY}, arg_min(year, row_id) AS year, arg_min(month, row_id) AS month, {mode_exprs}
    FROM (SELECT *, {frequency_exprs} FROM ({assign_cell_weeks_sql(clean_query)}) WHERE week_start IS NOT NULL) GROUP BY {CELL_WEEK_KEY}
    """


def feature_table_sql(clean_query: str) -> str:
    """Return SQL that builds the feature table from a query of cleaned reports."""
    return f"""
    SELECT {CELL_WEEK_KEY}, year, month, {_MODE_PROJECTION}, {HISTORY_FEATURES}, incident_count, hotspot, {SPLIT}
    FROM ({_history_features_sql(label_cell_weeks_sql(clean_query))}) JOIN ({_profiles_sql(clean_query)}) USING ({CELL_WEEK_KEY})
    WHERE lag_3 IS NOT NULL
    """


CELL_WEEK_PROFILES = _profiles_sql(CLEAN_INCIDENTS)

FEATURE_TABLE = feature_table_sql(CLEAN_INCIDENTS)

INPUTS_AND_LABELS = f"SELECT * EXCLUDE (incident_count) FROM ({FEATURE_TABLE})"

SNAPSHOT_TABLE = f"SELECT {CELL_WEEK_KEY}, week, row_id, {DETAIL_COLUMNS}, hotspot, {SPLIT} FROM ({FIRST_REPORTS})"

CELL_HISTORY = f"""
SELECT {CELL_WEEK_KEY}, incident_count, {HISTORY_FEATURES},
    row_number() OVER (PARTITION BY {CELL_KEY} ORDER BY week_start) > 3 AS complete
FROM ({_history_features_sql(LABELLED_CELL_WEEKS)})
"""

CALENDAR_HISTORY = _history_features_sql(f"""
WITH counts AS ({LABELLED_CELL_WEEKS}), calendar AS (
    SELECT {CELL_KEY}, unnest(
        generate_series(min(week_start), (SELECT max(week_start) FROM counts), INTERVAL 7 DAY)
    )::DATE AS week_start
    FROM counts GROUP BY {CELL_KEY}
)
SELECT {CELL_WEEK_KEY}, coalesce(incident_count, 0) AS incident_count FROM calendar LEFT JOIN counts USING ({CELL_WEEK_KEY})
""")

FORECAST_TABLE = f"""
SELECT *, (incident_count >= threshold)::INT AS hotspot, {SPLIT}
FROM (
    SELECT {CELL_WEEK_KEY}, year(week_start)::INT AS year, month(week_start)::INT AS month, {_MODE_PROJECTION},
        {HISTORY_FEATURES}, incident_count,
        (SELECT quantile_cont(incident_count::DOUBLE, 0.75) FROM ({LABELLED_CELL_WEEKS})
         WHERE week_start < DATE '2024-01-01') AS threshold
    FROM (
        SELECT c.*, p.* EXCLUDE ({CELL_WEEK_KEY}) FROM ({CALENDAR_HISTORY}) c ASOF JOIN ({CELL_WEEK_PROFILES}) p
        ON c.lat_grid = p.lat_grid AND c.lon_grid = p.lon_grid AND c.week_start > p.week_start
    )
    WHERE lag_3 IS NOT NULL
)
"""

REQUEST_HISTORY = f"""
WITH asks AS (
    SELECT DISTINCT request_id, {truncate_to_week("submitted_at")} AS week_start,
        {parse_number("lat_grid")} AS lat_grid, {parse_number("lon_grid")} AS lon_grid
    FROM form_requests
), found AS (
    SELECT a.*, max(c.week_start) AS history_week,
        list(incident_count ORDER BY c.week_start DESC) AS counts
    FROM asks a LEFT JOIN ({LABELLED_CELL_WEEKS}) c
    ON a.lat_grid = c.lat_grid AND a.lon_grid = c.lon_grid AND c.week_start < a.week_start
    WHERE a.lat_grid IS NOT NULL AND a.lon_grid IS NOT NULL GROUP BY ALL
)
SELECT request_id, {CELL_WEEK_KEY}, history_week, counts[1] AS lag_1, counts[2] AS lag_2, counts[3] AS lag_3,
    list_sum(counts[1:4])::BIGINT AS rolling_4, list_sum(counts)::BIGINT AS total_previous
FROM found
"""

SPLIT_SUMMARY = f"""
WITH fates AS (
    SELECT s.*, CASE WHEN complete THEN split ELSE 'dropped' END AS fate
    FROM ({SNAPSHOT_TABLE}) s JOIN ({CELL_HISTORY}) USING ({CELL_WEEK_KEY})
)
""" + union_all(
    f"""
    SELECT '{subset}' AS subset, count(*) AS row_count, count(*) FILTER (hotspot = 1) AS hotspots,
        count(*) FILTER (hotspot = 0) AS non_hotspots, min(year) AS min_year, max(year) AS max_year,
        min(week_start) AS first_week, max(week_start) AS last_week
    FROM fates WHERE '{subset}' IN (fate, 'all')
    """ for subset in ("train", "test", "dropped", "all")
)

CLASS_WEIGHTS = f"""
SELECT {CELL_WEEK_KEY}, hotspot,
    count(*) OVER () / (count(DISTINCT hotspot) OVER () * count(*) OVER (PARTITION BY hotspot)) AS weight
FROM ({FEATURE_TABLE}) WHERE split = 'train'
"""
