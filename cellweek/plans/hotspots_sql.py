"""DuckDB SQL equivalents of the labelling jobs."""

from cellweek.plans.ingest_sql import CLEAN_INCIDENTS
from cellweek.plans.values_sql import (
    CELL_KEY,
    CELL_WEEK_KEY,
    corner,
    parse_iso_timestamp,
    truncate_to_week,
    parse_number,
    percentage,
    present,
    parse_slash_timestamp,
    union_all,
)


def assign_cell_weeks_sql(clean_query: str, cell_size: float = 0.01) -> str:
    """Return SQL that assigns each cleaned report a grid cell and a nullable week."""
    return f"""
    SELECT *, {truncate_to_week("occurred_at")} AS week_start, week_start || '/' || (week_start + 6) AS week,
        {corner("lat", cell_size)} AS lat_grid, {corner("lon", cell_size)} AS lon_grid
    FROM ({clean_query})
    """


def label_cell_weeks_sql(
    clean_query: str, cell_size: float = 0.01, quantile: float = 0.75
) -> str:
    """Return SQL that counts cleaned reports per cell-week and labels the hotspots."""
    return f"""
    SELECT *, (incident_count >= threshold)::INT AS hotspot
    FROM (
        SELECT {CELL_WEEK_KEY}, count(*) AS incident_count,
            quantile_cont(count(*)::DOUBLE, {quantile}::DOUBLE) OVER () AS threshold
        FROM ({assign_cell_weeks_sql(clean_query, cell_size)}) WHERE week_start IS NOT NULL GROUP BY {CELL_WEEK_KEY}
    )
    """


DATED_INCIDENTS = f"SELECT * FROM ({assign_cell_weeks_sql(CLEAN_INCIDENTS)}) WHERE week_start IS NOT NULL"

LABELLED_CELL_WEEKS = label_cell_weeks_sql(CLEAN_INCIDENTS)

LABELLED_INCIDENTS = f"""
SELECT p.* EXCLUDE (week_start), incident_count, hotspot
FROM ({assign_cell_weeks_sql(CLEAN_INCIDENTS)}) p LEFT JOIN ({LABELLED_CELL_WEEKS}) USING ({CELL_WEEK_KEY})
"""

FIRST_REPORTS = f"""
SELECT * FROM ({DATED_INCIDENTS}) JOIN ({LABELLED_CELL_WEEKS}) USING ({CELL_WEEK_KEY})
QUALIFY row_number() OVER (PARTITION BY {CELL_WEEK_KEY} ORDER BY row_id) = 1
"""

HOTSPOT_SUMMARY = f"""
SELECT count(*) AS cell_weeks, max(threshold) AS threshold,
    count(*) FILTER (hotspot = 1) AS hotspots, count(*) FILTER (hotspot = 0) AS non_hotspots,
    {percentage("hotspots", "cell_weeks")} AS hotspot_pct, count(DISTINCT ({CELL_KEY})) AS cells,
    count(DISTINCT week_start) AS weeks, count(DISTINCT area_name) AS area_names
FROM ({FIRST_REPORTS})
"""

CLASS_BALANCE = union_all(
    f"""
    SELECT '{grain}' AS grain, hotspot, count(*) AS row_count,
        {percentage("count(*)", "sum(count(*)) OVER ()")} AS pct
    FROM ({query}) WHERE hotspot IS NOT NULL GROUP BY hotspot
    """
    for grain, query in (
        ("report", LABELLED_INCIDENTS),
        ("cell_week", LABELLED_CELL_WEEKS),
    )
)

HOTSPOT_SENSITIVITY = f"WITH clean AS ({CLEAN_INCIDENTS}) " + union_all(f"""
    SELECT {cell_size}::DOUBLE AS cell_size, {percentile} AS percentile, count(DISTINCT ({CELL_KEY})) AS cells,
        count(*) AS cell_weeks, threshold, sum(hotspot)::BIGINT AS hotspots,
        sum(hotspot * incident_count) / sum(incident_count) AS captured_share
    FROM ({label_cell_weeks_sql("FROM clean", cell_size, percentile / 100)}) GROUP BY threshold
    """ for cell_size in (0.005, 0.01, 0.02) for percentile in (50, 75, 90))

_DEDUPLICATED_REPORTS = f"""
SELECT c.* FROM ({CLEAN_INCIDENTS}) c JOIN incident_reports r USING (row_id)
WHERE occurred_at IS NOT NULL
QUALIFY r.report_no IS NULL OR row_number() OVER (PARTITION BY r.report_no ORDER BY row_id) = 1
"""

DUPLICATE_REPORT_IMPACT = f"""
SELECT {CELL_WEEK_KEY}, a.incident_count, a.hotspot,
    coalesce(u.incident_count, 0) AS unique_count, coalesce(u.hotspot, 0) AS unique_hotspot
FROM ({LABELLED_CELL_WEEKS}) a LEFT JOIN ({label_cell_weeks_sql(_DEDUPLICATED_REPORTS)}) u USING ({CELL_WEEK_KEY})
WHERE a.incident_count <> unique_count OR a.hotspot <> unique_hotspot
"""

RECOVERED_DATES = f"""
WITH readings AS (
    SELECT row_id, {present("date_occ")} AS text, {parse_number("lat")} AS lat, {parse_number("lon")} AS lon,
        {parse_slash_timestamp("date_occ", "%m/%d/%Y")} AS month_first, {parse_iso_timestamp("date_occ")} AS iso,
        {parse_slash_timestamp("date_occ", "%d/%m/%Y")} AS day_first
    FROM incident_reports
), dated AS (
    SELECT row_id, lat, lon, coalesce(month_first, iso, day_first) AS occurred_at,
        CASE WHEN text IS NULL THEN 'missing' WHEN month_first IS NOT NULL THEN 'month_first'
             WHEN iso IS NOT NULL THEN 'iso' WHEN day_first IS NOT NULL THEN 'day_first'
             ELSE 'unreadable' END AS layout
    FROM readings
), located AS (FROM dated WHERE lat <> 0 AND lon <> 0), labels AS (
    SELECT row_id, incident_count, hotspot
    FROM ({assign_cell_weeks_sql("FROM located")}) JOIN ({label_cell_weeks_sql("FROM located")}) USING ({CELL_WEEK_KEY})
)
SELECT row_id, layout, occurred_at, incident_count, hotspot FROM dated LEFT JOIN labels USING (row_id)
"""
