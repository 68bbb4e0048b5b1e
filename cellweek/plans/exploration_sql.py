"""DuckDB SQL equivalents of the exploration jobs."""

from cellweek.plans.hotspots_sql import (
    DATED_INCIDENTS,
    FIRST_REPORTS,
    LABELLED_CELL_WEEKS,
)
from cellweek.plans.ingest_sql import CLEAN_INCIDENTS
from cellweek.plans.values_sql import CELL_KEY, CELL_WEEK_KEY, union_all


def _count_by_sql(column: str, source_sql: str = FIRST_REPORTS) -> str:
    return (
        f"SELECT {column}, count(*) AS row_count FROM ({source_sql}) GROUP BY {column}"
    )


CELL_WEEKS_BY_YEAR = _count_by_sql("year")

CELL_WEEKS_BY_WEEKDAY = f"""
SELECT day_of_week, position, coalesce(row_count, 0) AS row_count
FROM (SELECT i::INT AS position, dayname(DATE '2023-12-31' + i::INT) AS day_of_week FROM range(1, 8) t(i))
LEFT JOIN ({_count_by_sql("day_of_week")}) USING (day_of_week)
"""

REPORTS_BY_HOUR = _count_by_sql("hour", CLEAN_INCIDENTS)

TOP_CATEGORIES = (
    f"{_count_by_sql('category')} ORDER BY row_count DESC, category LIMIT 10"
)

CHART_BARS = union_all(
    f"""
    SELECT '{chart}' AS chart, {column}::VARCHAR AS bar,
        row_number() OVER (ORDER BY {order_by})::INT AS position, row_count AS cell_weeks
    FROM ({counts_sql})
    """
    for chart, column, order_by, counts_sql in (
        ("year", "year", "year", CELL_WEEKS_BY_YEAR),
        ("weekday", "day_of_week", "position", CELL_WEEKS_BY_WEEKDAY),
        ("hour", "hour", "hour", _count_by_sql("hour")),
        ("category", "category", "row_count DESC, category", TOP_CATEGORIES),
        ("hotspot", "hotspot", "hotspot", _count_by_sql("hotspot")),
    )
)

PEAK_VALUES = f"WITH report AS ({CLEAN_INCIDENTS}), cell_week AS ({FIRST_REPORTS}) " + union_all(
    f"""
    SELECT '{grain}' AS grain, '{column}' AS column_name, {column}::VARCHAR AS peak_value,
        count(*) AS row_count
    FROM {grain} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY row_count DESC, {column} LIMIT 1
    """
    for grain in ("cell_week", "report")
    for column in ("category", "day_of_week", "hour", "year")
)

ACTIVE_CELLS = f"""
SELECT {CELL_KEY}, count(*) AS active_weeks, sum(hotspot)::BIGINT AS hotspot_weeks,
    sum(incident_count)::BIGINT AS incidents, min(week_start) AS first_week, max(week_start) AS last_week
FROM ({LABELLED_CELL_WEEKS}) GROUP BY {CELL_KEY}
"""

HOTSPOT_CELLS = f"SELECT * FROM ({ACTIVE_CELLS}) WHERE hotspot_weeks > 0"

TOP_CELLS_BY_AREA = f"""
WITH groups AS (
    SELECT {CELL_WEEK_KEY}, area, sum(n)::BIGINT AS area_reports,
        first(category ORDER BY n DESC, category) AS top_category
    FROM (SELECT {CELL_WEEK_KEY}, area, category, count(*) AS n FROM ({DATED_INCIDENTS}) GROUP BY ALL)
    GROUP BY {CELL_WEEK_KEY}, area
)
SELECT week_start, area,
    row_number() OVER (PARTITION BY week_start, area ORDER BY area_reports DESC, {CELL_KEY})::INT AS cell_rank,
    {CELL_KEY}, area_reports, top_category, incident_count, hotspot
FROM groups JOIN ({LABELLED_CELL_WEEKS}) USING ({CELL_WEEK_KEY}) QUALIFY cell_rank <= 3
"""

AREA_YEAR_ROLLUP = f"""
SELECT CASE grouping(year, area_name, category)
        WHEN 0 THEN 'category' WHEN 1 THEN 'area' WHEN 3 THEN 'year' ELSE 'total' END AS level,
    year, area_name, category, count(*) AS reports, sum(hotspot)::BIGINT AS hotspot_reports,
    avg(hotspot) AS hotspot_share, count(DISTINCT ({CELL_KEY})) AS cells
FROM ({DATED_INCIDENTS}) JOIN ({LABELLED_CELL_WEEKS}) USING ({CELL_WEEK_KEY})
GROUP BY ROLLUP (year, area_name, category) HAVING count(*) > 0
"""
