"""DuckDB SQL equivalents of the spatial jobs."""

from cellweek.plans.hotspots_sql import DATED_INCIDENTS, LABELLED_CELL_WEEKS
from cellweek.plans.values_sql import CELL_KEY, CELL_WEEK_KEY

_GRID = f"""
SELECT *, round(lat_grid * 100) AS y, round(lon_grid * 100) AS x, row_number() OVER (ORDER BY {CELL_WEEK_KEY}) AS id
FROM ({LABELLED_CELL_WEEKS})
"""
_NEIGHBOUR_CONDITION = "abs(a.y - b.y) <= 1 AND abs(a.x - b.x) <= 1"
_SAME_CELL_CONDITION = "a.lat_grid = b.lat_grid AND a.lon_grid = b.lon_grid"

NEIGHBOUR_HISTORY = f"""
WITH grid AS ({_GRID})
SELECT a.week_start, a.lat_grid, a.lon_grid, a.incident_count, a.hotspot,
    count(b.id)::INT AS active_neighbours, coalesce(sum(b.hotspot), 0)::INT AS hot_neighbours,
    coalesce(sum(b.incident_count), 0)::BIGINT AS neighbour_incidents
FROM grid a LEFT JOIN grid b ON b.week_start = a.week_start - 7 AND {_NEIGHBOUR_CONDITION} AND NOT ({_SAME_CELL_CONDITION})
GROUP BY ALL
"""

HOTSPOT_STREAKS = f"""
WITH weeks AS ({LABELLED_CELL_WEEKS}), breaks AS (
    SELECT *, lag(week_start) OVER (PARTITION BY {CELL_KEY} ORDER BY week_start) AS previous
    FROM weeks WHERE hotspot = 1
), runs AS (
    SELECT *, max(week_start) FILTER (previous IS DISTINCT FROM week_start - 7)
        OVER (PARTITION BY {CELL_KEY} ORDER BY week_start) AS first_week
    FROM breaks
)
SELECT {CELL_KEY}, first_week, max(week_start) AS last_week, count(*)::INT AS weeks,
    sum(incident_count)::BIGINT AS incidents, max(incident_count) AS peak_count,
    max(week_start) = (SELECT max(week_start) FROM weeks) AS ongoing
FROM runs GROUP BY {CELL_KEY}, first_week
"""


def _connected_components_sql(across_weeks: bool) -> str:
    """Build a query that labels each hotspot cell-week with the smallest id in its connected component."""
    return f"""
    WITH RECURSIVE hot AS MATERIALIZED (FROM ({_GRID}) WHERE hotspot = 1), links AS MATERIALIZED (
        SELECT a.id AS source, b.id AS target FROM hot a JOIN hot b USING (week_start) WHERE {_NEIGHBOUR_CONDITION}
        UNION ALL
        SELECT a.id, b.id FROM hot a JOIN hot b ON {_SAME_CELL_CONDITION}
        WHERE {across_weeks} AND abs(a.week_start - b.week_start) = 7
    ), flood(origin, id) AS (
        SELECT source, source FROM links GROUP BY source HAVING min(target) = source
        UNION
        SELECT origin, target FROM flood JOIN links ON source = id WHERE target > origin
    )
    SELECT * FROM hot JOIN (SELECT id, min(origin) AS origin FROM flood GROUP BY id) USING (id)
    """


HOTSPOT_REGIONS = f"""
SELECT {CELL_WEEK_KEY}, arg_min(lat_grid, id) OVER w AS region_lat, arg_min(lon_grid, id) OVER w AS region_lon,
    count(*) OVER w AS region_cells, sum(incident_count) OVER w::BIGINT AS region_incidents
FROM ({_connected_components_sql(across_weeks=False)}) WINDOW w AS (PARTITION BY origin)
"""

HOTSPOT_EPISODES = f"""
SELECT min(week_start) AS first_week, arg_min(lat_grid, id) AS origin_lat,
    arg_min(lon_grid, id) AS origin_lon, max(week_start) AS last_week, count(*) AS cell_weeks,
    count(DISTINCT ({CELL_KEY})) AS cells, sum(incident_count)::BIGINT AS incidents,
    first(week_start ORDER BY in_week DESC, week_start) AS peak_week
FROM (
    SELECT *, sum(incident_count) OVER (PARTITION BY origin, week_start) AS in_week
    FROM ({_connected_components_sql(across_weeks=True)})
)
GROUP BY origin
"""

DENSITY_MAP = f"""
WITH places AS (
    SELECT year, floor(lat * 10000 + 0.5)::BIGINT AS y, floor(lon * 10000 + 0.5)::BIGINT AS x
    FROM ({DATED_INCIDENTS}) WHERE abs(lat) <= 90 AND abs(lon) <= 180
), strips AS (
    SELECT *, 25 * (y // 25 + unnest(range(-5, 6))) AS point_y FROM places
), points AS (
    SELECT *, 25 * (x // 25 + unnest(range(-5, 6))) AS point_x FROM strips
)
SELECT year, point_y / 10000 AS point_lat, point_x / 10000 AS point_lon, count(*) AS nearby_reports,
    3 / pi() * sum((1 - squared / 10000) ** 2) AS density
FROM (SELECT *, (point_y - y) ** 2 + (point_x - x) ** 2 AS squared FROM points)
WHERE squared < 10000 GROUP BY year, point_y, point_x
"""

HOT_WEEK_CLUSTERS = f"""
WITH grid AS ({_GRID}), yearly AS (
    SELECT year, {CELL_KEY}, y, x, count(*) FILTER (hotspot = 1 AND year(week_start) = year) AS hot_weeks
    FROM (SELECT *, unnest((SELECT list(DISTINCT year(week_start)::INT) FROM grid)) AS year FROM grid)
    GROUP BY year, {CELL_KEY}, y, x
), around AS (
    SELECT a.year, a.lat_grid, a.lon_grid, a.hot_weeks, count(*)::INT AS local_cells,
        sum(b.hot_weeks)::BIGINT AS local_hot_weeks
    FROM yearly a JOIN yearly b ON a.year = b.year AND {_NEIGHBOUR_CONDITION} GROUP BY ALL
), moments AS (
    SELECT year, count(*) AS n, avg(hot_weeks) AS m, stddev_pop(hot_weeks) AS s FROM yearly GROUP BY year
)
SELECT around.*,
    CASE WHEN s > 0 AND local_cells < n
         THEN (local_hot_weeks - local_cells * m) / (s * sqrt(local_cells * (n - local_cells) / (n - 1)))
    END AS z_score,
    CASE WHEN z_score >= 1.96 THEN 'hot' WHEN z_score <= -1.96 THEN 'cold' ELSE 'none' END AS cluster
FROM around JOIN moments USING (year)
"""
