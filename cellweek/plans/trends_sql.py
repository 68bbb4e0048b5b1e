"""DuckDB SQL equivalents of the trend jobs."""

from cellweek.plans.features_sql import CALENDAR_HISTORY
from cellweek.plans.hotspots_sql import DATED_INCIDENTS, LABELLED_CELL_WEEKS
from cellweek.plans.values_sql import CELL_KEY, CELL_WEEK_KEY

_WEEKLY_CELL_STATES = f"""
SELECT c.*, hotspot, CASE hotspot WHEN 1 THEN 'hot' WHEN 0 THEN 'active' ELSE 'quiet' END AS state
FROM ({CALENDAR_HISTORY}) c LEFT JOIN ({LABELLED_CELL_WEEKS}) USING ({CELL_WEEK_KEY})
"""

HOTSPOT_TRANSITIONS = f"""
WITH weeks AS MATERIALIZED ({_WEEKLY_CELL_STATES}), steps AS (
    SELECT year(b.week_start)::INT AS year, a.state AS previous_state, b.state, count(*) AS cell_weeks
    FROM weeks a JOIN weeks b USING ({CELL_KEY}) WHERE b.week_start = a.week_start + 7 GROUP BY ALL
)
SELECT *, cell_weeks / sum(cell_weeks) OVER (PARTITION BY year, previous_state) AS share FROM steps
"""

CELL_WEEK_SURGES = f"""
SELECT {CELL_WEEK_KEY}, incident_count, expected_count,
    2 * sqrt(incident_count + 0.375) - 2 * sqrt(expected_count + 0.375) AS surge_score, hotspot
FROM (
    SELECT *, avg(incident_count) OVER w AS expected_count, count(*) OVER w AS weeks_seen
    FROM ({_WEEKLY_CELL_STATES})
    WINDOW w AS (PARTITION BY {CELL_KEY} ORDER BY week_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
WHERE weeks_seen = 12 AND surge_score >= 3
"""

PATROL_HIT_RATES = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (w ORDER BY rolling_4 DESC NULLS LAST, {CELL_KEY}) AS place,
        count(rolling_4) OVER w AS known_cells
    FROM ({CALENDAR_HISTORY}) WINDOW w AS (PARTITION BY week_start)
), plans AS (
    SELECT *, place <= ceil(known_cells * coverage_pct / 100) AS patrolled
    FROM (SELECT *, unnest([1, 5, 10, 25]) AS coverage_pct FROM ranked)
)
SELECT year(week_start)::INT AS year, coverage_pct, count(*) FILTER (patrolled) AS patrolled_cell_weeks,
    sum(incident_count)::BIGINT AS incidents,
    sum(incident_count * patrolled::INT)::BIGINT AS captured_incidents,
    captured_incidents / nullif(incidents, 0) AS hit_rate,
    hit_rate / (nullif(patrolled_cell_weeks, 0) / count(rolling_4)) AS accuracy_index
FROM plans GROUP BY year(week_start), coverage_pct
"""

LABEL_MATURITY = f"""
WITH waited AS (
    SELECT {CELL_WEEK_KEY}, days_waited, count(*) FILTER (received_at < week_start + 7 + days_waited) AS known
    FROM (
        SELECT {CELL_WEEK_KEY}, received_at, unnest([0, 7, 30, 90, 365]) AS days_waited
        FROM ({DATED_INCIDENTS}) JOIN incident_reports USING (row_id)
    )
    GROUP BY ALL
)
SELECT year(week_start)::INT AS year, days_waited, sum(known) / sum(incident_count) AS report_share,
    sum(hotspot)::BIGINT AS hotspots, count(*) FILTER (known >= threshold) AS known_hotspots,
    known_hotspots / nullif(hotspots, 0) AS hotspot_share
FROM waited JOIN ({LABELLED_CELL_WEEKS}) USING ({CELL_WEEK_KEY}) GROUP BY year(week_start), days_waited
"""
