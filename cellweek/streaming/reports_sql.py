"""DuckDB batch queries that define the expected output of the report streams."""

from cellweek.plans.features_sql import CELL_WEEK_PROFILES
from cellweek.plans.hotspots_sql import DATED_INCIDENTS, LABELLED_CELL_WEEKS
from cellweek.plans.ingest_sql import CLEAN_INCIDENTS
from cellweek.plans.values_sql import CELL_KEY, CELL_WEEK_KEY

ARRIVALS_PER_DAY = f"""
SELECT received_at::DATE AS received_date, count(*) AS reports, count(c.lat) AS kept,
    reports - kept AS quarantined, kept - count(occurred_at) AS undated,
    min(occurred_at) AS oldest_occurred_at
FROM incident_reports LEFT JOIN ({CLEAN_INCIDENTS}) c USING (row_id) GROUP BY received_date
"""

FROZEN_LABELS = f"""
SELECT {CELL_WEEK_KEY}, incident_count, category AS dominant_category, (incident_count >= 6)::INT AS hotspot
FROM ({LABELLED_CELL_WEEKS}) JOIN ({CELL_WEEK_PROFILES}) USING ({CELL_WEEK_KEY})
"""

HOTSPOT_ALERTS = f"""
SELECT {CELL_WEEK_KEY}, received_at AS alerted_at, row_id AS trigger_row_id,
    min(received_at) OVER w AS first_received_at, received_at < week_start + 7 AS in_time
FROM ({DATED_INCIDENTS}) JOIN incident_reports USING (row_id)
WINDOW w AS (PARTITION BY {CELL_WEEK_KEY} ORDER BY received_at, row_id) QUALIFY row_number() OVER w = 6
"""

LATEST_CELL_HISTORY = f"""
SELECT {CELL_KEY}, latest_week, len(counts) AS active_weeks, counts[1] AS lag_1, counts[2] AS lag_2,
    counts[3] AS lag_3, list_sum(counts[1:4])::BIGINT AS rolling_4,
    list_sum(counts)::BIGINT AS total_previous, len(counts) >= 3 AS ready
FROM (
    SELECT {CELL_KEY}, max(week_start) AS latest_week, list(incident_count ORDER BY week_start DESC) AS counts
    FROM ({LABELLED_CELL_WEEKS}) GROUP BY {CELL_KEY}
)
"""
