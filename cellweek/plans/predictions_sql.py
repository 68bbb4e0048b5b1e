"""DuckDB SQL equivalents of the prediction history jobs."""

from cellweek.plans.checks_sql import RECORD_VIOLATIONS
from cellweek.plans.hotspots_sql import LABELLED_CELL_WEEKS
from cellweek.plans.values_sql import (
    FEATURE_COLUMNS,
    CELL_WEEK_KEY,
    parse_log_timestamp,
    truncate_to_week,
    parse_number,
)

TYPED_HISTORY = f"""
SELECT * REPLACE ({parse_log_timestamp("predicted_at")} AS predicted_at, {parse_number("probability")} AS probability)
FROM prediction_history
"""

ACCEPTED_RECORDS = (
    f"SELECT * FROM ({TYPED_HISTORY}) ANTI JOIN ({RECORD_VIOLATIONS}) USING (log_id)"
)

CLASS_COUNTS = """
count(*) AS total_predictions, count(*) FILTER (prediction = 1) AS hotspot_predictions,
count(*) FILTER (prediction = 0) AS non_hotspot_predictions
"""

PREDICTION_KPIS = f"""
SELECT {CLASS_COUNTS}, count(probability) AS numeric_probabilities, avg(probability) AS average_probability
FROM ({TYPED_HISTORY})
"""

_NEWEST_FIRST = f"""
SELECT log_id, row_number() OVER (ORDER BY predicted_at DESC NULLS LAST, log_id) AS position,
    predicted_at, {FEATURE_COLUMNS}, prediction, prediction_label, probability
FROM ({TYPED_HISTORY})
"""

MATCHING_RECORDS = f"""
{_NEWEST_FIRST}
WHERE prediction_label = 'HOTSPOT' AND area_name = 'Quillmarket' AND probability BETWEEN 0.5 AND 0.9
    AND predicted_at >= DATE '2024-03-01' AND predicted_at < DATE '2024-11-01'
"""

_STRING_COLUMNS = "day_of_week area_name lat_grid lon_grid dominant_category dominant_premise prediction_label"

EXPORTED_HISTORY = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _STRING_COLUMNS.split())})
FROM ({_NEWEST_FIRST})
"""

PROBABILITY_HISTOGRAM = f"""
WITH known AS (SELECT probability AS p FROM ({TYPED_HISTORY}) WHERE probability IS NOT NULL), span AS (
    SELECT CASE WHEN min(p) < max(p) THEN 0 WHEN min(p) = 0 THEN 0.001 ELSE 0.001 * abs(min(p)) END AS pad,
        min(p) - pad AS lo, max(p) + pad AS hi
    FROM known HAVING count(*) > 0
), bins AS (
    SELECT bin::INT AS bin,
        CASE WHEN bin = 1 AND pad = 0 THEN lo - 0.001 * (hi - lo)
             ELSE lo + (bin - 1) * ((hi - lo) / 10) END AS lower_edge,
        CASE WHEN bin = 10 THEN hi ELSE lo + bin * ((hi - lo) / 10) END AS upper_edge
    FROM (SELECT *, unnest(range(1, 11)) AS bin FROM span)
)
SELECT bins.*, count(p) AS row_count
FROM bins LEFT JOIN known ON p > lower_edge AND p <= upper_edge GROUP BY ALL
"""

PREDICTIONS_PER_DAY = f"""
SELECT predicted_at::DATE AS prediction_date, count(*) AS predictions
FROM ({TYPED_HISTORY}) WHERE predicted_at IS NOT NULL GROUP BY ALL
"""

MAP_POINTS = f"""
SELECT log_id, {parse_number("lat_grid")} AS lat, {parse_number("lon_grid")} AS lon,
    coalesce(prediction_label, 'UNKNOWN') AS prediction_label
FROM prediction_history WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

HISTORY_FACETS = f"""
SELECT area_name, row_number() OVER (ORDER BY area_name)::INT AS position, count(*) AS predictions,
    min(min(predicted_at)) OVER ()::DATE AS first_date, max(max(predicted_at)) OVER ()::DATE AS last_date
FROM (SELECT coalesce(area_name, '') AS area_name, predicted_at FROM ({TYPED_HISTORY})) GROUP BY area_name
"""

LATEST_PREDICTIONS = f"""
SELECT session_id, log_id, predicted_at, area_name, prediction, prediction_label, probability,
    count(*) OVER (PARTITION BY session_id) AS session_predictions
FROM ({TYPED_HISTORY}) WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY predicted_at DESC NULLS LAST, log_id DESC) = 1
"""

PREDICTION_OUTCOMES = f"""
WITH labels AS MATERIALIZED ({LABELLED_CELL_WEEKS}), asked AS (
    SELECT {truncate_to_week("predicted_at")} AS week_start, {parse_number("lat_grid")} AS lat_grid,
        {parse_number("lon_grid")} AS lon_grid, prediction, probability
    FROM ({ACCEPTED_RECORDS})
), judged AS (
    SELECT *, coalesce(hotspot, 0) AS outcome FROM asked LEFT JOIN labels USING ({CELL_WEEK_KEY})
    WHERE lat_grid IS NOT NULL AND lon_grid IS NOT NULL AND week_start IN (SELECT week_start FROM labels)
)
SELECT week_start, count(*) AS predictions, count(hotspot) AS matched,
    count(*) FILTER (outcome = 0 AND prediction = 0) AS tn,
    count(*) FILTER (outcome = 0 AND prediction = 1) AS fp,
    count(*) FILTER (outcome = 1 AND prediction = 0) AS fn,
    count(*) FILTER (outcome = 1 AND prediction = 1) AS tp,
    avg((probability - outcome) ** 2) AS brier_score
FROM judged GROUP BY week_start
"""
