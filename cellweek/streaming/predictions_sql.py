"""DuckDB batch query that defines the expected output of the session stream."""

from cellweek.plans.predictions_sql import CLASS_COUNTS, TYPED_HISTORY

SESSION_METRICS = f"""
SELECT session_id, {CLASS_COUNTS}, avg(probability) AS average_probability,
    min(predicted_at) AS first_at, max(predicted_at) AS last_at
FROM ({TYPED_HISTORY}) WHERE session_id IS NOT NULL GROUP BY session_id
"""
