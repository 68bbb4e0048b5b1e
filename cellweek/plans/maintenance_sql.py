"""Expected results of the incremental jobs, expressed as full rebuilds in DuckDB SQL."""

from cellweek.plans.features_sql import FEATURE_TABLE, feature_table_sql
from cellweek.plans.hotspots_sql import LABELLED_CELL_WEEKS, label_cell_weeks_sql
from cellweek.plans.ingest_sql import clean_reports_sql
from cellweek.plans.values_sql import CELL_WEEK_KEY, RAW_FIELDS

AMENDED_REPORTS = f"""
WITH decided AS (
    FROM report_amendments WHERE report_no IS NOT NULL AND change_kind IN ('upsert', 'withdraw')
    QUALIFY row_number() OVER (PARTITION BY report_no ORDER BY amended_at DESC, amendment_id DESC) = 1
)
SELECT 'report' AS origin, row_id AS source_id, report_no, {RAW_FIELDS}
FROM incident_reports ANTI JOIN decided USING (report_no)
UNION ALL
SELECT 'amendment', amendment_id, report_no, {RAW_FIELDS} FROM decided WHERE change_kind = 'upsert'
"""

_AMENDED_CELL_WEEKS = label_cell_weeks_sql(
    clean_reports_sql(f"(SELECT source_id AS row_id, * FROM ({AMENDED_REPORTS}))")
)

CHANGED_CELL_WEEKS = f"""
SELECT {CELL_WEEK_KEY},
    CASE WHEN o.hotspot IS NULL THEN 'appeared' WHEN n.hotspot IS NULL THEN 'vanished'
         WHEN o.incident_count <> n.incident_count THEN 'recounted' ELSE 'relabelled' END AS change,
    coalesce(o.incident_count, 0) AS old_count, coalesce(n.incident_count, 0) AS new_count,
    coalesce(o.hotspot, 0) AS old_hotspot, coalesce(n.hotspot, 0) AS new_hotspot
FROM ({LABELLED_CELL_WEEKS}) o FULL JOIN ({_AMENDED_CELL_WEEKS}) n USING ({CELL_WEEK_KEY})
WHERE old_count <> new_count OR old_hotspot <> new_hotspot
"""

_INITIAL_LOAD_FEATURES = feature_table_sql(
    clean_reports_sql("(FROM incident_reports WHERE received_at < DATE '2024-07-01')")
)

REFRESHED_FEATURES = f"""
SELECT rebuilt.*,
    CASE WHEN earlier.split IS NULL THEN 'inserted' WHEN rebuilt = earlier THEN 'unchanged'
         ELSE 'updated' END AS change
FROM ({FEATURE_TABLE}) rebuilt LEFT JOIN ({_INITIAL_LOAD_FEATURES}) earlier USING ({CELL_WEEK_KEY})
"""
