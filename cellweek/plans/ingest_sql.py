"""DuckDB SQL equivalents of the ingestion jobs."""

from cellweek.plans.values_sql import parse_number, present, parse_report_timestamp
from cellweek.spec import REPORT_HEADERS

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_VALID_HEADER_CONDITION = " AND ".join(
    f"len([f FOR f IN h.fields IF f = '{name}']) = 1" for name in REPORT_HEADERS
)
_FIELD_PROJECTION = ", ".join(
    f"CASE WHEN status = 'ok' THEN {present(f'fields[list_position(header, {name!r})]')} END AS {column}"
    for name, column in REPORT_HEADERS.items()
)

_SPLIT_LINES = f"""
SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
    CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
    FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)
] END AS fields
FROM report_file_lines
"""

PARSED_LINES = f"""
WITH split AS ({_SPLIT_LINES}), judged AS (
    SELECT l.*, h.fields AS header,
        CASE WHEN NOT coalesce({_VALID_HEADER_CONDITION}, false) THEN 'bad_header'
             WHEN len(l.fields) = len(h.fields) THEN 'ok' ELSE 'malformed' END AS status
    FROM split l LEFT JOIN (FROM split WHERE line_no = 1) h USING (file_id)
    WHERE l.line_no > 1 AND l.line_text <> ''
)
SELECT file_id, line_no, status, {_FIELD_PROJECTION} FROM judged
"""


def clean_reports_sql(raw_relation: str) -> str:
    """Return SQL that cleans a table or subquery of raw reports."""
    return f"""
    SELECT row_id, occurred_at, year(occurred_at)::INT AS year, month(occurred_at)::INT AS month,
        day(occurred_at)::INT AS day, dayname(occurred_at) AS day_of_week,
        (CASE WHEN stated <= 23 THEN stated ELSE coalesce(hour(occurred_at), -1) END)::INT AS hour,
        coalesce(TRY_CAST(trunc({parse_number("area")}) AS INT), -1) AS area,
        coalesce({present("area_name")}, 'Unknown') AS area_name,
        coalesce(TRY_CAST(trunc({parse_number("category_code")}) AS INT), -1) AS category_code,
        coalesce({present("category")}, 'Unknown') AS category,
        coalesce({present("premise")}, 'Unknown') AS premise, north AS lat, east AS lon
    FROM (
        SELECT *, {parse_report_timestamp("date_occ")} AS occurred_at,
            {parse_number("lat")} AS north, {parse_number("lon")} AS east,
            regexp_replace(time_occ, '[^0-9]', '', 'g') AS digits,
            CASE WHEN length(digits) >= 4 THEN digits[1:2]::INT
                 WHEN digits <> '' THEN digits::INT // 100 END AS stated
        FROM {raw_relation}
    )
    WHERE north <> 0 AND east <> 0
    """


CLEAN_INCIDENTS = clean_reports_sql("incident_reports")

CLEANING_REPORT = f"""
SELECT (SELECT count(*) FROM incident_reports) AS rows_in, count(*) AS rows_out,
    (SELECT count(*) FROM incident_reports) - count(*) AS rows_removed,
    count(*) - count(occurred_at) AS undated_rows, count(*) FILTER (hour = -1) AS unknown_hour_rows,
    min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon,
    count(DISTINCT area_name) AS area_names, count(DISTINCT category) AS categories
FROM ({CLEAN_INCIDENTS})
"""

FILE_PROFILES = f"""
WITH fields AS (
    SELECT file_id, line_no, len(fields) AS width, unnest(fields) AS text,
        generate_subscripts(fields, 1)::INT AS position
    FROM ({_SPLIT_LINES}) WHERE line_text <> ''
), cells AS (
    SELECT h.file_id, h.position, h.text AS column_name, v.line_no,
        {present("v.text")} AS value, {parse_number("v.text")} AS number
    FROM (FROM fields WHERE line_no = 1) h LEFT JOIN (FROM fields WHERE line_no > 1) v USING (file_id, position, width)
), figures AS (
    SELECT file_id, position, column_name,
        CASE WHEN count(value) = 0 THEN NULL WHEN count(number) < count(value) THEN 'string'
             WHEN bool_and(NOT regexp_matches(value, '[.eE]') AND TRY_CAST(trim(value) AS BIGINT) IS NOT NULL)
                 FILTER (value IS NOT NULL) THEN 'bigint'
             ELSE 'double' END AS inferred_type,
        count(line_no) AS row_count, count(line_no) - count(value) AS missing_count, count(number) AS number_count,
        avg(number) AS mean, stddev_samp(number) AS stddev, min(number) AS minimum,
        quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50, quantile_cont(number, 0.75) AS p75,
        max(number) AS maximum
    FROM cells GROUP BY file_id, position, column_name
), texts AS (
    SELECT file_id, position, 'string' AS inferred_type, count(*) AS distinct_count,
        first(value ORDER BY copies DESC, value) AS top_value, max(copies) AS top_count
    FROM (SELECT file_id, position, value, count(*) AS copies FROM cells WHERE value IS NOT NULL GROUP BY ALL)
    GROUP BY file_id, position
)
FROM figures LEFT JOIN texts USING (file_id, position, inferred_type)
"""
