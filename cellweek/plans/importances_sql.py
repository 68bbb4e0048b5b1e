"""DuckDB SQL equivalents of the feature importance jobs."""

from cellweek.plans.checks_sql import IMPORTANCE_VIOLATIONS, STRIPPED_FEATURE
from cellweek.plans.values_sql import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    parse_number,
)

_VALID_LINES = f"""
SELECT forest_id, line_id, {STRIPPED_FEATURE} AS feature, {parse_number("importance")} AS importance
FROM importance_lines ANTI JOIN ({IMPORTANCE_VIOLATIONS}) USING (forest_id)
"""

TOP_FEATURES = f"""
SELECT forest_id,
    row_number() OVER (PARTITION BY forest_id ORDER BY importance DESC, feature, line_id)::INT
        AS importance_rank,
    line_id, feature, importance
FROM ({_VALID_LINES}) QUALIFY importance_rank <= 20
"""

IMPORTANCE_SUMMARY = f"""
SELECT forest_id, count(*) AS feature_count, sum(importance) AS importance_sum,
    max(importance) AS highest, min(importance) AS lowest
FROM ({_VALID_LINES}) GROUP BY forest_id
"""

_INPUT_COLUMN_CASES = " ".join(
    [f"WHEN feature = 'num__{name}' THEN '{name}'" for name in NUMERIC_FEATURES]
    + [
        f"WHEN starts_with(feature, 'cat__{name}_') THEN '{name}'"
        for name in CATEGORICAL_FEATURES
    ]
)

IMPORTANCE_BY_INPUT = f"""
WITH weights AS (
    SELECT forest_id, CASE {_INPUT_COLUMN_CASES} ELSE 'other' END AS input_column, sum(importance) AS weight
    FROM ({_VALID_LINES}) GROUP BY ALL
), every_input AS (
    SELECT forest_id, unnest({[*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "other"]}) AS input_column
    FROM weights GROUP BY forest_id
)
SELECT input_column, count(weight) AS forests_using, avg(coalesce(weight, 0)) AS mean_weight,
    min(coalesce(weight, 0)) AS min_weight, max(coalesce(weight, 0)) AS max_weight
FROM every_input LEFT JOIN weights USING (forest_id, input_column) GROUP BY input_column
"""
