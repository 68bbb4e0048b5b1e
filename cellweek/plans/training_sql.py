"""DuckDB SQL equivalents of the fitted encoder and the design matrix."""

from cellweek.plans.features_sql import FEATURE_TABLE
from cellweek.plans.values_sql import (
    CATEGORICAL_FEATURES,
    CELL_WEEK_KEY,
    NUMERIC_FEATURES,
    union_all,
)

_INPUTS = NUMERIC_FEATURES + CATEGORICAL_FEATURES

_UNPIVOTED_INPUTS = union_all(
    [
        *(
            f"SELECT *, '{name}' AS input_column, 'num__{name}' AS feature, {name}::DOUBLE AS v FROM rows"
            for name in NUMERIC_FEATURES
        ),
        *(
            f"SELECT *, '{name}', 'cat__{name}_' || {name}, NULL FROM rows"
            for name in CATEGORICAL_FEATURES
        ),
    ]
)

_ENCODER_CTES = f"""
WITH rows AS MATERIALIZED ({FEATURE_TABLE}), long AS ({_UNPIVOTED_INPUTS}), encoder AS (
    SELECT row_number() OVER (ORDER BY list_position({_INPUTS}, input_column), feature)::INT - 1
            AS position,
        feature, input_column, avg(v) AS mean,
        CASE WHEN count(DISTINCT v) = 1 THEN 1 ELSE stddev_pop(v) END AS scale
    FROM long WHERE split = 'train' GROUP BY input_column, feature
)
"""

ENCODED_FEATURES = f"{_ENCODER_CTES} SELECT * FROM encoder"

DESIGN_MATRIX = f"""
{_ENCODER_CTES}
SELECT {CELL_WEEK_KEY}, position, split, feature, coalesce((v - mean) / scale, 1) AS encoded_value
FROM long JOIN encoder USING (input_column, feature)
"""
