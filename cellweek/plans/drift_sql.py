"""DuckDB SQL equivalents of the drift jobs."""

from cellweek.plans.features_sql import FEATURE_TABLE
from cellweek.plans.values_sql import CATEGORICAL_FEATURES, NUMERIC_FEATURES, union_all

_SPLIT_CTES = f"""
WITH features AS MATERIALIZED ({FEATURE_TABLE}),
    train AS (FROM features WHERE split = 'train'), test AS (FROM features WHERE split = 'test')
"""

CATEGORY_VOCABULARY = f"""
{_SPLIT_CTES}, trained AS (
    SELECT 'area_name' AS list_name, area_name AS choice, count(*) AS n FROM train GROUP BY ALL
    UNION ALL SELECT 'category', dominant_category, count(*) FROM train GROUP BY ALL
    UNION ALL SELECT 'premise', dominant_premise, count(*) FROM train GROUP BY ALL
), offered AS (
    SELECT DISTINCT list_name, choice, true AS listed FROM form_choices
    WHERE choice IS NOT NULL AND list_name IN ('area_name', 'category', 'premise')
)
SELECT list_name, choice,
    CASE WHEN n IS NULL THEN 'retired' WHEN listed THEN 'kept' ELSE 'added' END AS status,
    position, coalesce(n, 0) AS train_rows
FROM (SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY choice)::INT AS position FROM trained)
FULL JOIN offered USING (list_name, choice)
"""

UNSEEN_CATEGORIES = f"{_SPLIT_CTES}, request AS (SELECT DISTINCT * FROM form_requests) " + union_all(
    f"""
    SELECT '{source}' AS source, '{name}' AS column_name, coalesce({name}, '') AS unseen_value,
        count(*) AS row_count, count(*) / (SELECT count(*) FROM {source}) AS share
    FROM {source} WHERE unseen_value NOT IN (SELECT {name} FROM train) GROUP BY unseen_value
    """ for source in ("test", "request") for name in CATEGORICAL_FEATURES
)


def _drift_sql(name: str) -> str:
    is_numeric = name in NUMERIC_FEATURES
    window = f"(ORDER BY {name})" if is_numeric else f"(PARTITION BY {name})"
    return f"""
    SELECT '{name}' AS input_column, '{"numeric" if is_numeric else "categorical"}' AS kind,
        count(*) FILTER (a > 0) AS train_values, count(*) FILTER (b > 0) AS test_values,
        {"max(gap)" if is_numeric else "sum(gap) / 2"} AS distance
    FROM (
        SELECT a, b, abs(sum(a) OVER {window} / nullif(sum(a) OVER (), 0)
                       - sum(b) OVER {window} / nullif(sum(b) OVER (), 0)) AS gap
        FROM (
            SELECT {name}, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'test') AS b
            FROM features GROUP BY {name}
        )
    )
    """


FEATURE_DRIFT = _SPLIT_CTES + union_all(
    map(_drift_sql, NUMERIC_FEATURES + CATEGORICAL_FEATURES)
)
