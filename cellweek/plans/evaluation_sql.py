"""DuckDB SQL equivalents of the exact evaluation jobs."""

from cellweek.plans.features_sql import FEATURE_TABLE
from cellweek.plans.hotspots_sql import LABELLED_CELL_WEEKS
from cellweek.plans.values_sql import parse_week_label_start, union_all

MODEL_KEYS = "run_id, model_name"
_METRIC_COLUMNS = "accuracy, precision, recall, f1_score"

VALID_SCORES = """
SELECT * FROM holdout_scores
WHERE actual IN (0, 1) AND predicted IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
"""


def _metrics(scores_sql: str, group_keys: str) -> str:
    """Build a query for counts and metrics per group, deriving ROC AUC from the positives' mid-rank sum."""
    return f"""
    SELECT {group_keys}, count(*) AS row_count, count(*) FILTER (actual = 1) AS positives,
        row_count - positives AS negatives, count(*) FILTER (predicted = 1) AS flagged,
        count(*) FILTER (actual = 1 AND predicted = 1) AS tp, flagged - tp AS fp,
        positives - tp AS fn, negatives - fp AS tn, (tp + tn) / row_count AS accuracy,
        tp / greatest(flagged, 1) AS precision, tp / greatest(positives, 1) AS recall,
        2 * tp / greatest(flagged + positives, 1) AS f1_score,
        (sum(actual * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
            AS roc_auc
    FROM (
        SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
        FROM ({scores_sql}) WINDOW w AS (PARTITION BY {group_keys} ORDER BY probability)
    )
    GROUP BY {group_keys}
    """


_METRICS_PER_MODEL = _metrics(VALID_SCORES, MODEL_KEYS)

BINARY_METRICS = f"SELECT {MODEL_KEYS}, tn, fp, fn, tp, {_METRIC_COLUMNS} FROM ({_METRICS_PER_MODEL})"

ROC_AUC = (
    f"SELECT {MODEL_KEYS}, positives, negatives, roc_auc FROM ({_METRICS_PER_MODEL})"
)

CONFUSION_MATRIX = union_all(f"""
    SELECT {MODEL_KEYS}, {actual} AS actual, {predicted} AS predicted,
        count(*) FILTER (s.actual = {actual} AND s.predicted = {predicted}) AS row_count
    FROM ({VALID_SCORES}) s GROUP BY {MODEL_KEYS}
    """ for actual in (0, 1) for predicted in (0, 1))

_ONE_VS_REST_SCORES = union_all(f"""
    SELECT {MODEL_KEYS}, '{label}' AS entry, (actual = {label})::INT AS actual,
        (predicted = {label})::INT AS predicted, probability
    FROM ({VALID_SCORES})
    """ for label in (0, 1))

CLASSIFICATION_REPORT = f"""
WITH classes AS ({_metrics(_ONE_VS_REST_SCORES, f"{MODEL_KEYS}, entry")})
SELECT {MODEL_KEYS}, entry, precision, recall, f1_score, positives AS support FROM classes
UNION ALL
SELECT {MODEL_KEYS}, 'macro avg', avg(precision), avg(recall), avg(f1_score), max(row_count)
FROM classes GROUP BY {MODEL_KEYS}
UNION ALL
SELECT {MODEL_KEYS}, 'weighted avg', sum(precision * positives / row_count),
    sum(recall * positives / row_count), sum(f1_score * positives / row_count), max(row_count)
FROM classes GROUP BY {MODEL_KEYS}
UNION ALL
SELECT {MODEL_KEYS}, 'accuracy', NULL, NULL, accuracy, row_count FROM classes WHERE entry = '1'
"""

MODEL_COMPARISON = f"""
SELECT {MODEL_KEYS}, row_count, {_METRIC_COLUMNS}, roc_auc,
    rank() OVER (PARTITION BY run_id ORDER BY round(roc_auc, 9) DESC NULLS LAST)::INT AS model_rank
FROM ({_METRICS_PER_MODEL})
"""

_SLICED_SCORES = union_all(
    f"SELECT *, '{kind}' AS slice_kind, coalesce({value}, 'Unknown') AS slice_value FROM ({VALID_SCORES})"
    for kind, value in (
        ("area", "area_name"),
        ("week", f"{parse_week_label_start('week_label')}::VARCHAR"),
    )
)

SLICED_METRICS = f"""
SELECT {MODEL_KEYS}, slice_kind, slice_value, row_count, positives, flagged, precision, recall, f1_score,
    roc_auc
FROM ({_metrics(_SLICED_SCORES, f"{MODEL_KEYS}, slice_kind, slice_value")})
"""

ROC_CURVE = f"""
SELECT DISTINCT {MODEL_KEYS}, probability AS cutoff, sum(actual) OVER above::BIGINT AS tp,
    sum(1 - actual) OVER above::BIGINT AS fp, tp / nullif(sum(actual) OVER model, 0) AS recall,
    fp / nullif(sum(1 - actual) OVER model, 0) AS false_positive_rate, tp / (tp + fp) AS precision
FROM ({VALID_SCORES})
WINDOW model AS (PARTITION BY {MODEL_KEYS}), above AS (PARTITION BY {MODEL_KEYS} ORDER BY probability DESC)
"""

CALIBRATION_TABLE = f"""
WITH binned AS (
    SELECT *, 1 + len([e FOR e IN range(1, 10) IF e / 10 < probability]) AS bin FROM ({VALID_SCORES})
), bins AS (
    SELECT {MODEL_KEYS}, bin::INT AS bin, count(actual) AS row_count, avg(probability) AS mean_probability,
        avg(actual) AS observed_rate
    FROM (SELECT {MODEL_KEYS}, unnest(range(1, 11)) AS bin FROM binned GROUP BY {MODEL_KEYS})
    LEFT JOIN binned USING ({MODEL_KEYS}, bin) GROUP BY {MODEL_KEYS}, bin
)
SELECT *, sum(row_count * abs(mean_probability - observed_rate)) OVER w / sum(row_count) OVER w
    AS calibration_error
FROM bins WINDOW w AS (PARTITION BY {MODEL_KEYS})
"""

_RULE_SCORES = union_all(
    f"""
    SELECT '{rule}' AS rule, hotspot AS actual, ({predicate})::INT AS predicted, {score} AS probability
    FROM test
    """
    for rule, predicate, score in (
        ("never", "false", "0"),
        ("last_week", "lag_1 >= threshold", "lag_1"),
        ("four_weeks", "rolling_4 >= 4 * threshold", "rolling_4"),
    )
)

BASELINE_METRICS = f"""
WITH test AS MATERIALIZED (
    SELECT *, (SELECT max(threshold) FROM ({LABELLED_CELL_WEEKS})) AS threshold
    FROM ({FEATURE_TABLE}) WHERE split = 'test'
)
SELECT rule, tn, fp, fn, tp, {_METRIC_COLUMNS}, roc_auc FROM ({_metrics(_RULE_SCORES, "rule")})
"""
