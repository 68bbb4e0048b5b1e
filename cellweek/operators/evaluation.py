"""Classifier metrics for any number of models at once.

A scored table has ``actual`` and ``predicted`` classes, a ``probability`` or other score, and grouping
columns that identify the model. Rows are pre-aggregated by distinct score before sorting,
and no group is ever sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    lit,
    rank,
    try_divide,
    zeroifnull,
)

from cellweek.functions.aggregates import ratio_or_zero
from cellweek.functions.dates import parse_week_label
from cellweek.operators.frames import explode_variants, alias_columns
from cellweek.operators.joins import lookup_join
from cellweek.operators.ordering import (
    BLOCK_COLUMN,
    assign_range_blocks,
    add_running_totals,
)
from cellweek.sources.scratch import materialize
from cellweek.spec import UNKNOWN_TEXT

# The four confusion matrix outcomes as (actual, predicted).
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
METRICS = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with binary actual and predicted labels and a probability in [0, 1]."""
    return scores.filter(
        "actual IN (0, 1) AND predicted IN (0, 1) AND probability BETWEEN 0 AND 1"
    )


def outcome_counts(scored: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count true and false positives and negatives per group."""
    return scored.groupBy(*group_keys).agg(
        *(
            expr(f"count_if(actual = {actual} AND predicted = {predicted})").alias(name)
            for name, (actual, predicted) in OUTCOMES.items()
        )
    )


def class_counts() -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives``."""
    return [
        expr("count_if(actual = 1) AS positives"),
        expr("count_if(actual = 0) AS negatives"),
    ]


def _class_metrics(tp_column: str, fp_column: str, fn_column: str) -> dict[str, Column]:
    tp = col(tp_column)
    fp = col(fp_column)
    fn = col(fn_column)
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def confusion_matrix(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Unpivot ``outcome_counts`` into four confusion matrix rows per group."""
    cells = explode_variants(
        {"actual": actual, "predicted": predicted, "row_count": col(name)}
        for name, (actual, predicted) in OUTCOMES.items()
    )
    return counts.select(*group_keys, cells)


def classification_report(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute per-class metrics, their macro and weighted averages, and accuracy from ``outcome_counts``."""
    neg = _class_metrics("tn", "fn", "fp")
    pos = _class_metrics("tp", "fp", "fn")
    n_neg = expr("tn + fp")
    n_pos = expr("fn + tp")
    n_rows = n_neg + n_pos
    entries = [
        ("0", neg, n_neg),
        ("1", pos, n_pos),
        ("macro avg", {name: (neg[name] + pos[name]) / 2 for name in pos}, n_rows),
        (
            "weighted avg",
            {name: (neg[name] * n_neg + pos[name] * n_pos) / n_rows for name in pos},
            n_rows,
        ),
        (
            "accuracy",
            {"precision": None, "recall": None, "f1_score": expr("tn + tp") / n_rows},
            n_rows,
        ),
    ]
    rows = explode_variants(
        {"entry": entry, **metrics, "support": support}
        for entry, metrics, support in entries
    )
    return counts.select(*group_keys, rows)


def _merge_ranges(ranges: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Sum score ranges per key, adding to ``wins`` every pair of a positive and a lower-range negative."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = zeroifnull(F.sum("negatives").over(preceding)).cast("double")
    with_concordant_pairs = ranges.withColumn(
        "wins", col("wins") + col("positives") * negatives_below
    )
    sum_columns = ranges.drop(*keys, order_by).columns
    return with_concordant_pairs.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )


def _pair_count() -> Column:
    return expr("double(positives) * negatives")


def _exact_auc(
    per_score: DataFrame, group_keys: Sequence[str], score: str
) -> DataFrame:
    """Aggregate per-score counts to one row per group and add ``roc_auc``; tied pairs count as 0.5."""
    blocks = assign_range_blocks(
        per_score.withColumn("wins", _pair_count() / 2), [*group_keys, score]
    )
    totals = _merge_ranges(
        _merge_ranges(blocks, [*group_keys, BLOCK_COLUMN], score),
        group_keys,
        BLOCK_COLUMN,
    )
    return totals.withColumn("roc_auc", try_divide("wins", _pair_count())).drop("wins")


def roc_auc(
    scored: DataFrame, group_keys: Sequence[str], score: str = "probability"
) -> DataFrame:
    """Compute class counts and exact ROC AUC per group. The AUC is null if either class is absent."""
    return _exact_auc(
        scored.groupBy(*group_keys, score).agg(*class_counts()), group_keys, score
    )


def binary_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to ``outcome_counts``; a zero denominator gives 0."""
    accuracy = ratio_or_zero(expr("tn + tp"), expr("tn + fp + fn + tp"))
    return counts.withColumns(
        {"accuracy": accuracy, **_class_metrics("tp", "fp", "fn")}
    )


def evaluate(
    scored: DataFrame, group_keys: Sequence[str], score: str = "probability"
) -> DataFrame:
    """Compute the four outcome counts and all five metrics per group in a single pass over the input."""
    per_score = outcome_counts(scored, [*group_keys, score]).withColumns(
        {"positives": expr("fn + tp"), "negatives": expr("tn + fp")}
    )
    return binary_metrics(_exact_auc(per_score, group_keys, score)).select(
        *group_keys,
        expr("positives + negatives AS row_count"),
        "positives",
        *OUTCOMES,
        *METRICS,
    )


def compare_models(
    scored: DataFrame, run_column: str = "run_id", model_column: str = "model_name"
) -> DataFrame:
    """Compute each model's metrics and rank the models by ROC AUC within each run."""
    rank_window = Window.partitionBy(run_column).orderBy(
        F.round("roc_auc", 9).desc_nulls_last()
    )
    return evaluate(scored, [run_column, model_column]).select(
        run_column,
        model_column,
        "row_count",
        *METRICS,
        rank().over(rank_window).alias("model_rank"),
    )


def sliced_metrics(scored: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute each model's metrics per area and per week."""
    values = {
        "area": col("area_name"),
        "week": parse_week_label("week_label").cast("string"),
    }
    slices = explode_variants(
        {"slice_kind": kind, "slice_value": coalesce(value, lit(UNKNOWN_TEXT))}
        for kind, value in values.items()
    )
    keys = [*group_keys, "slice_kind", "slice_value"]
    return evaluate(scored.select("*", slices), keys).select(
        *keys, "row_count", "positives", expr("fp + tp AS flagged"), *METRICS[1:]
    )


def baseline_metrics(test: DataFrame) -> DataFrame:
    """Evaluate three rule-based baselines. The input must have a ``threshold`` column."""
    threshold = col("threshold")
    rules = {
        "never": (lit(0), lit(False)),
        "last_week": (col("lag_1"), col("lag_1") >= threshold),
        "four_weeks": (col("rolling_4"), col("rolling_4") >= 4 * threshold),
    }
    predictions = explode_variants(
        {"rule": rule, "score": score, "predicted": predicted.cast("int")}
        for rule, (score, predicted) in rules.items()
    )
    scored = test.select(col("hotspot").alias("actual"), predictions)
    return evaluate(scored, ["rule"], "score").select("rule", *OUTCOMES, *METRICS)


def roc_curve(scored: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute true and false positive counts, their rates and precision at each distinct probability cutoff."""
    per_cutoff = scored.groupBy(*group_keys, col("probability").alias("cutoff")).agg(
        *class_counts()
    )
    curve = add_running_totals(
        per_cutoff, group_keys, [desc("cutoff")], {"tp": "positives", "fp": "negatives"}
    )
    tp, fp = col("running_tp"), col("running_fp")
    metrics = {
        "tp": tp,
        "fp": fp,
        "recall": try_divide(tp, "total_tp"),
        "false_positive_rate": try_divide(fp, "total_fp"),
        "precision": tp / (tp + fp),
    }
    return curve.select(*group_keys, "cutoff", *alias_columns(metrics))


def approx_roc_auc(
    scored: DataFrame,
    group_keys: Sequence[str],
    tolerance: float = 0.005,
    num_bins: int = 8192,
) -> DataFrame:
    """Approximate ROC AUC from a fixed-bin probability histogram, with guaranteed lower and upper bounds.

    The only error comes from pairs within a bin whose scores are not all tied. The few groups whose
    scores cluster so tightly that the bounds are more than ``tolerance`` apart fall back to the exact AUC.
    """
    has_distinct_scores = F.min("probability") < F.max("probability")
    histogram = (
        scored.groupBy(*group_keys, floor(col("probability") * num_bins).alias("bin"))
        .agg(*class_counts(), has_distinct_scores.cast("int").alias("doubt"))
        .withColumns(
            {"wins": _pair_count() / 2, "doubt": col("doubt") * _pair_count() / 2}
        )
    )
    base_columns = [*group_keys, "positives", "negatives"]
    numerators = {
        "auc_estimate": "wins",
        "auc_low": "wins - doubt",
        "auc_high": "wins + doubt",
    }
    estimates = materialize(
        _merge_ranges(histogram, group_keys, "bin").select(
            *base_columns,
            *(
                try_divide(expr(numerators[name]), _pair_count()).alias(name)
                for name in numerators
            ),
        )
    )
    exceeds_tolerance = zeroifnull(col("auc_high") - col("auc_low")) > tolerance
    fallback_groups = estimates.filter(exceeds_tolerance)
    if fallback_groups.isEmpty():
        return estimates
    fallback_counts = lookup_join(
        scored.groupBy(*group_keys, "probability").agg(*class_counts()),
        fallback_groups.select(*group_keys),
        group_keys,
        "left_semi",
        spread_by="probability",
        key_sizes=estimates.select(*group_keys, expr("positives + negatives AS count")),
    )
    exact = _exact_auc(fallback_counts, group_keys, "probability")
    return estimates.filter(~exceeds_tolerance).unionByName(
        exact.select(
            *base_columns, *(col("roc_auc").alias(name) for name in numerators)
        )
    )
