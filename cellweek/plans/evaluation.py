"""Jobs that evaluate holdout scores across all runs and models."""

from pyspark.sql import DataFrame, SparkSession

from cellweek.operators import calibration, evaluation, features
from cellweek.plans import derived
from cellweek.sources.inputs import read_table
from cellweek.sources.scratch import materialize
from cellweek.sources.workspace import Workspace

MODEL_KEYS = ["run_id", "model_name"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix, with one row per (actual, predicted) pair."""
    counts = evaluation.outcome_counts(_scores(spark, data_dir), MODEL_KEYS)
    return evaluation.confusion_matrix(counts, MODEL_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class metrics for each model, since accuracy alone is biased towards the majority class."""
    counts = evaluation.outcome_counts(_scores(spark, data_dir), MODEL_KEYS)
    return evaluation.classification_report(counts, MODEL_KEYS)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts, accuracy, precision, recall and F1 without sorting."""
    return evaluation.binary_metrics(
        evaluation.outcome_counts(_scores(spark, data_dir), MODEL_KEYS)
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's class counts and exact ROC AUC."""
    return evaluation.roc_auc(_scores(spark, data_dir), MODEL_KEYS)


def compare_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank each run's models by exact ROC AUC, and export their five metrics as JSON."""
    workspace = Workspace(spark, out_dir)
    ranked = evaluation.compare_models(_scores(spark, data_dir))
    comparison = workspace.table("model_comparison").replace(ranked)
    workspace.export_json(
        "model_metrics", comparison.select(*MODEL_KEYS, *evaluation.METRICS)
    )
    return comparison


def sliced_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by area and by week to find weak slices that overall metrics hide."""
    return evaluation.sliced_metrics(_scores(spark, data_dir), MODEL_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, false positive rate and precision at each cutoff, for choosing an operating point."""
    return evaluation.roc_curve(_scores(spark, data_dir), MODEL_KEYS)


def approx_roc_auc(
    spark: SparkSession, data_dir: str, width: float = 0.005
) -> DataFrame:
    """Compute bounds on each model's ROC AUC from a histogram, for score tables that are costly to sort."""
    return evaluation.approx_roc_auc(_scores(spark, data_dir), MODEL_KEYS, width)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed hotspot rates in ten bins to check probability calibration."""
    return calibration.calibration_table(_scores(spark, data_dir), MODEL_KEYS)


def calibrate_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, save and apply isotonic calibration per model to correct scores inflated by class weights."""
    score_counts = materialize(
        calibration.count_by_score(_scores(spark, data_dir), MODEL_KEYS)
    )
    steps_table = Workspace(spark, out_dir).table("calibration_steps")
    calibration_steps = steps_table.replace(
        calibration.fit_isotonic(score_counts, MODEL_KEYS)
    )
    return calibration.apply_calibration(score_counts, calibration_steps, MODEL_KEYS)


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three heuristic baselines on the test split; a model should beat them before being served."""
    complete_cell_weeks = features.drop_incomplete_rows(
        derived.load_cell_weeks_with_split(spark, data_dir)
    )
    return evaluation.baseline_metrics(complete_cell_weeks.filter("split = 'test'"))
