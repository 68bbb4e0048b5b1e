"""Retrain the random forest and promote a challenger only if it outperforms the serving model."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from cellweek.errors import ValidationError
from cellweek.models.classifiers import HotspotModel, TrainingSet, fit_random_forest
from cellweek.models.versions import FIRST_VERSION, ForestRegistry
from cellweek.plans.lineage import FOREST, Lineage
from cellweek.plans.training import (
    BASELINE,
    evaluate_scores,
    get_or_build_features,
    train_random_forest,
)
from cellweek.sources.inputs import create_small_dataframe
from cellweek.sources.workspace import Workspace

_DECISION_SCHEMA = {
    "review_date": "string",
    "challenger_version": "int",
    **dict.fromkeys(["fit_rows", "judged_rows", "judged_hotspots"], "bigint"),
    **dict.fromkeys(["baseline_auc", "incumbent_auc", "challenger_auc"], "double"),
    "promoted": "boolean",
    "serving_version": "int",
}


def _summarize_training_data(train_df: DataFrame) -> dict:
    return (
        train_df.agg(
            count("*").alias("fit_rows"), F.max("week_start").alias("last_fit_week")
        )
        .first()
        .asDict()
    )


def _register_initial_version(lineage: Lineage, registry: ForestRegistry) -> None:
    """Register the workspace's random forest as the first serving version, training it if missing or stale."""
    workspace = lineage.workspace
    if not lineage.is_current(FOREST):
        train_random_forest(lineage.spark, lineage.data_dir, workspace.path)
    HotspotModel.load(lineage.output(FOREST)).save(registry.model(FIRST_VERSION))
    train_summary = _summarize_training_data(
        get_or_build_features(lineage).filter("split = 'train'")
    )
    registry.metrics(FIRST_VERSION).write(
        train_summary | workspace.document("random_forest_metrics").read()
    )
    registry.reviews.write([])


def _train_and_evaluate_challenger(
    registry: ForestRegistry, rows: DataFrame, day: date, judged_days: int
) -> None:
    """Train and save the next version, evaluate it against the serving model, and record the decision last."""
    past_reviews = registry.reviews.read()
    serving_version = registry.serving()
    challenger_version = FIRST_VERSION + len(past_reviews) + 1
    holdout_start = day - timedelta(days=judged_days)
    if past_reviews and past_reviews[-1]["review_date"] > str(day):
        raise ValidationError(
            f"a review of {day} cannot follow that of {past_reviews[-1]['review_date']}"
        )
    if registry.metrics(serving_version).read()["last_fit_week"] >= str(holdout_start):
        raise ValidationError(
            f"version {serving_version} was fitted on weeks that a review of {day} would judge it by"
        )

    train_df = rows.filter(col("week_start") < holdout_start)
    holdout_df = rows.filter(
        (col("week_start") >= holdout_start) & (col("week_start") < day)
    )
    challenger = fit_random_forest(TrainingSet.prepare(train_df))
    incumbent = HotspotModel.load(registry.model(serving_version))
    metrics = evaluate_scores(
        holdout_df,
        {
            "challenger": challenger.score(holdout_df),
            "incumbent": incumbent.score(holdout_df),
        },
    )
    train_summary = _summarize_training_data(train_df)
    challenger.save(registry.model(challenger_version))
    registry.metrics(challenger_version).write(train_summary | metrics["challenger"])

    challenger_auc = metrics["challenger"]["roc_auc"]
    incumbent_auc = metrics["incumbent"]["roc_auc"]
    promoted = (
        None not in (challenger_auc, incumbent_auc) and challenger_auc > incumbent_auc
    )
    decision = {
        "review_date": day,
        "challenger_version": challenger_version,
        "fit_rows": train_summary["fit_rows"],
        "judged_rows": metrics[BASELINE]["row_count"],
        "judged_hotspots": metrics[BASELINE]["positives"],
        "baseline_auc": metrics[BASELINE]["roc_auc"],
        "incumbent_auc": incumbent_auc,
        "challenger_auc": challenger_auc,
        "promoted": promoted,
        "serving_version": challenger_version if promoted else serving_version,
    }
    registry.reviews.write([*past_reviews, decision])


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    review_dates: Sequence[str] = ("2024-07-01", "2024-12-30"),
    judged_days: int = 91,
) -> DataFrame:
    """Train a challenger for each review date and promote it only if it beats the serving model's ROC AUC.

    Both models are evaluated on the weeks that start in the ``judged_days`` before the date. The challenger
    is trained on all earlier weeks. Completed reviews are skipped. Returns all decisions recorded so far.
    """
    workspace = Workspace(spark, out_dir)
    lineage = Lineage(workspace, data_dir)
    registry = ForestRegistry(workspace)
    if not registry.reviews.exists():
        _register_initial_version(lineage, registry)
    completed_dates = {
        date.fromisoformat(review["review_date"]) for review in registry.reviews.read()
    }
    for review_date in sorted(
        set(map(date.fromisoformat, review_dates)) - completed_dates
    ):
        _train_and_evaluate_challenger(
            registry, get_or_build_features(lineage), review_date, judged_days
        )
    decisions_df = create_small_dataframe(
        spark,
        [
            [review[name] for name in _DECISION_SCHEMA]
            for review in registry.reviews.read()
        ],
        ", ".join(f"{name} {dtype}" for name, dtype in _DECISION_SCHEMA.items()),
    )
    return decisions_df.withColumn("review_date", to_date("review_date"))
