"""Training jobs for the shared feature encoder and the three classifiers.

Each job reuses the outputs that earlier jobs saved in ``out_dir``, first building any that are missing
or stale.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from cellweek.models.classifiers import TRAINERS, HotspotModel, TrainingSet
from cellweek.models.encoder import MAX_INDICATORS, FeatureEncoder
from cellweek.models.versions import ForestRegistry
from cellweek.operators import evaluation
from cellweek.operators.checks import check_feature_table
from cellweek.operators.evaluation import METRICS, OUTCOMES
from cellweek.operators.frames import union_tables
from cellweek.operators.rules import enforce_no_violations
from cellweek.plans.features import load_labelled_profiles, save_features
from cellweek.plans.lineage import ENCODER, FEATURES, FOREST, Lineage
from cellweek.session import run_concurrently
from cellweek.sources.inputs import create_small_dataframe
from cellweek.sources.workspace import Output, Workspace
from cellweek.spec import CELL_WEEK_KEY

log = logging.getLogger("cellweek")

BASELINE = "rolling_4"

_EMPTY_METRICS = {
    **dict.fromkeys(["row_count", "positives", *OUTCOMES], 0),
    **dict.fromkeys(METRICS, 0.0),
    "roc_auc": None,
}


def get_or_build_features(lineage: Lineage) -> DataFrame:
    """Return the workspace's feature table, building it if it is missing or stale."""
    if lineage.is_current(FEATURES):
        return lineage.workspace.table("features").read()
    return save_features(
        lineage, load_labelled_profiles(lineage), **lineage.settings(FEATURES)
    )


def _fit_encoder(
    lineage: Lineage, rows: DataFrame, max_indicators: int = MAX_INDICATORS
) -> FeatureEncoder:
    inputs_df = rows.drop("week_start", "incident_count", "hotspot", "split")
    enforce_no_violations(
        check_feature_table(inputs_df), "columns of the feature table cannot be encoded"
    )
    encoder = FeatureEncoder.fit(
        rows.filter("split = 'train'"), max_indicators=max_indicators
    )
    lineage.workspace.document("encoder").write(
        encoder.to_dict(), lineage.stamp(ENCODER)
    )
    lineage.remember(ENCODER, max_indicators=max_indicators)
    return encoder


def get_or_fit_encoder(lineage: Lineage) -> FeatureEncoder:
    """Return the workspace's encoder, fitting it only if it is missing or stale."""
    if lineage.is_current(ENCODER):
        return FeatureEncoder.from_dict(lineage.workspace.document("encoder").read())
    return _fit_encoder(
        lineage, get_or_build_features(lineage), **lineage.settings(ENCODER)
    )


def _prepare_training_set(lineage: Lineage) -> TrainingSet:
    return TrainingSet.prepare(
        get_or_build_features(lineage).filter("split = 'train'"),
        get_or_fit_encoder(lineage),
    )


def resolve_model_location(lineage: Lineage, model_dir: str | None = None) -> Output:
    """Return the model location: ``model_dir`` if given, else the workspace's forest (fit on the train split).

    Loading from this location fails if no model was saved. A forest is trained on demand only when the
    caller gave neither a model nor an output directory, since there is then nowhere to load one from.
    """
    if model_dir is not None:
        return Output(lineage.spark, model_dir)
    output = lineage.output(FOREST)
    if lineage.workspace.is_scratch:
        TRAINERS["random_forest"](_prepare_training_set(lineage)).save(output)
    elif output.exists() and not lineage.is_current(FOREST):
        log.warning("the forest in %s was trained on earlier data", output.folder.path)
    return output


def serving_model(lineage: Lineage, model_dir: str | None = None) -> Output:
    """Return the location of the serving model.

    Uses the registry's serving version if the workspace has model reviews and no ``model_dir`` is given.
    Otherwise falls back to ``resolve_model_location``.
    """
    registry = ForestRegistry(lineage.workspace)
    if model_dir is None and registry.reviews.exists():
        return registry.model(registry.serving())
    return resolve_model_location(lineage, model_dir)


def evaluate_scores(
    rows: DataFrame, scores_by_model: Mapping[str, DataFrame]
) -> dict[str, dict]:
    """Compute counts and metrics for each model's scores on ``rows``, and for ranking them by ``BASELINE``."""
    baseline_df = rows.withColumns({"prediction": lit(0), "probability": col(BASELINE)})
    all_scores = {**scores_by_model, BASELINE: baseline_df}
    columns = [
        expr("hotspot AS actual"),
        expr("prediction AS predicted"),
        "probability",
    ]
    combined_df = union_tables(
        [
            df.select(lit(name).alias("name"), *columns)
            for name, df in all_scores.items()
        ]
    )
    metrics_by_model = {
        row["name"]: row for row in evaluation.evaluate(combined_df, ["name"]).collect()
    }
    return {
        name: {
            key: metrics_by_model.get(name, _EMPTY_METRICS)[key]
            for key in _EMPTY_METRICS
        }
        for name in all_scores
    }


def auc_sort_key(metrics: dict) -> float:
    """Return a sort key that orders by ROC AUC descending, with undefined values last."""
    return 1.0 if metrics["roc_auc"] is None else -metrics["roc_auc"]


def _write_metrics_report(workspace: Workspace, kind: str, metrics: dict) -> None:
    schema = ", ".join(f"{name} bigint" for name in OUTCOMES)
    confusion_df = create_small_dataframe(
        workspace.spark, [[metrics[name] for name in OUTCOMES]], schema
    )
    class_metrics = evaluation.classification_report(confusion_df, []).collect()
    workspace.report(
        f"{kind}_metrics",
        {
            **{name: metrics[name] for name in METRICS},
            "confusion_matrix": {name: metrics[name] for name in OUTCOMES},
            "classification_report": [row.asDict() for row in class_metrics],
        },
    )


def _export_importances(workspace: Workspace, forest: HotspotModel) -> DataFrame:
    importances_df = forest.feature_importances(workspace.spark)
    single_partition_df = importances_df.coalesce(1).sortWithinPartitions(
        "importance_rank"
    )
    workspace.export_csv("forest_importances", single_partition_df)
    workspace.export_csv(
        "forest_top_importances", single_partition_df.filter("importance_rank <= 20")
    )
    return importances_df


def _train(
    spark: SparkSession, data_dir: str, out_dir: str | None, kind: str
) -> DataFrame:
    workspace = Workspace(spark, out_dir)
    lineage = Lineage(workspace, data_dir)
    model = TRAINERS[kind](_prepare_training_set(lineage))
    test_df = get_or_build_features(lineage).filter("split = 'test'")

    def evaluate_model() -> DataFrame:
        scores_df = model.score(test_df).select(
            *CELL_WEEK_KEY, "hotspot", "prediction", "probability"
        )
        saved_scores_df = workspace.table(f"{kind}_test_scores").replace(scores_df)
        _write_metrics_report(
            workspace, kind, evaluate_scores(test_df, {kind: saved_scores_df})[kind]
        )
        return saved_scores_df

    actions = [
        evaluate_model,
        partial(model.save, workspace.model(kind), lineage.stamp(FOREST)),
    ]
    if kind == "random_forest":
        actions.append(partial(_export_importances, workspace, model))
    return run_concurrently(spark, actions)[0]


def fit_feature_encoder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_indicators: int = MAX_INDICATORS,
) -> DataFrame:
    """Validate the feature table, then fit and save the feature encoder."""
    workspace = Workspace(spark, out_dir)
    lineage = Lineage(workspace, data_dir)
    features_df = get_or_build_features(lineage)
    encoder = _fit_encoder(lineage, features_df, max_indicators)
    spec = encoder.spec
    workspace.document("model_inputs").write(
        {"numeric": spec.numeric, "categorical": spec.categorical}
    )
    split_counts = {"train": (0, 0), "test": (0, 0)}
    for split, row_count, hotspot_count in (
        features_df.groupBy("split").agg(count("*"), F.sum("hotspot")).collect()
    ):
        split_counts[split] = row_count, hotspot_count
    workspace.report(
        "encoding",
        {
            split: {
                "shape": [row_count, len(encoder.layout)],
                "hotspots": hotspot_count,
                "non_hotspots": row_count - hotspot_count,
            }
            for split, (row_count, hotspot_count) in split_counts.items()
        },
    )
    return workspace.table("encoded_features").replace(
        encoder.describe(spark).coalesce(1)
    )


def encode_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the feature vectors in long format, one row per entry, for inspecting classifier inputs."""
    lineage = Lineage(Workspace(spark, out_dir), data_dir)
    features_df = get_or_build_features(lineage)
    entries_df = get_or_fit_encoder(lineage).entries(
        features_df, [*CELL_WEEK_KEY, "split"]
    )
    return entries_df.select(
        *CELL_WEEK_KEY, "position", "split", "feature", "encoded_value"
    )


def train_logistic_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the logistic regression model, report its metrics, and return its test set scores."""
    return _train(spark, data_dir, out_dir, "logistic_regression")


def train_decision_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the decision tree, report its metrics, and return its test set scores."""
    return _train(spark, data_dir, out_dir, "decision_tree")


def train_random_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the random forest used for serving, report its metrics, and return its test set scores."""
    return _train(spark, data_dir, out_dir, "random_forest")


def forest_feature_importances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the encoded features by impurity-based importance in the saved forest, and export the ranking."""
    workspace = Workspace(spark, out_dir)
    lineage = Lineage(workspace, data_dir)
    if not lineage.is_current(FOREST):
        train_random_forest(spark, data_dir, workspace.path)
    importances_df = _export_importances(
        workspace, HotspotModel.load(lineage.output(FOREST))
    )
    return workspace.table("forest_importances").replace(importances_df.coalesce(1))


def select_best_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train all three classifiers on the same data, and save the one with the highest test ROC AUC."""
    workspace = Workspace(spark, out_dir)
    lineage = Lineage(workspace, data_dir)
    training_set = _prepare_training_set(lineage)
    fitted_models = run_concurrently(
        spark, [partial(trainer, training_set) for trainer in TRAINERS.values()]
    )
    models = dict(zip(TRAINERS, fitted_models))
    test_df = get_or_build_features(lineage).filter("split = 'test'")
    metrics = evaluate_scores(
        test_df, {kind: model.score(test_df) for kind, model in models.items()}
    )
    for kind in models:
        _write_metrics_report(workspace, kind, metrics[kind])
    best_kind = min(models, key=lambda kind: (auc_sort_key(metrics[kind]), kind))
    models[best_kind].save(workspace.model("selected"))
    return create_small_dataframe(
        spark,
        [
            (
                kind,
                *metrics[kind].values(),
                metrics[BASELINE]["roc_auc"],
                kind == best_kind,
            )
            for kind in models
        ],
        "model_name string, test_rows bigint, test_hotspots bigint, "
        "tn bigint, fp bigint, fn bigint, tp bigint, "
        "accuracy double, precision double, recall double, f1_score double, roc_auc double, "
        "baseline_auc double, selected boolean",
    )
