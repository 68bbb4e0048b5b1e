"""Tests for model training, covering holdout performance and each estimator's guarantees."""

from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, concat_ws, when

from cellweek.errors import (
    MissingArtifactError,
    SingleClassError,
    StageError,
    UnreadableArtifactError,
    ValidationError,
)
from cellweek.models import explain
from cellweek.models.classifiers import (
    BYTES_PER_TASK,
    HotspotModel,
    TrainingSet,
    fit_decision_tree,
    fit_logistic_regression,
    fit_random_forest,
    task_count,
)
from cellweek.models.encoder import FeatureEncoder
from cellweek.plans import (
    derived,
    experiments,
    features_sql,
    ingest_sql,
    stages,
    training,
    training_sql,
)
from cellweek.sources.workspace import Workspace
from cellweek.spec import CELL_WEEK_KEY, HISTORY_FEATURES, MODEL_FEATURES, FeatureSpec
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    crash_at_write,
    settings,
    fetch_sql_rows,
)
from tests.tables import report, write_tables


def pairwise_auc(rows, score_col):
    """Return ROC AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    positives, negatives = (
        np.array([row[score_col] for row in rows if row.hotspot == label])
        for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def read_test_split(workspace):
    return workspace.table("features").read().where("split = 'test'")


def test_encoder_scales_by_population_stddev_and_ignores_unseen_categories(spark):
    schema = "size int, flat double, kind string"
    train_df = spark.createDataFrame(
        [(1, 0.1, "b"), (2, 0.1, "a"), (3, 0.1, "😀")], schema
    )
    encoder = FeatureEncoder.fit(
        train_df, FeatureSpec(("size", "flat", "kind"), ("kind",))
    )
    test_df = spark.createDataFrame(
        [(1, 0.1, "a"), (2, 1.1, "😀"), (3, 0.1, "zz"), (3, 0.1, None)], schema
    )
    vectors = [row.features.toArray() for row in encoder.transform(test_df).collect()]
    z = 1.5**0.5
    expected = [[-z, 0, 1, 0, 0], [0, 1, 0, 0, 1], [z, 0, 0, 0, 0], [z, 0, 0, 0, 0]]
    np.testing.assert_allclose(vectors, expected, atol=1e-12)


def test_encoder_rejects_nulls_in_test_split(spark, small_data, out_dir):
    features_df = derived.load_features(spark, small_data)
    Workspace(spark, out_dir).table("features").replace(
        features_df.withColumn("lag_2", when(col("split") == "train", col("lag_2")))
    )
    with pytest.raises(ValidationError, match="lag_2.*has_nulls"):
        training.fit_feature_encoder(spark, small_data, out_dir)


@pytest.mark.parametrize("label", [0, 1])
def test_training_set_rejects_single_class(spark, small_data, label):
    with pytest.raises(SingleClassError):
        TrainingSet.prepare(
            derived.load_features(spark, small_data).where(col("hotspot") == label)
        )


def test_logistic_regression_minimises_weighted_log_loss_with_l2_penalty(
    spark, awkward_data
):
    training_set = TrainingSet.prepare(derived.load_features(spark, awkward_data))
    model = fit_logistic_regression(training_set).classifier
    rows = [
        (row.features.toArray(), row.label, row.weight)
        for row in training_set.matrix.collect()
    ]
    inputs, labels, weights = map(np.array, zip(*rows))
    coefficients = model.coefficients.toArray()
    residuals = weights * (
        1 / (1 + np.exp(-(inputs @ coefficients + model.intercept))) - labels
    )
    gradient = np.r_[inputs.T @ residuals + coefficients, residuals.sum()]
    assert np.abs(coefficients).max() > 0.5 and np.abs(gradient).max() < 0.01


def test_seeded_forest_is_deterministic_across_core_counts(spark, small_data):
    features_df = derived.load_features(spark, small_data)

    def fit_and_score(cores):
        conf = {"spark.sql.shuffle.partitions": str(cores)}
        with patch.object(SparkContext, "defaultParallelism", cores), settings(
            spark, conf
        ):
            training_set = TrainingSet.prepare(features_df.repartition(cores))
            return sorted(
                fit_random_forest(training_set, trees=5).score(features_df).collect()
            )

    assert fit_and_score(1) == fit_and_score(7)


def test_task_count_scales_with_rows_and_bounds_task_size():
    assert [task_count(num_rows, 600) for num_rows in (1, 1000, 50_000)] == [1, 1, 8]
    for num_rows, num_features in ((10**7, 600), (10**10, 600), (10**6, 100_000)):
        assert (
            4 * num_features * num_rows / task_count(num_rows, num_features)
            <= BYTES_PER_TASK
        )


def test_decision_tree_splits_on_all_rare_predictive_categories(spark):
    is_rare = "id % 5000 = 0"
    df = spark.range(480_000).selectExpr(
        "date'2023-01-02' AS week_start",
        "double(id) AS lat_grid",
        "0D AS lon_grid",
        "1 AS size",
        f"if({is_rare}, concat('rare ', id DIV 5000 % 8), concat('common ', id % 40)) AS kind",
        f"int({is_rare}) AS hotspot",
    )
    encoder = FeatureEncoder.fit(df, FeatureSpec(("size", "kind"), ("kind",)))
    tree = fit_decision_tree(TrainingSet.prepare(df, encoder))
    assert tree.score(df).where("prediction != hotspot").isEmpty()


def test_serving_forest_has_expected_hyperparameters(forest):
    model = forest.classifier
    assert (
        model.getNumTrees,
        model.getMaxDepth(),
        model.getMinInstancesPerNode(),
        model.getSeed(),
    ) == (150, 15, 5, 42)
    assert (
        model.getFeatureSubsetStrategy(),
        model.getImpurity(),
        model.getBootstrap(),
    ) == ("sqrt", "gini", True)
    assert model.getWeightCol() == "weight"


@pytest.mark.parametrize(
    "kind, train, margin",
    [
        ("logistic_regression", training.train_logistic_regression, 0.05),
        ("decision_tree", training.train_decision_tree, 0.10),
        ("random_forest", None, 0.05),
    ],
)
def test_models_reach_baseline_auc_within_margin_and_round_trip(
    spark, medium_data, trained, kind, train, margin
):
    if train:
        train(spark, medium_data, trained.path)
    scores = trained.table(f"{kind}_test_scores").read().collect()
    test_df = read_test_split(trained)
    assert (
        pairwise_auc(scores, "probability")
        >= pairwise_auc(test_df.collect(), "rolling_4") - margin
    )
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in scores
    )

    model = HotspotModel.load(trained.model(kind))
    if kind == "decision_tree":
        tree = model.classifier
        assert (tree.getMaxDepth(), tree.getMinInstancesPerNode(), tree.getSeed()) == (
            10,
            10,
            42,
        )
        assert len({row.probability for row in scores}) <= 1024
    rescored_df = model.score(test_df)
    assert_same_rows(rescored_df.select(*scores[0].asDict()).collect(), scores)
    assert len(trained.document("encoder").writes()) == 1

    metrics = trained.document(f"{kind}_metrics").read()
    assert metrics["roc_auc"] == pytest.approx(pairwise_auc(scores, "probability"))
    assert metrics["confusion_matrix"]["tp"] == sum(
        row.hotspot * row.prediction for row in scores
    )
    assert metrics["classification_report"][1]["recall"] == metrics["recall"]


def test_missing_and_corrupt_models_raise_distinct_errors(spark, forest, out_dir):
    artifact = Workspace(spark, out_dir).model("copy")
    with pytest.raises(MissingArtifactError):
        HotspotModel.load(artifact)
    forest.save(artifact)
    for file in Path(artifact.latest().path).glob("classifier/data/*.parquet"):
        file.write_text("made-up damage")
    with pytest.raises(UnreadableArtifactError):
        HotspotModel.load(artifact)


def test_history_features_have_high_total_importance(trained):
    rows = sorted(
        trained.table("forest_importances").read().collect(),
        key=lambda row: row.importance_rank,
    )
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.feature))
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert (
        sum(row.importance for row in rows if row.input_column in HISTORY_FEATURES)
        >= 0.4
    )


def test_pipeline_skips_completed_stages_and_reports_row_counts(
    spark, medium_data, trained
):
    summary = stages.run_all_stages(spark, "no raw data needed", trained.path).collect()
    n_reports, n_rows, n_test_rows, n_features = (
        fetch_sql_rows(medium_data, f"SELECT count(*) FROM ({sql})")[0][0]
        for sql in (
            ingest_sql.CLEAN_INCIDENTS,
            features_sql.FEATURE_TABLE,
            f"FROM ({features_sql.FEATURE_TABLE}) WHERE split = 'test'",
            training_sql.ENCODED_FEATURES,
        )
    )
    assert [row.row_count for row in summary] == [
        n_reports,
        n_reports,
        n_rows,
        n_features,
        n_test_rows,
        n_features,
    ]
    assert [row.stage for row in summary if row.roc_auc] == ["train_random_forest"]


def test_pipeline_reports_and_resumes_from_failed_stage(spark, awkward_data, out_dir):
    with crash_at_write(
        "features_labels", expecting="stage build_feature_table failed"
    ):
        stages.run_all_stages(spark, awkward_data, out_dir)
    resumed = stages.run_all_stages(spark, awkward_data, out_dir).collect()
    row_counts = {row.stage: row.row_count for row in resumed}
    workspace = Workspace(spark, out_dir)
    assert [
        len(workspace.table(name).writes())
        for name in ("labelled_incidents", "features")
    ] == [1, 2]
    assert row_counts["build_feature_table"] == len(
        fetch_sql_rows(awkward_data, features_sql.FEATURE_TABLE)
    )


def test_pipeline_stops_on_validation_failure(spark, empty_data):
    with pytest.raises(
        StageError, match="fit_feature_encoder failed: there are no training rows"
    ):
        stages.run_all_stages(spark, empty_data)


def test_best_model_is_selected_and_saved(spark, awkward_data, out_dir):
    rows = training.select_best_model(spark, awkward_data, out_dir).collect()
    workspace = Workspace(spark, out_dir)
    (best,) = (row for row in rows if row.selected)
    assert best.roc_auc == max(row.roc_auc for row in rows)
    assert all(row.tn + row.fp + row.test_hotspots == row.test_rows for row in rows)

    saved_model = HotspotModel.load(workspace.model("selected"))
    scores = saved_model.score(read_test_split(workspace)).collect()
    assert saved_model.kind == best.model_name and len(scores) == best.test_rows
    assert best.roc_auc == pytest.approx(pairwise_auc(scores, "probability"))
    assert best.baseline_auc == pytest.approx(pairwise_auc(scores, "rolling_4"))


def test_tuning_selects_hyperparameters_on_validation_year(spark, small_data, out_dir):
    rows = experiments.tune_random_forest(spark, small_data, out_dir).collect()
    workspace = Workspace(spark, out_dir)
    years = [row.year for row in workspace.table("features").read().collect()]
    assert sorted(row[:2] for row in rows) == [(10, 5), (10, 10), (15, 5), (15, 10)]
    assert {row[2:4] for row in rows} == {
        (sum(year < 2023 for year in years), years.count(2023))
    }

    best = min(
        rows, key=lambda row: (-row.validation_auc, row.max_depth, -row.min_leaf)
    )
    assert [row for row in rows if row.chosen or row.test_auc] == [best]
    tuned_model = HotspotModel.load(workspace.model("tuned_forest"))
    assert tuned_model.classifier.getMaxDepth() == best.max_depth
    scores = tuned_model.score(read_test_split(workspace)).collect()
    assert best.test_auc == pytest.approx(pairwise_auc(scores, "probability"))


def test_backtest_uses_expanding_yearly_window_and_resumes(spark, medium_data, trained):
    rows = experiments.walk_forward_backtest(spark, medium_data, trained.path).collect()
    assert [row.test_year for row in rows] == [2021, 2022, 2023, 2024]
    assert [row.train_rows + row.test_rows for row in rows[:-1]] == [
        row.train_rows for row in rows[1:]
    ]
    assert all(
        row.roc_auc >= row.baseline_auc - 0.05 for row in rows if row.train_rows >= 5000
    )
    assert (
        experiments.walk_forward_backtest(spark, medium_data, trained.path).collect()
        == rows
    )
    assert len(trained.model("backtest/2022").writes()) == 1


def test_backtest_metrics_are_null_for_single_class_training_data(spark, tmp_path):
    days = [date(2023, 10, 2) + timedelta(weeks=week) for week in range(20)]
    data_dir = write_tables(
        tmp_path, incident_reports=[report(*pair) for pair in enumerate(days)]
    )
    (row,) = experiments.walk_forward_backtest(spark, data_dir).collect()
    assert row == (2024, 10, 7, 7, None, None, None, None, None)


def test_forecast_ranks_all_cells_with_sufficient_history(spark, awkward_data, out_dir):
    rows = experiments.forecast_next_week(spark, awkward_data, out_dir).collect()
    expected = fetch_sql_rows(
        awkward_data,
        f"""SELECT lat_grid, lon_grid, latest + 7, n[1], n[2], n[3], list_sum(n[1:4]), list_sum(n) FROM (
            SELECT lat_grid, lon_grid, max(week_start) AS latest,
                list(incident_count ORDER BY week_start DESC) AS n
            FROM ({features_sql.CALENDAR_HISTORY}) GROUP BY ALL HAVING count(*) >= 3)""",
    )
    assert_same_rows([row[:8] for row in rows], expected)
    by_risk = sorted(
        rows, key=lambda row: (-row.probability, row.lat_grid, row.lon_grid)
    )
    assert [row.risk_rank for row in by_risk] == list(range(1, len(rows) + 1))
    assert by_risk[0].rolling_4 > by_risk[-1].rolling_4

    workspace = Workspace(spark, out_dir)
    assert workspace.table(f"forecasts/{rows[0].week_start}").read().count() == len(
        rows
    )
    ((threshold,),) = fetch_sql_rows(
        awkward_data, f"SELECT max(threshold) FROM ({features_sql.FORECAST_TABLE})"
    )
    assert HotspotModel.load(workspace.model("forecast")).threshold == threshold


def test_permutation_reorders_one_column_and_preserves_its_values(spark, awkward_data):
    features_df = derived.load_features(spark, awkward_data).withColumn(
        "key", concat_ws("|", *CELL_WEEK_KEY)
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        permutations = explain.build_permuted_copies(
            features_df, MODEL_FEATURES.names
        ).toPandas()
    original = features_df.toPandas().set_index("key").sort_index()
    for name in MODEL_FEATURES.names:
        permuted = (
            permutations[permutations.input_column == name]
            .set_index("key")
            .sort_index()[original.columns]
        )
        assert permuted.drop(columns=name).equals(original.drop(columns=name))
        assert sorted(permuted[name]) == sorted(original[name]) and not permuted[
            name
        ].equals(original[name])


def test_permutation_importance_is_highest_for_history_and_zero_for_constant_feature(
    spark, medium_data, trained
):
    rows = experiments.compute_permutation_importance(
        spark, medium_data, trained.path
    ).collect()
    auc_drops = {row.input_column: row.auc_drop for row in rows}
    assert auc_drops.keys() == set(MODEL_FEATURES.names)
    assert (
        auc_drops["year"] == 0 and max(auc_drops, key=auc_drops.get) in HISTORY_FEATURES
    )
    assert {row.intact_auc for row in rows} == {
        trained.document("random_forest_metrics").read()["roc_auc"]
    }
