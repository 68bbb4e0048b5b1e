"""Jobs for hyperparameter tuning, backtesting, permutation importance and forecasting."""

from collections import ChainMap
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc

from cellweek.errors import SingleClassError
from cellweek.models import explain
from cellweek.models.classifiers import (
    HotspotModel,
    TrainingSet,
    fit_logistic_regression,
    fit_random_forest,
)
from cellweek.operators import features
from cellweek.operators.ordering import add_row_numbers
from cellweek.plans import derived
from cellweek.plans.lineage import ENCODER, Lineage
from cellweek.plans.training import (
    BASELINE,
    auc_sort_key,
    evaluate_scores,
    get_or_build_features,
    resolve_model_location,
)
from cellweek.session import run_concurrently
from cellweek.sources.inputs import create_small_dataframe
from cellweek.sources.scratch import materialize
from cellweek.sources.workspace import Workspace
from cellweek.spec import CELL_KEY, FIRST_TEST_YEAR, HISTORY_FEATURES

_BACKTEST_METRICS = ["roc_auc", "precision", "recall", "f1_score"]


def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depths: tuple[int, ...] = (10, 15),
    leaf_sizes: tuple[int, ...] = (5, 10),
    validation_year: int = FIRST_TEST_YEAR - 1,
    at_once: int = 2,
) -> DataFrame:
    """Grid-search random forest hyperparameters on the validation year, then refit and test the best model.

    Ties go to the simpler model. The test split is not used for model selection. Each candidate is
    released after evaluation, so at most ``at_once`` models are in memory at a time.
    """
    workspace = Workspace(spark, out_dir)
    features_df = get_or_build_features(Lineage(workspace, data_dir))
    train = features_df.filter("split = 'train'")
    test = features_df.filter("split = 'test'")
    validation = train.filter(col("year") == validation_year)
    tuning_train = TrainingSet.prepare(train.filter(col("year") < validation_year))

    def fit_candidate(
        training_set: TrainingSet, params: tuple[int, int]
    ) -> HotspotModel:
        return fit_random_forest(training_set, max_depth=params[0], min_leaf=params[1])

    def evaluate_candidate(params: tuple[int, int]) -> dict[str, dict]:
        return evaluate_scores(
            validation,
            {str(params): fit_candidate(tuning_train, params).score(validation)},
        )

    # Ordered simplest first, so that ties go to the simpler model.
    param_grid = list(product(sorted(depths), sorted(leaf_sizes, reverse=True)))
    trials = run_concurrently(
        spark, [partial(evaluate_candidate, params) for params in param_grid], at_once
    )
    metrics = ChainMap(*trials)
    best_params = min(param_grid, key=lambda params: auc_sort_key(metrics[str(params)]))

    best_model = fit_candidate(TrainingSet.prepare(train), best_params)
    best_model.save(workspace.model("tuned_forest"))
    test_auc = evaluate_scores(test, {"final": best_model.score(test)})["final"][
        "roc_auc"
    ]
    shared_stats = (
        tuning_train.rows,
        metrics[BASELINE]["row_count"],
        metrics[BASELINE]["roc_auc"],
    )
    results = create_small_dataframe(
        spark,
        [
            (*params, *shared_stats, metrics[str(params)]["roc_auc"])
            + ((True, test_auc) if params == best_params else (False, None))
            for params in param_grid
        ],
        "max_depth int, min_leaf int, fit_rows bigint, validation_rows bigint, "
        "baseline_auc double, validation_auc double, chosen boolean, test_auc double",
    )
    return workspace.table("forest_candidates").replace(results.coalesce(1))


def _backtest_year(lineage: Lineage, rows: DataFrame, year: int) -> dict:
    """Train on the years before ``year`` and evaluate on that year, reusing a saved result if up to date."""
    workspace = lineage.workspace
    summary_doc = workspace.document(f"backtest/{year}")
    if lineage.is_current(ENCODER, summary_doc):
        return summary_doc.read()
    train = rows.filter(col("year") < year)
    test = rows.filter(col("year") == year)
    try:
        model = fit_logistic_regression(TrainingSet.prepare(train))
    except SingleClassError:
        metrics = evaluate_scores(test, {}) | {
            "model": dict.fromkeys(_BACKTEST_METRICS)
        }
    else:
        model.save(workspace.model(f"backtest/{year}"))
        metrics = evaluate_scores(test, {"model": model.score(test)})
    summary = {
        "test_year": year,
        "train_rows": train.count(),
        "test_rows": metrics[BASELINE]["row_count"],
        "test_hotspots": metrics[BASELINE]["positives"],
        "baseline_auc": metrics[BASELINE]["roc_auc"],
        **{name: metrics["model"][name] for name in _BACKTEST_METRICS},
    }
    summary_doc.write(summary, lineage.stamp(ENCODER))
    return summary


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest logistic regression year by year, training only on prior years, to detect model decay."""
    lineage = Lineage(Workspace(spark, out_dir), data_dir)
    features_df = get_or_build_features(lineage)
    years = sorted(year for (year,) in features_df.select("year").distinct().collect())
    summaries = run_concurrently(
        spark, [partial(_backtest_year, lineage, features_df, y) for y in years[1:]]
    )
    return create_small_dataframe(
        spark,
        [list(summary.values()) for summary in summaries],
        "test_year int, train_rows bigint, test_rows bigint, test_hotspots bigint, "
        "baseline_auc double, roc_auc double, precision double, recall double, f1_score double",
    )


def forecast_next_week(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast next week's hotspots from past weeks only, and rank cells by descending risk."""
    profiles = derived.profiles(spark, data_dir)
    threshold = features.compute_training_threshold(profiles)
    next_week = profiles.agg(date_add(F.max("week_start"), 7)).first()[0]
    inputs = materialize(features.build_forecast_inputs(profiles, weeks_ahead=1))
    is_next_week = col("week_start") == next_week

    train = features.build_forecast_table(inputs.filter(~is_next_week), threshold)
    model = replace(fit_random_forest(TrainingSet.prepare(train)), threshold=threshold)
    workspace = Workspace(spark, out_dir)
    model.save(workspace.model("forecast"))

    output_columns = [
        *CELL_KEY,
        "week_start",
        *HISTORY_FEATURES,
        "probability",
        "prediction",
    ]
    # Ranking samples its input first, so materialize the scores to avoid scoring every row twice.
    scores = materialize(
        model.score(inputs.filter(is_next_week)).select(*output_columns)
    )
    ranked = add_row_numbers(scores, [desc("probability"), *CELL_KEY], "risk_rank")
    return workspace.table(f"forecasts/{next_week}").replace(ranked)


def compute_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Measure each feature's importance as the drop in test ROC AUC when its values are permuted."""
    lineage = Lineage(Workspace(spark, out_dir), data_dir)
    model = HotspotModel.load(resolve_model_location(lineage, model_dir))
    test = get_or_build_features(lineage).filter("split = 'test'")
    return explain.permutation_importance(model, test)
