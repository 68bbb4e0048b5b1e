"""Tests for the champion/challenger reviews that select the serving random forest version."""

from datetime import date
from functools import partial
from unittest.mock import patch

import pytest

from cellweek.errors import ValidationError
from cellweek.models.classifiers import TRAINERS, HotspotModel, fit_random_forest
from cellweek.models.versions import ForestRegistry
from cellweek.plans import promotion
from cellweek.plans.lineage import Lineage
from cellweek.plans.training import (
    evaluate_scores,
    get_or_build_features,
    serving_model,
    resolve_model_location,
)
from cellweek.sources.workspace import Document, Workspace

STUMP = partial(fit_random_forest, trees=1, max_depth=0)
SMALL_FOREST = partial(fit_random_forest, trees=10, max_depth=5)


def stop_before_deciding(document, content, batch="", write=Document.write):
    if document.folder.path.endswith("forest_reviews") and content:
        raise RuntimeError("made-up crash")
    write(document, content, batch)


def test_promotion_requires_better_challenger_and_completed_review(
    spark, small_data, out_dir
):
    workspace = Workspace(spark, out_dir)
    lineage = Lineage(workspace, small_data)
    registry = ForestRegistry(workspace)

    def run_reviews(trainer, *review_dates, **options):
        with patch.dict(TRAINERS, random_forest=STUMP), patch.object(
            promotion, "fit_random_forest", trainer
        ):
            return promotion.retrain_and_promote(
                spark, small_data, out_dir, review_dates, **options
            ).collect()

    with patch.object(Document, "write", stop_before_deciding), pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        run_reviews(SMALL_FOREST, "2024-07-01")
    assert (
        registry.model(2).exists()
        and serving_model(lineage).folder.path == registry.model(1).folder.path
    )

    (first,) = run_reviews(SMALL_FOREST, "2024-07-01")
    decisions = run_reviews(STUMP, "2024-07-01", "2024-12-30")
    assert (
        decisions[0] == first
        and run_reviews(None, "2024-07-01", "2024-12-30") == decisions
    )
    assert [(*row[:2], *row[-2:]) for row in decisions] == [
        (date(2024, 7, 1), 2, True, 2),
        (date(2024, 12, 30), 3, False, 2),
    ]

    features_df = get_or_build_features(lineage)
    eval_df = features_df.filter("week_start BETWEEN '2024-04-01' AND '2024-06-30'")
    assert first.fit_rows == features_df.filter("week_start < '2024-04-01'").count()
    assert (first.judged_rows, first.judged_hotspots) == (
        eval_df.count(),
        eval_df.filter("hotspot = 1").count(),
    )
    model = HotspotModel.load(serving_model(lineage))
    assert (
        evaluate_scores(eval_df, {"served": model.score(eval_df)})["served"]["roc_auc"]
        == first.challenger_auc
    )
    assert (
        first.incumbent_auc == 0.5
        and registry.metrics(2).read()["roc_auc"] == first.challenger_auc
    )
    assert (
        HotspotModel.load(registry.model(3)).encoder.to_dict()
        != model.encoder.to_dict()
    )
    assert (
        resolve_model_location(lineage).folder.path
        == workspace.model("random_forest").folder.path
    )

    with pytest.raises(ValidationError, match="cannot follow"):
        run_reviews(None, "2024-10-07")
    with pytest.raises(ValidationError, match="was fitted on weeks"):
        run_reviews(None, "2025-01-06", judged_days=365)
    empty_holdout_decision = run_reviews(STUMP, "2026-01-05")[-1]
    assert empty_holdout_decision[3:] == (0, 0, None, None, None, False, 2)
