"""Tests for training on feature matrices that are too wide to store in dense form."""

from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from cellweek.functions.kernels import sample_subsets
from cellweek.models import classifiers, explain, trees
from cellweek.models.classifiers import (
    HotspotModel,
    TrainingSet,
    fit_decision_tree,
    fit_random_forest,
)
from cellweek.models.encoder import FeatureEncoder
from cellweek.sources.workspace import Workspace
from cellweek.spec import FeatureSpec

SPEC = FeatureSpec(("size", "kind", "hour", "place"), ("kind", "place"))


def generate_noisy_rows(spark, num_rows, num_places):
    """Generate synthetic cell-weeks whose label depends on a skewed numeric feature, a category, the hour and noise."""
    inputs_df = spark.range(num_rows).selectExpr(
        "id",
        "date'2023-01-02' AS week_start",
        "double(id) AS lat_grid",
        "0D AS lon_grid",
        "int(pow(pmod(hash(id, 1), 1000) / 100, 3) / 10) AS size",
        "concat('kind ', pmod(hash(id, 2), 5)) AS kind",
        "pmod(hash(id, 3), 24) AS hour",
        f"concat('place ', pmod(hash(id, 4), {num_places})) AS place",
    )
    label = expr(
        "int(size + if(kind = 'kind 2', 30, 0) + hour + pmod(hash(id, 5), 60) > 95)"
    )
    df = inputs_df.withColumn("hotspot", label)
    return df, TrainingSet.prepare(df, FeatureEncoder.fit(df, SPEC))


@pytest.fixture(scope="module")
def narrow(spark):
    return generate_noisy_rows(spark, 6000, 9)


@pytest.fixture(scope="module")
def wide(spark):
    return generate_noisy_rows(spark, 200_000, 400)


def force_sparse_features():
    return patch.object(classifiers, "DENSE_BYTES", 0)


def probabilities(model, df):
    return np.array(
        [row.probability for row in model.score(df).select("probability").collect()]
    )


def test_forest_does_not_densify_wide_matrix(wide):
    with patch.object(
        RandomForestClassifier, "fit", side_effect=AssertionError("dense")
    ):
        forest = fit_random_forest(wide[1], trees=4, max_depth=3).classifier
    assert (
        forest.getNumTrees,
        forest.getMaxDepth(),
        forest.getSeed(),
        forest.numFeatures,
    ) == (4, 3, 42, 407)
    assert max(tree.depth for tree in forest.trees) == 3
    assert wide[1].coded.blocks.agg(F.sum(length("codes"))).first()[
        0
    ] == 4 * 200_000 * len(SPEC.names)


def test_sparse_forest_approximates_dense_forest_and_can_be_saved_and_explained(
    spark, narrow, out_dir
):
    df, training_set = narrow
    dense = fit_random_forest(training_set, max_depth=5)
    with force_sparse_features():
        sparse = fit_random_forest(training_set, max_depth=5)
    scores = probabilities(sparse, df)
    assert np.abs(scores - probabilities(dense, df)).mean() < 0.04
    importances = [
        model.classifier.featureImportances.toArray() for model in (sparse, dense)
    ]
    np.testing.assert_allclose(*importances, atol=0.06)

    output = Workspace(spark, out_dir).model("forest")
    sparse.save(output)
    assert (probabilities(HotspotModel.load(output), df) == scores).all()
    explained_df = explain.explain_scores(
        sparse, explain.load_forest_nodes(spark, sparse, output.latest().path), df, "id"
    )
    sums = (
        explained_df.filter("contribution_rank = 1")
        .orderBy("id")
        .select("probability")
        .collect()
    )
    np.testing.assert_allclose(np.ravel(sums), scores, atol=1e-9)


def test_sparse_trees_respect_min_leaf_size_and_are_independent_of_partitioning(narrow):
    df, training_set = narrow
    with patch.object(trees, "ROWS_PER_TASK", 400):
        repartitioned = TrainingSet.prepare(
            df.repartition(3), training_set.encoder
        ).coded
    forest, refit = (
        trees.grow_trees(matrix, 20, 4, True, 4, 50, 42)
        for matrix in (training_set.coded, repartitioned)
    )
    assert [nodes.tolist() for nodes in forest] == [nodes.tolist() for nodes in refit]
    node_sizes = [nodes["cold"] + nodes["hot"] for nodes in forest]
    assert min(map(min, node_sizes)) >= 50
    samples = [size[0] for size in node_sizes]
    assert np.mean(samples) == pytest.approx(6000, rel=0.01) and np.std(
        samples
    ) == pytest.approx(6000**0.5, rel=0.5)
    for nodes, size in zip(forest, node_sizes):
        is_split = nodes["high"] >= 0
        assert (
            size[is_split]
            == size[nodes["left"][is_split]] + size[nodes["left"][is_split] + 1]
        ).all()


def test_feature_subsets_are_sampled_uniformly():
    subsets = Counter(
        map(frozenset, sample_subsets(np.random.default_rng(1), 20_000, 3, 5).tolist())
    )
    assert [len(subset) for subset in subsets] == [3] * 10
    assert list(subsets.values()) == pytest.approx([2000] * 10, rel=0.08)


def test_tree_does_not_densify_wide_matrix(wide):
    with patch.object(
        DecisionTreeClassifier, "fit", side_effect=AssertionError("dense")
    ):
        tree = fit_decision_tree(wide[1], max_depth=2)
    assert tree.score(wide[0]).filter("prediction = hotspot").count() > 0.8 * 200_000


def test_sparse_tree_matches_dense_tree(narrow):
    df, training_set = narrow
    dense = fit_decision_tree(training_set, max_depth=5, min_leaf=40)
    with force_sparse_features():
        sparse = fit_decision_tree(training_set, max_depth=5, min_leaf=40)
    assert sparse.classifier.numNodes == dense.classifier.numNodes > 10
    np.testing.assert_allclose(
        probabilities(sparse, df), probabilities(dense, df), atol=1e-9
    )
    importances = [
        model.classifier.featureImportances.toArray() for model in (sparse, dense)
    ]
    np.testing.assert_allclose(*importances, atol=1e-9)


def test_deeper_forest_reuses_cached_levels(narrow):
    matrix = narrow[1].coded
    trees.grow_trees(matrix, 5, 4, True, 2, 10, 42)
    with patch.object(
        trees, "_count_level", wraps=trees._count_level
    ) as count_level_spy:
        resumed_forest = trees.grow_trees(matrix, 5, 4, True, 3, 10, 42)
        assert count_level_spy.call_count == 1
        trees.grow_trees(matrix, 5, 4, True, 1, 20, 42)
        assert count_level_spy.call_count == 2
    uncached_forest = trees.grow_trees(
        replace(matrix, levels={}), 5, 4, True, 3, 10, 42
    )
    assert [nodes.tolist() for nodes in resumed_forest] == [
        nodes.tolist() for nodes in uncached_forest
    ]
