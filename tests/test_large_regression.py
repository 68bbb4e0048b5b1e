"""Tests for logistic regression on large matrices, where each pass over the data is expensive."""

from unittest.mock import patch

import numpy as np
from pyspark.ml.classification import LogisticRegression

from cellweek.functions.kernels import log_loss_sums
from cellweek.models import classifiers, regression
from cellweek.models.classifiers import TrainingSet, fit_logistic_regression
from cellweek.models.encoder import FeatureEncoder
from tests.test_large_training import SPEC, generate_noisy_rows, force_sparse_features


def test_large_regression_bounds_iterations_task_count_and_task_size(spark):
    _, training_set = generate_noisy_rows(spark, 200_000, 400)
    with (
        patch.object(
            LogisticRegression, "fit", side_effect=AssertionError("hundreds of passes")
        ),
        patch.object(
            regression, "_newton_step", wraps=regression._newton_step
        ) as newton_step_spy,
    ):
        assert fit_logistic_regression(training_set).classifier.coefficients[0] > 1
    assert (
        newton_step_spy.call_count <= 12
        and newton_step_spy.call_args.args[0].rdd.getNumPartitions() == 12
    )
    for num_rows in (10**6, 10**8, 10**10):
        assert (
            12 * 15 * num_rows / classifiers.sparse_task_count(num_rows, 15)
            <= classifiers.BYTES_PER_TASK
        )


def test_newton_solver_converges_with_unseen_categories(spark):
    df, _ = generate_noisy_rows(spark, 3000, 30)
    training_set = TrainingSet.prepare(
        df, FeatureEncoder.fit(df.filter("place != 'place 3'"), SPEC)
    )
    with force_sparse_features():
        model = fit_logistic_regression(training_set).classifier
    matrix = [
        (row.features.toArray(), row.label, row.weight)
        for row in training_set.matrix.collect()
    ]
    inputs, labels, weights = map(np.array, zip(*matrix))
    coefficients = model.coefficients.toArray()
    residuals = weights * (
        1 / (1 + np.exp(-(inputs @ coefficients + model.intercept))) - labels
    )
    assert (
        np.abs(np.r_[inputs.T @ residuals + coefficients, residuals.sum()]).max() < 1e-6
    )


def test_hessian_sorts_only_high_cardinality_feature_pairs():
    rng = np.random.default_rng(1)
    num_rows = 2000
    dim = 205
    indices = rng.integers([1, 4, 104], [4, 104, 204], (num_rows, 3))
    indices[rng.random((num_rows, 3)) < 0.1] = -1
    block = np.column_stack(
        [rng.integers(2, size=num_rows), rng.random((num_rows, 2)), indices]
    )
    with patch.object(np, "unique", wraps=np.unique) as unique_spy:
        sums = log_loss_sums(block, 1, np.zeros(dim))
    assert unique_spy.call_count == 1
    inputs = np.zeros((num_rows, dim))
    inputs[np.arange(num_rows)[:, None], indices], inputs[:, 0], inputs[:, -1] = (
        1,
        block[:, 2],
        1,
    )
    triangle = np.bincount(sums["entry"], sums["value"])[: dim * dim].reshape(dim, dim)
    np.testing.assert_allclose(
        triangle + triangle.T - np.diag(triangle.diagonal()),
        inputs.T * block[:, 1] / 4 @ inputs,
    )
