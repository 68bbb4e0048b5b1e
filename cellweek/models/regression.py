"""Logistic regression by Newton's method, for datasets where each pass is expensive.

Nearly collinear indicators make gradient methods take hundreds of passes to converge. Using the Hessian
takes about ten. Tasks compute partial sums over their rows, Spark aggregates the nonzero entries, and
only the resulting step is collected to the driver.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from cellweek.functions.kernels import log_loss_sums, solve_symmetric
from cellweek.models.encoder import FeatureEncoder
from cellweek.models.handover import build_mllib_model
from cellweek.sources.scratch import checkpoint
from cellweek.spec import CELL_WEEK_KEY

# The Hessian has an entry for each pair of co-occurring features, and a single task solves the system.
MAX_WIDTH = 8192

# Each block emits an entry only once, so larger blocks reduce shuffle volume.
BATCHES_PER_BLOCK = 10

# Stop when a step's expected decrease falls below this fraction of the loss.
TOLERANCE = 1e-12


def _pack_blocks(
    weighted_df: DataFrame, encoder: FeatureEncoder, num_partitions: int
) -> DataFrame:
    """Pack rows into binary blocks. Each row holds its label, weight, z-scores and indicator positions, in order."""
    positions = [
        coalesce(f"{name}_position", lit(-1)) for name in encoder.spec.categorical
    ]
    encoded_df = encoder.with_positions(
        weighted_df.repartition(num_partitions, *CELL_WEEK_KEY)
    ).select(
        array("hotspot", "weight", *encoder.required_z_scores(), *positions).alias(
            "row"
        )
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while arrays := [
            batch["row"].flatten().to_numpy()
            for batch in islice(batches, BATCHES_PER_BLOCK)
        ]:
            yield pa.record_batch({"block": [np.concatenate(arrays).tobytes()]})

    return checkpoint(encoded_df.mapInArrow(pack_batches, "block binary"))


def _newton_step(
    blocks: DataFrame, encoder: FeatureEncoder, point: np.ndarray, penalty: np.ndarray
) -> Row:
    """Return the ``loss``, Newton ``step`` and expected ``decrease`` at ``point`` (coefficients, then intercept)."""
    num_numeric = len(encoder.spec.numeric)
    num_columns = 2 + len(encoder.spec.names)
    num_params = len(point)

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch["block"]):
            yield pa.record_batch(
                log_loss_sums(
                    np.frombuffer(block.as_py()).reshape(-1, num_columns),
                    num_numeric,
                    point,
                )
            )

    def solve(sums: pa.Table) -> pa.Table:
        sums = sums.sort_by("entry")
        (row, column), values = (
            np.divmod(sums["entry"].to_numpy(), num_params),
            sums["value"].to_numpy(),
        )
        gradient = values[row == num_params] + penalty * point
        is_hessian = row < num_params
        step = solve_symmetric(
            row[is_hessian], column[is_hessian], values[is_hessian], penalty, -gradient
        )
        loss = values[-1] + penalty @ point**2 / 2
        return pa.table(
            {"loss": [loss], "step": [step], "decrease": [-gradient @ step / 2]}
        )

    sums_df = (
        blocks.mapInArrow(sum_blocks, "entry long, value double")
        .groupBy("entry")
        .agg(F.sum("value").alias("value"))
    )
    return (
        sums_df.groupBy()
        .applyInArrow(solve, "loss double, step array<double>, decrease double")
        .collect()[0]
    )


def fit_by_newton(
    estimator: LogisticRegression,
    weighted_df: DataFrame,
    encoder: FeatureEncoder,
    total_weight: float,
    num_partitions: int,
) -> LogisticRegressionModel:
    """Minimise the L2-regularised log loss, without standardisation, in at most ``maxIter`` iterations."""
    num_features = len(encoder.layout)
    blocks = _pack_blocks(weighted_df, encoder, num_partitions)
    penalty = np.r_[np.full(num_features, estimator.getRegParam() * total_weight), 0]
    point = np.zeros(num_features + 1)
    step = np.zeros(num_features + 1)
    loss = np.inf
    decrease = np.inf
    for _ in range(estimator.getMaxIter()):
        trial = _newton_step(blocks, encoder, point + step, penalty)
        if trial.loss < loss:
            point = point + step
            step = np.array(trial.step)
            loss = trial.loss
            decrease = trial.decrease
        else:
            step, decrease = step / 2, decrease / 2
        if decrease <= TOLERANCE * loss:
            point = point + step
            break
    model_row = (
        2,
        num_features,
        Vectors.dense(point[-1:]),
        DenseMatrix(1, num_features, point[:-1], True),
        False,
    )
    columns = [
        "numClasses",
        "numFeatures",
        "interceptVector",
        "coefficientMatrix",
        "isMultinomial",
    ]
    model_df = weighted_df.sparkSession.createDataFrame([model_row], columns)
    typed_df = model_df.withColumns(
        {name: col(name).cast("int") for name in columns[:2]}
    )
    return build_mllib_model(LogisticRegressionModel, estimator, {"data": typed_df})
