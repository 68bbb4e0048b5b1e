"""Vectorised batch scoring for large random forests.

MLlib serializes a forest's node objects with every task and traverses each tree one row at a time. Here the nodes are
broadcast once as arrays, and each split routes 64 rows per operation. The probabilities are bit-identical to MLlib's.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from cellweek.functions.kernels import RowBitsets, predict_forest_proba
from cellweek.models.encoder import FeatureEncoder
from cellweek.operators.frames import require_columns

# A task visits each high-weight node once per slice of roughly this many rows.
ROWS_PER_SLICE = 200_000


def read_node_table(spark: SparkSession, model_path: str) -> pa.Table:
    """Read a saved MLlib forest's nodes, sorted by tree and id. Rows with the split indicator set go right."""
    raw_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    # An indicator split lists the values that go left. Swap the children if that list contains 1.
    is_indicator_split = "split.numCategories > 0"
    swap_children = (
        f"{is_indicator_split} AND array_contains(split.leftCategoriesOrThreshold, 1D)"
    )
    nodes_df = raw_df.selectExpr(
        "treeID AS tree",
        "id",
        f"if({swap_children}, rightChild, leftChild) AS left",
        f"if({swap_children}, leftChild, rightChild) AS right",
        "split.featureIndex AS feature",
        f"if({is_indicator_split}, 0.5D, zeroifnull(get(split.leftCategoriesOrThreshold, 0))) AS threshold",
        "gain",
        "impurityStats[0] AS cold",
        "impurityStats[1] AS hot",
        "zeroifnull(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1])) AS rate",
    )
    return nodes_df.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])


@dataclass(frozen=True)
class FlatForest:
    """A forest stored as a single node table, in the layout returned by ``read_node_table``."""

    spark: SparkSession
    encoder: FeatureEncoder
    nodes: pa.Table

    @cached_property
    def _trees(self) -> Broadcast:
        nodes = {name: self.nodes[name].to_numpy() for name in self.nodes.column_names}
        num_numeric = len(self.encoder.spec.numeric)
        total_weight = nodes["cold"] + nodes["hot"]
        columns = {
            "left": nodes["left"],
            "right": nodes["right"],
            "input": np.minimum(nodes["feature"], num_numeric),
            "low": np.where(
                nodes["feature"] < num_numeric,
                np.nextafter(nodes["threshold"], np.inf),
                nodes["feature"],
            ),
            "weight": total_weight,
            "shares": nodes["cold"] / total_weight + 1j * (nodes["hot"] / total_weight),
        }
        tree_boundaries = np.flatnonzero(nodes["id"] == 0)[1:]
        trees = zip(*(np.split(column, tree_boundaries) for column in columns.values()))
        return self.spark.sparkContext.broadcast(
            [dict(zip(columns, tree)) for tree in trees]
        )

    def importances(self) -> np.ndarray:
        """Return each feature's weighted impurity decrease, normalised per tree and averaged over trees with splits."""
        columns = "tree", "feature", "gain", "cold", "hot"
        splits = self.nodes.select(columns).filter(self.nodes["gain"].to_numpy() > 0)
        tree, feature, gain, cold, hot = (splits[name].to_numpy() for name in columns)
        decrease = gain * (cold + hot)
        importances = np.bincount(
            feature,
            decrease / np.bincount(tree, decrease)[tree],
            len(self.encoder.layout),
        )
        return importances / (importances.sum() or 1)

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the unrounded hotspot ``probability``."""
        encoder, trees = self.encoder, self._trees
        require_columns(df, encoder.spec.names, "rows to encode")
        num_numeric = len(encoder.spec.numeric)
        num_features = len(encoder.layout)

        def score_slice(buffer: list[np.ndarray]) -> pa.Array:
            values = np.concatenate(buffer, axis=1)
            if np.isnan(values).any():
                raise ValueError("a numeric input is null or NaN")
            return pa.array(
                predict_forest_proba(
                    RowBitsets(
                        values[:num_numeric],
                        values[num_numeric:].astype(int),
                        num_features,
                    ),
                    trees.value,
                )
            )

        @arrow_udf("double")
        def predict_proba(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            buffer, buffered_rows = [], 0
            for columns in batches:
                buffer.append(
                    np.array(
                        [column.to_numpy(zero_copy_only=False) for column in columns],
                        float,
                    )
                )
                buffered_rows += len(columns[0])
                if buffered_rows >= ROWS_PER_SLICE:
                    yield score_slice(buffer)
                    buffer, buffered_rows = [], 0
            if buffered_rows:
                yield score_slice(buffer)

        position_columns = [f"{name}_position" for name in encoder.spec.categorical]
        inputs = *encoder.z_scores().values(), *(
            coalesce(name, lit(num_features)) for name in position_columns
        )
        return (
            encoder.with_positions(df)
            .withColumn("probability", predict_proba(*inputs))
            .drop(*position_columns)
        )
