"""Model explainability: global permutation importance and per-row decision path contributions."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cellweek.errors import ValidationError
from cellweek.functions.kernels import path_contributions
from cellweek.models.classifiers import HotspotModel, task_count
from cellweek.models.votes import read_node_table
from cellweek.operators.evaluation import roc_auc
from cellweek.operators.frames import scalar_aggregate, fill_missing_groups
from cellweek.operators.ordering import add_row_numbers
from cellweek.sources.scratch import materialize
from cellweek.spec import CELL_WEEK_KEY, SEED

# Every task holds all forest nodes in memory. 150 full trees of depth 15 fit just under this limit.
MAX_NODES = 10_000_000

_BASELINE = "_intact"


def build_permuted_copies(
    df: DataFrame, input_columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Return a baseline copy of the cell-weeks plus one copy per input, with that input permuted.

    Rows are matched by row number to a seeded hash ordering of the whole dataset, so every value is
    used exactly once. ``input_column`` identifies the permuted input.
    """
    numbered_df = add_row_numbers(df, CELL_WEEK_KEY)
    hashed_df = df.select(
        *CELL_WEEK_KEY,
        xxhash64(lit(seed), *CELL_WEEK_KEY).alias("lot"),
        struct(*input_columns).alias("drawn"),
    )
    permuted_df = add_row_numbers(hashed_df, ["lot", *CELL_WEEK_KEY]).select(
        "position", "drawn"
    )
    # The explode below multiplies the rows, so input size in bytes underestimates the partitions needed.
    num_partitions = task_count(
        df.count() * (1 + len(input_columns)), len(input_columns)
    )
    joined_df = numbered_df.join(permuted_df, "position").repartition(
        num_partitions, *CELL_WEEK_KEY
    )
    exploded_df = joined_df.withColumn(
        "input_column", explode(lit([_BASELINE, *input_columns]))
    )
    permuted_columns = {
        name: when(col("input_column") == name, col(f"drawn.{name}")).otherwise(
            col(name)
        )
        for name in input_columns
    }
    return exploded_df.withColumns(permuted_columns).drop("position", "drawn")


def permutation_importance(
    model: HotspotModel, test_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the drop in ROC AUC when each input is permuted, scoring all copies in one pass."""
    input_columns = model.encoder.spec.names
    scored_df = model.score(build_permuted_copies(test_df, input_columns, seed))
    auc_df = materialize(
        roc_auc(scored_df.withColumnRenamed("hotspot", "actual"), ["input_column"])
    )
    baseline_auc = scalar_aggregate(
        auc_df.filter(col("input_column") == _BASELINE), F.max("roc_auc")
    )
    return (
        fill_missing_groups(
            auc_df, "input_column", input_columns, ["positives", "negatives"]
        )
        .select(
            "input_column",
            expr("positives + negatives AS test_rows"),
            baseline_auc.alias("intact_auc"),
            col("roc_auc").alias("shuffled_auc"),
        )
        .withColumn("auc_drop", col("intact_auc") - col("shuffled_auc"))
    )


def load_forest_nodes(
    spark: SparkSession, model: HotspotModel, model_path: str
) -> dict[str, np.ndarray]:
    """Load the node table of the forest saved at ``model_path`` into flat arrays."""
    if model.kind != "random_forest" or model.classifier.totalNumNodes > MAX_NODES:
        raise ValidationError(
            f"only a forest of at most {MAX_NODES} nodes can be explained"
        )
    node_table = read_node_table(spark, f"{model_path}/classifier")
    node_arrays = {
        name: node_table[name].to_numpy() for name in node_table.column_names
    }
    tree_offsets = np.arange(len(node_table)) - node_arrays["id"]
    spec = model.encoder.spec
    feature_to_input = np.array(
        [spec.names.index(name) for _, name in model.encoder.layout]
    )
    return {
        "roots": np.flatnonzero(node_arrays["id"] == 0),
        "left": np.where(
            node_arrays["left"] >= 0, tree_offsets + node_arrays["left"], -1
        ),
        "right": tree_offsets + node_arrays["right"],
        "input": feature_to_input[node_arrays["feature"]],
        "indicator": np.where(
            node_arrays["feature"] >= len(spec.numeric), node_arrays["feature"], -1
        ),
        "threshold": node_arrays["threshold"],
        "rate": node_arrays["rate"],
    }


def explain_scores(
    model: HotspotModel, nodes: dict[str, np.ndarray], df: DataFrame, id_column: str
) -> DataFrame:
    """Decompose each row's probability into the forest's base rate and one contribution per input.

    The change in hotspot rate at each split on a row's decision path is attributed to the split's input.
    The base rate and contributions sum to the model's probability. Rank 1 has the largest absolute value.
    """
    spec = model.encoder.spec
    encoded_columns = model.encoder.z_scores() | {
        name: coalesce(f"{name}_position", lit(-1)) for name in spec.categorical
    }
    inputs_df = model.encoder.with_positions(df).select(
        id_column,
        array(*(col(name).cast("string") for name in spec.names)).alias("shown"),
        array(*(encoded_columns[name] for name in spec.names)).alias("parts"),
    )
    broadcast_nodes = df.sparkSession.sparkContext.broadcast(nodes)
    num_inputs = len(spec.names)

    def compute_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["parts"].flatten().to_numpy().reshape(-1, num_inputs)
            flat_contributions = path_contributions(
                values, broadcast_nodes.value
            ).ravel()
            contributions = pa.FixedSizeListArray.from_arrays(
                pa.array(flat_contributions), num_inputs
            )
            yield pa.record_batch(
                [*batch.columns[:2], contributions.cast(batch["parts"].type)],
                batch.schema,
            )

    base_rate = lit(float(nodes["rate"][nodes["roots"]].mean()))
    by_magnitude = sort_array(
        transform(
            "parts",
            lambda contribution, index: struct(-F.abs(contribution), index.alias("at")),
        )
    )
    explained_df = inputs_df.mapInArrow(
        compute_contributions, inputs_df.schema
    ).withColumn("probability", aggregate("parts", base_rate, lambda acc, x: acc + x))
    return explained_df.select(
        "*", posexplode(by_magnitude["at"]).alias("place", "at")
    ).select(
        id_column,
        get(lit(list(spec.names)), "at").alias("input_column"),
        get("shown", "at").alias("input_value"),
        get("parts", "at").alias("contribution"),
        (col("place") + 1).alias("contribution_rank"),
        base_rate.alias("base_probability"),
        "probability",
    )
