"""Train Gini decision trees on one-hot features without materializing the dense matrix.

MLlib's learners store an integer per row and encoded feature, so memory scales with rows times vocabulary size.
Here a row stores one *code* per input column: a numeric bin or a category's one-hot index. All trees are trained
together, one Spark job per level: tasks build histograms by node and code, and Spark aggregates them and selects
the splits. The result is a standard MLlib model and is independent of how the rows are partitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cellweek.functions.kernels import RowBitsets, compute_split_histograms
from cellweek.models.encoder import FeatureEncoder
from cellweek.models.handover import ModelTables, model_metadata
from cellweek.operators.ordering import add_running_totals
from cellweek.sources.inputs import create_small_dataframe
from cellweek.sources.scratch import checkpoint
from cellweek.spec import CELL_WEEK_KEY

BINS = 32
ROWS_PER_TASK = 500_000

# A row goes to child ``left`` + 1 if its code for ``input`` is between ``low`` and ``high``, otherwise to ``left``.
# In a leaf, ``left`` points to the node itself and the code range is empty.
_NODE = np.dtype(
    [(name, "i4") for name in ("left", "input", "low", "high")]
    + [("cold", "i8"), ("hot", "i8"), ("gain", "f8")]
)


def compute_bin_thresholds(rows: DataFrame, inputs: int) -> list[np.ndarray]:
    """Return thresholds that split each entry of ``numbers`` into up to ``BINS`` class-balanced quantile bins."""
    values_df = rows.select("hotspot", posexplode("numbers").alias("input", "value"))
    counts_df = values_df.groupBy("input", "value").agg(
        expr("sum(1 - hotspot) AS cold"), expr("sum(hotspot) AS hot")
    )
    ranked_df = add_running_totals(
        counts_df, ["input"], ["value"], {"cold": "cold", "hot": "hot", "rank": lit(1)}
    )
    percentile_sql = "((running_cold - cold / 2) / total_cold + (running_hot - hot / 2) / total_hot) / 2"
    quantile = expr(
        f"if(total_rank <= {BINS}, running_rank - 1, floor({percentile_sql} * {BINS}))"
    )
    quantile_starts = (
        ranked_df.groupBy("input", quantile).agg(F.min("running_rank")).collect()
    )

    # When one value spans several quantiles, assign the unused bins to the values that follow it.
    start_ranks = [[1] for _ in range(inputs)]
    for i, bin_index, rank in sorted(quantile_starts):
        while len(start_ranks[i]) <= bin_index:
            start_ranks[i].append(max(rank, start_ranks[i][-1] + 1))
    boundary_ranks = sorted(
        {rank - offset for ranks in start_ranks for rank in ranks for offset in (0, 1)}
    )
    boundaries_df = ranked_df.where(col("running_rank").isin(boundary_ranks)).select(
        "input", "running_rank", "value"
    )
    boundaries = {(i, rank): value for i, rank, value in boundaries_df.collect()}
    return [
        np.array(
            [
                (boundaries[i, rank - 1] + boundaries[i, rank]) / 2
                for rank in ranks[1:]
                if (i, rank) in boundaries
            ]
        )
        for i, ranks in enumerate(start_ranks)
    ]


@dataclass(frozen=True)
class CodedRows:
    """Training rows packed into blocks of codes: ``BINS`` codes per numeric input, then one per one-hot indicator.

    The splits at each level are independent of the maximum depth. They are cached in ``levels`` so that forests
    that differ only in depth compute their shared levels once.
    """

    encoder: FeatureEncoder
    thresholds: list[np.ndarray]
    class_weights: tuple[float, float]
    blocks: DataFrame
    levels: dict = field(default_factory=dict, repr=False)

    @classmethod
    def prepare(
        cls, train: DataFrame, encoder: FeatureEncoder, class_counts: dict[int, int]
    ) -> "CodedRows":
        """Encode labelled cell-weeks. ``class_counts`` maps each class label to its row count."""
        num_numeric = len(encoder.spec.numeric)
        num_rows = sum(class_counts.values())
        # Unseen categories map to one past the last code, which is never a split candidate.
        indicators = [
            coalesce(f"{name}_position", lit(len(encoder.layout)))
            + num_numeric * (BINS - 1)
            for name in encoder.spec.categorical
        ]
        encoded_df = encoder.with_positions(train).select(
            F.array(*encoder.required_z_scores())
            .cast("array<double>")
            .alias("numbers"),
            F.array(*indicators).cast("array<int>").alias("indicators"),
            col("hotspot").cast("tinyint"),
            xxhash64(*CELL_WEEK_KEY).alias("lot"),
        )
        thresholds = compute_bin_thresholds(encoded_df, num_numeric)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values, codes = (
                    column.flatten().to_numpy().reshape(len(batch), -1)
                    for column in batch.columns[:2]
                )
                bins = [
                    i * BINS + np.searchsorted(edges, values[:, i])
                    for i, edges in enumerate(thresholds)
                ]
                arrays = np.column_stack([*bins, codes]).astype(np.int32), *map(
                    np.asarray, batch.columns[2:]
                )
                yield pa.record_batch(
                    [[array.tobytes()] for array in arrays], ["codes", "labels", "lots"]
                )

        parallelism = train.sparkSession.sparkContext.defaultParallelism
        partitioned_df = encoded_df.repartition(
            parallelism * ceil(num_rows / ROWS_PER_TASK / parallelism), "lot"
        )
        # Sort so that rows with the same indicators share words in ``RowBitsets``.
        cardinalities = [
            len(encoder.categories[name]) for name in encoder.spec.categorical
        ]
        sort_keys = [
            col("indicators")[i] for i in np.argsort(cardinalities)[::-1].tolist()
        ]
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys, "hotspot")
        blocks = checkpoint(
            sorted_df.mapInArrow(
                pack_blocks, "codes binary, labels binary, lots binary"
            )
        )
        return cls(
            encoder,
            thresholds,
            (num_rows / 2 / class_counts[0], num_rows / 2 / class_counts[1]),
            blocks,
        )

    @property
    def features(self) -> np.ndarray:
        """The feature vector index for each code."""
        num_numeric = len(self.thresholds)
        return np.r_[
            np.arange(num_numeric).repeat(BINS),
            np.arange(num_numeric, len(self.encoder.layout)),
        ]


def _count_level(
    rows: CodedRows,
    level: Broadcast,
    tried: int,
    bootstrap: bool,
    seed: int,
    depth: int,
) -> DataFrame:
    """Return per-partition class counts by tree, active node and candidate code. Code -1 holds the node totals."""
    num_numeric = len(rows.thresholds)
    features = rows.features
    code_dtype = np.min_scalar_type(len(features))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [
            (
                np.frombuffer(block["codes"], np.int32)
                .astype(code_dtype)
                .reshape(len(block["labels"]), -1),
                np.frombuffer(block["labels"], np.int8),
                np.frombuffer(block["lots"], np.uint64),
            )
            for batch in batches
            for block in batch.to_pylist()
        ]
        if not blocks:
            return
        codes, labels, row_hashes = map(np.concatenate, zip(*blocks))
        bitsets = RowBitsets(
            codes[:, :num_numeric].T.copy(),
            codes[:, num_numeric:].T.copy(),
            len(features),
        )
        del blocks, codes
        for tree, (nodes, is_active) in level.value.items():
            counts = compute_split_histograms(
                bitsets,
                labels,
                row_hashes,
                nodes,
                is_active,
                depth,
                features,
                tried,
                bootstrap,
                (seed, tree),
            )
            yield pa.record_batch(
                {"tree": np.full(len(counts["node"]), tree), **counts}
            )

    return rows.blocks.mapInArrow(
        count_partition, "tree long, node long, code long, cold long, hot long"
    )


def _find_best_splits(
    rows: CodedRows, counts_df: DataFrame, min_leaf: int
) -> DataFrame:
    """Return each node's class counts and the valid split with the highest Gini gain (zero gain if none is valid)."""
    # Non-root node totals come from the parent's split and are repeated by every task, so take the max, not the sum.
    histograms_df = (
        counts_df.repartition("tree", "node")
        .groupBy("tree", "node", "code")
        .agg(
            *(
                expr(f"if(node > 0 AND code = -1, max({name}), sum({name})) AS {name}")
                for name in ("cold", "hot")
            )
        )
    )
    # The right child gets rows in the split bin or above (numeric), or rows with the indicator set (categorical).
    high = expr(
        f"if(code BETWEEN 0 AND {len(rows.thresholds) * BINS - 1}, code - code % {BINS} + {BINS - 1}, code)"
    )
    node_window = (
        Window.partitionBy("tree", "node")
        .orderBy("high", desc("code"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    feature_window = node_window.partitionBy("tree", "node", "high")
    candidates_df = histograms_df.withColumn("high", high).select(
        "tree",
        "node",
        col("code").alias("low"),
        "high",
        *(F.first(name).over(node_window).alias(name) for name in ("cold", "hot")),
        *(
            F.sum(name).over(feature_window).alias(f"{name}_right")
            for name in ("cold", "hot")
        ),
    )
    cold, hot, cold_right, hot_right = map(
        col, ("cold", "hot", "cold_right", "hot_right")
    )
    cold_weight, hot_weight = rows.class_weights
    left_weight = (cold - cold_right) * cold_weight + (hot - hot_right) * hot_weight
    right_weight = cold_right * cold_weight + hot_right * hot_weight
    scaled_rate_diff = (
        hot_weight
        * (
            try_divide(hot - hot_right, left_weight)
            - try_divide(hot_right, right_weight)
        )
        / (left_weight + right_weight)
    )
    is_valid = (cold_right + hot_right).between(min_leaf, cold + hot - min_leaf)
    scored_df = candidates_df.withColumn(
        "gain",
        when(
            is_valid,
            2 * (left_weight * right_weight) * (scaled_rate_diff * scaled_rate_diff),
        ).otherwise(0.0),
    )
    split_rank = row_number().over(
        Window.partitionBy("tree", "node").orderBy(desc("gain"), "low")
    )
    return scored_df.withColumn("place", split_rank).where("place = 1").drop("place")


def _make_leaves(first: int, cold: np.ndarray, hot: np.ndarray) -> np.ndarray:
    leaves = np.zeros(len(cold), _NODE)
    leaves["left"], leaves["high"], leaves["cold"], leaves["hot"] = (
        first + np.arange(len(cold)),
        -1,
        cold,
        hot,
    )
    return leaves


def grow_trees(
    rows: CodedRows,
    trees: int,
    tried: int,
    bootstrap: bool,
    max_depth: int,
    min_leaf: int,
    seed: int,
) -> list[np.ndarray]:
    """Grow trees level by level and return their node arrays. Each node samples ``tried`` encoded features."""
    spec = rows.encoder.spec
    input_by_code = np.array(
        [
            (spec.numeric + spec.categorical).index(name)
            for _, name in rows.encoder.layout
        ]
    )[rows.features]
    forest = [_make_leaves(0, [0], [0]) for _ in range(trees)]
    active_trees = {
        tree: (nodes, np.array([True])) for tree, nodes in enumerate(forest)
    }
    depth = 0
    while active_trees:
        cache_key = trees, tried, bootstrap, min_leaf, seed, depth
        if cache_key not in rows.levels:
            level = rows.blocks.sparkSession.sparkContext.broadcast(active_trees)
            best_splits_df = _find_best_splits(
                rows,
                _count_level(rows, level, tried, bootstrap, seed % 2**64, depth),
                min_leaf,
            )
            rows.levels[cache_key] = (
                best_splits_df.toArrow().sort_by("node").to_pandas()
            )
            level.destroy()
        active_trees, depth = {}, depth + 1
        for tree, node_stats in rows.levels[cache_key].groupby("tree"):
            nodes, splits = (
                forest[tree],
                node_stats[(node_stats.gain > 0) & (depth <= max_depth)],
            )
            nodes["cold"][node_stats.node], nodes["hot"][node_stats.node] = (
                node_stats.cold,
                node_stats.hot,
            )
            for name in ("low", "high", "gain"):
                nodes[name][splits.node] = splits[name]
            nodes["input"][splits.node] = input_by_code[splits.low]
            nodes["left"][splits.node] = len(nodes) + 2 * np.arange(len(splits))
            cold = np.column_stack(
                [splits.cold - splits.cold_right, splits.cold_right]
            ).ravel()
            hot = np.column_stack(
                [splits.hot - splits.hot_right, splits.hot_right]
            ).ravel()
            forest[tree] = np.concatenate([nodes, _make_leaves(len(nodes), cold, hot)])
            is_splittable = (
                (cold > 0)
                & (hot > 0)
                & (cold + hot >= 2 * min_leaf)
                & (depth < max_depth)
            )
            if is_splittable.any():
                active_trees[tree] = (
                    forest[tree],
                    np.r_[np.zeros(len(nodes), bool), is_splittable],
                )
    return forest


def _build_node_table(rows: CodedRows, tree: int, nodes: np.ndarray) -> pa.Table:
    """Build a node table using encoded feature indices. As in MLlib, prune subtrees that predict a single class."""
    cold = nodes["cold"] * rows.class_weights[0]
    hot = nodes["hot"] * rows.class_weights[1]
    parents = np.flatnonzero(nodes["high"] >= 0)
    class_masks = np.where(hot > cold, 2, 1).tolist()
    for parent, left in zip(
        parents[::-1].tolist(), nodes["left"][parents[::-1]].tolist()
    ):
        class_masks[parent] = class_masks[left] | class_masks[left + 1]
    is_split = np.array(class_masks) == 3
    keep_mask = np.isin(
        np.arange(len(nodes)),
        np.r_[0, nodes["left"][is_split], nodes["left"][is_split] + 1],
    )
    node_ids = np.cumsum(keep_mask, dtype=np.int32) - 1
    lower_edges = np.zeros(len(rows.features))
    for i, edges in enumerate(rows.thresholds):
        lower_edges[i * BINS + 1 :][: len(edges)] = edges
    columns = {
        "tree": np.full(len(nodes), tree, np.int32),
        "id": node_ids,
        "left": np.where(is_split, node_ids[nodes["left"]], -1),
        "right": np.where(is_split, node_ids[nodes["left"]] + 1, -1),
        "feature": np.where(is_split, rows.features[nodes["low"]], -1).astype(np.int32),
        "threshold": lower_edges[nodes["low"]],
        "gain": np.where(is_split, nodes["gain"], -1.0),
        "size": nodes["cold"] + nodes["hot"],
        "cold": cold,
        "hot": hot,
    }
    return pa.table(columns).filter(keep_mask)


def fit_trees(
    estimator: DecisionTreeClassifier | RandomForestClassifier, rows: CodedRows
) -> tuple[ModelTables, pa.Table]:
    """Fit Gini trees with the estimator's parameters. Return the model in MLlib's saved format and its node table."""
    spark = rows.blocks.sparkSession
    num_features = len(rows.encoder.layout)
    is_forest = isinstance(estimator, RandomForestClassifier)
    ensemble_params = (
        (estimator.getNumTrees(), ceil(sqrt(num_features)), estimator.getBootstrap())
        if is_forest
        else (1, num_features, False)
    )
    forest = grow_trees(
        rows,
        *ensemble_params,
        estimator.getMaxDepth(),
        estimator.getMinInstancesPerNode(),
        estimator.getSeed(),
    )
    tree_tables = [
        _build_node_table(rows, tree, nodes) for tree, nodes in enumerate(forest)
    ]
    node_table = pa.concat_tables(tree_tables)
    broadcast_tables = spark.sparkContext.broadcast(tree_tables)

    def iter_node_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tree in (tree for batch in batches for tree in batch["id"].to_pylist()):
            yield from broadcast_tables.value[tree].to_batches()

    nodes_df = (
        spark.range(len(forest))
        .mapInArrow(iter_node_batches, from_arrow_schema(node_table.schema))
        .selectExpr(
            "tree AS treeID",
            f"""struct(
            id, double(hot > cold) AS prediction,
            zeroifnull(try_divide(2 * cold * hot, pow(cold + hot, 2))) AS impurity,
            array(cold, hot) AS impurityStats, size AS rawCount, gain,
            left AS leftChild, right AS rightChild,
            struct(
                feature AS featureIndex, array(threshold) AS leftCategoriesOrThreshold,
                if(feature < {len(rows.thresholds)}, -1, 2) AS numCategories
            ) AS split
        ) AS nodeData""",
        )
    )
    dimensions = {"numFeatures": num_features, "numClasses": 2}
    if not is_forest:
        tables = {"data": nodes_df.select("nodeData.*")}
        return (
            ModelTables.of(
                DecisionTreeClassificationModel, estimator, tables, **dimensions
            ),
            node_table,
        )
    tree_metadata = model_metadata(
        spark, DecisionTreeClassificationModel, estimator.uid, {}
    )
    metadata_rows = [(i, tree_metadata, 1.0) for i in range(len(forest))]
    schema = "treeID int, metadata string, weights double"
    tables = {
        "data": nodes_df,
        "treesMetadata": create_small_dataframe(spark, metadata_rows, schema),
    }
    return (
        ModelTables.of(
            RandomForestClassificationModel,
            estimator,
            tables,
            numTrees=len(forest),
            **dimensions,
        ),
        node_table,
    )
