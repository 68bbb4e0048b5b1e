"""Class-balanced classifiers that predict hotspot cell-weeks, persisted together with their feature encoder."""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, partial
from math import ceil, sqrt
from threading import Lock
from typing import TypeVar

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellweek.errors import SingleClassError, UnreadableArtifactError, ValidationError
from cellweek.models import regression
from cellweek.models.encoder import FeatureEncoder
from cellweek.models.handover import ModelTables
from cellweek.models.trees import CodedRows, fit_trees
from cellweek.models.votes import FlatForest, read_node_table
from cellweek.operators.features import add_balanced_class_weights, count_rows_by_class
from cellweek.sources.inputs import create_small_dataframe
from cellweek.sources.scratch import checkpoint
from cellweek.sources.workspace import Output
from cellweek.spec import CELL_KEY, CELL_WEEK_KEY, SEED

Form = TypeVar("Form")

MODEL_TYPES = {
    "logistic_regression": LogisticRegressionModel,
    "decision_tree": DecisionTreeClassificationModel,
    "random_forest": RandomForestClassificationModel,
}

TREES = 150
BYTES_PER_TASK = 128 * 1024 * 1024

# Merging one task's statistics costs about as much as training on this many rows.
ROWS_PER_MERGE = 1000

# Train with MLlib when the dense feature matrix fits within this size.
DENSE_BYTES = 256 * 1024 * 1024

# Sparse matrices use a multiple of this many tasks, which divides evenly across common core counts.
SPARSE_TASKS = 12
BYTES_PER_ENTRY = 12


def task_count(rows: int, num_features: int) -> int:
    """Return a feature matrix's partition count. It depends only on the data, so every cluster fits the same model.

    The square root term balances per-task work against merge cost. For larger inputs, memory is the
    constraint: a forest stores one integer per feature and two per tree for every row.
    """
    return ceil(
        max(
            1,
            sqrt(rows / ROWS_PER_MERGE),
            4 * rows * (num_features + 2 * TREES) / BYTES_PER_TASK,
        )
    )


def sparse_task_count(rows: int, inputs: int) -> int:
    """Return the partition count for a large sparse matrix with one entry per input column in each row.

    Regression reruns every task on each iteration, so this favours a few large partitions.
    """
    return SPARSE_TASKS * ceil(
        BYTES_PER_ENTRY * rows * inputs / BYTES_PER_TASK / SPARSE_TASKS
    )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled training data that can be reused across models. Each representation is cached on first use."""

    encoder: FeatureEncoder
    train: DataFrame
    sizes: dict[int, int]
    _forms: dict = field(default_factory=dict, repr=False)
    _lock: Lock = field(default_factory=Lock, repr=False)

    @classmethod
    def prepare(
        cls, train: DataFrame, encoder: FeatureEncoder | None = None
    ) -> "TrainingSet":
        """Build a training set from labelled cell-weeks, fitting an encoder if none is provided."""
        class_counts = count_rows_by_class(train)
        if class_counts.keys() != {0, 1}:
            raise SingleClassError(
                f"training needs both classes, but the rows per label are {class_counts}"
            )
        return cls(encoder or FeatureEncoder.fit(train), train, class_counts)

    @property
    def rows(self) -> int:
        return sum(self.sizes.values())

    @property
    def fits_densely(self) -> bool:
        """Whether the feature matrix fits within DENSE_BYTES in the dense format used by MLlib's trees."""
        return 4 * self.rows * len(self.encoder.layout) <= DENSE_BYTES

    @property
    def matrix(self) -> DataFrame:
        """The encoded ``features``, ``label`` and ``weight`` of every row."""
        return self._stored("matrix", self._encode)

    @property
    def coded(self) -> CodedRows:
        """The rows encoded as one code per input column, for training trees on large datasets."""
        return self._stored(
            "coded", partial(CodedRows.prepare, self.train, self.encoder, self.sizes)
        )

    def _stored(self, cache_key: str, build_fn: Callable[[], Form]) -> Form:
        with self._lock:
            if cache_key not in self._forms:
                self._forms[cache_key] = build_fn()
            return self._forms[cache_key]

    def _encode(self) -> DataFrame:
        num_partitions = task_count(self.rows, len(self.encoder.layout))
        if not self.fits_densely:
            num_partitions = min(
                num_partitions,
                sparse_task_count(self.rows, len(self.encoder.spec.names)),
            )
        # Bootstrap sampling depends on row order, so sort to make the forest reproducible for a given seed.
        sorted_df = (
            add_balanced_class_weights(self.train, self.sizes)
            .repartition(num_partitions, *CELL_WEEK_KEY)
            .sortWithinPartitions(*CELL_KEY, "week_start")
        )
        # The vector metadata marks indicators as categorical, so trees can split on even the rarest category.
        return checkpoint(
            self.encoder.transform(sorted_df).select(
                "features", col("hotspot").alias("label"), "weight"
            )
        )


@dataclass(frozen=True)
class HotspotModel:
    """A fitted classifier with its encoder and, if known, the count threshold used to label hotspots.

    A forest trained on a large dataset also keeps a ``flat`` representation, which is used for scoring.
    """

    kind: str
    encoder: FeatureEncoder
    fitted: Model | ModelTables
    threshold: float | None = None
    flat: FlatForest | None = field(default=None, repr=False, compare=False)

    @cached_property
    def classifier(self) -> Model:
        """The MLlib model, built lazily when stored as tables because it allocates one object per node."""
        model = (
            self.fitted.build() if isinstance(self.fitted, ModelTables) else self.fitted
        )
        # Output only the probability column so the model is evaluated once per row.
        return (
            model.setRawPredictionCol("")
            .setPredictionCol("")
            .setProbabilityCol("_chances")
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the unrounded hotspot ``probability`` and the ``prediction``, without a shuffle."""
        if self.flat:
            scored = self.flat.with_probability(rows)
        else:
            class_probs = self.classifier.transform(self.encoder.transform(rows))
            scored = class_probs.withColumn(
                "probability", vector_to_array("_chances")[1]
            ).drop("features", "_chances")
        return scored.withColumn("prediction", (col("probability") > 0.5).cast("int"))

    def feature_importances(self, spark: SparkSession) -> DataFrame:
        """Return a tree model's normalized impurity-based importance per encoded feature, in descending order."""
        layout = self.encoder.layout
        importances = (
            self.flat.importances()
            if self.flat
            else self.classifier.featureImportances.toArray()
        )
        if len(layout) != len(importances):
            raise ValidationError(
                f"{len(layout)} feature names do not fit {len(importances)} importances"
            )
        sorted_indices = sorted(
            range(len(layout)), key=lambda i: (-importances[i], layout[i])
        )
        return create_small_dataframe(
            spark,
            [
                (i, *layout[i], float(importances[i]), rank)
                for rank, i in enumerate(sorted_indices, 1)
            ],
            "position int, feature string, input_column string, importance double, importance_rank int",
        )

    def save(self, output: Output, batch: str = "") -> None:
        """Save the classifier, encoder and input column lists together as a new version."""
        manifest = {
            "kind": self.kind,
            "threshold": self.threshold,
            "encoder": self.encoder.to_dict(),
        }
        with output.writing(batch=batch) as version_dir:
            self.fitted.save((version_dir / "classifier").path)
            (version_dir / "model.json").create(
                json.dumps(manifest | {"flat": bool(self.flat)}, indent=2)
            )

    @classmethod
    def load(cls, output: Output) -> "HotspotModel":
        """Load the latest version. Missing and unreadable models raise different errors."""
        version_dir = output.latest()
        try:
            manifest = json.loads((version_dir / "model.json").read_text())
            encoder = FeatureEncoder.from_dict(manifest["encoder"])
            spark = output.spark
            path = (version_dir / "classifier").path
            kind = manifest["kind"]
            threshold = manifest["threshold"]
            if not manifest.get("flat"):
                return cls(kind, encoder, MODEL_TYPES[kind].load(path), threshold)
            tables = ModelTables.read(
                spark, MODEL_TYPES[kind], path, "data", "treesMetadata"
            )
            return cls(
                kind,
                encoder,
                tables,
                threshold,
                FlatForest(spark, encoder, read_node_table(spark, path)),
            )
        except Exception as exc:
            raise UnreadableArtifactError(
                f"cannot load the model at {version_dir.path}"
            ) from exc


def fit_logistic_regression(
    training: TrainingSet, max_iterations: int = 1000
) -> HotspotModel:
    """Fit logistic regression, minimising total weighted log loss plus half the coefficients' squared L2 norm."""
    # Spark averages the loss over the total weight, which equals the row count.
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / training.rows,
        standardization=False,
        maxIter=max_iterations,
    )
    encoder = training.encoder
    if training.fits_densely or len(encoder.layout) > regression.MAX_WIDTH:
        return HotspotModel(
            "logistic_regression", encoder, estimator.fit(training.matrix)
        )
    weighted = add_balanced_class_weights(training.train, training.sizes)
    num_partitions = sparse_task_count(training.rows, len(encoder.spec.names))
    fitted = regression.fit_by_newton(
        estimator, weighted, encoder, training.rows, num_partitions
    )
    return HotspotModel("logistic_regression", encoder, fitted)


def _tree_settings(max_depth: int, min_leaf: int, seed: int) -> dict:
    return {
        "weightCol": "weight",
        "impurity": "gini",
        "maxDepth": max_depth,
        "minInstancesPerNode": min_leaf,
        "seed": seed,
        "cacheNodeIds": True,
    }


def _fit_trees(
    kind: str,
    estimator: DecisionTreeClassifier | RandomForestClassifier,
    training: TrainingSet,
) -> HotspotModel:
    if training.fits_densely:
        return HotspotModel(kind, training.encoder, estimator.fit(training.matrix))
    tables, nodes = fit_trees(estimator, training.coded)
    flat_forest = (
        FlatForest(training.train.sparkSession, training.encoder, nodes)
        if kind == "random_forest"
        else None
    )
    return HotspotModel(kind, training.encoder, tables, flat=flat_forest)


def fit_decision_tree(
    training: TrainingSet, max_depth: int = 10, min_leaf: int = 10, seed: int = SEED
) -> HotspotModel:
    """Fit a decision tree using Gini impurity."""
    estimator = DecisionTreeClassifier(**_tree_settings(max_depth, min_leaf, seed))
    return _fit_trees("decision_tree", estimator, training)


def fit_random_forest(
    training: TrainingSet,
    trees: int = TREES,
    max_depth: int = 15,
    min_leaf: int = 5,
    seed: int = SEED,
) -> HotspotModel:
    """Fit a random forest on bootstrap samples, considering sqrt(num_features) features at each split."""
    estimator = RandomForestClassifier(
        numTrees=trees,
        featureSubsetStrategy="sqrt",
        **_tree_settings(max_depth, min_leaf, seed),
    )
    return _fit_trees("random_forest", estimator, training)


TRAINERS = {
    "logistic_regression": fit_logistic_regression,
    "decision_tree": fit_decision_tree,
    "random_forest": fit_random_forest,
}
