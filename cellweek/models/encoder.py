"""Encode model inputs as feature vectors, using statistics from the training data only."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate
from math import sqrt

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    posexplode,
    raise_error,
    when,
)

from cellweek.errors import ValidationError
from cellweek.functions.aggregates import total
from cellweek.operators.frames import explode_variants, require_columns
from cellweek.sources.inputs import create_small_dataframe
from cellweek.spec import MODEL_FEATURES, FeatureSpec

# Every training or scoring task holds all one-hot indicators in memory, so cardinality must be bounded.
MAX_INDICATORS = 100_000


def collect_categories(
    distinct_values: DataFrame, columns: tuple[str, ...], limit: int = MAX_INDICATORS
) -> dict[str, list[str]]:
    """Collect distinct (name, value) rows into a sorted list per column, raising if the total exceeds ``limit``."""
    pairs = distinct_values.limit(limit + 1).collect()
    if len(pairs) > limit:
        raise ValidationError(
            f"{columns} have over {limit} values, too many for categories"
        )
    return {
        column: sorted(value for name, value in pairs if name == column)
        for column in columns
    }


def _exact_sums(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, sum and sum of squares, with values scaled by 10**6.

    Decimals make the sums independent of row order. They are slow, so rows are pre-aggregated by value.
    """
    values = array(*(col(name).cast("double") for name in columns)).cast(
        "array<double>"
    )
    value_counts = (
        df.select(posexplode(values).alias("input", "value"))
        .groupBy("input", "value")
        .count()
    )
    value = (col("value").cast("decimal(18,6)") * 10**6).cast("decimal(18,0)")
    count = col("count")
    agg_exprs = (
        total(count, value.isNotNull()),
        F.sum(value * count),
        F.sum(value * value * count),
    )
    return value_counts.groupBy("input").agg(*agg_exprs)


def _mean_and_scale(
    count: int, sum_values: Decimal | None, sum_squares: Decimal | None
) -> tuple[float, float]:
    if count == 0:
        return 0.0, 1.0
    mean = Fraction(sum_values) / 10**6 / count
    return float(mean), sqrt(Fraction(sum_squares) / 10**12 / count - mean**2) or 1.0


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes numeric inputs as z-scores, followed by a one-hot indicator for each known category."""

    spec: FeatureSpec
    means: dict[str, float]
    scales: dict[str, float]
    categories: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        spec: FeatureSpec = MODEL_FEATURES,
        max_indicators: int = MAX_INDICATORS,
    ) -> "FeatureEncoder":
        """Compute means, population standard deviations (1 for a constant column) and category values.

        Numeric inputs are rounded to six decimal places, which represents counts and cell corners exactly.
        """
        require_columns(train, spec.names, "training rows")
        if train.isEmpty():
            raise ValidationError("there are no training rows to fit the encoder on")
        means, scales, categories = {}, {}, {}
        for index, *stats in sorted(_exact_sums(train, spec.numeric).collect()):
            name = spec.numeric[index]
            means[name], scales[name] = _mean_and_scale(*stats)
        if spec.categorical:
            distinct_values = (
                train.unpivot([], list(spec.categorical), "name", "value")
                .dropna()
                .distinct()
            )
            categories = collect_categories(
                distinct_values, spec.categorical, max_indicators
            )
        return cls(spec, means, scales, categories)

    @classmethod
    def from_dict(cls, data: dict) -> "FeatureEncoder":
        spec = FeatureSpec(tuple(data["inputs"]), tuple(data["categorical"]))
        return cls(spec, data["means"], data["scales"], data["categories"])

    def to_dict(self) -> dict:
        return {
            "inputs": self.spec.names,
            "numeric": self.spec.numeric,
            "categorical": self.spec.categorical,
            "means": self.means,
            "scales": self.scales,
            "categories": self.categories,
        }

    @property
    def layout(self) -> list[tuple[str, str]]:
        """The (feature name, input column) at each position in the feature vector."""
        numeric = [(f"num__{name}", name) for name in self.spec.numeric]
        return numeric + [
            (f"cat__{name}_{value}", name)
            for name in self.spec.categorical
            for value in self.categories[name]
        ]

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per encoded feature, including the mean and scale of numeric features."""
        rows = [
            (position, feature, name, self.means.get(name), self.scales.get(name))
            for position, (feature, name) in enumerate(self.layout)
        ]
        schema = "position int, feature string, input_column string, mean double, scale double"
        return create_small_dataframe(spark, rows, schema)

    def z_scores(self) -> dict[str, Column]:
        """Return a z-score expression for each numeric column."""
        return {
            name: (col(name) - self.means[name]) / self.scales[name]
            for name in self.spec.numeric
        }

    def required_z_scores(self) -> list[Column]:
        """Return the z-score expressions in feature order. Like ``transform``, they raise on null values."""
        return [
            coalesce(z_score, raise_error(f"{name} is null"))
            for name, z_score in self.z_scores().items()
        ]

    def with_positions(self, df: DataFrame) -> DataFrame:
        """Add ``NAME_position`` columns with each category's feature vector index, or null if unseen or null."""
        sizes = [len(self.categories[name]) for name in self.spec.categorical]
        offsets = accumulate(sizes, initial=len(self.spec.numeric))
        positions = {
            f"{name}_position": when(
                col(index_col) < size, col(index_col).cast("int") + offset
            )
            for name, index_col, size, offset in zip(
                self.spec.categorical, self._indexes, sizes, offsets
            )
        }
        return self._indexed(df).withColumns(positions).drop(*self._indexes)

    def entries(self, df: DataFrame, passthrough_cols: list[str]) -> DataFrame:
        """Return the design matrix in long format, with one row per z-score and nonzero indicator."""
        numeric = [
            {"position": position, "feature": f"num__{name}", "encoded_value": z_score}
            for position, (name, z_score) in enumerate(self.z_scores().items())
        ]
        categorical = [
            {
                "position": col(f"{name}_position"),
                "feature": concat(lit(f"cat__{name}_"), name),
                "encoded_value": 1.0,
            }
            for name in self.spec.categorical
        ]
        entries = self.with_positions(df).select(
            *passthrough_cols, explode_variants(numeric + categorical)
        )
        return entries.filter(isnotnull("position"))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the sparse ``features`` vector used by the classifiers."""
        require_columns(df, self.spec.names, "rows to encode")
        z_scores = {f"_{name}_z": z_score for name, z_score in self.z_scores().items()}
        one_hot_cols = [f"_{name}_indicators" for name in self.spec.categorical]
        encoded = self._indexed(df).withColumns(z_scores)
        if one_hot_cols:
            # Unseen values get the last index, so dropLast encodes them as all zeros.
            # Category sizes come from the index columns' metadata, so fit() does not scan the data.
            one_hot = OneHotEncoder(
                inputCols=self._indexes, outputCols=one_hot_cols, dropLast=True
            )
            encoded = one_hot.fit(encoded).transform(encoded)
        assembler = VectorAssembler(
            inputCols=[*z_scores, *one_hot_cols], outputCol="features"
        )
        return assembler.transform(encoded).drop(
            *z_scores, *one_hot_cols, *self._indexes
        )

    @property
    def _indexes(self) -> list[str]:
        return [f"_{name}_index" for name in self.spec.categorical]

    def _indexed(self, df: DataFrame) -> DataFrame:
        for name, index_col in zip(self.spec.categorical, self._indexes):
            indexer = StringIndexerModel.from_labels(
                self.categories[name], name, index_col, "keep"
            )
            df = indexer.transform(df)
        return df
