"""Reporting jobs for feature importance files from externally trained random forests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellweek.operators import importances
from cellweek.session import run_concurrently
from cellweek.sources.inputs import read_table
from cellweek.sources.workspace import Workspace


def _load_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return importances.validate_importances(
        read_table(spark, data_dir, "importance_lines")
    )


def rank_feature_importances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, features: int = 20
) -> DataFrame:
    """Save each forest's top features by importance, rejecting any file that contains an invalid line."""
    validated_df = _load_validated_lines(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    tables = {
        "top_features": importances.top_features(validated_df, features),
        "refused_importance_lines": importances.check_importances(validated_df),
        "importance_summary": importances.importance_summary(validated_df),
    }
    top_features, *_ = run_concurrently(
        spark,
        [partial(workspace.table(name).replace, df) for name, df in tables.items()],
    )
    workspace.export_csv(
        "top_features", top_features.orderBy("forest_id", "importance_rank")
    )
    return top_features


def importance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance count, sum, min and max per valid file; a sum far from 1 indicates missing lines."""
    return importances.importance_summary(_load_validated_lines(spark, data_dir))


def importance_by_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum one-hot feature importances by input column and compare each column's total across forests."""
    return importances.aggregate_importance_by_input(
        _load_validated_lines(spark, data_dir)
    )
