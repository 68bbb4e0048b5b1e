"""Shared intermediate tables derived from the raw reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellweek.operators import cleaning, features, history, hotspots
from cellweek.sources.inputs import read_reports
from cellweek.sources.scratch import materialize
from cellweek.spec import CELL_SIZE, REPORT_FEATURES, SEED


def incidents(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the cleaned reports, including any extra raw columns listed in ``keep``."""
    return cleaning.clean_incidents(read_reports(spark, data_dir), keep)


def load_incidents_with_cell_week(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = (),
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Return dated incidents with their week and grid cell."""
    return hotspots.assign_cell_weeks(incidents(spark, data_dir, keep), cell_size)


def weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per cell-week."""
    return hotspots.count_by_cell_week(load_incidents_with_cell_week(spark, data_dir))


def load_labelled_cell_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell-week counts with hotspot labels, materializing the counts for cheap reuse."""
    return hotspots.label_hotspots(materialize(weekly_counts(spark, data_dir)))


def load_first_reports(
    spark: SparkSession, data_dir: str, names: Sequence[str] = REPORT_FEATURES
) -> DataFrame:
    """Return labelled cell-weeks with the given columns from their first report."""
    first_reports = features.get_first_report_per_cell_week(
        load_incidents_with_cell_week(spark, data_dir), names
    )
    return hotspots.label_hotspots(materialize(first_reports))


def crowded_cell_weeks(
    spark: SparkSession, data_dir: str, cell_size: float = CELL_SIZE
) -> list[int]:
    """Sample the reports to find skewed cell-weeks that are too large to aggregate in one task.

    These keys only affect how rows are shuffled, never the results.
    """
    sampled = cleaning.clean_incidents(
        read_reports(spark, data_dir).sample(features.CROWD_SAMPLE, SEED)
    )
    return features.find_skewed_cell_weeks(
        hotspots.assign_cell_weeks(sampled, cell_size)
    )


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and most frequent values for each cell-week."""
    skewed_keys = crowded_cell_weeks(spark, data_dir)
    return materialize(
        features.build_cell_week_profiles(
            load_incidents_with_cell_week(spark, data_dir), crowded=skewed_keys
        )
    )


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the raw reports."""
    return features.feature_table(hotspots.label_hotspots(profiles(spark, data_dir)))


def load_cell_weeks_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cell-weeks with label, history features and split, skipping the costly mode aggregations."""
    cell_week_profiles = features.build_cell_week_profiles(
        load_incidents_with_cell_week(spark, data_dir)
    )
    labelled = hotspots.label_hotspots(
        materialize(cell_week_profiles.drop(*features.DOMINANT_SOURCES))
    )
    return features.add_temporal_split(history.add_history_features(labelled))
