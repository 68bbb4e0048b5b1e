"""Exploratory analyses to run before modelling: hotspot persistence, surges, patrol hit rates and label maturity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellweek.operators import trends
from cellweek.plans import derived
from cellweek.sources.scratch import materialize


def hotspot_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week cell transitions between the quiet, active and hot states."""
    return trends.count_hotspot_transitions(
        derived.load_labelled_cell_weeks(spark, data_dir)
    )


def cell_week_surges(
    spark: SparkSession, data_dir: str, weeks: int = 12, min_score: float = 3
) -> DataFrame:
    """Detect weekly surges relative to each cell's own history, which a global threshold would miss."""
    return trends.detect_cell_week_surges(
        derived.load_labelled_cell_weeks(spark, data_dir), weeks, min_score
    )


def patrol_hit_rates(
    spark: SparkSession, data_dir: str, coverages: Sequence[int] = (1, 5, 10, 25)
) -> DataFrame:
    """Compute the share of incidents in the cells with the highest recent counts, per patrol coverage level."""
    return trends.compute_patrol_hit_rates(
        materialize(derived.weekly_counts(spark, data_dir)), coverages
    )


def label_maturity(
    spark: SparkSession, data_dir: str, waits: Sequence[int] = (0, 7, 30, 90, 365)
) -> DataFrame:
    """Measure hotspot label completeness by days since the week ended, to show when labels are ready for training."""
    return trends.compute_label_maturity(
        derived.load_incidents_with_cell_week(spark, data_dir, ["received_at"]), waits
    )
