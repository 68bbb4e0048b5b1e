"""Jobs for spatial and temporal hotspot analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellweek.operators import concentration, near_repeats, spatial
from cellweek.plans import derived


def neighbour_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous week's incident and hotspot counts in neighbouring cells to capture spatial spillover."""
    return spatial.add_neighbour_history(
        derived.load_labelled_cell_weeks(spark, data_dir)
    )


def hotspot_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every run of consecutive hotspot weeks per cell. Long runs indicate chronic hotspots."""
    return spatial.find_hotspot_streaks(
        derived.load_labelled_cell_weeks(spark, data_dir)
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each week's hotspot cells into contiguous regions for patrol planning."""
    return spatial.find_hotspot_regions(
        derived.load_labelled_cell_weeks(spark, data_dir)
    )


def hotspot_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link overlapping hotspot regions in consecutive weeks into episodes and summarize each episode."""
    return spatial.find_hotspot_episodes(
        derived.load_labelled_cell_weeks(spark, data_dir)
    )


def incident_density_map(
    spark: SparkSession, data_dir: str, radius: int = 100, spacing: int = 25
) -> DataFrame:
    """Compute a kernel density map of each year's reports to reveal clusters that span cell boundaries.

    ``radius`` is the kernel radius and ``spacing`` is the distance between grid points, both in 0.0001 degrees.
    """
    return concentration.density_map(
        derived.incidents(spark, data_dir), radius, spacing
    )


def hotspot_significance(
    spark: SparkSession, data_dir: str, critical_z: float = 1.96
) -> DataFrame:
    """Flag statistically significant hot and cold spots per year, using Getis-Ord Gi* on hotspot week counts."""
    return concentration.hotspot_significance(
        derived.load_labelled_cell_weeks(spark, data_dir), critical_z
    )


def near_repeat_risk(
    spark: SparkSession,
    data_dir: str,
    metres: Sequence[float] = near_repeats.DISTANCE_LIMITS,
    days: Sequence[int] = near_repeats.DAY_LIMITS,
) -> DataFrame:
    """Compute near-repeat risk by distance and time lag, to help choose the cell size and lookback window."""
    return near_repeats.compute_near_repeat_risk(
        derived.incidents(spark, data_dir), metres, days
    )
