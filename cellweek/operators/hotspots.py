"""Counting incidents per week and grid cell, and labelling the highest-count cell-weeks as hotspots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullifzero,
    row_number,
    when,
    zeroifnull,
)

from cellweek.functions.aggregates import rounded_percentage, total
from cellweek.functions.dates import truncate_to_week, week_label
from cellweek.functions.grid import cell_corner
from cellweek.operators.frames import explode_variants
from cellweek.operators.joins import lookup_join
from cellweek.sources.scratch import materialize
from cellweek.spec import CELL_KEY, CELL_SIZE, CELL_WEEK_KEY, HOTSPOT_QUANTILE


def add_week_columns(
    incidents: DataFrame, timestamp_column: str = "occurred_at"
) -> DataFrame:
    """Add the start date (Monday) and label of each incident's week."""
    with_week_start = incidents.withColumn(
        "week_start", truncate_to_week(timestamp_column)
    )
    return with_week_start.withColumn("week", week_label("week_start"))


def snap_to_grid(incidents: DataFrame, cell_size: float = CELL_SIZE) -> DataFrame:
    """Add the south-west corner of each incident's grid cell."""
    return incidents.withColumns(
        {
            "lat_grid": cell_corner("lat", cell_size),
            "lon_grid": cell_corner("lon", cell_size),
        }
    )


def assign_cell_weeks(incidents: DataFrame, cell_size: float = CELL_SIZE) -> DataFrame:
    """Assign each incident to a week and grid cell, dropping those without a timestamp."""
    return snap_to_grid(
        add_week_columns(incidents.filter(isnotnull("occurred_at"))), cell_size
    )


def count_by_cell_week(gridded_incidents: DataFrame) -> DataFrame:
    """Count incidents per cell-week. Cell-weeks without incidents are omitted."""
    return gridded_incidents.groupBy(*CELL_WEEK_KEY).agg(
        count("*").alias("incident_count")
    )


def compute_hotspot_threshold(
    counts: DataFrame, quantile: float = HOTSPOT_QUANTILE
) -> DataFrame:
    """Return a single row with the exact, interpolated quantile of the counts.

    The aggregation buffer holds one entry per distinct count, and n incidents produce fewer than
    sqrt(2n) distinct counts.
    """
    return counts.agg(F.percentile("incident_count", quantile).alias("threshold"))


def label_by_threshold(
    counts: DataFrame, threshold: Column | float | None
) -> DataFrame:
    """Add ``threshold`` and a ``hotspot`` label: 1 if the count is at least the threshold, else 0."""
    with_threshold = counts.withColumn("threshold", lit(threshold).cast("double"))
    return with_threshold.withColumn(
        "hotspot", expr("int(incident_count >= threshold)")
    )


def label_hotspots(counts: DataFrame, quantile: float = HOTSPOT_QUANTILE) -> DataFrame:
    """Label cell-weeks using a quantile of their counts as the threshold. Reads ``counts`` twice."""
    return label_by_threshold(
        counts, compute_hotspot_threshold(counts, quantile).scalar()
    )


def attach_hotspot_labels(
    incidents: DataFrame, cell_weeks: DataFrame, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Enrich each incident with its week, cell, count and label; undated incidents get only the cell."""
    labelled = lookup_join(
        snap_to_grid(add_week_columns(incidents), cell_size),
        cell_weeks.select(*CELL_WEEK_KEY, "incident_count", "hotspot"),
        CELL_WEEK_KEY,
        spread_by="row_id",
        key_sizes=cell_weeks.select(
            *CELL_WEEK_KEY, col("incident_count").alias("count")
        ),
    )
    return labelled.select(
        *incidents.columns, "week", *CELL_KEY, "incident_count", "hotspot"
    )


def summarize_hotspots(cell_weeks: DataFrame) -> DataFrame:
    """Return a single-row summary of the threshold, class sizes and coverage, including areas if present."""
    hotspot_count = count_if(col("hotspot") == 1)
    metrics = [
        count("*").alias("cell_weeks"),
        F.max("threshold").alias("threshold"),
        hotspot_count.alias("hotspots"),
        count_if(col("hotspot") == 0).alias("non_hotspots"),
        rounded_percentage(hotspot_count, count("*")).alias("hotspot_pct"),
        count_distinct(*CELL_KEY).alias("cells"),
        count_distinct("week_start").alias("weeks"),
    ]
    if "area_name" in cell_weeks.columns:
        metrics.append(count_distinct("area_name").alias("area_names"))
    return cell_weeks.agg(*metrics)


def compute_hotspot_sensitivity(
    gridded_incidents: DataFrame,
    cell_sizes: Sequence[float],
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute hotspot statistics for each cell size and percentile in a single pass over the incidents."""
    grids = explode_variants(
        {
            "cell_size": size,
            "lat_grid": cell_corner("lat", size),
            "lon_grid": cell_corner("lon", size),
        }
        for size in cell_sizes
    )
    counts = (
        gridded_incidents.select("week_start", grids)
        .groupBy("cell_size", *CELL_WEEK_KEY)
        .count()
    )
    week_rank = row_number().over(
        Window.partitionBy("cell_size", *CELL_KEY).orderBy("week_start")
    )
    # The remaining steps only need each grid's histogram: the number of cell-weeks per count.
    histogram = (
        counts.withColumn("opens_cell", week_rank == 1)
        .groupBy("cell_size", "count")
        .agg(count("*").alias("cell_weeks"), count_if("opens_cell").alias("cells"))
    )
    thresholds = F.percentile(
        "count", [percentile / 100 for percentile in percentiles], col("cell_weeks")
    )
    scenarios = histogram.withColumn(
        "thresholds", thresholds.over(Window.partitionBy("cell_size"))
    )
    scenarios = scenarios.select(
        "*",
        explode_variants(
            {"percentile": percentile, "threshold": col("thresholds")[index]}
            for index, percentile in enumerate(percentiles)
        ),
    )
    is_hotspot = col("count") >= col("threshold")
    report_count = col("count") * col("cell_weeks")
    return scenarios.groupBy("cell_size", "percentile").agg(
        F.sum("cells").alias("cells"),
        F.sum("cell_weeks").alias("cell_weeks"),
        F.max("threshold").alias("threshold"),
        total("cell_weeks", is_hotspot).alias("hotspots"),
        (total(report_count, is_hotspot) / F.sum(report_count)).alias("captured_share"),
    )


def label_count_columns(counts: DataFrame, label_columns: dict[str, str]) -> DataFrame:
    """Label several count columns of the same cell-weeks, each against its own threshold.

    ``label_columns`` maps count columns to the label columns to add. A count of 0 means that the
    cell-week is absent from that source: it is excluded from the threshold and labelled 0.
    """
    quantiles = [
        F.percentile(nullifzero(count_column), HOTSPOT_QUANTILE)
        for count_column in label_columns
    ]
    thresholds = counts.agg(*quantiles).first()
    return counts.withColumns(
        {
            label_column: zeroifnull((col(count_column) >= threshold).cast("int"))
            for (count_column, label_column), threshold in zip(
                label_columns.items(), thresholds
            )
        }
    )


def compute_duplicate_report_impact(gridded_incidents: DataFrame) -> DataFrame:
    """Return the cell-weeks whose count or label would change after deduplicating by report number."""
    # Key reports with a null report number by row ID, which keeps them distinct and also avoids skew.
    dedup_keys = ["report_no", when(isnull("report_no"), col("row_id"))]
    deduplicated = gridded_incidents.groupBy(*dedup_keys).agg(
        *(min_by(name, "row_id").alias(name) for name in CELL_WEEK_KEY)
    )
    tagged = gridded_incidents.select(
        *CELL_WEEK_KEY, lit(False).alias("unique")
    ).unionByName(deduplicated.select(*CELL_WEEK_KEY, lit(True).alias("unique")))
    counts = tagged.groupBy(*CELL_WEEK_KEY).agg(
        count_if(~col("unique")).alias("incident_count"),
        count_if("unique").alias("unique_count"),
    )
    labelled = label_count_columns(
        materialize(counts),
        {"incident_count": "hotspot", "unique_count": "unique_hotspot"},
    )
    return labelled.filter(
        "incident_count != unique_count OR hotspot != unique_hotspot"
    ).select(
        *CELL_WEEK_KEY, "incident_count", "hotspot", "unique_count", "unique_hotspot"
    )
