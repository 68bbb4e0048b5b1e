"""Aggregate tables for exploratory charts, maps and area reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping,
    lit,
    negative,
    row_number,
    struct,
)

from cellweek.functions.aggregates import max_by_weight, rounded_percentage
from cellweek.functions.dates import WEEKDAYS
from cellweek.operators.frames import union_tables, unpivot_typed_values
from cellweek.operators.hotspots import label_hotspots
from cellweek.operators.joins import lookup_join
from cellweek.operators.ordering import get_top_k_per_group
from cellweek.sources.inputs import create_small_dataframe
from cellweek.sources.scratch import materialize
from cellweek.spec import CELL_KEY, CELL_WEEK_KEY

PEAK_COLUMNS = ["category", "day_of_week", "hour", "year"]


def class_balance(cell_weeks: DataFrame) -> DataFrame:
    """Compute each label's count and percentage at both cell-week and report grain."""
    counts = cell_weeks.groupBy("hotspot").agg(
        count("*").alias("cell_week"), F.sum("incident_count").alias("report")
    )
    percentage = rounded_percentage(
        "row_count", F.sum("row_count").over(Window.partitionBy("grain"))
    )
    per_grain = counts.unpivot("hotspot", ["cell_week", "report"], "grain", "row_count")
    return per_grain.select("grain", "hotspot", "row_count", percentage.alias("pct"))


def counts_by(df: DataFrame, column: str) -> DataFrame:
    """Count rows per distinct value of ``column``."""
    return df.groupBy(column).agg(count("*").alias("row_count"))


def counts_by_weekday(df: DataFrame) -> DataFrame:
    """Count rows per weekday. Always returns seven rows, with ``position`` starting at 1 for Monday."""
    weekdays = create_small_dataframe(
        df.sparkSession,
        list(enumerate(WEEKDAYS, 1)),
        "position int, day_of_week string",
    )
    return weekdays.join(counts_by(df, "day_of_week"), "day_of_week", "left").fillna(
        0, ["row_count"]
    )


def top_categories(df: DataFrame, column: str = "category", k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values with their counts, breaking ties by ascending value."""
    return counts_by(df, column).orderBy(desc("row_count"), column).limit(k)


def chart_tables(cell_weeks: DataFrame) -> DataFrame:
    """Return one row per bar of the five activity charts, with its position within the chart."""
    charts = [
        ("year", "year", counts_by(cell_weeks, "year"), col("year")),
        ("weekday", "day_of_week", counts_by_weekday(cell_weeks), col("position")),
        ("hour", "hour", counts_by(cell_weeks, "hour"), col("hour")),
        ("category", "category", top_categories(cell_weeks), negative("row_count")),
        ("hotspot", "hotspot", counts_by(cell_weeks, "hotspot"), col("hotspot")),
    ]
    bars = union_tables(
        [
            counts.select(
                lit(chart).alias("chart"),
                col(column).cast("string").alias("bar"),
                sort_key.alias("order"),
                col("row_count").alias("cell_weeks"),
            )
            for chart, column, counts, sort_key in charts
        ]
    )
    position = row_number().over(Window.partitionBy("chart").orderBy("order", "bar"))
    return bars.select("chart", "bar", position.alias("position"), "cell_weeks")


def peak_values(df: DataFrame, columns: Sequence[str] = PEAK_COLUMNS) -> DataFrame:
    """Return each column's most frequent non-null value, as a string, and its frequency."""
    values = df.select(unpivot_typed_values(df, {name: name for name in columns}))
    counts = (
        values.dropna(how="all", subset=["number", "text"])
        .groupBy(*values.columns)
        .count()
    )
    mode = max_by_weight(struct("number", "text"), "count")
    return counts.groupBy("column_name").agg(
        coalesce(mode["text"], mode["number"].cast("string")).alias("peak_value"),
        F.max("count").alias("row_count"),
    )


def cell_activity_map(cell_weeks: DataFrame) -> DataFrame:
    """Aggregate to one map point per cell, with its active weeks, hotspot weeks, incidents and date range."""
    return cell_weeks.groupBy(*CELL_KEY).agg(
        count("*").alias("active_weeks"),
        F.sum("hotspot").alias("hotspot_weeks"),
        F.sum("incident_count").alias("incidents"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
    )


def hotspot_cell_map(activity: DataFrame) -> DataFrame:
    """Filter ``cell_activity_map`` to cells with at least one hotspot week."""
    return activity.filter("hotspot_weeks > 0")


def _aggregate_and_label(group_counts: DataFrame, count_column: str) -> DataFrame:
    """Roll up finer-grained report counts to cell-weeks and label the hotspots."""
    counts = group_counts.groupBy(*CELL_WEEK_KEY).agg(
        F.sum(count_column).alias("incident_count")
    )
    return label_hotspots(counts).drop("threshold")


def top_cells_by_area(incidents: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` cells by report count per area and week, with their top category and cell-week label."""
    per_category = incidents.groupBy(*CELL_WEEK_KEY, "area", "category").count()
    area_counts = materialize(
        per_category.groupBy(*CELL_WEEK_KEY, "area").agg(
            F.sum("count").alias("area_reports"),
            max_by_weight("category", "count").alias("top_category"),
        )
    )
    area_week_key = ["week_start", "area"]
    top_cells = get_top_k_per_group(
        area_counts, area_week_key, [desc("area_reports"), *CELL_KEY], k, "cell_rank"
    )
    return top_cells.join(
        _aggregate_and_label(area_counts, "area_reports"), CELL_WEEK_KEY
    ).select(
        *area_week_key,
        "cell_rank",
        *CELL_KEY,
        "area_reports",
        "top_category",
        "incident_count",
        "hotspot"
    )


def area_year_rollup(incidents: DataFrame) -> DataFrame:
    """Roll up report counts and their hotspot share by year, area and category, with subtotals."""
    dimensions = ["year", "area_name", "category"]
    counts = materialize(
        incidents.groupBy(*CELL_WEEK_KEY, *dimensions).agg(count("*").alias("reports"))
    )
    labelled = lookup_join(
        counts,
        _aggregate_and_label(counts, "reports"),
        CELL_WEEK_KEY,
        spread_by="category",
    )
    per_cell = labelled.groupBy(*dimensions, *CELL_KEY).agg(
        F.sum("reports").alias("reports"),
        F.sum(col("reports") * col("hotspot")).alias("hotspot_reports"),
    )
    rollup_level = sum(grouping(name).cast("int") for name in dimensions)
    totals = per_cell.rollup(*dimensions).agg(
        get(lit(["category", "area", "year", "total"]), rollup_level).alias("level"),
        F.sum("reports").alias("reports"),
        F.sum("hotspot_reports").alias("hotspot_reports"),
        (F.sum("hotspot_reports") / F.sum("reports")).alias("hotspot_share"),
        count_distinct(*CELL_KEY).alias("cells"),
    )
    return totals.select(
        "level", *dimensions, "reports", "hotspot_reports", "hotspot_share", "cells"
    )
