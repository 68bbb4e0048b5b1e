"""Exploratory reports on incidents by time, location and category."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cellweek.operators import exploration, features, hotspots
from cellweek.operators.frames import union_tables
from cellweek.plans import derived
from cellweek.session import run_concurrently
from cellweek.sources.workspace import Workspace


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the tables for the activity charts and maps, and return the chart data.

    Each cell-week is counted once and is represented by its first report.
    """
    cell_weeks = derived.load_first_reports(
        spark, data_dir, [*exploration.PEAK_COLUMNS, "area_name"]
    )
    workspace = Workspace(spark, out_dir)

    def save_maps() -> None:
        activity = exploration.cell_activity_map(cell_weeks)
        active_cells = workspace.table("exploration/active_cells").replace(activity)
        workspace.table("exploration/hotspot_cells").replace(
            exploration.hotspot_cell_map(active_cells)
        )

    save_charts = partial(
        workspace.table("exploration/charts").replace,
        exploration.chart_tables(cell_weeks),
        ["chart"],
    )
    summary = hotspots.summarize_hotspots(cell_weeks)
    peaks = exploration.peak_values(cell_weeks)
    charts, _, summary_row, peak_rows = run_concurrently(
        spark, [save_charts, save_maps, summary.first, peaks.collect]
    )
    peak_stats = {
        f"peak_{row.column_name}": row.peak_value for row in sorted(peak_rows)
    }
    workspace.report("exploration", summary_row.asDict() | peak_stats)
    return charts


def _load_first_reports(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return features.get_first_report_per_cell_week(
        derived.load_incidents_with_cell_week(spark, data_dir), [name]
    )


def counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cell-weeks by the year of their first report."""
    return exploration.counts_by(_load_first_reports(spark, data_dir, "year"), "year")


def counts_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cell-weeks by the weekday of their first report."""
    return exploration.counts_by_weekday(
        _load_first_reports(spark, data_dir, "day_of_week")
    )


def counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all cleaned reports by hour, which reveals placeholder times and missing hours."""
    return exploration.counts_by(derived.incidents(spark, data_dir), "hour")


def top_categories(
    spark: SparkSession, data_dir: str, categories: int = 10
) -> DataFrame:
    """Return the most frequent offence categories, counting only each cell-week's first report."""
    return exploration.top_categories(
        _load_first_reports(spark, data_dir, "category"), k=categories
    )


def peak_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent category, weekday, hour and year at both cell-week and report grain."""
    incidents = derived.incidents(spark, data_dir)
    first_reports = features.get_first_report_per_cell_week(
        hotspots.assign_cell_weeks(incidents), exploration.PEAK_COLUMNS
    )
    return union_tables(
        [
            exploration.peak_values(df).select(lit(grain).alias("grain"), "*")
            for grain, df in (("cell_week", first_reports), ("report", incidents))
        ]
    )


def cell_activity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active weeks, hotspot weeks and incidents per cell for the activity map."""
    return exploration.cell_activity_map(
        hotspots.label_hotspots(derived.weekly_counts(spark, data_dir))
    )


def hotspot_cell_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells with at least one hotspot week for the hotspot map."""
    return exploration.hotspot_cell_map(cell_activity_map(spark, data_dir))


def top_cells_by_area(spark: SparkSession, data_dir: str, cells: int = 3) -> DataFrame:
    """Return the top cells by report count per area and week, each with its most frequent category."""
    return exploration.top_cells_by_area(
        derived.load_incidents_with_cell_week(spark, data_dir), cells
    )


def area_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the share of reports in hotspots by year, area and category."""
    return exploration.area_year_rollup(
        derived.load_incidents_with_cell_week(spark, data_dir)
    )
