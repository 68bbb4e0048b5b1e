"""Jobs for hotspot labelling and label sensitivity analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellweek.functions.dates import DATE_FORMATS
from cellweek.operators import cleaning, exploration, hotspots, profiling
from cellweek.plans import derived, ingest
from cellweek.plans.lineage import CLEAN, LABELLED, Lineage
from cellweek.sources.inputs import read_reports
from cellweek.sources.scratch import materialize
from cellweek.sources.workspace import Workspace
from cellweek.spec import CELL_SIZE, HOTSPOT_QUANTILE


def label_hotspots(
    spark: SparkSession,
    data_dir: str,
    cell_size: float = CELL_SIZE,
    quantile: float = HOTSPOT_QUANTILE,
) -> DataFrame:
    """Label cell-weeks as hotspots when their report count is at or above the given quantile of all counts."""
    incidents = derived.load_incidents_with_cell_week(
        spark, data_dir, cell_size=cell_size
    )
    return hotspots.label_hotspots(hotspots.count_by_cell_week(incidents), quantile)


def label_incidents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cell_size: float = CELL_SIZE,
    quantile: float = HOTSPOT_QUANTILE,
) -> DataFrame:
    """Save the cleaned reports with the count and hotspot label of their cell-week."""
    workspace = Workspace(spark, out_dir)
    lineage = Lineage(workspace, data_dir)
    if not lineage.is_current(CLEAN):
        ingest.clean_incidents(spark, data_dir, workspace.path)
    incidents = workspace.table("clean_incidents").read()
    counts = hotspots.count_by_cell_week(
        hotspots.assign_cell_weeks(incidents, cell_size)
    )
    cell_weeks = hotspots.label_hotspots(materialize(counts), quantile)
    labelled_df = workspace.table("labelled_incidents").replace(
        hotspots.attach_hotspot_labels(incidents, cell_weeks, cell_size),
        batch=lineage.stamp(LABELLED),
    )
    lineage.remember(LABELLED, cell_size=cell_size, quantile=quantile)
    workspace.report(
        "labelling", hotspots.summarize_hotspots(cell_weeks).first().asDict()
    )
    return labelled_df


def hotspot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the threshold, label counts, and distinct cells, weeks and areas."""
    return hotspots.summarize_hotspots(
        derived.load_first_reports(spark, data_dir, ["area_name"])
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution by cell-week and by report, since a few cell-weeks hold most incidents."""
    return exploration.class_balance(label_hotspots(spark, data_dir))


def hotspot_sensitivity(
    spark: SparkSession,
    data_dir: str,
    cell_sizes: Sequence[float] = (0.005, 0.01, 0.02),
    percentiles: Sequence[int] = (50, 75, 90),
) -> DataFrame:
    """Measure label sensitivity by relabelling for each combination of cell size and percentile."""
    return hotspots.compute_hotspot_sensitivity(
        derived.load_incidents_with_cell_week(spark, data_dir), cell_sizes, percentiles
    )


def repeat_report_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell-weeks whose count or label would change after deduplicating by ``report_no``."""
    return hotspots.compute_duplicate_report_impact(
        derived.load_incidents_with_cell_week(spark, data_dir, ["report_no"])
    )


def recover_report_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layouts: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Label an export with mixed date formats and return each report with the format that matched.

    ``layouts`` are tried in order; each is 'month_first', 'iso', 'day_first' or a Spark pattern. The labels
    use their own threshold, so they are saved separately from the ``label_incidents`` output.
    """
    workspace = Workspace(spark, out_dir)
    parsed_df = cleaning.parse_event_time_with_fallback(
        read_reports(spark, data_dir), layouts
    )
    incidents = cleaning.clean_dated_incidents(parsed_df, ["layout"])
    cell_weeks = hotspots.label_hotspots(
        materialize(hotspots.count_by_cell_week(hotspots.assign_cell_weeks(incidents)))
    )
    labelled_df = workspace.table("recovered_incidents").replace(
        hotspots.attach_hotspot_labels(incidents, cell_weeks)
    )
    audit_columns = ["row_id", "layout", "occurred_at"]
    reports = labelled_df.select(
        *audit_columns, "incident_count", "hotspot"
    ).unionByName(
        cleaning.without_coordinates(parsed_df).select(*audit_columns),
        allowMissingColumns=True,
    )
    audit = [
        row.asDict() for row in sorted(profiling.audit_date_formats(reports).collect())
    ]
    unparseable_count = sum(
        row["row_count"] for row in audit if row["layout"] == "unreadable"
    )
    workspace.report(
        "date_layouts", {"layouts": audit, "unreadable": unparseable_count}
    )
    return reports
