"""Streaming jobs for incoming reports. No watermark is set, so late data is never dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    get,
    inline,
    isnull,
    sort_array,
    struct,
    to_date,
)

from cellweek.functions.aggregates import most_frequent
from cellweek.operators import cleaning, history, hotspots
from cellweek.operators.ordering import get_top_k_per_group
from cellweek.session import run_concurrently
from cellweek.sources.inputs import read_table_stream
from cellweek.sources.workspace import (
    PARTITION_BY_DISTRICT,
    PARTITION_BY_MONTH,
    Workspace,
)
from cellweek.spec import CELL_KEY, CELL_WEEK_KEY
from cellweek.streaming.runner import cached, run_stream

# The final quantile is unknown while streaming, so labels use a fixed count threshold.
FROZEN_THRESHOLD = 6

_ARRIVAL_ORDER = ["received_at", "row_id"]


def _read_gridded_incident_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_table_stream(spark, data_dir, "incident_reports")
    return hotspots.assign_cell_weeks(cleaning.clean_incidents(raw_df, ["received_at"]))


def count_arrivals_per_day(clean_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Count total, clean, quarantined and undated reports by date received."""
    reports_df = clean_df.selectExpr(
        "received_at", "true AS is_kept", "occurred_at"
    ).unionByName(
        quarantine_df.selectExpr("received_at", "false AS is_kept"),
        allowMissingColumns=True,
    )
    is_kept = col("is_kept")
    return reports_df.groupBy(to_date("received_at").alias("received_date")).agg(
        count("*").alias("reports"),
        count_if(is_kept).alias("kept"),
        count_if(~is_kept).alias("quarantined"),
        count_if(is_kept & isnull("occurred_at")).alias("undated"),
        F.min("occurred_at").alias("oldest_occurred_at"),
    )


def stream_clean_incidents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route incoming reports to a clean or quarantine table, and return counts by date received."""
    workspace = Workspace(spark, out_dir)
    clean_table = workspace.table("live/clean_incidents")
    quarantine_table = workspace.table("live/rejected_reports")

    def process_batch(raw_df: DataFrame, batch_name: str) -> None:
        clean_df = cleaning.clean_incidents(raw_df, ["received_at"])
        rejected_df = cleaning.without_coordinates(raw_df)
        run_concurrently(
            spark,
            [
                partial(clean_table.append, clean_df, batch_name),
                partial(quarantine_table.append, rejected_df, batch_name),
            ],
        )

    raw_df = read_table_stream(spark, data_dir, "incident_reports")
    run_stream(raw_df, workspace, "clean_incidents", process_batch, every=every)
    return count_arrivals_per_day(clean_table.read(), quarantine_table.read())


def stream_cell_week_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    threshold: float = FROZEN_THRESHOLD,
) -> DataFrame:
    """Maintain each cell-week's incident count, most frequent category and hotspot label."""
    by_cell_week = _read_gridded_incident_stream(spark, data_dir).groupBy(
        *CELL_WEEK_KEY
    )
    counts_df = by_cell_week.agg(
        count("*").alias("incident_count"),
        most_frequent("category").alias("dominant_category"),
    )
    labelled_df = hotspots.label_by_threshold(counts_df, threshold).drop("threshold")
    workspace = Workspace(spark, out_dir)
    table = workspace.table("live/cell_weeks", CELL_WEEK_KEY, PARTITION_BY_MONTH)

    def process_batch(updates_df: DataFrame, batch_name: str) -> None:
        # Stateful streams run without adaptive query execution, so the table's rebalance hint is ignored.
        # Range partitioning by key limits each task to a few months and still spreads a skewed month across tasks.
        table.upsert(updates_df.repartitionByRange(*CELL_WEEK_KEY), batch_name)

    run_stream(labelled_df, workspace, "cell_weeks", process_batch, "update", every)
    return table.read()


def earliest_arrivals(reports_df: DataFrame, limit: int) -> DataFrame:
    """Collect each cell-week's first ``limit`` arrivals in order, which is all the state its alert needs."""
    earliest_df = get_top_k_per_group(
        reports_df, CELL_WEEK_KEY, _ARRIVAL_ORDER, limit, "_place"
    )
    return earliest_df.groupBy(*CELL_WEEK_KEY).agg(
        sort_array(collect_list(struct(*_ARRIVAL_ORDER))).alias("arrivals")
    )


def build_hotspot_alerts(arrivals_df: DataFrame, threshold: int) -> DataFrame:
    """Build an alert for each cell-week whose number of arrivals reaches the threshold."""
    first_arrival = get("arrivals", 0)
    trigger_arrival = get("arrivals", threshold - 1)
    return arrivals_df.filter(trigger_arrival.isNotNull()).select(
        *CELL_WEEK_KEY,
        trigger_arrival["received_at"].alias("alerted_at"),
        trigger_arrival["row_id"].alias("trigger_row_id"),
        first_arrival["received_at"].alias("first_received_at"),
        (datediff(trigger_arrival["received_at"], "week_start") < 7).alias("in_time"),
    )


def stream_hotspot_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    threshold: int = FROZEN_THRESHOLD,
) -> DataFrame:
    """Record when each cell-week reached the hotspot threshold, and whether that was before the week ended.

    The stored alert is corrected if a report with an earlier ``received_at`` arrives out of order.
    """
    workspace = Workspace(spark, out_dir)
    arrivals_table = workspace.table(
        "live/earliest_arrivals", CELL_WEEK_KEY, PARTITION_BY_MONTH
    )
    alerts_table = workspace.table("live/alerts", CELL_WEEK_KEY, PARTITION_BY_MONTH)

    def process_batch(reports_df: DataFrame, batch_name: str) -> None:
        with cached(earliest_arrivals(reports_df, threshold)) as earliest_df:
            if arrivals_table.exists():
                existing_df = arrivals_table.read_near(earliest_df).join(
                    earliest_df, CELL_WEEK_KEY, "left_semi"
                )
                combined_df = earliest_df.unionByName(existing_df).select(
                    *CELL_WEEK_KEY, inline("arrivals")
                )
                earliest_df = earliest_arrivals(combined_df, threshold)
            arrivals_table.upsert(earliest_df, batch_name)
        alerts_table.upsert(
            build_hotspot_alerts(arrivals_table.read_batches(batch_name), threshold),
            batch_name,
        )

    reports_df = _read_gridded_incident_stream(spark, data_dir).select(
        *CELL_WEEK_KEY, *_ARRIVAL_ORDER
    )
    run_stream(reports_df, workspace, "alerts", process_batch, every=every)
    return alerts_table.read()


def stream_latest_cell_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a lookup table of the history features for each cell's next week.

    Each batch updates its cells' stored totals incrementally, so it reads only the months it has reports for.
    """
    workspace = Workspace(spark, out_dir)
    counts_table = workspace.table(
        "live/weekly_counts", CELL_WEEK_KEY, PARTITION_BY_MONTH
    )
    lookup_table = workspace.table("live/cell_history", CELL_KEY, PARTITION_BY_DISTRICT)

    def process_batch(updates_df: DataFrame, batch_name: str) -> None:
        previous_dfs = (
            (counts_table.read_near(updates_df), lookup_table.read_near(updates_df))
            if counts_table.exists()
            else ()
        )
        # Upsert the lookup table first: it needs the counts from before this batch, including on replay.
        lookup_table.upsert(
            history.update_latest_history(updates_df, *previous_dfs), batch_name
        )
        counts_table.upsert(updates_df, batch_name)

    counts_df = hotspots.count_by_cell_week(
        _read_gridded_incident_stream(spark, data_dir)
    )
    run_stream(counts_df, workspace, "cell_history", process_batch, "update", every)
    return lookup_table.read().drop("recent")
