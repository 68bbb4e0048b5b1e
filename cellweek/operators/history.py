"""Lag, rolling and cumulative features derived from a cell's earlier counts.

All windows run over a cell's weekly counts rather than individual reports, so their size is bounded
by the number of weeks regardless of incident volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    last,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cellweek.operators.frames import scalar_aggregate
from cellweek.operators.joins import lookup_join
from cellweek.sources.scratch import materialize
from cellweek.spec import CELL_KEY, CELL_WEEK_KEY, HISTORY_FEATURES

LAGS = (1, 2, 3)
ROLLING_WEEKS = 4


def cell_window() -> WindowSpec:
    """Return a window partitioned by cell and ordered by week."""
    return Window.partitionBy(*CELL_KEY).orderBy("week_start")


def preceding_rows_window() -> WindowSpec:
    """Return a window over all of a cell's rows before the current row."""
    return cell_window().rowsBetween(Window.unboundedPreceding, -1)


def add_lag_counts(counts: DataFrame, offsets: Sequence[int] = LAGS) -> DataFrame:
    """Add ``lag_N``: the cell's count N rows earlier, or null."""
    window = cell_window()
    return counts.withColumns(
        {f"lag_{n}": F.lag("incident_count", n).over(window) for n in offsets}
    )


def add_rolling_previous_sum(
    counts: DataFrame, window_size: int = ROLLING_WEEKS
) -> DataFrame:
    """Add ``rolling_N``: the sum of up to N directly preceding rows; null for a cell's first row."""
    rolling_window = cell_window().rowsBetween(-window_size, -1)
    return counts.withColumn(
        f"rolling_{window_size}", F.sum("incident_count").over(rolling_window)
    )


def add_cumulative_previous_sum(counts: DataFrame) -> DataFrame:
    """Add ``total_previous``: the sum of all earlier rows; null for a cell's first row."""
    return counts.withColumn(
        "total_previous", F.sum("incident_count").over(preceding_rows_window())
    )


def add_history_features(counts: DataFrame) -> DataFrame:
    """Add the five history features. The windows are row-based, so weeks without a row are skipped."""
    return add_cumulative_previous_sum(add_rolling_previous_sum(add_lag_counts(counts)))


def compute_next_history(counts: DataFrame) -> DataFrame:
    """For each cell-week, compute the history features that the cell's next row would have."""
    window = cell_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(
        *CELL_WEEK_KEY,
        F.count("*").over(cumulative_window).alias("active_weeks"),
        *(F.lag("incident_count", n - 1).over(window).alias(f"lag_{n}") for n in LAGS),
        F.sum("incident_count")
        .over(window.rowsBetween(1 - ROLLING_WEEKS, 0))
        .alias("rolling_4"),
        F.sum("incident_count").over(cumulative_window).alias("total_previous"),
        lead("week_start").over(window).alias("next_active_week"),
    )


def update_latest_history(
    changed_counts: DataFrame,
    old_counts: DataFrame | None = None,
    old_history: DataFrame | None = None,
) -> DataFrame:
    """Incrementally compute next week's history features for each cell in ``changed_counts``.

    ``old_counts`` must contain the previous counts of those cell-weeks, and ``old_history`` the previous results
    for their cells. No other weeks are needed because each result stores its cell's latest weeks in ``recent``.
    """
    count = col("incident_count")
    deltas = changed_counts.withColumns({"added": count, "opened": lit(1)})
    if old_counts is not None:
        replaced_counts = old_counts.join(changed_counts, CELL_WEEK_KEY, "left_semi")
        cell_history = old_history.join(
            changed_counts.select(*CELL_KEY).distinct(), CELL_KEY, "left_semi"
        )
        for prior_rows in (
            replaced_counts.withColumns({"added": -count, "opened": lit(-1)}),
            cell_history.selectExpr(
                *CELL_KEY,
                "latest_week AS week_start",
                "total_previous AS added",
                "active_weeks AS opened",
            ),
            cell_history.select(*CELL_KEY, inline("recent")),
        ):
            deltas = deltas.unionByName(prior_rows, allowMissingColumns=True)
    # Counts never decrease, so a week's maximum count is its current value.
    merged = deltas.groupBy(*CELL_WEEK_KEY).agg(
        F.max(count).alias("incident_count"),
        *(F.sum(name).alias(name) for name in ("added", "opened")),
    )
    newest_first = sort_array(
        collect_list(struct("week_start", "incident_count")), asc=False
    )
    totals = merged.groupBy(*CELL_KEY).agg(
        F.sum("opened").alias("active_weeks"),
        F.sum("added").alias("total_previous"),
        F.slice(newest_first, 1, ROLLING_WEEKS).alias("recent"),
    )
    return totals.select(
        *CELL_KEY,
        get("recent.week_start", 0).alias("latest_week"),
        "active_weeks",
        *(get("recent.incident_count", lag - 1).alias(f"lag_{lag}") for lag in LAGS),
        expr(
            "aggregate(recent.incident_count, 0L, (total, count) -> total + count) AS rolling_4"
        ),
        "total_previous",
        (col("active_weeks") >= max(LAGS)).alias("ready"),
        "recent",
    )


def fill_missing_weeks(counts: DataFrame, weeks_ahead: int = 0) -> DataFrame:
    """Fill each cell's missing weeks, from its first week to ``weeks_ahead`` weeks past the end of the data.

    Added rows have a count of 0 and null in all other non-key columns. Reads ``counts`` twice.
    """
    last_week = date_add(scalar_aggregate(counts, F.max("week_start")), 7 * weeks_ahead)
    gap_end = coalesce(date_sub(lead("week_start").over(cell_window()), 7), "last_week")
    gaps = counts.withColumn("last_week", last_week).withColumn(
        "days_covered", datediff(gap_end, "week_start")
    )
    weeks = gaps.withColumn(
        "days_on", explode(sequence(lit(0), "days_covered", lit(7)))
    )
    is_original_row = col("days_on") == 0
    filled = weeks.select(
        date_add("week_start", "days_on").alias("week_start"),
        *CELL_KEY,
        *(
            when(is_original_row, col(name)).alias(name)
            for name in counts.columns
            if name not in CELL_WEEK_KEY
        ),
    )
    return filled.withColumn("incident_count", zeroifnull("incident_count"))


def join_history_as_of(
    requests: DataFrame, counts: DataFrame, id_column: str
) -> DataFrame:
    """As-of join each row of ``requests`` to its cell's history strictly before the requested week.

    Requests are deduplicated by cell-week and sorted into the cell's timeline, so each cell-week
    is resolved once regardless of how many requests refer to it.
    """
    request_counts = requests.groupBy(*CELL_WEEK_KEY).count()
    history_struct = struct(col("week_start").alias("history_week"), *HISTORY_FEATURES)
    history = compute_next_history(counts).select(
        *CELL_WEEK_KEY, history_struct.alias("known")
    )
    # Sort each request before the history row of the same week to prevent leakage.
    as_of_window = Window.partitionBy(*CELL_KEY).orderBy(
        "week_start", isnotnull("known")
    )
    latest_history = last("known", ignorenulls=True).over(
        as_of_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    history_lookup = materialize(
        request_counts.unionByName(history, allowMissingColumns=True)
        .withColumn("known", latest_history)
        .filter(isnotnull("count"))
        .select(*CELL_WEEK_KEY, "count", "known.*")
    )
    return lookup_join(
        requests,
        history_lookup.drop("count"),
        CELL_WEEK_KEY,
        spread_by=id_column,
        key_sizes=history_lookup.select(*CELL_WEEK_KEY, "count"),
    ).select(*requests.columns, "history_week", *HISTORY_FEATURES)
