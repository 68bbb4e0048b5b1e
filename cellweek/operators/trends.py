"""Weekly trend analysis: state transitions, surges, patrol hit rates and label maturity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    desc_nulls_last,
    get,
    isnotnull,
    lag,
    sqrt,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from cellweek.functions.aggregates import total
from cellweek.operators.frames import explode_variants
from cellweek.operators.history import (
    cell_window,
    fill_missing_weeks,
    add_rolling_previous_sum,
)
from cellweek.operators.hotspots import label_hotspots
from cellweek.operators.ordering import add_running_totals
from cellweek.sources.scratch import materialize
from cellweek.spec import CELL_KEY, CELL_WEEK_KEY


def count_hotspot_transitions(cell_weeks: DataFrame) -> DataFrame:
    """Count transitions between the quiet, active and hot states in consecutive calendar weeks, per year."""
    state = when(col("incident_count") == 0, "quiet").when(col("hotspot") == 1, "hot")
    weekly_states = fill_missing_weeks(cell_weeks).withColumn(
        "state", state.otherwise("active")
    )
    transitions = (
        weekly_states.withColumn("previous_state", lag("state").over(cell_window()))
        .filter(isnotnull("previous_state"))
        .groupBy(year("week_start").alias("year"), "previous_state", "state")
        .agg(count("*").alias("cell_weeks"))
    )
    previous_state_total = F.sum("cell_weeks").over(
        Window.partitionBy("year", "previous_state")
    )
    return transitions.withColumn("share", col("cell_weeks") / previous_state_total)


def detect_cell_week_surges(
    cell_weeks: DataFrame, weeks: int, min_score: float
) -> DataFrame:
    """Return cell-weeks whose incident count far exceeds the cell's mean over the preceding calendar weeks.

    ``surge_score`` compares Anscombe transforms, which stabilize the standard deviation of Poisson counts
    near 1. Cells with less than ``weeks`` weeks of history are excluded.
    """
    window = Window.partitionBy(*CELL_KEY).orderBy(unix_date("week_start"))
    expected = (
        zeroifnull(F.sum("incident_count").over(window.rangeBetween(-7 * weeks, -7)))
        / weeks
    )
    age_days = datediff("week_start", F.min("week_start").over(window))
    score = 2 * (
        sqrt(col("incident_count") + 3 / 8) - sqrt(col("expected_count") + 3 / 8)
    )
    return (
        cell_weeks.withColumns({"expected_count": expected, "age": age_days})
        .filter((col("age") >= 7 * weeks) & (score >= min_score))
        .select(
            *CELL_WEEK_KEY,
            "incident_count",
            "expected_count",
            score.alias("surge_score"),
            "hotspot"
        )
    )


def compute_patrol_hit_rates(counts: DataFrame, coverages: Sequence[int]) -> DataFrame:
    """Compute the yearly share of incidents in the top cells, ranked by the previous four calendar weeks.

    Each week, ``coverage_pct`` percent of previously seen cells are patrolled, rounded up. Incidents in a
    cell's first week count as missed. ``accuracy_index`` is the hit rate divided by the share patrolled.
    """
    weekly_counts = add_rolling_previous_sum(fill_missing_weeks(counts))
    has_history = isnotnull("rolling_4")
    sort_keys = [desc_nulls_last("rolling_4"), *CELL_KEY]
    ranked = add_running_totals(
        weekly_counts, ["week_start"], sort_keys, {"cells": has_history.cast("int")}
    )
    within_budget = (col("running_cells") - 1) * 100 < col("total_cells") * col(
        "coverage_pct"
    )
    is_patrolled = has_history & within_budget
    hit_rate = try_divide(
        total("incident_count", is_patrolled), F.sum("incident_count")
    )
    return (
        ranked.select(
            "*", explode_variants({"coverage_pct": coverage} for coverage in coverages)
        )
        .groupBy(year("week_start").alias("year"), "coverage_pct")
        .agg(
            count_if(is_patrolled).alias("patrolled_cell_weeks"),
            F.sum("incident_count").alias("incidents"),
            total("incident_count", is_patrolled).alias("captured_incidents"),
            hit_rate.alias("hit_rate"),
            try_divide(hit_rate * count_if(has_history), count_if(is_patrolled)).alias(
                "accuracy_index"
            ),
        )
    )


def compute_label_maturity(incidents: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Compute the yearly share of reports and final hotspots known at each lag, in days after the week ends."""
    days_after_week_end = datediff("received_at", "week_start") - 7
    received = array(*(count_if(days_after_week_end < days) for days in lags))
    counts = incidents.groupBy(*CELL_WEEK_KEY).agg(
        count("*").alias("incident_count"), received.alias("in_hand")
    )
    per_lag = explode_variants(
        {"days_waited": days, "known": get("in_hand", i)} for i, days in enumerate(lags)
    )
    known_hotspots = count_if(col("known") >= col("threshold"))
    return (
        label_hotspots(materialize(counts))
        .select("*", per_lag)
        .groupBy(year("week_start").alias("year"), "days_waited")
        .agg(
            (F.sum("known") / F.sum("incident_count")).alias("report_share"),
            F.sum("hotspot").alias("hotspots"),
            known_hotspots.alias("known_hotspots"),
            try_divide(known_hotspots, F.sum("hotspot")).alias("hotspot_share"),
        )
    )
