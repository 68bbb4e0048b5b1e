"""Training tables with one row per cell-week."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    last,
    lit,
    month,
    row_number,
    struct,
    when,
    xxhash64,
)

from cellweek.functions.aggregates import most_frequent, first_by
from cellweek.functions.dates import week_label
from cellweek.operators.frames import (
    alias_columns,
    require_columns,
    fill_missing_groups,
)
from cellweek.operators.history import (
    preceding_rows_window,
    fill_missing_weeks,
    add_history_features,
)
from cellweek.operators.hotspots import compute_hotspot_threshold, label_by_threshold
from cellweek.spec import (
    CELL_KEY,
    CELL_WEEK_KEY,
    FIRST_TEST_YEAR,
    HISTORY_FEATURES,
    MODEL_FEATURES,
    REPORT_FEATURES,
)

# Features that are a cell-week's most frequent value, and the report columns they come from.
DOMINANT_SOURCES = {
    "day_of_week": "day_of_week",
    "hour": "hour",
    "area": "area",
    "area_name": "area_name",
    "dominant_category": "category",
    "dominant_premise": "premise",
}

PROFILE_SOURCE_COLUMNS = [
    *CELL_WEEK_KEY,
    "row_id",
    "year",
    "month",
    *DOMINANT_SOURCES.values(),
]
KEY_AND_INPUT_COLUMNS = [
    *CELL_WEEK_KEY,
    *(name for name in MODEL_FEATURES.names if name not in CELL_KEY),
]
FEATURE_COLUMNS = [*KEY_AND_INPUT_COLUMNS, "incident_count", "hotspot", "split"]
TIME_ORDER = ["week_start", "year", "month", "day", "hour", *CELL_KEY]

# A cell-week with this many reports is too large to gather in one task. So small a sample is enough to notice it.
CROWDED_REPORTS = 500_000
CROWD_SAMPLE = 0.001


def compute_group_modes(
    table: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Each group's most frequent value of each column, chosen independently."""
    return table.groupBy(*keys).agg(
        *(most_frequent(name).alias(name) for name in names)
    )


def get_first_values(
    table: DataFrame, keys: Sequence[str], names: Sequence[str], order: str = "row_id"
) -> DataFrame:
    """Each group's first non-null value of each column, chosen independently."""
    return table.groupBy(*keys).agg(
        *(first_by(name, order).alias(name) for name in names)
    )


def get_first_report_per_cell_week(
    placed: DataFrame, names: Sequence[str] = REPORT_FEATURES
) -> DataFrame:
    """Each cell-week's count, with the id and the given columns of its first report in file order."""
    return (
        placed.groupBy(*CELL_WEEK_KEY)
        .agg(
            count("*").alias("incident_count"),
            F.min(struct("row_id", *names)).alias("first"),
        )
        .select(*CELL_WEEK_KEY, "incident_count", "first.*")
    )


def find_skewed_cell_weeks(
    sampled: DataFrame, share: float = CROWD_SAMPLE
) -> list[int]:
    """The hashes of the cell-weeks with about ``CROWDED_REPORTS`` or more, judged by a ``share`` of all incidents."""
    sizes = sampled.groupBy(xxhash64(*CELL_WEEK_KEY).alias("hash")).count()
    return [
        row.hash
        for row in sizes.filter(col("count") >= CROWDED_REPORTS * share).collect()
    ]


def build_cell_week_profiles(
    placed: DataFrame, crowded: Sequence[int] | None = None, **more: Column
) -> DataFrame:
    """Each cell-week's count, its first report's year and month, its dominant values and ``more`` plain aggregates.

    Incidents that are labelled already pass on their count and label. There is one shuffle, in which
    tasks send value frequencies rather than reports, so a hot cell is no burden. But packing frequencies costs
    far more than sending the few reports of an ordinary cell-week. If the ``crowded_cell_weeks`` are given, only
    they travel as frequencies. The result is the same whichever are named.
    """
    require_columns(placed, PROFILE_SOURCE_COLUMNS, "incidents")
    if "hotspot" in placed.columns:
        figures = {name: F.max(name) for name in ("incident_count", "hotspot")}
    else:
        figures = {"incident_count": count("*")}
    figures |= {name: first_by(name) for name in ("year", "month")}
    figures |= {
        name: most_frequent(source) for name, source in DOMINANT_SOURCES.items()
    } | more
    if crowded is None:
        return placed.groupBy(*CELL_WEEK_KEY).agg(*alias_columns(figures))
    if crowded:
        is_crowded = xxhash64(*CELL_WEEK_KEY).isin(*crowded)
        ordinary = build_cell_week_profiles(placed.filter(~is_crowded), [], **more)
        return ordinary.unionByName(
            build_cell_week_profiles(placed.filter(is_crowded), **more)
        )
    # A sort looks at whole rows only where their first key is equal. Weeks nearly always are, and hashes seldom.
    hashed = placed.withColumn("_hash", F.hash(*CELL_WEEK_KEY))
    cell_week = Window.partitionBy("_hash", *CELL_WEEK_KEY).orderBy("week_start")
    whole = cell_week.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    columns = {name: figure.over(whole) for name, figure in figures.items()}
    gathered = hashed.select(
        *CELL_WEEK_KEY,
        *alias_columns(columns),
        row_number().over(cell_week).alias("_place"),
    )
    return gathered.filter("_place = 1").drop("_place")


def drop_incomplete_rows(
    table: DataFrame, names: Sequence[str] = HISTORY_FEATURES
) -> DataFrame:
    """Drop rows with a null in the given columns; by default, each cell's first three."""
    return table.dropna(subset=list(names))


def add_temporal_split(
    table: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Add ``split``: 'train' before the given year and 'test' from then on."""
    year = col("year")
    return table.withColumn(
        "split",
        when(year < first_test_year, "train").when(year >= first_test_year, "test"),
    )


def feature_table(
    profiles: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """The training table from labelled profiles: rows with a full history, their inputs and split."""
    established = drop_incomplete_rows(add_history_features(profiles))
    return add_temporal_split(established, first_test_year).select(*FEATURE_COLUMNS)


def snapshot_table(
    first_reports: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """The training table without history, from the labelled rows of ``first_per_cell_week``."""
    rows = add_temporal_split(first_reports, first_test_year).withColumn(
        "week", week_label("week_start")
    )
    return rows.select(
        *CELL_WEEK_KEY, "week", "row_id", *REPORT_FEATURES, "hotspot", "split"
    )


def sort_chronologically(snapshots: DataFrame) -> DataFrame:
    """Order rows by week, then by the first report's date and hour."""
    return snapshots.orderBy(*TIME_ORDER)


def build_forecast_inputs(profiles: DataFrame, weeks_ahead: int = 0) -> DataFrame:
    """Inputs for every calendar week of every established cell, from earlier weeks only."""
    earlier = preceding_rows_window()
    carried = {
        name: last(name, ignorenulls=True).over(earlier) for name in DOMINANT_SOURCES
    }
    calendar = {"year": F.year("week_start"), "month": month("week_start")}
    weeks = add_history_features(fill_missing_weeks(profiles, weeks_ahead)).withColumns(
        carried | calendar
    )
    return drop_incomplete_rows(weeks).select(*KEY_AND_INPUT_COLUMNS, "incident_count")


def compute_training_threshold(
    counts: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> float | None:
    """The hotspot threshold of the weeks before the test period; None if there are none."""
    return compute_hotspot_threshold(
        counts.filter(F.year("week_start") < first_test_year)
    ).first()[0]


def build_forecast_table(
    inputs: DataFrame, threshold: float | None, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Label ``forecast_inputs`` against a fixed threshold and split them."""
    return add_temporal_split(label_by_threshold(inputs, threshold), first_test_year)


def summarize_splits(
    rows: DataFrame, subsets: Sequence[str] = ("train", "test")
) -> DataFrame:
    """Size, class counts and time range of each named ``split`` value, even if empty, and of 'all'."""
    name = when(grouping("split") == 1, "all").otherwise(col("split"))
    figures = rows.rollup("split").agg(
        name.alias("subset"),
        count("*").alias("row_count"),
        count_if(col("hotspot") == 1).alias("hotspots"),
        count_if(col("hotspot") == 0).alias("non_hotspots"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
    )
    counts = ["row_count", "hotspots", "non_hotspots"]
    return fill_missing_groups(
        figures.drop("split"), "subset", [*subsets, "all"], counts
    )


def count_rows_by_class(rows: DataFrame) -> dict[int, int]:
    """The number of rows with each label that occurs."""
    return dict(rows.groupBy("hotspot").count().collect())


def add_balanced_class_weights(
    train: DataFrame, sizes: dict[int, int] | None = None
) -> DataFrame:
    """Add the ``weight`` that gives every class the same total; ``sizes`` spares counting them again."""
    sizes = sizes or count_rows_by_class(train)
    weight = lit(None).cast("double")
    for label, size in sizes.items():
        weight = when(
            col("hotspot") == label, sum(sizes.values()) / len(sizes) / size
        ).otherwise(weight)
    return train.withColumn("weight", weight)
