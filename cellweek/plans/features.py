"""Jobs that build and publish feature tables for model training."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from cellweek.errors import ValidationError
from cellweek.operators import features, history, hotspots
from cellweek.operators.checks import check_group_consistency, parse_week_start
from cellweek.operators.frames import require_columns
from cellweek.operators.requests import get_requested_cell_weeks
from cellweek.plans import derived
from cellweek.plans.hotspots import label_incidents
from cellweek.plans.lineage import FEATURES, LABELLED, Lineage
from cellweek.session import run_concurrently
from cellweek.sources.csv_files import read_csv
from cellweek.sources.inputs import read_table, get_reports_version
from cellweek.sources.scratch import checkpoint, materialize
from cellweek.sources.workspace import Workspace
from cellweek.spec import (
    CELL_KEY,
    CELL_SIZE,
    CELL_WEEK_KEY,
    FIRST_TEST_YEAR,
    MODEL_FEATURES,
    SNAPSHOT_FEATURES,
    FeatureSpec,
)


def export_splits(
    workspace: Workspace, name: str, rows: DataFrame, spec: FeatureSpec
) -> None:
    """Write feature and label tables, keyed by cell-week and partitioned by split, plus the feature names."""
    columns_by_suffix = {
        "inputs": [column for column in spec.names if column not in CELL_KEY],
        "labels": ["hotspot"],
    }

    def write_table(suffix: str) -> None:
        output_df = rows.select(*CELL_WEEK_KEY, *columns_by_suffix[suffix], "split")
        workspace.table(f"{name}_{suffix}").replace(output_df, partition_by=["split"])

    run_concurrently(
        workspace.spark, [partial(write_table, suffix) for suffix in columns_by_suffix]
    )
    workspace.document(f"{name}_input_names").write(spec.names)


def _compute_split_stats(rows: DataFrame) -> dict[str, dict]:
    """Return statistics for 'train', 'test' and 'all', raising if any row belongs to neither split."""
    split_stats = {
        row.subset: row.asDict() for row in features.summarize_splits(rows).collect()
    }
    unassigned_count = (
        split_stats["all"]["row_count"]
        - split_stats["train"]["row_count"]
        - split_stats["test"]["row_count"]
    )
    if unassigned_count:
        raise ValidationError(f"{unassigned_count} rows belong to neither split")
    return split_stats


def build_profiles_from_labelled(
    labelled: DataFrame, crowded: list[int] | None = None
) -> DataFrame:
    """Build cell-week profiles from labelled incidents, validating their weeks, counts and labels."""
    require_columns(
        labelled, ["week", *CELL_KEY, "incident_count", "hotspot"], "labelled incidents"
    )
    dated_incidents = labelled.filter(isnotnull("week"))
    with_week_start = parse_week_start(dated_incidents, on_error="keep")
    min_aggs = {
        "lowest_count": F.min("incident_count"),
        "lowest_label": F.min("hotspot"),
    }
    profiles = materialize(
        features.build_cell_week_profiles(with_week_start, crowded, **min_aggs)
    )
    if not profiles.filter(
        "lowest_count < incident_count OR lowest_label < hotspot OR week_start IS NULL"
    ).isEmpty():
        # Rescan the table only when validation fails, to raise a detailed error.
        check_group_consistency(
            parse_week_start(dated_incidents, on_error="raise"), strict=True
        )
    return profiles.drop(*min_aggs)


def load_labelled_profiles(lineage: Lineage) -> DataFrame:
    """Return labelled cell-week profiles, using the saved labelled table (rebuilt if stale) if it exists."""
    labelled_table = lineage.workspace.table("labelled_incidents")
    if not labelled_table.exists():
        return hotspots.label_hotspots(
            derived.profiles(lineage.spark, lineage.data_dir)
        )
    if not lineage.is_current(LABELLED):
        label_incidents(
            lineage.spark,
            lineage.data_dir,
            lineage.workspace.path,
            **lineage.settings(LABELLED),
        )
    if get_reports_version(lineage.spark, lineage.data_dir) is None:
        return build_profiles_from_labelled(labelled_table.read())
    cell_size = lineage.settings(LABELLED).get("cell_size", CELL_SIZE)
    return build_profiles_from_labelled(
        labelled_table.read(),
        derived.crowded_cell_weeks(lineage.spark, lineage.data_dir, cell_size),
    )


def save_features(
    lineage: Lineage, profiles: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Overwrite the workspace's feature table and return it read back from storage."""
    features_df = features.feature_table(profiles, first_test_year)
    table = lineage.workspace.table("features").replace(
        features_df, ["split"], lineage.stamp(FEATURES)
    )
    lineage.remember(FEATURES, first_test_year=first_test_year)
    return table


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Build and save the 15 features, label and split for each cell-week with enough history.

    Uses the labelled table in ``out_dir`` if it exists. Otherwise reads the raw reports directly,
    which avoids joining labels to reports only to aggregate them again. A stale labelled table
    is first rebuilt with its previous settings.
    """
    workspace = Workspace(spark, out_dir)
    lineage = Lineage(workspace, data_dir)
    profiles = load_labelled_profiles(lineage)
    table = save_features(lineage, profiles, first_test_year)
    split_stats = _compute_split_stats(table)
    export_splits(workspace, "features", table, MODEL_FEATURES)
    short_history_count = profiles.count() - split_stats["all"]["row_count"]
    workspace.report(
        "features", {"removed_for_short_history": short_history_count, **split_stats}
    )
    return table


def export_train_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export both splits as CSV for training outside Spark, and return them read back from the export.

    Each row contains its key, features and label, but not the incident count that the label is derived from.
    """
    features_df = derived.load_features(spark, data_dir).drop("incident_count")
    workspace = Workspace(spark, out_dir)
    export_dir = workspace.export_csv("train_test", features_df, partition_by=["split"])
    workspace.document("features_input_names").write(MODEL_FEATURES.names)
    return read_csv(spark, export_dir, features_df.schema)


def build_snapshot_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Build and save a training table from each cell-week's first report, without history features."""
    table = features.snapshot_table(
        derived.load_first_reports(spark, data_dir), first_test_year
    )
    split_stats = _compute_split_stats(table)
    last_train_week = split_stats["train"]["last_week"]
    first_test_week = split_stats["test"]["first_week"]
    if last_train_week and first_test_week and first_test_week < last_train_week:
        raise ValidationError(
            f"test week {first_test_week} precedes training week {last_train_week}"
        )
    workspace = Workspace(spark, out_dir)
    sort_columns = ["split", *features.TIME_ORDER]
    # Features and labels are written from the same range partitions, so the rows are shuffled only once.
    sorted_df = checkpoint(
        table.repartitionByRange(*sort_columns)
    ).sortWithinPartitions(*sort_columns)
    export_splits(workspace, "snapshots", sorted_df, SNAPSHOT_FEATURES)
    workspace.report("snapshots", split_stats)
    return table


def forecast_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a leakage-free training table using only features available before each week starts.

    Weeks with no incidents are included, and the threshold is computed from the training period only.
    """
    profiles = derived.profiles(spark, data_dir)
    threshold = features.compute_training_threshold(profiles)
    workspace = Workspace(spark, out_dir)
    table = workspace.table("forecast_features").replace(
        features.build_forecast_table(
            features.build_forecast_inputs(profiles), threshold
        )
    )
    workspace.report("forecast_threshold", {"threshold": threshold})
    return table


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the five history features to all cell-weeks, flagging those with enough history for training."""
    with_history = history.add_history_features(derived.weekly_counts(spark, data_dir))
    return with_history.withColumn("complete", isnotnull("lag_3"))


def calendar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add history features after zero-filling each cell's missing weeks, so lags are in calendar weeks."""
    counts = materialize(derived.weekly_counts(spark, data_dir))
    return history.add_history_features(history.fill_missing_weeks(counts))


def request_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace user-estimated counts with the cell's actual history as of the requested week."""
    requested_cell_weeks = get_requested_cell_weeks(
        read_table(spark, data_dir, "form_requests")
    )
    return history.join_history_as_of(
        requested_cell_weeks, derived.weekly_counts(spark, data_dir), "request_id"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts, class balance and date ranges for train, test, dropped and all cell-weeks."""
    split_expr = when(isnull("lag_3"), "dropped").otherwise(col("split"))
    cell_weeks = derived.load_cell_weeks_with_split(spark, data_dir).withColumn(
        "split", split_expr
    )
    return features.summarize_splits(cell_weeks, ["train", "test", "dropped"])


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a balanced class weight to each training row, since hotspots are the minority class."""
    complete_cell_weeks = features.drop_incomplete_rows(
        derived.load_cell_weeks_with_split(spark, data_dir)
    )
    return features.add_balanced_class_weights(
        complete_cell_weeks.filter("split = 'train'").select(*CELL_WEEK_KEY, "hotspot")
    )
