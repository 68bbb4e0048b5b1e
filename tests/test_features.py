"""Tests for labelling and training tables, using hand-computed expected values."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, when

from cellweek.errors import ValidationError
from cellweek.operators import cleaning
from cellweek.operators.features import add_balanced_class_weights
from cellweek.plans import features, features_sql, hotspots, ingest
from cellweek.sources.inputs import read_reports
from cellweek.sources.workspace import Workspace
from cellweek.spec import (
    CELL_WEEK_KEY,
    LEAKAGE_COLUMNS,
    MODEL_FEATURES,
    SNAPSHOT_FEATURES,
    FeatureSpec,
)
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    settings,
)
from tests.tables import report, write_tables


@pytest.fixture
def one_cell_with_gaps(tmp_path):
    counts = {0: 2, 1: 5, 3: 1, 4: 7, 5: 3, 9: 4}
    dates = [
        date(2023, 11, 27) + timedelta(weeks=week)
        for week in counts
        for _ in range(counts[week])
    ]
    invalid_reports = [report(100, lat="0"), report(101, date_occ="pending")]
    return write_tables(
        tmp_path,
        incident_reports=[
            *(report(*pair) for pair in enumerate(dates)),
            *invalid_reports,
        ],
    )


def test_history_skips_empty_weeks(spark, one_cell_with_gaps, out_dir):
    features_df = features.build_feature_table(spark, one_cell_with_gaps, out_dir)
    assert [row[-8:] for row in sorted(features_df.collect())] == [
        (1, 5, 2, 8, 8, 7, 1, "train"),
        (7, 1, 5, 15, 15, 3, 0, "test"),
        (3, 7, 1, 16, 18, 4, 0, "test"),
    ]
    summary = Workspace(spark, out_dir).document("features").read()
    assert summary["removed_for_short_history"] == 3
    assert (summary["train"]["hotspots"], summary["test"]["non_hotspots"]) == (1, 2)


def test_calendar_history_counts_empty_weeks_as_zero(spark, one_cell_with_gaps):
    rows = sorted(features.calendar_history(spark, one_cell_with_gaps).collect())
    assert [row.incident_count for row in rows] == [2, 5, 0, 1, 7, 3, 0, 0, 0, 4]
    assert [row.rolling_4 for row in rows] == [None, 2, 7, 7, 8, 13, 11, 11, 10, 3]


def test_cleaning_and_labelling_write_summary_metrics(
    spark, one_cell_with_gaps, out_dir
):
    labelled_df = hotspots.label_incidents(spark, one_cell_with_gaps, out_dir)
    undated_row = labelled_df.filter("row_id = 101").first()
    assert (undated_row.lat_grid, undated_row.week, undated_row.hotspot) == (
        34.1,
        None,
        None,
    )
    workspace = Workspace(spark, out_dir)
    assert workspace.document("cleaning").read() == {
        "rows_read": 24,
        "rows_kept": 23,
        "rows_removed": 1,
    }
    metrics = workspace.document("labelling").read()
    assert (
        metrics["threshold"],
        metrics["hotspots"],
        metrics["cells"],
        metrics["weeks"],
    ) == (4.75, 2, 1, 6)


def test_file_order_determines_year_of_week_spanning_new_year(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, incident_reports=[report(2, "2020-12-29"), report(1, "2021-01-01")]
    )
    (row,) = features.build_snapshot_table(
        spark, data_dir, first_test_year=2021
    ).collect()
    assert (row.week_start, row.year, row.month, row.split) == (
        date(2020, 12, 28),
        2021,
        1,
        "test",
    )


def test_features_from_saved_labelled_table_match_features_from_raw(
    spark, awkward_data, out_dir
):
    hotspots.label_incidents(spark, awkward_data, out_dir)
    features_df = features.build_feature_table(spark, "no raw data needed", out_dir)
    assert_matches_sql(features_df, awkward_data, features_sql.FEATURE_TABLE)


@pytest.mark.parametrize(
    "column, damaged, complaint",
    [
        ("hotspot", 1, "1 cell-weeks disagree"),
        ("incident_count", 9, "disagree"),
        ("week", "NaT", "NaT"),
    ],
)
def test_rejects_corrupt_labelled_table(
    spark, one_cell_with_gaps, out_dir, column, damaged, complaint
):
    labelled_df = hotspots.label_incidents(spark, one_cell_with_gaps, out_dir)
    Workspace(spark, out_dir).table("labelled_incidents").replace(
        labelled_df.withColumn(
            column, when(col("row_id") == 0, damaged).otherwise(col(column))
        )
    )
    with pytest.raises(ValidationError, match=complaint):
        features.build_feature_table(spark, one_cell_with_gaps, out_dir)


@pytest.mark.parametrize(
    "build, name, spec",
    [
        (features.build_feature_table, "features", MODEL_FEATURES),
        (features.build_snapshot_table, "snapshots", SNAPSHOT_FEATURES),
    ],
)
def test_published_inputs_and_labels_join_on_key(
    spark, small_data, out_dir, build, name, spec
):
    features_df = build(spark, small_data, out_dir)
    workspace = Workspace(spark, out_dir)
    assert workspace.document(f"{name}_input_names").read() == list(spec.names)
    inputs_df, labels_df = (
        workspace.table(f"{name}_{suffix}").read() for suffix in ("inputs", "labels")
    )
    assert set(inputs_df.columns) == {*CELL_WEEK_KEY, *spec.names, "split"}
    joined_df = inputs_df.join(labels_df, [*CELL_WEEK_KEY, "split"])
    assert_same_rows(
        joined_df.collect(), features_df.select(*joined_df.columns).collect()
    )


def test_snapshots_are_written_in_time_order_across_files(spark, small_data, out_dir):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        features.build_snapshot_table(spark, small_data, out_dir)
    files = sorted(
        Workspace(spark, out_dir).table("snapshots_inputs").read().inputFiles()
    )
    assert len(files) > 2
    for split in ("train", "test"):
        file_dfs = [
            spark.read.parquet(file) for file in files if f"split={split}" in file
        ]
        rows = [row for df in file_dfs for row in df.collect()]
        assert rows == sorted(
            rows,
            key=lambda row: (row.week_start, row.year, row.month, row.day, row.hour),
        )


def test_cleaning_error_lists_missing_columns(spark, small_data):
    with pytest.raises(ValidationError, match=r"\['premise', 'lon'\]"):
        cleaning.clean_incidents(read_reports(spark, small_data).drop("premise", "lon"))


def test_cleaning_rerun_overwrites_table(
    spark, small_data, one_cell_with_gaps, out_dir
):
    first_run_df = ingest.clean_incidents(spark, small_data, out_dir)
    ingest.clean_incidents(spark, one_cell_with_gaps, out_dir)
    saved_df = Workspace(spark, out_dir).table("clean_incidents").read()
    assert (saved_df.count(), saved_df.dtypes) == (23, first_run_df.dtypes)


@pytest.mark.parametrize("column", LEAKAGE_COLUMNS)
def test_feature_spec_rejects_leakage_columns(column):
    with pytest.raises(ValidationError, match="leak"):
        FeatureSpec(("lag_1", column), ())


@pytest.mark.parametrize(
    "labels, weights", [([0, 0, 0, 1], [2 / 3, 2 / 3, 2 / 3, 2]), ([1, 1], [1, 1])]
)
def test_class_weights(spark, labels, weights):
    df = spark.createDataFrame([[label] for label in labels], "hotspot int")
    assert sorted(
        row.weight for row in add_balanced_class_weights(df).collect()
    ) == pytest.approx(weights)
