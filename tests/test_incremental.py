"""Tests that incremental jobs produce the same result regardless of batching, failures and reruns."""

import random
from datetime import datetime
from pathlib import Path

import pytest

from cellweek.errors import ValidationError
from cellweek.plans import (
    features_sql,
    maintenance,
    maintenance_sql,
    predictions,
    predictions_sql,
)
from cellweek.sources.inputs import read_reports, read_table
from cellweek.sources.workspace import Workspace
from tests.support import assert_matches_sql, crash_at_write
from tests.tables import make_amendment, read_rows, report, write_tables


def test_amendment_merge_is_independent_of_batching(
    spark, awkward_data, tmp_path, out_dir
):
    amendments = read_rows(awkward_data, "report_amendments")
    random.Random(9).shuffle(amendments)
    reports = read_rows(awkward_data, "incident_reports")
    for i, batch in enumerate([amendments[:100], amendments[100:], amendments[:100]]):
        batch_dir = write_tables(
            tmp_path / str(i), incident_reports=reports, report_amendments=batch
        )
        merged_df = maintenance.merge_report_amendments(spark, batch_dir, out_dir)
    assert_matches_sql(merged_df, awkward_data, maintenance_sql.AMENDED_REPORTS)

    rejected_rows = (
        Workspace(spark, out_dir).table("refused_amendments").read().collect()
    )
    invalid_ids = {
        row["amendment_id"]
        for row in amendments
        if row["report_no"] is None or row["change_kind"] not in ("upsert", "withdraw")
    }
    assert sorted(row.amendment_id for row in rejected_rows) == sorted(invalid_ids)
    assert {problem.reason for row in rejected_rows for problem in row.problems} == {
        "absent",
        "unknown_kind",
    }


def test_failed_merge_leaves_table_unchanged_and_retry_ignores_stale_upsert(
    spark, tmp_path, out_dir
):
    withdrawal = make_amendment(1, 1, "2024-02-01", "withdraw")
    reports = [report(1), report(2)]
    first_batch_dir = write_tables(
        tmp_path / "1", incident_reports=reports, report_amendments=[withdrawal]
    )
    late_amendments = [
        make_amendment(2, 1, "2024-01-01"),
        make_amendment(3, 2, "2024-01-01"),
    ]
    second_batch_dir = write_tables(tmp_path / "2", report_amendments=late_amendments)
    maintenance.merge_report_amendments(spark, first_batch_dir, out_dir)
    with crash_at_write("current_reports"):
        maintenance.merge_report_amendments(spark, second_batch_dir, out_dir)
    target_table = Workspace(spark, out_dir).table("current_reports")
    assert [row[:2] for row in target_table.read().collect()] == [("report", 2)]
    merged_df = maintenance.merge_report_amendments(spark, second_batch_dir, out_dir)
    assert [row[:2] for row in merged_df.collect()] == [("amendment", 3)]


def test_relabelling_updates_counts_and_threshold_idempotently(
    spark, tmp_path, out_dir
):
    latitudes = ["1.005"] * 2 + ["2.005"] * 3 + ["3.005"]
    reports = [report(i, lat=lat) for i, lat in enumerate(latitudes)]
    amendments = [make_amendment(i, i, "2024-01-01", "withdraw") for i in (2, 3)]
    amendments.append(make_amendment(9, 5, "2024-01-01", lat="4.005"))
    data_dir = write_tables(
        tmp_path, incident_reports=reports, report_amendments=amendments
    )

    changed_rows = maintenance.relabel_after_amendments(
        spark, data_dir, out_dir
    ).collect()
    assert [row.change for row in sorted(changed_rows)] == [
        "relabelled",
        "recounted",
        "vanished",
        "appeared",
    ]
    assert maintenance.relabel_after_amendments(spark, data_dir, out_dir).isEmpty()
    stored_rows = sorted(Workspace(spark, out_dir).table("cell_weeks").read().collect())
    labels = {row.lat_grid: (row.incident_count, row.hotspot) for row in stored_rows}
    assert labels == {1: (2, 1), 2: (1, 0), 4: (1, 0)}

    write_tables(
        data_dir,
        incident_reports=[
            report(20, lat="5.005"),
            report(21, report_no=2, lat="2.005"),
        ],
    )
    (inserted_row,) = maintenance.relabel_after_amendments(
        spark, data_dir, out_dir
    ).collect()
    assert (inserted_row.lat_grid, inserted_row.change) == (5, "appeared")


@pytest.mark.parametrize("table", ["incidents", "profiles", "features"])
def test_retry_after_failed_load_does_not_double_count_reports(
    spark, awkward_data, out_dir, table
):
    with crash_at_write(table, after=1):
        maintenance.refresh_feature_table(spark, awkward_data, out_dir)
    for _ in range(2):
        refreshed_df = maintenance.refresh_feature_table(spark, awkward_data, out_dir)
        assert_matches_sql(
            refreshed_df, awkward_data, maintenance_sql.REFRESHED_FEATURES
        )
    assert len(maintenance.FeatureStore(Workspace(spark, out_dir)).loads()) == 2


def test_incremental_loads_require_only_new_reports(
    spark, awkward_data, tmp_path, out_dir
):
    reports = read_rows(awkward_data, "incident_reports")
    bounds = [datetime.min, datetime(2023, 6, 1), datetime(2024, 1, 20), datetime.max]
    for start, end in zip(bounds, bounds[1:]):
        batch = [row for row in reports if start <= row["received_at"] < end]
        batch_dir = write_tables(tmp_path / str(start.year), incident_reports=batch)
        refreshed_df = maintenance.refresh_feature_table(
            spark, batch_dir, out_dir, load_starts=[]
        )
    assert_matches_sql(
        refreshed_df.drop("change"), awkward_data, features_sql.FEATURE_TABLE
    )


def test_backfilled_reports_with_older_arrival_times_are_loaded(
    spark, awkward_data, tmp_path, out_dir
):
    reports = sorted(
        read_rows(awkward_data, "incident_reports"), key=lambda row: row["received_at"]
    )
    export_dir = write_tables(tmp_path / "export", incident_reports=reports[200:])
    maintenance.refresh_feature_table(spark, export_dir, out_dir)
    backfill_dir = write_tables(tmp_path / "backfill", incident_reports=reports[:50])
    maintenance.FeatureStore(Workspace(spark, out_dir)).apply(
        "by hand", read_reports(spark, backfill_dir)
    )

    write_tables(export_dir, incident_reports=reports[:200])
    refreshed_df = maintenance.refresh_feature_table(spark, export_dir, out_dir)
    assert_matches_sql(
        refreshed_df.drop("change"), awkward_data, features_sql.FEATURE_TABLE
    )


def test_relabelling_detects_corrected_export_of_equal_size(spark, tmp_path, out_dir):
    export_dir = write_tables(
        tmp_path / "export",
        incident_reports=[report(1), report(2)],
        report_amendments=[],
    )
    maintenance.relabel_after_amendments(spark, export_dir, out_dir)
    corrected_dir = write_tables(
        tmp_path / "corrected", incident_reports=[report(1), report(2, lat="0")]
    )
    (old_file,), (new_file,) = (
        Path(path).glob("incident_reports.parquet/*")
        for path in (export_dir, corrected_dir)
    )
    old_file.write_bytes(new_file.read_bytes())
    (change,) = maintenance.relabel_after_amendments(
        spark, export_dir, out_dir
    ).collect()
    assert (change.old_count, change.new_count) == (2, 1)


def test_merge_loads_appended_reports_and_skips_write_when_unchanged(
    spark, awkward_data, tmp_path, out_dir
):
    reports, amendments = (
        read_rows(awkward_data, name)
        for name in ("incident_reports", "report_amendments")
    )
    export_dir = write_tables(
        tmp_path / "export", incident_reports=reports[::2], report_amendments=amendments
    )
    maintenance.merge_report_amendments(spark, export_dir, out_dir)
    write_tables(export_dir, incident_reports=reports[1::2])
    for _ in range(2):
        merged_df = maintenance.merge_report_amendments(spark, export_dir, out_dir)
        assert_matches_sql(merged_df, awkward_data, maintenance_sql.AMENDED_REPORTS)
    assert len(Workspace(spark, out_dir).table("current_reports").writes()) == 2


def test_prediction_log_recovers_from_failure_with_different_batch_bounds(
    spark, awkward_data, out_dir
):
    with crash_at_write("prediction_log", after=1):
        predictions.append_prediction_log(spark, awkward_data, out_dir)
    log_df = predictions.append_prediction_log(
        spark, awkward_data, out_dir, ["2024-02-01", "2024-08-01"]
    )
    assert_matches_sql(log_df, awkward_data, predictions_sql.ACCEPTED_RECORDS)
    rejected_df = Workspace(spark, out_dir).table("refused_predictions").read()
    assert rejected_df.filter("size(problems) > 0").count() + log_df.count() == 600


def test_prediction_log_rejects_records_missing_output_column(
    spark, small_data, out_dir
):
    records_df = read_table(spark, small_data, "prediction_history").drop(
        "prediction_label"
    )
    with pytest.raises(ValidationError, match="prediction_label"):
        predictions.append_records(Workspace(spark, out_dir), records_df)
