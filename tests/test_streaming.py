"""Tests that streaming jobs match batch results despite out-of-order input, crashes and restarts."""

import random
from pathlib import Path

import pytest

from cellweek.errors import ValidationError
from cellweek.plans.ingest_sql import CLEAN_INCIDENTS
from cellweek.sources.inputs import read_reports
from cellweek.sources.workspace import Workspace
from cellweek.streaming import predictions, reports
from tests.exact_jobs import EXACT_JOBS
from tests.support import assert_matches_sql, crash_at_write
from tests.tables import read_rows, report, write_tables

# Each entry is (streaming job, source table, target table where a write failure is injected).
STREAMS = [
    (reports.stream_clean_incidents, "incident_reports", "rejected_reports"),
    (reports.stream_cell_week_counts, "incident_reports", "cell_weeks"),
    (reports.stream_hotspot_alerts, "incident_reports", "alerts"),
    (reports.stream_latest_cell_history, "incident_reports", "cell_history"),
    (reports.stream_latest_cell_history, "incident_reports", "weekly_counts"),
    (predictions.stream_session_dashboard, "prediction_history", "sessions"),
]


@pytest.mark.parametrize(
    "stream, source, target", STREAMS, ids=[target for *_, target in STREAMS]
)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, awkward_data, tmp_path, out_dir, stream, source, target
):
    rows = read_rows(awkward_data, source)
    random.Random(10).shuffle(rows)
    input_dir = write_tables(tmp_path / "inbox", **{source: rows[0::4]})
    stream(spark, input_dir, out_dir)

    write_tables(input_dir, **{source: rows[1::4]})
    with crash_at_write(target):
        stream(spark, input_dir, out_dir)
    write_tables(input_dir, **{source: rows[2::4]})
    with crash_at_write(target, after=1, once_written=True):
        stream(spark, input_dir, out_dir)

    write_tables(input_dir, **{source: rows[3::4]})
    assert_matches_sql(
        stream(spark, input_dir, out_dir), awkward_data, EXACT_JOBS[stream]
    )


def test_streaming_clean_table_matches_batch(spark, awkward_data, out_dir):
    reports.stream_clean_incidents(spark, awkward_data, out_dir)
    clean_df = Workspace(spark, out_dir).table("live/clean_incidents").read()
    assert_matches_sql(clean_df.drop("received_at"), awkward_data, CLEAN_INCIDENTS)


def test_alert_fires_at_threshold_and_is_updated_by_late_data(spark, tmp_path, out_dir):
    def ingest_and_get_alerts(new_reports):
        input_dir = write_tables(tmp_path / "inbox", incident_reports=new_reports)
        alerts = reports.stream_hotspot_alerts(spark, input_dir, out_dir).collect()
        return [(row.trigger_row_id, row.in_time) for row in alerts]

    assert ingest_and_get_alerts([report(i, "2023-03-01") for i in range(5)]) == []
    assert ingest_and_get_alerts([report(5, "2023-03-05")]) == [(5, False)]
    assert ingest_and_get_alerts([report(6, "2023-02-27")]) == [(4, True)]


@pytest.mark.parametrize(
    "stream", [reports.stream_hotspot_alerts, reports.stream_latest_cell_history]
)
def test_batch_with_late_report_skips_unaffected_month_partitions(
    spark, tmp_path, out_dir, stream
):
    monthly_reports = [report(month, f"2023-{month:02d}-15") for month in range(1, 7)]
    stream(
        spark,
        write_tables(tmp_path / "inbox", incident_reports=monthly_reports),
        out_dir,
    )
    unaffected_files = list(
        Path(out_dir).glob("tables/live/*/*/_part=2023-0[2-5]/*.parquet")
    )
    for file in unaffected_files:
        file.write_text("made-up damage")
    input_dir = write_tables(
        tmp_path / "inbox",
        incident_reports=[report(7, "2023-01-15"), report(8, "2023-06-15")],
    )
    stream(spark, input_dir, out_dir).collect()
    assert len(unaffected_files) == 4


def test_count_batch_writes_about_one_file_per_month(spark, small_data, out_dir):
    reports.stream_cell_week_counts(spark, small_data, out_dir)
    files = list(Path(out_dir).glob("tables/live/cell_weeks/*/_part=*/*.parquet"))
    month_dirs = {file.parent for file in files}
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert num_tasks < len(month_dirs) <= len(files) < len(month_dirs) + num_tasks


def test_counts_skewed_to_one_week_are_written_by_all_tasks(spark, tmp_path, out_dir):
    input_dir = write_tables(
        tmp_path / "inbox",
        incident_reports=[report(i, lat=f"{i}.005") for i in range(80)],
    )
    reports.stream_cell_week_counts(spark, input_dir, out_dir)
    files = list(Path(out_dir).glob("tables/live/cell_weeks/*/_part=2023-02/*.parquet"))
    assert len(files) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_counts_ignore_batches_without_valid_reports_and_include_duplicates(
    spark, tmp_path, out_dir
):
    def ingest_and_get_counts(new_reports):
        input_dir = write_tables(tmp_path / "inbox", incident_reports=new_reports)
        return [
            row[3:]
            for row in reports.stream_cell_week_counts(
                spark, input_dir, out_dir
            ).collect()
        ]

    invalid_reports = [report(1, lat=None), report(2, date_occ=None)]
    assert ingest_and_get_counts(invalid_reports) == []
    assert ingest_and_get_counts([report(3, category=None)] * 3) == [(3, "Unknown", 0)]
    assert ingest_and_get_counts(invalid_reports) == [(3, "Unknown", 0)]
    assert ingest_and_get_counts([report(None)] * 3) == [(6, "THEFT", 1)]


def test_stream_rejects_files_with_missing_column(spark, small_data, tmp_path):
    read_reports(spark, small_data).drop("lat").write.parquet(
        str(tmp_path / "incident_reports.parquet")
    )
    with pytest.raises(ValidationError, match="lat"):
        reports.stream_cell_week_counts(spark, str(tmp_path))
