"""Tests that an incremental refresh limits per-task memory use and matches a full rebuild."""

import re
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from cellweek.operators import features
from cellweek.plans import maintenance, maintenance_sql
from cellweek.sources.inputs import read_reports
from cellweek.sources.workspace import PARTITION_BY_MONTH, Workspace
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    plans_run,
    settings,
)
from tests.tables import report, write_tables

LATE_ARRIVAL = {"received_at": datetime(2024, 8, 1)}


def week(offset):
    return date(2023, 1, 2) + timedelta(weeks=offset)


@pytest.fixture
def odd_reports(tmp_path):
    """Write synthetic reports with duplicate and null IDs, null strings, invalid rows and one skewed week."""
    rows = [report(i, week(i)) for i in range(8)]
    rows += [report(10, week(4), category=None, premise=None)] * 6
    rows += [report(11, week(4), category="ARSON", **LATE_ARRIVAL)] * 6
    rows += [
        report(None, week(5), **LATE_ARRIVAL),
        report(12, lat=None),
        report(13, date_occ=None, **LATE_ARRIVAL),
    ]
    return write_tables(tmp_path / "data", incident_reports=rows)


def test_unskewed_load_avoids_partial_mode_aggregate(spark, odd_reports):
    with plans_run(spark) as plans:
        refreshed_df = maintenance.refresh_feature_table(spark, odd_reports)
    assert not any("partial_mode" in plan for plan in plans)
    assert_matches_sql(refreshed_df, odd_reports, maintenance_sql.REFRESHED_FEATURES)


def test_cell_week_skewed_across_two_loads_uses_partial_mode_aggregate(
    spark, odd_reports
):
    skew_threshold_patch = patch.object(
        features, "CROWDED_REPORTS", 10 / features.CROWD_SAMPLE
    )
    with skew_threshold_patch, patch.object(
        maintenance, "CROWD_SAMPLE", 1.0
    ), plans_run(spark) as plans:
        refreshed_df = maintenance.refresh_feature_table(spark, odd_reports)
    assert sum("partial_mode" in plan for plan in plans) == 1
    assert_matches_sql(refreshed_df, odd_reports, maintenance_sql.REFRESHED_FEATURES)


def test_all_processed_report_ids_are_recorded_without_shuffle_or_sort(
    spark, odd_reports, out_dir
):
    with plans_run(spark) as plans:
        maintenance.refresh_feature_table(spark, odd_reports, out_dir)
    write_plans = [
        plan for plan in plans if re.search(r"Arguments: file:\S*/_part=none,", plan)
    ]
    assert len(write_plans) == 2 and not any(
        "Exchange" in plan or "Sort" in plan for plan in write_plans
    )

    store = maintenance.FeatureStore(Workspace(spark, out_dir))
    raw_df = read_reports(spark, odd_reports)
    processed_ids_df = store.incidents.read().filter("week_start IS NULL")
    assert_same_rows(
        processed_ids_df.select("row_id").collect(), raw_df.select("row_id").collect()
    )
    assert [row.row_id for row in store.unseen(raw_df).collect()] == [None]


def test_processed_id_file_statistics_show_all_null_week_start(
    spark, odd_reports, out_dir
):
    maintenance.refresh_feature_table(spark, odd_reports, out_dir, load_starts=[])
    (file,) = Path(out_dir).glob(
        "tables/feature_store/incidents/*/_part=none/*.parquet"
    )
    footer = pq.read_metadata(file)
    week_column = footer.row_group(0).column(footer.schema.names.index("week_start"))
    assert week_column.statistics.null_count == footer.num_rows


@pytest.mark.parametrize("part", [PARTITION_BY_MONTH, None])
def test_keyed_and_keyless_rows_are_appended_atomically(spark, out_dir, part):
    table = Workspace(spark, out_dir).table("rows", ["week_start"], part)
    df = spark.sql("SELECT date'2023-01-02' AS week_start, 1L AS id")
    with pytest.raises(Exception, match="made-up crash"):
        table.append(
            df,
            "first",
            keyless=spark.sql("SELECT bigint(raise_error('made-up crash')) AS id"),
        )
    assert not table.exists()
    for _ in range(2):
        table.append(df, "first", keyless=spark.range(2))
    assert_same_rows(table.read().collect(), [(week(0), 1), (None, 0), (None, 1)])


def test_change_detection_prunes_columns_to_keys_counts_and_label(spark, odd_reports):
    with plans_run(spark) as plans:
        maintenance.refresh_feature_table(spark, odd_reports)
    schemas = re.findall(
        r"ReadSchema: struct<.*lon_grid:double,(.*)>", "\n".join(plans)
    )
    assert "total_previous:bigint,incident_count:bigint,hotspot:int" in schemas


def test_threshold_change_from_late_data_relabels_earlier_weeks_and_unchanged_cells(
    spark, tmp_path
):
    rows = [report(i, week(i % 8), lat=f"{1 + i // 8}.005") for i in range(16)]
    rows += [report(20 + i, week(i), lat="1.005", **LATE_ARRIVAL) for i in range(6, 8)]
    rows += [report(30 + i, week(i + 1), lat="3.005") for i in range(3)]
    rows += [report(40 + i, week(i % 3), lat="4.005", **LATE_ARRIVAL) for i in range(6)]
    rows += [report(50 + i, week(0), lat="3.005", **LATE_ARRIVAL) for i in range(2)]
    data_dir = write_tables(tmp_path, incident_reports=rows)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        refreshed_df = maintenance.refresh_feature_table(spark, data_dir)
    assert_matches_sql(refreshed_df, data_dir, maintenance_sql.REFRESHED_FEATURES)
    changes = {
        (row.lat_grid, row.hotspot, row.change) for row in refreshed_df.collect()
    }
    assert changes == {
        (1, 0, "updated"),
        (1, 1, "updated"),
        (2, 0, "updated"),
        (3, 0, "inserted"),
    }
