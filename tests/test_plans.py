"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from cellweek.plans import (
    checks,
    derived,
    evaluation,
    exploration,
    features,
    hotspots,
    predictions,
)
from cellweek.sources.workspace import Workspace
from tests.support import get_executed_plan, plans_run


def get_final_plan(df):
    """Return the executed plan without the initial plans printed by adaptive query execution (AQE)."""
    final_lines, initial_plan_indent = [], None
    for line in get_executed_plan(df).splitlines():
        indent = len(line) - len(line.lstrip(" :"))
        if initial_plan_indent is None or indent <= initial_plan_indent:
            initial_plan_indent = indent if "== Initial Plan ==" in line else None
            final_lines.append(line)
    return "\n".join(final_lines)


def test_cleaning_avoids_shuffles_python_udfs_and_regex_filters(spark, small_data):
    plan = get_final_plan(derived.incidents(spark, small_data))
    assert "Exchange" not in plan and "Python" not in plan
    assert not any("RLIKE" in line for line in plan.splitlines() if " Filter " in line)


@pytest.mark.parametrize(
    "job",
    [hotspots.label_hotspots, hotspots.class_balance, exploration.cell_activity_map],
)
def test_counts_and_threshold_share_one_column_pruned_scan(spark, small_data, job):
    plan = get_final_plan(job(spark, small_data))
    assert "ReusedExchange" in plan and "Join" not in plan
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "date_occ:string,lat:string,lon:string"
    ]


def test_all_history_features_share_one_window(spark, small_data):
    assert (
        get_final_plan(derived.load_features(spark, small_data)).count("Window [") == 1
    )


def test_gap_filling_and_history_features_share_one_shuffle(spark, small_data):
    assert (
        get_final_plan(features.calendar_history(spark, small_data)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_invalid_score_filters_are_pushed_down(spark, small_data):
    assert "PushedFilters: [IsNotNull(probability), In(actual" in get_final_plan(
        evaluation.confusion_matrix(spark, small_data)
    )


def test_roc_auc_avoids_single_partition_sort(spark, small_data):
    plan = get_final_plan(evaluation.roc_auc(spark, small_data))
    assert "rangepartitioning" in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "job",
    [
        checks.check_importances,
        checks.check_prediction_records,
        predictions.prediction_map_points,
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, small_data, job):
    assert "Exchange" not in get_final_plan(job(spark, small_data))


def test_saved_labelled_table_is_read_once(spark, small_data, out_dir):
    hotspots.label_incidents(spark, small_data, out_dir)
    with plans_run(spark) as plans:
        features.build_feature_table(spark, small_data, out_dir)
    assert (
        sum(
            bool(re.search(r"Location: .*/labelled_incidents/", plan)) for plan in plans
        )
        == 1
    )
    assert Workspace(spark, out_dir).table("features").read().count() > 0


def test_snapshots_are_sorted_once_for_both_outputs(spark, small_data):
    with plans_run(spark) as plans:
        features.build_snapshot_table(spark, small_data)
    assert sum("Arguments: rangepartitioning" in plan for plan in plans) == 1


def test_history_csv_export_has_no_intermediate_writes(spark, small_data):
    with plans_run(spark) as plans:
        predictions.export_history_csv(spark, small_data).collect()
    assert sum("InsertIntoHadoopFsRelationCommand" in plan for plan in plans) == 1
