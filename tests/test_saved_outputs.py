"""Tests for the side outputs that jobs persist. All reports and predictions built here are synthetic."""

import csv
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from cellweek.errors import ValidationError
from cellweek.plans import (
    drift,
    exploration,
    features,
    predictions,
    profiling,
    training,
)
from cellweek.sources.workspace import Workspace
from tests.tables import make_prediction_record, report, write_tables


def read_saved_rows(spark, out_dir, table_name):
    return sorted(
        map(tuple, Workspace(spark, out_dir).table(table_name).read().collect())
    )


@pytest.fixture
def seven_weeks(tmp_path):
    """Write reports for one cell around New Year 2024. Weeks 4-5 are train, 6-7 are test, and 5 and 7 are hotspots."""
    weeks = [
        (1, "OLD"),
        (1, "OLD"),
        (2, "OLD"),
        (1, "THEFT"),
        (4, "ARSON"),
        (1, "NEW"),
        (9, "NEW"),
    ]
    events = [
        (date(2023, 11, 28) + timedelta(weeks=i), name)
        for i, (n, name) in enumerate(weeks)
        for _ in range(n)
    ]
    reports = [report(i, day, category=name) for i, (day, name) in enumerate(events)]
    return write_tables(tmp_path / "data", incident_reports=reports, form_choices=[])


def test_raw_profile_saves_four_side_tables(spark, tmp_path, out_dir):
    reports = [report(i, f"2023-03-0{i}", victim_age=str(10 * i)) for i in range(1, 5)]
    reports += [
        reports[3] | {"row_id": 5},
        report(6, date_occ="soon"),
        report(7, date_occ="NA"),
    ]
    profiling.inspect_raw_reports(
        spark, write_tables(tmp_path, incident_reports=reports[::-1]), out_dir
    )
    assert [
        row[0] for row in read_saved_rows(spark, out_dir, "raw_profile/first_rows")
    ] == [1, 2, 3, 4, 5]
    assert read_saved_rows(spark, out_dir, "raw_profile/duplicates") == [(7, 6, 1, 1)]
    assert read_saved_rows(spark, out_dir, "raw_profile/dates") == [
        (7, 2, 1, datetime(2023, 3, 1), datetime(2023, 3, 4))
    ]
    numeric_stats = {
        name: stats
        for name, *stats in read_saved_rows(spark, out_dir, "raw_profile/numbers")
    }
    assert numeric_stats.keys() == set(profiling.NUMERIC_FIELDS)
    assert numeric_stats["victim_age"] == pytest.approx(
        [5, 28, 170**0.5, 10, 20, 30, 40, 40]
    )


def test_exploration_saves_two_maps_and_summary(spark, tmp_path, out_dir):
    reports = [
        report(1, category="ARSON"),
        report(2),
        report(3),
        report(4, "2023-03-09"),
        report(5, lat="35.005"),
    ]
    exploration.exploration_report(
        spark, write_tables(tmp_path, incident_reports=reports), out_dir
    )
    week_1 = date(2023, 2, 27)
    week_2 = date(2023, 3, 6)
    hotspot = (34.1, -117.7, 2, 1, 4, week_1, week_2)
    non_hotspot = (35.0, -117.7, 1, 0, 1, week_1, week_1)
    assert read_saved_rows(spark, out_dir, "exploration/active_cells") == [
        hotspot,
        non_hotspot,
    ]
    assert read_saved_rows(spark, out_dir, "exploration/hotspot_cells") == [hotspot]
    assert Workspace(spark, out_dir).document("exploration").read() == {
        **{"cell_weeks": 3, "threshold": 2, "hotspots": 1, "non_hotspots": 2},
        **{
            "hotspot_pct": pytest.approx(33.33, abs=0.005),
            "cells": 2,
            "weeks": 2,
            "area_names": 1,
        },
        **{
            "peak_category": "THEFT",
            "peak_day_of_week": "Wednesday",
            "peak_hour": "17",
            "peak_year": "2023",
        },
    }


def test_form_choices_contain_only_training_values(spark, seven_weeks, out_dir):
    drift.category_vocabulary(spark, seven_weeks, out_dir)
    expected = {
        "area_name": ["Quillmarket"],
        "category": ["ARSON", "THEFT"],
        "premise": ["CORNER SHOP"],
    }
    assert Workspace(spark, out_dir).document("form_choices").read() == expected
    with pytest.raises(ValidationError, match="over 3 values"):
        drift.category_vocabulary(spark, seven_weeks, max_choices=3)


def test_encoder_saves_input_columns_and_split_shapes(spark, seven_weeks, out_dir):
    training.fit_feature_encoder(spark, seven_weeks, out_dir)
    workspace = Workspace(spark, out_dir)
    assert workspace.document("model_inputs").read() == {
        "numeric": "year month hour area lat_grid lon_grid lag_1 lag_2 lag_3 rolling_4 total_previous".split(),
        "categorical": [
            "day_of_week",
            "area_name",
            "dominant_category",
            "dominant_premise",
        ],
    }
    split_summary = {"shape": [2, 11 + 5], "hotspots": 1, "non_hotspots": 1}
    assert workspace.document("encoding").read() == {
        "train": split_summary,
        "test": split_summary,
    }


def test_forecast_threshold_is_computed_from_training_weeks(
    spark, seven_weeks, out_dir
):
    features.forecast_feature_table(spark, seven_weeks, out_dir)
    assert Workspace(spark, out_dir).document("forecast_threshold").read() == {
        "threshold": 2
    }


@pytest.mark.parametrize(
    "name, length", [("forest_importances", None), ("forest_top_importances", 20)]
)
def test_csv_exports_list_feature_importances_in_descending_order(
    trained, forest, name, length
):
    (path,) = Path(trained.export(name).latest().path).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        exported = [
            (row["feature"], float(row["importance"])) for row in csv.DictReader(file)
        ]
    importances = zip(
        (feature for feature, _ in forest.encoder.layout),
        forest.classifier.featureImportances.toArray(),
    )
    assert (
        exported == sorted(importances, key=lambda pair: (-pair[1], pair[0]))[:length]
    )


def test_dashboard_saves_four_panels(spark, tmp_path, out_dir):
    history = [
        make_prediction_record(1, probability="1"),
        make_prediction_record(
            2, probability="0", prediction=0, prediction_label=None, lat_grid="0"
        ),
        make_prediction_record(
            3, probability="high", predicted_at="2024-03-07 00:00:00", lon_grid="west"
        ),
    ]
    predictions.history_dashboard(
        spark, write_tables(tmp_path, prediction_history=history), out_dir
    )
    assert read_saved_rows(spark, out_dir, "dashboard/headline") == [(3, 2, 1, 2, 0.5)]
    assert [
        row[-1] for row in read_saved_rows(spark, out_dir, "dashboard/histogram")
    ] == [1, *[0] * 8, 1]
    assert read_saved_rows(spark, out_dir, "dashboard/trend") == [
        (date(2024, 3, 5), 2),
        (date(2024, 3, 7), 1),
    ]
    assert read_saved_rows(spark, out_dir, "dashboard/map") == [
        (1, 34.1, -117.7, "HOTSPOT"),
        (2, 0, -117.7, "UNKNOWN"),
    ]
