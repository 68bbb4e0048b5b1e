"""Tests that compare job output with hand-calculated results on a synthetic two-cell dataset.

The 75th percentile of the weekly counts is 4, so the north cell is a hotspot in its first, second and last weeks.
"""

from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from cellweek.operators.drift import feature_drift
from cellweek.plans import features, hotspots, predictions, spatial, trends
from cellweek.spec import FeatureSpec
from tests.support import assert_same_rows
from tests.tables import make_prediction_record, report, make_request, write_tables

WEEKS = [date(2023, 3, 6) + timedelta(weeks=week) for week in range(5)]
NORTH, SOUTH = (34.1, -117.7), (33.0, -117.7)
COUNTS = {"34.105": [4, 5, 0, 1, 4], "33.005": [1, 1, 2, 3, 1]}


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    incidents = [
        (lat, week)
        for lat, counts in COUNTS.items()
        for week, n in zip(WEEKS, counts)
        for _ in range(n)
    ]
    reports = [report(i, week, lat=lat) for i, (lat, week) in enumerate(incidents)]
    # In the north cell's first week, one report arrives ten days after the week starts and two duplicate a report_no.
    reports[0]["received_at"] = datetime(2023, 3, 16)
    reports[2]["report_no"] = reports[3]["report_no"] = 1
    return write_tables(tmp_path_factory.mktemp("town"), incident_reports=reports)


def test_transitions(spark, town):
    transitions = [
        ("hot", "hot", 1, 1 / 2),
        ("hot", "quiet", 1, 1 / 2),
        ("quiet", "active", 1, 1.0),
    ]
    transitions += [("active", "hot", 1, 1 / 5), ("active", "active", 4, 4 / 5)]
    assert_same_rows(
        trends.hotspot_transitions(spark, town).collect(),
        [(2023, *row) for row in transitions],
    )


def test_surges(spark, town):
    expected = [(WEEKS[4], *NORTH, 4, 0.5, 2 * (sqrt(4.375) - sqrt(0.875)), 1)]
    assert_same_rows(
        trends.cell_week_surges(spark, town, weeks=2, min_score=1).collect(), expected
    )


def test_50_percent_patrol_coverage_always_selects_north_cell(spark, town):
    expected = [
        (2023, 50, 4, 22, 10, 10 / 22, 20 / 22),
        (2023, 100, 8, 22, 17, 17 / 22, 17 / 22),
    ]
    assert_same_rows(
        trends.patrol_hit_rates(spark, town, [50, 100]).collect(), expected
    )


def test_label_maturity(spark, town):
    expected = [
        (2023, 0, 21 / 22, 3, 2, 2 / 3),
        (2023, 3, 21 / 22, 3, 2, 2 / 3),
        (2023, 4, 1.0, 3, 3, 1.0),
    ]
    assert_same_rows(trends.label_maturity(spark, town, [0, 3, 4]).collect(), expected)


def test_streaks(spark, town):
    expected = [
        (*NORTH, WEEKS[0], WEEKS[1], 2, 9, 5, False),
        (*NORTH, WEEKS[4], WEEKS[4], 1, 4, 4, True),
    ]
    assert_same_rows(spatial.hotspot_streaks(spark, town).collect(), expected)


def test_deduplication_reduces_one_count_and_lowers_threshold_to_three(spark, town):
    expected = [(WEEKS[0], *NORTH, 4, 1, 2, 0), (WEEKS[3], *SOUTH, 3, 0, 3, 1)]
    assert_same_rows(hotspots.repeat_report_impact(spark, town).collect(), expected)


def test_request_history(spark, town):
    requests = [
        make_request(1, submitted_at=datetime(2023, 3, 12, 23, 59)),
        make_request(2, submitted_at=datetime(2023, 3, 27)),
        make_request(3),
        make_request(4, lat_grid="34.105"),
        make_request(5, lat_grid="north"),
    ]
    write_tables(town, form_requests=[*requests, requests[2]])
    assert sorted(features.request_history_lookup(spark, town).collect()) == [
        (1, WEEKS[0], *NORTH, *[None] * 6),
        (2, WEEKS[3], *NORTH, WEEKS[1], 5, 4, None, 9, 9),
        (3, date(2024, 2, 26), *NORTH, WEEKS[4], 4, 1, 5, 14, 14),
        (4, date(2024, 2, 26), 34.105, -117.7, *[None] * 6),
    ]


def test_prediction_outcomes_and_histogram(spark, town):
    history = [
        make_prediction_record(
            1, predicted_at="2023-03-06 00:00:00", probability="0.9"
        ),
        make_prediction_record(
            2, predicted_at="2023-03-12 23:59:59", probability="0.2", prediction=0
        ),
        make_prediction_record(
            3, predicted_at="2023-03-08 12:00:00", probability="0.6", lat_grid="33"
        ),
        make_prediction_record(
            4, predicted_at="2023-03-21 12:00:00", probability="0.1", prediction=0
        ),
        make_prediction_record(
            5, predicted_at="2023-03-21 12:00:00", probability="2.1"
        ),
        make_prediction_record(6, probability="0.6"),
    ]
    write_tables(town, prediction_history=history)
    expected_outcomes = [
        (WEEKS[0], 3, 3, 0, 1, 1, 1, (0.01 + 0.64 + 0.36) / 3),
        (WEEKS[2], 1, 0, 1, 0, 0, 0, 0.01),
    ]
    assert_same_rows(
        predictions.prediction_outcomes(spark, town).collect(), expected_outcomes
    )
    expected_bins = [
        (1, 0.098, 0.6, 4),
        (2, 0.6, 1.1, 1),
        (3, 1.1, 1.6, 0),
        (4, 1.6, 2.1, 1),
    ]
    assert_same_rows(
        predictions.probability_histogram(spark, town, bins=4).collect(), expected_bins
    )


def test_drift(spark):
    rows = [("train", 1, "a"), ("train", 2, "a"), ("train", 3, "a"), ("train", 10, "b")]
    df = spark.createDataFrame(
        [*rows, ("test", 3, "a"), ("test", 10, "A")],
        "split string, size int, kind string",
    )
    drift_df = feature_drift(df, FeatureSpec(("size", "kind"), ("kind",)))
    assert_same_rows(
        drift_df.collect(),
        [("size", "numeric", 4, 2, 0.5), ("kind", "categorical", 2, 2, 0.5)],
    )
