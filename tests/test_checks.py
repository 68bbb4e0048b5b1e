"""Tests for the strict and lenient modes of the data quality checks."""

import logging
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from cellweek.errors import ValidationError
from cellweek.operators import checks as operators
from cellweek.plans import checks, derived
from cellweek.spec import MODEL_FEATURES
from tests.tables import make_prediction_record, report, make_request, write_tables

ROW_CHECKS = [
    checks.check_requests,
    checks.check_prediction_records,
    checks.check_importances,
    checks.check_leakage,
]


@pytest.fixture
def sound_data(tmp_path):
    return write_tables(
        tmp_path,
        form_requests=[
            make_request(1),
            make_request(2, hour="23.0", lag_1=str(2**63 - 1), area_name=None),
        ],
        prediction_history=[
            make_prediction_record(1, probability="0"),
            make_prediction_record(2, probability="1", prediction_label=""),
        ],
        importance_lines=[
            {
                "line_id": 1,
                "forest_id": 1,
                "feature": "cat__x_hotspot",
                "importance": "-2",
            }
        ],
        incident_reports=[report(1, "2020-12-28"), report(2, "2021-01-01", lat="35")],
    )


@pytest.mark.parametrize("check", [*ROW_CHECKS, checks.check_feature_table])
def test_strict_mode_reports_violation_count_and_examples(spark, awkward_data, check):
    violation_count = check(spark, awkward_data).count()
    with pytest.raises(ValidationError, match=f"^{violation_count} .* for example"):
        check(spark, awkward_data, strict=True)


@pytest.mark.parametrize("check", ROW_CHECKS)
def test_valid_rows_pass_strict_mode(spark, sound_data, check):
    assert check(spark, sound_data, strict=True).isEmpty()


def test_model_features_pass_feature_table_check(spark, awkward_data):
    features_df = derived.load_features(spark, awkward_data).select(
        *MODEL_FEATURES.names
    )
    assert operators.check_feature_table(features_df).isEmpty()


def test_split_allows_week_spanning_year_boundary(spark, sound_data):
    results = checks.check_split(spark, sound_data, [2021], strict=True).collect()
    assert {(row.last_train_week, row.first_test_week) for row in results} == {
        (date(2020, 12, 28),) * 2
    }


def test_late_arriving_data_fails_split_order_check(spark, awkward_data):
    with pytest.raises(ValidationError, match="'basis': 'received'"):
        checks.check_split(spark, awkward_data, strict=True)


def test_rejects_split_that_drops_rows(spark):
    df = spark.createDataFrame([(date(2024, 1, 1), None)], "week_start date, year int")
    with pytest.raises(ValidationError, match="lose rows"):
        operators.require_valid_splits(
            operators.check_split(df, {"occurred": col("year")}, [2024]), 1
        )


def test_detects_inconsistent_cell_weeks(spark):
    monday = date(2024, 1, 1)
    rows = [(monday, 1.0, 2, 0)] * 2 + [
        (monday, 2.0, 2, 0),
        (monday, 2.0, 2, 1),
        (None, 2.0, None, None),
    ]
    rows += [(monday, 3.0, 1, 0), (monday, 3.0, 5, 0), (monday, 3.0, 5, 0)]
    schema = "week_start date, lat_grid double, incident_count long, hotspot int"
    labelled_df = spark.createDataFrame(rows, schema)
    violations = operators.check_group_consistency(
        labelled_df.withColumn("lon_grid", lit(0.0))
    ).collect()
    assert [(row.lat_grid, *row[3:]) for row in sorted(violations)] == [
        (2.0, 2, 1, 2, 2, 2),
        (3.0, 3, 2, 1, 1, 5),
    ]


def test_unparseable_week_labels_raise_or_are_dropped(spark, awkward_data, caplog):
    invalid_rows = (
        checks.parse_week_start(spark, awkward_data)
        .filter("week_start IS NULL")
        .collect()
    )
    with pytest.raises(
        ValidationError, match=f"^{len(invalid_rows)} week labels"
    ) as exc_info:
        checks.parse_week_start(spark, awkward_data, on_error="raise")
    assert str(exc_info.value).count("'week_label'") == 5

    with caplog.at_level(logging.WARNING, "cellweek"):
        valid_rows = checks.parse_week_start(
            spark, awkward_data, on_error="drop"
        ).collect()
    assert valid_rows and all(row.week_start for row in valid_rows)
    assert f"dropped {sum(row.row_count for row in invalid_rows)} rows" in caplog.text
