"""Tests that future data does not leak into the features of earlier rows."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from cellweek.operators.features import KEY_AND_INPUT_COLUMNS
from cellweek.plans import features, training
from tests.support import assert_same_rows
from tests.tables import read_rows, report, write_tables

SURGE_WEEK = date(2024, 2, 5)


@pytest.fixture(scope="module")
def before_and_after_a_surge(awkward_data, tmp_path_factory):
    """Return the edge-case dataset and a copy with enough extra reports in one test week to shift the threshold."""
    surge_reports = [
        report(
            1000 + i,
            SURGE_WEEK,
            lat=f"{34.104 + i % 400 / 100:.3f}",
            category="NEW OFFENCE",
        )
        for i in range(12_000)
    ]
    reports = read_rows(awkward_data, "incident_reports") + surge_reports
    return awkward_data, write_tables(
        tmp_path_factory.mktemp("surge"), incident_reports=reports
    )


def test_future_data_changes_earlier_labels_but_not_features(
    spark, before_and_after_a_surge
):
    before_df, after_df = (
        features.build_feature_table(spark, data_dir).filter(
            col("week_start") < SURGE_WEEK
        )
        for data_dir in before_and_after_a_surge
    )
    assert_same_rows(
        after_df.select(*KEY_AND_INPUT_COLUMNS).collect(),
        before_df.select(*KEY_AND_INPUT_COLUMNS).collect(),
    )
    assert (
        after_df.filter("hotspot = 1").count() < before_df.filter("hotspot = 1").count()
    )


def test_forecast_rows_have_no_same_week_or_test_period_leakage(
    spark, before_and_after_a_surge
):
    forecast_dfs = [
        features.forecast_feature_table(spark, data_dir)
        for data_dir in before_and_after_a_surge
    ]
    assert_same_rows(*(df.filter("split = 'train'").collect() for df in forecast_dfs))
    is_surge_week = col("week_start") == SURGE_WEEK
    assert_same_rows(
        *(
            df.filter(is_surge_week).select(*KEY_AND_INPUT_COLUMNS).collect()
            for df in forecast_dfs
        )
    )


def test_encoder_fit_ignores_test_rows(spark, before_and_after_a_surge):
    before_df, after_df = (
        training.fit_feature_encoder(spark, data_dir)
        for data_dir in before_and_after_a_surge
    )
    assert_same_rows(after_df.collect(), before_df.collect())
