"""Tests that jobs never use stale outputs from upstream stages."""

import pytest

from cellweek.plans import (
    features,
    features_sql,
    hotspots,
    ingest,
    stages,
    training,
    training_sql,
)
from cellweek.sources.workspace import Workspace
from tests.support import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.tables import read_rows, write_tables


@pytest.fixture
def export(awkward_data, tmp_path):
    return write_tables(
        tmp_path / "export",
        incident_reports=read_rows(awkward_data, "incident_reports")[::2],
    )


@pytest.fixture
def grow(awkward_data, export):
    return lambda: write_tables(
        export, incident_reports=read_rows(awkward_data, "incident_reports")[1::2]
    )


def test_cleaning_rerun_leaves_no_stale_feature_rows(
    spark, awkward_data, export, out_dir
):
    hotspots.label_incidents(spark, export, out_dir)
    ingest.clean_incidents(spark, awkward_data, out_dir)
    features_df = features.build_feature_table(spark, "no raw data needed", out_dir)
    assert_matches_sql(features_df, awkward_data, features_sql.FEATURE_TABLE)


def test_rebuilt_stage_preserves_settings(spark, export, grow, out_dir):
    hotspots.label_incidents(spark, export, out_dir, cell_size=0.02, quantile=0.5)
    grow()
    features_df = features.build_feature_table(spark, export, out_dir)
    expected_df = hotspots.label_hotspots(
        spark, export, cell_size=0.02, quantile=0.5
    ).drop("threshold")
    assert (
        set()
        < set(features_df.select(*expected_df.columns).collect())
        <= set(expected_df.collect())
    )


def test_encoder_is_refit_only_when_source_data_changes(
    spark, awkward_data, export, grow, out_dir
):
    training.fit_feature_encoder(spark, export, out_dir)
    grow()
    first_run, second_run = (
        training.encode_features(spark, export, out_dir).collect() for _ in range(2)
    )
    assert_same_rows(first_run, training.encode_features(spark, awkward_data).collect())
    assert_same_rows(first_run, second_run)
    assert len(Workspace(spark, out_dir).document("encoder").writes()) == 2


def test_full_pipeline_reruns_on_new_data(spark, awkward_data, export, grow, out_dir):
    stages.run_all_stages(spark, export, out_dir)
    grow()
    counts = {
        row.stage: row.row_count
        for row in stages.run_all_stages(spark, export, out_dir).collect()
    }
    assert counts["build_feature_table"] == len(
        fetch_sql_rows(awkward_data, features_sql.FEATURE_TABLE)
    )
    assert counts["forest_feature_importances"] == len(
        fetch_sql_rows(awkward_data, training_sql.ENCODED_FEATURES)
    )
    assert len(Workspace(spark, out_dir).model("random_forest").writes()) == 2
