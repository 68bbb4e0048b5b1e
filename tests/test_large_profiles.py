"""Tests for profiling skewed data with many small cell-weeks and a few very large ones."""

from unittest.mock import patch

import pytest

from cellweek.operators import features
from cellweek.plans import derived
from cellweek.plans import features as feature_jobs


@pytest.fixture
def placed(spark):
    """Return synthetic incidents with ties and nulls, half of them in a single cell-week."""
    return spark.range(4000).selectExpr(
        "id AS row_id",
        "if(id % 202 = 1, NULL, date'2023-01-02') AS week_start",
        "double(id % 2 * (id % 701 + 1)) AS lat_grid",
        "0D AS lon_grid",
        *(
            f"nullif(pmod(hash(id, '{name}'), 4), 0) AS {name}"
            for name in ("year", "month", "hour", "area")
        ),
        *(
            f"get(array('b', 'É', 'B'), pmod(hash(id, '{name}'), 4)) AS {name}"
            for name in ("day_of_week", "area_name", "category", "premise")
        ),
    )


def uses_partial_mode_aggregate(df):
    return "partial_mode" in df._jdf.queryExecution().executedPlan().toString()


def test_skew_handling_does_not_change_profiles(placed):
    with patch.object(features, "CROWDED_REPORTS", 1000):
        detected_keys = features.find_skewed_cell_weeks(placed.sample(0.1, 1), 0.1)
    assert len(detected_keys) == 1
    expected = sorted(features.build_cell_week_profiles(placed).collect(), key=str)
    for skewed_keys in ([], detected_keys):
        profiles_df = features.build_cell_week_profiles(placed, crowded=skewed_keys)
        assert uses_partial_mode_aggregate(profiles_df) == bool(skewed_keys)
        assert sorted(profiles_df.collect(), key=str) == expected


def test_unskewed_raw_reports_avoid_partial_mode_aggregate(spark, awkward_data):
    with patch.object(derived, "materialize", lambda df: df):
        assert not uses_partial_mode_aggregate(derived.profiles(spark, awkward_data))


def test_unskewed_labelled_table_avoids_partial_mode_aggregate(placed):
    labelled_df = placed.selectExpr(
        "* EXCEPT (week_start)",
        "'2023-01-02/2023-01-08' AS week",
        "3L AS incident_count",
        "1 AS hotspot",
    )
    with patch.object(
        feature_jobs, "materialize", wraps=feature_jobs.materialize
    ) as materialize_spy:
        assert feature_jobs.build_profiles_from_labelled(labelled_df, []).count() == 702
    assert not uses_partial_mode_aggregate(materialize_spy.call_args.args[0])


def test_reports_are_sorted_by_hash_first_and_signed_zeros_group_together(placed):
    signed_zeros_df = placed.selectExpr(
        "* EXCEPT (lon_grid)", "(row_id % 3 - 1) * 0D AS lon_grid"
    )
    profiles_df = features.build_cell_week_profiles(signed_zeros_df, crowded=[])
    assert "Sort [_hash" in profiles_df._jdf.queryExecution().executedPlan().toString()
    assert set(profiles_df.collect()) == set(
        features.build_cell_week_profiles(placed).collect()
    )
