"""Tests for density maps, hotspot clusters and near repeats against hand-computed and brute-force results."""

import random
from datetime import date, datetime, timedelta
from math import comb, pi, sqrt

import numpy as np
import pytest

from cellweek.errors import ValidationError
from cellweek.operators import concentration, near_repeats
from cellweek.plans import derived, spatial
from cellweek.sources.inputs import create_small_dataframe
from tests.support import CLUSTER_LIKE_SETTINGS, assert_same_rows, settings

NOON = datetime(2023, 12, 1, 12)


def incidents(spark, rows):
    rows_with_year = [(time, time.year, lat, lon) for time, lat, lon in rows]
    return create_small_dataframe(
        spark,
        rows_with_year,
        "occurred_at timestamp_ntz, year int, lat double, lon double",
    )


def reference_knox_table(rows, metres=(100, 200, 400), days=(7, 14, 28)):
    valid_rows = [
        (time.toordinal(), lat, lon)
        for time, lat, lon in rows
        if time and abs(lat) <= 90 and abs(lon) <= 180
    ]
    day, lat, lon = np.array(valid_rows).T
    i, j = np.triu_indices(len(valid_rows), 1)
    lat_rad = np.radians(lat)
    lon_rad = np.radians(lon)
    lon_term = (
        np.cos(lat_rad[i])
        * np.cos(lat_rad[j])
        * np.sin((lon_rad[i] - lon_rad[j]) / 2) ** 2
    )
    haversine = np.minimum(np.sin((lat_rad[i] - lat_rad[j]) / 2) ** 2 + lon_term, 1)
    distance_bands = 1 + np.searchsorted(
        metres, 2 * 6_371_000 * np.arcsin(np.sqrt(haversine))
    )
    distance_bands[(lat[i] == lat[j]) & (lon[i] == lon[j])] = 0
    observed = np.zeros((len(metres) + 2, len(days) + 2), int)
    np.add.at(
        observed, (distance_bands, np.searchsorted([0, *days], abs(day[i] - day[j]))), 1
    )
    expected = np.outer(observed.sum(1), observed.sum(0)) / comb(len(valid_rows), 2)
    return [
        (
            *bands,
            int(count),
            float(expected[bands]),
            float(count / expected[bands]) if expected[bands] else None,
        )
        for bands, count in np.ndenumerate(observed)
    ]


def test_near_repeats_match_brute_force(spark, small_data):
    rows = (
        derived.incidents(spark, small_data)
        .select("occurred_at", "lat", "lon")
        .collect()
    )
    assert_same_rows(
        spatial.near_repeat_risk(spark, small_data).collect(),
        reference_knox_table(rows),
    )


@pytest.mark.parametrize("limits", [((100, 200, 400), (7, 14, 28)), ((250,), (1, 3))])
def test_near_repeats_handle_poles_antimeridian_and_dense_cells(spark, limits):
    rng = random.Random(3)

    def jitter(centre):
        return centre + rng.uniform(-0.008, 0.008)

    locations = [(34.1, -117.7)] * 200 + [
        (90.0, 5.0),
        (90.0, -60.0),
        (10.0, 180.0),
        (10.0, -180.0),
        (91.0, 1.0),
    ]
    for _ in range(150):
        locations += [
            (jitter(34.1), jitter(-117.7)),
            (jitter(0), jitter(0)),
            (jitter(10), jitter(rng.choice([-180, 180]))),
        ]
        locations += [
            (jitter(pole), rng.uniform(-180, 180)) for pole in (-89.995, 89.995)
        ]
    rows = [
        (NOON + timedelta(hours=rng.randrange(24 * 130)), *location)
        for location in locations
    ]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        actual = near_repeats.compute_near_repeat_risk(
            incidents(spark, rows), *limits, points_per_slice=4
        ).collect()
    assert_same_rows(actual, reference_knox_table(rows, *limits))


def test_near_repeats_return_all_bands_for_empty_input(spark):
    rows = near_repeats.compute_near_repeat_risk(incidents(spark, [])).collect()
    assert len(rows) == 25 and {row[2:] for row in rows} == {(0, 0.0, None)}


def test_near_repeat_limits_must_be_increasing(spark):
    with pytest.raises(ValidationError, match="rising"):
        near_repeats.compute_near_repeat_risk(incidents(spark, []), metres=(200, 100))


def test_density_map_applies_kernel_strictly_within_bandwidth(spark):
    points = concentration.density_map(
        incidents(spark, [(NOON, 34.1, -117.7)] * 2 + [(NOON, 95.0, 1.0)])
    ).collect()
    density = {(row.point_lat, row.point_lon): row.density for row in points}
    assert density[34.1, -117.7] == pytest.approx(2 * 3 / pi)
    assert density[34.105, -117.7] == pytest.approx(2 * 3 / pi * 0.75**2)
    assert (34.11, -117.7) not in density and {
        row.nearby_reports for row in points
    } == {2}
    assert sum(density.values()) == pytest.approx(2 * 16, rel=0.01)


def test_adjacent_hotspot_cells_form_significant_cluster(spark):
    rows = [
        (date(2023, 1, 2), 34.0, round(10 + step / 100, 2), int(4 <= step <= 6))
        for step in range(12)
    ]
    schema = "week_start date, lat_grid double, lon_grid double, hotspot int"
    cell_weeks_df = create_small_dataframe(
        spark, [*rows, (date(2024, 1, 1), 34.0, 10.0, 0)], schema
    )
    actual = {
        (row.year, row.lon_grid): row[3:]
        for row in concentration.hotspot_significance(cell_weeks_df).collect()
    }
    assert len(actual) == 24
    assert actual[2023, 10.05] == (1, 3, 3, pytest.approx(sqrt(11)), "hot")
    assert actual[2023, 10.0] == (0, 2, 0, pytest.approx(-sqrt(11 / 15)), "none")
    assert actual[2024, 10.05] == (0, 3, 0, None, "none")


def test_location_timelines_group_days_into_overlapping_periods(spark):
    events_df = spark.range(-100, 900).selectExpr(
        "34D AS lat", "-118D AS lon", "int(id) AS day", "id + 101 AS weight"
    )
    timelines = near_repeats.build_location_timelines(events_df, 28).collect()
    assert len(timelines) == 4
    assert sorted(
        day for timeline in timelines for day in timeline.days[: timeline.own]
    ) == list(range(-100, 900))
    for timeline in timelines:
        period_days = timeline.days[: timeline.own]
        assert sorted(timeline.days) == list(
            range(max(min(period_days) - 28, -100), min(max(period_days) + 29, 900))
        )
        assert timeline.weights == [day + 101 for day in timeline.days]
