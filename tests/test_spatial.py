"""Tests for regions and episodes against a reference flood fill, using small tiles so components span many tiles."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import pytest

from cellweek.operators import spatial
from cellweek.operators.components import find_connected_components
from tests.support import CLUSTER_LIKE_SETTINGS, assert_same_rows, settings

SCHEMA = "week_start date, lat_grid double, lon_grid double, incident_count long, hotspot int"
NEIGHBOUR_OFFSETS = [(0, *offset) for offset in product((-1, 0, 1), repeat=2)]


def key(point):
    week, row, column = point
    return date(1969, 12, 22) + timedelta(weeks=week), row / 100, column / 100


def flood_fill(points, offsets):
    unvisited = set(points)
    while unvisited:
        component = [unvisited.pop()]
        for point in component:
            neighbours = {
                tuple(map(sum, zip(point, offset))) for offset in offsets
            } & unvisited
            unvisited -= neighbours
            component += neighbours
        yield component


@pytest.fixture(scope="module")
def counts():
    """Return incident counts for random hotspot cells around zero on every axis, plus one long serpentine chain."""
    rng = random.Random(5)
    scattered = [
        point
        for point in product(range(6), range(-8, 8), range(-8, 8))
        if rng.random() < 0.2
    ]
    chain = [(9, row, column) for row in (0, 2, 4) for column in range(25)] + [
        (9, 1, 25),
        (9, 3, -1),
    ]
    return {point: rng.randint(1, 3) for point in scattered + chain}


@pytest.fixture
def cell_weeks(spark, counts):
    non_hotspots = [(*key((9, 1, 5)), 1, 0)]
    return spark.createDataFrame(
        [(*key(point), count, 1) for point, count in counts.items()] + non_hotspots,
        SCHEMA,
    )


def test_regions(cell_weeks, counts):
    expected = [
        (
            *key(point),
            *key(min(component))[1:],
            len(component),
            sum(map(counts.get, component)),
        )
        for component in flood_fill(counts, NEIGHBOUR_OFFSETS)
        for point in component
    ]
    assert_same_rows(
        spatial.find_hotspot_regions(cell_weeks, tile=(2, 3, 3)).collect(), expected
    )


def test_episodes(spark, cell_weeks, counts):
    expected = []
    for component in flood_fill(counts, [*NEIGHBOUR_OFFSETS, (1, 0, 0), (-1, 0, 0)]):
        weekly_counts = Counter()
        for point in sorted(component):
            weekly_counts[key(point)[0]] += counts[point]
        sizes = (
            len(component),
            len({point[1:] for point in component}),
            weekly_counts.total(),
        )
        expected.append(
            (
                *key(min(component)),
                max(weekly_counts),
                *sizes,
                max(weekly_counts, key=weekly_counts.get),
            )
        )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert_same_rows(
            spatial.find_hotspot_episodes(cell_weeks, tile=(2, 4, 4)).collect(),
            expected,
        )


def test_cell_with_extreme_coordinate_has_no_neighbours(spark):
    rows = [(date(2024, 1, day), 1e300, 1.0, 2, 1) for day in (1, 8)]
    cell_weeks = spark.createDataFrame(rows, SCHEMA)
    assert [
        row.region_cells for row in spatial.find_hotspot_regions(cell_weeks).collect()
    ] == [1, 1]
    assert [
        row.cell_weeks for row in spatial.find_hotspot_episodes(cell_weeks).collect()
    ] == [2]
    assert [
        row.active_neighbours
        for row in spatial.add_neighbour_history(cell_weeks).collect()
    ] == [0, 0]


def test_connected_components_labels_long_shuffled_chain_with_min_node(spark):
    chain = random.Random(6).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges_df = spark.createDataFrame(edges, "node int, partner int")
    assert sorted(map(tuple, find_connected_components(edges_df).collect())) == [
        (node, 0) for node in range(1, 300)
    ]
