"""Tests that sketch estimates match exact results within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, rand, when

from cellweek.operators import sketches
from cellweek.plans import profiling
from cellweek.plans.hotspots_sql import DATED_INCIDENTS
from cellweek.plans.ingest_sql import CLEAN_INCIDENTS
from cellweek.plans.values_sql import CELL_WEEK_KEY, parse_number
from tests.support import fetch_sql_rows


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_percentiles(spark, data):
    estimates = profiling.approx_describe_numeric(spark, data).collect()
    assert len(estimates) == 35
    for name, percentile, count, estimate in estimates:
        rows = fetch_sql_rows(
            data,
            f"SELECT {parse_number(name)} AS v FROM incident_reports WHERE v IS NOT NULL",
        )
        values = np.ravel(rows)
        assert count == len(values) and (estimate is None) == (count == 0)
        if count:
            assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
            assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_distinct_counts(spark, data):
    exact_rows = fetch_sql_rows(
        data,
        f"""SELECT coalesce(year::VARCHAR, 'all'), count(*), count(DISTINCT report_no),
            count(DISTINCT (d.lat, d.lon)), count(DISTINCT ({CELL_WEEK_KEY}))
        FROM ({DATED_INCIDENTS}) d JOIN incident_reports USING (row_id) GROUP BY ROLLUP (year)""",
    )
    estimates = profiling.approx_distinct_counts(spark, data).collect()
    for estimated, expected in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def assert_within_bounds(approx_rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {(row.lat, row.lon): row.estimated_reports for row in approx_rows}
    assert {row.total_reports for row in approx_rows} <= {total}
    assert {
        location for location, count in exact_counts.items() if count >= 0.0005 * total
    } <= estimates.keys()
    for location, estimate in estimates.items():
        assert (
            exact_counts[location] >= 0.0004 * total
            and abs(estimate - exact_counts[location]) <= 0.0001 * total
        )


def test_frequent_locations(spark, data):
    exact_rows = fetch_sql_rows(
        data, f"SELECT lat, lon, count(*) FROM ({CLEAN_INCIDENTS}) GROUP BY ALL"
    )
    approx_rows = profiling.approx_busiest_locations(spark, data).collect()
    assert_within_bounds(approx_rows, {row[:2]: row[2] for row in exact_rows})


def test_frequent_locations_when_sketch_capacity_is_exceeded(spark):
    location = when(rand(1) < 0.3, floor(F.pow(rand(2), 3) * 2000)).otherwise(
        col("id") + 2000
    )
    incidents_df = spark.range(600_000, numPartitions=4).withColumns(
        {"lat": location / 7, "lon": lit(-1e-5)}
    )
    exact_counts = {
        row[:2]: row[2] for row in incidents_df.groupBy("lat", "lon").count().collect()
    }
    approx_rows = sketches.approx_frequent_locations(incidents_df).collect()
    assert len(approx_rows) > 20
    assert_within_bounds(approx_rows, exact_counts)
