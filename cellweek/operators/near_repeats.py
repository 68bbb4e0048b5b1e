"""The Knox table: counts of incident pairs by spatial and temporal distance.

Incident pairs are never enumerated. Incidents that share a location or a day are aggregated into one weighted
point, each point is joined only to points in the bins within its search radius, and the products of their
weights are summed directly. Counts beyond the last limit are derived by subtraction from the totals.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product
from math import comb, degrees, pi, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    radians,
    sequence,
    sort_array,
    struct,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from cellweek.errors import ValidationError
from cellweek.functions.aggregates import total
from cellweek.operators.concentration import filter_valid_incidents
from cellweek.session import run_concurrently
from cellweek.sources.inputs import create_small_dataframe
from cellweek.sources.scratch import materialize

EARTH_RADIUS_METRES = 6_371_000
DISTANCE_LIMITS = (100, 200, 400)
DAY_LIMITS = (7, 14, 28)

# Larger bins are salted into buckets of about this many points, which bounds what a task buffers at once.
POINTS_PER_SALT_BUCKET = 2000

# Each location's days are batched into periods whose length is this multiple of the last day limit.
PERIOD_LENGTH_MULTIPLIER = 12


def _assign_band(
    is_same_point: Column, distance: Column, limits: Sequence[float]
) -> Column:
    """Return 0 for identical points, else the 1-based index of the first limit >= ``distance``, else null."""
    band = when(is_same_point, 0)
    for index, limit in enumerate(limits, 1):
        band = band.when(distance <= limit, index)
    return band


@dataclass(frozen=True)
class _SpatialAxis:
    """Great-circle distance. Bins are sectors of latitude rings, with fewer sectors towards the poles."""

    limits: Sequence[float]
    coordinates = ("lat", "lon")
    box = ("ring", "sector")

    @property
    def _reach(self) -> float:
        """The search radius: the last limit in radians, with a margin for rounding error."""
        return self.limits[-1] / EARTH_RADIUS_METRES * (1 + 1e-6)

    def _ring(self) -> Column:
        return floor(col("lat") / degrees(self._reach))

    def _sectors(self) -> Column:
        return greatest(
            floor(2 * pi * cos((col("ring") + 0.5) * self._reach) / self._reach), lit(1)
        )

    def _sector(self, lon: Column) -> Column:
        return floor((lon + 180) / 360 * self._sectors())

    @staticmethod
    def _on_unit_sphere(points: DataFrame) -> DataFrame:
        lat, lon = radians("lat"), radians("lon")
        return points.withColumns(
            {"x": cos(lat) * cos(lon), "y": cos(lat) * F.sin(lon), "z": F.sin(lat)}
        )

    def at_home(self, points: DataFrame) -> DataFrame:
        with_ring = self._on_unit_sphere(points).withColumn("ring", self._ring())
        return with_ring.withColumn(
            "sector", pmod(self._sector(col("lon")), self._sectors())
        )

    def visiting(self, points: DataFrame) -> DataFrame:
        """Replicate points to nearby bins, skipping rings to the south as pairs are counted from their southern point."""
        with_ring = self._on_unit_sphere(points).withColumn(
            "ring", explode(array(self._ring(), self._ring() + 1))
        )
        cos_lat = cos(radians("lat"))
        lon_delta = when(
            cos_lat > sin(self._reach), F.degrees(asin(sin(self._reach) / cos_lat))
        ).otherwise(180)
        west = self._sector(col("lon") - lon_delta)
        east = self._sector(col("lon") + lon_delta)
        replicated = with_ring.withColumn(
            "sector", explode(sequence(west, least(east, west + self._sectors() - 1)))
        )
        return replicated.withColumn("sector", pmod("sector", self._sectors()))

    def band(self) -> Column:
        # Chord length is monotonic in arc length, and comparing chords avoids per-pair trigonometry.
        squared_chord = expr(
            " + ".join(
                f"(a.{axis} - b.{axis}) * (a.{axis} - b.{axis})" for axis in "xyz"
            )
        )
        limits = [
            (2 * sin(metres / EARTH_RADIUS_METRES / 2)) ** 2 for metres in self.limits
        ]
        return _assign_band(
            expr("a.lat = b.lat AND a.lon = b.lon"), squared_chord, limits
        )


@dataclass(frozen=True)
class _TemporalAxis:
    """Distance in calendar days. Bins are periods sized so that a point's search range spans at most two."""

    limits: Sequence[int]
    coordinates = ("day",)
    box = ("period",)

    def _period(self, offset: int) -> Column:
        return floor((col("day") + offset) / (2 * self.limits[-1] + 1))

    def at_home(self, points: DataFrame) -> DataFrame:
        return points.withColumn("period", self._period(0))

    def visiting(self, points: DataFrame) -> DataFrame:
        max_days = self.limits[-1]
        return points.withColumn(
            "period", explode(sequence(self._period(-max_days), self._period(max_days)))
        )

    def band(self) -> Column:
        return _assign_band(
            expr("a.day = b.day"), expr("abs(a.day - b.day)"), self.limits
        )


def _join_candidate_pairs(
    targets: DataFrame,
    probes: DataFrame,
    bin_keys: Sequence[str],
    coordinates: Sequence[str],
    points_per_slice: int,
) -> DataFrame:
    """Join each probe ``a`` to every target ``b`` in its bin whose coordinates sort at or after its own."""
    bucket_counts = targets.groupBy(*bin_keys).agg(
        ceil(F.count("*") / points_per_slice).alias("slices")
    )
    skewed_bins = materialize(bucket_counts.filter("slices > 1"))
    num_buckets = coalesce("slices", lit(1))
    targets = targets.join(skewed_bins, [*bin_keys], "left").withColumn(
        "slice", pmod(xxhash64(*coordinates), num_buckets)
    )
    probes = probes.join(skewed_bins, [*bin_keys], "left").withColumn(
        "slice", explode(sequence(lit(0), num_buckets - 1))
    )

    order_predicate = "true"
    for name in reversed(coordinates):
        order_predicate = (
            f"a.{name} < b.{name} OR a.{name} = b.{name} AND ({order_predicate})"
        )
    return (
        probes.alias("a")
        .join(targets.alias("b").hint("merge"), [*bin_keys, "slice"])
        .filter(order_predicate)
    )


def _count_pairs_by_band(
    events: DataFrame, axis: _SpatialAxis | _TemporalAxis, points_per_slice: int
) -> Counter:
    """Count the pairs in each band of one axis. A band of None is beyond the last limit."""
    points = materialize(
        events.groupBy(*axis.coordinates).agg(F.sum("weight").alias("weight"))
    )
    candidates = _join_candidate_pairs(
        axis.at_home(points),
        axis.visiting(points),
        axis.box,
        axis.coordinates,
        points_per_slice,
    )
    is_same_point = " AND ".join(f"a.{name} = b.{name}" for name in axis.coordinates)
    pair_count = expr(
        f"if({is_same_point}, a.weight * (a.weight - 1) DIV 2, a.weight * b.weight)"
    )
    return Counter(
        dict(candidates.groupBy(axis.band()).agg(F.sum(pair_count)).collect())
    )


def build_location_timelines(events: DataFrame, max_days: int) -> DataFrame:
    """For each location and ``period``, collect the ``days`` within ``max_days`` of it and their ``weights``.

    The first ``own`` entries fall within the period itself.
    """
    period_length = PERIOD_LENGTH_MULTIPLIER * max_days
    first_period, last_period = (
        floor((col("day") + offset) / period_length) for offset in (-max_days, max_days)
    )
    replicated = events.withColumn(
        "period", explode(sequence(first_period, last_period))
    )
    is_outside_period = floor(col("day") / period_length) != col("period")
    # Repartition first, since map-side aggregation of lists does not reduce the shuffle size.
    timelines = (
        replicated.repartition("lat", "lon", "period")
        .groupBy("lat", "lon", "period")
        .agg(
            sort_array(collect_list(struct(is_outside_period, "day", "weight"))).alias(
                "entries"
            ),
            count_if(~is_outside_period).cast("int").alias("own"),
        )
    )
    return timelines.selectExpr(
        "lat",
        "lon",
        "period",
        "own",
        "entries.day AS days",
        "entries.weight AS weights",
    )


def _count_space_time_pairs(
    events: DataFrame, space: _SpatialAxis, time: _TemporalAxis, points_per_slice: int
) -> Counter:
    """Count the pairs for each combination of distance band and day band.

    Each location is joined to its neighbours once per period, with its days in an array, rather than once per day.
    """
    max_days = time.limits[-1]
    timelines = materialize(build_location_timelines(events, max_days))
    in_period = timelines.filter("own > 0").withColumns(
        {name: F.slice(name, 1, "own") for name in ("days", "weights")}
    )
    candidates = _join_candidate_pairs(
        space.at_home(in_period),
        space.visiting(timelines),
        [*space.box, "period"],
        space.coordinates,
        points_per_slice,
    )
    array_columns = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for side in "ab"
        for name in ("days", "weights")
    ]
    nearby_pairs = candidates.select(space.band().alias("band"), *array_columns).filter(
        "band IS NOT NULL"
    )
    day_pairs = (
        nearby_pairs.select("*", posexplode("a_days").alias("a_at", "a_day"))
        .select("*", posexplode("b_days").alias("b_at", "b_day"))
        .filter(f"b_day - a_day BETWEEN if(band = 0, 0, -{max_days}) AND {max_days}")
        .selectExpr(
            "band",
            "abs(b_day - a_day) AS gap",
            "a_weights[a_at] AS a_weight",
            "b_weights[b_at] AS b_weight",
        )
    )
    pair_count = expr(
        "if(band = 0 AND gap = 0, a_weight * (a_weight - 1) DIV 2, a_weight * b_weight)"
    )
    band_counts = day_pairs.groupBy(
        "band", _assign_band(col("gap") == 0, col("gap"), time.limits)
    ).agg(F.sum(pair_count))
    return Counter({tuple(bands): count for *bands, count in band_counts.collect()})


def _append_remainder(counts: list[int], total_count: int) -> list[int]:
    return [*counts, total_count - sum(counts)]


def compute_near_repeat_risk(
    incidents: DataFrame,
    metres: Sequence[float] = DISTANCE_LIMITS,
    day_limits: Sequence[int] = DAY_LIMITS,
    points_per_slice: int = POINTS_PER_SALT_BUCKET,
) -> DataFrame:
    """Compare exact pair counts per distance band and day band with those expected under independence.

    Band 0 is the same location or date, subsequent bands end at the inclusive limits, and the last is unbounded.
    The counts are 64-bit integers, which is enough for four billion incidents; larger inputs raise an error.
    """
    for limits in (metres, day_limits):
        if not limits or any(lower >= upper for lower, upper in pairwise([0, *limits])):
            raise ValidationError(f"limits must be positive and rising, not {limits}")
    spark = incidents.sparkSession
    space = _SpatialAxis(metres)
    time = _TemporalAxis(day_limits)
    day = unix_date(to_date("occurred_at")).alias("day")
    events = materialize(
        filter_valid_incidents(incidents)
        .groupBy("lat", "lon", day)
        .agg(F.count("*").alias("weight"))
    )
    marginal_jobs = [
        partial(_count_pairs_by_band, events, axis, points_per_slice)
        for axis in (space, time)
    ]
    joint_job = partial(_count_space_time_pairs, events, space, time, points_per_slice)
    spatial_counts, temporal_counts, joint_counts = run_concurrently(
        spark, [*marginal_jobs, joint_job]
    )
    total_pairs = comb(events.agg(total("weight")).first()[0], 2)
    distance_totals = _append_remainder(
        [spatial_counts[band] for band in range(len(metres) + 1)], total_pairs
    )
    day_totals = _append_remainder(
        [temporal_counts[band] for band in range(len(day_limits) + 1)], total_pairs
    )
    knox_table = [
        _append_remainder(
            [
                joint_counts[distance_band, day_band]
                for day_band in range(len(day_limits) + 1)
            ],
            row_total,
        )
        for distance_band, row_total in enumerate(distance_totals[:-1])
    ]
    knox_table.append(
        [
            column_total - sum(nearer_counts)
            for column_total, *nearer_counts in zip(day_totals, *knox_table)
        ]
    )

    rows = []
    for distance_band, day_band in product(
        range(len(distance_totals)), range(len(day_totals))
    ):
        observed = knox_table[distance_band][day_band]
        expected = (
            distance_totals[distance_band] * day_totals[day_band] / max(total_pairs, 1)
        )
        rows.append(
            (
                distance_band,
                day_band,
                observed,
                expected,
                observed / expected if expected else None,
            )
        )
    schema = "distance_band int, day_band int, pairs bigint, expected_pairs double, risk_ratio double"
    return create_small_dataframe(spark, rows, schema)
