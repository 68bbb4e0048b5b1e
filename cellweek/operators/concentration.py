"""Spatial concentration of incidents: kernel density and Gi* as alternatives to fixed cells and percentiles."""

from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from cellweek.errors import ValidationError
from cellweek.functions.grid import cell_index
from cellweek.operators.frames import explode_variants, scalar_aggregate
from cellweek.sources.scratch import materialize
from cellweek.spec import CELL_KEY

UNITS_PER_DEGREE = 10_000

# A tile contains at most 250,000 distinct locations, regardless of the number of reports.
TILE_UNITS = 500


def filter_valid_incidents(incidents: DataFrame) -> DataFrame:
    """Keep incidents with a non-null timestamp and in-range coordinates."""
    return incidents.filter(
        "occurred_at IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
    )


def density_map(
    incidents: DataFrame, radius: int = 100, spacing: int = 25
) -> DataFrame:
    """Compute yearly quartic kernel density on a grid of points, in reports per square of side ``radius``.

    ``radius`` and ``spacing`` are planar distances in ten-thousandths of a degree. Only points with a report
    strictly within the radius are returned. Reports are pre-aggregated so each location is exploded once,
    then repartitioned by tile so contributions to a point are partially aggregated before the shuffle.
    """
    if radius < 1 or spacing < 1:
        raise ValidationError(
            f"radius and spacing must be positive, not {radius} and {spacing}"
        )

    def to_units(degrees: str) -> Column:
        return floor(col(degrees) * UNITS_PER_DEGREE + 0.5)

    def explode_grid_points(axis: str) -> Column:
        first, last = (
            floor((col(axis) + offset) / spacing) * spacing
            for offset in (-radius, radius)
        )
        return explode(sequence(first, last, lit(spacing).cast("long")))

    counts = (
        filter_valid_incidents(incidents)
        .groupBy("year", to_units("lat").alias("y"), to_units("lon").alias("x"))
        .count()
    )
    tiled = counts.repartition(
        "year", floor(col("y") / TILE_UNITS), floor(col("x") / TILE_UNITS)
    )
    exploded = tiled.withColumn("point_y", explode_grid_points("y")).withColumn(
        "point_x", explode_grid_points("x")
    )
    dy = col("point_y") - col("y")
    dx = col("point_x") - col("x")
    # Sums of integer values are order-independent, so normalize the kernel only after aggregating.
    kernel_term = (radius**2 - dy * dy - dx * dx).cast("double")
    points = exploded.filter(kernel_term > 0).groupBy("year", "point_y", "point_x")
    sums = points.agg(
        F.sum("count").alias("nearby_reports"),
        F.sum(kernel_term * kernel_term * col("count")).alias("mass"),
    )
    return sums.select(
        "year",
        (col("point_y") / UNITS_PER_DEGREE).alias("point_lat"),
        (col("point_x") / UNITS_PER_DEGREE).alias("point_lon"),
        "nearby_reports",
        (col("mass") * (3 / pi / radius**4)).alias("density"),
    )


def hot_weeks_per_year(cell_weeks: DataFrame) -> DataFrame:
    """Count hotspot weeks for every cell and every ``week_start`` year in the data, filling gaps with 0."""
    year = F.year("week_start")
    counts = cell_weeks.groupBy(*CELL_KEY, year.alias("year")).agg(
        F.sum("hotspot").alias("hot_weeks")
    )
    cells = counts.groupBy(*CELL_KEY).agg(
        map_from_entries(collect_list(struct("year", "hot_weeks"))).alias("hot")
    )
    with_years = cells.withColumn(
        "years", scalar_aggregate(cell_weeks, collect_set(year))
    )
    return with_years.withColumn("year", explode("years")).select(
        "year", *CELL_KEY, zeroifnull(try_element_at("hot", "year")).alias("hot_weeks")
    )


def hotspot_significance(cell_weeks: DataFrame, critical_z: float = 1.96) -> DataFrame:
    """Compute the yearly Getis-Ord Gi* statistic of hotspot weeks over each cell's 3x3 neighborhood.

    Only cells present in the input count as neighbors. The z-score is null if the year has zero
    variance across cells, or if the neighborhood covers every cell.
    """
    grid = materialize(
        hot_weeks_per_year(cell_weeks).withColumns(
            {"row": cell_index("lat_grid"), "column": cell_index("lon_grid")}
        )
    )
    neighborhood = explode_variants(
        {"row": col("row") + dy, "column": col("column") + dx}
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
    )
    join_keys = ["year", "row", "column"]
    local_stats = (
        grid.select("year", "hot_weeks", neighborhood)
        .groupBy(*join_keys)
        .agg(
            F.count("*").cast("int").alias("local_cells"),
            F.sum("hot_weeks").alias("local_hot_weeks"),
        )
    )
    # ``spread`` is the standard deviation times the number of cells, computed from exact decimal sums.
    count, total, sum_sq = (
        expr(f"CAST(sum({term}) AS decimal(18, 0))") for term in ("1", "h", "h * h")
    )
    yearly_stats = (
        grid.select("year", col("hot_weeks").alias("h"))
        .groupBy("year")
        .agg(
            F.count("*").alias("n"),
            F.sum("h").alias("sum"),
            sqrt(count * sum_sq - total * total).alias("spread"),
        )
    )
    n, w = col("n"), col("local_cells")
    numerator = n * col("local_hot_weeks") - w * col("sum")
    z_score = try_divide(
        numerator, col("spread") * sqrt(try_divide(w * (n - w), n - 1))
    )
    cluster = (
        when(z_score >= critical_z, "hot")
        .when(z_score <= -critical_z, "cold")
        .otherwise("none")
    )
    # Safe to broadcast: there is at most one row per four-digit year.
    joined = grid.join(local_stats, join_keys).join(broadcast(yearly_stats), "year")
    metrics = [
        "hot_weeks",
        "local_cells",
        "local_hot_weeks",
        z_score.alias("z_score"),
        cluster.alias("cluster"),
    ]
    return joined.select("year", *CELL_KEY, *metrics)
