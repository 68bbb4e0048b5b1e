"""Hotspot analysis across neighbouring cells and consecutive weeks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    isnotnull,
    row_number,
    struct,
    unix_date,
    when,
)

from cellweek.functions.aggregates import max_by_weight
from cellweek.functions.grid import cell_index
from cellweek.operators.components import GridOffset, with_component_origin
from cellweek.operators.frames import explode_variants, scalar_aggregate
from cellweek.operators.history import cell_window
from cellweek.operators.joins import lookup_join
from cellweek.sources.scratch import materialize
from cellweek.spec import CELL_KEY, CELL_WEEK_KEY

# Offsets in (weeks, rows, columns). Edges are undirected, so only half of the directions are needed.
NEIGHBOUR_OFFSETS = [(0, 0, 1), (0, 1, -1), (0, 1, 0), (0, 1, 1)]
NEXT_WEEK_OFFSET = (1, 0, 0)

# Each tile holds at most about a million cell-weeks. Regions never span weeks, so their tiles cover fewer weeks.
REGION_TILE_SHAPE = (16, 256, 256)
EPISODE_TILE_SHAPE = (512, 48, 48)


def add_neighbour_history(cell_weeks: DataFrame) -> DataFrame:
    """Add the previous week's statistics for the eight neighbouring cells to each cell-week."""
    indexed = cell_weeks.withColumns(
        {"row": cell_index("lat_grid"), "column": cell_index("lon_grid")}
    )
    offsets = explode_variants(
        {"up": dy, "right": dx} for dy in (-1, 0, 1) for dx in (-1, 0, 1) if dy or dx
    )
    neighbour_stats = (
        indexed.select("*", offsets)
        .groupBy(
            date_add("week_start", 7).alias("week_start"),
            (col("row") + col("up")).alias("row"),
            (col("column") + col("right")).alias("column"),
        )
        .agg(
            count("*").cast("int").alias("active_neighbours"),
            F.sum("hotspot").cast("int").alias("hot_neighbours"),
            F.sum("incident_count").alias("neighbour_incidents"),
        )
    )
    stat_columns = ["active_neighbours", "hot_neighbours", "neighbour_incidents"]
    joined = indexed.join(
        neighbour_stats, ["week_start", "row", "column"], "left"
    ).fillna(0, stat_columns)
    return joined.select(*CELL_WEEK_KEY, "incident_count", "hotspot", *stat_columns)


def _filter_hotspots(cell_weeks: DataFrame) -> DataFrame:
    return cell_weeks.filter("hotspot = 1").select(*CELL_WEEK_KEY, "incident_count")


def find_hotspot_streaks(cell_weeks: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive hotspot weeks in a cell."""
    # Gaps and islands: within a streak, the week and row number advance together, so their difference is constant.
    streak_id = unix_date("week_start") - 7 * row_number().over(cell_window())
    streaks = (
        _filter_hotspots(cell_weeks)
        .withColumn("run", streak_id)
        .groupBy(*CELL_KEY, "run")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            count("*").cast("int").alias("weeks"),
            F.sum("incident_count").alias("incidents"),
            F.max("incident_count").alias("peak_count"),
        )
    )
    is_ongoing = col("last_week") == scalar_aggregate(cell_weeks, F.max("week_start"))
    return streaks.drop("run").withColumn("ongoing", is_ongoing)


def find_hotspot_regions(
    cell_weeks: DataFrame, tile: GridOffset = REGION_TILE_SHAPE
) -> DataFrame:
    """Label each hotspot cell-week with its connected region's minimum cell key, size and incident count."""
    members = materialize(
        with_component_origin(_filter_hotspots(cell_weeks), NEIGHBOUR_OFFSETS, tile)
    )
    regions = members.groupBy("origin").agg(
        count("*").alias("region_cells"),
        F.sum("incident_count").alias("region_incidents"),
    )
    return lookup_join(
        members.withColumn("cell", struct(*CELL_KEY)),
        regions,
        ["origin"],
        spread_by="cell",
        key_sizes=regions.select("origin", col("region_cells").alias("count")),
    ).select(
        *CELL_WEEK_KEY,
        col("origin.lat_grid").alias("region_lat"),
        col("origin.lon_grid").alias("region_lon"),
        "region_cells",
        "region_incidents",
    )


def find_hotspot_episodes(
    cell_weeks: DataFrame, tile: GridOffset = EPISODE_TILE_SHAPE
) -> DataFrame:
    """Return one row per connected component of hotspot cell-weeks that are adjacent in space or time."""
    members = with_component_origin(
        _filter_hotspots(cell_weeks), [*NEIGHBOUR_OFFSETS, NEXT_WEEK_OFFSET], tile
    )
    subtotals = members.groupingSets(
        [["origin", "week_start"], ["origin", *CELL_KEY]], "origin", *CELL_WEEK_KEY
    ).agg(count("*").alias("cell_weeks"), F.sum("incident_count").alias("incidents"))
    is_week_subtotal = isnotnull("week_start")
    episodes = subtotals.groupBy(
        col("origin.week_start").alias("first_week"),
        col("origin.lat_grid").alias("origin_lat"),
        col("origin.lon_grid").alias("origin_lon"),
    )
    return episodes.agg(
        F.max("week_start").alias("last_week"),
        F.sum(when(is_week_subtotal, col("cell_weeks"))).alias("cell_weeks"),
        count_if(~is_week_subtotal).alias("cells"),
        F.sum(when(is_week_subtotal, col("incidents"))).alias("incidents"),
        max_by_weight("week_start", "incidents").alias("peak_week"),
    )
