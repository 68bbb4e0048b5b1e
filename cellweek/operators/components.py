"""Connected components of cell-weeks, with no limit on component size.

Space and time are partitioned into tiles that overlap by one step, and each tile is labelled within a
task. Only local components that meet in an overlap are then merged, using the large-star/small-star
algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from functools import reduce
from operator import and_, or_

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    sequence,
    struct,
    unix_date,
)

from cellweek.functions.grid import cell_index
from cellweek.functions.kernels import label_lattice_components
from cellweek.operators.frames import explode_variants
from cellweek.operators.joins import lookup_join
from cellweek.sources.scratch import materialize
from cellweek.spec import CELL_WEEK_KEY

# An offset or a tile size, in (weeks, rows, columns).
GridOffset = tuple[int, int, int]

_AXES = ["_t", "_y", "_x"]
_LOCAL_COMPONENT_KEYS = ["_piece_week", "_piece_lat", "_piece_lon"]


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add ``smallest`` to each (node, partner) edge: the minimum of the node and all its neighbors."""
    nodes = edges.groupBy("node").agg(
        least("node", F.min("partner")).alias("smallest"), count("*").alias("count")
    )
    return lookup_join(
        edges,
        nodes.drop("count"),
        ["node"],
        spread_by="partner",
        key_sizes=nodes.drop("smallest"),
    )


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star/small-star round on edges that point from a node to a smaller neighbor."""
    node = col("node")
    neighbor = col("partner")
    min_neighbor = col("smallest")
    symmetric_edges = edges.select(
        explode_variants(
            [{"node": node, "partner": neighbor}, {"node": neighbor, "partner": node}]
        )
    )
    larger_neighbors = _with_min_neighbor(symmetric_edges).where(neighbor > node)
    large_star = larger_neighbors.select(
        neighbor.alias("node"), min_neighbor.alias("partner")
    ).distinct()
    small_star = _with_min_neighbor(materialize(large_star)).select(
        explode_variants(
            {"node": endpoint, "partner": min_neighbor} for endpoint in (node, neighbor)
        )
    )
    return small_star.where(node != neighbor).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every source node points to exactly one neighbor, which has no outgoing edges."""
    endpoints = edges.select(
        explode_variants(
            {"end": col(name), "points": name == "node"} for name in ("node", "partner")
        )
    )
    not_converged = (bool_or("points") & (count("*") > 1)).alias("unsettled")
    return endpoints.groupBy("end").agg(not_converged).where("unsettled").isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's smallest node, given edges with ``partner`` < ``node``."""
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_contract_stars(edges))
    return edges


def _label_tile_components(
    indexed: DataFrame, offsets: list[GridOffset], tile_size: GridOffset
) -> DataFrame:
    """Replicate cell-weeks to every tile that contains them and label their local component in each."""
    tiled = indexed
    in_primary_tile = []
    on_border = []
    for axis, size, axis_offsets in zip(_AXES, tile_size, zip(*offsets)):
        overlap = int(any(axis_offsets))
        primary_tile = floor(col(axis) / size)
        overlap_tile = floor((col(axis) - overlap) / size)
        tiled = tiled.withColumn(
            f"{axis}_tile", explode(sequence(overlap_tile, primary_tile))
        )
        in_primary_tile.append(col(f"{axis}_tile") == primary_tile)
        on_border.append(overlap_tile != primary_tile)

    def label_local_components(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(_AXES, ignore_index=True)
        roots = label_lattice_components(pdf[_AXES].to_numpy(), offsets)
        return pdf.assign(
            **{
                new: pdf[old].to_numpy()[roots]
                for new, old in zip(_LOCAL_COMPONENT_KEYS, CELL_WEEK_KEY)
            }
        )

    schema = tiled.withColumns(
        dict(zip(_LOCAL_COMPONENT_KEYS, map(col, CELL_WEEK_KEY)))
    ).schema
    labelled = tiled.groupBy(*(f"{axis}_tile" for axis in _AXES)).applyInPandas(
        label_local_components, schema
    )
    return labelled.select(
        *indexed.drop(*_AXES).columns,
        struct(
            *(
                col(new).alias(old)
                for new, old in zip(_LOCAL_COMPONENT_KEYS, CELL_WEEK_KEY)
            )
        ).alias("node"),
        reduce(and_, in_primary_tile).alias("_at_home"),
        reduce(or_, on_border).alias("_on_border"),
    )


def with_component_origin(
    cell_weeks: DataFrame, offsets: list[GridOffset], tile_size: GridOffset
) -> DataFrame:
    """Add ``origin``: the smallest cell-week key in each row's connected component.

    Two cell-weeks are adjacent if they differ by one of the ``offsets``. ``tile_size`` bounds per-task memory.
    """
    indices = [
        floor(unix_date("week_start") / 7),
        cell_index("lat_grid"),
        cell_index("lon_grid"),
    ]
    labelled = materialize(
        _label_tile_components(
            cell_weeks.withColumns(dict(zip(_AXES, indices))), offsets, tile_size
        )
    )

    min_node = F.min("node").over(Window.partitionBy(*CELL_WEEK_KEY)).alias("partner")
    edges = (
        labelled.where("_on_border").select("node", min_node).where("node != partner")
    )
    merged = labelled.where("_at_home").join(
        find_connected_components(edges), "node", "left"
    )
    return merged.select(
        *cell_weeks.columns, coalesce("partner", "node").alias("origin")
    )
