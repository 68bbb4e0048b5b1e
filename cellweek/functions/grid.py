"""Expressions for the square spatial grid used to aggregate reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint, shiftright, when, xxhash64

from cellweek.functions.text import quoted
from cellweek.spec import CELL_SIZE

# Doubles at or above this magnitude have no fractional part.
_MAX_EXACT_INDEX = 2**52


def cell_corner(coord_col: str, cell_size: float = CELL_SIZE) -> Column:
    """Snap a coordinate to the south or west edge of its grid cell, rounded to four decimals.

    Floating-point division puts 34.05 in cell 34.04. Snapping is therefore not idempotent and must
    never be applied to an already snapped coordinate.
    """
    size_sql = f"{float(cell_size)}D"
    scaled = f"{quoted(coord_col)} / {size_sql}"
    return expr(
        f"if(abs({scaled}) < {_MAX_EXACT_INDEX}, rint(floor({scaled}) * {size_sql} * 1e4) / 1e4, {scaled} * {size_sql})"
    )


def cell_index(corner_col: str, cell_size: float = CELL_SIZE) -> Column:
    """Return the integer grid index of a cell corner along its axis.

    Out-of-range coordinates too large for doubles to distinguish adjacent cells are hashed instead,
    so they match themselves but have no neighbors.
    """
    scaled = col(corner_col) / cell_size
    hashed_index = shiftright(xxhash64(corner_col), 12)
    return when(
        F.abs(scaled) < _MAX_EXACT_INDEX / 4, rint(scaled).cast("long")
    ).otherwise(hashed_index)
