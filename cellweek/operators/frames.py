"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from cellweek.errors import ValidationError
from cellweek.functions.text import quoted
from cellweek.sources.inputs import create_small_dataframe


def require_columns(table: DataFrame, names: Iterable[str], description: str) -> None:
    """Fail fast with a ``ValidationError`` listing any missing columns."""
    missing_columns = [name for name in names if name not in table.columns]
    if missing_columns:
        raise ValidationError(f"{description} must have the columns {missing_columns}")


def evaluate_once(table: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not recompute expensive columns.

    Spark pushes a filter below a projection by inlining the column's expression into every
    predicate that references it. It cannot do so through a generator, even a single-row one.
    """
    column_list = ", ".join(map(quoted, names))
    return table.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Explode each row into one row per variant; a variant maps output names to columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return inline(array(*structs))


def unpivot_typed_values(table: DataFrame, source_columns: Mapping[str, str]) -> Column:
    """Unpivot mixed-type columns into (column_name, number, text), preserving each type's sort order.

    ``source_columns`` maps each output ``column_name`` to its source column.
    """
    dtypes = dict(table.dtypes)
    return explode_variants(
        {"column_name": name, "number": None, "text": None}
        | {"text" if dtypes[source] == "string" else "number": col(source)}
        for name, source in source_columns.items()
    )


def union_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, tables)


def fill_missing_groups(
    aggregated: DataFrame,
    group_column: str,
    group_values: Sequence[str],
    count_columns: Sequence[str],
) -> DataFrame:
    """Return one row per expected group; missing groups get 0 in ``count_columns`` and null elsewhere."""
    expected_groups = create_small_dataframe(
        aggregated.sparkSession,
        [[value] for value in group_values],
        f"{group_column} string",
    )
    return expected_groups.join(aggregated, group_column, "left").fillna(
        0, list(count_columns)
    )


def scalar_aggregate(table: DataFrame, aggregate: Column) -> Column:
    """Return a whole-table aggregate as a scalar subquery."""
    return table.agg(aggregate).scalar()


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to decide whether to broadcast a table."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
