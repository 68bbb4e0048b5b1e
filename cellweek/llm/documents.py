"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    lpad,
    regexp_count,
    struct,
    transform,
    translate,
    xxhash64,
)

from cellweek.operators.frames import alias_columns

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in the text, using ASCII whitespace as the delimiter."""
    return regexp_count(text, lit(WORD)).cast("long")


def document_key() -> Column:
    """Return a composite key that identifies documents and sorts them by id (nulls last), then text hash.

    It is never null, so it is safe as a join key. Rows with the same id and text have the same key.
    """
    key = struct(isnull("doc_id"), "doc_id", xxhash64(text_or_empty()))
    # Match the exact type of a key read from Parquet, so joining the two needs no cast or extra shuffle.
    return key.cast("struct<unnumbered: boolean, doc_id: long, text_hash: long>")


def join_to_documents(
    docs: DataFrame, annotations: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join per-document annotations using a shuffle hash join, to avoid sorting or spilling the texts.

    The annotations table grows with the corpus and is never broadcast. Adaptive query execution handles
    skew from heavily duplicated rows.
    """
    return docs.join(annotations.hint("shuffle_hash"), keys, how)


def hex64(value: Column | str) -> Column:
    """Format a 64-bit value as 16 lowercase hexadecimal digits."""
    return translate(lpad(F.hex(value), 16, "0"), "ABCDEF", "abcdef")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark otherwise recomputes it on each use inside an array function."""
    return transform(array(value), body)[0]


def nest_columns(
    rows: DataFrame, *columns: Column | str, **extra_columns: Column
) -> DataFrame:
    """Nest the given columns (default: all) in a ``row`` struct to avoid name collisions with temporary columns."""
    return rows.select(
        struct(*(columns or ["*"])).alias("row"), *alias_columns(extra_columns)
    )


def unnest_columns(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Reverse ``nest_columns``. Each result column replaces the column of the same name, or is appended."""
    remaining = dict(result_columns)
    columns = [
        remaining.pop(name.lower(), col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(*columns, *alias_columns(remaining))
