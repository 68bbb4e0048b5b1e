"""Deduplicate passages across the corpus by matching sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    flatten,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cellweek.errors import ValidationError
from cellweek.llm.documents import (
    WORD,
    nest_columns,
    document_key,
    join_to_documents,
    let,
    text_or_empty,
    unnest_columns,
)
from cellweek.operators.joins import lookup_join
from cellweek.sources.scratch import materialize

WINDOW_LINES = 3


def _slice_lines(lines: Column, start: Column, end: Column) -> Column:
    """Return ``lines[start:end]``. Inside an array function, ``slice`` would copy all the lines on every call."""
    indices = when(start < end, sequence(start, end - 1)).otherwise(array())
    return transform(indices, lambda index: get(lines, index))


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per non-blank window, with its document key, start line and 128-bit hash."""

    def hash_window(window: Column, start: Column) -> Column:
        return struct(
            start.alias("line"),
            xxhash64(window).alias("high"),
            xxhash64(lit(width), window).alias("low"),
            exists(window, lambda text: text.rlike(WORD)).alias("has_word"),
        )

    def build_windows(lines: Column) -> Column:
        starts = when(size(lines) >= width, sequence(lit(0), size(lines) - width))
        return transform(
            starts,
            lambda start: hash_window(_slice_lines(lines, start, start + width), start),
        )

    # Compute the key first: in the same select as the generator, it would rehash the text for every window.
    keyed = docs.select(document_key().alias("key"), "text")
    windows = keyed.select(
        "key", inline(let(split(text_or_empty(), "\n"), build_windows))
    )
    return windows.filter("has_word").drop("has_word")


def _merge_windows(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows into (start, end) spans, given their sorted start lines."""
    first_starts = F.filter(
        starts, lambda line, i: coalesce(line > get(starts, i - 1) + width, lit(True))
    )
    last_starts = F.filter(
        starts, lambda line, i: coalesce(get(starts, i + 1) > line + width, lit(True))
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(first.alias("start"), (last + width).alias("end")),
    )


def _find_repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """For each document key, return the line ``spans`` covered by windows that also occur earlier."""
    windows = materialize(
        _hash_line_windows(docs, width).withColumn("salt", spark_partition_id())
    )
    position = struct("key", "line")
    window_stats = windows.groupBy("high", "low").agg(
        F.min(position).alias("first"), count("*").alias("count")
    )
    repeated = materialize(window_stats.filter("count > 1"))
    matched = lookup_join(
        windows,
        repeated.drop("count"),
        ["high", "low"],
        "inner",
        spread_by="salt",
        key_sizes=repeated,
    )
    duplicates_by_doc = matched.filter(position != col("first")).groupBy("key")
    starts = duplicates_by_doc.agg(sort_array(collect_set("line")).alias("starts"))
    spans = let(col("starts"), lambda start_lines: _merge_windows(start_lines, width))
    return materialize(starts.select("key", spans.alias("spans")))


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by any span."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size(lines))
    return flatten(
        zip_with(starts, ends, lambda start, end: _slice_lines(lines, start, end))
    )


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove every line covered by a window of consecutive lines that duplicates an earlier window.

    Lines are split on ``\\n`` and compared exactly. Occurrences are ordered by doc_id (nulls last, ties
    broken by text hash) and then line number, so duplicates within a document are also removed.
    Returns all input rows and columns with the deduplicated ``text``, and adds or replaces
    ``n_removed_lines`` and ``removed_spans`` (zero-based line ranges, end exclusive).

    A text with every line removed becomes empty, and null texts stay null. Texts shorter than one window
    and blank windows are skipped. Texts of any length are processed in full. Rows with the same id and
    text count as one document and get the same result. Empty input returns an empty DataFrame.
    """
    if window_lines < 1:
        raise ValidationError("a window must hold at least one line")
    spans = _find_repeated_spans(docs, window_lines)
    keyed = nest_columns(docs, key=document_key(), text=col("text").cast("string"))
    joined = join_to_documents(keyed, spans, ["key"], "left")
    removed_spans = coalesce("spans", array())
    cleaned_text = let(
        split("text", "\n"),
        lambda lines: array_join(_lines_outside_spans(lines, col("spans")), "\n"),
    )
    return unnest_columns(
        joined,
        text=when(isnull("spans"), col("text")).otherwise(cleaned_text),
        n_removed_lines=aggregate(
            removed_spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ),
        removed_spans=removed_spans,
    )
