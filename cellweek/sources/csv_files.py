"""CSV reading and writing, with the per-file record positions that Spark's readers do not expose."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    from_csv,
    isnotnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from cellweek.errors import ValidationError
from cellweek.functions.text import null_if_missing
from cellweek.operators.ordering import (
    forward_fill,
    add_row_numbers,
    add_running_totals,
)
from cellweek.sources.scratch import materialize
from cellweek.spec import REPORT_HEADERS

# Matches any complete fields followed by an unclosed quoted field. A quote opens a field only as its first character.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)

# RFC 4180 quoting. Setting the line separator explicitly preserves carriage returns inside values.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Multiline CSV is not splittable, so one task reads each file. Writes roll over to a new file at this limit.
ROWS_PER_FILE = 200_000


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV with a header to a new directory. Sort order is preserved across files in name order."""
    df.write.options(
        **_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv``. Empty strings become null; all other values round-trip unchanged."""
    return spark.read.options(**_LOSSLESS_CSV_OPTIONS).csv(
        path, schema, multiLine=True, mode="FAILFAST"
    )


def with_file_positions(scan_df: DataFrame) -> DataFrame:
    """Number the records of a plain file scan without shuffling or materializing them.

    Adds ``file_path``, ``line_no`` (position within the file) and ``position`` (position across all
    files in name order), both 1-based. An initial scan counts the records in each file split. This
    yields one row per split planned by Spark, which is safe to broadcast.
    """
    split_key = ["file_path", "_split"]
    tagged_df = scan_df.select(
        "*",
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_seen"),
    )
    preceding_window = Window.orderBy(*split_key).rowsBetween(
        Window.unboundedPreceding, -1
    )
    split_sizes_df = tagged_df.groupBy(*split_key).agg(
        count("*").alias("_size"), F.min("_seen").alias("_first")
    )
    offsets_df = split_sizes_df.withColumns(
        {
            "_in_file": zeroifnull(
                F.sum("_size").over(preceding_window.partitionBy("file_path"))
            ),
            "_in_all": zeroifnull(F.sum("_size").over(preceding_window)),
        }
    )
    position_in_split = col("_seen") - col("_first") + 1
    checked_position = when(
        position_in_split.between(1, col("_size")), position_in_split
    ).otherwise(
        raise_error(
            "the files, or the way they are split, changed while they were read"
        )
    )
    numbered_df = tagged_df.join(broadcast(offsets_df), split_key, "left").withColumns(
        {
            "line_no": checked_position + col("_in_file"),
            "position": checked_position + col("_in_all"),
        }
    )
    return numbered_df.drop("_split", "_seen", "_first", "_size", "_in_file", "_in_all")


def _find_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Find the lines that start outside a quoted field and end inside one, or vice versa.

    Each line is evaluated for both possible starting states. It either preserves the quote state, toggles it,
    or resets it to a fixed value. The state after a line is therefore the value of the last reset, flipped
    once for each toggle since then.
    """
    quoted_df = lines_df.filter(col("value").contains('"')).select(
        "file_path",
        "position",
        col("value").rlike(_UNCLOSED_QUOTE_PATTERN).alias("opens"),
        concat(lit('"'), "value").rlike(_UNCLOSED_QUOTE_PATTERN).alias("stays_open"),
    )
    opens = col("opens")
    stays_open = col("stays_open")
    candidates_df = materialize(quoted_df.filter(opens | ~stays_open))
    increments = {"lines": lit(1), "swaps": (opens != stays_open).cast("int")}
    totals_df = add_running_totals(
        candidates_df, ["file_path"], ["position"], increments
    )
    is_toggled = col("running_swaps") % 2 == 1
    resets_df = materialize(
        totals_df.withColumn("settled", when(opens == stays_open, opens != is_toggled))
    )
    filled_df = forward_fill(resets_df, ["file_path"], ["position"], "settled")
    ends_open = (coalesce("settled", lit(False)) != is_toggled).alias("ends_open")
    end_states_df = materialize(
        filled_df.select("file_path", "position", "running_lines", ends_open)
    )

    starts_open_df = end_states_df.filter("ends_open").selectExpr(
        "file_path", "running_lines + 1 AS running_lines", "true AS begun"
    )
    states_df = end_states_df.join(
        starts_open_df, ["file_path", "running_lines"], "left"
    )
    return materialize(
        states_df.filter(isnotnull("begun") != col("ends_open")).select(
            "file_path", "position"
        )
    )


def _find_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Map each line of a multiline record to that record's ``start`` position.

    An unclosed quoted field extends to the end of its file.
    """
    transitions_df = add_row_numbers(
        _find_quote_transitions(lines_df), ["position"], "turn", ["file_path"]
    )
    spans_df = transitions_df.groupBy(
        "file_path", ceil(col("turn") / 2).alias("pair")
    ).agg(F.min("position").alias("start"), F.max("position").alias("end"))
    file_ends_df = lines_df.groupBy("file_path").agg(
        F.max("position").alias("file_end")
    )
    end = when(col("start") < col("end"), col("end")).otherwise(col("file_end"))
    positions = explode(sequence("start", end)).alias("position")
    return materialize(
        spans_df.join(broadcast(file_ends_df), "file_path").select("start", positions)
    )


def _read_records(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Return the ``position`` and string ``fields`` of every record, excluding headers."""
    schema = ", ".join(f"field_{index} string" for index in range(num_columns + 1))
    lines_df = materialize(with_file_positions(spark.read.text(path, lineSep="\n")))
    text = regexp_replace("value", r"\r\z", "")
    # Append an extra empty field, because the parser doubles a stray quote at the very end of its input.
    padded_text = concat(
        text, when(col("value").rlike(_UNCLOSED_QUOTE_PATTERN), "").otherwise(",")
    )
    fields = from_csv(padded_text, schema, {"escape": '"'}).alias("fields")
    if lines_df.filter("line_no = 1").select(fields).distinct().count() > 1:
        raise ValidationError(f"the files of {path} have different headers")

    multiline_df = _find_multiline_records(lines_df)
    body_df = lines_df.filter("line_no > 1").select("position", "value")
    sorted_lines = sort_array(collect_list(struct("position", "value")))["value"]
    reassembled_df = (
        body_df.join(multiline_df, "position")
        .groupBy("start")
        .agg(array_join(sorted_lines, "\n"))
    )
    records_df = (
        body_df.join(multiline_df, "position", "left_anti")
        .union(reassembled_df)
        .filter(trim(text) != "")
    )
    return add_row_numbers(records_df.toDF("line", "value"), ["line"]).select(
        "position", fields
    )


def read_incidents_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with a header as a raw report table: string columns, plus ``row_id`` in file order.

    Spark cannot split a CSV file whose values contain line breaks. The file is therefore read in parallel
    as text lines, and the few multiline records are reassembled before parsing.
    """
    headers = spark.read.csv(path, header=True, escape='"').columns
    missing_columns = [header for header in REPORT_HEADERS if header not in headers]
    if missing_columns:
        raise ValidationError(f"{path} lacks the columns {missing_columns}")
    records_df = _read_records(spark, path, len(headers)).selectExpr(
        "position", "inline(array(fields))"
    )
    return records_df.select(
        col("position").alias("row_id"),
        *(
            null_if_missing(f"field_{index}").alias(REPORT_HEADERS.get(name, name))
            for index, name in enumerate(headers)
        ),
    )


def read_delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered files as numbered lines. ``file_id`` is a hash of the file path, so it is stable."""
    return with_file_positions(spark.read.text(path)).select(
        xxhash64("file_path").alias("file_id"),
        "line_no",
        col("value").alias("line_text"),
    )
