"""Build chat training examples by prefix-target expansion: one per reply, with all preceding turns as context.

Each turn is formatted as ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``. To prevent special-token injection, a backslash
is inserted between each ``<`` and a following ``|``, and roles are percent-encoded. Both steps are reversible.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from cellweek.errors import ValidationError
from cellweek.llm.documents import let, text_or_empty
from cellweek.operators.joins import lookup_join
from cellweek.operators.ordering import add_running_totals
from cellweek.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
BLOCK_TURNS = 256


def escape(text: Column) -> Column:
    """Escape ``<|`` by inserting a backslash. If backslashes already separate the two characters, add one more."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "body"]


def _format_turn() -> Column:
    return concat(lit(TURN_START), url_encode("role"), lit("\n"), "body", lit(TURN_END))


def _split_into_blocks(turns_df: DataFrame, block_turns: int) -> DataFrame:
    """Split conversations into blocks keyed by ``shared_turns``, the number of turns preceding the block.

    ``chars_before`` and ``total_turns`` are computed for multi-block conversations and are 0 otherwise.
    """
    # Wrap the ID in a struct to make the join key null-safe.
    escaped_df = turns_df.select(
        struct("conv_id").alias("owner"),
        "turn",
        text_or_empty("role").alias("role"),
        escape(text_or_empty()).alias("body"),
    )
    long_convs_df = materialize(
        escaped_df.groupBy("owner").count().filter(col("count") > block_turns)
    )
    single_block_defaults = {
        name: lit(0).cast("long")
        for name in ("shared_turns", "chars_before", "total_turns")
    }
    if long_convs_df.isEmpty():
        return escaped_df.withColumns(single_block_defaults)

    def join_long_convs(how: str) -> DataFrame:
        return lookup_join(
            escaped_df,
            long_convs_df.select("owner"),
            ["owner"],
            how,
            spread_by="turn",
            key_sizes=long_convs_df,
        )

    # The ID only breaks ties between identical turns, so that their running totals can be computed in parallel.
    long_turns_df = materialize(
        join_long_convs("left_semi").withColumn("id", monotonically_increasing_id())
    )
    increments = {"turns": lit(1), "chars": length(_format_turn())}
    multi_block_df = add_running_totals(
        long_turns_df, ["owner"], [*_turn_order(), "id"], increments
    ).select(
        *escaped_df.columns,
        expr(
            f"(running_turns - 1) DIV {block_turns:d} * {block_turns:d} AS shared_turns"
        ),
        (col("running_chars") - increments["chars"]).alias("chars_before"),
        "total_turns",
    )
    return (
        join_long_convs("left_anti")
        .withColumns(single_block_defaults)
        .unionByName(multi_block_df)
    )


def _build_transcripts(blocks_df: DataFrame) -> DataFrame:
    """Aggregate each block into a ``transcript``, recording each turn's end offset in ``ends``."""
    block_window = Window.partitionBy("owner", "shared_turns").orderBy(*_turn_order())
    end_offset = (
        F.sum(length(_format_turn()))
        .over(block_window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int")
    )
    numbered_df = blocks_df.withColumns(
        {
            "n_turns": col("shared_turns") + row_number().over(block_window),
            "end": end_offset,
        }
    )

    is_trainable = col("role") == TRAINED_ROLE
    loss_length = when(is_trainable, length("body")).otherwise(0)
    turn_metadata = struct(
        "n_turns",
        "end",
        is_trainable.alias("trainable"),
        loss_length.alias("loss_length"),
    )
    formatted_turns = sort_array(
        collect_list(struct("n_turns", _format_turn().alias("written")))
    )["written"]
    return numbered_df.groupBy("owner", "shared_turns").agg(
        array_join(formatted_turns, "").alias("transcript"),
        collect_list(turn_metadata).alias("ends"),
        F.min("chars_before").alias("shared_chars"),
        F.max("n_turns").alias("closing_turn"),
        F.max(greatest("total_turns", "n_turns")).alias("total_turns"),
    )


def build_prefix_examples(
    turns_df: DataFrame, keep_unanswered: bool = False, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Expand rows of (conv_id, turn, role, text) into one example per assistant turn.

    Each example has conv_id, ``n_turns``, ``is_whole`` (whether it covers the full conversation), the
    formatted ``text``, ``trainable``, and a loss mask given by ``loss_start`` (a zero-based code point
    offset into ``text``) and ``loss_length``. The mask covers only the last reply.
    Turns after the final reply have no training target and are dropped, unless ``keep_unanswered`` is set,
    which adds an example with the full conversation, an empty mask and ``trainable`` false.

    Nothing is truncated, but each row holds at most ``block_turns`` turns. Longer conversations store each
    full context block once, in the row ending at that block's boundary. That row is marked ``is_shared``
    and is added with an empty mask if the block does not end in a reply. To reconstruct an example,
    concatenate the texts of the shared rows with ``n_turns`` up to its ``shared_turns`` (``shared_chars``
    code points in total), then append its own text. This keeps the output size linear in the input and
    lets a conversation of any length be distributed across tasks.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, ties are broken by role
    and escaped text, and duplicate rows are kept as separate turns. Rows with a null conv_id form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    if block_turns < 1:
        raise ValidationError("a block must hold at least one turn")
    n_turns = col("n_turns")
    total_turns = col("total_turns")
    is_whole = n_turns == total_turns
    is_shared = (n_turns == col("closing_turn")) & ~is_whole
    turn_ends_df = _build_transcripts(_split_into_blocks(turns_df, block_turns)).select(
        "*", inline("ends")
    )
    return turn_ends_df.filter(
        col("trainable") | is_shared | (is_whole & keep_unanswered)
    ).select(
        "owner.conv_id",
        "n_turns",
        is_whole.alias("is_whole"),
        left("transcript", "end").alias("text"),
        "trainable",
        (col("end") - len(TURN_END) - col("loss_length")).alias("loss_start"),
        "loss_length",
        "shared_turns",
        "shared_chars",
        is_shared.alias("is_shared"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into an array of the original (role, text) values."""

    def decode_turn(parts: Column) -> Column:
        body = left(parts[1], length(parts[1]) - len(TURN_END))
        return struct(url_decode(parts[0]).alias("role"), unescape(body).alias("text"))

    turns = array_remove(split(text, re.escape(TURN_START)), "")
    return transform(turns, lambda turn: let(split(turn, "\n", 2), decode_turn))


def loss_masked_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(substr("text", col("loss_start") + 1, "loss_length"))
