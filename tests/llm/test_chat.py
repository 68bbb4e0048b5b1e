"""Tests that each assistant reply yields one example that round-trips exactly. All conversations are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col, size, spark_partition_id

from cellweek.errors import ValidationError
from cellweek.llm import chat
from cellweek.sources.inputs import create_small_dataframe
from tests.llm.corpus import assert_native_plan, with_conflicting_columns
from tests.support import assert_same_rows, fetch_sql_rows


def create_turns_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def collect_trainable_examples(examples_df):
    parsed_df = examples_df.withColumns(
        {"turns": chat.parse_turns(col("text")), "reply": chat.loss_masked_text()}
    )
    rows = sorted(parsed_df.collect(), key=lambda row: row.n_turns)
    assert all(row.trainable or row.is_shared and row.reply == "" for row in rows)
    shared_rows = [row for row in rows if row.is_shared]

    def reconstruct_turns(example):
        context = [
            row
            for row in shared_rows
            if row.conv_id == example.conv_id and row.n_turns <= example.shared_turns
        ]
        assert sum(len(row.text) for row in context) == example.shared_chars
        return [tuple(turn) for row in [*context, example] for turn in row.turns]

    return [
        (row.conv_id, reconstruct_turns(row), row.reply)
        for row in rows
        if row.trainable
    ]


def reference_examples(ordered_rows):
    context = {}
    for conv_id, _, role, text in ordered_rows:
        context[conv_id] = [*context.get(conv_id, []), (role or "", text or "")]
        if role == "assistant":
            yield conv_id, context[conv_id], text or ""


def test_examples_match_hand_computed_output(spark):
    rows = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "<|x"),
        (1, 2, "assistant", "é"),
        (1, 3, "user", "Bye"),
    ]
    first_prefix = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n<\\|x<|im_end|>\n"
    )
    second_prefix = first_prefix + "<|im_start|>assistant\né<|im_end|>\n"
    full_text = second_prefix + "<|im_start|>user\nBye<|im_end|>\n"
    expected = [
        (1, 2, False, first_prefix, True, 52, 4, 0, 0, False),
        (1, 3, False, second_prefix, True, 89, 1, 0, 0, False),
    ]
    assert (
        sorted(chat.build_prefix_examples(create_turns_df(spark, rows)).collect())
        == expected
    )
    with_unanswered_df = chat.build_prefix_examples(
        create_turns_df(spark, rows), keep_unanswered=True
    )
    assert sorted(with_unanswered_df.collect()) == [
        *expected,
        (1, 4, True, full_text, False, 121, 0, 0, 0, False),
    ]


def test_stored_conversations_round_trip(spark, medium_data):
    examples_df = chat.build_prefix_examples(
        spark.read.parquet(f"{medium_data}/conversations.parquet")
    )
    rows = fetch_sql_rows(
        medium_data, "SELECT conv_id, turn, role, text FROM conversations ORDER BY turn"
    )
    assert_same_rows(collect_trainable_examples(examples_df), reference_examples(rows))
    assert_native_plan(examples_df)


def test_delimiters_in_text_or_role_cannot_inject_turns(spark, like_a_cluster):
    rng = Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "assistant",
        *"<<|\\\\\n\r%+ $\U0001f600",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            n % 40,
            n,
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(1200)
    ]
    examples_df = chat.build_prefix_examples(
        create_turns_df(spark, rows), block_turns=27
    )
    assert_same_rows(collect_trainable_examples(examples_df), reference_examples(rows))


def test_skewed_conversation_is_split_without_losing_context(spark, like_a_cluster):
    rows = [
        (None if n < 400 else n // 4, n, ["user", "assistant"][n % 2], f"turn {n}")
        for n in range(600)
    ]
    examples_df = chat.build_prefix_examples(
        create_turns_df(spark, rows), block_turns=7
    )
    assert_same_rows(collect_trainable_examples(examples_df), reference_examples(rows))
    assignments = examples_df.select(
        "conv_id", spark_partition_id(), size(chat.parse_turns(col("text")))
    ).collect()
    assert (
        len(
            {
                partition_id
                for conv_id, partition_id, _ in assignments
                if conv_id is None
            }
        )
        == 5
    )
    assert max(n_turns for _, _, n_turns in assignments) == 7
    assert_native_plan(examples_df)


@pytest.mark.parametrize("block_turns", [1, chat.BLOCK_TURNS])
def test_handles_edge_case_rows(spark, like_a_cluster, block_turns):
    ordered_rows = [
        (1, -3, None, None),
        (1, 0, "assistant", None),
        (1, 0, "assistant", "tied"),
        (1, 0, "user", "long " * 100_000),
        (1, 7, "assistant", "twice"),
        (1, 7, "assistant", "twice"),
        (1, None, "assistant", ""),
        (2, 0, "user", "never answered"),
        (None, 0, "user", "no id"),
        (None, 1, "assistant", "no id either"),
    ]
    examples_df = chat.build_prefix_examples(
        with_conflicting_columns(create_turns_df(spark, ordered_rows[::-1])),
        block_turns=block_turns,
    )
    assert_same_rows(
        collect_trainable_examples(examples_df), reference_examples(ordered_rows)
    )


def test_handles_empty_input_and_rejects_invalid_block_size(spark):
    assert chat.build_prefix_examples(
        create_turns_df(spark, []), keep_unanswered=True
    ).isEmpty()
    with pytest.raises(ValidationError):
        chat.build_prefix_examples(create_turns_df(spark, []), block_turns=0)
