"""Tests that incrementally updated token counts match a full re-encoding of the edited text."""

import os
from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from cellweek.errors import ValidationError
from cellweek.llm import token_counts
from cellweek.llm.tokenizer import load_tokenizer
from cellweek.sources.inputs import create_small_dataframe
from cellweek.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    read_document_rows,
    with_conflicting_columns,
)

EDIT_LOG_SCHEMA = "doc_id long, edit_no long, start long, length long, text string"

# Fragments with context-dependent tokenization: contractions, whitespace runs, digits and punctuation.
FRAGMENTS = [
    *"  \n\n\t\r \x1c.,/'1é東。\U0001f600",
    "'s",
    "'l",
    "l",
    "the",
    " of",
    "23",
    "<|endoftext|>",
    "<|",
]


def generate_random_text(rng, fragment_limit):
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))


@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_token_ids_match_reference_tokenizer(tokenizer, ids_of, text):
    assert tokenizer.encode(text).tolist() == ids_of(text)


def test_encodes_very_long_whitespace_run(tokenizer):
    assert len(tokenizer.encode(" " * 1_100_000 + "x")) == 1_100_000


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValidationError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_stored_document_counts_match_reference(spark, small_data, tokenizer, ids_of):
    counts_df = token_counts.count_tokens(
        spark.read.parquet(f"{small_data}/documents.parquet"), tokenizer
    )
    expected = {
        doc_id: len(ids_of(text)) for doc_id, text, _ in read_document_rows(small_data)
    }
    assert dict(counts_df.select("doc_id", "n_tokens").collect()) == expected


@pytest.mark.parametrize("leaf_chars", [1, 12])
def test_materialized_token_trees_stay_correct_across_edit_batches(
    spark, tokenizer, ids_of, leaf_chars
):
    rng = Random(leaf_chars)
    texts = {doc_id: generate_random_text(rng, 60) for doc_id in range(1500)}
    counts_df = token_counts.count_tokens(
        create_documents_df(spark, texts.items()), tokenizer, leaf_chars
    )
    for _ in range(3):
        edits = []
        for edit_no, doc_id in enumerate(rng.choices(list(texts), k=4000)):
            start = rng.randint(0, len(texts[doc_id]))
            length = rng.choice([0, 1, 2, 9, 200])
            edits.append(
                (
                    doc_id,
                    edit_no,
                    start,
                    length,
                    generate_random_text(rng, rng.choice([2, 4, 90])),
                )
            )
            texts[doc_id] = (
                texts[doc_id][:start] + edits[-1][-1] + texts[doc_id][start + length :]
            )
        pending_df = token_counts.attach_edits(
            counts_df, create_small_dataframe(spark, edits[::-1], EDIT_LOG_SCHEMA)
        )
        counts_df = materialize(
            token_counts.apply_edits(pending_df, tokenizer, leaf_chars)
        )
        expected = {doc_id: (text, len(ids_of(text))) for doc_id, text in texts.items()}
        assert {
            row.doc_id: (row.text, row.n_tokens) for row in counts_df.collect()
        } == expected


def test_small_edit_to_long_text_reencodes_few_characters(spark, tokenizer, ids_of):
    counts_df = token_counts.count_tokens(
        create_documents_df(spark, [(1, generate_text(1, 30_000))]), tokenizer
    )
    edits_df = create_small_dataframe(
        spark, [(1, 0, 100_000, 5, "changed")], EDIT_LOG_SCHEMA
    )
    row = token_counts.apply_edits(
        token_counts.attach_edits(counts_df, edits_df), tokenizer
    ).first()
    assert (
        row.n_tokens == len(ids_of(row.text))
        and 0 < row.encoded_chars < 3 * token_counts.LEAF_CHARS
    )


def test_rebuilds_missing_and_stale_token_trees(spark, tokenizer):
    counts_df = token_counts.count_tokens(
        create_documents_df(spark, [(1, "one two"), (2, "one two")]), tokenizer
    ).withColumns(
        {
            "text": lit("one two three"),
            "token_tree": expr("if(doc_id = 1, token_tree, NULL)"),
            "edits": lit(None),
        }
    )
    assert (
        token_counts.apply_edits(counts_df, tokenizer)
        .select("n_tokens", "encoded_chars")
        .collect()
        == [(3, 13)] * 2
    )


def test_edge_case_documents_and_edits(spark, awkward, tokenizer, ids_of):
    counts_df = token_counts.count_tokens(awkward, tokenizer)
    expected = Counter(
        (doc_id, len(ids_of(text)), "mine") for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert (
        Counter(counts_df.select("doc_id", "n_tokens", "result").collect()) == expected
    )

    edits = [
        (1, 0, 9, 9, "new"),
        (4, None, None, None, "!"),
        (4, 1, -5, 1, None),
        (4, 2, 1, -1, "-"),
    ]
    edits += [edits[1], (None, 0, 0, 9, "")]
    pending_df = token_counts.attach_edits(
        counts_df, create_small_dataframe(spark, edits, EDIT_LOG_SCHEMA)
    )
    rows = token_counts.apply_edits(pending_df, tokenizer).collect()
    edited_texts = {1: "new", 4: "n-e!!"}
    assert Counter(row[:2] for row in rows) == Counter(
        (doc_id, edited_texts.get(doc_id, text))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert all(row.n_tokens == len(ids_of(row.text)) for row in rows)


def test_empty_table(spark, empty, tokenizer):
    counts_df = token_counts.count_tokens(empty, tokenizer)
    pending_df = token_counts.attach_edits(
        counts_df, create_small_dataframe(spark, [], EDIT_LOG_SCHEMA)
    )
    assert token_counts.apply_edits(pending_df, tokenizer).isEmpty()


def test_replays_skewed_edit_log_in_bounded_passes(
    spark, like_a_cluster, tokenizer, ids_of
):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                (1, generate_text(1)),
                (1, generate_text(2)),
                (2, None),
                (3, ""),
                (None, "No id"),
            ],
        )
    )
    edits = [(1, n // 2, 13 * n % 300, n % 4, f" edit {n}") for n in range(50)]
    edits += [(2, None, None, None, "twice")] * 2 + [
        (None, 0, 0, 1, "x"),
        (9, 0, 0, 1, "x"),
    ]
    edits_df = create_small_dataframe(
        spark, edits, "doc_id long, edit_no long, start long, length long, text string"
    )
    counts_df = token_counts.count_tokens(docs_df, tokenizer)

    replayed_df = token_counts.replay_edit_log(
        counts_df, edits_df, tokenizer, edits_per_pass=20
    )
    single_pass_df = token_counts.apply_edits(
        token_counts.attach_edits(counts_df, edits_df), tokenizer
    )
    rows = replayed_df.collect()
    assert replayed_df.columns == counts_df.columns
    assert Counter(rows) == Counter(single_pass_df.drop("encoded_chars").collect())
    assert all(row.n_tokens == len(ids_of(row.text)) for row in rows)
    assert token_counts.replay_edit_log(
        counts_df.limit(0), edits_df.limit(0), tokenizer
    ).isEmpty()
