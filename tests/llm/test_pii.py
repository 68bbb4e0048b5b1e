"""Tests for PII patterns, belief propagation and the fitted CRF. All names, numbers and passwords are synthetic."""

import json
import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cellweek.errors import ValidationError
from cellweek.llm import jobs, pii
from cellweek.llm.pii_crf import SkipChainCrf, propagate_beliefs
from cellweek.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from cellweek.llm.pii_surrogates import EXAMPLE_COLUMNS, inject_surrogates
from cellweek.sources.inputs import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_document_rows,
)


def passes_luhn(digits):
    return (
        sum(
            int(char)
            for index, digit in enumerate(digits[::-1])
            for char in str(int(digit) << index % 2)
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 8 <= len(digits) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


@pytest.fixture(scope="module")
def model(spark, medium_data):
    return pii.fit_without_labels(
        spark.read.parquet(f"{medium_data}/documents.parquet").filter("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def unseen_texts(medium_data):
    return [
        text
        for doc_id, text, _ in read_document_rows(medium_data)
        if doc_id % 2 and not re.search("[0-9@]", text)
    ]


def collect_pii_spans(spark, model, texts):
    spans_df = pii.find_personal_data(
        create_documents_df(spark, list(enumerate(texts))), model
    )
    return [spans for _, spans in sorted(spans_df.select("doc_id", "spans").collect())]


def extract_pii_matches(spark, model, text):
    return [
        (kind, text[start:end])
        for kind, start, end in collect_pii_spans(spark, model, [text])[0]
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                *"@..+- (_aé1٣",
                "255",
                "256",
                "007",
                "a@b.c",
                "1.2.3.4",
                "4111 1111",
                "11111111",
            ]
        )
    )
)
def test_optimized_patterns_match_reference(fragments):
    assert pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_patterns_avoid_catastrophic_backtracking():
    assert (
        pattern_spans(
            "a" * 300_000 + "@ " + "7" * 300_000 + ".1.1.1 +1" + " " * 300_000
        )
        == []
    )


def test_belief_propagation_is_exact_on_tree_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 5))
    potentials = rng.normal(size=(3, 3, 3)) / 2
    for skip_edges, tolerance in ([[0], [3]], 1e-9), ([[0, 1], [3, 4]], 0.02):
        edges = [np.array([[0, 3], [1, 4]]), np.array([[1], [2]]), np.array(skip_edges)]
        node_weights = np.zeros((3, 5))
        pair_weights = np.zeros((3, 3, 3))
        for labels in map(np.array, product(range(3), repeat=5)):
            potential_indices = tuple(
                zip(
                    *(
                        (edge_type, *labels[edge])
                        for edge_type, group in enumerate(edges)
                        for edge in group.T
                    )
                )
            )
            weight = np.exp(
                scores[labels, range(5)].sum() + potentials[potential_indices].sum()
            )
            node_weights[labels, range(5)] += weight
            np.add.at(pair_weights, potential_indices, weight)
        for marginals, exact_weights in zip(
            propagate_beliefs(scores, edges, potentials), (node_weights, pair_weights)
        ):
            assert marginals == pytest.approx(
                exact_weights / node_weights[:, 0].sum(), abs=tolerance
            )


def test_job_preserves_all_pattern_matches(spark, medium_data):
    rows_by_id = {
        row.doc_id: row
        for row in jobs.personal_data_spans(spark, medium_data).collect()
    }
    for doc_id, text, _ in read_document_rows(medium_data):
        spans, row = reference_spans(text), rows_by_id.pop(doc_id)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )
        assert row.base_sha256 == sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert row.spans.count(":") == 2 * (len(spans) + row.n_added)
    assert not rows_by_id


def test_skip_edges_improve_held_out_accuracy(spark, model, unseen_texts):
    texts, ground_truth = zip(
        *(
            inject_surrogates(text, Random(seed))
            for seed, text in enumerate(unseen_texts * 2)
        )
    )

    def compute_precision_recall(crf):
        predicted, expected = (
            {
                (doc_id, offset)
                for doc_id, spans in enumerate(spans_by_doc)
                for _, *bounds in spans
                for offset in range(*bounds)
            }
            for spans_by_doc in (collect_pii_spans(spark, crf, texts), ground_truth)
        )
        return len(predicted & expected) / len(predicted), len(
            predicted & expected
        ) / len(expected)

    precision, recall = compute_precision_recall(model)
    assert precision > 0.95 and recall > 0.9
    linear_chain_model = replace(
        model, potentials=model.potentials * np.array([1, 1, 0])[:, None, None]
    )
    assert sum(compute_precision_recall(linear_chain_model)) < precision + recall - 0.25


def test_false_positive_rate_is_low_on_clean_texts(spark, model, unseen_texts):
    assert sum(map(bool, collect_pii_spans(spark, model, unseen_texts))) <= 0.005 * len(
        unseen_texts
    )


def test_label_propagates_from_unambiguous_mention_to_distant_mentions(
    spark, model, unseen_texts
):
    filler = "\n".join(text for text in unseen_texts[:40] if "!!" not in text)
    ambiguous_text = (
        f"It rained when Quillfeather came.\n{filler}\nThen QUILLFEATHER left."
    )
    assert extract_pii_matches(spark, model, ambiguous_text) == []
    matches = extract_pii_matches(
        spark,
        model,
        f"{ambiguous_text}\n{filler}\nWe thank Dr. Odalys Quillfeather for it.",
    )
    assert matches == [
        ("name", "Quillfeather"),
        ("name", "QUILLFEATHER"),
        ("name", "Odalys Quillfeather"),
    ]


# These names and passwords are synthetic.
@pytest.mark.parametrize(
    ("text", "values"),
    [
        ("password: swordfish and then we use swordfish", ["swordfish", "swordfish"]),
        ("the username jsmith is taken, so ask jsmith", ["jsmith", "jsmith"]),
        ("thanks to @jsmith for it, so ask jsmith", ["jsmith", "jsmith"]),
        ("Write to jsmith@example.com or ask jsmith", ["jsmith@example.com", "jsmith"]),
        ("my name is john smith and they call me smith", ["john smith", "smith"]),
        ("my name is דנה לוי and then לוי left", ["דנה לוי", "לוי"]),
    ],
)
def test_detects_every_mention_of_uncapitalized_values(spark, model, text, values):
    assert [value for _, value in extract_pii_matches(spark, model, text)] == values


def test_detects_held_out_values_without_uppercase_or_digits(
    spark, model, unseen_texts
):
    texts, ground_truth = zip(
        *(
            inject_surrogates(text, Random(seed))
            for seed, text in enumerate(unseen_texts)
        )
    )
    detected = [
        any(span.start <= start and end <= span.end for span in predicted_spans)
        for text, expected_spans, predicted_spans in zip(
            texts, ground_truth, collect_pii_spans(spark, model, texts)
        )
        for _, start, end in expected_spans
        if all(
            char == " " or char.isalpha() and not char.isupper()
            for char in text[start:end]
        )
    ]
    assert len(detected) > 50 and np.mean(detected) > 0.8


def test_pattern_match_propagates_to_similar_tokens(spark, model):
    text = "\U0001f600 ask oda_quill or try 555.0142 today.\nWrite to Oda.Quill@example.com or +1 (202) 555-0142 now."
    assert extract_pii_matches(spark, model, text) == [
        ("email", "Oda.Quill@example.com"),
        ("phone", "+1 (202) 555-0142"),
        ("number", "555.0142"),
        ("handle", "oda_quill"),
    ]


def test_reloaded_model_predicts_same_spans_regardless_of_batch(
    spark, model, unseen_texts
):
    texts = [
        inject_surrogates(text, Random(seed))[0]
        for seed, text in enumerate(unseen_texts[:100])
    ]
    reloaded_model = SkipChainCrf.from_dict(json.loads(json.dumps(model.to_dict())))
    assert (
        collect_pii_spans(spark, reloaded_model, texts[:40][::-1])[::-1]
        == collect_pii_spans(spark, model, texts)[:40]
    )


def test_masking_merges_overlapping_spans(spark, model):
    docs_df = create_documents_df(
        spark, [(1, "é mail 10.0.0.1@example.com, password: hunter4821 ok"), (2, None)]
    )
    masked_df = pii.find_personal_data(docs_df, model).select(
        "doc_id", pii.masked_text()
    )
    assert dict(masked_df.collect()) == {
        1: "é mail [EMAIL], password: [SECRET] ok",
        2: "",
    }


def test_handles_edge_case_rows(awkward):
    result_df = pii.find_personal_data(
        awkward, pii.fit_without_labels(awkward, max_examples=400)
    )
    rows = result_df.collect()
    assert result_df.columns == awkward.columns and {row.key for row in rows} == {
        "mine"
    }
    assert Counter(row[:2] for row in rows) == Counter(
        row[:2] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(row.spans == [] for row in rows if row.doc_id in (1, 2, 3, 8))


def test_handles_empty_input_and_rejects_unknown_pii_kind(spark, empty):
    untrained_model = pii.fit_without_labels(empty)
    assert pii.find_personal_data(empty, untrained_model).isEmpty()
    assert extract_pii_matches(spark, untrained_model, "Dr. Oda Quill, 10.0.0.1") == [
        ("ip", "10.0.0.1")
    ]
    with pytest.raises(ValidationError, match="shoe_size"):
        pii.fit_model(
            create_small_dataframe(
                spark, [("Size 44", [("shoe_size", 5, 7)])], EXAMPLE_COLUMNS
            )
        )
