"""Tests that I-Match signatures are equal if and only if documents have the same set of lexicon terms."""

from collections import Counter
from math import log
from random import Random
from statistics import mean
from struct import pack

import pytest
import regex
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from cellweek.llm import imatch
from cellweek.sources.inputs import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_native_plan,
    create_documents_df,
    read_document_rows,
)
from tests.support import assert_same_rows


def chained_hash(*parts):
    digest = 42
    for part in parts:
        digest = xxh64_intdigest(part, digest)
    return digest - 2**64 * (digest >= 2**63)


def extract_term_hashes(text):
    return {
        chained_hash(term.encode())
        for term in regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    }


def reference_lexicon(rows, idf_band):
    term_sets = {frozenset(extract_term_hashes(text)) for _, text, _ in rows}
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    common_terms = {
        term
        for term, count in doc_freqs.items()
        if log(len(term_sets) / count) < idf_band[0]
    }
    filtered_term_sets = [
        terms
        for terms in term_sets
        if not terms
        or len(terms & common_terms) < imatch.COMMON_TERM_RATIO_THRESHOLD * len(terms)
    ]
    filtered_doc_freqs = Counter(term for terms in filtered_term_sets for term in terms)
    stop_words = {
        term
        for term in common_terms
        if log((len(filtered_term_sets) + 1) / (filtered_doc_freqs[term] + 1))
        < idf_band[0]
    }
    return {
        term
        for term, count in doc_freqs.items()
        if count > 1 and log(len(term_sets) / count) <= idf_band[1]
    } - stop_words


def reference_signatures(rows, idf_band):
    lexicon = reference_lexicon(rows, idf_band)
    for doc_id, text in {row[:2] for row in rows}:
        lexicon_terms = extract_term_hashes(text) & lexicon
        encoded_terms = [
            pack("<q", term)
            for term in sorted(
                lexicon_terms
                if len(lexicon_terms) >= imatch.MIN_TERMS
                else extract_term_hashes(text)
            )
        ]
        signatures = [chained_hash(*encoded_terms)]
        for subset_index, fraction in enumerate(imatch.SUBSET_FRACTIONS):
            subset_salt = pack("<i", subset_index)
            subset_terms = [
                term
                for term in encoded_terms
                if chained_hash(term, subset_salt) / 2**64 + 0.5 <= fraction
            ]
            signatures.append(
                chained_hash(subset_salt, *subset_terms) if subset_terms else None
            )
        yield doc_id, signatures


@pytest.mark.parametrize("broadcast_terms", [imatch.MAX_BROADCAST_TERMS, 0])
def test_signatures_match_brute_force(
    spark, small_data, like_a_cluster, broadcast_terms
):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    result_df = imatch.imatch_signatures(
        docs_df, imatch.build_lexicon(docs_df), broadcast_terms=broadcast_terms
    )
    assert_same_rows(
        result_df.collect(),
        reference_signatures(read_document_rows(small_data), imatch.IDF_BAND),
    )
    assert_native_plan(result_df)


def test_similarity_decreases_as_more_text_changes(spark, medium_data):
    tokenized_texts = [
        text.split()
        for _, text, _ in read_document_rows(medium_data)
        if len(text) > 1500
    ][:120]
    rng, rows = Random(0), []
    for group_id, (words, other_words) in enumerate(
        zip(tokenized_texts, tokenized_texts[1:])
    ):
        shuffled_words = [*rng.sample(words, len(words)), "THE", "zzzunheardof"]
        variants = [
            words,
            shuffled_words,
            words[5:] + other_words[:5],
            words[len(words) // 3 :] + other_words[:80],
            other_words,
        ]
        rows += [
            (5 * group_id + variant_id, " ".join(variant))
            for variant_id, variant in enumerate(variants)
        ]
    lexicon_df = imatch.build_lexicon(
        spark.read.parquet(f"{medium_data}/documents.parquet")
    )
    signatures_df = imatch.imatch_signatures(
        create_documents_df(spark, rows), lexicon_df
    ).selectExpr("doc_id DIV 5 AS number", "*")
    pairs_df = signatures_df.join(
        signatures_df.filter("doc_id % 5 = 0").selectExpr(
            "number", "signatures AS original"
        ),
        "number",
    )
    scores = pairs_df.select(
        "doc_id", imatch.signature_similarity(col("original"), col("signatures"))
    ).collect()
    identical, reordered, edited, rewritten, unrelated = (
        mean(score for doc_id, score in scores if doc_id % 5 == variant_id)
        for variant_id in range(5)
    )
    assert (
        identical == reordered == 1
        and edited > 0.5 > rewritten > 0.1
        and unrelated < 0.02
    )


def compute_similarity_to_first(spark, texts, lexicon_df):
    signatures_df = imatch.imatch_signatures(
        create_documents_df(spark, list(enumerate(texts))), lexicon_df
    )
    first_signatures = lit(signatures_df.filter("doc_id = 0").first().signatures).cast(
        "array<long>"
    )
    scores_df = signatures_df.filter("doc_id > 0").select(
        "doc_id", imatch.signature_similarity(first_signatures, col("signatures"))
    )
    return [score for _, score in sorted(scores_df.collect())]


@pytest.mark.parametrize("changed_words", [0, 1, 12])
def test_detects_near_duplicates_when_one_cluster_is_a_third_of_the_corpus(
    spark, medium_data, changed_words
):
    texts = [text for _, text, _ in read_document_rows(medium_data)]
    words, *other_docs = (
        text.split() for text in texts if 200 < len(extract_term_hashes(text)) < 400
    )
    rng = Random(0)
    vocabulary = sorted(
        {word for other_words in other_docs for word in other_words if word.isalpha()}
    )
    near_duplicates = [
        " ".join(words[changed_words:] + rng.sample(vocabulary, changed_words))
        for _ in texts[::2]
    ]
    n_replaced = len(words) // 3
    rewritten = [
        " ".join(words[:-n_replaced] + other_words[:n_replaced])
        for other_words in other_docs[:20]
    ]
    query_texts = [
        " ".join(words),
        *near_duplicates[:20],
        *rewritten,
        *map(" ".join, other_docs[:20]),
    ]

    def compute_scores(lexicon_texts):
        scores = compute_similarity_to_first(
            spark,
            query_texts,
            imatch.build_lexicon(
                create_documents_df(spark, list(enumerate(lexicon_texts)))
            ),
        )
        return scores[:20], scores[20:40], scores[40:]

    (near_scores, edited_scores, unrelated_scores), (
        near_baseline,
        edited_baseline,
        _,
    ) = compute_scores(texts + near_duplicates), compute_scores(texts)
    assert min(near_scores) > max(unrelated_scores) and mean(unrelated_scores) < 0.02
    assert (
        mean(near_scores) > 0.9 * mean(near_baseline)
        and mean(edited_scores) > 0.9 * mean(edited_baseline) > 0
    )


def test_duplicate_rows_do_not_change_lexicon(spark, small_data):
    rows = read_document_rows(small_data)
    baseline_df, with_duplicates_df = (
        imatch.build_lexicon(create_documents_df(spark, rows + rows[:2] * n_copies))
        for n_copies in (0, 50)
    )
    assert_same_rows(with_duplicates_df.collect(), baseline_df.collect())


def test_detects_near_duplicates_without_lexicon_terms(spark, empty):
    words = [f"word{index}" for index in range(200)]
    texts = [
        " ".join(doc_words) for doc_words in (words[:100], words[1:101], words[100:])
    ]
    near_score, unrelated_score = compute_similarity_to_first(
        spark, texts, imatch.build_lexicon(empty)
    )
    assert near_score > 0.5 and unrelated_score == 0


def test_similarity_and_formatting_skip_null_signatures(spark):
    df = create_small_dataframe(
        spark,
        [([255, -1, None, None], [255, 2, 3, None])],
        "a array<long>, b array<long>",
    )
    row = df.select(
        imatch.signature_similarity(col("a"), col("b")),
        imatch.format_signatures(col("a")),
    ).first()
    assert row == (1 / 3, "00000000000000ff.ffffffffffffffff..")


def test_handles_edge_case_rows(awkward):
    idf_band = (0.5, 2.0)
    rows = imatch.imatch_signatures(
        awkward, imatch.build_lexicon(awkward, idf_band), carry=["term"]
    ).collect()
    assert_same_rows(
        rows,
        [
            (doc_id, "mine", signatures)
            for doc_id, signatures in reference_signatures(
                EDGE_CASE_DOCUMENTS, idf_band
            )
        ],
    )
    assert len({row.signatures[0] for row in rows if row.doc_id in (1, 2, 3, 4)}) == 2


def test_handles_empty_input(empty):
    assert imatch.imatch_signatures(empty, imatch.build_lexicon(empty)).isEmpty()
