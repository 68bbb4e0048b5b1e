"""Tests that source mixing meets its word and document targets with unbiased, deterministic sampling."""

from collections import Counter, defaultdict
from itertools import cycle
from math import sumprod
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cellweek.llm import jobs, mixing
from cellweek.sources.inputs import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_document_rows,
    split_words,
)


def reference_targets(rows):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    uncapped_weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets = {}
    while True:
        words_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if weight * words_per_weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight
                for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del uncapped_weights[source]


def group_by_source(plan_df):
    groups = defaultdict(list)
    for row in plan_df.collect():
        groups[row.source].append(row)
    return groups


def create_weights_df(spark, rows):
    return create_small_dataframe(spark, rows, "source string, weight double")


def test_job_meets_source_targets(spark, medium_data):
    rows = read_document_rows(medium_data)
    groups = group_by_source(jobs.balanced_source_mix(spark, medium_data))
    assert {
        source: group[0].target for source, group in groups.items()
    } == pytest.approx(reference_targets(rows), 1e-12)
    sizes = {row.doc_id: row.size for group in groups.values() for row in group}
    assert sizes == {doc_id: len(split_words(text)) for doc_id, text, _ in rows}
    for group in groups.values():
        assert {row.source_size for row in group} == {sum(row.size for row in group)}
        assert sum(row.taken for row in group) == pytest.approx(
            group[0].target, rel=0.02
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in group)


def test_pooled_blocks_balance_word_and_document_totals_regardless_of_partitioning(
    spark, like_a_cluster
):
    rng = Random(0)
    docs_df = create_documents_df(
        spark, [(n, "w " * rng.randint(1, 200), "ab"[n % 5 == 0]) for n in range(1500)]
    )
    weights_df = create_weights_df(spark, [("a", 2.0), ("b", 1.0)])
    plan_df = mixing.plan_mix(docs_df, weights_df, budget_share=0.8, block_documents=16)
    for group in group_by_source(plan_df).values():
        sampling_rate = group[0].target / group[0].source_size
        assert abs(sum(row.size * row.copies for row in group) - group[0].target) <= 100
        assert abs(sum(row.copies for row in group) - sampling_rate * len(group)) < 2
    repartitioned_plan_df = mixing.plan_mix(
        docs_df.repartition(7), weights_df, budget_share=0.8, block_documents=16
    )
    assert set(repartitioned_plan_df.collect()) == set(plan_df.collect())


def test_meets_target_when_most_rows_are_duplicates(spark, like_a_cluster):
    rows = [(None, "w " * 50, "a")] * 900 + [
        (n, "w " * (n % 40), "a") for n in range(100)
    ]
    docs_df = create_documents_df(spark, rows)
    weights_df = create_weights_df(spark, [("a", 1.0)])
    plan_rows = mixing.plan_mix(docs_df, weights_df, budget_share=1.37).collect()
    assert len(plan_rows) == len(rows) and {row.copies for row in plan_rows} == {1, 2}
    assert (
        abs(sum(row.size * row.copies for row in plan_rows) - plan_rows[0].target) <= 25
    )
    assert abs(sum(row.copies for row in plan_rows) - 1370) < 2
    assert Counter(
        mixing.plan_mix(docs_df.repartition(7), weights_df, budget_share=1.37).collect()
    ) == Counter(plan_rows)


@given(
    st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 3)), max_size=40),
    st.floats(0, 2),
    st.randoms(),
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(
    units, sampling_rate, rng
):
    word_counts = [size for size, _ in units]
    expected_copies = [sampling_rate * n_rows for _, n_rows in units]
    copies = list(expected_copies)
    fractional_units = mixing.run_flight_phase(copies, word_counts, rng)
    assert len(fractional_units) <= 2 and {
        unit for unit, value in enumerate(copies) if value % 1
    } == set(fractional_units)
    assert all(
        initial // 1 <= value <= initial // 1 + 1
        for initial, value in zip(expected_copies, copies)
    )
    for balancing_values in (word_counts, [1] * len(units)):
        assert sumprod(balancing_values, copies) == pytest.approx(
            sumprod(balancing_values, expected_copies), abs=1e-3
        )


def test_flight_phase_has_no_document_length_bias():
    word_counts, totals = [900, 400, 300, 120, 100, 60, 20, 5], [0.0] * 8
    for seed in range(4000):
        copies = [0.3] * 8
        mixing.run_flight_phase(copies, word_counts, Random(seed))
        totals = [total + value for total, value in zip(totals, copies)]
    assert [total / 4000 for total in totals] == pytest.approx([0.3] * 8, abs=0.025)


def test_excludes_sources_without_positive_weight(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n, "two words", source)
            for n, source in enumerate(["a", "b", "c", "d", None])
        ],
    )
    weights_df = create_weights_df(
        spark,
        [
            ("a", 0.0),
            ("b", None),
            ("c", -1.0),
            (None, 1.0),
            (None, 0.0),
            ("absent", 9.0),
        ],
    )
    assert [
        row.doc_id for row in mixing.mix_sources(docs_df, weights_df).collect()
    ] == [4, 4]


def test_handles_edge_case_rows(awkward):
    weights_df = mixing.assign_cyclic_weights(awkward, [5, 2, 1])
    plan_rows = mixing.plan_mix(awkward, weights_df).collect()
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert Counter((row.doc_id, row.size) for row in plan_rows) == expected_sizes
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        reference_targets(EDGE_CASE_DOCUMENTS)
    )
    first_copies, second_copies = (row.copies for row in plan_rows if row.doc_id == 6)
    assert abs(first_copies - second_copies) <= 1

    mixed_df = mixing.mix_sources(awkward, weights_df)
    assert mixed_df.dtypes == awkward.dtypes
    expected = Counter(
        (row.doc_id, row.text, "mine") for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(mixed_df.select("doc_id", "text", "copies").collect()) == expected


def test_handles_empty_input(empty):
    assert mixing.mix_sources(empty, mixing.assign_cyclic_weights(empty, [1])).isEmpty()
