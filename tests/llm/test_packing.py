"""Tests that sequence packing preserves all tokens, respects capacity and follows bounded-space best fit."""

from collections import Counter, defaultdict
from itertools import accumulate
from struct import iter_unpack, pack
from zlib import crc32

from hypothesis import given
from hypothesis import strategies as st

from cellweek.llm import jobs, packing
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    read_document_rows,
)


def reference_best_fit(lengths, capacity, max_open_bins):
    """Yield each item's offset within its bin, using a linear search over the open bins."""
    bin_loads = []
    for length in lengths:
        offset = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if offset:
            bin_loads.remove(offset)
        if offset + length < capacity:
            if len(bin_loads) == max_open_bins:
                bin_loads.remove(max(bin_loads))
            bin_loads.append(offset + length)
        yield offset


def reference_chunks(rows, encode, capacity):
    for doc_id, text, _ in rows:
        token_ids = [*encode(text), 0]
        boundaries = [
            0,
            *range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity),
        ]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, chunk_index, start, end - start, pack(
                f"<{end - start}I", *token_ids[start:end]
            )


def validate_sequences(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        *offsets, total_length = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and total_length <= capacity
    return sequences


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bitset_matches_linear_search(lengths, max_open_bins):
    bins = packing.OpenBins(20, max_open_bins)
    bin_loads = Counter()
    for length, expected_offset in zip(
        lengths, reference_best_fit(lengths, 20, max_open_bins)
    ):
        bin_id, offset = bins.place(length)
        assert (
            offset == expected_offset == bin_loads[bin_id]
            and bins.open <= max_open_bins
        )
        bin_loads[bin_id] += length


def test_fullest_bin_closes_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(length) for length in (6, 8, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
    ]


def test_job_packs_all_tokens_with_high_utilization(spark, medium_data, ids_of):
    rows = jobs.best_fit_packing(spark, medium_data).collect()
    expected = [
        (*metadata, crc32(token_bytes))
        for *metadata, token_bytes in reference_chunks(
            read_document_rows(medium_data), ids_of, 2048
        )
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        len(validate_sequences(rows, 2048))
        <= 1.005 * sum(row.length for row in rows) / 2048 + 1
    )


def test_multi_bucket_packing_is_independent_of_partitioning(
    spark, like_a_cluster, tokenizer
):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, n % 40)) for n in range(300)]
    )

    def collect_assignments(df):
        chunks_df = packing.tokenize_and_split(df, tokenizer, capacity=64)
        return sorted(
            packing.assign_to_sequences(
                chunks_df, 300, capacity=64, open_bins=4, wave_documents=10
            ).collect()
        )

    assignments = collect_assignments(docs_df)
    assert (
        len({sequence_id >> 32 for sequence_id in validate_sequences(assignments, 64)})
        == 8
    )
    assert collect_assignments(docs_df.repartition(7)) == assignments


def test_duplicate_rows_are_distributed_across_buckets(spark, tokenizer):
    chunks_df = packing.tokenize_and_split(
        create_documents_df(spark, [(1, "same")] * 600), tokenizer
    )
    bucket_counts = Counter(
        row.sequence_id >> 32
        for row in packing.assign_to_sequences(
            chunks_df, 600, wave_documents=15
        ).collect()
    )
    assert bucket_counts.total() == 600 and max(bucket_counts.values()) < 150


def test_edge_case_rows_round_trip_through_sequences(awkward, tokenizer, ids_of):
    packed_df = packing.pack_documents(awkward, tokenizer)
    rows = packed_df.collect()
    expected = list(reference_chunks(EDGE_CASE_DOCUMENTS, ids_of, 2048))
    validate_sequences(rows, 2048)
    assert Counter(
        (row.doc_id, row.piece, row.start, row.length, bytes(row.ids)) for row in rows
    ) == Counter(expected)

    unpacked = Counter()
    for row in packing.assemble_sequences(packed_df).collect():
        end_offsets = list(accumulate(4 * length for length in row.lengths))
        unpacked.update(
            (doc_id, bytes(row.ids[start:end]))
            for doc_id, start, end in zip(row.doc_ids, [0, *end_offsets], end_offsets)
        )
    assert unpacked == Counter((chunk[0], chunk[-1]) for chunk in expected)
    assert [
        list(iter_unpack("<I", row.ids)) for row in rows if row.doc_id in (1, 2)
    ] == [[(0,)], [(0,)]]


def test_document_at_exact_capacity_is_not_split(spark, tokenizer):
    docs_df = create_documents_df(spark, [(1, " a" * 7), (2, " a" * 8), (3, " a" * 15)])
    chunks_df = packing.tokenize_and_split(docs_df, tokenizer, capacity=8).select(
        "doc_id", "piece", "length"
    )
    assert sorted(chunks_df.collect()) == [
        (1, 0, 8),
        (2, 0, 1),
        (2, 1, 8),
        (3, 0, 8),
        (3, 1, 8),
    ]


def test_handles_empty_input(empty, tokenizer):
    assert packing.assemble_sequences(
        packing.pack_documents(empty, tokenizer)
    ).isEmpty()
