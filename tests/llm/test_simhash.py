"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

from collections import Counter
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pytest
from xxhash import xxh64_intdigest

from cellweek.errors import ValidationError
from cellweek.llm import jobs, simhash
from cellweek.operators.components import find_connected_components
from cellweek.sources.inputs import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    read_document_rows,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_connected_components(values, max_distance):
    """Map each value to the smallest value in its connected component."""
    roots = {}
    for start in sorted(values):
        frontier = [] if start in roots else [start]
        while frontier:
            roots |= dict.fromkeys(frontier, start)
            unvisited = set(values) - roots.keys()
            frontier = [
                b
                for b in unvisited
                if any(((a ^ b) % 2**64).bit_count() <= max_distance for a in frontier)
            ]
    return roots


def expected_rows(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, _ in rows]
    roots = reference_connected_components({value for _, value in fingerprints}, 4)
    ids_by_root = {value: [] for value in roots.values()}
    for doc_id, value in fingerprints:
        ids_by_root[roots[value]] += [] if doc_id is None else [doc_id]
    return Counter(
        (doc_id, value, min(ids_by_root[roots[value]], default=None))
        for doc_id, value in fingerprints
    )


def test_job_matches_brute_force(spark, medium_data):
    result = jobs.simhash_near_duplicates(spark, medium_data).collect()
    expected = expected_rows(read_document_rows(medium_data))
    assert {row[:3] for row in result} == {
        (doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected
    }
    assert len({row.component_id for row in result}) < len(
        {row.fingerprint for row in result}
    )


@pytest.mark.parametrize(
    ("segments", "max_distance", "tile_side"),
    [(2, 4, 1024), (3, 4, 8), (4, 4, 8), (4, 1, 8)],
)
def test_chains_and_dense_clusters_match_reference(
    spark, like_a_cluster, segments, max_distance, tile_side
):
    rng = Random(segments)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [flip_bits(2**63 + 5, rng.randrange(4)) for _ in range(150)]
    for _ in range(60):
        values.append(rng.getrandbits(64))
        for _ in range(5):
            values.append(flip_bits(values[-1], max_distance + (rng.random() < 0.3)))
    signed = {value - 2**64 * (value >= 2**63) for value in values}

    df = create_small_dataframe(
        spark, [[value] for value in signed], "fingerprint long"
    )
    actual = dict(
        find_connected_components(
            simhash.find_near_duplicate_edges(df, max_distance, segments, tile_side)
        ).collect()
    )
    assert {
        value: actual.get(value, value) for value in signed
    } == reference_connected_components(signed, max_distance)


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    cluster_rows = [[1 << high | 1 << low] for high in range(40) for low in range(high)]
    edges_df = simhash.find_near_duplicate_edges(
        create_small_dataframe(spark, cluster_rows, "fingerprint long"), 4, 4
    )
    assert len(cluster_rows) <= edges_df.count() < 30 * len(cluster_rows)


def test_oversized_buckets_preserve_connected_components(spark):
    rng = Random(1)
    values = {sum(1 << bit for bit in rng.sample(range(26), 7)) for _ in range(900)}
    df = create_small_dataframe(
        spark, [[value] for value in values], "fingerprint long"
    )
    actual = dict(
        find_connected_components(simhash.find_near_duplicate_edges(df, 4, 4)).collect()
    )
    expected = reference_connected_components(values, 4)
    assert {value: actual.get(value, value) for value in values} == expected
    assert 1 < len(set(expected.values())) < 100


def test_segment_count_decreases_with_fingerprint_count():
    assert [
        simhash.choose_segment_count(count) for count in (0, 10**5, 10**8, 10**11)
    ] == [4, 4, 3, 2]


def test_segment_count_avoids_large_hamming_balls_until_buckets_overflow():
    assert [simhash.choose_segment_count(count) for count in (10**7, 10**10)] == [4, 3]
    assert simhash.choose_segment_count(10**10, max_distance=10) == 3
    assert simhash.choose_segment_count(10**5, max_distance=1) == 2


def test_groups_edge_case_documents(awkward):
    result = simhash.near_duplicate_groups(awkward).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    ) == expected_rows(EDGE_CASE_DOCUMENTS)
    assert {row[1:] for row in result if row.doc_id in (1, 2, 3)} == {(0, 1, 3)}


def test_deduplication_keeps_one_complete_row_per_group(awkward):
    deduplicated_df = simhash.drop_near_duplicates(awkward)
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == awkward.dtypes and set(rows) <= set(
        awkward.collect()
    )
    assert Counter(row.doc_id for row in rows) == Counter(
        [1, 4, 5, 6, 7, 7, 8, None, -(2**63), 2**63 - 1]
    )


def test_drops_near_duplicate_and_keeps_unrelated_document(spark):
    text = generate_text(1, 2000)
    docs_df = create_documents_df(
        spark,
        [
            (3, text),
            (2, text.replace("ka", "KA") + " more"),
            (5, generate_text(2, 2000)),
        ],
    )
    assert {row.doc_id for row in simhash.drop_near_duplicates(docs_df).collect()} == {
        2,
        5,
    }


def test_empty_table_and_invalid_parameters(empty):
    assert (
        simhash.near_duplicate_groups(empty).isEmpty()
        and simhash.drop_near_duplicates(empty).isEmpty()
    )
    with pytest.raises(ValidationError):
        simhash.near_duplicate_groups(empty, segments=1)
