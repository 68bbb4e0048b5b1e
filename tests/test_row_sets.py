"""Tests for computing tree split histograms and predictions with row bitsets."""

from collections import Counter
from unittest.mock import Mock, patch

import numpy as np
import pytest

from cellweek.functions import kernels
from cellweek.models import trees

INDICATORS = 900
FEATURES = np.r_[np.zeros(trees.BINS, int), 1 + np.arange(INDICATORS)]


def generate_encoded_rows(count):
    """Generate numeric bins, category codes (the highest means unseen), labels and bootstrap sampling keys."""
    rng = np.random.default_rng(count)
    bins = rng.integers(trees.BINS, size=count)
    codes = trees.BINS + rng.integers(INDICATORS + 1, size=count)
    return (
        bins,
        codes,
        rng.integers(2, size=count),
        rng.integers(2**64, size=count, dtype=np.uint64),
    )


def compute_child_node_counts(
    bins, codes, labels, sample_keys, max_features, bootstrap
):
    nodes = trees._make_leaves(0, [0, 0, 0], [0, 0, 0])
    nodes["left"][0], nodes["low"][0], nodes["high"][0] = 1, 20, trees.BINS - 1
    bitsets = kernels.RowBitsets(bins[None], codes[None], len(FEATURES))
    is_open = np.array([False, True, True])
    return kernels.compute_split_histograms(
        bitsets,
        labels,
        sample_keys,
        nodes,
        is_open,
        1,
        FEATURES,
        max_features,
        bootstrap,
        (42, 0),
    )


@pytest.mark.parametrize("count", [1, 63, 64, 65, 5000])
def test_histograms_match_row_by_row_counts(count):
    bins, codes, labels, sample_keys = generate_encoded_rows(count)
    expected, actual = Counter(), Counter()
    for bin_id, indicator, label in zip(bins, codes, labels):
        expected.update(
            (1 + (bin_id >= 20), code, label)
            for code in (bin_id, indicator)
            if code < len(FEATURES)
        )
    for node, code, negatives, positives in zip(
        *compute_child_node_counts(
            bins, codes, labels, sample_keys, 1 + INDICATORS, False
        ).values()
    ):
        actual.update({(node, code, 0): negatives, (node, code, 1): positives})
    assert actual == expected


def test_bootstrap_weights_are_computed_only_for_rows_with_candidate_features():
    with patch.object(kernels, "_DRAWS", Mock(wraps=kernels._DRAWS)) as draws_spy:
        compute_child_node_counts(*generate_encoded_rows(100_000), 9, True)
    assert 0 < sum(len(call.args[0]) for call in draws_spy.take.call_args_list) < 2000


def build_full_tree(bins, codes, depth):
    """Return a synthetic full tree with alternating numeric and indicator splits, and each row's leaf ID."""
    rng = np.random.default_rng(depth)
    num_internal = 2**depth - 1
    nodes = trees._make_leaves(0, np.zeros(2 * num_internal + 1), 0)
    row_nodes, nodes["cold"][0] = np.zeros(len(bins), int), len(bins)
    for level in range(depth):
        ids = np.arange(2**level - 1, 2 ** (level + 1) - 1)
        column = level % 2
        low = column * trees.BINS + rng.integers(
            4 if column else trees.BINS, size=len(ids)
        )
        nodes["left"][ids], nodes["input"][ids], nodes["low"][ids] = (
            2 * ids + 1,
            column,
            low,
        )
        nodes["high"][ids] = low if column else trees.BINS - 1
        row_nodes = (
            2 * row_nodes
            + 1
            + (
                codes == nodes["low"][row_nodes]
                if column
                else bins >= nodes["low"][row_nodes]
            )
        )
        nodes["cold"] += np.bincount(row_nodes, minlength=len(nodes))
    return nodes, row_nodes


def test_small_nodes_have_exact_counts_without_per_node_bitsets():
    bins, codes, labels, sample_keys = generate_encoded_rows(200_000)
    codes[1000:] = trees.BINS + codes[1000:] % 5
    nodes, leaves = build_full_tree(bins, codes, 10)
    is_open = (nodes["high"] < 0) & (np.arange(len(nodes)) % 7 > 0)
    bitsets = kernels.RowBitsets(bins[None], codes[None], len(FEATURES))
    actual = Counter()
    with patch.object(bitsets, "overlaps", wraps=bitsets.overlaps) as overlaps_spy:
        counts = kernels.compute_split_histograms(
            bitsets,
            labels,
            sample_keys,
            nodes,
            is_open,
            10,
            FEATURES,
            1 + INDICATORS,
            False,
            (42, 0),
        )
    assert 0 < overlaps_spy.call_count <= 128
    for node, code, negatives, positives in zip(*counts.values()):
        if code >= 0:
            actual.update({(node, code, 0): negatives, (node, code, 1): positives})
    entries = (
        entry for column in (bins, codes) for entry in zip(leaves, column, labels)
    )
    assert actual == Counter(
        entry for entry in entries if is_open[entry[0]] and entry[1] < len(FEATURES)
    )


def check_full_tree_counts(open_node_stride):
    """Verify a bootstrap sample's histograms and return the actual and expected traversed row indices."""
    bins, codes, labels, sample_keys = generate_encoded_rows(50_000)
    codes = trees.BINS + codes % 5
    nodes, leaves = build_full_tree(bins, codes, 8)
    is_open = (nodes["high"] < 0) & (np.arange(len(nodes)) % open_node_stride == 0)
    bitsets = kernels.RowBitsets(bins[None], codes[None], len(FEATURES))
    actual = Counter()
    with patch.object(bitsets, "descend", wraps=bitsets.descend) as descend_spy:
        counts = kernels.compute_split_histograms(
            bitsets,
            labels,
            sample_keys,
            nodes,
            is_open,
            8,
            FEATURES,
            1 + INDICATORS,
            True,
            (42, 0),
        )
    for node, code, negatives, positives in zip(*counts.values()):
        if code >= 0:
            actual.update({(node, code, 0): negatives, (node, code, 1): positives})
    hash_multiplier = np.random.default_rng([42, 0, 0]).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    sampled = np.arange(len(sample_keys)).repeat(
        kernels._DRAWS[sample_keys * hash_multiplier >> 48] * is_open[leaves]
    )
    assert actual == Counter(
        (leaves[row], column[row], labels[row])
        for column in (bins, codes)
        for row in sampled
    )
    large_node_bitsets, small_node_rows, _ = bitsets.descend(
        *descend_spy.call_args.args
    )
    return sorted(
        np.concatenate(
            [small_node_rows, *map(bitsets.rows, large_node_bitsets.values())]
        )
    ), sorted(set(sampled))


@pytest.mark.parametrize("is_open_every", [1, 3])
def test_traversal_visits_only_sampled_rows_of_open_nodes(is_open_every):
    traversed_rows, expected_rows = check_full_tree_counts(is_open_every)
    assert np.array_equal(traversed_rows, expected_rows)


def test_histograms_match_for_uint8_and_int_codes():
    bins, codes, labels, sample_keys = generate_encoded_rows(5000)
    features = np.r_[np.arange(7).repeat(trees.BINS), 7 + np.arange(30)]
    numeric_codes = bins + trees.BINS * np.arange(7)[:, None]
    indicator_codes = 7 * trees.BINS + codes[None] % 31

    def compute_histograms(dtype):
        bitsets = kernels.RowBitsets(
            numeric_codes.astype(dtype), indicator_codes.astype(dtype), 254
        )
        root = trees._make_leaves(0, [0], [0])
        return kernels.compute_split_histograms(
            bitsets,
            labels,
            sample_keys,
            root,
            np.array([True]),
            0,
            features,
            37,
            True,
            (42, 0),
        )

    np.testing.assert_equal(compute_histograms(np.uint8), compute_histograms(int))


def check_full_tree_votes(count):
    """Verify predictions for `count` rows against their leaf probabilities and return the number of bitset splits."""
    bins, codes, _, _ = generate_encoded_rows(count)
    codes = trees.BINS + codes % 5
    nodes, leaves = build_full_tree(bins, codes, 12)
    left = np.where(nodes["high"] < 0, -1, nodes["left"])
    probs = np.arange(len(nodes)) / 2**13
    tree = {
        "left": left,
        "right": left + 1,
        "input": nodes["input"],
        "low": nodes["low"],
        "weight": nodes["cold"],
    }
    bitsets = kernels.RowBitsets(bins[None], codes[None], len(FEATURES))
    with patch.object(bitsets, "_right_side", wraps=bitsets._right_side) as split_spy:
        assert (
            kernels.predict_forest_proba(
                bitsets, [tree | {"shares": 1 - probs + 1j * probs}]
            )
            == probs[leaves]
        ).all()
    return split_spy.call_count


def test_prediction_uses_bitsets_only_for_large_nodes():
    assert 0 < check_full_tree_votes(200_000) < 400


@pytest.mark.parametrize("count", [1, 65, 900])
def test_prediction_skips_bitset_splits_for_small_batches(count):
    assert check_full_tree_votes(count) == 0
