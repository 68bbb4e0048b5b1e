"""NumPy kernels that run inside Spark tasks, each on a bounded batch of data."""

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_graph_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Given an edge list, label nodes 0 to ``num_nodes`` - 1 with the smallest node in their connected component."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        edge_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root != root[root]).any():
            root = root[root]
    return root


def label_lattice_components(
    points: np.ndarray, offsets: list[tuple[int, ...]]
) -> np.ndarray:
    """Label sorted, distinct lattice points with the index of the first point in their connected component.

    Two points are adjacent if they differ by one of the offsets, whose elements are -1, 0 or 1.
    """
    padded = points - points.min(axis=0) + 1
    shape = padded.max(axis=0) + 2
    point_keys = np.ravel_multi_index(padded.T, shape)
    neighbor_keys = np.concatenate(
        [np.ravel_multi_index((padded + offset).T, shape) for offset in offsets]
    )
    candidates = np.searchsorted(point_keys, neighbor_keys).clip(
        max=len(point_keys) - 1
    )
    matches = np.flatnonzero(point_keys[candidates] == neighbor_keys)
    return label_graph_components(
        len(point_keys), matches % len(point_keys), candidates[matches]
    )


def pool_adjacent_violators(
    rows: np.ndarray, positives: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Pool adjacent points until positive rates strictly increase in each group; return each pool's start index."""
    starts = np.arange(len(rows))
    while True:
        rates = positives / rows
        boundaries = np.flatnonzero(
            is_group_start[starts] | np.r_[True, rates[1:] > rates[:-1]]
        )
        if len(boundaries) == len(starts):
            return starts
        starts = starts[boundaries]
        rows = np.add.reduceat(rows, boundaries)
        positives = np.add.reduceat(positives, boundaries)


def path_contributions(values: np.ndarray, nodes: dict[str, np.ndarray]) -> np.ndarray:
    """Attribute each change in hotspot rate along a row's decision paths to the split feature.

    ``values`` has one column per input feature: a z-score, or the index of the active one-hot indicator.
    Returns the contributions in the same shape, averaged over the trees.
    """
    contributions = np.zeros(values.shape)
    for root in nodes["roots"]:
        rows = np.arange(len(values))
        node_ids = np.full(len(values), root)
        while (is_internal := nodes["left"][node_ids] >= 0).any():
            rows = rows[is_internal]
            node_ids = node_ids[is_internal]
            column = nodes["input"][node_ids]
            indicator = nodes["indicator"][node_ids]
            value = values[rows, column]
            value = np.where(indicator >= 0, value == indicator, value)
            child_ids = np.where(
                value <= nodes["threshold"][node_ids],
                nodes["left"][node_ids],
                nodes["right"][node_ids],
            )
            contributions[rows, column] += (
                nodes["rate"][child_ids] - nodes["rate"][node_ids]
            )
            node_ids = child_ids
    return contributions / len(nodes["roots"])


# Inverse CDF lookup table of Poisson(1) bootstrap weights, with 65,536 equally likely entries.
_DRAWS = np.searchsorted(
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_FIRST_NONZERO_DRAW = int(np.searchsorted(_DRAWS, 1))


def sample_subsets(
    rng: np.random.Generator, num_subsets: int, size: int, population_size: int
) -> np.ndarray:
    """Uniformly sample ``num_subsets`` sorted rows of ``size`` distinct integers below ``population_size``."""
    if size >= population_size:
        return np.tile(np.arange(population_size), (num_subsets, 1))
    subsets = rng.integers(population_size, size=(num_subsets, size))
    pending = np.arange(num_subsets)
    while len(pending):
        samples = np.sort(subsets[pending])
        is_duplicate = samples[:, 1:] == samples[:, :-1]
        samples[:, 1:][is_duplicate] = rng.integers(
            population_size, size=is_duplicate.sum()
        )
        subsets[pending] = samples
        pending = pending[is_duplicate.any(axis=1)]
    return subsets


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    packed_bytes = np.packbits(mask, bitorder="little")
    return np.concatenate(
        [packed_bytes, np.zeros(-len(packed_bytes) % 8, np.uint8)]
    ).view(np.int64)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)


def _find_set_bits(
    words: np.ndarray, bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and source entry of each set bit, given word indices ``words`` and their ``bits``."""
    packed_bytes = np.ascontiguousarray(bits).view(np.uint8)
    nonzero_bytes = np.flatnonzero(packed_bytes != 0)
    bit_idx = np.flatnonzero(_unpack_bits(packed_bytes.take(nonzero_bytes)))
    byte_idx = nonzero_bytes.take(bit_idx >> 3)
    entry_idx = byte_idx >> 3
    return words.take(entry_idx) << 6 | (byte_idx & 7) << 3 | bit_idx & 7, entry_idx


def _nonzero_words(bitset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    (words,) = (bitset != 0).nonzero()
    return words, bitset.take(words)


def _get_node_rows(
    node_bitsets: dict[int, tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each node's ``_nonzero_words`` output into row indices and their node IDs."""
    if not node_bitsets:
        return np.zeros(0, int), np.zeros(0, int)
    words, bits = zip(*node_bitsets.values())
    rows, entry_idx = _find_set_bits(np.concatenate(words), np.concatenate(bits))
    return rows, np.repeat(list(node_bitsets), list(map(len, words))).take(entry_idx)


class RowBitsets:
    """A batch of rows with subsets stored as bitsets, so that a tree split processes 64 rows per operation.

    ``numbers`` and ``indicators`` have one array row per input feature. Splittable indicator codes are below ``span``.
    Only the nonzero words of each indicator are stored, which is compact when rows are sorted by indicator.
    """

    # A bitset costs the same however sparse it is, so nodes below this fraction of the rows use row indices instead.
    SMALLEST_SHARE = 1 / 128

    # The fixed overhead per bitset node equals the cost of routing this many rows by index, regardless of batch size.
    FEWEST_ROWS = 1000

    def __init__(self, numbers: np.ndarray, indicators: np.ndarray, span: int):
        self._table = np.concatenate([numbers, indicators])
        self.size = numbers.shape[1]
        self.numbers, self.indicators = np.split(self._table, [len(numbers)])
        self._all, self._right_sides, self._highest = (
            _pack_bits(np.ones(self.size, bool)),
            {},
            self._table.max(),
        )
        order = np.argsort(
            indicators.astype(np.min_scalar_type(span)), axis=None, kind="stable"
        )
        codes = indicators.take(order)
        rows = order % self.size
        starts = np.flatnonzero(
            np.diff(codes, prepend=-1) | np.diff(rows >> 6, prepend=-1)
        )
        entries = np.column_stack(
            [
                codes[starts],
                rows[starts] >> 6,
                np.bitwise_or.reduceat(1 << (rows & 63), starts),
            ]
        )
        self._entries = np.split(
            entries, np.searchsorted(entries[:, 0], np.arange(span), "right")
        )
        self._lines = np.full(span + 1, len(numbers))
        self._lines[entries[:, 0]] = len(numbers) + order[starts] // self.size

    def _right_side(self, column: int, low: float) -> np.ndarray:
        if (column, low) not in self._right_sides:
            self._right_sides[column, low] = _pack_bits(self.numbers[column] >= low)
        return self._right_sides[column, low]

    def descend(
        self,
        left: np.ndarray,
        right: np.ndarray,
        column: np.ndarray,
        low: np.ndarray,
        weight: np.ndarray,
        row_mask: np.ndarray | None = None,
        node_mask: np.ndarray | None = None,
    ) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
        """Route rows through a tree. Return a bitset per dense leaf, the remaining row indices, and their leaf IDs.

        Leaves have a negative ``left``. A row goes ``right`` if its value in a numeric ``column`` is at least ``low``,
        or if a categorical one has indicator ``low`` set. Node ``weight`` selects the representation, never the route.
        If given, ``row_mask`` selects the rows to route and ``node_mask`` selects the nodes to visit.
        """
        is_dense = weight >= weight[0] * max(
            self.SMALLEST_SHARE, self.FEWEST_ROWS / self.size
        )
        node_mask = np.ones(len(left), bool) if node_mask is None else node_mask
        is_numeric = column < len(self.numbers)
        dense_leaves = {}
        sparse_by_depth = defaultdict(dict)
        stack = [(0, 0, self._all.copy() if row_mask is None else _pack_bits(row_mask))]
        while stack:
            node, depth, bitset = stack.pop()
            if not node_mask[node]:
                continue
            if not is_dense[node]:
                sparse_by_depth[depth][node] = _nonzero_words(bitset)
            elif left[node] < 0:
                dense_leaves[node] = bitset
            elif is_numeric[node]:
                right_bitset = bitset & self._right_side(
                    column.item(node), low.item(node)
                )
                bitset ^= right_bitset
                stack += (left.item(node), depth + 1, bitset), (
                    right.item(node),
                    depth + 1,
                    right_bitset,
                )
            else:
                # Only the indicator's nonzero words change, and the left child reuses its parent's bitset in place.
                entries = self._entries[int(low[node])]
                right_child = right.item(node)
                words = entries[:, 1]
                parent_bits = bitset.take(words)
                right_bits = parent_bits & entries[:, 2]
                bitset[words] = parent_bits ^ right_bits
                stack.append((left.item(node), depth + 1, bitset))
                if is_dense[right_child]:
                    right_bitset = np.zeros(len(bitset), np.int64)
                    right_bitset[words] = right_bits
                    stack.append((right_child, depth + 1, right_bitset))
                elif node_mask[right_child]:
                    sparse_by_depth[depth + 1][right_child] = words, right_bits

        offsets = self.size * np.where(
            is_numeric,
            column,
            self._lines.take(np.where(is_numeric, 0, low).astype(int)),
        )
        high = np.where(is_numeric, self._highest, low)
        children = np.where(left < 0, np.arange(len(left)), [left, right]).T.ravel()
        should_descend, (rows, node_ids), depth = (
            node_mask & (left >= 0),
            _get_node_rows({}),
            min(sparse_by_depth, default=0),
        )
        while sparse_by_depth or should_descend.take(node_ids).any():
            values = self._table.take(offsets.take(node_ids) + rows)
            node_ids = children.take(
                2 * node_ids
                + ((values >= low.take(node_ids)) & (values <= high.take(node_ids)))
            )
            if depth in sparse_by_depth:
                rows, node_ids = map(
                    np.concatenate,
                    zip((rows, node_ids), _get_node_rows(sparse_by_depth.pop(depth))),
                )
            depth += 1
        selected = np.flatnonzero(node_mask.take(node_ids))
        return dense_leaves, rows.take(selected), node_ids.take(selected)

    def rows(self, bitset: np.ndarray) -> np.ndarray:
        """Return the indices of the rows in a bitset."""
        words = np.flatnonzero(bitset != 0)
        if 2 * len(words) > len(bitset):
            return np.flatnonzero(_unpack_bits(bitset))
        bit_idx = np.flatnonzero(_unpack_bits(bitset.take(words)))
        return words.take(bit_idx >> 6) << 6 | bit_idx & 63

    def owners(self, disjoint_bitsets: list[np.ndarray]) -> np.ndarray:
        """Return the index of the bitset containing each row, or 0 if none. Each index bit is a union of bitsets."""
        set_ids = np.zeros(
            64 * len(self._all), np.min_scalar_type(len(disjoint_bitsets))
        )
        for bit in reversed(range(len(disjoint_bitsets).bit_length())):
            union = np.zeros_like(self._all)
            for set_id, bitset in enumerate(disjoint_bitsets):
                if set_id >> bit & 1:
                    union |= bitset
            set_ids += set_ids + _unpack_bits(union)
        return set_ids[: self.size]

    def overlaps(self, bitset: np.ndarray, indicators: list[int]) -> np.ndarray:
        """Intersect a bitset with each indicator and return the nonzero (indicator, word index, bits) entries."""
        entries = np.concatenate([self._entries[indicator] for indicator in indicators])
        entries[:, 2] &= bitset.take(entries[:, 1])
        return entries.compress(entries[:, 2] != 0, axis=0)


def _iter_candidate_codes(
    bitsets: RowBitsets,
    rows: np.ndarray,
    slots: np.ndarray,
    choices: np.ndarray,
    span: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (rows, slots, codes) for each row's candidate features. A slot indexes a sorted row of ``choices``."""
    # Pack eight slots per byte so that the lookup table fits in the CPU cache.
    slot_ids = np.arange(len(choices))
    candidate_bitmap = np.zeros((len(choices) // 8 + 1) * span, np.uint8)
    offsets = (slot_ids >> 3) * span
    bits = (1 << (slot_ids & 7)).astype(np.uint8)
    np.add.at(
        candidate_bitmap,
        (offsets[:, None] + choices).ravel(),
        bits.repeat(choices.shape[1]),
    )
    offsets = offsets.take(slots)
    bits = bits.take(slots)
    for indicators in bitsets.indicators:
        codes = indicators.take(rows)
        matches = np.flatnonzero(candidate_bitmap.take(offsets + codes) & bits != 0)
        yield rows.take(matches), slots.take(matches), codes.take(matches)
    for columns in choices.T:
        matches = np.flatnonzero((columns < len(bitsets.numbers)).take(slots))
        rows = rows.take(matches)
        slots = slots.take(matches)
        yield rows, slots, bitsets.numbers.take(
            (columns * bitsets.size).take(slots) + rows
        )
        if not len(rows):
            return


def _flag_ancestor_paths(node_ids: np.ndarray, left_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the given nodes and their ancestors. Each right child's ID must be its left sibling's plus 1."""
    parents = np.zeros(len(left_ids), int)
    on_path = np.zeros(len(left_ids), bool)
    splits = np.flatnonzero(left_ids >= 0)
    parents[left_ids[splits]] = parents[left_ids[splits] + 1] = splits
    while not on_path[node_ids].all():
        on_path[node_ids], node_ids = True, parents[node_ids]
    return on_path


def compute_split_histograms(
    bitsets: RowBitsets,
    labels: np.ndarray,
    row_seeds: np.ndarray,
    nodes: np.ndarray,
    is_active: np.ndarray,
    depth: int,
    code_to_feature: np.ndarray,
    max_features: int,
    bootstrap: bool,
    seed: tuple[int, ...],
) -> dict[str, np.ndarray]:
    """Compute class counts per active node and candidate feature code, routing only in-bag rows to those nodes.

    Code -1 holds a node's totals, which are counted for the root and copied from ``nodes`` for any other node.
    Bootstrap weights are determined by ``row_seeds`` and ``seed``, and each node's candidate features by ``seed``,
    so both are consistent across tasks.
    """
    active_nodes = np.flatnonzero(is_active)
    num_numeric = len(bitsets.numbers)
    num_features = code_to_feature[-1] + 1
    span = len(code_to_feature) + 1
    subsets = sample_subsets(
        np.random.default_rng([*seed, 1 + depth]),
        len(active_nodes),
        max_features,
        num_features,
    )
    is_numeric = subsets < num_numeric
    choices = np.where(
        is_numeric, subsets, subsets + len(code_to_feature) - num_features
    )
    numeric_counts = is_numeric.sum(axis=1)
    node_to_slot = np.cumsum(is_active) - 1
    hash_multiplier = np.random.default_rng([*seed, 0]).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    draw_idx = (row_seeds * hash_multiplier >> 48).astype(np.uint16)

    def count_classes(
        rows: np.ndarray, groups: np.ndarray, num_groups: int
    ) -> np.ndarray:
        weights = _DRAWS.take(draw_idx.take(rows)) if bootstrap else None
        return np.bincount(
            2 * groups.astype(int, copy=False) + labels.take(rows),
            weights,
            2 * num_groups,
        ).reshape(-1, 2)

    node_totals = np.column_stack(
        [nodes["cold"][active_nodes], nodes["hot"][active_nodes]]
    )
    keys = [active_nodes * span]
    counts = [
        (
            node_totals
            if depth
            else count_classes(np.arange(bitsets.size), np.zeros(bitsets.size, int), 1)
        )
    ]
    overlaps = {}
    num_bins = np.searchsorted(code_to_feature, num_numeric)
    left_ids = np.where(nodes["high"] < 0, -1, nodes["left"])
    tree_arrays = (
        left_ids,
        left_ids + 1,
        nodes["input"],
        nodes["low"].astype(bitsets.numbers.dtype),
        nodes["cold"] + nodes["hot"],
    )
    dense_leaves, rows, node_ids = bitsets.descend(
        *tree_arrays,
        draw_idx >= _FIRST_NONZERO_DRAW if bootstrap else None,
        _flag_ancestor_paths(active_nodes, left_ids),
    )
    matches = _iter_candidate_codes(
        bitsets, rows, node_to_slot.take(node_ids), choices, span
    )
    rows, slots, codes = map(np.concatenate, zip(*matches))
    pair_keys, groups = np.unique(
        active_nodes.take(slots) * span + 1 + codes, return_inverse=True
    )
    keys.append(pair_keys)
    counts.append(count_classes(rows, groups, len(pair_keys)))
    for node, bitset in dense_leaves.items():
        numeric_count, candidates = (
            numeric_counts[node_to_slot[node]],
            choices[node_to_slot[node]],
        )
        if numeric_count < len(candidates):
            overlaps[node] = bitsets.overlaps(
                bitset, candidates[numeric_count:].tolist()
            )
        if numeric_count:
            rows = bitsets.rows(bitset)
            histogram = sum(
                count_classes(rows, bitsets.numbers[column].take(rows), num_bins)
                for column in candidates[:numeric_count]
            )
            nonempty_bins = np.flatnonzero(histogram[:, 0] + histogram[:, 1])
            keys.append(node * span + 1 + nonempty_bins)
            counts.append(histogram.take(nonempty_bins, axis=0))
    if overlaps:
        codes, words, bits = np.concatenate(list(overlaps.values())).T
        pair_keys = (
            np.repeat(list(overlaps), list(map(len, overlaps.values()))) * span
            + 1
            + codes
        )
        is_group_start, (rows, entry_idx) = np.diff(
            pair_keys, prepend=-1
        ) != 0, _find_set_bits(words, bits)
        keys.append(pair_keys[is_group_start])
        counts.append(
            count_classes(
                rows,
                (np.cumsum(is_group_start) - 1).take(entry_idx),
                is_group_start.sum(),
            )
        )

    (node, code), (negatives, positives) = (
        np.divmod(np.concatenate(keys), span),
        np.concatenate(counts).astype(np.int64).T,
    )
    keep_mask = (code == 0) | (negatives + positives > 0)
    return {
        "node": node[keep_mask],
        "code": code[keep_mask] - 1,
        "cold": negatives[keep_mask],
        "hot": positives[keep_mask],
    }


def predict_forest_proba(
    bitsets: RowBitsets, forest: list[dict[str, np.ndarray]]
) -> np.ndarray:
    """Predict each row's hotspot probability. ``shares`` stores class proportions as ``negative + positive * 1j``."""
    votes = np.zeros(bitsets.size, complex)
    for tree in forest:
        dense_leaves, rows, leaf_ids = bitsets.descend(
            tree["left"], tree["right"], tree["input"], tree["low"], tree["weight"]
        )
        class_probs = (
            tree["shares"]
            .take([*dense_leaves, 0])
            .take(bitsets.owners(list(dense_leaves.values())))
        )
        class_probs[rows] = tree["shares"].take(leaf_ids)
        votes += class_probs
    return votes.imag / (votes.real + votes.imag)


def _sum_by_index_pair(
    first: np.ndarray, second: np.ndarray, values: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat index and sum for each index pair. Sorts only if the key range exceeds the row count."""
    min_row = first.min(initial=size)
    min_col = second.min(initial=size)
    width = second.max(initial=min_col) - min_col + 1
    keys = (first - min_row) * width + (second - min_col)
    if keys.max(initial=0) < len(keys):
        sums = np.bincount(keys, values)
        keys, sums = np.flatnonzero(sums), sums[sums != 0]
    else:
        keys, inverse = np.unique(keys, return_inverse=True)
        sums = np.bincount(inverse, values)
    return (keys // width + min_row) * size + keys % width + min_col, sums


def log_loss_sums(
    block: np.ndarray, numeric: int, params: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute a block's weighted log loss, gradient and Hessian at ``params`` (coefficients, then the intercept).

    Each row holds its label, weight and ``numeric`` values, then its ascending indicator indices or -1. Each ``entry``
    is a flat index into a matrix holding one triangle of the Hessian, then a row for the gradient and one for the loss.
    """
    size = len(params)
    labels = block[:, 0]
    weights = block[:, 1]
    values = np.vstack([block[:, 2 : 2 + numeric].T, np.ones(len(block))])
    dense_indices = np.r_[:numeric, size - 1]
    indicators = block[:, 2 + numeric :].T.astype(np.int64, order="C")
    margins = params[dense_indices] @ values + np.where(
        indicators >= 0, params[indicators], 0
    ).sum(axis=0)
    loss_if_neg = np.logaddexp(0, margins)
    loss_if_pos = np.logaddexp(0, -margins)
    row_gradients = weights * (np.exp(-loss_if_pos) - labels)
    row_hessians = weights * np.exp(-loss_if_pos - loss_if_neg)

    weighted_values, (triu_rows, triu_cols) = values * row_hessians, np.triu_indices(
        len(dense_indices)
    )
    parts = [
        (
            dense_indices[triu_rows] * size + dense_indices[triu_cols],
            (weighted_values @ values.T)[triu_rows, triu_cols],
        )
    ]
    gradient = np.bincount(dense_indices, values @ row_gradients, size)
    for i, indices in enumerate(indicators):
        gradient += np.bincount(indices + 1, row_gradients, size + 1)[1:]
        for dense_idx, weighted_feature in zip(dense_indices, weighted_values):
            sums = np.bincount(indices + 1, weighted_feature)[1:]
            parts.append((dense_idx * size + np.flatnonzero(sums), sums[sums != 0]))
        # Indicators are 0 or 1, so their diagonal terms equal their intercept terms, which were computed last.
        parts.append((np.flatnonzero(sums) * (size + 1), sums[sums != 0]))
        for other_indices in indicators[i + 1 :]:
            both_set = (indices >= 0) & (other_indices >= 0)
            parts.append(
                _sum_by_index_pair(
                    indices[both_set],
                    other_indices[both_set],
                    row_hessians[both_set],
                    size,
                )
            )
    parts.append(
        (
            size * size + np.arange(size + 1),
            np.r_[gradient, weights @ np.where(labels, loss_if_pos, loss_if_neg)],
        )
    )
    return dict(zip(("entry", "value"), map(np.concatenate, zip(*parts))))


def solve_symmetric(
    row: np.ndarray,
    column: np.ndarray,
    values: np.ndarray,
    ridge: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, given one triangle and a ``ridge`` diagonal to add."""
    size, is_off_diagonal = len(rhs), row != column
    diagonal = ridge + np.bincount(
        row[~is_off_diagonal], values[~is_off_diagonal], size
    )
    row = row[is_off_diagonal]
    column = column[is_off_diagonal]
    values = values[is_off_diagonal]
    solution = np.zeros(size)
    residual = rhs
    direction = rhs / diagonal
    initial_error = error = residual @ direction
    for _ in range(10 * size):
        if not error > 1e-10 * initial_error:
            break
        matvec = np.bincount(row, values * direction[column], size) + np.bincount(
            column, values * direction[row], size
        )
        matvec = matvec + diagonal * direction
        step_size = error / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return solution
