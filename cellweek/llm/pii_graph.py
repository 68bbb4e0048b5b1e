"""Skip-chain graph construction: tokens with features, linked to adjacent tokens and to their other mentions.

A token is a run of letters and digits, optionally joined by single punctuation marks. Every token is a node,
because names, usernames and passwords may be lowercase or written in a caseless script.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from cellweek.llm.batches import (
    DIGIT,
    LOWER,
    UPPER,
    build_char_class_table,
    code_points,
)
from cellweek.llm.pii_patterns import Span

_LETTER_OR_DIGIT = LOWER | UPPER | DIGIT
_NAME_MARK, _WORD_MARK, _INTRODUCER = 8, 16, 32
_MARKS = {_NAME_MARK: "._", _WORD_MARK: "-'’/+", _INTRODUCER: ":=@"}

# Pads every text so that context features do not leak between adjacent texts in a batch.
_SEPARATOR = "\nend of text\n"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LENGTH_CLASSES = [2, 3, 4, 5, 7, 12, 20]

# Edge kinds: adjacent tokens separated by one space where neither is a plain lowercase word, other adjacent
# tokens, and skip edges between mentions of the same token.
EDGE_KINDS = 3
NO_FEATURE = 0


def build_token_alphabet() -> np.ndarray:
    """Build the character class lookup table, including the punctuation classes used for tokens."""
    char_classes = build_char_class_table()
    for char_class, marks in _MARKS.items():
        char_classes[code_points(marks)] = char_class
    return char_classes


def _make_range_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a vectorized function that computes polynomial hashes of ranges of ``values`` from prefix sums."""
    powers = np.full(len(values) + 1, _HASH_MULTIPLIER, np.uint64).cumprod()
    prefix = np.cumulative_sum(values * powers[:-1], include_initial=True)
    # Dividing by the power at the range's start, modulo 2**64, makes the hash position-independent.
    inverse_of_last = np.uint64(pow(int(powers[-1]), -1, 2**64))
    return (
        lambda starts, ends: (prefix[ends] - prefix[starts])
        * powers[len(values) - starts]
        * inverse_of_last
    )


def _combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    """Combine the parts element-wise into 64-bit hashes."""
    hashes = np.ones(1, np.uint64)
    for part in parts:
        hashes = (hashes ^ hashes >> 29) * np.uint64(_HASH_MULTIPLIER) + np.uint64(part)
    return hashes


def _first_occurrence_index(ids: np.ndarray) -> np.ndarray:
    """Return the index of each id's first occurrence."""
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    first_idx = np.full(len(unique_ids), len(ids))
    np.minimum.at(first_idx, inverse, np.arange(len(ids)))
    return first_idx[inverse]


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    return _first_occurrence_index(ids) == np.arange(len(ids))


@dataclass(frozen=True)
class TokenGraph:
    """Token graph for a batch of texts. Offsets index the concatenated texts; ``origins`` holds each text's start."""

    origins: np.ndarray
    text_no: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    edges: tuple[np.ndarray, ...]

    def nodes_in(self, text_no: int, span: Span) -> slice:
        """Return the slice of nodes that overlap a span of the given text."""
        origin = self.origins[text_no]
        first = np.searchsorted(self.ends, origin + span.start, "right")
        return slice(first, np.searchsorted(self.starts, origin + span.end))


def build_graph(texts: Sequence[str], alphabet: np.ndarray) -> TokenGraph:
    """Build one graph for a batch of complete texts, with no edges between texts.

    Tokens count as mentions of each other if they differ only in case and internal punctuation.
    """
    joined = _SEPARATOR.join(["", *texts, ""])
    origins = np.cumsum(
        [len(_SEPARATOR)] + [len(text) + len(_SEPARATOR) for text in texts[:-1]]
    )
    char_classes = alphabet.take(code_points(joined))
    # Dotted capital I is the only letter that gets longer when lowercased, which would shift the offsets.
    lowered = code_points(joined.replace("İ", "I").lower())

    is_alnum = char_classes & _LETTER_OR_DIGIT > 0
    in_token = is_alnum.copy()
    in_token[1:-1] |= (
        (char_classes[1:-1] & (_NAME_MARK | _WORD_MARK) > 0)
        & is_alnum[:-2]
        & is_alnum[2:]
    )
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts, ends = boundaries.reshape(-1, 2).T
    token_flags, gap_flags = (
        np.bitwise_or.reduceat(char_classes, boundaries).reshape(-1, 2).T
    )
    text_no = np.searchsorted(origins, starts, "right") - 1
    idx = np.flatnonzero(
        (text_no >= 0) & (ends <= (origins + [len(text) for text in texts])[text_no])
    )
    text_no = text_no[idx]

    hash_shape = _make_range_hasher(np.where(is_alnum, char_classes, lowered))
    hash_alnum = _make_range_hasher(lowered[is_alnum])
    alnum_offsets = np.cumulative_sum(is_alnum, include_initial=True)

    token_hashes = hash_alnum(alnum_offsets[starts], alnum_offsets[ends])
    gap_after = hash_shape(ends[:-1], starts[1:])
    is_plain = token_flags & (UPPER | DIGIT | _NAME_MARK) == 0

    word = token_hashes[idx]
    prev_word = token_hashes[idx - 1]
    gap = gap_after[idx - 1]
    transition = _combine_hashes(is_plain[idx - 1], gap, is_plain[idx])
    length = ends[idx] - starts[idx]
    has_digit = token_flags[idx] & DIGIT > 0
    templates = [
        (np.zeros_like(word),),
        (word,),
        (
            char_classes[starts[idx]],
            token_flags[idx],
            np.digitize(length, _LENGTH_CLASSES) * has_digit,
        ),
        (hash_shape(starts[idx], ends[idx]) * has_digit,),
        (prev_word, gap),
        (token_hashes[idx - 2], prev_word),
        # Without capitalization, the phrase before a first name is the only signal that a surname may follow.
        (token_hashes[idx - 2], gap_after[idx - 2], transition),
        (token_hashes[idx - 3], token_hashes[idx - 2], transition),
        (gap,),
    ]
    features = np.stack(
        [
            _combine_hashes(template_id, *parts)
            for template_id, parts in enumerate(templates)
        ]
    )
    features[-1, gap_flags[idx - 1] & _INTRODUCER == 0] = NO_FEATURE

    # Link every later mention to the first, which needs one edge per mention rather than per pair.
    nodes = np.arange(len(idx))
    first = np.where(
        length >= np.where(has_digit, 4, 2),
        _first_occurrence_index(_combine_hashes(word, text_no)),
        nodes,
    )
    skip_edges = np.stack([first, nodes])[:, first != nodes]

    # Deduplicate features and chain edges across a token's mentions so that weak evidence does not accumulate.
    for template in features:
        template[~_is_first_occurrence(_combine_hashes(template, first))] = NO_FEATURE
    left = np.flatnonzero((np.diff(idx) == 1) & (np.diff(first) != 0))
    left = left[_is_first_occurrence(_combine_hashes(first[left], first[left + 1]))]
    chain_edges = np.stack([left, left + 1])
    is_single_space = (starts[idx[left] + 1] - ends[idx[left]] == 1) & (
        lowered[ends[idx[left]]] == ord(" ")
    )
    is_compound = is_single_space & ~is_plain[idx[left]] & ~is_plain[idx[left] + 1]
    edges = (chain_edges[:, is_compound], chain_edges[:, ~is_compound], skip_edges)
    return TokenGraph(origins, text_no, starts[idx], ends[idx], features, edges)
