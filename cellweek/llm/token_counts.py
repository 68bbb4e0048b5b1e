"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree whose leaves are short chunks of whole pre-tokens and whose nodes store
the character and token counts of their subtrees. An edit locates the affected leaves by character count,
re-encodes only those leaves, and updates their ancestors. The root then holds the exact new token count.
"""

import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    sort_array,
    struct,
)

from cellweek.errors import ValidationError
from cellweek.llm.batches import iter_texts
from cellweek.llm.documents import nest_columns, text_or_empty, unnest_columns
from cellweek.llm.tokenizer import ByteBpe
from cellweek.operators.frames import union_tables
from cellweek.operators.ordering import add_row_numbers
from cellweek.sources.scratch import materialize

LEAF_CHARS = 128
EDITS_PER_PASS = 50_000
EDITS_TYPE = "array<struct<start: long, length: long, text: string>>"

# Pre-token boundaries that depend only on the two adjacent characters, so edits elsewhere cannot affect them.
_SAFE_TOKEN_BOUNDARY = r"(?<=\S)(?=[ \t-\r])|(?<=[^\W_])(?=[.,;:!?/、。，])"

# Maximum leaf size, as a multiple of the target size, before the tree is rebuilt with more leaves.
_MAX_LEAF_SIZE_FACTOR = 4

MeasureFn = Callable[[str], np.ndarray]


def _measure_leaves(text: str, tokenizer: ByteBpe, leaf_chars: int) -> np.ndarray:
    """Return (character, token) counts per leaf, ending each leaf at the first safe boundary after ``leaf_chars``."""
    chunks = re.findall(rf"(?s).{{{leaf_chars},}}?(?:{_SAFE_TOKEN_BOUNDARY})|.+", text)
    return np.array(
        [(len(chunk), len(tokenizer.encode(chunk))) for chunk in chunks], "<i4"
    ).reshape(-1, 2)


class TokenTree:
    """Segment tree of (character, token) counts in heap order: node 1 is the root and leaves fill the second half."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "TokenTree":
        capacity = 1 << max(0, len(leaves) - 1).bit_length()
        tree = cls(np.zeros((2 * capacity, 2), "<i4"))
        tree._overwrite(capacity, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenTree":
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    @property
    def chars(self) -> int:
        return int(self.sums[1, 0])

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _overwrite(self, node: int, leaves: np.ndarray) -> None:
        """Overwrite consecutive leaves starting at ``node`` and recompute only their ancestors."""
        low, high = node, node + len(leaves)
        self.sums[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.sums[2 * low : 2 * high]
            self.sums[low:high] = children[::2] + children[1::2]

    def _locate(self, position: int) -> tuple[int, int, int]:
        """Return the (node, start, end) of the leaf containing ``position``, which is clamped to the text."""
        position = max(0, min(position, self.chars - 1))
        node, start = 1, 0
        while 2 * node < len(self.sums):
            node *= 2
            if position >= (middle := start + int(self.sums[node, 0])):
                node, start = node + 1, middle
        return node, start, start + int(self.sums[node, 0])

    def follow(
        self,
        edited_text: str,
        start: int,
        end: int,
        measure_fn: MeasureFn,
        max_leaf_chars: int,
    ) -> int:
        """Update the tree after replacing characters ``start`` to ``end``; return how many were re-encoded."""
        # Include one character of context on each side so both outer token boundaries remain valid.
        (first_leaf, low, _), (last_leaf, _, high) = self._locate(
            start - 1
        ), self._locate(end)
        region = edited_text[low : high + len(edited_text) - self.chars]
        leaves = measure_fn(region)
        num_slots = last_leaf + 1 - first_leaf

        packed_leaves = np.zeros((num_slots, 2), "<i4")
        np.add.at(
            packed_leaves, np.minimum(np.arange(len(leaves)), num_slots - 1), leaves
        )
        if len(leaves) <= num_slots or packed_leaves[-1, 0] <= max_leaf_chars:
            self._overwrite(first_leaf, packed_leaves)
        else:
            spliced = np.concatenate(
                [
                    self.sums[len(self.sums) // 2 : first_leaf],
                    leaves,
                    self.sums[last_leaf + 1 :],
                ]
            )
            self.sums = self.over(spliced[spliced[:, 0] > 0]).sums
        return len(region)


def count_tokens(
    docs: DataFrame, tokenizer: ByteBpe, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` column required by ``apply_edits``, without a shuffle.

    Null and empty texts have zero tokens, and texts are never truncated. Rows are processed independently,
    so null IDs and duplicates need no special handling. Existing columns are preserved unless they share
    a name with an output column. Empty input produces empty output.
    """

    @arrow_udf("n_tokens long, token_tree binary")
    def build_token_trees(texts: pa.Array) -> pa.Array:
        trees = (
            TokenTree.over(_measure_leaves(text, tokenizer, leaf_chars))
            for text in iter_texts(texts)
        )
        result_type = pa.struct({"n_tokens": pa.int64(), "token_tree": pa.binary()})
        return pa.array(
            [(tree.tokens, tree.sums.tobytes()) for tree in trees], result_type
        )

    with_counts = nest_columns(docs, result=build_token_trees(text_or_empty()))
    return unnest_columns(
        with_counts,
        n_tokens=col("result.n_tokens"),
        token_tree=col("result.token_tree"),
    )


def attach_edits(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add a sorted ``edits`` array to each row from a log of (doc_id, edit_no, start, length, text).

    Edits are ordered by edit_no, nulls first, with ties broken by the remaining fields. Duplicate entries
    are preserved. Entries with unknown or null IDs are ignored; rows that share an ID get the same edits.
    A document's edits are order-dependent and collected into a single row, so use ``replay_edit_log``
    for logs of unknown size.
    """
    entries = sort_array(
        collect_list(struct("edit_no", struct("start", "length", "text").alias("edit")))
    )
    edits = (
        edit_log.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(entries["edit"].alias("edits"))
    )
    return unnest_columns(
        nest_columns(docs, doc_id=col("doc_id")).join(edits, "doc_id", "left"),
        edits=col("edits"),
    )


def _apply_text_edits(
    text: str,
    tree_bytes: bytes | None,
    edits: list[dict],
    measure_fn: MeasureFn,
    max_leaf_chars: int,
) -> tuple:
    tree = tree_bytes and TokenTree.from_bytes(tree_bytes)
    encoded_chars = 0
    if not tree or tree.chars != len(text):
        tree = TokenTree.over(measure_fn(text))
        encoded_chars = len(text)
    for edit in filter(None, edits):
        start = (
            len(text)
            if edit["start"] is None
            else max(0, min(edit["start"], len(text)))
        )
        end = min(start + max(0, edit["length"] or 0), len(text))
        text = text[:start] + (edit["text"] or "") + text[end:]
        encoded_chars += tree.follow(text, start, end, measure_fn, max_leaf_chars)
    return text, tree.tokens, tree.sums.tobytes(), encoded_chars


def apply_edits(
    docs: DataFrame, tokenizer: ByteBpe, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply ``edits`` to rows from ``count_tokens``, updating text, ``n_tokens`` and tree, then drop the column.

    Each edit (start, length, text) replaces ``length`` code points, and edits are applied sequentially.
    ``encoded_chars`` is the number of characters re-encoded. Ranges are clamped to the text. A null start
    appends, a null length deletes nothing, and null texts, edits and edit lists are treated as empty. A row
    is fully re-encoded if its tree is null or does not match the text length. See ``count_tokens`` for
    other edge cases.
    """
    measure_fn = partial(_measure_leaves, tokenizer=tokenizer, leaf_chars=leaf_chars)
    result_fields = {
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "token_tree": pa.binary(),
        "encoded_chars": pa.int64(),
    }

    @arrow_udf("text string, n_tokens long, token_tree binary, encoded_chars long")
    def edit_texts(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        rows = (
            _apply_text_edits(
                text,
                tree.as_py(),
                row_edits.as_py() or [],
                measure_fn,
                _MAX_LEAF_SIZE_FACTOR * leaf_chars,
            )
            for text, tree, row_edits in zip(iter_texts(texts), trees, edits)
        )
        return pa.array(rows, pa.struct(result_fields), size=len(texts))

    edited = nest_columns(
        docs,
        result=edit_texts(text_or_empty(), "token_tree", col("edits").cast(EDITS_TYPE)),
    )
    return unnest_columns(
        edited, **{name: col("result")[name] for name in result_fields}
    ).drop("edits")


def replay_edit_log(
    docs: DataFrame,
    edit_log: DataFrame,
    tokenizer: ByteBpe,
    edits_per_pass: int = EDITS_PER_PASS,
) -> DataFrame:
    """Replay an edit log onto rows from ``count_tokens``, supporting any number of edits per document.

    Each pass applies at most ``edits_per_pass`` edits per row, and only documents with pending edits enter
    the next pass. Output and edge cases match ``attach_edits`` and ``apply_edits``, without ``encoded_chars``.
    """
    if edits_per_pass < 1:
        raise ValidationError("a pass must apply at least one edit")
    sort_cols = ["edit_no", "start", "length", "text"]
    entries = add_row_numbers(
        edit_log.select("doc_id", *sort_cols).dropna(subset="doc_id"),
        sort_cols,
        groups=["doc_id"],
    )
    entries = materialize(
        entries.withColumn("pass", expr(f"(position - 1) DIV {edits_per_pass:d}"))
    )
    completed_dfs = []
    while not completed_dfs or not docs.isEmpty():
        with_edits = attach_edits(
            docs, entries.filter(col("pass") == len(completed_dfs))
        )
        edited = nest_columns(
            apply_edits(with_edits, tokenizer).drop("encoded_chars"),
            doc_id=col("doc_id"),
        )
        pending_ids = (
            entries.filter(col("pass") == len(completed_dfs) + 1)
            .select("doc_id", "pass")
            .distinct()
        )
        with_next_pass = materialize(
            edited.join(materialize(pending_ids), "doc_id", "left")
        )
        completed_dfs.append(unnest_columns(with_next_pass.filter(isnull("pass"))))
        docs = unnest_columns(with_next_pass.filter(isnotnull("pass")))
    return union_tables(completed_dfs)
