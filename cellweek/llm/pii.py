"""PII detection and masking with regex patterns and a skip-chain conditional random field (CRF).

Patterns detect email addresses, IP addresses, card numbers and international phone numbers. The model adds
names, other personal numbers, usernames and secrets. Its skip edges link all mentions of a token in a
document, so one mention with strong context, or one inside a pattern match, helps identify the others.
"""

from collections.abc import Iterable, Sequence
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, pmod, xxhash64

from cellweek.errors import ValidationError
from cellweek.llm.batches import batch_by_chars, iter_texts
from cellweek.llm.documents import nest_columns, text_or_empty, unnest_columns
from cellweek.llm.pii_crf import UNKNOWN, SkipChainCrf
from cellweek.llm.pii_graph import TokenGraph, build_graph, build_token_alphabet
from cellweek.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from cellweek.llm.pii_surrogates import generate_surrogate_examples
from cellweek.sources.scratch import materialize

MODEL_KINDS = ("name", "number", "handle", "secret")
LABELS = ("ordinary", *MODEL_KINDS)
MAX_EXAMPLES = 4000
EPOCHS = 6

_EXAMPLES_PER_STEP = 40
_CHARS_PER_GRAPH = 200_000

# Separators allowed between two tokens of the same span.
_INNER_GAPS = (" ", ") ")


def _bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by hash, pre-filtering the scan to about twice that many."""
    row_hash = xxhash64(*df.columns)
    candidates = df.filter(pmod(row_hash, max(1, df.count())) < 2 * limit)
    return materialize(candidates.distinct().orderBy(row_hash).limit(limit))


def _labels_from_matches(
    graph: TokenGraph, texts: Sequence[str], matches: Iterable[list[Span]]
) -> np.ndarray:
    """Derive known labels from pattern matches. Only the local part of an email address identifies a person."""
    known_labels = np.full(len(graph.starts), UNKNOWN)
    for text_no, spans in enumerate(matches):
        for span in spans:
            if span.kind == "email":
                local_part = span._replace(end=texts[text_no].index("@", span.start))
                known_labels[graph.nodes_in(text_no, span)] = LABELS.index("ordinary")
                known_labels[graph.nodes_in(text_no, local_part)] = LABELS.index(
                    "handle"
                )
            else:
                known_labels[graph.nodes_in(text_no, span)] = LABELS.index("number")
    return known_labels


def _build_training_batch(
    examples: Sequence[tuple], alphabet: np.ndarray
) -> tuple[TokenGraph, np.ndarray, np.ndarray]:
    texts = [text for text, _ in examples]
    graph = build_graph(texts, alphabet)
    known_labels = _labels_from_matches(graph, texts, map(pattern_spans, texts))
    true_labels = np.zeros(len(known_labels), int)
    for text_no, (_, spans) in enumerate(examples):
        for span in spans or []:
            if span.kind in MODEL_KINDS:
                true_labels[graph.nodes_in(text_no, span)] = LABELS.index(span.kind)
            elif span.kind not in PATTERN_KINDS:
                raise ValidationError(
                    f"spans must be of the kinds {PATTERN_KINDS + MODEL_KINDS}, not {span.kind}"
                )
    return (
        graph,
        known_labels,
        np.where(known_labels == UNKNOWN, true_labels, known_labels),
    )


def fit_model(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES, epochs: int = EPOCHS
) -> SkipChainCrf:
    """Fit the model to rows of ``text`` and ``spans`` (kind, start, end).

    At most ``max_examples`` rows are collected to the driver for training, regardless of table size. A model
    trained on empty input detects nothing beyond the pattern matches.
    """
    sample = _bounded_sample(
        examples.select(text_or_empty().alias("text"), "spans"), max_examples
    )
    rows = sample.orderBy(xxhash64("text", "spans")).collect()
    alphabet = build_token_alphabet()
    batches = [
        _build_training_batch(batch_rows, alphabet)
        for batch_rows in batched(rows, _EXAMPLES_PER_STEP)
    ]
    return SkipChainCrf.fit(batches, len(LABELS), epochs)


def fit_without_labels(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> SkipChainCrf:
    """Fit the model to at most ``max_examples`` corpus passages with synthetic PII injected."""
    sample = _bounded_sample(docs.select(text_or_empty().alias("text")), max_examples)
    examples_per_text = ceil(max_examples / max(1, sample.count()))
    return fit_model(
        materialize(generate_surrogate_examples(sample, examples_per_text, seed)),
        max_examples,
    )


def _detect_spans(
    texts: list[str], model: SkipChainCrf, alphabet: np.ndarray
) -> list[list[Span]]:
    matches = [pattern_spans(text) for text in texts]
    graph = build_graph(texts, alphabet)
    known_labels = _labels_from_matches(graph, texts, matches)
    labels = model.probabilities(graph, known_labels).argmax(axis=0)

    predictions: list[list[Span]] = [[] for _ in texts]
    for node in np.flatnonzero((labels > 0) & (known_labels == UNKNOWN)):
        text_no, kind = graph.text_no[node], LABELS[labels[node]]
        start, end = (
            int(offsets[node] - graph.origins[text_no])
            for offsets in (graph.starts, graph.ends)
        )
        spans = predictions[text_no]
        if (
            spans
            and spans[-1].kind == kind
            and texts[text_no][spans[-1].end : start] in _INNER_GAPS
        ):
            start = spans.pop().start
        spans.append(Span(kind, start, end))
    return [
        hits + sorted(preds, key=lambda span: LABELS.index(span.kind))
        for hits, preds in zip(matches, predictions)
    ]


def find_personal_data(docs: DataFrame, model: SkipChainCrf) -> DataFrame:
    """Add a ``spans`` column of detected PII (kind, start, end), without a shuffle.

    Offsets are in code points, end exclusive. Spans are ordered by kind (PATTERN_KINDS, then MODEL_KINDS)
    and then by start. Every pattern match is kept. Matches of different kinds may overlap, but predicted
    spans never overlap another span.

    Null and empty texts have no spans. Texts are never split across graphs, so mentions are linked at any
    distance. Rows are processed independently, so null ids and duplicate rows do not affect the result.
    Label ties resolve to ordinary text. An existing ``spans`` column is replaced and all other columns are
    preserved. Empty input returns no rows.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def detect_pii(texts: pa.Array) -> pa.Array:
        alphabet = build_token_alphabet()
        batches = batch_by_chars(iter_texts(texts), _CHARS_PER_GRAPH)
        detected = [
            spans
            for batch in batches
            for spans in _detect_spans(batch, model, alphabet)
        ]
        return pa.array(
            detected,
            pa.list_(
                pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
            ),
        )

    return unnest_columns(
        nest_columns(docs, spans=detect_pii(text_or_empty())), spans=col("spans")
    )


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def masked_text(
    text_col: Column | str = "text", spans_col: Column | str = "spans"
) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and take the kind of the first."""

    @arrow_udf("string")
    def mask(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        masked = [
            _mask_spans(text, spans.as_py() or [])
            for text, spans in zip(iter_texts(texts), span_lists)
        ]
        return pa.array(masked, pa.string())

    return mask(text_col, spans_col)
