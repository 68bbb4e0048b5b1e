"""Rule-based quality filtering: compute text metrics once and reuse them across policies.

The ledger stores each document's metrics and a bitmask of the rules it fails. A policy is a versioned
set of rules, so applying policies, comparing them and running rule ablations only needs bitwise operations.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat_ws, count, expr, lit, when

from cellweek.errors import ValidationError
from cellweek.llm.batches import (
    DIGIT,
    LOWER,
    UPPER,
    build_char_class_table,
    code_points,
    iter_texts,
)
from cellweek.llm.documents import nest_columns, text_or_empty, unnest_columns
from cellweek.operators.frames import explode_variants
from cellweek.sources.inputs import create_small_dataframe

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"”»。！？')
PHRASE_WORDS = 3

MEASUREMENTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_dup_line_words",
    "n_unfinished_lines",
    "n_letters",
    "n_capitals",
    "n_digits",
]

# Failure condition per rule. A rule's position determines its bit in stored ledgers, so add new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "mostly_repeated_lines": "100 * n_dup_line_words > 30 * n_words",
    "many_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_unfinished_lines > 50 * n_lines",
    "many_digits": "100 * n_digits > 15 * word_chars",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of quality rules. A document is kept if it passes all of them."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self):
        unknown = [rule for rule in self.rules if rule not in RULES]
        if unknown:
            raise ValidationError(f"there are no quality rules named {unknown}")

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to the rules this policy enforces."""
        return col("failure_bits").bitwiseAND(self.mask)


BASE = Policy(1, ("too_short", "repeated_phrases"))
STANDARD = Policy(
    2,
    (
        *BASE.rules,
        "odd_word_length",
        "many_symbols",
        "few_letters",
        "shouting",
        "mostly_repeated_lines",
    ),
)
STRICT = Policy(
    3, (*STANDARD.rules, "many_repeated_lines", "unfinished_lines", "many_digits")
)
POLICIES = {policy.version: policy for policy in (BASE, STANDARD, STRICT)}


def _count_repeated_phrase_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(PHRASE_WORDS))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return PHRASE_WORDS + sum(
        min(PHRASE_WORDS, current - previous) for previous, current in pairwise(starts)
    )


def _measure_text(text: str, char_classes: np.ndarray) -> dict[str, int]:
    # bytes.split() splits on ASCII whitespace only, which is the intended word delimiter.
    encoded = text.encode()
    words = encoded.split()
    line_counts = Counter(line for line in encoded.split(b"\n") if line.strip())
    class_counts = np.bincount(
        char_classes.take(code_points(text)), minlength=DIGIT + 1
    ).tolist()
    return {
        "n_words": len(words),
        "word_chars": len(text)
        - len(encoded)
        + len(encoded.translate(None, WHITE_SPACE)),
        "n_symbols": len(encoded) - len(encoded.translate(None, SYMBOLS)),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": _count_repeated_phrase_words(words),
        "n_lines": line_counts.total(),
        "n_dup_line_words": sum(
            (n - 1) * len(line.split()) for line, n in line_counts.items() if n > 1
        ),
        "n_unfinished_lines": sum(
            n
            for line, n in line_counts.items()
            if not line.rstrip().endswith(SENTENCE_ENDS)
        ),
        "n_letters": class_counts[LOWER] + class_counts[UPPER],
        "n_capitals": class_counts[UPPER],
        "n_digits": class_counts[DIGIT],
    }


def _evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return each input row as a ``row`` struct, alongside its metrics and ``failure_bits``."""

    @arrow_udf(", ".join(f"{name} long" for name in MEASUREMENTS))
    def measure(texts: pa.Array) -> pa.Array:
        char_classes = build_char_class_table()
        metrics_type = pa.struct([(name, pa.int64()) for name in MEASUREMENTS])
        return pa.array(
            [_measure_text(text, char_classes) for text in iter_texts(texts)],
            metrics_type,
        )

    bitmask_sql = " + ".join(
        f"if({condition}, {RULE_BITS[rule]}L, 0L)" for rule, condition in RULES.items()
    )
    metrics_df = nest_columns(docs, measured=measure(text_or_empty())).select(
        "row", "measured.*"
    )
    return metrics_df.withColumn("failure_bits", expr(bitmask_sql))


def build_ledger(docs: DataFrame) -> DataFrame:
    """Compute doc_id, the MEASUREMENTS and ``failure_bits`` per input row, without a shuffle. Store it for reuse.

    Blank lines are not counted. Null, empty and blank texts have all-zero metrics and fail only
    ``too_short``. Texts are never truncated, and no rule sets a maximum length. A metric exactly at a
    threshold passes. Duplicate rows and null ids get no special handling, other columns are ignored,
    and empty input returns no rows.
    """
    return _evaluate_rules(docs.select("doc_id", "text")).select(
        "row.doc_id", *MEASUREMENTS, "failure_bits"
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add ``policy_version``, ``kept`` and the comma-separated ``failed_rules`` for the given policy."""
    failed_rules = [
        when(policy.failures().bitwiseAND(bit) != 0, rule)
        for rule, bit in RULE_BITS.items()
    ]
    return ledger.withColumns(
        {
            "policy_version": lit(policy.version),
            "kept": policy.failures() == 0,
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged, in one scan without a join."""
    return unnest_columns(_evaluate_rules(docs).filter(policy.failures() == 0))


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = tuple(POLICIES.values())
) -> DataFrame:
    """Compute the effect of toggling each rule individually in each policy.

    ``n_failing`` counts documents that fail the rule. ``n_decided`` counts those that fail no other rule
    of the policy, and ``decided_words`` totals their words: they are recovered if an ``enforced`` rule is
    disabled, or filtered out if an unenforced one is enabled. ``always_with`` is the bitmask of other
    rules that fail whenever this one does. An empty ledger returns zeros.
    """
    failure_counts = ledger.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    zero_row = create_small_dataframe(
        ledger.sparkSession, [(0, 0, 0)], "failure_bits long, docs long, words long"
    )
    ablations = explode_variants(
        {
            "policy_version": policy.version,
            "rule": rule,
            "bit": bit,
            "mask": policy.mask,
        }
        for policy in policies
        for rule, bit in RULE_BITS.items()
    )
    fails = "failure_bits & bit != 0"
    passes_others = "failure_bits & mask & ~bit = 0"
    return (
        failure_counts.union(zero_row)
        .select("*", ablations)
        .groupBy("policy_version", "rule", expr("mask & bit != 0 AS enforced"))
        .agg(
            expr("sum(if(failure_bits & mask = 0, docs, 0)) AS n_kept"),
            expr(f"sum(if({fails}, docs, 0)) AS n_failing"),
            expr(f"sum(if({fails} AND {passes_others}, docs, 0)) AS n_decided"),
            expr(f"sum(if({fails} AND {passes_others}, words, 0)) AS decided_words"),
            expr(
                f"coalesce(bit_and(if({fails}, failure_bits & ~bit, NULL)), 0) AS always_with"
            ),
        )
    )
