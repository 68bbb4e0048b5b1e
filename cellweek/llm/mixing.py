"""Mix sources to target weights using balanced sampling.

At a sampling rate of 1.4, each document in a source is included once, and a second time with probability
0.4. Independent draws would miss the target by a random amount. The cube method (Deville and Tillé,
"Efficient Balanced Sampling", 2004) instead moves the inclusion probabilities to 0 or 1 by a random walk
that preserves the expected word and document counts, until at most two documents per source need rounding.
"""

from collections import deque
from collections.abc import Sequence
from itertools import product
from math import ceil, floor, sumprod
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cellweek.errors import ValidationError
from cellweek.llm.documents import (
    nest_columns,
    document_key,
    join_to_documents,
    text_or_empty,
    unnest_columns,
    word_count,
)
from cellweek.operators.frames import union_tables
from cellweek.operators.joins import lookup_join
from cellweek.operators.ordering import add_row_numbers
from cellweek.sources.scratch import materialize

BUDGET_SHARE = 1.5
MAX_COPIES = 2
BLOCK_DOCUMENTS = 1024
ROUNDING_EPSILON = 1e-9

# The flight phase can leave a fractional count for a document that dominates a small source. If the rounding
# error exceeds this fraction of the target, the final block is resampled and the best attempt is kept.
TOLERANCE = 0.005
MAX_SAMPLING_ATTEMPTS = 20

# Rows with the same source, id and text form one sampling unit. Only its fractional copy is sampled randomly.
_UNIT_KEYS = ["stratum", "key"]


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, assigning ``weights`` round-robin in source name order (nulls last)."""
    ranked = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its limit."""
    weight = col("weight")
    limit = max_copies * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= limit)
        remaining_budget = budget_share * F.sum("source_size") - zeroifnull(
            F.sum(when(is_capped, limit))
        )
        # Weights are decimals so that their sum does not depend on summation order.
        new_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if new_words_per_weight is None or new_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(weight * words_per_weight, limit))
        words_per_weight = new_words_per_weight


def _random_walk_step(
    copies: list[float], direction: dict[int, int], rng: Random
) -> None:
    """Move ``copies`` along or against ``direction`` until one count is an integer; the expected change is zero."""
    bounds = [
        (ceil(copies[unit]) - copies[unit], copies[unit] % 1, coeff)
        for unit, coeff in direction.items()
    ]
    max_forward = min(
        (up if coeff > 0 else down) / abs(coeff) for up, down, coeff in bounds if coeff
    )
    max_backward = min(
        (down if coeff > 0 else up) / abs(coeff) for up, down, coeff in bounds if coeff
    )
    step = (
        max_forward
        if rng.random() * (max_forward + max_backward) < max_backward
        else -max_backward
    )
    for unit, coeff in direction.items():
        updated = copies[unit] + step * coeff
        copies[unit] = (
            float(round(updated))
            if abs(updated - round(updated)) < ROUNDING_EPSILON
            else updated
        )


def run_flight_phase(copies: list[float], words: list[int], rng: Random) -> list[int]:
    """Round ``copies`` in place, preserving word and document totals; return up to two indices left fractional.

    Expects units sorted longest first. Each step balances the two longest against the shortest, which
    resolves long units early and leaves short ones for the final rounding.
    """
    fractional_units = deque(
        unit for unit, expected in enumerate(copies) if expected % 1
    )
    while len(fractional_units) > 2:
        a, b, c = (
            fractional_units.popleft(),
            fractional_units.popleft(),
            fractional_units.pop(),
        )
        # The cross product of the two constraints lies in the null space of both.
        direction = {
            a: words[b] - words[c],
            b: words[c] - words[a],
            c: words[a] - words[b],
        }
        _random_walk_step(
            copies, direction if any(direction.values()) else {a: 1, b: -1}, rng
        )
        fractional_units.extendleft(unit for unit in (b, a) if copies[unit] % 1)
        if copies[c] % 1:
            fractional_units.append(c)
    return list(fractional_units)


def _cube_sample(
    expected: list[float], words: list[int], rng: Random, word_tolerance: float
) -> list[float]:
    """Run the flight phase, then round the remaining units to minimize word count error, then document count error."""

    def compute_errors(copies: list[float]) -> list[float]:
        return [
            abs(sumprod(words, copies) - sumprod(words, expected)),
            abs(sum(copies) - sum(expected)),
        ]

    candidates = []
    for _ in range(MAX_SAMPLING_ATTEMPTS):
        copies = list(expected)
        fractional_units = run_flight_phase(copies, words, rng)
        for choice in product(
            *((floor(copies[unit]), ceil(copies[unit])) for unit in fractional_units)
        ):
            rounded = dict(zip(fractional_units, choice))
            candidates.append(
                [rounded.get(unit, value) for unit, value in enumerate(copies)]
            )
        if min(map(compute_errors, candidates))[0] <= word_tolerance:
            break
    return min(candidates, key=compute_errors)


def _sample_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    copies = block["copies"].to_pylist()
    words = block["size"].to_pylist()
    unit_hash, n_blocks, target = (
        block[name][0].as_py() for name in ("draw", "blocks", "target")
    )
    rng = Random(f"{unit_hash} {n_blocks}")
    if n_blocks == 1:
        copies = _cube_sample(copies, words, rng, TOLERANCE * target)
    else:
        run_flight_phase(copies, words, rng)
    return block.set_column(
        block.column_names.index("copies"), "copies", pa.array(copies, pa.float64())
    )


def _sample_units(units: DataFrame, block_documents: int) -> DataFrame:
    """Run the flight phase per block, merging each source's fractional units until one block remains to round."""
    is_integer = col("copies") % 1 == 0
    resolved = []
    while not resolved or not units.isEmpty():
        with_blocks = units.withColumn("block", pmod("draw", "blocks"))
        sampled = materialize(
            with_blocks.groupBy("stratum", "block").applyInArrow(
                _sample_block, with_blocks.schema
            )
        )
        resolved.append(sampled.filter(is_integer))
        units = sampled.filter(~is_integer).withColumn(
            "blocks", F.ceil(2 * col("blocks") / block_documents)
        )
    return union_tables(resolved)


def _distribute_copies(keyed: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Join rows to their unit's plan, and divide its ``copies`` among its ``rows`` as evenly as possible."""
    base_copies = expr("int(copies DIV rows)")
    remainder = col("copies") % col("rows")
    even = join_to_documents(keyed, plan.filter(remainder == 0), _UNIT_KEYS).withColumn(
        "copies", base_copies
    )
    if plan.filter(remainder > 0).isEmpty():
        return even
    duplicates = keyed.join(materialize(plan.filter(remainder > 0)), _UNIT_KEYS)
    row_hash = xxhash64(lit(seed), to_json(col("row").dropFields("text")))
    # The id only breaks ties between identical rows, and lets row numbering run across multiple tasks.
    with_ids = materialize(
        duplicates.withColumns({"lot": row_hash, "id": monotonically_increasing_id()})
    )
    numbered = add_row_numbers(with_ids, ["lot", "id"], groups=_UNIT_KEYS)
    uneven = numbered.withColumn(
        "copies", base_copies + (col("position") <= remainder).cast("int")
    )
    return even.union(uneven.select(*even.columns))


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_copies: int,
    seed: int,
    block_documents: int,
) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``size``, ``source_size``, ``target`` and ``copies``."""
    if budget_share < 0 or max_copies < 1 or block_documents < 4:
        raise ValidationError(
            "a mix needs a budget from 0, a copy limit from 1 and blocks of 4 or more"
        )
    # Wrap the source in a struct to make the join key null-safe.
    stratum = struct(col("source").cast("string").alias("source"))
    doc_sizes = docs.select(
        stratum.alias("stratum"),
        document_key().alias("key"),
        word_count(text_or_empty()).alias("size"),
    )
    units = materialize(
        doc_sizes.groupBy(*_UNIT_KEYS, "size").agg(count("*").alias("rows"))
    )
    totals = units.groupBy("stratum").agg(
        expr("sum(size * rows) AS source_size"), count("*").alias("count")
    )
    max_weights = weights.groupBy(stratum.alias("stratum")).agg(
        F.max("weight").cast("decimal(28,12)").alias("weight")
    )
    weighted = totals.join(max_weights, "stratum", "left").withColumn(
        "weight", greatest("weight", lit(0))
    )
    sources = _with_targets(materialize(weighted), budget_share, max_copies)

    rates = sources.select(
        "stratum",
        "source_size",
        "target",
        zeroifnull(try_divide("target", "source_size")).alias("rate"),
        F.ceil(col("count") / block_documents).alias("blocks"),
    )
    hashed_units = units.withColumn("draw", xxhash64(lit(seed), "key"))
    with_rates = lookup_join(
        hashed_units, rates, ["stratum"], "inner", spread_by="draw", key_sizes=sources
    )
    plan = _sample_units(
        with_rates.withColumn("copies", col("rate") * col("rows")), block_documents
    ).select(
        *_UNIT_KEYS, "size", "source_size", "target", "rows", col("copies").cast("long")
    )
    return _distribute_copies(
        nest_columns(docs, stratum=stratum, key=document_key()), plan, seed
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_SHARE,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    A budget of ``budget_share`` times the corpus word count is allocated by ``weights`` (source, weight),
    capping each source at ``max_copies`` times its own word count. Adds or replaces ``size`` (in words),
    ``source_size``, the source's ``target`` and ``copies``. A source deviates from its target by at most
    half of its longest document, and usually by a few words. The result is deterministic for the same rows,
    seed and ``block_documents``, the number of documents that one task balances at a time.

    Null is treated as its own source. Sources with no positive weight or no words contribute nothing, and
    a source with several weights uses the largest. Null and empty texts have size 0, and long texts are
    counted in full. Duplicate rows with the same id (including null), text and source are all counted,
    and their ``copies`` differ by at most one. Empty input returns an empty DataFrame.
    """
    plan = _build_mix_plan(
        docs, weights, budget_share, max_copies, seed, block_documents
    )
    return unnest_columns(
        plan,
        **{name: col(name) for name in ("size", "source_size", "target", "copies")},
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_SHARE,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each input row, with all columns unchanged, as many times as ``plan_mix`` specifies."""
    plan = _build_mix_plan(
        docs, weights, budget_share, max_copies, seed, block_documents
    )
    return unnest_columns(plan.select("row", explode(array_repeat(lit(0), "copies"))))
