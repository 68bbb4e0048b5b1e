"""I-Match fingerprints: hashes of a text's informative terms, ignoring word order and non-lexicon terms.

The lexicon contains the corpus terms within an inverse document frequency (IDF) band (Chowdhury et al., 2002).
Changing one lexicon term changes a plain I-Match hash, so each text is also hashed under several random
subsets of the lexicon, some of which exclude the changed term (Kołcz, Chowdhury and Alspector, 2004).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    log,
    lower,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cellweek.llm.documents import hex64, let, text_or_empty
from cellweek.operators.joins import lookup_join
from cellweek.sources.scratch import materialize

# Selects terms that occur in about 1 in 20 to 1 in 1,100 documents.
IDF_BAND = (3.0, 7.0)

# Fraction of the lexicon in each random subset. Large subsets tolerate only small edits, while small ones
# also tolerate large edits, so the number of matching hashes measures the similarity of two texts.
SUBSET_FRACTIONS = tuple(0.75**step for step in range(1, 24))

# A text with at least this fraction of terms below the IDF band is assumed to be in a large near-duplicate cluster.
COMMON_TERM_RATIO_THRESHOLD = 0.9

MIN_TERMS = 5
MAX_BROADCAST_TERMS = 2_000_000


def _distinct_terms() -> Column:
    """Return the 64-bit hashes of the text's distinct lowercased alphanumeric terms."""
    terms = array_remove(split(lower(text_or_empty()), r"[^\p{L}\p{N}]+"), "")
    return array_distinct(transform(terms, lambda term: xxhash64(term)))


def _mark_lexicon_terms(
    terms: DataFrame, lexicon: DataFrame, broadcast_terms: int
) -> DataFrame:
    """Add a ``listed`` column to (``text_hash``, ``term``) rows: the term if it is in the lexicon, else null."""
    lookup = lexicon.select("term", col("term").alias("listed"))
    if lexicon.count() <= broadcast_terms:
        return terms.join(broadcast(lookup), "term", "left")
    # The hottest join keys are terms too common to be in the lexicon, so key counts must be recomputed.
    return lookup_join(terms, lookup, ["term"], spread_by="text_hash")


def _term_counts(texts: DataFrame, count_column: str) -> DataFrame:
    return (
        texts.select(explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias(count_column))
    )


def _find_common_term_texts(texts: DataFrame, common_terms: DataFrame) -> DataFrame:
    """Return the ``text_hash`` of each text that consists almost entirely of common terms."""
    terms = texts.select("text_hash", "n_terms", explode("terms").alias("term"))
    marked = _mark_lexicon_terms(terms, common_terms, MAX_BROADCAST_TERMS)
    counts = marked.groupBy("text_hash", "n_terms").agg(
        count("listed").alias("n_common")
    )
    return materialize(
        counts.filter(
            col("n_common") >= COMMON_TERM_RATIO_THRESHOLD * col("n_terms")
        ).select("text_hash")
    )


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Build the lexicon of hashed terms whose IDF, ln(texts / texts with the term), is in ``idf_band`` (inclusive).

    Returns ``term`` and ``count``. Texts are deduplicated by term set, and terms that occur in only one
    text are excluded. Regardless of corpus size, the lexicon size is at most e^max_idf times the mean
    number of distinct terms per text.

    A large near-duplicate cluster inflates the frequency of all its terms. A term is therefore excluded as
    too common only if it remains so when all texts made up almost entirely of common terms count as one.
    """
    term_sets = docs.select(sort_array(_distinct_terms()).alias("terms")).distinct()
    texts = materialize(
        term_sets.withColumns(
            {"text_hash": xxhash64("terms"), "n_terms": size("terms")}
        )
    )
    (min_idf, max_idf), n_texts = idf_band, texts.count()
    idf = log(n_texts / col("count"))
    counts = materialize(
        _term_counts(texts, "count").filter((col("count") > 1) & (idf <= max_idf))
    )

    common_texts = _find_common_term_texts(texts, counts.filter(idf < min_idf))
    term_stats = counts.join(
        _term_counts(texts.join(common_texts, "text_hash", "left_semi"), "swamped"),
        "term",
        "left",
    )
    adjusted_idf = log(
        (n_texts - common_texts.count() + 1)
        / (col("count") - zeroifnull("swamped") + 1)
    )
    return materialize(
        term_stats.filter(greatest(idf, adjusted_idf) >= min_idf).select(
            "term", "count"
        )
    )


def _subset_hashes(terms: Column, fractions: Sequence[float]) -> Column:
    """Hash the sorted terms that fall in each random lexicon subset, returning null for a subset with none."""
    thresholds = lit(
        [min(int(fraction * 2**64), 2**64 - 1) - 2**63 for fraction in fractions]
    ).cast("array<long>")

    def hash_subset(threshold: Column, subset_index: Column) -> Column:
        subset_terms = F.filter(
            terms, lambda term: xxhash64(term, subset_index) <= threshold
        )
        return let(
            subset_terms,
            lambda members: when(size(members) > 0, xxhash64(subset_index, members)),
        )

    return transform(thresholds, hash_subset)


def imatch_signatures(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    carry: Sequence[str] = (),
    subset_fractions: Sequence[float] = SUBSET_FRACTIONS,
    min_terms: int = MIN_TERMS,
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Compute each text's ``signatures``, returned with the ``keys`` and the ``carry`` columns that depend on them.

    The first signature hashes all of the text's sorted lexicon terms; the rest hash the terms in each subset.
    A lexicon of up to ``broadcast_terms`` terms is broadcast; a larger one is joined with hot keys salted.
    With a broadcast join, input already partitioned by one of the keys is not shuffled.

    A text with fewer than ``min_terms`` lexicon terms falls back to all its terms for every signature, so
    such texts do not all collide and still match their near duplicates. Null and empty texts share one
    signature, and texts are never truncated. Rows are deduplicated by text and keys, treating nulls as equal.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    key_aliases = {f"key_{index}": name for index, name in enumerate(keys)}
    texts = docs.select(
        *(col(name).alias(alias) for alias, name in key_aliases.items()),
        xxhash64(text_or_empty()).alias("text_hash"),
        struct(*carry).alias("carried"),
        _distinct_terms().alias("terms"),
    )
    # Attach document-level values to the first term's row only.
    zipped = arrays_zip("terms", array("carried"), array("terms"))
    terms = texts.select(
        *key_aliases,
        "text_hash",
        inline_outer(zipped).alias("term", "carried", "all_terms"),
    )
    filtered = _mark_lexicon_terms(terms, lexicon, broadcast_terms).filter(
        isnotnull("carried") | isnotnull("listed")
    )
    # collect_set bounds the aggregation state to the size of one text, regardless of duplicate rows.
    aggregated = filtered.groupBy(*key_aliases, "text_hash").agg(
        collect_set("listed").alias("listed"),
        collect_set("all_terms")[0].alias("all_terms"),
        first("carried", ignorenulls=True).alias("carried"),
    )

    def compute_signatures(sorted_terms: Column) -> Column:
        return array_prepend(
            _subset_hashes(sorted_terms, subset_fractions), xxhash64(sorted_terms)
        )

    signature_terms = when(size("listed") < min_terms, col("all_terms")).otherwise(
        col("listed")
    )
    return aggregated.select(
        *(col(alias).alias(name) for alias, name in key_aliases.items()),
        "carried.*",
        let(sort_array(signature_terms), compute_signatures).alias("signatures"),
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring positions where both are null."""
    matches = zip_with(
        left, right, lambda a, b: when(isnotnull(coalesce(a, b)), a.eqNullSafe(b))
    )
    return let(
        array_compact(matches),
        lambda compared: size(array_remove(compared, False)) / size(compared),
    )


def format_signatures(signatures: Column) -> Column:
    """Format signatures as dot-separated hexadecimal, with an empty field for each null."""
    return array_join(
        transform(signatures, lambda signature: hex64(signature)), ".", ""
    )
