"""Near-duplicate document detection using SimHash and exact Hamming search with multi-index hashing.

Each 64-bit fingerprint is split into segments, with one hash table per segment. Two fingerprints within
the distance threshold must be within a much smaller radius in at least one segment, so probing that
Hamming ball in every table finds all matches (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space
with Multi-Index Hashing", 2012).
"""

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cellweek.errors import ValidationError
from cellweek.llm.documents import (
    nest_columns,
    document_key,
    join_to_documents,
    text_or_empty,
    unnest_columns,
)
from cellweek.operators.components import find_connected_components
from cellweek.operators.joins import lookup_join
from cellweek.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 16_384

# Estimated cost of shuffling one probe, measured in Hamming distance comparisons.
PROBE_COST = 1000

# A bucket key holds the segment value in this many low bits and the table index in the bits above.
_TABLE_SHIFT = 32
_DISTANCES_PER_STEP = 2**16


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words is a single shingle; a text with no words has fingerprint zero.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def _plan_hash_tables(segments: int, max_distance: int) -> list[tuple[int, int, int]]:
    """Return the (bit offset, width, search radius) of each segment that must be searched."""
    bounds = pairwise(BITS * i // segments for i in range(segments + 1))
    # Exceeding the radius in every segment would require more than max_distance differing bits.
    tables = [
        (low, high - low, (max_distance - index) // segments)
        for index, (low, high) in enumerate(bounds)
    ]
    return tables[: max_distance + 1]


def choose_segment_count(
    fingerprint_count: int, max_distance: int = MAX_DISTANCE
) -> int:
    """Return the segment count with the lowest estimated cost. Wider segments mean smaller buckets but more probes."""

    def estimate_cost(segments: int) -> float:
        return sum(
            comb(width, distance) * (PROBE_COST + fingerprint_count / 2**width)
            for _, width, radius in _plan_hash_tables(segments, max_distance)
            for distance in range(radius + 1)
        )

    return min((2, 3, 4), key=estimate_cost)


def _hamming_ball(width: int, radius: int) -> Column:
    """Return an array of all ``width``-bit masks with at most ``radius`` bits set."""
    bits = [1 << position for position in range(width)]
    masks = [
        sum(set_bits)
        for distance in range(radius + 1)
        for set_bits in combinations(bits, distance)
    ]
    return lit(masks).cast("array<long>")


def _explode_to_buckets(entries: DataFrame, hamming_balls: Column) -> DataFrame:
    """Emit an ``is_stored`` row for each entry's own ``bucket``, plus probe rows for buckets in its Hamming ball."""
    bucket = col("bucket")
    exploded = entries.withColumn(
        "flip", explode(hamming_balls[shiftright(bucket, _TABLE_SHIFT).cast("int")])
    )
    probe_bucket = bucket.bitwiseXOR(col("flip"))
    # Hamming distance is symmetric, so only probe buckets with an equal or greater key.
    probes = (
        exploded.filter(probe_bucket >= bucket)
        .withColumn("bucket", probe_bucket)
        .drop("flip")
    )
    return entries.withColumn("is_stored", lit(True)).union(
        probes.withColumn("is_stored", lit(False))
    )


def _build_tiles(
    fingerprints: DataFrame, segments: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Group each bucket's ``stored`` fingerprints with its ``probes``.

    Skewed buckets are split into a grid of tiles, with each (probe, stored) pair in exactly one tile.
    """
    tables = _plan_hash_tables(segments, max_distance)
    hamming_balls = array(
        *(_hamming_ball(width, radius) for _, width, radius in tables)
    )
    buckets = [
        shiftrightunsigned("fingerprint", offset).bitwiseAND(2**width - 1)
        + (table_index << _TABLE_SHIFT)
        for table_index, (offset, width, _) in enumerate(tables)
    ]
    entries = fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    bucketed = _explode_to_buckets(entries, hamming_balls)

    is_stored = col("is_stored")
    # All entries in a bucket probe the same buckets, so per-bucket counts are enough to size the grids.
    grid_sizes = (
        _explode_to_buckets(entries.groupBy("bucket").count(), hamming_balls)
        .groupBy("bucket")
        .agg(
            ceil(F.sum(when(is_stored, col("count"))) / tile_size).alias("columns"),
            ceil(F.sum(when(~is_stored, col("count"))) / tile_size).alias("rows"),
            F.sum("count").alias("count"),
        )
    )
    skewed = materialize(grid_sizes.filter("columns > 1 OR rows > 1"))
    joined = lookup_join(
        bucketed,
        skewed.drop("count"),
        ["bucket"],
        spread_by="fingerprint",
        key_sizes=skewed,
    )

    def explode_axis(axis: str, is_salted: Column) -> Column:
        num_tiles = greatest(axis, lit(1))
        salt = array(pmod(xxhash64("fingerprint"), num_tiles))
        return explode(when(is_salted, salt).otherwise(sequence(lit(0), num_tiles - 1)))

    salted = joined.withColumn("column", explode_axis("columns", is_stored)).withColumn(
        "row", explode_axis("rows", ~is_stored)
    )
    tiles = salted.groupBy("bucket", "column", "row").agg(
        collect_list(when(is_stored, col("fingerprint"))).alias("stored"),
        collect_list(when(~is_stored, col("fingerprint"))).alias("probes"),
    )
    self_match_only = (size("probes") == 1) & (col("stored") == col("probes"))
    return tiles.filter((size("stored") > 0) & ~self_match_only).select(
        "stored", "probes"
    )


def _split_by_distance(
    values: np.ndarray, candidates: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split values into (matched, unmatched) by whether a non-identical candidate is within ``max_distance``.

    Matched values are excluded from further comparisons.
    """
    matched = [values[:0]]
    while len(values) and len(candidates):
        batch_size = max(1, _DISTANCES_PER_STEP // len(values))
        distances = np.bitwise_count(
            (candidates[:batch_size, None] ^ values).view(np.uint64)
        )
        has_match = ((distances > 0) & (distances <= max_distance)).any(axis=0)
        matched.append(values[has_match])
        values = values[~has_match]
        candidates = candidates[batch_size:]
    return np.concatenate(matched), values


def _iter_connected_groups(
    stored: np.ndarray, probes: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the connected components of matching (stored, probe) pairs as sorted arrays.

    Uses breadth-first search and skips visited values, so denser clusters of near-duplicates need fewer
    distance comparisons.
    """
    stored, _ = _split_by_distance(stored, probes, max_distance)
    while len(stored):
        frontier, stored = stored[:1], stored[1:]
        component = [frontier]
        while len(frontier):
            matched_probes, probes = _split_by_distance(probes, frontier, max_distance)
            frontier, stored = _split_by_distance(stored, matched_probes, max_distance)
            component += [matched_probes, frontier]
        yield np.unique(np.concatenate(component))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (node, partner) edges between distinct fingerprints, where partner < node.

    The edges form the same connected components as the full set of near-duplicate pairs. Each tile checks
    the full 64-bit Hamming distance and emits fewer edges than it has entries, rather than all pairs.
    """

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in batches:
            groups = [
                group
                for stored, probes in zip(tiles["stored"], tiles["probes"])
                for group in _iter_connected_groups(
                    stored.values.to_numpy(), probes.values.to_numpy(), max_distance
                )
            ]
            if groups:
                partners = np.repeat(
                    [group[0] for group in groups], [len(group) - 1 for group in groups]
                )
                yield pa.record_batch(
                    {
                        "node": np.concatenate([group[1:] for group in groups]),
                        "partner": partners,
                    }
                )

    return _build_tiles(fingerprints, segments, max_distance, tile_size).mapInArrow(
        find_tile_edges, "node long, partner long"
    )


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key, fingerprint and component ``root``, and each root's ``first`` key and row ``count``."""
    if shingle_words < 1 or max_distance < 0 or segments is not None and segments < 2:
        raise ValidationError(
            "SimHash needs a word per shingle, a distance from 0 and two segments at least"
        )
    hashed = materialize(
        docs.select(
            document_key().alias("key"),
            simhash(text_or_empty(), shingle_words).alias("fingerprint"),
            monotonically_increasing_id().alias("salt"),
        )
    )
    distinct = materialize(hashed.groupBy("fingerprint").count())
    edges = find_near_duplicate_edges(
        distinct,
        max_distance,
        segments or choose_segment_count(distinct.count(), max_distance),
    )
    roots = find_connected_components(edges).toDF("fingerprint", "root")
    with_roots = lookup_join(
        hashed, roots, ["fingerprint"], spread_by="salt", key_sizes=distinct
    )
    members = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = members.groupBy("root").agg(
        F.min("key").alias("first"), count("*").alias("count")
    )
    return members, materialize(groups)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int | None = None,
) -> DataFrame:
    """Return doc_id, fingerprint, component_id and component_size for each input row.

    Fingerprints that differ in at most ``max_distance`` bits are connected, and ``component_id`` is the
    smallest doc_id in the connected component. ``segments`` affects performance only, not the result.

    Null, empty and blank texts have fingerprint zero and are matched normally. Texts are never truncated.
    Duplicate rows are preserved. ``component_id`` is null only if every doc_id in the component is null.
    Other columns are ignored, and empty input produces empty output.
    """
    members, groups = _find_components(docs, shingle_words, max_distance, segments)
    return lookup_join(
        members, groups, ["root"], "inner", spread_by="salt", key_sizes=groups
    ).select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        col("count").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int | None = None,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` component, preserving all columns.

    Keeps the smallest doc_id, with nulls last. Ties are broken by a hash of the text and then by the
    remaining columns, so the result does not depend on row order.
    """
    _, groups = _find_components(docs, shingle_words, max_distance, segments)
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("first").orderBy(tiebreaker))
    # Spark also applies this window limit before the shuffle, so duplicate rows cannot cause skew.
    deduplicated = (
        nest_columns(docs, first=document_key())
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return unnest_columns(
        join_to_documents(deduplicated, groups.select("first"), ["first"])
    )
