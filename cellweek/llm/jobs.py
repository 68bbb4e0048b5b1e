"""Jobs that run the corpus operators on a directory's ``documents`` table and return flat results for auditing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from cellweek.llm import line_dedup, mixing, packing, pii, quality, sharding, simhash
from cellweek.llm.documents import hex64, text_or_empty
from cellweek.llm.pii_patterns import PATTERN_KINDS
from cellweek.llm.tokenizer import load_tokenizer
from cellweek.sources.inputs import read_table
from cellweek.sources.workspace import Workspace

SOURCE_WEIGHTS = (5, 2, 1)
SHARD_COUNT = 16
LAYOUT_COLUMNS = [
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
]


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", ["doc_id", "text", *more])


def _format_struct_array(items: Column | str, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between items."""
    return array_join(
        transform(items, lambda item: concat_ws(":", *(item[name] for name in fields))),
        ",",
    )


def simhash_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", hex64("fingerprint"))


def balanced_source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget_share: float = mixing.BUDGET_SHARE,
    max_copies: int = mixing.MAX_COPIES,
) -> DataFrame:
    """Compute each document's copy count in the training mix; ``taken`` is the word count across its copies.

    The ``weights`` are assigned round-robin to the sources, ordered by name.
    """
    docs = _read_documents(spark, data_dir, "source")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, weights), budget_share, max_copies
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def personal_data_spans(
    spark: SparkSession, data_dir: str, max_examples: int = pii.MAX_EXAMPLES
) -> DataFrame:
    """Detect PII spans in each document, using a model fitted on at most ``max_examples`` passages.

    The four counts and ``base_sha256`` describe the pattern matches, which are independent of the model.
    ``spans`` lists those matches and the ``n_added`` spans found by the model, each as kind:start:end.
    """
    docs = _read_documents(spark, data_dir)
    detections = pii.find_personal_data(
        docs, pii.fit_without_labels(docs, max_examples)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(
            _format_struct_array(filter_spans(*PATTERN_KINDS), "kind", "start", "end"),
            256,
        ).alias("base_sha256"),
        _format_struct_array("spans", "kind", "start", "end").alias("spans"),
        size(filter_spans(*pii.MODEL_KINDS)).cast("long").alias("n_added"),
    )


def byte_balanced_shards(
    spark: SparkSession, data_dir: str, shard_count: int = SHARD_COUNT
) -> DataFrame:
    """Build a manifest of contiguous, byte-balanced shards with each document's position, size and checksum.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would move every boundary.
    """
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    return sharding.assign_shards(
        _read_documents(spark, data_dir), shard_count, "doc_id", checksum
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy_version: int = quality.STANDARD.version,
) -> DataFrame:
    """Evaluate each document against the given version of the quality policy.

    Writes two tables: ``quality_ledger``, which allows any policy to be applied without rereading the texts,
    and ``quality_ablations``, which reports the impact of each rule under each policy.
    """
    workspace = Workspace(spark, out_dir)
    ledger = workspace.table("quality_ledger").replace(
        quality.build_ledger(_read_documents(spark, data_dir))
    )
    workspace.table("quality_ablations").replace(quality.compute_rule_ablations(ledger))
    return quality.apply_policy(ledger, quality.POLICIES[policy_version]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality.BASE.failures() != 0).alias("base_failed"),
        "kept",
        "policy_version",
        "failure_bits",
        "failed_rules",
    )


def best_fit_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    capacity: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens; return one row per piece, with its checksum."""
    docs = _read_documents(spark, data_dir)
    pieces = packing.tokenize_and_split(docs, load_tokenizer(tokenizer_path), capacity)
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.assign_to_sequences(checksums, docs.count(), capacity).select(
        *LAYOUT_COLUMNS
    )


def repeated_line_removal(
    spark: SparkSession, data_dir: str, window_lines: int = line_dedup.WINDOW_LINES
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and report the removed line ranges as start:end."""
    cleaned = line_dedup.remove_repeated_lines(
        _read_documents(spark, data_dir), window_lines
    )
    return cleaned.withColumn(
        "removed_spans", _format_struct_array("removed_spans", "start", "end")
    )
