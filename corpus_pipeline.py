"""Turn raw documents into packed training sequences in five stages: ``python corpus_pipeline.py run DATA_DIR``.

Each stage takes the session, the previous stage's output and the data directory. All stages except the
last preserve their input columns, regardless of name. Null text is treated as empty, text is never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from cellweek.__main__ import main
from cellweek.llm import jobs, line_dedup, mixing, packing, quality, simhash
from cellweek.llm.documents import nest_columns, unnest_columns
from cellweek.llm.tokenizer import load_tokenizer
from cellweek.sources.inputs import read_table
from cellweek.sources.workspace import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the standard quality policy, including those with null or empty text.

    Only each row's own text is checked, so duplicate rows and nulls in other columns have no effect.
    """
    return quality.filter_by_policy(docs, quality.STANDARD)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents that become empty.

    ``n_chars`` is recomputed where the text changed. Documents whose text was already null or empty are
    kept, and rows with the same id and text get the same result.
    """
    deduped_df = line_dedup.remove_repeated_lines(
        nest_columns(docs, doc_id=col("doc_id"), text=col("text"))
    )
    is_unchanged = col("n_removed_lines") == 0
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    return unnest_columns(
        deduped_df.filter(is_unchanged | (col("text") != "")), **column_updates
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of 4-word shingles, Hamming distance at most 4).

    The smallest doc_id is kept, with nulls last. Duplicate rows and texts without words are deduplicated too.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each row 0 to 2 times, splitting a 150% word budget across sources by cyclic weights 5, 2, 1, 5, ...

    A null source is assigned its weight last. Copies keep their doc_id, and duplicate rows count separately.
    """
    weights = mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, budget_share=1.5, max_copies=2)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates and null ids, into sequences of at most 2,048 tokens.

    Returns one row per chunk with its position and token ``ids``, ready for ``packing.assemble_sequences``.
    """
    packed_df = packing.pack_documents(docs, load_tokenizer(), capacity=2048)
    return packed_df.withColumn("ids_crc32", crc32("ids")).select(
        *jobs.LAYOUT_COLUMNS, "copy", "ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_passages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, saving each result as a table named after its stage."""
    workspace = Workspace(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.table(name).replace(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(catalogue={"run": run})
