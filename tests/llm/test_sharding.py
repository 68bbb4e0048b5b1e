"""Tests that shards are contiguous, gapless and as balanced as possible without splitting documents."""

from collections import Counter
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq

from cellweek.llm import jobs, sharding
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_native_plan,
    create_documents_df,
    read_document_rows,
)


def reference_shard_positions(sizes, shard_count):
    offset, docs_per_shard = 0, Counter()
    for size in sizes:
        shard = (2 * offset + size) * shard_count // (2 * sum(sizes))
        yield shard, docs_per_shard[shard]
        offset += size
        docs_per_shard[shard] += 1


def test_job_matches_global_prefix_sum(spark, medium_data, like_a_cluster):
    encoded_texts = {
        doc_id: text.encode()
        for doc_id, text, _ in sorted(read_document_rows(medium_data))
    }
    sizes = [len(text) + 1 for text in encoded_texts.values()]
    result_df = jobs.byte_balanced_shards(spark, medium_data)
    assert sorted(result_df.collect()) == [
        (doc_id, len(text) + 1, crc32(text), "bytes", *position, None)
        for (doc_id, text), position in zip(
            encoded_texts.items(), reference_shard_positions(sizes, 16)
        )
    ]
    shard_totals = result_df.groupBy("shard").sum("size").collect()
    assert len(shard_totals) == 16 and all(
        abs(total - sum(sizes) / 16) <= max(sizes) for _, total in shard_totals
    )
    assert_native_plan(result_df)


def test_duplicate_rows_are_distributed_evenly_across_shards(spark, like_a_cluster):
    rows = sharding.assign_shards(
        create_documents_df(spark, [(None, "same")] * 400), 4
    ).collect()
    assert sorted((row.shard, row.slot) for row in rows) == [
        divmod(index, 100) for index in range(400)
    ]


def test_written_shards_preserve_document_order(spark, like_a_cluster, tmp_path):
    docs_df = create_documents_df(
        spark, [(doc_id, "é" * (doc_id % 7)) for doc_id in range(200)]
    )
    sharding.write_shards(sharding.assign_shards(docs_df, 3), str(tmp_path / "shards"))
    files = sorted(Path(tmp_path).glob("shards/shard=*/*.parquet"))
    assert len(files) > 3
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(200))


def test_handles_edge_case_rows(awkward):
    result_df = sharding.assign_shards(awkward, 16)
    assert result_df.columns == [*awkward.columns, "shard", "slot"]
    rows = result_df.orderBy("shard", "slot").collect()
    assert [row.doc_id for row in rows] == sorted(
        (row[0] for row in EDGE_CASE_DOCUMENTS),
        key=lambda doc_id: (doc_id is None, doc_id or 0),
    )
    assert [(row.size, row.part) for row in rows] == [
        (len((row.text or "").encode()) + 1, "mine") for row in rows
    ]
    assert [(row.shard, row.slot) for row in rows] == list(
        reference_shard_positions([row.size for row in rows], 16)
    )


def test_handles_empty_input(empty):
    assert sharding.assign_shards(empty, 16).isEmpty()
