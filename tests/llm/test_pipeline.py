"""Tests that each corpus pipeline stage passes its output to the next. Documents created here are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from cellweek.sources.scratch import materialize
from cellweek.sources.workspace import Workspace
from tests.llm.corpus import create_documents_df, generate_text, split_words
from tests.support import get_executed_plan

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_each_stage_produces_expected_output_end_to_end(
    spark, tmp_path, out_dir, ids_of
):
    clean_texts = {
        doc_id: generate_text(doc_id, 60 + 5 * doc_id) for doc_id in range(60)
    }
    single_line = generate_text("one line", 3000, 3000)
    footer = generate_text("footer", 15, 5)
    dirty_texts = {
        60: "too short",
        61: clean_texts[0].replace(" ", " ### "),
        62: clean_texts[1],
        63: f"{generate_text(63)}\n{footer}",
        64: f"{generate_text(64)}\n{footer}",
        65: single_line,
        66: f"{single_line} More.",
    }
    rows = [
        (doc_id, text, "abc"[doc_id % 3])
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path), out_dir).collect()
    filtered, line_deduped, doc_deduped, mixed = (
        Workspace(spark, out_dir).table(name).read().collect()
        for name in STAGE_NAMES[:4]
    )

    assert {row.doc_id for row in filtered} == {*clean_texts, 62, 63, 64, 65, 66}
    expected = clean_texts | {
        63: dirty_texts[63],
        64: generate_text(64),
        65: single_line,
    }
    assert dict(row[:2] for row in line_deduped) == expected | {66: dirty_texts[66]}
    assert dict(row[:2] for row in doc_deduped) == expected
    assert all(row.n_chars == len(row.text) for row in line_deduped)

    assert set(mixed) <= set(doc_deduped) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(split_words(row.text)) for row in stage_rows)
        for stage_rows in (doc_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.05)

    token_counts = Counter()
    for chunk in packed:
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {
        row.doc_id: copies * (len(ids_of(row.text)) + 1)
        for row, copies in Counter(mixed).items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_each_stage_handles_edge_case_and_empty_input(
    spark, awkward, empty, name, stage
):
    result_df = materialize(stage(spark, awkward, ""))
    assert not result_df.isEmpty()
    if name != STAGE_NAMES[-1]:
        assert result_df.dtypes == awkward.dtypes and set(result_df.collect()) <= set(
            awkward.collect()
        )
    assert materialize(stage(spark, empty, "")).isEmpty()


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES[1:4], ids=STAGE_NAMES[1:4]
)
def test_join_back_to_documents_shuffles_each_side_once(spark, small_data, name, stage):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    plan = get_executed_plan(stage(spark, docs_df, small_data)).partition(
        "== Initial Plan =="
    )[0]
    assert plan.count("Exchange") == 2 and "ShuffledHashJoin" in plan
