"""Tests that line deduplication removes repeated line windows and keeps the first occurrence."""

from random import Random

import pytest

from cellweek.llm import jobs, jobs_sql
from cellweek.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_native_plan,
    create_documents_df,
    generate_text,
)
from tests.support import assert_matches_sql, assert_same_rows


def reference_line_dedup(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines) - window_size + 1):
            window = tuple(lines[start : start + window_size])
            if window in seen and "".join(window).strip():
                removed_indices.update(range(start, start + window_size))
            seen.add(window)
        results[doc_id] = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        ), len(removed_indices)
    return results


def test_job_matches_sql(spark, medium_data):
    result_df = jobs.repeated_line_removal(spark, medium_data)
    assert_matches_sql(result_df, medium_data, jobs_sql.REPEATED_LINE_REMOVAL_SQL)
    assert_native_plan(result_df)


def test_dedup_matches_hand_computed_output(spark):
    texts = [
        "a b c d - x y z",
        "1 a b c d 2 x y z",
        "a b c x y z",
        "a b 1 c d",
        "p q r p q r p",
        "ab  c",
        "a bc ",
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, text.replace(" ", "\n")) for doc_id, text in enumerate(texts)]
    )
    rows = sorted(
        remove_repeated_lines(docs_df)
        .select("doc_id", "text", "removed_spans")
        .collect()
    )
    assert [(text.replace("\n", " "), spans) for _, text, spans in rows] == [
        (texts[0], []),
        ("1 2", [(1, 5), (6, 9)]),
        ("", [(0, 6)]),
        (texts[3], []),
        ("p q r", [(3, 7)]),
        (texts[5], []),
        (texts[6], []),
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_heavily_duplicated_input_matches_brute_force(spark, like_a_cluster, width):
    rng = Random(width)
    lines = ["", " ", "a", "a\r", "b", "é", "c", "d"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(15))))
        for doc_id in range(120)
    ]
    result_rows = remove_repeated_lines(
        create_documents_df(spark, rows), width
    ).collect()
    assert {
        row.doc_id: (row.text, row.n_removed_lines) for row in result_rows
    } == reference_line_dedup(rows, width)


def test_long_run_of_identical_lines_keeps_first_occurrence(spark):
    row = remove_repeated_lines(
        create_documents_df(spark, [(1, "\n".join(["again"] * 100_000))])
    ).first()
    assert (row.text, row.removed_spans) == ("again", [(1, 100_000)])


def test_removes_all_duplicate_spans_from_long_document(spark):
    row = remove_repeated_lines(
        create_documents_df(
            spark, [(1, "\n".join(f"a\nb\nc\n{n}" for n in range(80_000)))]
        )
    ).first()
    assert (
        row.text.split() == ["a", "b", "c", *map(str, range(80_000))]
        and len(row.removed_spans) == 79_999
    )


def test_handles_edge_case_rows(awkward):
    result_df = remove_repeated_lines(awkward)
    assert result_df.columns == [*awkward.columns, "n_removed_lines", "removed_spans"]
    later_duplicate = (None, generate_text("repeated"))
    expected = [
        (doc_id, "" if (doc_id, text) == later_duplicate else text, "mine")
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(result_df.select("doc_id", "text", "spans").collect(), expected)


def test_handles_empty_input(empty):
    assert remove_repeated_lines(empty).isEmpty()
