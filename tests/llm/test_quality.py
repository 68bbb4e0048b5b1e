"""Tests for quality ledger metrics, failure bitmasks, filtering policies and rule ablations."""

from collections import Counter

import pytest

from cellweek.errors import ValidationError
from cellweek.llm import jobs, jobs_sql, quality
from cellweek.sources.workspace import Workspace
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    fetch_sql_rows,
)

VALID_TEXT = generate_text("good", 100)

# Each text is deliberately corrupted to violate one quality rule.
INVALID_TEXTS = {
    "too_short": generate_text("short", 49),
    "repeated_phrases": generate_text("twice", 30, 30)
    + " "
    + generate_text("twice", 30, 30),
    "odd_word_length": VALID_TEXT.replace(" ", "abcdefghi "),
    "many_symbols": VALID_TEXT.replace(" ", "# ", 11),
    "few_letters": VALID_TEXT.replace(" ", "----- "),
    "shouting": VALID_TEXT.upper(),
    "many_repeated_lines": VALID_TEXT.replace("\n", "\nAgain.\n"),
    "unfinished_lines": VALID_TEXT.replace(".", ""),
    "many_digits": VALID_TEXT.replace(" ", "12 "),
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_job_matches_sql_and_labels(spark, medium_data, out_dir):
    result_df = jobs.quality_verdicts(spark, medium_data, out_dir)
    assert_matches_sql(result_df, medium_data, jobs_sql.QUALITY_VERDICTS_SQL)
    labels = dict(fetch_sql_rows(medium_data, "SELECT doc_id, quality = 1 FROM labels"))
    evaluated_rows = [
        row
        for row in result_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in evaluated_rows) >= 0.99 * len(
        evaluated_rows
    )

    workspace = Workspace(spark, out_dir)
    ledger_rows = workspace.table("quality_ledger").read().collect()
    for row in workspace.table("quality_ablations").read().collect():
        policy_mask, rule_bit = (
            quality.POLICIES[row.policy_version].mask,
            quality.RULE_BITS[row.rule],
        )
        baseline_rows, toggled_rows = (
            {entry for entry in ledger_rows if not entry.failure_bits & mask}
            for mask in (policy_mask, policy_mask ^ rule_bit)
        )
        assert (row.n_kept, row.n_decided) == (
            len(baseline_rows),
            len(baseline_rows ^ toggled_rows),
        )
        assert row.decided_words == sum(
            entry.n_words for entry in baseline_rows ^ toggled_rows
        )
        assert row.n_failing == sum(
            entry.failure_bits & rule_bit > 0 for entry in ledger_rows
        )


def test_each_violation_sets_its_rule_bit_and_policy_versions_differ(spark):
    texts = [
        VALID_TEXT,
        generate_text("on the limit", 50),
        VALID_TEXT.replace(" ", "# ", 10),
        *INVALID_TEXTS.values(),
    ]
    ledger_df = quality.build_ledger(
        create_documents_df(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    assert [
        row.failed_rules
        for row in quality.apply_policy(ledger_df, quality.STRICT).collect()
    ] == ["", "", "", *INVALID_TEXTS]
    pass_counts = [
        quality.apply_policy(ledger_df, policy).filter("kept").count()
        for policy in quality.POLICIES.values()
    ]
    assert pass_counts == [10, 6, 3]


def test_ablation_reports_rules_that_always_fail_together(spark):
    ledger_df = quality.build_ledger(
        create_documents_df(
            spark, [(1, VALID_TEXT + "\n" + VALID_TEXT), (2, VALID_TEXT)]
        )
    )
    row = (
        quality.compute_rule_ablations(ledger_df, [quality.STANDARD])
        .filter("rule = 'mostly_repeated_lines'")
        .first()
    )
    co_failure_mask = (
        quality.RULE_BITS["repeated_phrases"] | quality.RULE_BITS["many_repeated_lines"]
    )
    assert (row.enforced, row.n_failing, row.n_decided, row.always_with) == (
        True,
        1,
        0,
        co_failure_mask,
    )


def test_filter_evaluates_udf_once_without_shuffle(spark, small_data):
    plan = get_executed_plan(
        quality.filter_by_policy(spark.read.parquet(f"{small_data}/documents.parquet"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_edge_case_rows(awkward):
    ledger_rows = quality.build_ledger(awkward).collect()
    assert_same_rows(
        [row[:6] for row in ledger_rows],
        [(doc_id, *reference_metrics(text)) for doc_id, text, _ in EDGE_CASE_DOCUMENTS],
    )
    assert {row.failure_bits for row in ledger_rows if row.doc_id in (1, 2, 3)} == {
        quality.RULE_BITS["too_short"]
    }
    filtered_df = quality.filter_by_policy(awkward)
    assert filtered_df.dtypes == awkward.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [6, 6, 7, 7, None, None, -(2**63), 2**63 - 1]
    )


def test_handles_empty_input_and_rejects_unknown_rule(empty):
    assert quality.filter_by_policy(empty).isEmpty()
    assert {
        row[3:]
        for row in quality.compute_rule_ablations(quality.build_ledger(empty)).collect()
    } == {(0, 0, 0, 0, 0)}
    with pytest.raises(ValidationError, match="too_dull"):
        quality.Policy(9, ("too_dull",))
