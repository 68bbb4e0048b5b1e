"""Small test corpora and shared helpers. All texts are synthetic."""

import re
from random import Random

import pyarrow.parquet as pq

from cellweek.sources.inputs import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns, plus some that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "first",
    "place",
    "count",
    "size",
    "spans",
    "salt",
    "part",
    "stratum",
    "copies",
    "lane",
    "fingerprint",
    "result",
    "measured",
    "failure_bits",
    "n_words",
    "term",
    "col",
    "a.b",
    "c`d e",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words=80, words_per_line=10):
    """Generate deterministic text from synthetic words, one sentence per line."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(["ka", "lo", "mi", "ne", "su", "tö", "ra", "vi"], k=3))
        for _ in range(n_words)
    ]
    lines = [
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    ]
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \n\t\n\r\n\x0b\x0c", None),
    (4, "One", "b"),
    (5, "ÀB c \U0001f600 İstanbul\x1cx 東京。\x00 <|endoftext|> it's\r\n", None),
    (6, generate_text("repeated"), "b"),
    (6, generate_text("repeated"), "b"),
    (7, generate_text("shared id"), "a"),
    (7, generate_text("same id, other text"), "a"),
    (None, generate_text("no id"), "é"),
    (None, generate_text("repeated"), "b"),
    (-(2**63), generate_text("lowest"), "Z"),
    (2**63 - 1, generate_text("long", 60_000), "a"),
    (8, "x" * 300_000, "b"),
]


def create_documents_df(spark, rows):
    """Create a multi-partition documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    full_rows = [
        (doc_id, text, None, *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return create_small_dataframe(spark, full_rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS)
    )


def read_document_rows(data_dir):
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
