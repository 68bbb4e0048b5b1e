"""Tests that workspace writes tolerate interruptions, reruns and executor loss."""

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, lit

from cellweek.errors import (
    MissingArtifactError,
    UnreadableArtifactError,
    ValidationError,
)
from cellweek.sources.scratch import get_checkpoint_dir, materialize
from cellweek.sources.workspace import UPSERTS_BEFORE_REWRITE, Workspace


@pytest.fixture
def table(spark, out_dir):
    return Workspace(spark, out_dir).table("things", ["id"])


def rows(spark, start, end, value="a"):
    return spark.range(start, end, numPartitions=1).withColumn("value", lit(value))


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_reading_unwritten_table_raises(table):
    with pytest.raises(MissingArtifactError):
        table.read()


def test_table_can_be_overwritten_from_itself(spark, table):
    table.replace(rows(spark, 0, 3))
    table.replace(table.read().filter("id > 1"))
    assert read_sorted_rows(table) == [(2, "a")]


def test_empty_partitioned_table_preserves_schema(spark, table):
    table.replace(rows(spark, 0, 0), partition_by=["value"])
    assert table.read().dtypes == [("id", "bigint"), ("value", "string")]


def test_failed_write_preserves_existing_data(spark, table):
    table.replace(rows(spark, 0, 1))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            rows(spark, 0, 9).filter(assert_true(col("id") < 5, "stopped").isNull())
        )
    assert read_sorted_rows(table) == [(0, "a")]
    table.replace(rows(spark, 1, 2))
    assert read_sorted_rows(table) == [(1, "a")]


def test_appending_named_batch_is_idempotent(spark, table):
    for _ in range(2):
        table.append(rows(spark, 0, 1), "day 1/2, at 0.5")
        table.append(rows(spark, 0, 1), "day 2")
    assert read_sorted_rows(table) == [(0, "a"), (0, "a")]
    assert table.batches() == ["day 1/2, at 0.5", "day 2"]


def test_only_new_keys_are_appended(spark, table):
    table.append_new(rows(spark, 0, 2))
    table.append_new(rows(spark, 1, 3, "b").select("value", "id"))
    table.append_new(rows(spark, 0, 0))
    assert read_sorted_rows(table) == [(0, "a"), (1, "a"), (2, "b")]


def test_append_rejects_schema_mismatch(spark, table):
    table.append(rows(spark, 0, 1))
    with pytest.raises(ValidationError, match="holds"):
        table.append(rows(spark, 1, 2, 5))


def test_upsert_keeps_latest_values_across_compaction(spark, table, out_dir):
    num_batches = UPSERTS_BEFORE_REWRITE + 3
    for batch in [*range(num_batches), 1]:
        table.upsert(rows(spark, batch, batch + 3, str(batch)), f"batch-{batch}")
    expected = [(key, str(min(key, num_batches - 1))) for key in range(num_batches + 2)]
    assert read_sorted_rows(Workspace(spark, out_dir).table("things")) == expected
    assert len(table.current()) == 3


def test_batch_with_late_row_reads_only_affected_partitions(spark, out_dir):
    table = Workspace(spark, out_dir).table("things", ["id"], "id DIV 10")
    table.append(rows(spark, 0, 100))
    batch_df = rows(spark, 0, 1).union(rows(spark, 98, 102))
    assert {Path(file).parent.name for file in table.unseen(batch_df).inputFiles()} == {
        "_part=0",
        "_part=9",
    }
    table.append_new(batch_df)
    table.append_new(rows(spark, 0, 0))
    assert read_sorted_rows(Workspace(spark, out_dir).table("things")) == [
        (key, "a") for key in range(102)
    ]


def test_only_frequently_updated_partition_is_compacted(spark, out_dir):
    table = Workspace(spark, out_dir).table("things", ["id"], "id DIV 10")
    table.upsert(rows(spark, 0, 30), "start")
    table.upsert(rows(spark, 10, 11, "once"), "single change")
    for batch in range(UPSERTS_BEFORE_REWRITE + 1):
        table.upsert(rows(spark, 29, 30, str(batch)), f"batch-{batch}")
    updated_values = {10: "once", 29: str(UPSERTS_BEFORE_REWRITE)}
    assert read_sorted_rows(table) == [
        (key, updated_values.get(key, "a")) for key in range(30)
    ]
    (rewrite,) = (write for write in table.writes() if write.mode == "rewrite")
    assert [partition.name for partition in Path(rewrite.path).glob("_part=*")] == [
        "_part=2"
    ]
    assert len(table.read().inputFiles()) == 5


def test_documents_are_overwritten_and_corruption_is_detected(spark, out_dir):
    document = Workspace(spark, out_dir).document("figures")
    document.write({"name": "old"})
    document.write({"name": "Cañada 😀", "auc": None})
    assert document.read() == {"name": "Cañada 😀", "auc": None}
    Path(document.latest().path, "content.json").write_text("{")
    with pytest.raises(UnreadableArtifactError):
        document.read()


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(rows(spark, 0, 1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file
