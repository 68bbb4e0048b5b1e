"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cellweek.sources.files import Location


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellweek-"))
    return sc.getCheckpointDir()


@cache
def _get_session_scratch_dir(spark: SparkSession, parent: str) -> str:
    """Return the session's scratch directory, creating it on first use."""
    scratch_dir = Location(spark, parent) / f"cellweek-{uuid4().hex}"
    scratch_dir.create_temporary_folder()
    return scratch_dir.path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, valid until the application ends."""
    return f"{_get_session_scratch_dir(spark, get_checkpoint_dir(spark))}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage, freezes partitioning-dependent values, and gives downstream queries
    column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame. Unlike ``materialize``, this preserves partitions and their row order exactly."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()
