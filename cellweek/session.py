"""SparkSession setup with recommended settings, and a helper for running actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings affect only performance and memory usage, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state keys never expire, so on a cluster keep state on disk in RocksDB rather than on the heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Config key for additional ``date_occ`` formats, given as Spark datetime patterns separated by "|".
DATE_FORMATS_KEY = "spark.cellweek.dateFormats"


def get_date_formats(spark: SparkSession) -> list[str]:
    """Return the date formats that all jobs in the session accept in addition to the default."""
    return [
        pattern
        for pattern in spark.conf.get(DATE_FORMATS_KEY, "").split("|")
        if pattern
    ]


def build_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session: in local mode if ``cores`` is given, otherwise on the spark-submit master."""
    if cores is None:
        deployment_settings = CLUSTER_SETTINGS
    else:
        deployment_settings = {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.showConsoleProgress": "false",
        }
    merged_settings = RECOMMENDED_SETTINGS | deployment_settings | (settings or {})
    return (
        SparkSession.builder.appName("cellweek")
        .config(map=merged_settings)
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 4
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of otherwise idle executors."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
