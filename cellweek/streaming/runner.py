"""Run streaming queries that write micro-batches to workspace tables.

On restart, Spark replays the uncommitted micro-batch with the same batch id. Tables skip batches
that they have already committed, which gives exactly-once writes.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cellweek.sources.workspace import Workspace


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its name.

    Returns once all available files are processed. If ``every`` is a trigger interval such as
    '1 minute', it polls for new files until the query is stopped.
    """

    def handle_batch(rows: DataFrame, batch_id: int) -> None:
        if output_mode == "append":
            process_batch(rows, f"batch-{batch_id}")
            return
        with cached(rows) as updates_df:
            # Aggregations commit their state only when evaluated, so force that even if the table skips the batch.
            updates_df.count()
            process_batch(updates_df, f"batch-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", workspace.stream_checkpoint(name))
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
