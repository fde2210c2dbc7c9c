"""Helpers for running streaming queries that write to persisted tables."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketloom.sources.schemas import empty_table
from marketloom.workspace import materialize

log = logging.getLogger(__name__)

StoreBatch = Callable[[DataFrame, int], None]


def run_stream(
    stream_df: DataFrame,
    folder: str,
    process_batch: StoreBatch,
    poll_seconds: int | None = None,
) -> None:
    """Run ``process_batch`` on each micro-batch and block until the query terminates."""
    await_termination(
        start_stream(
            create_batch_writer(stream_df, process_batch), folder, poll_seconds
        )
    )


def create_batch_writer(
    stream_df: DataFrame, process_batch: StoreBatch
) -> DataStreamWriter:
    """Create an update-mode writer that passes each micro-batch and its ID to ``process_batch``.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    # A stateful stream runs its micro-batches in a cloned session with adaptive query execution
    # (AQE) disabled. Unioning them onto this empty DataFrame rebinds them to the caller's session,
    # where joins are planned from runtime statistics and skewed partitions are split.
    empty_df = empty_table(stream_df.sparkSession, stream_df.schema.toDDL())

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(empty_df.union(materialize(batch_df)), batch_id)
        log.info("Stored batch %d", batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)


def start_stream(
    writer: DataStreamWriter, folder: str, poll_seconds: int | None
) -> StreamingQuery:
    """Start a query that processes available files or, with ``poll_seconds``, polls until stopped.

    The checkpoint is stored under ``folder``.
    """
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    return writer.option("checkpointLocation", f"{folder}/stream_progress").start()


def await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
