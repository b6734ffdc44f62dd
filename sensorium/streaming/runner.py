"""Running a micro-batch job over everything available, with a checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> None:
    """Process all input available now in micro-batches, then stop.

    ``handle_batch`` receives each micro-batch and its id. The checkpoint records
    which input each batch id covered, so after a crash the unfinished batch is
    replayed with the same id and the same rows; handlers make their writes
    idempotent per batch id, which gives exactly-once results.
    """
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
