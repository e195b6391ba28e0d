"""Helpers for running streaming queries with exactly-once table writes."""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbstone.schema import TableSpec
from kerbstone.sources.tables import StreamFactory, WriterProgress
from kerbstone.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, WriterProgress], None]

# A job's streaming source: one of this package's tables or topics, or any streaming DataFrame.
Stream = StreamFactory | DataFrame


def open_stream(stream: Stream, warehouse: Warehouse, name: str) -> DataFrame:
    """Resolve a source to a streaming DataFrame, using the named job's original starting point."""
    return (
        stream if isinstance(stream, DataFrame) else stream(warehouse.checkpoint(name))
    )


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handle: BatchHandler,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Run ``handle`` on each micro-batch, at an interval such as ``"10 seconds"`` or until caught up.

    Spark replays interrupted batches. The handler commits its rows with the given progress marker,
    which makes replays idempotent. Markers include the query ID from the checkpoint, so batches
    from a new checkpoint are not mistaken for ones already committed.
    """
    stream_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handle(batch_df, WriterProgress(stream_id.result(), batch_id))
        log.info("%s: stored batch %d", name, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=warehouse.checkpoint(name).path)
    )
    stream_id.set_result(f"{name}/{query.id}")
    return query


def start_table_stream(
    stream: Stream, warehouse: Warehouse, spec: TableSpec, every: str | None = None
) -> StreamingQuery:
    """Write a stream to a table, in update mode if it has an upsert key and append mode otherwise."""
    table = warehouse.table(spec)

    def write_batch(batch_df: DataFrame, progress: WriterProgress) -> None:
        if not table.append(batch_df, progress):
            # Already committed, but the state store advances only when the batch is evaluated.
            batch_df.count()

    output_mode = "update" if spec.upsert_key else "append"
    stream = open_stream(stream, warehouse, spec.name)
    return start_stream(stream, warehouse, spec.name, write_batch, output_mode, every)


def cached(handle: BatchHandler) -> BatchHandler:
    """Persist the batch while the decorated handler runs, for handlers that read it repeatedly."""

    def wrapper(batch_df: DataFrame, progress: WriterProgress) -> None:
        batch_df.persist()
        try:
            handle(batch_df, progress)
        finally:
            batch_df.unpersist()

    return wrapper


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, and raise if it failed."""
    await_all_terminations([query])


def await_all_terminations(queries: Iterable[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, including at startup, stop the others."""
    started = []
    try:
        for query in queries:
            started.append(query)
        active = started
        while active:
            active = [query for query in active if not query.awaitTermination(1)]
    finally:
        for query in started:
            query.stop()
