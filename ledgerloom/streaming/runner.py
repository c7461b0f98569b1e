"""Run streaming queries that write to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerloom.scaling.staging import new_staging_path
from ledgerloom.sources.store import Run, Store


def start_stream(
    stream_df: DataFrame,
    output: str,
    apply_batch: Callable[[DataFrame, Run], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `apply_batch` in one commit per micro-batch, resuming from the checkpoint in `output`.

    The query stops when the input is drained, or runs indefinitely at an `interval` like "1 minute".
    Spark may replay the last batch after a restart. The committed batch ID is used to skip it.
    """
    store = Store(stream_df.sparkSession, output)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_batch(batch_id):
            # The batch must still be computed, or Spark would not save its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(batch_id) as run:
            apply_batch(batch_df, run)

    writer = stream_df.writeStream.foreachBatch(commit_batch).outputMode(output_mode)
    return _start_query(writer, f"{store.path}/_stream", interval)


def start_polling(
    store: Store, poll: Callable[[], None], interval: str | None
) -> StreamingQuery:
    """Start a streaming query that calls `poll` once, or repeatedly at the given `interval`."""
    rate_df = store.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    writer = rate_df.writeStream.foreachBatch(lambda _batch_df, _batch_id: poll())
    return _start_query(writer, new_staging_path(store.spark, "clock"), interval)


def _start_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to finish. If one fails, stop the others and raise its error."""
    try:
        while any([not query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
