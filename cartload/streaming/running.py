"""Helpers for starting streaming queries and making micro-batch writes idempotent."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartload.errors import FileChangedError
from cartload.runtime.scratch import scratch_scope
from cartload.sources.table import Version

_MAX_ATTEMPTS = 5


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch and its ID, then clean up its scratch data.

    A file may be re-uploaded while it is being read. This is transient, so the batch is retried.
    """

    def process_with_retries(batch_df: DataFrame, batch_id: int) -> None:
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                with scratch_scope(batch_df.sparkSession):
                    process_batch(batch_df, batch_id)
                return
            except Exception as error:
                # Task failures lose their exception type, so match on the message.
                if not attempts_left or FileChangedError.SUFFIX not in str(error):
                    raise

    return stream_df.writeStream.foreachBatch(process_with_retries)


def on_every_trigger(
    spark: SparkSession, action: Callable[[], object]
) -> DataStreamWriter:
    """Call ``action`` on every trigger. It must fetch new data from storage that tracks changes."""
    rate_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return for_each_batch(rate_reader.load(), lambda _batch_df, _batch_id: action())


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data available since the last checkpoint, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def follow(
    writer: DataStreamWriter, checkpoint: str, interval: str = "1 minute"
) -> StreamingQuery:
    """Start a query that processes new data every ``interval`` until it is stopped."""
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


class BatchCommitMarker:
    """Marker for a processed micro-batch, to be committed in the same table version as its rows.

    Spark replays the last batch after a restart. Merges are idempotent, but appends and incremental
    aggregations are not, so they must check for this marker before writing.
    """

    def __init__(self, batch_df: DataFrame, batch_id: int):
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.notes = {f"last batch of stream {query_id}": batch_id}

    def is_in(self, version: Version) -> bool:
        return all(
            version.notes.get(key, -1) >= batch_id
            for key, batch_id in self.notes.items()
        )
