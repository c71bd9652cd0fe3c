"""The base class for streaming jobs and helpers for exactly-once micro-batch writes.

No job uses a watermark. Late rows are never dropped and state grows with the number of keys, so use the
RocksDB state store when the state is large.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starblend.sources.stored import AppendTable, KeyedTable

LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A job that updates an output `table` from streams with the schemas of the tables named in `inputs`."""

    inputs: tuple[str, ...]
    table: AppendTable | KeyedTable

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer from one stream per input. It isn't started, so the caller can choose the trigger."""

    def read(self) -> DataFrame:
        """Read the output written so far."""
        return self.table.read()


def for_each_batch(
    stream: DataFrame, output_dir: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls `handler` on each micro-batch of new or updated rows.

    The checkpoint is stored inside `output_dir`, because batch IDs are only meaningful for a given checkpoint.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    )
    return writer.foreachBatch(handler)


def write_stream_to_table(
    stream: DataFrame,
    table: AppendTable | KeyedTable,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Write each batch idempotently by batch ID, after applying `transform`, which may read it several times."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # The batch is already written, but Spark still has to execute it to commit its state.
            batch_df.write.format("noop").mode("append").save()
        elif transform is None:
            table.write(batch_df, batch_id)
        else:
            try:
                # Materialize the cache so the planner knows the batch's actual size.
                batch_df.persist().count()
                table.write(transform(batch_df), batch_id)
            finally:
                batch_df.unpersist()

    return for_each_batch(stream, table.path, write_batch)


def run_stream(writer: DataStreamWriter, interval: str | None = None) -> None:
    """Process all available data and stop, or keep running if given a trigger `interval` such as `1 minute`."""
    query = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
