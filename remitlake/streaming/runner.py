"""Runner for Structured Streaming queries with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from remitlake.session import session_defaults
from remitlake.sources.filesystem import Location
from remitlake.sources.scratch import temporary_scope

STREAM_PREFIX = "stream-"

# There is no watermark to evict state, so store it on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes each of its micro-batches.

    The function also receives a batch ID. On restart, Spark replays the uncommitted batch with the
    same rows and ID, which enables exactly-once writes. Batch IDs are unique across checkpoints,
    so streams that share a table never overwrite each other.
    """

    rows: DataFrame
    store_batch: Callable[[DataFrame, str], None]

    def start(self, checkpoint: Location, **trigger_options: object) -> StreamingQuery:
        """Start or resume the stream with an optional trigger, e.g. ``processingTime="1 minute"``."""

        def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
            query_id = (checkpoint / "metadata").read_json()["id"]
            with temporary_scope():
                self.store_batch(batch_df, f"{STREAM_PREFIX}{query_id}-{epoch_id:08d}")

        writer = self.rows.writeStream.outputMode("update").foreachBatch(write_batch)
        writer = writer.trigger(**trigger_options) if trigger_options else writer
        with session_defaults(self.rows.sparkSession, _ROCKSDB_STATE_SETTINGS):
            return writer.start(checkpointLocation=checkpoint.uri)

    def catch_up(self, checkpoint: Location) -> None:
        """Process all data that has arrived since the last run with this checkpoint, then stop."""
        self.start(checkpoint, availableNow=True).awaitTermination()
