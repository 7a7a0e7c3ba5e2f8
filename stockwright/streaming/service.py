"""Run a micro-batch handler on a file stream or on a replay of an exported feed.

``foreachBatch`` is at-least-once, so handlers must be idempotent. Each one commits its writes in a
single store step, together with a record of the processed input, and skips input already recorded.
Late data is never dropped, so no service sets a watermark.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockwright.schema import Table
from stockwright.session import default_settings
from stockwright.sources.folders import Folder
from stockwright.sources.store import Store
from stockwright.staging import parallelism, staged

REPLAY_BATCHES = 3

# Without a watermark, operator state grows unbounded, so use RocksDB to keep it on disk rather than in memory.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Service:
    """A named micro-batch handler whose checkpoint is kept in the store."""

    store: Store
    name: str
    handle: Callable[[DataFrame, int], None]

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``1 hour``) if given, otherwise with ``availableNow``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Stage the batch in the store's session so it can be read repeatedly, with adaptive query execution.
            self.handle(staged(batch, self.store.spark), batch_id)

        writer = stream.writeStream.foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with default_settings(self.store.spark, _ROCKSDB_STATE_STORE_CONF):
            return writer.start(
                checkpointLocation=self.store.folder.path(
                    f"streams/{self.name}/checkpoint"
                )
            )

    def run(self, stream: DataFrame, interval: str | None = None) -> None:
        query = self.start(stream, interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def follow(
        self,
        feed: Table,
        feed_dir: str | None,
        interval: str | None = None,
        prepare: Callable[[DataFrame], DataFrame] = lambda stream: stream,
    ) -> None:
        """Process Parquet files as they arrive in ``feed_dir``, or replay the exported feed if it is not given.

        A replay delivers the rows in arrival order and restarts the query for every batch.
        """
        inbox_dir = f"streams/{self.name}/inbox"
        source = Folder(
            self.store.spark, str(feed_dir or self.store.folder.path(inbox_dir))
        )
        source.make()
        reader = self.store.spark.readStream.schema(feed.ddl)
        stream = prepare(reader.parquet(source.location, recursiveFileLookup=True))
        if feed_dir:
            self.run(stream, interval)
            return
        for batch_dir in self.split(feed, self.store.read(feed)):
            self.store.folder.rename(batch_dir, f"{inbox_dir}/{uuid.uuid4().hex}")
            self.run(stream)

    def split(self, feed: Table, df: DataFrame) -> list[str]:
        """Write feed rows as batches in arrival order and return the batch directories, relative to the store."""
        arrival_columns = [
            name for name in ("received_at", *feed.key) if name in feed.columns
        ]
        files_per_batch = max(parallelism(self.store.spark) // REPLAY_BATCHES, 1)
        replay_dir = f"streams/{self.name}/replay-{uuid.uuid4().hex}"
        partitioned = df.repartitionByRange(
            REPLAY_BATCHES * files_per_batch, *arrival_columns
        )
        batches = partitioned.withColumn(
            "batch", F.floor(F.spark_partition_id() / files_per_batch)
        )
        batches.write.parquet(self.store.folder.path(replay_dir), partitionBy="batch")
        batch_dirs = (f"{replay_dir}/batch={index}" for index in range(REPLAY_BATCHES))
        return list(filter(self.store.folder.exists, batch_dirs))
