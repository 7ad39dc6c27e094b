"""Base class for streaming jobs that keep state in Spark and write results to a `Store` exactly once."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyworks.partitions import task_count
from tallyworks.session import settings
from tallyworks.sources import files
from tallyworks.sources.feeds import Feed
from tallyworks.sources.store import Store, TableSpec
from tallyworks.sources.tables import table_path

# Rows may arrive arbitrarily late, so there is no watermark and state grows with the key count. Keep it on disk.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BYTES_PER_PARTITION = 16 << 20
# A query copies the session config at startup, so monitors must not override it concurrently.
_START_LOCK = threading.Lock()


class Monitor(ABC):
    """A streaming job with a dedicated folder for its checkpoint and output tables.

    Each micro-batch commits only its changed rows, using the batch id as the load number.
    Writes are idempotent: a committed batch that Spark replays after a restart is not written again.
    """

    feeds: Sequence[str]
    tables: Mapping[str, TableSpec]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.store = Store(spark, f"{folder}/tables", self.tables)

    @abstractmethod
    def updates(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming query from one input stream per feed. It runs in update output mode."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def changes(self, batch: DataFrame) -> Mapping[str, DataFrame]:
        """Map a micro-batch to the changed rows of each table. By default, the whole batch goes to the only table.

        A batch from a stateful query must be evaluated in full and exactly once.
        """
        (name,) = self.tables
        return {name: batch}

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or restart the job. It stops once caught up, unless `every` sets a trigger interval.

        The number of state `partitions` is fixed on first start and defaults to the session's shuffle partitions.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.updates(*streams).writeStream.outputMode("update").trigger(**trigger)
        )
        query_conf = {
            name: self.spark.conf.get(name, default)
            for name, default in _STATE_STORE_CONF.items()
        }
        if partitions:
            query_conf["spark.sql.shuffle.partitions"] = str(partitions)
        with _START_LOCK, settings(self.spark, query_conf):
            return writer.foreachBatch(self._save).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def replay(self, data_dir: str, batches: int) -> DataFrame:
        """Stream the feeds' tables from a data folder, resuming from any checkpoint, and return the result.

        Spark never coalesces small state partitions, so the partition count is derived from the input size.
        """
        spark = self.spark
        size = sum(
            files.total_bytes(spark, table_path(data_dir, name)) for name in self.feeds
        )
        partitions = min(
            task_count(spark),
            max(size // _BYTES_PER_PARTITION, spark.sparkContext.defaultParallelism),
        )
        streams = [
            Feed(spark, f"{self.folder}/feeds", name, batches)
            .catch_up(data_dir)
            .stream()
            for name in self.feeds
        ]
        self.start(*streams, partitions=partitions).awaitTermination()
        return self.result()

    def _save(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.store.last_load():
            self.store.commit(self.changes(batch), batch_id)
        else:
            # Already committed, but Spark's state store advances only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
