"""Base class for streaming jobs: query startup, checkpoint recovery and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazardcast.session import temporary_settings
from hazardcast.sources.stored import KeyedTable

#: Settings for jobs whose state grows with the data and must be kept off the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder on shared storage.

    To resume, create the job with the same folder and start it again. Spark replays the unfinished
    batch with its original batch ID, and tables that have already committed that batch skip it.
    """

    #: Session settings required by the job's query.
    settings: Mapping[str, str] = {}

    def __init__(self, folder: str, table: KeyedTable):
        """``table`` must be the last table that :meth:`store` writes."""
        self.folder, self.table = folder, table

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformation, whose updated rows form each micro-batch."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    def result(self) -> DataFrame:
        """Return the output committed so far."""
        return self.table.read()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``; if unset, process the backlog and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._store_once)
        )
        with temporary_settings(stream.sparkSession, self.settings):
            return writer.start()

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate and return its result."""
        self.start(stream, interval).awaitTermination()
        return self.result()

    def _store_once(self, batch: DataFrame, batch_id: int) -> None:
        last_batch_id = self.table.last_batch()
        if batch_id > last_batch_id:
            self.store(batch, batch_id)
        elif batch_id == last_batch_id:
            # Spark commits the streaming state only if the replayed batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The checkpoint in {self.folder} is older than the tables there"
            )
