"""Checkpointed sinks that write streams to warehouse tables and can be stopped and resumed at any time.

These streams have no watermark because feeds send corrections months late and those rows must still be counted.
State therefore grows with the number of keys, and is stored on disk in RocksDB unless the session overrides this.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridgap.session import local_defaults, set_if_unset
from gridgap.sources.warehouse import Warehouse

# Each default applies only if the session has not already set it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


@dataclass(frozen=True)
class TableSink:
    """A streaming sink for a warehouse table, with the checkpoint and state stored alongside the data.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If unset, the query processes available data and stops.
    """

    warehouse: Warehouse
    table: str
    every: str | None = None

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self.warehouse.read(self.table)

    def upsert(self, aggregates: DataFrame, keys: Sequence[str]) -> StreamingQuery:
        """Upsert the rows of a streaming aggregation that changed in each micro-batch."""
        self.warehouse.create(self.table, aggregates.schema.toDDL())
        return self.for_each_batch(
            aggregates,
            lambda batch_df, _: self.warehouse.upsert(self.table, batch_df, keys),
        )

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass new and updated rows and the batch id to ``process_batch``. The last batch is replayed after a crash."""
        checkpoint_path = (self.warehouse.root / self.table / "progress").path
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_path)
        )
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        return _start_query(writer, self.warehouse.spark)


def _start_query(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start the query with temporary defaults. It copies the session config on start, so they can then be unset."""
    with _START_LOCK:
        applied_keys = set_if_unset(spark, _STATE_DEFAULTS | local_defaults(spark))
        try:
            return writer.start()
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
