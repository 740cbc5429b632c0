"""Base class for streaming jobs: storage, checkpointing and one update per micro-batch."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from minutebook.session import preferring
from minutebook.sources.keyed_table import KeyedTable

# Use RocksDB because state is unbounded without a watermark and would outgrow the heap.
_STATE_STORE = "spark.sql.streaming.stateStore"
_DISK_BACKED_STATE = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(ABC):
    """A result materialized under ``folder`` and updated incrementally from one or more streams.

    Batches can arrive months late and correct earlier ones, so there are no watermarks: late data
    is never dropped, and the result doesn't depend on arrival order. Spark replays the last
    micro-batch after an interruption, so ``update`` must be idempotent and finish partial work.
    ``folder`` holds both the tables and the checkpoint, which must be kept together.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that produce the input to ``update``."""

    @abstractmethod
    def update(self, rows: DataFrame, increment: int) -> None:
        """Apply one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current materialized result."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        ``every`` is a trigger interval such as ``"10 minutes"``. If omitted, the query processes
        all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.update)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with preferring(self.spark, _DISK_BACKED_STATE):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def table(self, name: str, schema: StructType, keys: Sequence[str]) -> KeyedTable:
        """Return the keyed table ``name`` in this job's directory."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys)
