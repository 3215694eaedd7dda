"""Base class for streaming jobs, with a folder for results and checkpoints and blocking or non-blocking execution."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from followgraph import settings

# RocksDB keeps state off-heap. No job emits on a watermark, so no-data micro-batches are disabled.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_start_lock = Lock()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for config keys that the user has not set. A query copies them when it starts."""
    defaults = STREAM_DEFAULTS | {
        settings.SHUFFLE_PARTITIONS: settings.shuffle_partitions(spark)
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that stores all its state in ``folder``. A new instance on the same folder resumes it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def append_to(self, table: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each row to one of the job's Parquet tables exactly once."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{table}")

    @staticmethod
    def drain(batch: DataFrame) -> None:
        """Write a retried, already committed batch to a no-op sink. Its state is saved only if it is fully consumed."""
        batch.write.format("noop").mode("append").save()

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with the trigger interval ``every``, such as ``"1 minute"``.

        Without an interval, the queries process all available input and then stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _start_lock, _stream_defaults(self.spark):
            return [
                writer.option("checkpointLocation", f"{self.folder}/Checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(stream).items()
            ]

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        """Start the job and await termination. If a query fails, stop the others and raise."""
        queries = self.start(stream, every)
        try:
            running = queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=5)
                ]
        finally:
            for query in queries:
                query.stop()
