"""Base class for streaming jobs, defining their storage layout and query lifecycle."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coinweir.folders import escape_glob
from coinweir.session import defaults

# State never expires, so keep it off-heap and avoid uploading a full snapshot with every batch.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_INTERVAL_SECONDS = 5


class StreamJob(ABC):
    """A streaming job with its tables and checkpoints under ``root``. Restarting with the same root resumes it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with ``every`` as the trigger interval, or with an available-now trigger if it is unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with defaults(self.spark, _STATE_STORE_CONFIG):
            return [
                writer.option("checkpointLocation", f"{self.root}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(*streams).items()
            ]

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Process all new data since the last run and return the result, or keep running at the interval ``every``.

        If one of the job's queries fails, the others are stopped and its error is raised.
        """
        queries = self.start(*streams, every=every)
        try:
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def set_aside(self, rejected_df: DataFrame) -> DataStreamWriter:
        """Return a writer that quarantines rows the job can't process in ``<root>/set_aside``, exactly once."""
        return rejected_df.writeStream.format("parquet").option(
            "path", f"{self.root}/set_aside"
        )

    def hold(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch, overwriting the previous one, so that reusing it doesn't recompute its state."""
        batch_dir = f"{self.root}/current_batch"
        batch_df.write.mode("overwrite").parquet(batch_dir)
        return self.spark.read.schema(batch_df.schema).parquet(escape_glob(batch_dir))
