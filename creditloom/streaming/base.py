"""Shared support for streaming jobs: the Parquet source, checkpointing and the two run modes."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.schemas import SCHEMAS
from creditloom.session import configure_session, set_defaults

DEFAULT_FILES_PER_BATCH = 1_000
# State grows with the number of leads, so keep it off-heap in RocksDB and use changelog checkpointing.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(folder)


class StreamJob(ABC):
    """Base class for jobs that store their checkpoint and tables in one folder and resume from it on restart.

    Jobs do not use watermarks, because late rows must still be processed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = set_defaults(configure_session(spark), STATE_STORE_DEFAULTS)
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run on the stream itself, backed by Spark's state store."""
        return stream

    @abstractmethod
    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query in the background with the given trigger, such as ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.on_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the output table."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()
