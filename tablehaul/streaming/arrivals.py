"""Read new files from directories as streams and start streaming queries over them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablehaul.session import session_settings
from tablehaul.sources.delimited import select_line_columns

# Store state on the executors' local disks and checkpoint only each micro-batch's changelog.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming query.

    Attributes:
        checkpoint: The checkpoint location, a shared directory for the query's progress and state.
        every: The trigger interval, such as ``"5 minutes"``. If unset, the query processes all available
            data and stops, which suits a scheduled job.
        state_partitions: The number of state store partitions. It cannot be changed after the first run.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, large_state: bool = False
    ) -> StreamingQuery:
        conf = dict(ROCKSDB_STATE_STORE_CONF) if large_state else {}
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with session_settings(spark, conf):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def read_parquet_stream(
    spark: SparkSession,
    directory: str,
    schema: StructType | str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in ``directory``."""
    return (
        _stream_reader(spark, max_files_per_trigger).schema(schema).parquet(directory)
    )


def read_text_stream(
    spark: SparkSession, directory: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream ``file_url`` and ``line_text`` from the text files that arrive in ``directory``."""
    return select_line_columns(
        _stream_reader(spark, max_files_per_trigger).text(directory)
    )


def get_batch_label(batch_df: DataFrame, batch_id: int) -> str:
    """Return a label for the current micro-batch that stays the same if it is replayed after a restart."""
    return f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def _stream_reader(spark: SparkSession, max_files_per_trigger: int) -> DataStreamReader:
    # By default Spark skips files more than a week older than the newest one, which could drop late-arriving copies.
    return spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
    )
