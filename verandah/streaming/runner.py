"""Run streaming queries with the `availableNow` trigger, resuming from their checkpoints."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType
from pyspark.sql.streaming import DataStreamWriter

from verandah import schemas
from verandah.session import is_local, get_shuffle_partitions, temporary_settings
from verandah.sources.folders import listing_settings
from verandah.sources.tables import PartitionedTable

BATCH_ID = "batch_id"

_STREAMING_CONF = {
    # RocksDB keeps state on disk instead of the heap, and each batch checkpoints only new files.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A run stops before Spark takes a snapshot, so the next run would replay the entire changelog.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # Tracking the state row count for progress metrics would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # End each run with a no-data micro-batch that evicts state older than the watermark.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Merge sessions before the shuffle so a skewed key does not overload one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def run_foreach_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call `process_batch` with each new micro-batch and its ID. Failed batches are reprocessed."""
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    _run_available_now(stream_df.sparkSession, writer, checkpoint_dir)


def append_to_parquet(
    stream_df: DataFrame, checkpoint_dir: str, output_dir: str
) -> None:
    """Append the stream's new rows to a Parquet directory with exactly-once semantics."""
    writer = stream_df.writeStream.format("parquet").option("path", output_dir)
    _run_available_now(stream_df.sparkSession, writer, checkpoint_dir)


def make_batch_partitioned_table(
    spark: SparkSession, path: str, **columns: DataType
) -> PartitionedTable:
    """Return a table partitioned by batch ID, so a retried batch overwrites its own partition."""
    schema = schemas.build_schema(**columns, **{BATCH_ID: schemas.LONG})
    return PartitionedTable(spark, path, schema, partition_by=BATCH_ID)


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    settings = _STREAMING_CONF | listing_settings(spark)
    if is_local(spark):
        # Each shuffle partition has its own state files, and small partitions are never coalesced.
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    with temporary_settings(spark, settings):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
