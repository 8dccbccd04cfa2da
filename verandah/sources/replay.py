"""Replay a captured dataset as incremental file deliveries that simulate its original arrival."""

from collections.abc import Callable, Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah.functions.dates import midnight
from verandah.session import get_shuffle_partitions, temporary_settings
from verandah.sources.folders import move_in_order
from verandah.sources.scratch import make_scratch_path

# Split an ordered delivery into this many micro-batches of one file per core, subject to the
# per-file row limits below. Planning and committing a batch costs each core as much as processing
# tens of thousands of rows, and a task buffers its state updates in memory until the commit.
_TARGET_BATCH_COUNT = 4
_FEWEST_FILE_ROWS = 100_000
_MOST_FILE_ROWS = 250_000


def split_by_arrival(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split rows by arrival time at the start of each cutoff date. `cutoffs` must be ascending."""
    deliveries, remaining_df = [], df
    for cutoff in cutoffs:
        deliveries.append(remaining_df.filter(F.col(arrival_col) < midnight(cutoff)))
        remaining_df = df.filter(F.col(arrival_col) >= midnight(cutoff))
    return [*deliveries, remaining_df]


def build_cumulative_snapshots(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Return the rows that arrived before each cutoff date, followed by the full dataset."""
    return [
        *(df.filter(F.col(arrival_col) < midnight(cutoff)) for cutoff in cutoffs),
        df,
    ]


def replay_stream(
    deliveries: Sequence[DataFrame],
    input_dir: str,
    run_job: Callable[[DataFrame], None],
    order_by: Sequence[str] = (),
) -> None:
    """Write each delivery to `input_dir` and run the streaming job on the available data.

    If `order_by` is set, each delivery is processed in that order in bounded micro-batches, so the
    watermark advances and state is evicted while the backlog is processed. Every batch commits
    every state partition, so shuffle partitions are capped at the number of files per batch.
    """
    for delivery_df in deliveries:
        spark, settings = delivery_df.sparkSession, {}
        reader = spark.readStream.schema(delivery_df.schema)
        if order_by:
            files_per_batch = _write_ordered_files(delivery_df, input_dir, order_by)
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
            settings["spark.sql.shuffle.partitions"] = str(
                min(get_shuffle_partitions(spark), files_per_batch)
            )
        else:
            delivery_df.write.mode("append").parquet(input_dir)
        with temporary_settings(spark, settings):
            run_job(reader.parquet(input_dir))


def _write_ordered_files(
    df: DataFrame, target_dir: str, order_by: Sequence[str]
) -> int:
    """Write earlier rows to older files and return the number of files per micro-batch."""
    spark, row_count = df.sparkSession, df.count()
    num_cores = spark.sparkContext.defaultParallelism
    rows_per_file = min(
        max(row_count / (_TARGET_BATCH_COUNT * num_cores), _FEWEST_FILE_ROWS),
        _MOST_FILE_ROWS,
    )
    num_files = num_cores * max(1, ceil(row_count / (num_cores * rows_per_file)))
    # Salt with the input partition ID to spread heavily duplicated rows. The ID is stable across
    # task retries.
    salted_df = df.withColumn("_source", F.spark_partition_id())
    staging_dir = make_scratch_path(spark, "delivery")
    salted_df.repartitionByRange(num_files, *order_by, "_source").drop(
        "_source"
    ).write.parquet(staging_dir)
    move_in_order(spark, staging_dir, target_dir)
    return num_cores
