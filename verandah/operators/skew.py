"""Detect and mitigate data skew caused by keys with too many rows for one task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.verandah.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent keys. A hash collision only marks an extra key as hot."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds_row(self) -> Column:
        """Return a non-null boolean column indicating whether the row's key is hot."""
        return F.xxhash64(*self.keys).isin(*self.hashes)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> HotKeys:
    """Find keys whose row count exceeds `spark.verandah.hotKeyRows`, in a single pass.

    Only the top `MAX_HOT_KEYS` keys are returned; any other key has under 0.1% of the rows.
    For pre-aggregated input, `weight` names the column that holds the row counts.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    row_count = F.count("*") if weight is None else F.sum(weight)
    counts_df = df.groupBy(F.xxhash64(*keys).alias("hash")).agg(
        row_count.alias("count")
    )
    top_keys = (
        counts_df.filter(F.col("count") > threshold)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return HotKeys(tuple(keys), tuple(row["hash"] for row in top_keys))


def cluster_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`, salting hot keys with their input partition ID to limit skew."""
    hot_keys = find_hot_keys(df, keys)
    salt = F.when(hot_keys.holds_row(), F.spark_partition_id())
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        df.withColumn("_salt", salt)
        .repartition(num_partitions, *keys, "_salt")
        .drop("_salt")
    )


def dedup_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch, without a shuffle or state.

    This adds the map-side step that streaming deduplication lacks, reducing a heavily duplicated
    row by a factor of thousands beforehand. Null keys compare equal.
    """

    def dedup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {key: batch[key] for key in keys} | {"_row": np.arange(len(batch))}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return df.mapInArrow(dedup_batches, df.schema)
