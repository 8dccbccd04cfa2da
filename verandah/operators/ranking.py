"""Top-N selection, deduplication and aggregation by key.

Spark applies a limit on `row_number` in each map task as well as after the shuffle, so each task
shuffles at most that many rows per key, regardless of skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from verandah.operators.shaping import unique_column_name


def keyed_window(keys: Sequence[str]) -> WindowSpec:
    """Build a window partitioned by `keys`, with a leading hash to speed up sorting.

    Spark sorts on the first eight bytes of the leading key and compares whole rows on a tie.
    URLs share a common prefix, so a hash of the key goes first.
    """
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key, speeding up sort-based string or struct aggregates; see `keyed_window`."""
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows per key, numbered from 1 in `rank_col`."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(keyed_window(keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_cols`. Null keys are equal."""
    order_by = [F.desc_nulls_last(name) for name in order_cols]
    rank_col = unique_column_name("_rank", df)
    return top_per_key(df, keys, order_by, 1, rank_col).drop(rank_col)


def first_record_per_source(lines: DataFrame, source_col: str) -> DataFrame:
    """Return the first ingested line per source, ordered by file path and then by line text."""
    return top_per_key(lines, [source_col], ["file_path", "line"], 1, "_rank").drop(
        "_rank"
    )
