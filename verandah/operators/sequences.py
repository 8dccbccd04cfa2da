"""Skew-resistant ordered window functions that do not need all of a key's rows in one task.

A non-hot key uses a single window partition. Rows with hot keys are range-partitioned into slices
instead. The window function is evaluated within each slice, and one summary row per slice is used
to combine results across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from verandah.operators.joins import join_on
from verandah.operators.ranking import keyed_window
from verandah.operators.skew import HotKeys, find_hot_keys
from verandah.session import get_shuffle_partitions
from verandah.sources.scratch import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed slice by slice."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    """Aggregates a slice into one summary value, given the value column and the sort key."""
    combine: Callable[[Column, Column], Column]
    """Combines the result within a slice with the result over the slice summaries."""


def previous_value(value: Column) -> WindowMeasure:
    """Build a measure for the last non-null value before the current row."""
    return WindowMeasure(
        value,
        over=lambda col, w: F.last(col, True).over(
            w.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summarise=lambda col, order: F.max_by(col, F.when(col.isNotNull(), order)),
        combine=F.coalesce,
    )


def next_value(value: Column) -> WindowMeasure:
    """Build a measure for the next row's value. `value` must never be null."""
    return WindowMeasure(
        value,
        over=lambda col, w: F.lead(col).over(w),
        summarise=F.min_by,
        combine=F.coalesce,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Build a measure for the running sum of the preceding rows (0 for the first row)."""
    return WindowMeasure(
        value,
        over=lambda col, w: F.zeroifnull(
            F.sum(col).over(w.rowsBetween(Window.unboundedPreceding, -1))
        ),
        summarise=lambda col, order: F.sum(col),
        combine=add,
    )


def total(value: Column) -> WindowMeasure:
    """Build a measure for the sum over all rows with the same key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        value,
        over=lambda col, w: F.sum(col).over(w.rowsBetween(*unbounded_frame)),
        summarise=lambda col, order: F.sum(col),
        combine=lambda within_slice, across_slices: across_slices,
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot: HotKeys | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` and sorted ascending by `order`.

    Null keys compare equal. The input is scanned more than once, so materialize it first if it is
    expensive to compute, or pass `hot` keys detected on a cheaper upstream table.
    """
    if hot is None:
        hot = find_hot_keys(df, keys)
    window = keyed_window(keys).orderBy(*order)
    measure_cols = {
        name: measure.over(measure.value, window) for name, measure in measures.items()
    }
    if not hot:
        return df.withColumns(measure_cols)
    non_hot_df = df.filter(~hot.holds_row()).withColumns(measure_cols)
    return non_hot_df.unionByName(
        _with_sliced_measures(df.filter(hot.holds_row()), keys, order, measures)
    )


def _with_sliced_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    num_slices = get_shuffle_partitions(df.sparkSession)
    # Append the input partition ID to the range key so that even exact duplicates can be split.
    ranged_df = df.withColumn("_slice", F.spark_partition_id()).repartitionByRange(
        num_slices, *keys, *order, "_slice"
    )
    # Range bounds are sampled, so materialize the slices to keep them stable across both reads.
    sliced_df = materialize(ranged_df.withColumn("_slice", F.spark_partition_id()))
    slice_keys = ["_slice", *keys]
    cross_slice_names = {name: f"_across_{name}" for name in measures}

    summary_df = sliced_df.groupBy(*slice_keys).agg(
        *(
            m.summarise(m.value, F.struct(*order)).alias(name)
            for name, m in measures.items()
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    cross_slice_df = summary_df.select(
        *slice_keys,
        *(
            m.over(F.col(name), summary_window).alias(cross_slice_names[name])
            for name, m in measures.items()
        ),
    )

    partitioned_df = sliced_df.repartitionById(num_slices, "_slice")
    # Safe to broadcast: at most one summary row per shuffle partition plus one per hot key.
    joined_df = join_on(
        partitioned_df,
        F.broadcast(cross_slice_df),
        slice_keys,
        "inner",
        nulls_match=True,
    )
    slice_window = keyed_window(slice_keys).orderBy(*order)
    measure_cols = {
        name: m.combine(m.over(m.value, slice_window), F.col(cross_slice_names[name]))
        for name, m in measures.items()
    }
    return joined_df.withColumns(measure_cols).drop(
        "_slice", *cross_slice_names.values()
    )
