"""Exact quantiles and quantile bands for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.operators.sequences import (
    with_window_measures,
    previous_value,
    sum_before,
    total,
)
from verandah.operators.shaping import require_not_null
from verandah.operators.skew import find_hot_keys
from verandah.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **probabilities: float
) -> DataFrame:
    """Compute an integer column's `count`, `sum` and one quantile per probability for each key.

    Quantile p is the value at 0-based position p * (n - 1), with linear interpolation. Spark's
    `percentile` gives the same result but holds a group's values in one task's memory. Here values
    are pre-aggregated into counts before the shuffle, and positions come from a cumulative count.
    """
    non_null = require_not_null(df, value)
    histogram = materialize(
        non_null.groupBy(*keys, value).agg(F.count("*").alias("_copies"))
    )
    frequency = F.col("_copies")
    ranked = with_window_measures(
        histogram, keys, [value], _below=sum_before(frequency), _size=total(frequency)
    )

    def compute_quantile(probability: float) -> Column:
        position = probability * (F.col("_size") - 1)
        lower, upper = (
            F.max(F.when(F.col("_below") <= round_fn(position), F.col(value))).cast(
                "double"
            )
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position % 1)

    return ranked.groupBy(*keys).agg(
        F.sum(frequency).alias("count"),
        F.sum(F.col(value).cast("decimal(19,0)") * frequency).alias("sum"),
        *(
            compute_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def with_quantile_bands(
    df: DataFrame, keys: Sequence[str], value: str, bands: int, name: str
) -> DataFrame:
    """Assign each key's rows to equal-frequency bands, numbered from 1 by ascending value.

    Rows with a null value are dropped. A row's band depends on how many rows have a lower value,
    so unlike with `ntile`, ties always share a band.
    """
    non_null = materialize(require_not_null(df, value))
    one = F.lit(1)
    hot_keys = find_hot_keys(non_null, keys)
    measures = {
        "_before": previous_value(F.col(value)),
        "_at": sum_before(one),
        "_n": total(one),
    }
    ranked = with_window_measures(non_null, keys, [value], hot_keys, **measures)
    tie_start = F.expr(f"IF(`{value}` = _before, NULL, _at)")
    forward_filled = with_window_measures(
        ranked, keys, [value, "_at"], hot_keys, _first=previous_value(tie_start)
    )
    with_min_rank = forward_filled.withColumn("_lower", F.coalesce(tie_start, "_first"))
    return with_min_rank.selectExpr(
        *df.columns, f"int(1 + {bands} * _lower DIV _n) AS `{name}`"
    )
