"""Sigma clipping: iteratively remove each group's outliers until none remain.

A Spark job per iteration would be slow, and a task per group would not scale. Clipping only removes
a group's extremes, so each pass compresses it into a bounded array of bins: one per distinct value
in either tail, and one for all values in between. Iterations then run within that row as long as
they remove whole bins. A group needs another pass only if its middle bin is partially clipped or
it reaches the per-pass iteration limit.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.functions.evaluation import let, evaluate_once
from verandah.operators import moments
from verandah.operators.joins import enrich
from verandah.operators.sequences import with_window_measures, sum_before, total
from verandah.operators.shaping import require_not_null, union_by_name
from verandah.sources.scratch import materialize, materialize_as_table

TAIL_VALUES = 4_096
_ITERATIONS_PER_PASS = 200


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float,
    tail: int = TAIL_VALUES,
) -> DataFrame:
    """Return `kept_count`, `removed_count`, the clipped `mean` and `sweeps` for each key.

    Each iteration removes all integers more than `sigmas` sample standard deviations from the mean
    of those remaining; `sweeps` counts the iterations that removed any. Rows with a null key or
    value are ignored. `tail` affects only performance.
    """
    grouped = require_not_null(df, *keys, value_col).groupBy(
        *keys, F.col(value_col).alias("value")
    )
    histogram = materialize(grouped.agg(F.count("*").alias("copies")))
    remaining = histogram.withColumn("sweeps", F.lit(0))
    results = []
    while True:
        clipped = materialize_as_table(
            _clip_blocks(_compress_histogram(remaining, keys, tail), keys, sigmas)
        )
        results.append(
            clipped.filter("settled").select(*keys, "fit.count", "fit.mean", "sweeps")
        )
        unconverged = clipped.filter("NOT settled")
        if unconverged.isEmpty():
            break
        is_inlier = F.expr("value BETWEEN low AND high") & ~_is_outlier(
            F.col("value"), F.col("fit")
        )
        remaining = enrich(histogram, unconverged, keys, "inner").filter(is_inlier)

    group_sizes = histogram.groupBy(*keys).agg(F.sum("copies").alias("size"))
    return (
        union_by_name(results)
        .join(group_sizes, list(keys))
        .selectExpr(
            *keys,
            "count AS kept_count",
            "size - count AS removed_count",
            "mean",
            "sweeps",
        )
    )


def _compress_histogram(
    histogram: DataFrame, keys: Sequence[str], tail: int
) -> DataFrame:
    """Compress the histogram to one row per key with at most `2 * tail + 1` bins."""
    one = F.lit(1)
    ranked = with_window_measures(
        histogram, keys, ["value"], place=sum_before(one), places=total(one)
    )
    bin_id = F.expr(
        f"IF(place < {tail} OR place >= places - {tail}, place, {tail}) AS block"
    )
    bins = ranked.groupBy(*keys, "sweeps", bin_id).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        *moments.build_totals_aggregates("value", weight="copies"),
    )
    summary = F.expr(
        "struct(low, high, count, mean, coalesce(pow(deviation, 2) * (count - 1), 0) AS squares)"
    )
    bin_stats = moments.with_mean_and_stddev(bins)
    sorted_bins = F.sort_array(F.collect_list(summary)).alias("blocks")
    return bin_stats.groupBy(*keys, "sweeps").agg(sorted_bins)


def _clip_blocks(groups: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    """Clip each row's bins and return the remaining range, last statistics and convergence flag."""

    def build_state(
        bins: Column,
        stats: Column,
        iterations: Column,
        converged: Column,
        splits_bin: Column,
    ) -> Column:
        fields = {
            "blocks": bins,
            "fit": stats,
            "sweeps": iterations,
            "settled": converged,
            "cut": splits_bin,
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    def clip_once(state: Column, stats: Column) -> Column:
        def has_outliers(bin_: Column) -> Column:
            return _is_outlier(bin_["low"], stats) | _is_outlier(bin_["high"], stats)

        def overlaps_inlier_range(bin_: Column) -> Column:
            return ~_is_outlier(
                F.greatest(bin_["low"], F.least(bin_["high"], stats["mean"])), stats
            )

        bins = state["blocks"]
        any_outliers = F.exists(bins, has_outliers)
        splits_bin = F.exists(
            bins, lambda b: has_outliers(b) & overlaps_inlier_range(b)
        )
        iterations = state["sweeps"] + any_outliers.cast("int")
        return build_state(
            F.filter(bins, overlaps_inlier_range),
            stats,
            iterations,
            ~any_outliers,
            splits_bin,
        )

    def update_state(state: Column, _: Column) -> Column:
        next_state = let(
            _compute_clip_stats(state["blocks"], sigmas),
            lambda stats: clip_once(state, stats),
        )
        return F.when(state["settled"] | state["cut"], state).otherwise(next_state)

    null_stats = F.lit(None).cast("struct<count: bigint, mean: double, limit: double>")
    initial_state = build_state(
        F.col("blocks"), null_stats, F.col("sweeps"), F.lit(False), F.lit(False)
    )
    final_state = F.aggregate(
        F.sequence(F.lit(1), F.lit(_ITERATIONS_PER_PASS)), initial_state, update_state
    )
    return groups.select(*keys, evaluate_once(final_state).alias("state")).selectExpr(
        *keys,
        "array_min(state.blocks.low) AS low",
        "array_max(state.blocks.high) AS high",
        "state.fit",
        "state.sweeps",
        "state.settled",
    )


def _compute_clip_stats(bins: Column, sigmas: float) -> Column:
    """Compute the overall `count`, `mean` and `limit` (sum of squared deviations * sigmas**2)."""

    def sum_over_bins(term: Callable[[Column], Column]) -> Column:
        return F.aggregate(bins, F.lit(0.0), lambda acc, b: acc + term(b))

    count = sum_over_bins(lambda b: b["count"])

    def build_stats(mean: Column) -> Column:
        sum_squares = sum_over_bins(
            lambda b: b["squares"] + b["count"] * (b["mean"] - mean) ** 2
        )
        limit = sigmas**2 * sum_squares
        return F.struct(
            count.cast("long").alias("count"), mean.alias("mean"), limit.alias("limit")
        )

    return let(sum_over_bins(lambda b: b["count"] * b["mean"]) / count, build_stats)


def _is_outlier(value: Column, stats: Column) -> Column:
    # Avoid rounding from a square root or division, so a value exactly on the threshold is kept.
    return (value - stats["mean"]) ** 2 * (stats["count"] - 1) > stats["limit"]
