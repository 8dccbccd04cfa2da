"""Point-in-time (as-of) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah.operators.sequences import with_window_measures, previous_value
from verandah.operators.shaping import require_not_null, union_by_name
from verandah.sources.scratch import materialize


def as_of_join(
    facts: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    update_order: Sequence[str],
) -> DataFrame:
    """Join each fact to the latest update with the same keys at or before its `time_col`.

    `update_order` is the updates' time column followed by any tie-breakers. Unmatched facts get
    nulls. Both sides are unioned and forward-filled per key, which avoids join fan-out.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    update_events = require_not_null(updates, *keys, update_order[0]).select(
        *keys,
        F.col(update_order[0]).alias(time_col),
        F.lit(False).alias("_is_fact"),
        F.struct(*update_order).alias("_tie"),
        F.struct(*update_cols).alias("_update"),
    )
    timeline = union_by_name([facts.withColumn("_is_fact", F.lit(True)), update_events])
    forward_filled = with_window_measures(
        materialize(timeline),
        keys,
        [time_col, "_is_fact", "_tie"],
        _latest=previous_value(F.col("_update")),
    )
    return forward_filled.filter("_is_fact").select(*facts.columns, "_latest.*")
