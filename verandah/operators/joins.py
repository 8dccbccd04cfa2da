"""Equi-joins that handle key skew on the left side."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah.operators.shaping import unique_column_name
from verandah.operators.skew import HotKeys, find_hot_keys
from verandah.operators.tally import ObservedMetrics
from verandah.session import get_shuffle_partitions
from verandah.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.verandah.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 8
_STREAM_SALTS = 32


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on keys with matching names and types, keeping one copy of each key column.

    Set `nulls_match` for a null-safe join.
    """
    if not nulls_match:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    # Put the hash first to speed up the sort in a sort-merge join, as in `ranking.keyed_window`.
    same_hash = F.xxhash64(*right_aliases) == F.xxhash64(*right_aliases.values())
    condition = reduce(
        and_,
        (F.equal_null(key, alias) for key, alias in right_aliases.items()),
        same_hash,
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the left side's hot keys across many tasks.

    Only right rows with those keys are replicated. The salt comes from a row's input partition ID,
    which also distributes exact duplicates and is stable across task retries. A stream's hot keys
    are not known in advance, so all its keys are salted, with fewer salts. Pass `hot` if the hot
    keys are already known, to avoid an extra scan of the left side.
    """
    if left.isStreaming:
        num_salts = F.lit(_STREAM_SALTS)
    elif hot := (find_hot_keys(left, keys) if hot is None else hot):
        num_salts = F.when(
            hot.holds_row(), get_shuffle_partitions(left.sparkSession)
        ).otherwise(1)
    else:
        return join_on(left, right, keys, how, nulls_match)
    salt_col = unique_column_name("_salt", left, right)
    salted = left.withColumn(salt_col, F.spark_partition_id() % num_salts)
    replicated = right.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_on(salted, replicated, [*keys, salt_col], how, nulls_match).drop(
        salt_col
    )


def enrich(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table to the facts. Duplicate lookup keys duplicate the matching facts.

    The lookup is materialized and its size estimated first. Up to `spark.verandah.broadcastBytes`
    it is broadcast, which avoids shuffling the facts; above that, the join is salted.
    """
    row_overhead = _BYTES_PER_FIELD * len(lookup.columns)
    row_bytes = F.octet_length(F.struct("*").cast("string")) + row_overhead
    metrics = ObservedMetrics(lookup, size=F.sum(row_bytes))
    staged_lookup = materialize(metrics.rows)
    threshold = int(
        facts.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    if (metrics.result(staged_lookup)["size"] or 0) <= threshold:
        return facts.join(F.broadcast(staged_lookup), list(keys), how)
    return salted_join(facts, staged_lookup, keys, how)


def left_join_all(
    base_df: DataFrame, other_dfs: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join each of `other_dfs` to `base_df`, keeping exactly the keys in `base_df`."""
    return reduce(lambda acc, df: acc.join(df, list(keys), "left"), other_dfs, base_df)
