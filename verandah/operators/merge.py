"""Upserts into DataFrames and partitioned tables.

All key comparisons are null-safe; otherwise every run would reinsert rows with null keys.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from verandah.operators.joins import join_on
from verandah.operators.ranking import dedup_by_key
from verandah.operators.shaping import cast_columns, flatten_struct, union_by_name
from verandah.operators.skew import find_hot_keys
from verandah.operators.tally import ObservedMetrics
from verandah.session import run_concurrently
from verandah.sources.scratch import materialize
from verandah.sources.tables import Partition, PartitionedTable

_ACTION_FIELD = StructField("action", StringType())


class DuplicateKeyError(ValueError):
    """Raised when duplicate keys in the source make a merge ambiguous."""


def high_water_mark(rows: DataFrame, period: str) -> Partition | None:
    """Return the latest period in the rows, if any. `PartitionedTable` has a faster lookup."""
    return rows.agg(F.max(period)).first()[0]


def filter_from_high_water_mark(
    rows: DataFrame, period: str, watermark: Partition | None
) -> DataFrame:
    """Return rows at or after `watermark`, or all rows with a non-null period if it is None.

    The bound is inclusive because that period may have been incomplete at the last load.
    """
    return rows.filter(
        F.isnotnull(period) if watermark is None else F.col(period) >= watermark
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert a source with unique keys into the target and label each row with its `action`.

    Every matched target row is `updated` from the source, so duplicates in the target are
    preserved. Unmatched target rows are `kept`, and unmatched source rows are `inserted`.
    """
    value_cols = [name for name in target.columns if name not in keys]
    old = target.select(*keys, F.struct(*value_cols).alias("_old"))
    new = cast_columns(source, target.schema).select(
        *keys, F.struct(*value_cols).alias("_new")
    )
    null_safe_join = partial(join_on, keys=keys, nulls_match=True)
    if hot_keys := find_hot_keys(target, keys):
        # The source has at most one row per hot key, so broadcast it to avoid a skewed shuffle.
        hot_old = old.filter(hot_keys.holds_row())
        hot_new = new.filter(hot_keys.holds_row())
        joined = union_by_name(
            [
                null_safe_join(
                    old.filter(~hot_keys.holds_row()),
                    new.filter(~hot_keys.holds_row()),
                    how="full",
                ),
                null_safe_join(hot_old, F.broadcast(hot_new), how="left"),
                null_safe_join(hot_new, hot_old.select(*keys).distinct(), how="anti"),
            ]
        )
    else:
        joined = null_safe_join(old, new, how="full")
    merged = joined.selectExpr(
        *keys,
        "coalesce(_new, _old) AS _row",
        """CASE WHEN _old IS NULL THEN 'inserted'
                WHEN _new IS NULL THEN 'kept'
                ELSE 'updated' END AS action""",
    )
    return flatten_struct(merged, "_row").select(*target.columns, "action")


def merge_into(table: PartitionedTable, source: DataFrame, keys: Sequence[str]) -> None:
    """Upsert the source into a table that is partitioned by one of the keys.

    Only partitions present in the source are read and rewritten. The merge is idempotent.
    Raises `DuplicateKeyError`, before any write, if the source has duplicate keys.
    """
    merged, _ = _build_merged_partitions(table, source, keys)
    table.replace_partitions(merged)


def merge_with_actions(
    table: PartitionedTable, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert like `merge_into` and return every row of the merged table with its `action`.

    The action is stored in the rewritten files but is not visible to other readers of the table.
    """
    merged, unaffected = _build_merged_partitions(table, source, keys)
    audit_table = replace(
        table, schema=StructType([*table.schema, _ACTION_FIELD]), name=None
    )
    audit_table.replace_partitions(merged)
    rewritten = set(table.partitions()) - unaffected
    table.register(rewritten)
    unchanged_df = _with_action(table.read_partitions(unaffected), "kept")
    return (
        audit_table.read_partitions(rewritten)
        .unionByName(unchanged_df)
        .select(*audit_table.schema.names)
    )


def upsert_latest(
    table: PartitionedTable,
    source: DataFrame,
    keys: Sequence[str],
    newest: Sequence[str],
) -> None:
    """Upsert a source with unique keys, keeping the latest row per key as ordered by `newest`.

    The operation is idempotent and independent of the order in which sources arrive.
    """
    merged = cast_columns(source, table.schema)
    if table.partitions():
        metrics = ObservedMetrics(merged, partitions=F.collect_set(table.partition_by))
        merged = staged = materialize(metrics.rows)
        if overlap := get_existing_partitions(staged, table, metrics):
            in_overlap = F.col(table.partition_by).isin(*overlap)
            candidates = union_by_name(
                [table.read_partitions(overlap), staged.filter(in_overlap)]
            )
            merged = union_by_name(
                [dedup_by_key(candidates, keys, newest), staged.filter(~in_overlap)]
            )
    table.replace_partitions(merged)


def get_existing_partitions(
    rows: DataFrame, table: PartitionedTable, metrics: ObservedMetrics | None = None
) -> set[Partition]:
    """Return the partitions from `get_affected_partitions` that already exist in the table."""
    existing = set(table.partitions())
    return (
        existing & get_affected_partitions(rows, table, metrics)
        if existing
        else existing
    )


def get_affected_partitions(
    rows: DataFrame, table: PartitionedTable, metrics: ObservedMetrics | None = None
) -> set[Partition]:
    """Return the table partitions that the rows belong to.

    Pass `metrics` if `partitions` was observed while writing the rows, to avoid an extra scan.
    """
    if metrics is not None:
        return set(metrics.result(rows)["partitions"])
    return {row[0] for row in rows.select(table.partition_by).distinct().collect()}


def _build_merged_partitions(
    table: PartitionedTable, source: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, set[Partition]]:
    """Return the merged rows of the affected partitions, and the set of unaffected partitions."""
    period = table.partition_by
    if period not in keys:
        raise ValueError(f"the merge keys must include the partition column {period}")
    typed_source = cast_columns(source, table.schema)
    metrics = ObservedMetrics(
        typed_source, periods=F.collect_set(F.col(period).cast("string"))
    )
    staged = materialize(metrics.rows)
    existing = set(table.partitions())
    source_periods = set(metrics.result(staged)["periods"])
    overlap = {partition for partition in existing if str(partition) in source_periods}

    def merge_rows() -> DataFrame:
        if not overlap:
            return _with_action(staged, "inserted")
        in_overlap = F.col(period).isin(*overlap)
        upserted = upsert(
            table.read_partitions(overlap), staged.filter(in_overlap), keys
        )
        return upserted.unionByName(
            _with_action(staged.filter(~in_overlap), "inserted")
        )

    merged, _ = run_concurrently(
        table.spark, [merge_rows, partial(_require_unique_keys, staged, keys, period)]
    )
    return merged, existing - overlap


def _require_unique_keys(rows: DataFrame, keys: Sequence[str], period: str) -> None:
    """Raise on duplicate keys. Shuffles hashes first, and the full keys only if a hash repeats."""
    if rows.groupBy(F.xxhash64(*keys)).count().filter("count > 1").isEmpty():
        return
    duplicates = (
        rows.groupBy(*keys).count().filter("count > 1").select(period).distinct()
    )
    if invalid_periods := sorted(str(row[0]) for row in duplicates.collect()):
        raise DuplicateKeyError(
            f"the source repeats keys in {period} {', '.join(invalid_periods)}"
        )


def _with_action(rows: DataFrame, action: str) -> DataFrame:
    return rows.withColumn("action", F.lit(action))
