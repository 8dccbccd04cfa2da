"""Incrementally update the property performance mart without reprocessing the full history."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah import schemas
from verandah.listings.history import (
    HISTORY_KEY,
    RECORD_ORDER,
    filter_priced_results,
    weekly_history,
)
from verandah.operators import moments
from verandah.operators.joins import join_on
from verandah.operators.merge import get_existing_partitions
from verandah.plans import gold
from verandah.plans.warehouse import Warehouse
from verandah.session import run_concurrently
from verandah.sources.scratch import materialize
from verandah.sources.tables import PartitionedTable

# The record ordering columns come first so that struct comparison picks the newer version.
_VERSION_COLUMNS = (*RECORD_ORDER, *gold.PERFORMANCE_KEY, "price")


class PerformanceMart:
    """Maintains the property performance mart incrementally using two state tables.

    `counted` tracks which version of each listing-week the mart currently includes. `ledger`
    stores each batch's delta to the totals of each group; the mart is built by summing the deltas.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        column_types = {field.name: field.dataType for field in schemas.SILVER_LISTINGS}
        state_dir = f"{warehouse.root}/state/property_performance"
        self.counted = PartitionedTable(
            warehouse.spark,
            f"{state_dir}/counted",
            schemas.build_schema(
                **{
                    name: column_types[name]
                    for name in (*_VERSION_COLUMNS, *HISTORY_KEY)
                }
            ),
            partition_by="week_start",
        )
        key_fields = {name: column_types[name] for name in gold.PERFORMANCE_KEY}
        self.ledger = PartitionedTable(
            warehouse.spark,
            f"{state_dir}/ledger",
            schemas.build_schema(**key_fields, **moments.TOTALS, batch_id=schemas.LONG),
            partition_by="batch_id",
        )

    def read(self) -> DataFrame:
        """Read the stored mart."""
        return self.warehouse.table("gold", "property_performance").read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the mart from a batch of records, reading only the affected week partitions.

        Reapplying a batch is idempotent, even after a partial failure: its ledger entry is written
        first and only once, and the remaining steps are safe to retry.
        """
        incoming_df = materialize(
            weekly_history(batch_df).select(*self.counted.schema.names)
        )
        existing_df = self.counted.read_partitions(
            get_existing_partitions(incoming_df, self.counted)
        )
        old_df = _select_versions(existing_df, "old")
        new_df = _select_versions(incoming_df, "new")
        joined_df = join_on(old_df, new_df, HISTORY_KEY, "full", nulls_match=True)
        versions_df = materialize(joined_df.withColumn("new", F.greatest("old", "new")))

        if batch_id not in self.ledger.partitions():
            delta_df = _compute_totals_delta(versions_df).withColumn(
                "batch_id", F.lit(batch_id)
            )
            self.ledger.replace_partitions(delta_df)
        update_state = partial(
            self.counted.replace_partitions, versions_df.select(*HISTORY_KEY, "new.*")
        )
        run_concurrently(self.warehouse.spark, [update_state, self._publish])

    def _publish(self) -> None:
        totals_df = (
            self.ledger.read()
            .groupBy(*gold.PERFORMANCE_KEY)
            .agg(*moments.merge_totals())
        )
        mart_df = gold.performance_from_totals(totals_df.filter("count > 0"))
        gold.publish(self.warehouse, "property_performance", mart_df)


def _select_versions(df: DataFrame, alias: str) -> DataFrame:
    return df.select(*HISTORY_KEY, F.struct(*_VERSION_COLUMNS).alias(alias))


def _compute_totals_delta(versions_df: DataFrame) -> DataFrame:
    """Compute per-group totals of the new versions minus those of the versions they replace."""
    signed_df = versions_df.filter("new IS DISTINCT FROM old").selectExpr(
        "result", "stack(2, new, 1, old, -1) AS (version, weight)"
    )
    changes_df = filter_priced_results(
        signed_df.select("result", "version.*", "weight")
    )
    return changes_df.groupBy(*gold.PERFORMANCE_KEY).agg(
        *moments.build_totals_aggregates("price", weight="weight")
    )
