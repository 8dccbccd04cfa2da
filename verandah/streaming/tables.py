"""Streaming jobs that incrementally update tables, handling late and out-of-order records."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verandah import schemas
from verandah.census import decoding, figures
from verandah.census.messages import parse_cube
from verandah.listings.history import (
    HISTORY_KEY,
    RECORD_ORDER,
    URL,
    weekly_history,
    with_numeric_agency,
)
from verandah.operators.merge import upsert_latest
from verandah.operators.ranking import dedup_by_key, aggregate_by_key
from verandah.operators.shaping import require_not_null, union_by_name
from verandah.schemas import DOUBLE, LONG, TEXT, TIME
from verandah.sources.folders import get_size_bytes
from verandah.sources.scratch import make_scratch_path
from verandah.sources.tables import PartitionedTable, write_new_table
from verandah.streaming.runner import run_foreach_batch


class SilverListingsJob:
    """Incrementally upserts raw records into silver listings, matching a full load's result."""

    def __init__(self, silver: PartitionedTable, checkpoint: str) -> None:
        self.table = silver
        self.checkpoint = checkpoint

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process the stream's new records and stop."""
        self.table.create()
        run_foreach_batch(stream_df, self.checkpoint, self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, rewriting only its weeks. Late rows never overwrite newer ones."""
        listings_df = with_numeric_agency(
            weekly_history(require_not_null(batch_df, "execution_time"))
        )
        upsert_latest(self.table, listings_df, HISTORY_KEY, RECORD_ORDER)

    def read(self) -> DataFrame:
        """Read the silver listings table."""
        return self.table.read()


class CurrentListingsJob:
    """Maintains each listing's latest state and last known price.

    The table uses LSM-style layers, each a partition holding the aggregates for a range of batches.
    Each micro-batch is compacted into a new layer with preceding layers that are not much larger.
    This keeps the layer count low and a batch's amortised cost proportional to its size. Layers
    superseded by compaction are never read again.
    """

    _STATE = {
        "last_seen": TIME,
        "state_record": LONG,
        "result": TEXT,
        "postcode": TEXT,
        "agency_name": TEXT,
    }
    _PRICE = {"price_seen_at": TIME, "price_record": LONG, "last_known_price": LONG}
    # A layer ID encodes its batch range: last_batch_id * _LAST_BATCH + first_batch_id.
    _LAST_BATCH = 10**9

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        columns = {URL: TEXT, "first_seen": TIME} | self._STATE | self._PRICE
        schema = schemas.build_schema(**columns, layer=LONG)
        self.table = PartitionedTable(
            spark, f"{base_path}/listings", schema, partition_by="layer"
        )
        self.checkpoint = f"{base_path}/checkpoint"

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process the stream's new records and stop."""
        run_foreach_batch(stream_df, self.checkpoint, self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table."""
        observations_df = require_not_null(batch_df, URL).selectExpr(
            "*",
            "execution_time AS first_seen",
            "execution_time AS last_seen",
            "record_id AS state_record",
            "IF(price IS NULL, NULL, execution_time) AS price_seen_at",
            "record_id AS price_record",
            "price AS last_known_price",
        )
        merged_df = self._summarise(observations_df)
        first_batch_id = batch_id
        if previous_layer_ids := self._layers(before=batch_id):
            staging_path = make_scratch_path(self.table.spark, "batch")
            staged_df = write_new_table(merged_df, staging_path)
            layers_to_compact = []
            total_bytes = get_size_bytes(self.table.spark, staging_path)
            for layer_id in previous_layer_ids:
                if (
                    layer_bytes := self.table.partition_bytes(layer_id)
                ) > 2 * total_bytes:
                    break
                layers_to_compact.append(layer_id)
                total_bytes = total_bytes + layer_bytes
                first_batch_id = layer_id % self._LAST_BATCH
            merged_df = self._summarise(
                union_by_name(
                    [self.table.read_partitions(layers_to_compact), staged_df]
                )
            )
        layer_id = batch_id * self._LAST_BATCH + first_batch_id
        self.table.replace_partitions(merged_df.withColumn("layer", F.lit(layer_id)))

    def read(self) -> DataFrame:
        """Return one row per listing."""
        return self._summarise(self.table.read_partitions(self._layers())).select(
            URL,
            "first_seen",
            "last_seen",
            "result",
            "postcode",
            "agency_name",
            "last_known_price",
            "price_seen_at",
        )

    def _layers(self, before: float = math.inf) -> list[int]:
        """Return the IDs of the layers covering all batch IDs less than `before`, newest first."""
        layer_ids = []
        for layer_id in reversed(self.table.partitions()):
            last_batch_id, first_batch_id = divmod(layer_id, self._LAST_BATCH)
            if last_batch_id < before:
                layer_ids.append(layer_id)
                before = first_batch_id
        return layer_ids

    def _summarise(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per listing. Both structs sort by timestamp, then record ID."""
        listings_df = aggregate_by_key(
            df,
            [URL],
            F.min("first_seen").alias("first_seen"),
            F.max(F.struct(*self._STATE)).alias("state"),
            F.max(F.struct(*self._PRICE)).alias("price"),
        )
        return listings_df.select(URL, "first_seen", "state.*", "price.*")


class CensusFiguresJob:
    """Maintains the latest figure per metric, state and postcode from streamed census responses."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        schema = schemas.build_schema(
            **dict.fromkeys(figures.CELL_KEY, TEXT),
            value=DOUBLE,
            response_id=LONG,
            fetched_at=TIME,
            metric_hash=LONG,
        )
        path = f"{base_path}/figures"
        self.table = PartitionedTable(spark, path, schema, partition_by="metric_hash")
        self.checkpoint = f"{base_path}/checkpoint"

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process the stream's new responses and stop."""
        run_foreach_batch(stream_df, self.checkpoint, self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, rewriting only its metric partitions, and log decoding failures."""
        decode_stats = decoding.count_decode_outcomes(
            decoding.decode_by_name(parse_cube(batch_df, "body"))
        )
        cells_df = figures.response_figures(decode_stats.rows).withColumn(
            "metric_hash", F.crc32("metric")
        )
        latest_df = dedup_by_key(cells_df, figures.CELL_KEY, figures.RESPONSE_ORDER)
        upsert_latest(self.table, latest_df, figures.CELL_KEY, figures.RESPONSE_ORDER)
        decode_stats.report(f"census batch {batch_id}")

    def read(self) -> DataFrame:
        """Return one row per census cell."""
        return self.table.read_or_empty().drop("metric_hash")
