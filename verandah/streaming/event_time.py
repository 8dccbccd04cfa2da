"""Streaming aggregations that use each record's fetch time as its event time.

Records are consumed in arrival order, and those that arrive more than `MAX_DELAY` after their
fetch are dropped. This lateness bound allows old state to be evicted.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verandah import schemas
from verandah.functions.dates import as_instant, as_utc_ntz
from verandah.functions.text import folded
from verandah.listings.history import URL, is_sold, with_week
from verandah.operators.joins import enrich
from verandah.operators.merge import upsert_latest, get_affected_partitions
from verandah.operators.moments import exact_mean
from verandah.operators.ranking import top_per_key
from verandah.operators.sequences import with_window_measures, previous_value
from verandah.operators.shaping import require_not_null
from verandah.operators.skew import dedup_within_batches
from verandah.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, TEXT, TIME
from verandah.sources.scratch import materialize
from verandah.sources.tables import PartitionedTable
from verandah.streaming.runner import (
    append_to_parquet,
    run_foreach_batch,
    make_batch_partitioned_table,
)

MAX_DELAY = timedelta(hours=168)
# Spark's initial watermark drops events before 1970, so shift event time forward by whole weeks.
_EVENT_TIME_OFFSET = timedelta(weeks=500_000)


def filter_on_time_records(records_df: DataFrame) -> DataFrame:
    """Keep records that landed between their fetch time and `MAX_DELAY` later, inclusive."""
    return records_df.filter(
        F.expr("landed_at - execution_time").between(timedelta(0), MAX_DELAY)
    )


def deduplicate_events(records_df: DataFrame) -> DataFrame:
    """Return deduplicated on-time records with a watermark on `event_time`."""
    # Add one second because Spark drops rows that fall exactly on the watermark.
    delay = f"{MAX_DELAY.total_seconds() + 1:.0f} seconds"
    event_time = as_instant(F.col("execution_time") + _EVENT_TIME_OFFSET)
    pre_deduped_df = dedup_within_batches(
        filter_on_time_records(records_df), ["record_id", "execution_time"]
    )
    events_df = pre_deduped_df.withColumn("event_time", event_time).withWatermark(
        "event_time", delay
    )
    # Lead the key with event time so records that arrive together are adjacent in the state store.
    return events_df.dropDuplicates(["event_time", "record_id"])


class CityActivityJob:
    """Counts records and sales per city in 14-day sliding windows that start every Monday.

    The output includes windows that are still open.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = schemas.build_schema(
            city=TEXT,
            window_start=DATE,
            record_count=LONG,
            sold_count=LONG,
            mean_sold_price=DOUBLE,
            year=INT,
        )
        self.table = PartitionedTable(
            spark, f"{base_dir}/windows", schema, partition_by="year"
        )
        self.checkpoint = f"{base_dir}/checkpoint"

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process the stream's new records and stop."""
        # Windows align to the Unix epoch, a Thursday, so offset by four days to start on Monday.
        sliding_window = F.window("event_time", "14 days", "7 days", startTime="4 days")
        grouped = deduplicate_events(stream_df).groupBy(
            folded("city").alias("city"), sliding_window
        )
        counts_df = grouped.agg(
            F.count("*").alias("record_count"),
            F.count_if(is_sold()).alias("sold_count"),
            exact_mean(F.when(is_sold(), F.col("price"))).alias("mean_sold_price"),
        )
        start_date = F.to_date(_to_fetch_time("window.start"))
        updates_df = counts_df.withColumns(
            {"window_start": start_date, "year": F.year(start_date)}
        )
        run_foreach_batch(updates_df, self.checkpoint, self._store, mode="update")

    def read(self) -> DataFrame:
        """Return one row per city and window."""
        return self.table.read_or_empty().drop("year")

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        upsert_latest(
            self.table, updates_df, ["city", "window_start"], newest=["record_count"]
        )


class ListingSessionsJob:
    """Groups each listing's observations into on-market sessions with inactivity gap `QUIET`."""

    QUIET = timedelta(hours=240)

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.closed = f"{base_dir}/closed"
        self.checkpoint = f"{base_dir}/checkpoint"

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process the stream's new records, write the closed sessions, and stop."""
        session_window = F.session_window(
            "event_time", f"{self.QUIET.total_seconds():.0f} seconds"
        )
        # Spark sorts rows to merge sessions; see `keyed_window` for why the hash comes first.
        sessions_df = (
            deduplicate_events(require_not_null(stream_df, URL))
            .withColumn("url_hash", F.xxhash64(URL))
            .groupBy("url_hash", URL, session_window)
            .agg(F.count("*").alias("count"), F.max("price").alias("max"))
        )
        append_to_parquet(self._described(sessions_df), self.checkpoint, self.closed)

    def read(self) -> DataFrame:
        """Return the closed sessions together with the open sessions from the state store."""
        state_df = self.spark.read.format("statestore").load(self.checkpoint)
        open_df = self._described(state_df.select("value.*"))
        closed_df = self.spark.read.schema(open_df.schema).parquet(self.closed)
        return closed_df.unionByName(open_df)

    def _described(self, sessions_df: DataFrame) -> DataFrame:
        return sessions_df.select(
            URL,
            _to_fetch_time("session_window.start").alias("spell_start"),
            (_to_fetch_time("session_window.end") - self.QUIET).alias("spell_end"),
            F.col("count").alias("sightings"),
            F.col("max").alias("max_price"),
        )


class SoldAfterUnsoldJob:
    """Detects listings reported sold within the `PATIENCE` interval after being reported unsold.

    A stream-stream join would pair every sold observation of a listing with every unsold one. Only
    the first match is needed, and it always directly follows an unsold observation, so each
    micro-batch compares consecutive observations in its listings' recent history instead. The
    history is partitioned by week, and only weeks within matching range of the batch are read.
    """

    PATIENCE = timedelta(days=60)

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        history_schema = schemas.build_schema(
            **{URL: TEXT},
            execution_time=TIME,
            unsold=BOOLEAN,
            sold_record=LONG,
            sold_price=LONG,
            week_start=DATE,
        )
        path = f"{base_dir}/moments"
        self.moments = PartitionedTable(
            spark, path, history_schema, partition_by="week_start"
        )
        self.matches = make_batch_partitioned_table(
            spark,
            f"{base_dir}/matches",
            **{URL: TEXT},
            unsold_at=TIME,
            sold_at=TIME,
            sold_record=LONG,
            sold_price=LONG,
        )
        self.checkpoint = f"{base_dir}/checkpoint"

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process the stream's new records and stop."""
        run_foreach_batch(stream_df, self.checkpoint, self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's observations and the first match for each of its listings."""
        observations_df = require_not_null(
            filter_on_time_records(batch_df), URL, "result"
        ).withColumns(
            {
                "unsold": ~is_sold(),
                "sold_record": F.when(is_sold(), F.col("record_id")),
                "sold_price": F.col("price"),
            }
        )
        incoming_df = materialize(with_week(_aggregate_per_fetch(observations_df)))
        if not (batch_weeks := get_affected_partitions(incoming_df, self.moments)):
            return
        # A retried batch appends duplicates, which the per-fetch aggregation below removes.
        self.moments.append(incoming_df)

        max_gap = self.PATIENCE + timedelta(days=6)
        stored_weeks = self.moments.partitions()
        weeks_to_read = [
            p
            for p in stored_weeks
            if any(abs(p - week) <= max_gap for week in batch_weeks)
        ]
        recent_df = self.moments.read_partitions(weeks_to_read)
        affected_df = enrich(
            recent_df, incoming_df.select(URL).distinct(), [URL], "semi"
        )
        history_df = materialize(_aggregate_per_fetch(affected_df))
        last_unsold = previous_value(F.when(F.col("unsold"), F.col("execution_time")))
        paired_df = with_window_measures(
            history_df, [URL], ["execution_time"], unsold_at=last_unsold
        )
        sold_df = require_not_null(paired_df, "sold_record").selectExpr(
            "*", "execution_time AS sold_at"
        )
        matches_df = sold_df.filter(F.expr("sold_at - unsold_at") <= self.PATIENCE)
        self.matches.replace_partition(batch_id, _get_first_matches(matches_df))

    def read(self) -> DataFrame:
        """Return each listing's first matching sale and the last unsold observation before it."""
        first_matches_df = _get_first_matches(self.matches.read_or_empty())
        return first_matches_df.select(URL, "unsold_at", "sold_at", "sold_price")


def _to_fetch_time(event_time_col: str) -> Column:
    return as_utc_ntz(F.col(event_time_col)) - _EVENT_TIME_OFFSET


def _aggregate_per_fetch(df: DataFrame) -> DataFrame:
    """Aggregate to one row per listing and fetch, with an unsold flag and the first sold record."""
    return df.groupBy(URL, "execution_time").agg(
        F.bool_or("unsold").alias("unsold"),
        F.min("sold_record").alias("sold_record"),
        F.min_by("sold_price", "sold_record").alias("sold_price"),
    )


def _get_first_matches(matches_df: DataFrame) -> DataFrame:
    return top_per_key(
        matches_df, [URL], ["sold_at", "sold_record", F.desc("unsold_at")], 1, "_rank"
    )
