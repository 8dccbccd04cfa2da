"""Test streaming jobs across restarts. Each delivery is processed by a new job instance."""

import json
from datetime import date, datetime, timedelta

import pytest

from tests.builders import (
    frame,
    write_landing_file,
    line,
    build_postcode_message,
    record,
    records,
)
from tests.support import as_tuples, assert_same_rows, data_files, with_read_counter
from verandah import schemas
from verandah.listings.history import URL
from verandah.sources.landing import stream_lines
from verandah.sources.replay import replay_stream
from verandah.sources.scratch import materialize
from verandah.streaming.event_time import (
    MAX_DELAY,
    CityActivityJob,
    ListingSessionsJob,
    SoldAfterUnsoldJob,
)
from verandah.streaming.routing import CensusEnrichmentJob, LandingRouter
from verandah.streaming.tables import (
    CensusFiguresJob,
    CurrentListingsJob,
    SilverListingsJob,
)

MONDAY = datetime(2023, 5, 1)
TICK = timedelta(microseconds=1)


def day(offset):
    return MONDAY + timedelta(days=offset)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    def run(job_factory, *deliveries, order_by=()):
        dfs = [records(spark, rows) for rows in deliveries]
        input_dir = str(tmp_path / "inbox")
        replay_stream(
            dfs, input_dir, lambda stream: job_factory().catch_up(stream), order_by
        )
        return job_factory().read()

    return run


def test_silver_handles_late_rows_and_reads_each_delivery_once(
    spark, warehouse, folder, deliver
):
    def make_job():
        return SilverListingsJob(warehouse.silver_listings(), folder)

    initial_rows = [record("u1", day(1), price=2), record("u2", day(7), price=5)]
    deliver(make_job, initial_rows)
    other_week_files = data_files(f"{make_job().table.path}/week_start=2023-05-08")
    late_rows = [record("u1", day(0), price=1), record(None, day(0), price=3)]
    expected = [("u1", 2), ("u2", 5), (None, 3)]
    assert_same_rows(deliver(make_job, late_rows).select(URL, "price"), expected)
    assert other_week_files and other_week_files <= data_files(make_job().table.path)

    make_job().apply(records(spark, late_rows), batch_id=1)
    assert_same_rows(spark.table(make_job().table.name).select(URL, "price"), expected)


def test_silver_finds_batch_partitions_without_extra_scan(
    spark, warehouse, folder, deliver, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        "verandah.operators.merge.materialize",
        lambda df: with_read_counter(materialize(df), rows_read),
    )
    first = [record("u1", day(0))]
    second = [record("u2", day(1)), record("u3", day(7))]
    silver_df = deliver(
        lambda: SilverListingsJob(warehouse.silver_listings(), folder), first, second
    )
    assert_same_rows(silver_df.select(URL), zip(["u1", "u2", "u3"]))
    # One scan to merge into existing week partitions, and one to write new partitions.
    assert rows_read.value == 2 * len(second)


def test_silver_merge_handles_null_keys_duplicates_and_invalid_batches(
    warehouse, folder, deliver
):
    null_key_row = record(None, day(2), result=None, price=3)
    null_time_row = record("u2", day(0), execution_time=None)
    silver_df = deliver(
        lambda: SilverListingsJob(warehouse.silver_listings(), folder),
        [record("u1", day(0), price=1), record(None, day(1), result=None, price=2)],
        [],
        [null_time_row, record("u1", day(3), postcode=None)],
        [
            null_key_row,
            null_key_row,
            null_time_row,
            record(None, day(7), result=None, price=4),
        ],
        [null_key_row],
    )
    assert_same_rows(silver_df.select(URL, "price"), [("u1", 1), (None, 3), (None, 4)])


def test_current_listings_use_fetch_time_not_arrival_order(spark, folder, deliver):
    def make_job():
        return CurrentListingsJob(spark, folder)

    deliver(make_job, [record("idle", day(0))])
    initial_files = data_files(make_job().table.path)
    last_batch = [
        record("u1", day(2), price=7),
        record("u1", day(1), price=6),
        record("u2", day(3)),
    ]
    expected = [
        ("idle", day(0), day(0), "SOLD", "2000", None, None, None),
        ("u1", day(1), day(9), None, "2000", None, 7, day(2)),
        ("u2", day(3), day(3), "SOLD", "2000", None, None, None),
    ]
    assert_same_rows(
        deliver(make_job, [record("u1", day(9), result=None)], last_batch), expected
    )
    assert initial_files <= data_files(make_job().table.path)

    make_job().apply(records(spark, last_batch), batch_id=2)
    assert_same_rows(make_job().read(), expected)


def test_windows_deduplicate_records_and_accept_max_delay(spark, folder, deliver):
    duplicate = record("u1", day(14), price=10)
    at_max_delay = record(
        "u2", day(14) - MAX_DELAY, landed_at=day(14), result="AUPI", price=1
    )
    too_late = record("u3", day(14) - MAX_DELAY - TICK, landed_at=day(14))
    future_dated = record("u4", day(400), landed_at=day(14))
    windows_df = deliver(
        lambda: CityActivityJob(spark, folder),
        [duplicate, future_dated],
        [duplicate, too_late],
        [at_max_delay, duplicate],
    )
    expected = [
        ("sydney", date(2023, 5, 1), 1, 0, None),
        ("sydney", date(2023, 5, 8), 2, 1, 10.0),
        ("sydney", date(2023, 5, 15), 1, 1, 10.0),
    ]
    assert_same_rows(windows_df, expected)


def test_sessions_merge_across_restarts_and_are_evicted_when_closed(
    spark, folder, deliver
):
    bridging_row = record("bridged", day(6), landed_at=day(13), price=5)
    sessions_df = deliver(
        lambda: ListingSessionsJob(spark, folder),
        [record(url, day(0)) for url in ("joined", "parted", "bridged")],
        [
            record("joined", day(10)),
            record("parted", day(10) + TICK),
            record("bridged", day(12)),
        ],
        [bridging_row, bridging_row, record("later", day(60))],
        [record("later", day(61))],
    )
    expected = [
        ("joined", day(0), day(10), 2, None),
        ("parted", day(0), day(0), 1, None),
        ("parted", day(10) + TICK, day(10) + TICK, 1, None),
        ("bridged", day(0), day(12), 3, 5),
        ("later", day(60), day(61), 2, None),
    ]
    assert_same_rows(sessions_df, expected)
    assert spark.read.parquet(ListingSessionsJob(spark, folder).closed).count() == 4


def test_sale_matches_unsold_record_in_any_arrival_order(spark, folder, deliver):
    def make_unsold_record(url, fetched_at, **fields):
        return record(url, fetched_at, result="AUPI", **fields)

    matches_df = deliver(
        lambda: SoldAfterUnsoldJob(spark, folder),
        [
            make_unsold_record(url, day(0))
            for url in ("last day", "too long", "same fetch", "revised")
        ],
        [
            record("same fetch", day(0)),
            record("revised", day(5), price=1),
            record("revised", day(5), price=2),
            record("overtaken", day(5), price=3),
        ],
        [
            make_unsold_record("revised", day(3), landed_at=day(9)),
            make_unsold_record("overtaken", day(4), landed_at=day(9)),
            record("revised", day(20), price=4),
        ],
        [record("last day", day(60)), record("too long", day(60) + TICK)],
    )
    expected = [
        ("last day", day(0), day(60), None),
        ("revised", day(3), day(5), 1),
        ("overtaken", day(4), day(5), 3),
    ]
    assert_same_rows(matches_df, expected)


def test_enrichment_keeps_duplicates_and_unmatched_postcodes(spark, folder, deliver):
    census_df = frame(spark, [("2000", 32.5)], "postcode string, median_age double")
    duplicate = record("u1")
    enriched_df = deliver(
        lambda: CensusEnrichmentJob(census_df, folder),
        [duplicate, record("u2", postcode=None)],
        [duplicate, record("u3", postcode="")],
    )
    assert_same_rows(
        enriched_df.select(URL, "median_age"),
        [("u1", 32.5), ("u1", 32.5), ("u3", None)],
    )


def test_batch_is_routed_exactly_once_after_failure_before_commit(
    spark, tmp_path, folder
):
    class FailingRouter(LandingRouter):
        def apply(self, lines_df, batch_id):
            super().apply(lines_df, batch_id)
            raise RuntimeError("made-up failure before the commit")

    input_dir = tmp_path / "landing"
    write_landing_file(
        input_dir, "a.jsonl", [line({"price": 5}), line({"price": "5"}), ""]
    )
    with pytest.raises(Exception, match="made-up failure"):
        FailingRouter(spark, folder).catch_up(stream_lines(spark, str(input_dir)))

    write_landing_file(input_dir, "b.jsonl", ["made-up broken line"])
    router = LandingRouter(spark, folder)
    router.catch_up(stream_lines(spark, str(input_dir)))
    file_counts = [
        (path.rpartition("/")[2], *counts) for path, *counts in as_tuples(router.read())
    ]
    assert_same_rows(file_counts, [("a.jsonl", 2, 1, 1), ("b.jsonl", 0, 1, 0)])


def test_router_supports_custom_envelope_field(spark, folder):
    router = LandingRouter(spark, folder, member="data")
    lines = [("a", '{"data": {"price": 1}}'), ("a", line({}))]
    router.apply(frame(spark, lines, "file_path string, line string"), batch_id=0)
    assert as_tuples(router.read()) == [("a", 1, 1, 1)]


@pytest.mark.parametrize(
    ("job", "rows"), [(CityActivityJob, 5), (ListingSessionsJob, 2)]
)
def test_pre_epoch_records_are_not_dropped(spark, folder, deliver, job, rows):
    input_rows = [record("u1", ts) for ts in ("1969-12-25", "1970-01-01", "2023-05-01")]
    actual = as_tuples(deliver(lambda: job(spark, folder), input_rows))
    assert len(actual) == rows and min(row[1] for row in actual).year == 1969


def test_watermark_bounds_state_size_during_backlog(
    spark, folder, deliver, monkeypatch
):
    monkeypatch.setattr("verandah.sources.replay._FEWEST_FILE_ROWS", 250)
    backlog = [record(f"u{n}", day(n // 10)) for n in reversed(range(3_000))]
    windows_df = deliver(
        lambda: CityActivityJob(spark, folder), backlog, order_by=["landed_at"]
    )
    assert sum(row.record_count for row in windows_df.collect()) == 2 * len(backlog)

    def count_state_rows(batch_id):
        state_reader = spark.read.format("statestore").options(
            batchId=batch_id, operatorId=1
        )
        return state_reader.load(CityActivityJob(spark, folder).checkpoint).count()

    assert count_state_rows(2) < 1_500 and count_state_rows(3) == 80
    operators_df = spark.read.format("state-metadata").load(
        CityActivityJob(spark, folder).checkpoint
    )
    assert operators_df.filter("operatorName = 'dedupe'").count() == 1


def long_backlog(spark):
    """Generate 200,000 synthetic records, one minute apart, five per listing, each emitted twice."""
    fetch_time_expr = (
        "TIMESTAMP_NTZ '2023-05-01' + make_dt_interval(0, 0, int(id DIV 2))"
    )
    return spark.range(400_000).selectExpr(
        "id DIV 2 AS record_id",
        f"{fetch_time_expr} AS landed_at",
        f"{fetch_time_expr} AS execution_time",
        "'SOLD' AS result",
        "7L AS price",
        "'Sydney' AS city",
        f"'https://homes.example/' || (id DIV 10) AS {URL}",
    )


def get_last_batch_id(spark, job):
    return spark.read.format("state-metadata").load(job.checkpoint).first().maxBatchId


def test_windows_process_large_backlog_in_few_batches(spark, folder, tmp_path):
    job = CityActivityJob(spark, folder)
    replay_stream(
        [long_backlog(spark)], str(tmp_path / "inbox"), job.catch_up, ["landed_at"]
    )
    assert sum(row.record_count for row in job.read().collect()) == 2 * 200_000
    assert get_last_batch_id(spark, job) <= 4


def test_sessions_process_large_backlog_in_few_batches(spark, folder, tmp_path):
    job = ListingSessionsJob(spark, folder)
    replay_stream(
        [long_backlog(spark)], str(tmp_path / "inbox"), job.catch_up, ["landed_at"]
    )
    assert as_tuples(job.read().groupBy("sightings", "max_price").count()) == [
        (5, 7, 40_000)
    ]
    assert get_last_batch_id(spark, job) <= 4
    assert not list(tmp_path.rglob("*.changelog"))


def test_small_batch_does_not_compact_large_layer(spark, folder):
    job = CurrentListingsJob(spark, folder)
    job.apply(
        records(spark, [record(f"u{n}", price=0) for n in range(5_000)]), batch_id=0
    )
    for batch_id in (1, 2):
        job.apply(
            records(spark, [record("u7", day(batch_id), price=batch_id)]), batch_id
        )
    assert job.table.read().count() == 5_002
    prices = dict(as_tuples(job.read().select(URL, "last_known_price")))
    assert prices == {f"u{n}": 0 for n in range(5_000)} | {"u7": 2}


def test_sale_matching_prunes_partitions_outside_join_window(spark, folder):
    job = SoldAfterUnsoldJob(spark, folder)
    job.apply(
        records(spark, [record("u1", day(n), result="AUPI") for n in (0, 100)]),
        batch_id=0,
    )
    for path in data_files(f"{job.moments.path}/week_start={MONDAY.date()}"):
        path.write_text("made-up damage that fails any read")
    job.apply(records(spark, [record("u1", day(110))]), batch_id=1)
    assert as_tuples(job.read()) == [("u1", day(100), day(110), None)]


def test_census_figures_use_latest_fetch_in_any_arrival_order(spark, folder):
    def make_batch(response_id, *observations):
        body = json.dumps(
            build_postcode_message([("Victoria", *obs) for obs in observations])
        )
        rows = [
            (response_id, "rent", day(response_id), body),
            (99, "rent", day(99), "made-up failure"),
        ]
        return frame(spark, rows, schemas.CAPTURES["census_responses"])

    job = CensusFiguresJob(spark, folder)
    initial_df = make_batch(2, ("3000", 410.5), ("3000", 5), ("3001", 7))
    older_df = make_batch(1, ("3000", 400), ("3002", 1))
    newer_df = make_batch(3, ("3001", None))
    for batch_id, batch_df in enumerate([initial_df, older_df, newer_df, initial_df]):
        job.apply(batch_df, batch_id)
    expected = [("3000", 410.5, 2), ("3001", None, 3), ("3002", 1.0, 1)]
    assert_same_rows(job.read().select("postcode", "value", "response_id"), expected)
