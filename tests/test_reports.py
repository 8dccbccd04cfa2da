"""Test reports and audits on small datasets with hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from tests.builders import record, records
from tests.support import assert_same_rows
from verandah.analytics import agencies, lifecycle, prices, properties
from verandah.listings.history import URL, sales
from verandah.quality import feed_checks

MONDAY = datetime(2023, 5, 1)


def day(offset):
    return MONDAY + timedelta(days=offset)


@pytest.fixture
def feed(spark):
    return lambda *rows: records(spark, rows)


@pytest.fixture
def sold(feed):
    return lambda *rows: sales(feed(*rows))


def test_latest_record_determines_whether_listing_is_sale(sold):
    sales_df = sold(
        *(
            record("withdrawn", day(0), price=5),
            record("withdrawn", day(1), result="AUWD"),
        ),
        *(record("corrected", day(0), price=5), record("corrected", day(0), price=6)),
        record("odd code", result="aupi", price=7),
        record("free", price=0),
        record(None, price=8),
    )
    assert_same_rows(sales_df.select(URL, "price"), [("corrected", 6), ("odd code", 7)])


def test_reverting_to_earlier_price_creates_new_version(feed):
    rows = [
        record(at=day(i), price=price) for i, price in enumerate([None, None, 5, None])
    ]
    versions_df = lifecycle.listing_versions(feed(*rows, rows[0])).drop(URL, "result")
    expected = [
        (1, None, day(0), day(2), 2),
        (2, 5, day(2), day(3), 1),
        (3, None, day(3), None, 1),
    ]
    assert_same_rows(versions_df, expected)


def test_listing_missing_for_one_week_counts_as_gone_then_returned(feed):
    changes_df = lifecycle.weekly_snapshot_changes(
        feed(*(record(at=day(n)) for n in (0, 6, 7, 21)))
    )
    assert_same_rows(
        changes_df.select(
            "week_start", "listed", "added", "returned", "continuing", "gone"
        ),
        [
            (date(2023, 5, 1), 1, 1, 0, 0, 0),
            (date(2023, 5, 8), 1, 0, 0, 1, 0),
            (date(2023, 5, 15), 0, 0, 0, 0, 1),
            (date(2023, 5, 22), 1, 0, 1, 0, 0),
            (date(2023, 5, 29), 0, 0, 0, 0, 1),
        ],
    )


def test_sale_is_split_evenly_across_distinct_agents(sold):
    league_df = agencies.agent_league(
        sold(
            record("u1", price=90, agent="Ana, ANA ,,Bo"),
            record("u2", price=10, agent="bo"),
        )
    )
    assert_same_rows(league_df, [(None, "ana", 1, 0, 45.0), (None, "bo", 2, 1, 55.0)])


def test_market_share_denominator_includes_agencies_outside_top_n(sold):
    rows = [
        record(f"u{i}", price=1, agency_name=name) for i, name in enumerate("AABBC")
    ]
    top_agencies_df = agencies.market_share(sold(*rows), leaders=1)
    expected = [("A", 1, 0.4), ("B", 1, 0.4)]
    assert_same_rows(
        top_agencies_df.select("agency_name", "agency_rank", "share"), expected
    )


def test_trailing_mean_window_spans_1_to_90_days_preceding(sold):
    rows = [record(f"u{i}", day(n), price=i + 1) for i, n in enumerate([0, 1, 91, 91])]
    means_df = prices.compare_to_trailing_mean(sold(*rows)).select(
        URL, "prior_count", "prior_mean"
    )
    assert_same_rows(
        means_df, [("u0", 0, None), ("u1", 1, 1.0), ("u2", 1, 2.0), ("u3", 1, 2.0)]
    )


def test_price_exactly_at_5x_threshold_is_not_outlier(sold):
    rows = [record(f"u{price}", price=price) for price in (19, 20, 100, 500, 501)]
    outliers_df = prices.find_outliers(sold(*rows)).select("price", "direction")
    assert_same_rows(outliers_df, [(19, "low"), (501, "high")])


def test_rollup_depth_distinguishes_subtotals_from_null_groups(sold):
    rollup_df = prices.rollup(sold(record(price=4, state=None, property_type=None)))
    assert_same_rows(
        rollup_df, [(depth, None, None, None, 1, 4.0, 4, 4) for depth in range(4)]
    )


def test_property_identity_resolves_across_correction_and_resale(feed):
    identities_df = properties.resolve_property_identity(
        feed(
            record("c mistyped", id=1, street_name="Elm", street_number="91"),
            record("b corrected", id=1, street_name="Elm", street_number="19"),
            record(
                "a resold", id=2, street_name=" ELM", street_number="19", unit_number=""
            ),
            record("d flat", street_name="Elm", street_number="19", unit_number="2"),
            record("e no address", street_name="Elm"),
            record("f no address", street_name="Elm"),
        )
    )
    expected = [
        (url, "a resold", 3) for url in ("a resold", "b corrected", "c mistyped")
    ]
    expected += [(url, url, 1) for url in ("d flat", "e no address", "f no address")]
    assert_same_rows(identities_df, expected)


def test_row_is_late_only_if_later_week_landed_on_earlier_day(feed):
    late_df = feed_checks.find_late_rows(
        feed(
            record("next week", day(7)),
            record("same night", day(6), landed_at=day(7.9)),
            record("missed", day(6), landed_at=day(8)),
            record("same night", day(5), landed_at=day(9)),
        )
    )
    expected = [("missed", 2, True), ("same night", 4, False)]
    assert_same_rows(late_df.select(URL, "days_late", "would_win"), expected)


def test_sync_health_includes_days_without_fetches(feed):
    delayed = record(at=day(0), landed_at=day(0) + timedelta(seconds=90.9))
    resumed = record(at=day(3), city="SYDNEY ")
    health_df = feed_checks.daily_sync_health(feed(delayed, delayed, resumed))
    assert_same_rows(
        health_df.drop("city"),
        [
            (date(2023, 5, 1), 1, 1, 1, 90, 0),
            (date(2023, 5, 2), 0, 0, 0, None, 1),
            (date(2023, 5, 3), 0, 0, 0, None, 2),
            (date(2023, 5, 4), 1, 1, 0, 0, 0),
        ],
    )


def test_propose_postcodes_deduplicates_records_and_breaks_ties_by_lowest_postcode(
    feed,
):
    known = [record(suburb="Alder", postcode=code) for code in ("2001", "2000", "200")]
    missing = [
        record("placed", suburb=" alder", postcode=None),
        record("nowhere", postcode=None),
    ]
    proposals_df = feed_checks.propose_postcodes(feed(*known, known[0], *missing)).drop(
        "record_id"
    )
    assert_same_rows(
        proposals_df, [("placed", "2000", 1, 0.5), ("nowhere", None, None, None)]
    )
