"""Test named queries against hand-computed results for a small synthetic dataset."""

import json
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests.builders import line, build_postcode_message, record, write_captures
from tests.support import assert_same_rows
from verandah.catalog import all_queries
from verandah.codes import AGE, INCOME, RENT

NSW, VIC = "New South Wales", "Victoria"
DAY = [datetime(2023, 5, 1) + timedelta(days=offset) for offset in range(36)]
WEEK = [day.date() for day in DAY[::7]]


def place(latitude):
    return {"geo_location": {"latitude": latitude, "longitude": 151.005}}


A_FAILS = record("a", DAY[0], result="AUPI", agency_id="007", agency_name="Old")
A_FAILS["agency_profile_page_url"] = "p1"
A_SELLS = record(
    "a", DAY[2], price=520_000, agency_id="7", agency_name=" New ", **place(-33.005)
)
B_FAILS = record("b", DAY[0], result="AUPI", price=1)
UNMATCHED = record("e", DAY[0], result=None, postcode="9999")
FEED = [
    *(A_FAILS, A_SELLS, A_SELLS, B_FAILS, UNMATCHED),
    record("b", DAY[8], result="AUWD", agency_id="7", agency_name=" "),
    record(
        "c", DAY[35], price=1_040_000, postcode="3644", state="Nsw ", **place(-33.015)
    ),
    record("d", DAY[0], result=None, postcode=None, state=None),
]
STORE = [
    A_FAILS | {"agency_id": 7, "city": "not compared"},
    *[A_SELLS | {"agency_id": 8}] * 2,
    B_FAILS | {"price": 2},
    *[record("x", DAY[7])] * 2,
    UNMATCHED,
]
LANDED = {
    AGE: [(NSW, "2000", 30), (NSW, "3644", 40), (VIC, "3644", 50)],
    INCOME: [(NSW, "2000", 1_000), (NSW, "2000", 3_000.9), (NSW, "3644", 0)],
    RENT: [(NSW, "2000", 500), (VIC, "3000", None)],
}
RENTS = {
    (1, DAY[0]): [(VIC, "3000", 400), (VIC, "3001", 1)],
    (2, DAY[2]): [(VIC, "3000", None)],
    (3, DAY[1]): [(VIC, "3000", 410.5), (VIC, "3000", 5), (VIC, "3001", 1)],
}

EXPECTED = {
    "reconcile_listing_store": [
        ("a", "SOLD", WEEK[0], "repeated", 2),
        ("b", "AUPI", WEEK[0], "changed", 1),
        ("x", "SOLD", WEEK[1], "extra", 2),
        ("b", "AUWD", WEEK[1], "missing", 0),
        ("c", "SOLD", WEEK[5], "missing", 0),
    ],
    "silver_drift_by_week": [
        (WEEK[0], 0, 1, 1, 0, True),
        (WEEK[1], 1, 0, 0, 1, True),
        (WEEK[5], 1, 0, 0, 0, False),
    ],
    "census_revisions": [
        (RENT.name, VIC, "3000", 3, DAY[1], DAY[0], 400.0, 410.5),
        (RENT.name, VIC, "3000", 2, DAY[2], DAY[1], 410.5, None),
    ],
    "census_wide_by_state": [
        (NSW, "2000", 30, 3_000, None, 500, None, 3),
        (NSW, "3644", 40, 0, None, None, None, 2),
        (VIC, "3644", 50, None, None, None, None, 1),
        (VIC, "3000", None, None, None, None, None, 1),
    ],
    "listing_response_audit": [
        (1, " Sydney", DAY[0], True, "usable", 1, 2),
        (2, "sydney", DAY[0], False, "empty", 0, 0),
        (3, "Sydney", DAY[0], True, "not_an_array", 0, 0),
        (4, "Sydney", DAY[0], True, "no_answer", 0, 0),
    ],
    "census_landing_inventory": [
        (AGE.name, "a", 1, 1, 3, None, "current", False),
        (AGE.name, "b", 1, 0, 0, None, "leftover", False),
        (INCOME.name, "a", 1, 1, 3, None, "current", False),
        (RENT.name, "a", 1, 1, 2, DAY[2], "current", True),
        ("other", "a", 1, 0, 0, None, "unused", False),
    ],
    "census_join_audit": [
        ("2000", 4, 1, 2, 8, "multiplied"),
        ("3644", 1, 2, 2, 2, "multiplied"),
        ("9999", 1, 0, 1, 1, "unmatched"),
    ],
    "row_count_audit": [
        (WEEK[0], 6, 5, 5, 4, 1, 1),
        (WEEK[1], 1, 1, 1, 1, 0, 0),
        (WEEK[5], 1, 1, 1, 1, 0, 0),
    ],
    "feed_column_profile": [
        ("city", 8, 0, 0, 0, 1, 1, 6),
        ("property_details_url", 8, 0, 0, 0, 5, 5, 1),
        ("result", 8, 2, 0, 0, 3, 3, 4),
        ("property_type", 8, 0, 0, 0, 1, 1, 5),
        ("state", 8, 1, 0, 1, 2, 1, 4),
        ("postcode", 8, 1, 0, 0, 3, 3, 4),
        ("agency_id", 8, 4, 0, 0, 2, 2, 3),
        ("agency_name", 8, 4, 1, 2, 3, 3, 5),
        ("agency_profile_page_url", 8, 7, 0, 0, 1, 1, 2),
        *[
            (name, 8, 8, 0, 0, 0, 0, None)
            for name in "unit_number street_number street_name street_type suburb agent".split()
        ],
    ],
    "listing_lifecycle": [
        ("a", DAY[0], DAY[2], "AUPI", "SOLD", 2, 1, 520_000, 520_000, DAY[2]),
        ("b", DAY[0], DAY[8], "AUPI", "AUWD", 2, 2, 1, 1, None),
        ("c", DAY[35], DAY[35], "SOLD", "SOLD", 1, 1, 1_040_000, 1_040_000, DAY[35]),
        *[(url, DAY[0], DAY[0], None, None, 1, 1, None, None, None) for url in "de"],
    ],
    "result_transitions": [
        ("AUPI", "SOLD", 1, 1, 2.0, 0.5),
        ("AUPI", "AUWD", 1, 1, 8.0, 0.5),
    ],
    "weekly_clearance_rate": [
        ("NSW", WEEK[0], 2, 1, 0.5, 0.5),
        ("NSW", WEEK[1], 1, 0, 0.0, 1 / 3),
        ("NSW", WEEK[5], 1, 1, 1.0, 1.0),
    ],
    "agency_dimension": [(7, "New", "p1", 2, 2, DAY[0], DAY[8])],
    "monthly_price_trend": [
        ("NSW", "HOUSE", date(2023, 5, 1), 1, 520_000.0, None, None),
        ("NSW", "HOUSE", date(2023, 6, 1), 1, 1_040_000.0, 2.0, None),
    ],
    "price_grid": [
        (-3_301, 15_100, 1, 520_000.0, 2, 780_000.0),
        (-3_302, 15_100, 1, 1_040_000.0, 2, 780_000.0),
    ],
    "property_details_one_match": [
        *[
            (row["record_id"], row["property_details_url"], "2000", row.get("price"))
            + (NSW, True, 30, 3_000, None, 500, None)
            for row in (A_FAILS, A_SELLS, B_FAILS, FEED[5])
        ],
        (
            FEED[6]["record_id"],
            "c",
            "3644",
            1_040_000,
            NSW,
            True,
            40,
            0,
            None,
            None,
            None,
        ),
        (
            UNMATCHED["record_id"],
            "e",
            "9999",
            None,
            None,
            False,
            None,
            None,
            None,
            None,
            None,
        ),
    ],
    "postcode_affordability": [
        ("2000", 1, 520_000.0, 5.0, 0.05, None, None),
        ("3644", 1, 1_040_000.0, None, None, None, None),
    ],
    "price_census_correlation": [
        ("NSW", AGE.name, 2, 1.0),
        ("NSW", INCOME.name, 2, -1.0),
        ("NSW", RENT.name, 1, None),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    landing_rows = [
        ("a", metric.name, line(build_postcode_message(rows)))
        for metric, rows in LANDED.items()
    ]
    rent_responses = [
        (n, RENT.name, ts, json.dumps(build_postcode_message(r)))
        for (n, ts), r in RENTS.items()
    ]
    bodies = [
        (" Sydney", "[{}, null, 3]"),
        ("sydney", "[ ]"),
        ("Sydney", "[{}"),
        ("Sydney", None),
    ]
    data_dir = write_captures(
        tmp_path_factory.mktemp("worked"),
        listing_feed=FEED,
        listing_store=STORE,
        listing_responses=[
            (n, city, DAY[0], body) for n, (city, body) in enumerate(bodies, 1)
        ],
        census_landing=[*landing_rows, ("b", AGE.name, "{"), ("a", "other", "{}")],
        census_responses=[*rent_responses, (4, RENT.name, DAY[3], "{")],
    )

    def run_query(name):
        return all_queries()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
