"""Small synthetic dataset of edge cases: ties, nulls, boundary values and hot keys."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import (
    line,
    build_census_message,
    build_postcode_message,
    write_captures,
)
from verandah.codes import METRICS

_FETCHES = [
    datetime.fromisoformat(text)
    for text in (
        "2022-12-31T23:59:59.999999",
        "2023-01-01T06:00",
        "2023-01-02T00:00",
        "2023-01-11T06:00",
        "2023-01-21T06:00:00.000001",
        "2023-03-02T06:00",
        "2023-03-12T02:30",
        "2023-03-14T23:59",
        "2023-03-15T00:00",
        "2023-04-02T06:00",
        "2023-07-01T00:00",
        "2023-11-05T01:30",
        "2023-11-08T00:00",
        "2023-11-14T23:59:59",
        "2023-11-15T06:00",
        "2024-01-01T00:00",
        "2024-01-02T06:00",
        "2024-03-25T06:00",
    )
]
_DELAYS = [
    *[timedelta(minutes=2)] * 5,
    timedelta(0),
    timedelta(seconds=-0.5),
    timedelta(hours=168),
    timedelta(hours=168, microseconds=1),
    timedelta(days=300),
]
_FIELDS = {
    "city": ["Sydney", "Sydney", " Melbourne", "sydney", "Darwin", ""],
    "result": [
        "AUSD",
        "AUSD",
        "AUSD",
        "AUSP",
        "aupi",
        "AUWD ",
        "",
        "AUPI",
        "AUWD",
        None,
    ],
    "property_type": ["House", "House", "House", " house", "Unit", "", None],
    "bedrooms": [3, 3, 3, 2, None],
    "bathrooms": [1, 2, None],
    "carspaces": [0, 1, None],
    "unit_number": [None, "", " ", "1"],
    "street_name": ["Elm", " ELM ", "Ash", "Élan", "", None],
    "street_type": ["St", None],
    "suburb": ["Alder", "Alder", "alder ", "Birch", "", None],
    "state": ["Nsw", "Nsw", "NSW", "Vic ", "oth", "", None],
    "postcode": [
        "2000",
        "2000",
        "2000",
        "3644",
        "0800",
        "800",
        "5000",
        "2000\n",
        "",
        None,
    ],
    "agency_id": [
        "7",
        "007",
        "8",
        "9" * 18,
        "9" * 19,
        "7\n",
        "-7",
        "n/a",
        "٣",
        "",
        None,
    ],
    "agency_name": [
        *(f"Agency {letter}" for letter in "ABCDEFGHIJKLM"),
        " agency a",
        " ",
        None,
    ],
    "agency_profile_page_url": ["p1", " p2 ", "", None],
    "agent": ["Ana Bel", "Ana Bel, ana bel ,Cy", "Cy,,Dé,Ed", " , ", "", None],
}
_PLACES = [
    ("New South Wales", "2000"),
    ("New South Wales", "3644"),
    ("Victoria", "3644"),
    ("Northern Territory", "0800"),
    ("Other Territories", "0800"),
    (None, "0800"),
    ("South Australia", "5000"),
    ("South Australia", None),
    ("Tasmania", ""),
]


def write_edge_case_captures(data_dir: Path, seed: int = 5) -> str:
    """Write every capture table with generated edge-case rows and return the directory path."""
    rng = random.Random(seed)
    feed = [
        _random_record(rng, record_id)
        for record_id in rng.sample(range(-50, 5_000), 1_500)
    ]
    return write_captures(
        data_dir,
        listing_feed=feed + rng.choices(feed, k=100) + feed[:1] * 200,
        listing_archive=feed,
        listing_store=_store(rng, feed),
        listing_lines=_random_lines(rng, feed),
        listing_responses=_listing_responses(rng, feed),
        census_responses=_census_responses(rng),
        census_landing=_census_landing(rng),
    )


def _random_record(rng: random.Random, record_id: int) -> dict:
    fetched_at = rng.choice(_FETCHES)
    url = rng.choices(
        ["hot", None, "", f"u{rng.randrange(700)}"], weights=[30, 3, 1, 66]
    )[0]
    typical_price = 1_000 * round(rng.lognormvariate(6.5, 0.5))
    return {name: rng.choice(values) for name, values in _FIELDS.items()} | {
        "record_id": record_id,
        "execution_time": fetched_at,
        "landed_at": fetched_at + rng.choice(_DELAYS),
        "property_details_url": url,
        "id": None if url == "hot" else rng.choice([None, rng.randrange(2_000)]),
        "street_number": (
            "1" if url == "hot" else rng.choice([None, str(rng.randrange(8))])
        ),
        "price": rng.choices(
            [typical_price, None, 0, -5, 7, 5 * 10**9], [70, 15, 3, 2, 8, 2]
        )[0],
        "geo_location": _location(rng),
    }


def _location(rng: random.Random) -> dict | None:
    latitude, longitude = rng.choice(
        [
            *[(rng.gauss(-33.87, 0.01), rng.gauss(151.2, 0.01))] * 6,
            *[(-33.87, 151.2)] * 3,
            (-16.5, rng.choice([179.999, 180.0, -179.999])),
            (89.995, rng.uniform(-180, 180)),
            rng.choice(
                [(0.0, 0.0), (0.0, 0.001), (151.2, -33.8), (math.nan, 1.0), (None, 1.0)]
            ),
        ]
    )
    return (
        None if rng.random() < 0.05 else {"latitude": latitude, "longitude": longitude}
    )


def _store(rng: random.Random, feed: list[dict]) -> list[dict]:
    store_rows = [
        row
        | (row["geo_location"] or {})
        | {"agency_id": 7 if row["agency_id"] == "7" else None}
        for row in feed[:600]
        if row["postcode"] is not None
        and row["execution_time"] < datetime(2023, 11, 15)
    ]
    orphan_row = store_rows[0] | {
        "record_id": 9_999,
        "execution_time": datetime(2023, 2, 8),
    }
    return [*store_rows, *rng.choices(store_rows, k=40), orphan_row]


def _random_payload(rng: random.Random, row: dict) -> dict:
    def to_camel_case(name: str) -> str:
        first, *rest = name.split("_")
        return first + "".join(map(str.capitalize, rest))

    names = [*_FIELDS, "id", "property_details_url", "street_number", "price"]
    location = rng.choice(
        [{"latitude": -33.5, "longitude": 151}, {"latitude": "1"}, {}, "x", None]
    )
    # Simulate the kinds of type mismatch seen in the real feed.
    bad_fields = rng.choice(
        [{}, {}, {"price": "950000"}, {"bathrooms": 1.5}, {"postcode": 800}]
    )
    extra_fields = rng.choice([{}, {"isNew": True, "features": ["pool"], "Price": 1}])
    return (
        {to_camel_case(name): row[name] for name in names}
        | {"geoLocation": location}
        | bad_fields
        | extra_fields
    )


def _random_lines(rng: random.Random, feed: list[dict]) -> list[dict]:
    lines = [
        "",
        "  ",
        "upload failed",
        '{"payload":null}',
        '{"payload":"{}"}',
        "[1]",
        "{}",
    ]
    for row in feed[:300]:
        timestamp = rng.choice(
            [*[row["execution_time"].isoformat()] * 8, "2023-02-30T06:00:00", None]
        )
        text = line(
            _random_payload(rng, row) | {"execution_time": timestamp}, row["record_id"]
        )
        lines += rng.choice([*[[text]] * 10, [text, text], [text[:-1]], [text + "}"]])
    paths = ["listings/2023_01_01.jsonl", "listings/2024 a+b%20é=.jsonl", ""]
    return [
        {"line_id": i, "file_path": rng.choice(paths), "line": text}
        for i, text in enumerate(lines)
    ]


def _listing_responses(rng: random.Random, feed: list[dict]) -> list[dict]:
    bodies = [None, "", "[]", "<html>", '{"status":429}']
    for _ in range(40):
        elements = [_random_payload(rng, row) for row in rng.sample(feed, 6)]
        elements.insert(
            rng.randrange(6), rng.choice([None, {}, 3, "{}", {"execution_time": "x"}])
        )
        text = json.dumps(elements, indent=rng.choice([None, 1]))
        bodies.append(rng.choice([*[text] * 8, text[:-1], text + "]"]))
    return [
        {
            "response_id": i,
            "city": rng.choice(_FIELDS["city"]),
            "fetched_at": rng.choice(_FETCHES[5:12]),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def _random_census_message(rng: random.Random) -> dict:
    measures = [None, 0, 41, 41, 499.75, 500, "612", "withheld", 2_000, -2.5]
    return build_postcode_message(
        [(*region, rng.choice(measures)) for region in rng.choices(_PLACES, k=14)]
    )


def _census_responses(rng: random.Random) -> list[dict]:
    keys = [
        "0:0",
        "0",
        "",
        "0:x",
        "-1:0",
        "0:2",
        "x:9",
        "00:1",
        "0:1:5",
        "0:99999999999",
    ]
    bodies = [
        None,
        "no figures",
        '{"errors":[]}',
        '{"data":[]}',
        '{"data":{}}',
        json.dumps(_random_census_message(rng))[:-1],
        json.dumps(build_census_message({}, STATE=["Victoria"], REGION=["3000"])),
        json.dumps(build_census_message({"0": [1]}, REGION=["3000"])),
        json.dumps(
            build_census_message(
                {key: [] for key in keys}, STATE=["Victoria"], REGION=["3000", None]
            )
        ),
        *(
            json.dumps(_random_census_message(rng), indent=rng.choice([None, 1]))
            for _ in range(60)
        ),
    ]
    metrics = [
        *(metric.name for metric in METRICS),
        *["med_rent_weekly"] * 2,
        "Other/metric",
        "",
    ]
    return [
        {
            "response_id": i,
            "metric": rng.choice(metrics),
            "fetched_at": rng.choice(_FETCHES),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def _census_landing(rng: random.Random) -> list[dict]:
    return [
        {
            "file_path": path,
            "metric": metric,
            "line": line(_random_census_message(rng), rng.randrange(9)),
        }
        for metric in (*(metric.name for metric in METRICS), "unused")
        for path in (
            "census/a.jsonl",
            "census/a.jsonl",
            "census/a.jsonl.1",
            "census/b.jsonl",
        )
    ]
