"""Test the column expression helpers."""

import hashlib
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import frame
from tests.support import as_tuples
from verandah.census.figures import state_abbreviation
from verandah.functions import dates, geo, keys, text
from verandah.session import temporary_settings


def evaluate(spark, expression, values, data_type="string"):
    df = frame(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in as_tuples(df.select(expression(F.col("value"))))]


def test_digits_to_long_accepts_only_ascii_digits(spark):
    values = [
        "7",
        "007",
        "9" * 18,
        "9" * 19,
        "",
        " 7",
        "7\n",
        "+7",
        "-7",
        "7.0",
        "٧",
        "n/a",
        None,
    ]
    assert (
        evaluate(spark, text.digits_to_long, values) == [7, 7, 10**18 - 1] + [None] * 10
    )


def test_text_normalisation_trims_only_spaces(spark):
    values = ["  Nsw ", "\tNsw", " ", None]
    assert evaluate(spark, text.folded, values) == ["nsw", "\tnsw", "", None]
    assert evaluate(spark, text.upper_code, values) == ["NSW", "\tNSW", "", None]
    assert evaluate(spark, text.non_blank, values) == ["Nsw", "\tNsw", None, None]


def test_unmapped_states_are_abbreviated_as_other(spark):
    states = [
        "Victoria",
        "Australian Capital Territory",
        "Northern Territory",
        "victoria",
        None,
    ]
    abbreviated = evaluate(spark, lambda _: state_abbreviation("value"), states)
    assert abbreviated == ["VIC", "ACT", "OTH", "OTH", "OTH"]


def test_key_functions_differ_in_null_handling(spark):
    values = [("a", "b", 1), ("a", None, 1), (None, "a", 1)]
    df = frame(spark, values, "x string, y string, n int")
    keys_df = df.select(
        keys.row_hash("x", "y", "n"),
        keys.composite_key("x", "y"),
        keys.surrogate_key("x", "y"),
    )
    hashes, composite_keys, surrogate_keys = zip(*as_tuples(keys_df))
    assert hashes[0] == hashlib.sha256(b"a||b||1").hexdigest()
    assert hashes[1] == hashes[2] == hashlib.sha256(b"a||1").hexdigest()
    assert composite_keys == ("a_b", None, None)
    assert len(set(surrogate_keys)) == 3


def test_parse_iso_time_accepts_only_valid_timestamps(spark):
    valid = [
        "2023-03-12T02:30:00",
        "2024-02-29T23:59:59.5",
        "2023-01-01T00:00:00.000001",
    ]
    invalid = [
        "2023-02-29T06:00:00",
        "2023-01-01T24:00:00",
        "2023-01-01T23:59:60",
        "2023-01-01 06:00:00",
        "2023-01-01T06:00",
        "2023-01-01T06:00:00Z",
        "2023-01-01T06:00:00.",
        "2023-01-01T06:00:00.1234567",
        "2023-01-01T06:00:00\n",
        "0000-01-01T06:00:00",
        "",
        None,
    ]
    expected = [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]
    assert evaluate(spark, dates.parse_iso_time, valid + invalid) == expected


def test_reporting_sunday_maps_week_n_to_nth_sunday_of_iso_year(spark):
    def get_expected_sunday(day):
        year, week, _ = day.isocalendar()
        days = (date(year, 1, 1) + timedelta(days=offset) for offset in range(380))
        return [candidate for candidate in days if candidate.isoweekday() == 7][
            week - 1
        ]

    days = [date(2014, 12, 20) + timedelta(days=offset) for offset in range(4_500)]
    sundays = dict(zip(days, evaluate(spark, dates.reporting_sunday, days, "date")))
    assert sundays == {day: get_expected_sunday(day) for day in days}
    assert sundays[date(2022, 11, 16)] == date(2022, 11, 13)
    assert sundays[date(2024, 3, 13)] == date(2024, 3, 17)


@pytest.mark.parametrize("zone", ["UTC", "Australia/Sydney"])
def test_ntz_timestamps_are_treated_as_utc_in_any_session_time_zone(spark, zone):
    timestamps = [
        datetime(2023, 10, 1, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500),
    ]
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = frame(spark, [(ts,) for ts in timestamps], "time timestamp_ntz")
        instant = dates.as_instant(F.col("time"))
        converted = as_tuples(
            df.select(F.unix_micros(instant), dates.as_utc_ntz(instant))
        )
    epoch_micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert converted == list(zip(epoch_micros, timestamps))


@pytest.mark.parametrize(
    ("start", "end", "degrees"),
    [
        ((0, 179.99), (0, -179.99), 0.02),
        ((89.99, 0), (89.99, 180), 0.02),
        ((0, 0), (0, 180), 180),
    ],
)
def test_great_circle_distance_handles_antimeridian_and_pole(
    spark, start, end, degrees
):
    start_pos, end_pos = (
        geo.position(*map(F.lit, location)) for location in (start, end)
    )
    distance = geo.great_circle_distance(
        *(start_pos[axis] - end_pos[axis] for axis in geo.AXES)
    )
    assert spark.range(1).select(distance).first()[0] == pytest.approx(
        degrees * 111_194.9266
    )
