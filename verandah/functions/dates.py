"""Date arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from verandah.functions.text import matches

ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_ISO_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_EPOCH = date(1970, 1, 1)


def midnight(day: date) -> Column:
    """Return the start of a day as a `timestamp_ntz` literal."""
    return F.lit(day).cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` with up to six fractional digits, returning null if invalid."""
    return F.when(matches(text, _ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_iso_time(time: Column) -> Column:
    """Format a timestamp as ISO 8601; the inverse of `parse_iso_time`.

    Unlike `date_format`, this does not depend on the session time zone.
    """
    return F.to_csv(F.struct(time), {"timestampNTZFormat": ISO_TIME_FORMAT})


def period_start(time: Column | str, unit: str) -> Column:
    """Return the first day of the `week`, `month`, `quarter` or `year`. Weeks start on Monday."""
    return F.trunc(F.to_date(time), unit)


def iso_year(time: Column | str) -> Column:
    """Return the timestamp's ISO week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), F.to_date(time))


def reporting_sunday(time: Column | str) -> Column:
    """Return the ISO week's reporting date: week n maps to the n-th Sunday of its ISO year.

    That Sunday precedes the week in years that begin on a Friday, Saturday or Sunday. In all
    other years it is the last day of the week.
    """
    previous_year_end = F.make_date(iso_year(time) - 1, F.lit(12), F.lit(31))
    return F.date_add(
        F.next_day(previous_year_end, "Sunday"), 7 * (F.weekofyear(time) - 1)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two `timestamp_ntz` values as a decimal."""
    return (end - start).cast("decimal(18,6)")


def as_instant(time: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to a `timestamp`, as required for watermarks."""
    return F.timestamp_seconds(seconds_between(midnight(_EPOCH), time))


def as_utc_ntz(timestamp: Column) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz`; the inverse of `as_instant`."""
    return midnight(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(
        timestamp
    )
