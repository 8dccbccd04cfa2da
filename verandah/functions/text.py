"""String cleaning and normalisation. Trimming removes spaces only."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(text: Column | str) -> Column:
    """Trim and lowercase text for case-insensitive comparison."""
    return F.lower(F.trim(text))


def upper_code(text: Column | str) -> Column:
    """Trim and uppercase text to match the report format for states, suburbs and property types."""
    return F.upper(F.trim(text))


def non_blank(text: Column | str) -> Column:
    """Trim text, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, including any trailing line break."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def digits_to_long(text: Column) -> Column:
    """Cast a string of 1 to 18 ASCII digits to a long, returning null for any other input."""
    return F.when(matches(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def map_codes(text: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Look up exact matches in a small mapping, using `default` for unmatched or null values."""
    return F.coalesce(
        *(F.when(text == old, new) for old, new in mapping.items()), F.lit(default)
    )
