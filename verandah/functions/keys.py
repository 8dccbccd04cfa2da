"""Row hashes, surrogate keys and composite keys derived from column values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(*columns: str, separator: str = "||") -> Column:
    """Return a hex SHA-256 of the values as strings. Nulls are skipped, so it is not a unique key."""
    return F.sha2(
        F.concat_ws(separator, *(F.col(name).cast("string") for name in columns)), 256
    )


def surrogate_key(*columns: str) -> Column:
    """Return a hex SHA-256 key unique to the values, distinguishing nulls from empty strings."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def composite_key(first: str, *others: str, separator: str = "_") -> Column:
    """Concatenate string columns with the separator, returning null if any of them is null."""
    return F.concat(
        first, *(part for name in others for part in (F.lit(separator), name))
    )
