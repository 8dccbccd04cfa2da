"""Extract URL components without decoding them. Null URLs and URLs without `://` give empty ones."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from verandah.llm.inputs import null_to_empty

_URL_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: str) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`), lowercasing only ASCII."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: str) -> Column:
    """Extract the path (after the host, up to `?` or `#`)."""
    return _extract_url_part(url, 2)


def url_tokens(url: str) -> Column:
    """Return distinct lowercase alphanumeric tokens, prefixed by component, e.g. `host:shop`."""

    def tokenize_part(prefix: str, group: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(
            F.array_distinct(tokens), lambda token: F.concat(F.lit(f"{prefix}:"), token)
        )

    return F.concat(
        tokenize_part("host", 1), tokenize_part("path", 2), tokenize_part("query", 3)
    )


def _extract_url_part(url: str, group: int) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, group)
