"""Tokenize text for matching and classification, ignoring case, punctuation and whitespace."""

import re
import unicodedata
from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = re.compile(r"[^\x00-\x7f](?<!\w)")
# Japanese kana and Chinese characters, which are written without spaces.
_CJK_CHAR_PATTERN = re.compile("[\u3040-\u30ff\u3400-\u9fff]")


def words(text: bytes) -> list[bytes]:
    """Split text into case-folded alphanumeric tokens. Each kana or Chinese character is a token."""
    normalized = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    delimited = _CJK_CHAR_PATTERN.sub(
        r" \g<0> ", _NON_ASCII_SEPARATOR_PATTERN.sub(" ", normalized)
    )
    return delimited.encode().translate(_ASCII_SEPARATOR_TABLE).split()


def hash_tokens(tokens: Iterable[bytes]) -> np.ndarray:
    """Return a signed 64-bit hash of each token."""
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64).view(np.int64)
