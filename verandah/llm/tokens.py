"""Tokenize text into token ids, stored as little-endian unsigned 32-bit integers."""

import json
import struct
from collections.abc import Sequence
from functools import cached_property

import tiktoken
from tokenizers import Tokenizer

ID_BYTES = 4

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LONG_RUN_THRESHOLD = 1024


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


def merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else None."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            [
                config["normalizer"],
                pre_tokenizer["add_prefix_space"],
                *map(model.get, unsupported),
            ]
        )
    ):
        return None
    # In the vocabulary, printable bytes map to themselves and the rest to code points from 256 up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 256)
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, [*printable, *byte_decoder]), *merged_tokens]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in zip(tokens, ids)
    }


class Encoder:
    """Encodes text using a `tokenizers` JSON definition, without adding special tokens.

    If `merge_ranks` are available, eligible texts use `tiktoken`: same ids, three times as fast.
    """

    def __init__(
        self,
        tokenizer_json: str,
        ranks: dict[bytes, int] | None,
        added_tokens: list[str],
    ) -> None:
        self._definition = tokenizer_json
        self._added = added_tokens
        self._fast = ranks and tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @staticmethod
    def load(path: str) -> tuple:
        """Load `Encoder` arguments from a tokenizer file, as plain data that can be broadcast."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        tokenizer_json = tokenizer.to_str()
        return tokenizer_json, merge_ranks(tokenizer_json), added_tokens

    def encode(self, text: str) -> bytes:
        """Return the packed token ids for the full text."""
        if self._fast and self._is_ordinary(text):
            return pack_ids(self._fast.encode_ordinary(text))
        return pack_ids(
            self._general.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _is_ordinary(self, text: str) -> bool:
        """Check that text has no added token, nor a word or whitespace run that stalls tiktoken."""
        chunk_ends = range(_LONG_RUN_THRESHOLD, len(text), _LONG_RUN_THRESHOLD)
        no_long_runs = all(
            len(text[end - _LONG_RUN_THRESHOLD : end].split(None, 1)) == 2
            for end in chunk_ends
        )
        return no_long_runs and not any(token in text for token in self._added)
