"""Test suffix sorting against Python's sort, and substring deduplication against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, random_text
from tests.support import SKEW_SETTINGS, assert_same_rows
from verandah.llm import anchors, repeats, suffix_sort
from verandah.session import temporary_settings


def brute_force_repeats(texts, length):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + length] for text in encoded for i in range(len(text) - length + 1)
    )
    for doc_id, text in enumerate(encoded):
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield doc_id, len(text), spans, bytes(
            b for b, masked in zip(text, mask) if not masked
        )


def test_difference_cover_generates_all_residues():
    cover = suffix_sort.COVER
    differences = {(a - b) % suffix_sort.PERIOD for a in cover for b in cover}
    assert len(differences) == suffix_sort.PERIOD


@pytest.mark.parametrize("depth", [3, 64, 200, 6_000])
def test_buckets_are_in_suffix_order(depth):
    rng = random.Random(1)
    phrases = [bytes(rng.choices(b"\0ab\xff", k=n)) for n in (1, 7, 64, 90, 250)]
    text = b"".join(rng.choices(phrases, k=50)) + b"a" * 700
    sorter = suffix_sort.SuffixSorter(np.frombuffer(text, np.uint8), depth)
    buckets = list(sorter.buckets(np.arange(len(text)), size=256))
    suffix_array = np.concatenate(buckets)
    prefixes = [text[i : i + depth].ljust(depth, b"\0") for i in suffix_array]

    assert len(buckets) > 5 and sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    matches_previous = np.concatenate(
        [sorter.same_as_previous(bucket) for bucket in buckets]
    )
    assert list(matches_previous) == [
        a == b for a, b in zip([None, *prefixes], prefixes)
    ]


def test_segments_are_independent_of_preceding_text():
    def get_segments_at_offset(offset):
        data = np.frombuffer(b"-" * offset + text, np.uint8)
        batches = anchors.segments(data, np.array([0, offset, len(data)]), 200)
        return [row for columns in batches for row in zip(*columns) if row[0] == 1]

    text = random_text(random.Random(1), 30_000).encode()
    assert (
        get_segments_at_offset(0)
        == get_segments_at_offset(777)
        == get_segments_at_offset(70_000)
    )


def test_periodic_text_produces_few_segments():
    text = np.frombuffer(b"ab" * 500_000, np.uint8)
    batches = anchors.segments(text, np.array([0, len(text)]), 200)
    sizes = [size for columns in batches for size in columns[2]]
    assert sum(sizes) == len(text) - 199 and len(sizes) < 20


@pytest.mark.parametrize(
    "length, bucket_bytes", [(200, 2**19), (200, 900), (8, 100), (65, 400)]
)
def test_substring_deduplication_matches_brute_force(spark, length, bucket_bytes):
    rng = random.Random(length)
    passage = random_text(rng, 120)
    duplicate_text = random_text(rng, 90)
    exact_length, too_short, split_text = (
        "".join(rng.choices("0123456789", k=length - n)) for n in (0, 1, 0)
    )
    texts = [None, "", "x" * (length - 1), "y" * length, "z" * (length + 1), "\0" * 700]
    texts += [
        "né " * 400,
        f"é{exact_length}é",
        f"©{exact_length}è",
        f"<{too_short}>",
        f"[{too_short}]",
    ]
    texts += [split_text, split_text[:4], split_text[4:]]
    texts += [duplicate_text] * 25 + [
        f"{random_text(rng, 30)}{passage[n:]}{random_text(rng, 30)}" for n in range(30)
    ]
    texts += [
        f"{random_text(rng, 25_000)} {passage}",
        f"{(repeated_text := random_text(rng, 60))} and {repeated_text}",
    ]
    with temporary_settings(spark, SKEW_SETTINGS if bucket_bytes == 900 else {}):
        result_df = repeats.remove_duplicate_substrings(
            documents(spark, texts), length, bucket_bytes
        )
        assert_same_rows(result_df, brute_force_repeats(texts, length))
