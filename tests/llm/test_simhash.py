"""Test SimHash fingerprints against a Python reference, and groups against all-pairs comparison."""

import random
import re
import string

import pytest
from xxhash import xxh64_intdigest

from tests.builders import frame
from tests.llm.corpus import random_text, write_corpus
from tests.support import SKEW_SETTINGS, assert_same_rows
from verandah.llm import queries, simhash
from verandah.session import temporary_settings


def defined_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def connected_components(fingerprints, max_distance):
    labels = list(range(len(fingerprints)))
    for i, first in enumerate(fingerprints):
        for j, second in enumerate(fingerprints[:i]):
            if ((first ^ second) % 2**64).bit_count() <= max_distance and labels[
                i
            ] != labels[j]:
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def test_fingerprints_and_groups_match_reference(spark, tmp_path):
    rng = random.Random(1)
    long_text = random_text(rng, 3_000)
    texts = [None, "", " \t\x0b", "One", "one", "a B", "É x y", "é x y", "a\x1cb\xa0c"]
    texts += [
        "a b c d",
        "a a a a a b",
        long_text,
        f"{long_text} more",
        long_text.replace(" ", "\n\r"),
    ]
    texts += [random_text(rng, rng.randrange(60)) for _ in range(40)]
    fingerprints = list(map(defined_fingerprint, texts))
    groups = connected_components(fingerprints, 2)
    assert groups[:5] == [0, 0, 0, 3, 3] and groups[11:14] == [11] * 3

    result_df = queries.simhash_groups(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert_same_rows(
        result_df, [(i, f"{f:016x}", groups[i]) for i, f in enumerate(fingerprints)]
    )


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_ball_hashing_matches_brute_force_on_chains_and_dense_clusters(spark, distance):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    for _ in range(80):
        flipped_bits = rng.sample(
            [0, 1, 2, 31, 32, 40, 41, 50, 61, 62, 63], rng.randint(1, 4)
        )
        fingerprints.append(
            rng.choice(fingerprints[-8:]) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = [
        value - 2**63 for value in rng.sample(fingerprints + fingerprints[:1] * 40, 124)
    ]
    fingerprints_df = frame(
        spark, enumerate(fingerprints), "doc_id long, fingerprint long"
    )
    with temporary_settings(spark, SKEW_SETTINGS if distance == 2 else {}):
        result_df = simhash.group_fingerprints(fingerprints_df, distance).drop(
            "fingerprint"
        )
        assert_same_rows(
            result_df, enumerate(connected_components(fingerprints, distance))
        )
