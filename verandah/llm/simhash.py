"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given Hamming distance if and only if some value is within half that
distance of both. Each distinct fingerprint therefore emits the variants in its half-radius ball,
and fingerprints that share a variant are linked. Fingerprints are deduplicated first, so the row
count per variant is bounded by the ball size, no matter how often a text repeats.
"""

from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from verandah.llm.batches import map_rows
from verandah.llm.inputs import deduplicate_by_id, utf8, exclude_documents
from verandah.operators.components import connected_components
from verandah.operators.joins import salted_join
from verandah.operators.skew import find_hot_keys
from verandah.session import get_shuffle_partitions
from verandah.sources.scratch import materialize_as_table

BITS = 64
SEED = 42


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed long) and `component_id` for each document.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is
    identified by its smallest document id. Null texts and texts without words have fingerprint 0.
    """
    return _group_documents(
        deduplicate_by_id(documents, "doc_id", "text"), shingle_words, max_distance
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate group."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    groups = _group_documents(documents, shingle_words, max_distance)
    return exclude_documents(documents, groups.filter("component_id < doc_id"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half the XXH64 shingle hashes, counting repeats.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = (islice(words, i, None) for i in range(min(shingle_words, len(words))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add `component_id` to a materialized table of `doc_id` and `fingerprint`."""
    distinct_fingerprints = materialize_as_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    roots = connected_components(
        _build_edges(distinct_fingerprints, max_distance), "first_id"
    )
    duplicate_roots = materialize_as_table(
        distinct_fingerprints.join(roots, "first_id", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select("fingerprint", F.coalesce("root", "first_id").alias("root"))
    )
    hot_keys = find_hot_keys(
        distinct_fingerprints.filter("copies > 1"), ["fingerprint"], weight="copies"
    )
    return salted_join(
        fingerprints, duplicate_roots, ["fingerprint"], "left", hot=hot_keys
    ).select(
        "doc_id", "fingerprint", F.coalesce("root", "doc_id").alias("component_id")
    )


def _group_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = map_rows(
        documents.select("doc_id", utf8("text")),
        lambda doc_id, text: [(doc_id, fingerprint(text, shingle_words))],
        "doc_id long, fingerprint long",
    )
    return group_fingerprints(materialize_as_table(fingerprints), max_distance)


def _build_edges(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build verified edges that connect all fingerprints within `max_distance` of each other.

    Fingerprints sharing a variant are linked to a single hub instead of pairwise. The hub is within
    `max_distance // 2` of the variant, so it is within `max_distance` of all the others.
    """
    flip_mask = F.explode(F.lit(_hamming_ball_masks((max_distance + 1) // 2)))
    variants = (
        distinct_fingerprints.repartition(
            get_shuffle_partitions(distinct_fingerprints.sparkSession), "fingerprint"
        )
        .select("first_id", "fingerprint", flip_mask.alias("flips"))
        .selectExpr("fingerprint ^ flips AS variant", "first_id", "flips")
    )
    hub_candidate = F.when(
        F.bit_count("flips") <= max_distance // 2, F.struct("first_id", "flips")
    )
    pairs = (
        variants.withColumn(
            "hub", F.min(hub_candidate).over(Window.partitionBy("variant"))
        )
        .filter("first_id != hub.first_id")
        .selectExpr(
            "greatest(first_id, hub.first_id) AS high",
            "least(first_id, hub.first_id) AS low",
            "flips ^ hub.flips AS difference",
        )
    )
    return pairs.distinct().filter(F.bit_count("difference") <= max_distance)


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all bitmasks with at most `radius` bits set."""
    bit_sets = (
        bits for size in range(radius + 1) for bits in combinations(range(BITS), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)
