"""Test bit-sliced vector search against brute-force dot products."""

import math
import random

import numpy as np
import pytest

from tests.builders import frame
from tests.support import assert_same_rows
from verandah.llm import bit_slices, vector_search


@pytest.mark.parametrize("largest", [1, 3, 100, 2**28])
@pytest.mark.parametrize("rows", [1, 64, 130])
def test_bitmap_arithmetic_computes_dot_products_and_top_k(largest, rows):
    rng = np.random.default_rng(rows)
    values = rng.integers(0, largest, (rows, 9))
    weights = rng.integers(-largest, largest, (6, 9)) * (np.arange(6) > 0)[:, None]
    eligible = rng.random((6, rows)) < 0.8
    sums, offsets = bit_slices.weighted_sums(
        bit_slices.slice_attributes(values), weights
    )
    query_idx, row_idx = bit_slices.top_rows(sums, bit_slices.to_bitmaps(eligible), 5)

    dot_products = weights @ values.T
    actual = bit_slices.read_values(sums, query_idx, row_idx) + offsets[query_idx]
    assert (actual == dot_products[query_idx, row_idx]).all()
    for n, scores in enumerate(dot_products):
        top_k = sorted(np.flatnonzero(eligible[n]), key=(-scores).__getitem__)[:5]
        assert list(row_idx[query_idx == n]) == sorted(top_k)


@pytest.mark.parametrize("k", [4, 1_000])
def test_blockwise_search_matches_brute_force(spark, k):
    rng = random.Random(1)
    valid = [[rng.randint(-200, 200) / 128 for _ in range(5)] for _ in range(120)]
    valid += valid[:1] * 60 + [[0.0] * 5, [], [1.0], [0.5] * 7, [2.0**20, -(2.0**22)]]
    invalid = [None, [None, 1.0], [math.nan], [-math.inf], [1e30]]
    ids = rng.sample(range(-300, 300), len(valid) + len(invalid))
    df = frame(spark, zip(ids, valid + invalid), "vec_id long, embedding array<float>")
    quantised = {
        n: [math.floor(64 * x) for x in vector] for n, vector in zip(ids, valid)
    }
    expected = []
    for n, query in quantised.items():
        scored = [
            (-sum(a * b for a, b in zip(query, v)), m)
            for m, v in quantised.items()
            if m != n
        ]
        expected += [
            (n, rank, m, -s) for rank, (s, m) in enumerate(sorted(scored)[:k], 1)
        ]

    vectors_df = vector_search.quantise(df)
    index = vector_search.build_index(vectors_df, block_rows=70)
    assert_same_rows(
        vector_search.search(index, vectors_df, k, block_queries=50), expected
    )
