"""Arithmetic on bit-sliced integers, stored as one bitmap over all rows per bit position.

See Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (SIGMOD 2001). A bitmap is an array
of 64-bit words, so each operation processes 64 rows at once and is vectorised across queries.
"""

import numpy as np


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis (one flag per row) into 64-bit words."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def slice_attributes(values: np.ndarray) -> np.ndarray:
    """Convert a non-negative (row, attribute) matrix to bitmaps indexed by (bit, attribute)."""
    bit_width = max(1, int(values.max(initial=0)).bit_length())
    return np.stack([to_bitmaps((values.T >> bit) & 1) for bit in range(bit_width)])


def weighted_sums(
    slices: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute all row-query inner products as (bit, query) bitmaps plus a per-query offset.

    Each set bit of a weight adds the shifted attribute. A negative weight adds the attribute's
    complement instead, and the query's constant offset corrects for the difference.
    """
    bit_width, num_attributes, num_words = slices.shape
    padding = np.zeros((bit_width, 1, num_words), slices.dtype)
    operands = np.concatenate([slices, ~slices, padding], axis=1)
    operand_indices = np.arange(num_attributes) + num_attributes * (weights < 0)
    abs_weights = np.abs(weights)
    terms = []
    for shift in range(int(abs_weights.max(initial=0)).bit_length()):
        is_set = (abs_weights >> shift) & 1
        sorted_indices = np.sort(np.where(is_set, operand_indices, 2 * num_attributes))
        terms.append(sorted_indices[:, : is_set.sum(axis=1).max()].T)
    sums = []
    carries = []
    zero = np.zeros((1, len(weights), num_words), slices.dtype)
    while carries or len(sums) < bit_width + len(terms):
        bit = len(sums)
        addends = (
            operands[bit - s][term]
            for s, term in enumerate(terms)
            if 0 <= bit - s < bit_width
        )
        total, carries = _add_bitmaps(np.concatenate([zero, *carries, *addends]))
        sums.append(total)
    return np.stack(sums), np.minimum(weights, 0).sum(axis=1) * (2**bit_width - 1)


def top_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, row) indices of each query's top-k eligible rows by sum, earliest on ties."""
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in sums[::-1]:
        candidates = selected | (tied & bitmap)
        within_limit = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_limit, candidates, selected)
        tied = tied & np.where(within_limit, ~bitmap, bitmap)
    # Rows that are still tied have exactly the cutoff score.
    is_selected, is_tied = (
        np.unpackbits(bitmap.view(np.uint8), axis=1, bitorder="little").view(bool)
        for bitmap in (selected, tied)
    )
    remaining = k - is_selected.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_selected | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining))
    )


def read_values(
    sums: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Decode the sums at the given query and row indices as integers, modulo 2**64."""
    bits = (sums[:64, query_idx, row_idx // 64].view(np.int64) >> (row_idx % 64)) & 1
    return (bits << np.arange(len(bits))[:, None]).sum(axis=0)


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add equal-weight bitmaps in place using full adders, returning the sum bitmap and carries."""
    carries = []
    while group_size := len(bitmaps) // 3:
        a, b, c = (bitmaps[i * group_size : (i + 1) * group_size] for i in range(3))
        carry = a & b
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        c ^= a
        carries.append(carry)
        bitmaps = bitmaps[2 * group_size :]
    if len(bitmaps) == 2 and (carry := bitmaps[:1] & bitmaps[1:]).any():
        carries.append(carry)
    return np.bitwise_xor.reduce(bitmaps), carries
