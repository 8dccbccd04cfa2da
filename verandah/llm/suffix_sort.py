"""Blockwise suffix sorting with a difference cover.

See Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007). Only a sample of the
suffixes is ranked globally. The rest are sorted one bucket at a time by their first `PERIOD`
bytes. Any two tied suffixes reach sampled positions after a common shift, so comparing two stored
ranks breaks the tie, regardless of the common prefix length.
"""

from collections.abc import Iterator

import numpy as np

from verandah.llm.batches import run_starts

PERIOD = 64
# A smallest set of residues whose differences give every residue modulo the period.
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_SAMPLED_AFTER = np.stack(
    [np.roll(_IN_COVER, -shift) for shift in range(PERIOD)], axis=1
)
# For each pair of residues, the smallest shift that maps both into the cover.
_SHIFT = (
    (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER[None]).argmax(axis=2).astype(np.uint8)
)


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view whose element i is the `dtype` value at byte offset i."""
    count = len(data) - np.dtype(dtype).itemsize + 1
    return np.ndarray((count,), dtype, data, strides=(1,))


class SuffixSorter:
    """Sorts the suffixes of a zero-padded text by at least their first `depth` bytes."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        num_periods = len(text) // PERIOD + 2
        self._padded = np.concatenate([text, np.zeros(3 * PERIOD + depth, np.uint8)])
        self._depth = depth
        self._ranks = np.zeros(num_periods * PERIOD, np.int32)
        self._rank_sample(np.flatnonzero(np.tile(_IN_COVER, num_periods)))

    def buckets(self, suffixes: np.ndarray, size: int = 16_384) -> Iterator[np.ndarray]:
        """Yield the suffix array in order, in range partitions of about `size` suffixes."""
        prefixes = self._leading(suffixes) >> np.uint64(8 * max(0, 8 - self._depth))
        splitters = np.sort(prefixes[:: max(1, size // 32)])[32::32]
        bucket_ids = np.searchsorted(splitters, prefixes)
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            yield self._break_ties(*self._sort_heads(suffixes[bucket_ids == bucket_id]))

    def same_as_previous(self, suffixes: np.ndarray) -> np.ndarray:
        """Return a mask of suffixes that share their first `depth` bytes with the previous one."""
        return ~run_starts(sliding_byte_view(self._padded, f"S{self._depth}")[suffixes])

    def _leading(self, suffixes: np.ndarray) -> np.ndarray:
        return sliding_byte_view(self._padded, "<u8")[suffixes].byteswap()

    def _sort_heads(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes sorted by their `PERIOD`-byte prefix, and the rank of each prefix."""
        # A fast presort on eight bytes gives the merge sort nearly sorted input.
        suffixes = suffixes[np.argsort(self._leading(suffixes))]
        prefixes = sliding_byte_view(self._padded, f"S{PERIOD}")[suffixes]
        order = np.argsort(prefixes, kind="stable")
        return suffixes[order], np.cumsum(run_starts(prefixes[order]))

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sample by prefix doubling; sampled positions recur every `PERIOD` bytes."""
        sorted_sample, ranks = self._sort_heads(sample)
        self._ranks[sorted_sample] = ranks
        ranks = self._ranks[sample].astype(np.int64)
        num_periods = 1
        while num_periods * PERIOD < self._depth:
            rank_pairs = ranks << 32
            rank_pairs[: -num_periods * len(COVER)] |= ranks[num_periods * len(COVER) :]
            ranks = np.unique(rank_pairs, return_inverse=True)[1] + 1
            num_periods = 2 * num_periods
        self._ranks[sample] = ranks

    def _break_ties(self, suffixes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Sort all equal-prefix groups by sample rank using a vectorized three-way quicksort."""
        indices = np.arange(len(suffixes))
        while True:
            starts = np.flatnonzero(run_starts(groups))
            sizes = np.diff(starts, append=len(groups))
            tied = np.repeat(sizes > 1, sizes)
            pivots = np.repeat(suffixes[indices[starts + sizes // 2]], sizes)[tied]
            indices = indices[tied]
            groups = np.repeat(starts, sizes)[tied]
            if not len(indices):
                return suffixes
            members = suffixes[indices]
            shift = _SHIFT[members % PERIOD, pivots % PERIOD]
            comparison = np.sign(
                self._ranks[members + shift] - self._ranks[pivots + shift]
            )
            groups = 3 * groups + comparison
            order = np.argsort(groups, kind="stable")
            suffixes[indices] = members[order]
            unresolved = comparison[order] != 0
            indices = indices[unresolved]
            groups = groups[order][unresolved]
