"""Partition suffixes so that those sharing a long prefix go to the same bucket.

A suffix's minimiser is the position of the eight-byte word with the lowest hash in its first
`length` bytes. Its anchor is the substring of about `length / 3` bytes starting there. Equal
prefixes have equal anchors, and adjacent suffixes usually share an anchor, so each run of them
is shuffled as a single segment.
See Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison" (2004).
"""

from collections.abc import Iterator

import numpy as np

from verandah.llm.batches import run_starts
from verandah.llm.suffix_sort import sliding_byte_view

MIN_LENGTH = 8

# Number of suffixes per chunk, sized to keep the working set in the CPU cache.
_CHUNK = 65_536
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield columnar batches of segments covering each suffix of at least `length` bytes once.

    `offsets` delimit the texts within `data`. The columns are the text index, start offset within
    that text, suffix count, anchor hash, and number of anchor occurrences in the segment.
    """
    anchor_words = max(1, length // 24)
    window_size = length - 8 * anchor_words + 1
    for chunk_start, chunk_end in _chunks(offsets, len(data) - length + 1):
        words = sliding_byte_view(data[chunk_start : chunk_end + length - 1], "<u8")
        minimisers = _minimisers(
            words[: len(words) - 8 * (anchor_words - 1)], window_size
        )
        is_start = run_starts(minimisers)
        boundaries = np.concatenate([offsets, offsets - length + 1]) - chunk_start
        is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=len(is_start))
        text_idx = np.searchsorted(offsets, chunk_start + starts, side="right") - 1
        in_bounds = chunk_start + starts + length <= offsets[text_idx + 1]
        starts = starts[in_bounds]
        sizes = sizes[in_bounds]
        text_idx = text_idx[in_bounds]

        anchors = np.zeros(len(starts), np.uint64)
        for word_idx in range(anchor_words):
            anchors = (
                anchors ^ words[minimisers[starts] + 8 * word_idx]
            ) * _HASH_MULTIPLIER
            anchors ^= anchors >> np.uint64(29)
        # Periodic text repeats the same anchor, so merge consecutive segments that share one.
        group_starts = np.flatnonzero(run_starts(anchors) | run_starts(text_idx))
        yield (
            text_idx[group_starts],
            (chunk_start + starts - offsets[text_idx])[group_starts],
            np.add.reduceat(sizes, group_starts),
            anchors[group_starts].view(np.int64),
            np.diff(group_starts, append=len(starts)),
        )


def _chunks(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ranges that split each text independently of earlier ones, for deterministic retries."""
    start = 0
    while start < limit:
        last_offset = offsets[
            np.searchsorted(offsets, start + _CHUNK, side="right") - 1
        ]
        end = last_offset if last_offset > start else start + _CHUNK
        yield start, end
        start = end


def _minimisers(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first word with the lowest hash in each sliding window."""
    minima = words * _HASH_MULTIPLIER
    minima &= np.uint64(0xFFFFFFFF00000000)
    minima |= np.arange(len(words), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return minima.astype(np.uint32)
