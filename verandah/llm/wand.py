"""Block-max WAND over an inverted index, vectorised across queries.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011). The
threshold is fixed instead of rising with a top-k heap, so every entry that meets it is returned.
Each iteration performs one pivot step for all active queries at once.
"""

from collections.abc import Iterator

import numpy as np

from verandah.llm.batches import run_starts


class BlockMaxIndex:
    """Inverted index that stores the maximum impact per posting list and per block of postings.

    Entry ids are zero-based. Impacts are positive integers, so sums and bounds are exact.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ) -> None:
        order = np.lexsort((entries, terms))
        self.entries = entries[order]
        self.impacts = impacts[order]
        self.terms, list_starts, term = np.unique(
            terms[order], return_index=True, return_inverse=True
        )
        self.past_end = int(entries.max(initial=0)) + 1
        self.keys = term * self.past_end + self.entries
        self.list_end = np.append(list_starts[1:], len(order))
        self.list_max = np.maximum.reduceat(self.impacts, list_starts)
        block_starts = np.flatnonzero(
            (np.arange(len(order)) - list_starts[term]) % block_size == 0
        )
        # Append an empty sentinel block for lookups past the end of the index.
        self.block_max = np.append(np.maximum.reduceat(self.impacts, block_starts), 0)
        last_keys = np.maximum.reduceat(self.keys, block_starts)
        self.block_keys = np.append(last_keys, len(self.terms) * self.past_end)

    def lists_of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `terms` of the indexed terms, and their posting list ids."""
        list_ids = np.searchsorted(self.terms[:-1], terms)
        matched = np.flatnonzero(self.terms[list_ids] == terms)
        return matched, list_ids[matched]

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (query, entry, score) where the sum over distinct query terms meets `threshold`."""
        query, term = np.divmod(
            np.unique(query_ids * len(self.terms) + list_ids), len(self.terms)
        )
        seek_target = np.zeros_like(term)
        while True:
            cursor = np.searchsorted(self.keys, term * self.past_end + seek_target)
            active = np.flatnonzero(cursor < self.list_end[term])
            if not len(active):
                return
            active = active[
                np.argsort(query[active] * self.past_end + self.entries[cursor[active]])
            ]
            query = query[active]
            term = term[active]
            cursor = cursor[active]
            entry = self.entries[cursor]
            is_first = run_starts(query)
            starts = np.flatnonzero(is_first)
            query_idx = np.cumsum(is_first) - 1

            # The pivot is the first entry at which the cumulative list maxima meet the threshold.
            upper_bound = np.cumsum(self.list_max[term])
            upper_bound -= (upper_bound - self.list_max[term])[starts][query_idx]
            pivot = np.minimum.reduceat(
                np.where(upper_bound >= threshold, entry, self.past_end), starts
            )

            # The blocks covering the pivot give a tighter bound, valid until one of them ends.
            block = np.searchsorted(
                self.block_keys, term * self.past_end + pivot[query_idx]
            )
            block_last = self.block_keys[block] - term * self.past_end
            up_to_pivot = entry <= pivot[query_idx]
            block_bound = self.block_max[block] * (
                up_to_pivot & (block_last < self.past_end)
            )
            is_candidate = np.add.reduceat(block_bound, starts) >= threshold
            skip_target = np.minimum.reduceat(
                np.where(up_to_pivot, block_last + 1, entry), starts
            )

            is_aligned = entry[starts] == pivot
            score = np.add.reduceat(self.impacts[cursor] * up_to_pivot, starts)
            is_hit = is_candidate & is_aligned & (score >= threshold)
            yield from zip(
                query[starts][is_hit].tolist(),
                pivot[is_hit].tolist(),
                score[is_hit].tolist(),
            )
            seek_target = np.maximum(
                entry,
                np.where(is_candidate, pivot + is_aligned, skip_target)[query_idx],
            )
