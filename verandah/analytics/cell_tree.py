"""Per-task nearest-neighbour search over sales, using branch and bound on k-d trees.

A point is a position in metres followed by a day. Sales are indexed in tie-break order, so the
*score* `metres * len(sales) + index` encodes distance and tie-breaker in one integer sort key.
"""

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from verandah.functions.geo import EARTH_RADIUS_M

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Nodes split on their widest axis. The day axis has a low weight, so it only splits co-located sales.
_SIDE_WEIGHTS = (1, 1, 1, 1e-3)


@dataclass(frozen=True)
class _Cells:
    """K-d tree nodes stored as parallel arrays.

    Node `i` holds the sales `order[start[i]:end[i]]`. Its children are `half[i]` and
    `half[i] + 1`; `half[i]` is 0 for a leaf.
    """

    order: np.ndarray
    depth: int
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    lowest_sale: np.ndarray
    half: np.ndarray


def find_nearest_sales(
    sales: np.ndarray,
    sale_areas: np.ndarray,
    queries: np.ndarray,
    query_areas: np.ndarray,
    count: int,
    radius_m: int,
    days: int,
    cell_mates: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the `count` nearest sales to each query point within its area.

    Returns distances in metres, sale indices and the number of distance computations per query.
    Every query's area must contain a sale. Unfilled result slots have a distance over `radius_m`.
    """
    tree = _build_trees(sales, sale_areas, max(1, cell_mates))
    top_k = np.full((len(queries), count), (int(radius_m) + 1) * len(sales))
    comparisons = np.zeros(len(queries), np.int64)
    # Each query has a stack of nodes to visit, with a lower bound on the score for each node.
    stack, bounds = np.zeros((2, len(queries), tree.depth + 1), np.int64)
    stack_size = np.zeros(len(queries), np.int64)

    def score(
        query: np.ndarray, low: np.ndarray, high: np.ndarray, sale: np.ndarray
    ) -> np.ndarray:
        comparisons[query] += 1
        points = queries[query]
        below, above = low - points, points - high
        dx, dy, dz, _ = np.maximum(np.maximum(below, above), 0).T
        half_chord = np.sqrt(dx * dx + dy * dy + dz * dz) / (2 * EARTH_RADIUS_M)
        metres = (
            2 * EARTH_RADIUS_M * np.arcsin(np.minimum(half_chord, 1)) + 0.5
        ).astype(np.int64)
        in_period = (below[:, 3] <= -1) & (above[:, 3] <= days)
        return np.where(in_period, metres * len(sales) + sale, np.iinfo(np.int64).max)

    def lower_bound(query: np.ndarray, node: np.ndarray) -> np.ndarray:
        return score(query, tree.low[node], tree.high[node], tree.lowest_sale[node])

    def push(query: np.ndarray, node: np.ndarray, bound: np.ndarray) -> None:
        can_improve = bound < top_k[query, -1]
        query = query[can_improve]
        stack[query, stack_size[query]], bounds[query, stack_size[query]] = (
            node[can_improve],
            bound[can_improve],
        )
        stack_size[query] += 1

    def scan_leaves(query: np.ndarray, node: np.ndarray) -> None:
        pos, end = tree.start[node], tree.end[node]
        while len(query):
            sale = tree.order[pos]
            scores = score(query, sales[sale], sales[sale], sale)
            better = scores < top_k[query, -1]
            top_k[query[better]] = np.sort(
                np.column_stack([top_k[query[better], :-1], scores[better]])
            )
            has_next = pos + 1 < end
            query = query[has_next]
            pos = pos[has_next] + 1
            end = end[has_next]

    active = np.arange(len(queries))
    roots = np.searchsorted(np.unique(sale_areas), query_areas)
    push(active, roots, lower_bound(active, roots))
    while len(active := active[stack_size[active] > 0]):
        stack_size[active] -= 1
        query = active[bounds[active, stack_size[active]] < top_k[active, -1]]
        node = stack[query, stack_size[query]]
        is_leaf = tree.half[node] == 0
        scan_leaves(query[is_leaf], node[is_leaf])
        query, left_child = query[~is_leaf], tree.half[node[~is_leaf]]
        left_bound = lower_bound(query, left_child)
        right_bound = lower_bound(query, left_child + 1)
        push(
            query,
            left_child + (left_bound <= right_bound),
            np.maximum(left_bound, right_bound),
        )
        push(
            query,
            left_child + (left_bound > right_bound),
            np.minimum(left_bound, right_bound),
        )
    return *np.divmod(top_k, len(sales)), comparisons


def _build_trees(sales: np.ndarray, areas: np.ndarray, cell_mates: int) -> _Cells:
    """Build one k-d tree per area, breadth first. The roots are stored first, sorted by area."""
    order = np.argsort(areas, kind="stable")
    start = np.unique(areas[order], return_index=True)[1]
    end = np.append(start[1:], len(order))
    levels, node_count = [], 0
    while len(start):
        sizes = end - start
        offsets, node_ids = np.cumsum(sizes) - sizes, np.repeat(
            np.arange(len(sizes)), sizes
        )
        positions = np.arange(len(node_ids)) + (start - offsets)[node_ids]
        members = order[positions]
        low, high = (
            ufunc.reduceat(sales[members], offsets)
            for ufunc in (np.minimum, np.maximum)
        )
        should_split = sizes > cell_mates
        node_count = node_count + len(sizes)
        left_child = np.where(
            should_split, node_count + 2 * np.cumsum(should_split) - 2, 0
        )
        levels.append(
            (start, end, low, high, np.minimum.reduceat(members, offsets), left_child)
        )

        split_axis = np.argmax((high - low) * _SIDE_WEIGHTS, axis=1)
        order[positions] = members[
            np.lexsort((sales[members, split_axis[node_ids]], node_ids))
        ]
        edges = np.column_stack([start, start + sizes // 2, end])[should_split]
        start = edges[:, :2].ravel()
        end = edges[:, 1:].ravel()
    return _Cells(order, len(levels), *map(np.concatenate, zip(*levels)))
