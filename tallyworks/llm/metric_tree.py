"""An M-tree over one shard of integer vectors, with best-first search (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so each vector is augmented with an extra coordinate that places it on a
sphere around the origin, and queries get a zero in that coordinate. The closer an augmented vector is to the
query, the larger their inner product. Distances only guide and prune the search; scores are exact integers.
A bound that overflows a double prunes nothing, so vectors may have any finite magnitude.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

PAGE_ENTRIES = 64
# Bounds are widened by this fraction of the largest distance, which far exceeds any rounding error.
_SLACK = 1e-6
# An inner product is exact in double precision if the product of the two norms is below this.
_EXACT_PRODUCT = 2.0**52

# A match is (tier, bitwise complement of the score, id), so the best match sorts first. The tiers are:
ABOVE_A_LONG, FITS, BELOW_A_LONG, NO_MATCH = range(4)


class Page(NamedTuple):
    """A tree node. Each entry has a vector, its distance to the page's routing vector and a covering radius.

    In a leaf, `targets` are vector ids and the radii are zero. In an internal node, they are child page numbers.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)


def _split_into_clusters(
    points: np.ndarray, members: np.ndarray, count: int
) -> Iterator[np.ndarray]:
    """Split members into `count` balanced clusters, recursively bisecting by distance to two far-apart members."""
    if count == 1:
        yield members
        return
    member_points = points[members]
    seed_distances = _distances(
        member_points,
        member_points[_distances(member_points, member_points[0]).argmax()],
    )
    order = members[
        np.argsort(
            seed_distances
            - _distances(member_points, member_points[seed_distances.argmax()]),
            kind="stable",
        )
    ]
    split_index = len(members) * (count // 2) // count
    yield from _split_into_clusters(points, order[:split_index], count // 2)
    yield from _split_into_clusters(points, order[split_index:], count - count // 2)


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> tuple[list[Page], float]:
    """Bulk-load a tree. Return its pages, with the root last, and the radius of its sphere."""
    squared_norms = np.square(vectors.astype(float)).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages = []

    def add_page(members: np.ndarray, routing_index: int) -> int:
        is_leaf = len(members) <= PAGE_ENTRIES
        entries, targets, radii = members, ids[members], np.zeros(len(members))
        if not is_leaf:
            capacity = PAGE_ENTRIES
            while capacity * PAGE_ENTRIES < len(members):
                capacity *= PAGE_ENTRIES
            groups = list(
                _split_into_clusters(
                    points, members, math.ceil(len(members) / capacity)
                )
            )
            entries = [
                group[_distances(points[group], points[group].mean(axis=0)).argmin()]
                for group in groups
            ]
            targets = np.array(
                [add_page(group, entry) for group, entry in zip(groups, entries)]
            )
            radii = np.array(
                [
                    _distances(points[group], points[entry]).max()
                    for group, entry in zip(groups, entries)
                ]
            )
        pages.append(
            Page(
                is_leaf,
                targets,
                vectors[entries],
                _distances(points[entries], points[routing_index]),
                radii,
            )
        )
        return len(pages) - 1

    add_page(np.arange(len(ids)), 0)
    return pages, math.sqrt(squared_norms.max())


def select_farthest_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` pivots by farthest-first traversal of the sample, starting from the origin.

    Vectors that belong to no cluster are assigned to the origin, which keeps the other pivots' radii small.
    """
    points = np.pad(sample, ((1, 0), (0, 0)))
    selected = [0]
    min_distances = _distances(points, points[0])
    while len(selected) < count and min_distances.max() > 0:
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _distances(points, points[selected[-1]])
        )
    return points[selected]


def find_nearest_pivots(
    pivots: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest pivot and the distance to it."""
    pivots = pivots.astype(float)
    nearest = (
        np.square(pivots).sum(axis=1) - 2 * vectors.astype(float) @ pivots.T
    ).argmin(axis=1)
    return nearest, _distances(vectors, pivots[nearest])


def inner_product_upper_bounds(
    pivots: np.ndarray, radii: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """For each query and pivot, bound the query's inner product with any vector within the pivot's radius."""
    padded_radii = radii + _SLACK * (radii + np.linalg.norm(pivots, axis=1))
    return queries.astype(float) @ pivots.T + np.outer(
        np.linalg.norm(queries, axis=1), padded_radii
    )


def _exact_large_score(query: np.ndarray, vector: np.ndarray) -> tuple[int, int]:
    """Return the tier and complemented score of an inner product too large to be exact in double precision."""
    score = sum(int(a) * int(b) for a, b in zip(query.tolist(), vector.tolist()))
    return (
        (ABOVE_A_LONG, 0)
        if score >= 1 << 63
        else (BELOW_A_LONG, 0) if score < -(1 << 63) else (FITS, ~score)
    )


def score_thresholds(matches: np.ndarray) -> np.ndarray:
    """Return the minimum score a candidate needs to compete with each match."""
    return np.choose(matches[:, 0], [2.0**63, ~matches[:, 1], -np.inf, -np.inf])


def _ranks_before(matches: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return whether each match sorts lexicographically before the corresponding row of `others`."""
    return (matches < others)[
        np.arange(len(matches)), (matches != others).argmax(axis=1)
    ]


class BlockSearch:
    """Top-`k` search for a block of queries, accumulating results across successive trees.

    Only matches that rank before a query's cutoff in `floors` are kept. `n_products` counts the inner products computed.
    """

    def __init__(
        self,
        queries: np.ndarray,
        k: int,
        floors: np.ndarray,
        skipped_ids: np.ndarray | None = None,
    ):
        self._queries = queries
        self._floors = floors
        self._skipped_ids = skipped_ids
        self._points = queries.astype(float)
        self._lengths = np.linalg.norm(self._points, axis=1)
        self._best = floors[:, None].repeat(k, axis=1)
        self.to_beat = score_thresholds(floors)
        self.n_products = 0

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, the 1-based rank and the match itself for each match found so far."""
        rows, ranks = (self._best != self._floors[:, None]).any(axis=2).nonzero()
        return rows, ranks + 1, self._best[rows, ranks]

    def run(self, pages: Sequence[Page], sphere: float, rows: np.ndarray) -> None:
        """Search one tree for the queries whose indices are in `rows`.

        Each query has its own frontier of pages and visits the nearest first, doubling the number in each
        iteration. Each page is scored against all the queries that selected it in one matrix multiplication.
        """
        frontier = np.zeros((len(rows), len(pages)), bool)
        lower_bounds = np.zeros(frontier.shape)
        routing_distances = np.full(frontier.shape, np.nan)
        frontier[:, -1], iteration = True, 0
        squared_norm_sums = self._lengths[rows] ** 2 + np.square(sphere)
        slack = _SLACK * (self._lengths[rows] + sphere)

        def scores_to_distances(
            active: np.ndarray | slice, scores: np.ndarray
        ) -> np.ndarray:
            return np.sqrt(
                np.maximum(squared_norm_sums[active, None] - 2 * scores, 0.0)
            )

        def search_radius(active: np.ndarray | slice) -> np.ndarray:
            return (
                scores_to_distances(active, self.to_beat[rows[active], None])
                + slack[active, None]
            )

        def visit(page_no: int, active: np.ndarray) -> None:
            page = pages[page_no]
            # Prune entries with the triangle inequality, using only precomputed distances.
            in_range = ~(
                np.abs(page.parent_distances - routing_distances[active, page_no, None])
                - page.radii
                > search_radius(active)
            )
            active = active[in_range.any(axis=1)]
            entries = np.flatnonzero(in_range.any(axis=0))
            scores = self._points[rows[active], : page.vectors.shape[1]] @ page.vectors[
                entries
            ].T.astype(float)
            self.n_products += scores.size
            if page.is_leaf:
                self._offer(
                    rows[active], page.targets[entries], page.vectors[entries], scores
                )
            else:
                children = np.ix_(active, page.targets[entries])
                frontier[children], routing_distances[children] = (
                    True,
                    scores_to_distances(active, scores),
                )
                lower_bounds[children] = (
                    routing_distances[children] - page.radii[entries]
                )

        while (
            frontier := frontier & ~(lower_bounds > search_radius(slice(None)))
        ).any():
            kth = min((1 << iteration) - 1, len(pages) - 1)
            selected = frontier & ~(
                lower_bounds
                > np.partition(np.where(frontier, lower_bounds, np.inf), kth)[
                    :, kth, None
                ]
            )
            frontier, iteration = frontier & ~selected, iteration + 1
            for page_no in np.flatnonzero(selected.any(axis=0)):
                visit(page_no, np.flatnonzero(selected[:, page_no]))

    def _offer(
        self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, scores: np.ndarray
    ) -> None:
        """Compute exact scores for the candidate pairs, and merge those that qualify into each query's top k."""
        norm_products = np.outer(self._lengths[rows], np.linalg.norm(vectors, axis=1))
        is_candidate = ~(scores + _SLACK * norm_products < self.to_beat[rows, None])
        if self._skipped_ids is not None:
            is_candidate &= ids != self._skipped_ids[rows, None]
        (active, entries), is_exact = (
            is_candidate.nonzero(),
            norm_products[is_candidate] < _EXACT_PRODUCT,
        )
        query_rows = rows[active]
        exact_scores = np.where(is_exact, scores[is_candidate], 0).astype(np.int64)
        candidates = np.column_stack(
            [np.full(len(query_rows), FITS), ~exact_scores, ids[entries]]
        )
        for pair in np.flatnonzero(~is_exact):
            candidates[pair, :2] = _exact_large_score(
                self._queries[query_rows[pair]], vectors[entries[pair]]
            )
        if not (
            qualifies := _ranks_before(candidates, self._best[query_rows, -1])
        ).any():
            return
        (updated_rows, counts), k = (
            np.unique(query_rows[qualifies], return_counts=True),
            self._best.shape[1],
        )
        merged = np.concatenate(
            [self._best[updated_rows].reshape(-1, 3), candidates[qualifies]]
        )
        order = np.lexsort(
            [
                *merged.T[::-1],
                np.concatenate([updated_rows.repeat(k), query_rows[qualifies]]),
            ]
        )
        self._best[updated_rows] = merged[
            order[(np.cumsum(counts + k) - counts - k)[:, None] + np.arange(k)]
        ]
        self.to_beat[updated_rows] = score_thresholds(self._best[updated_rows, -1])
