"""Query-aware collision counting (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015) on one shard.

The shard's vectors are sorted along each random projection. A vector collides with a query in a projection if it
falls in the window centred on the projected query. Widening the windows replaces rehashing with a larger radius
(virtual rehashing), and only vectors that reach the collision threshold are scored against the query.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

# Windows grow by whole pages of a sorted array. With 256 pages, a vector's page index fits in one byte.
PAGES = 256
SPHERE_DIAMETER = 2.0
MIN_RADIUS = 1e-4


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters. A true neighbour is missed with probability at most ``miss_rate``, regardless of the data.

    More ``projections`` prune more vectors before scoring. A window extends ``half_width`` radii to either side of
    the query, and the radius grows by at most a factor of ``growth`` per iteration.
    """

    projections: int = 128
    half_width: float = 1.5
    growth: float = 1.25
    miss_rate: float = 0.08
    seed: int = 0

    @cached_property
    def threshold(self) -> int:
        """The highest collision count that a vector within the radius reaches with probability 1 - ``miss_rate``."""
        trials = self.projections
        p = math.erf(self.half_width / math.sqrt(2))
        pmf = (
            math.comb(trials, hits) * p**hits * (1 - p) ** (trials - hits)
            for hits in range(trials + 1)
        )
        return next(
            hits for hits, cdf in enumerate(accumulate(pmf)) if cdf > self.miss_rate
        )


def _lift_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    """Lift points in the unit ball onto the sphere one dimension up, where closer means a larger inner product."""
    return np.column_stack(
        [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
    )


class LshIndex:
    """An index over sorted random projections of ``vectors``. ``ids`` must be in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LshConfig):
        self._ids = ids
        self._vectors = vectors
        self._scheme = config
        self._points = _lift_to_unit_sphere(
            vectors / np.hypot.reduce(vectors, axis=1, initial=0).max()
        )
        self._directions = np.random.default_rng(config.seed).normal(
            size=(config.projections, self._points.shape[1])
        )
        projected = self._directions @ self._points.T
        order = np.argsort(projected, axis=1)
        page_size = math.ceil(len(ids) / PAGES)
        self._page_starts = np.take_along_axis(
            projected, order[:, page_size::page_size], axis=1
        )
        self._pages = np.empty(projected.shape, np.uint8)
        np.put_along_axis(self._pages, order, np.arange(len(ids)) // page_size, axis=1)
        self.verified = 0

    def _collisions(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """For each query point and vector, count the projections in which the vector falls in the query's window."""
        centres = self._directions @ points.T
        half_widths = self._scheme.half_width * radii
        counts = np.zeros(
            (len(points), len(self._ids)), np.min_scalar_type(self._scheme.projections)
        )
        for pages, page_starts, centre in zip(self._pages, self._page_starts, centres):
            first_page = page_starts.searchsorted(centre - half_widths, "left").astype(
                np.uint8
            )[:, None]
            last_page = page_starts.searchsorted(centre + half_widths, "right").astype(
                np.uint8
            )[:, None]
            # Pages before first_page wrap around to large uint8 values, so one comparison checks both bounds.
            counts += (pages - first_page <= last_page - first_page).view(np.uint8)
        return counts

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the ids and inner products of the top ``k`` vectors found for each query, excluding its own id.

        A query terminates once ``k`` verified vectors lie within its radius, or the radius spans the whole sphere.
        """
        points = _lift_to_unit_sphere(
            queries / np.hypot.reduce(queries, axis=1, initial=0, keepdims=True)
        )
        rms_distances = np.sqrt(
            np.maximum(2 - 2 * points @ self._points.mean(axis=0), 0)
        )
        radii = np.maximum(rms_distances / 2, MIN_RADIUS)
        unvisited = query_ids[:, None] != self._ids
        top_k = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        is_active = np.ones(len(queries), bool)
        while is_active.any():
            for i, counts in zip(
                np.flatnonzero(is_active),
                self._collisions(points[is_active], radii[is_active]),
            ):
                is_full_scan = radii[i] >= SPHERE_DIAMETER
                candidates = np.flatnonzero(
                    unvisited[i]
                    & (counts >= (0 if is_full_scan else self._scheme.threshold))
                )
                unvisited[i, candidates] = False
                rows, _ = top_k[i] = self._verify(queries[i], candidates, *top_k[i], k)
                kth_distance = (
                    np.linalg.norm(self._points[rows[-1]] - points[i])
                    if len(rows) == k
                    else math.inf
                )
                is_active[i] = kth_distance > radii[i] and not is_full_scan
                radii[i] = min(radii[i] * self._scheme.growth, kth_distance)
        return [(self._ids[rows], scores) for rows, scores in top_k]

    def _verify(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score ``candidates`` and merge them into the current top k. Row-wise sums give equal vectors equal scores."""
        self.verified += len(candidates)
        rows = np.append(rows, candidates)
        scores = np.append(scores, (self._vectors[candidates] * query).sum(axis=1))
        order = np.lexsort((rows, -scores))[:k]
        return rows[order], scores[order]
