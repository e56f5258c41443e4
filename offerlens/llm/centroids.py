"""In-memory routing layer of a vector index: balanced centroids and a nearest-neighbour graph over them."""

from dataclasses import dataclass

import numpy as np

GRAPH_NEIGHBOURS = 16
GRAPH_SHORTCUTS = 4
BISECTION_STEPS = 6
REFINEMENT_STEPS = 4
MAX_MATRIX_CELLS = 2_000_000


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise squared Euclidean distances."""
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ others.T
        + (others**2).sum(axis=1),
        0,
    )


def chunk_rows(points: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    """Split rows into chunks to bound the size of intermediate matrices with ``cells_per_row`` cells per row."""
    chunk_size = max(1, MAX_MATRIX_CELLS // cells_per_row)
    return [
        points[start : start + chunk_size]
        for start in range(0, len(points), chunk_size)
    ]


def fit_balanced_centroids(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids for up to ``k`` similarly sized clusters using recursive bisection and k-means refinement."""
    centroids = np.array(_bisect(points, k, rng))
    for _ in range(REFINEMENT_STEPS):
        labels = np.concatenate(
            [
                squared_distances(chunk, centroids).argmin(axis=1)
                for chunk in chunk_rows(points, k)
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=k)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return np.unique(centroids, axis=0)


def _bisect(points: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    if k == 1:
        return [points.mean(axis=0)]
    axis = rng.normal(size=points.shape[1])
    for _ in range(BISECTION_STEPS):
        low, high = np.split(
            points[np.argsort(points @ axis, kind="stable")],
            [len(points) * (k // 2) // k],
        )
        axis = high.mean(axis=0) - low.mean(axis=0)
    return _bisect(low, k // 2, rng) + _bisect(high, k - k // 2, rng)


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbour graph over centroids, with a few random cycles added to keep it connected."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, rng: np.random.Generator) -> "CentroidGraph":
        """Build the graph from nearest-neighbour edges and random shortcuts."""
        n = len(centroids)
        neighbours = [
            np.argsort(squared_distances(chunk, centroids))[
                :, 1 : GRAPH_NEIGHBOURS + 1
            ].copy()
            for chunk in chunk_rows(centroids, n)
        ]
        cycles = [rng.permutation(n) for _ in range(GRAPH_SHORTCUTS)]
        shortcuts = [np.roll(cycle, 1)[np.argsort(cycle)] for cycle in cycles]
        edges = np.sort(np.column_stack([np.concatenate(neighbours), *shortcuts]))
        # Replace duplicate edges with self-loops, which the search never follows.
        edges[:, 1:] = np.where(
            edges[:, 1:] == edges[:, :-1], np.arange(n)[:, None], edges[:, 1:]
        )
        return cls(centroids, edges)

    def nearest(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and squared distances of each point's ``beam_width`` approximate nearest centroids."""
        beam_width = min(beam_width, len(self.centroids))
        cells_per_row = max(len(self.centroids), self.edges.shape[1] * points.shape[1])
        indices, distances = zip(
            *(
                self._walk(chunk, beam_width)
                for chunk in chunk_rows(points, cells_per_row)
            )
        )
        return np.concatenate(indices), np.concatenate(distances)

    def _walk(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized beam search. Each step expands the nearest unexpanded centroid in every point's beam."""
        beam = np.zeros((len(points), beam_width), np.int64)
        distances = np.full((len(points), beam_width), np.inf)
        unexpanded = np.zeros(beam.shape, bool)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        active = np.arange(len(points))
        candidates = np.zeros((len(points), 1), np.int64)
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            diffs = (
                points[active[np.nonzero(is_new)[0]]]
                - self.centroids[candidates[is_new]]
            )
            candidate_distances = np.full(candidates.shape, np.inf)
            candidate_distances[is_new] = np.einsum("ij,ij->i", diffs, diffs)

            top_k = np.argsort(
                np.hstack([distances[active], candidate_distances]), kind="stable"
            )[:, :beam_width]
            for state, new_values in (
                (beam, candidates),
                (distances, candidate_distances),
                (unexpanded, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new_values]), top_k, axis=1
                )
            active = active[unexpanded[active].any(axis=1)]
            to_expand = unexpanded[active].argmax(axis=1)
            unexpanded[active, to_expand] = False
            candidates = self.edges[beam[active, to_expand]]
        return beam, distances
