"""The in-memory part of the vector index: balanced centroids and their proximity graph.

All vectors are L2-normalised. Distances are cosine distances (1 - cosine similarity), equal to
half the squared Euclidean distance.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_BRANCHING_FACTOR = 16
_ITERATIONS = 12
_REFINEMENT_STEPS = 3
_GRAPH_DEGREE = 24
_MAX_CELLS_PER_BLOCK = 1 << 22


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length without overflow. Zero rows stay zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(
        np.nextafter(0, 1)
    )
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True)).clip(1)


def get_block_slices(num_rows: int, cells_per_row: int) -> list[slice]:
    """Return row slices that limit intermediate arrays to a few tens of megabytes."""
    step = max(1, _MAX_CELLS_PER_BLOCK // max(1, cells_per_row))
    return [slice(start, start + step) for start in range(0, num_rows, step)]


def fit_balanced_centroids(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to `k` centroids of similarly sized clusters, ordered so related ones are adjacent.

    Splits the vectors using hierarchical k-means with a cluster-size penalty, then refines the
    centroids with a few standard k-means iterations.
    """
    centroids = _split(vectors, k, rng)
    for _ in range(_REFINEMENT_STEPS):
        sums = 1e-9 * centroids
        for block in get_block_slices(len(vectors), len(centroids)):
            np.add.at(
                sums, (vectors[block] @ centroids.T).argmax(axis=1), vectors[block]
            )
        centroids = l2_normalise(sums)
    return centroids


def _split(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    if k <= 1 or (vectors == vectors[0]).all():
        total = vectors.sum(axis=0, keepdims=True)
        return l2_normalise(total if total.any() else vectors[:1])
    num_branches = min(k, _BRANCHING_FACTOR, len(vectors))
    centres = rng.choice(vectors, num_branches, replace=False)
    penalties = np.zeros(num_branches)
    for _ in range(_ITERATIONS):
        similarities = vectors @ centres.T
        labels = (similarities - penalties).argmax(axis=1)
        membership = labels == np.arange(num_branches)[:, None]
        centres = l2_normalise(membership @ vectors + 1e-9 * centres)
        penalties += (
            0.1 * similarities.std() * (membership.mean(axis=1) * num_branches - 1)
        )
    if (labels == labels[0]).all():
        labels = (vectors != vectors[0]).any(axis=1).astype(int)
        labels[np.argsort(vectors @ vectors[0])[: len(vectors) // 2]] = 2
    clusters = [vectors[labels == label] for label in np.unique(labels)]
    ends = (
        np.cumsum([0, *map(len, clusters)]) * max(0, k - len(clusters)) // len(vectors)
    )
    centroid_counts = np.diff(ends) + 1
    return np.vstack([_split(*args, rng) for args in zip(clusters, centroid_counts)])[
        :k
    ]


@dataclass(frozen=True)
class CentroidGraph:
    """Proximity graph linking each centroid to diverse near neighbours and to the next by index."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> Self:
        """Build the graph. Linking each centroid to its successor makes all of them reachable."""
        links = []
        for block in get_block_slices(
            len(centroids), len(centroids) + 2 * _GRAPH_DEGREE * centroids.shape[1]
        ):
            nearest, distances = _find_nearest_centroids(
                centroids[block], centroids, 2 * _GRAPH_DEGREE + 1
            )
            nearest = nearest[:, 1:]
            distances = distances[:, 1:]
            diverse_first = np.argsort(
                ~_prune_neighbours(centroids[nearest], distances), kind="stable"
            )
            links.append(
                np.take_along_axis(nearest, diverse_first[:, :_GRAPH_DEGREE], axis=1)
            )
        successors = np.roll(np.arange(len(centroids)), -1)
        return cls(centroids, np.column_stack([np.vstack(links), successors]))

    def homes(self, vectors: np.ndarray, replicas: int, ratio: float) -> np.ndarray:
        """Assign each vector to posting lists, nearest first, with -1 for unused replicas.

        Boundary vectors are replicated to centroids within `ratio` times their minimum distance,
        skipping any centroid that is closer to an already selected one than to the vector.
        """
        assignments, num_candidates = [], 2 * replicas
        for block in get_block_slices(
            len(vectors), len(self.centroids) + num_candidates * vectors.shape[1]
        ):
            nearest, distances = _find_nearest_centroids(
                vectors[block], self.centroids, num_candidates
            )
            selected = _prune_neighbours(self.centroids[nearest], distances)
            selected &= distances <= ratio * distances[:, :1]
            selected_first = np.argsort(~selected, kind="stable")[:, :replicas]
            assignments.append(
                np.take_along_axis(
                    np.where(selected, nearest, -1), selected_first, axis=1
                )
            )
        return np.vstack(assignments)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Find each query's `width` nearest centroids and their distances by best-first search."""
        num_centroids = len(self.centroids)
        active = np.arange(len(queries))
        width = min(width, num_centroids)
        beam = np.tile(np.arange(width) * num_centroids // width, (len(queries), 1))
        distances = (1 - queries @ self.centroids[beam[0]].T).clip(0)
        seen, expanded = (
            np.zeros((len(queries), num_centroids), bool) for _ in range(2)
        )
        seen[:, beam[0]] = True
        while len(active):
            row_index = active[:, None]
            frontier_distances = np.where(
                expanded[row_index, beam[active]], np.inf, distances[active]
            )
            current = beam[active, frontier_distances.argmin(axis=1)]
            expanded[active, current] = True
            neighbours = np.sort(self.links[current])
            is_new = ~seen[row_index, neighbours] & (
                np.diff(neighbours, prepend=-1) > 0
            )
            seen[row_index, neighbours] = True
            neighbour_distances = (
                1 - np.einsum("qd,qld->ql", queries[active], self.centroids[neighbours])
            ).clip(0)
            merged_distances = np.hstack(
                [distances[active], np.where(is_new, neighbour_distances, np.inf)]
            )
            best = np.argsort(merged_distances, kind="stable")[:, :width]
            beam[active] = np.take_along_axis(
                np.hstack([beam[active], neighbours]), best, axis=1
            )
            distances[active] = np.take_along_axis(merged_distances, best, axis=1)
            active = active[~expanded[row_index, beam[active]].all(axis=1)]
        return beam, distances


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each vector's `k` nearest centroids, nearest first."""
    distances = (1 - vectors @ centroids.T).clip(0)
    k = min(k, len(centroids))
    nearest = np.argpartition(distances, k - 1)[:, :k]
    nearest = np.take_along_axis(
        nearest, np.argsort(np.take_along_axis(distances, nearest, axis=1)), axis=1
    )
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def _prune_neighbours(candidates: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Return a mask of the candidates to keep under the relative-neighbourhood rule.

    A candidate is pruned if it is closer to a previously kept candidate than to the query vector.
    """
    pairwise_distances = 1 - candidates @ candidates.transpose(0, 2, 1)
    keep_mask = np.ones(distances.shape, bool)
    for i in range(1, keep_mask.shape[1]):
        is_occluded = pairwise_distances[:, i, :i] < distances[:, i, None]
        keep_mask[:, i] = ~(is_occluded & keep_mask[:, :i]).any(axis=1)
    return keep_mask
