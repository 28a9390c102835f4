"""Low-dimensional k-d trees for spatial partitioning and per-task nearest-neighbour search."""

from collections.abc import Callable, Iterator

import numpy as np

LEAF_POINTS = 128


def box_distances(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the squared distance from a point to each bounding box."""
    deltas = np.clip(points, lows, highs) - points
    return np.einsum("...d,...d->...", deltas, deltas)


class RegionPartitioner:
    """Partitions the whole space using the top ``depth`` levels of a tree fitted to a sample."""

    def __init__(self, sample: np.ndarray, depth: int):
        _, self._splits = _split_at_medians(
            sample[: len(sample) >> depth << depth], depth
        )
        self.lows = np.full((1, sample.shape[1]), -np.inf)
        self.highs = -self.lows
        for axes, pivots in self._splits:
            self.lows, self.highs = self.lows.repeat(2, axis=0), self.highs.repeat(
                2, axis=0
            )
            left_children = 2 * np.arange(len(axes))
            self.highs[left_children, axes] = self.lows[left_children + 1, axes] = (
                pivots
            )

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for axes, pivots in self._splits:
            nodes = 2 * nodes + (points[rows, axes[nodes]] >= pivots[nodes])
        return nodes


class KdTree:
    """A balanced in-memory k-d tree with a tight bounding box for each leaf."""

    def __init__(self, points: np.ndarray):
        depth = ((len(points) - 1) // LEAF_POINTS).bit_length()
        # Pad with copies of the last point so all leaves are equal in size. Padding is never returned.
        padded = np.pad(points, ((0, -len(points) % 2**depth), (0, 0)), mode="edge")
        self._members, _ = _split_at_medians(padded, depth)
        self._points, self._is_real = padded[self._members], self._members < len(points)
        self._squares = (self._points**2).sum(axis=2)
        self._lows, self._highs = self._points.min(axis=1), self._points.max(axis=1)

    def nearest_first(
        self,
        query: np.ndarray,
        get_sq_radius: Callable[[], float],
        initial_batch_size: int,
    ) -> Iterator[np.ndarray]:
        """Yield point indices in order of increasing distance, in batches that double in size.

        The search stops at squared distance ``get_sq_radius()``, which may shrink between batches.
        Leaves are visited nearest first, and a point is yielded once no unvisited leaf is closer.
        """
        leaf_distances = box_distances(query, self._lows, self._highs)
        unvisited = np.argsort(leaf_distances)
        pending = np.empty(0, np.int64)
        distances = np.empty(0)
        batch_size, n_leaves = initial_batch_size, 4
        while len(
            unvisited := unvisited[leaf_distances[unvisited] <= get_sq_radius()]
        ) or len(pending):
            leaves = unvisited[:n_leaves]
            unvisited = unvisited[n_leaves:]
            indices, new_distances = self._open(leaves, query)
            pending = np.append(pending, indices)
            distances = np.append(distances, new_distances)

            in_radius = distances <= get_sq_radius()
            is_ready = distances <= (
                leaf_distances[unvisited[0]] if len(unvisited) else np.inf
            )
            ready = np.flatnonzero(in_radius & is_ready)
            deferred = np.flatnonzero(in_radius & ~is_ready)
            ready = ready[np.argsort(distances[ready])]
            queue = pending[ready]
            sorted_distances = distances[ready]
            while n := sorted_distances[:batch_size].searchsorted(
                get_sq_radius(), "right"
            ):
                yield queue[:n]
                queue = queue[n:]
                sorted_distances = sorted_distances[n:]
                batch_size = batch_size + n
            pending = pending[deferred]
            distances = distances[deferred]
            n_leaves *= 4

    def _open(
        self, leaves: np.ndarray, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the points in ``leaves`` and their squared distances to ``query``."""
        products = self._points.take(leaves, axis=0) @ (2 * query)
        distances = self._squares[leaves] - products + query @ query
        is_real = self._is_real[leaves]
        return self._members[leaves][is_real], distances[is_real]


def _split_at_medians(
    points: np.ndarray, depth: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Split each node at the median of its highest-variance axis, for ``depth`` levels.

    Return the point indices in each leaf, and the split axes and pivots of each level.
    """
    indices, splits = np.arange(len(points))[None], []
    for _ in range(depth):
        axes = points[indices].var(axis=1).argmax(axis=1)
        half = indices.shape[1] // 2
        order = np.argpartition(points[indices, axes[:, None]], half, axis=1)
        indices = np.take_along_axis(indices, order, axis=1).reshape(-1, half)
        splits.append((axes, points[indices[1::2, 0], axes]))
    return indices, splits
