"""A random-projection spill forest that maps similar unit vectors to shared leaves.

Each node splits along a random direction at the median of the sample that reaches it. A vector
within a margin of the split spills into both children. Directions are selected from a shared pool
by node hash, so only the fitted splits need to be stored, regardless of tree depth.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil, log

import numpy as np

from roadpulse.llm.batches import iter_key_slices
from roadpulse.llm.texts import mix64

_NUM_DIRECTIONS = 512
_MIN_SAMPLE_SIZE = 32
_TRIAL_PAIRS = 8192
_MIN_GROWTH_FACTOR = 1.1

# Spill margin in standard deviations, and the typical fraction of a node's vectors within it.
_MARGIN, _SPILLED = 0.125, 0.1


@dataclass(frozen=True)
class _Splits:
    """Medians and margins for the sorted, fitted `nodes`, with per-direction defaults."""

    nodes: np.ndarray
    by_node: np.ndarray
    by_direction: np.ndarray

    def of(self, nodes: np.ndarray) -> np.ndarray:
        splits = self.by_direction[_direction_index(nodes)]
        if len(self.nodes):
            indices = self.nodes.searchsorted(nodes).clip(max=len(self.nodes) - 1)
            is_fitted = self.nodes[indices] == nodes
            splits[is_fitted] = self.by_node[indices[is_fitted]]
        return splits


@dataclass
class ProjectionForest:
    """A spill forest with a separate set of at least `trees` trees per vector dimension.

    Unfitted trees split at the origin.
    """

    trees: int
    depth: int
    seed: int = 0
    _splits: dict[int, _Splits] = field(default_factory=dict)
    _grown: dict[int, int] = field(default_factory=dict)

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        leaf_size: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> "ProjectionForest":
        """Create a forest sized for `leaf_size` and `recall`, assuming splits at the origin.

        Fitted splits can separate many more pairs right at `threshold`; `grow` compensates.
        """
        depth = max(0, ceil(log(max(num_vectors, 1) / leaf_size, 2 / (1 + _SPILLED))))
        left, noise = np.random.default_rng(0).standard_normal((2, 100_000))
        right = threshold * left + (1 - threshold**2) ** 0.5 * noise
        separation_rate = 2 * np.mean((left > _MARGIN) & (right < -_MARGIN))
        miss_rate = 1 - (1 - separation_rate) ** depth
        return cls(
            ceil(log(1 - recall) / log(miss_rate)) if miss_rate else 1, depth, seed
        )

    @property
    def most_trees(self) -> int:
        return max(self._grown.values(), default=self.trees)

    def grow(self, sample: np.ndarray, threshold: float, recall: float) -> None:
        """Fit the forest, adding trees until it achieves `recall` on trial pairs at `threshold`.

        Vectors with a common direction are tightly clustered, so a median split separates a pair
        at the threshold far more often than it would for uniformly distributed vectors.
        """
        dim = sample.shape[1]
        self.fit(sample, threshold)
        if dim not in self._splits:
            return
        while (measured := self._trial_recall(sample, threshold)) < recall:
            growth = (
                max(log(1 - recall) / log(1 - measured), _MIN_GROWTH_FACTOR)
                if measured
                else 2
            )
            self._grown[dim] = ceil(growth * self._grown.get(dim, self.trees))
            self.fit(sample, threshold)

    def fit(self, sample: np.ndarray, threshold: float) -> None:
        """Fit the splits for one vector dimension from a sample of unit vectors.

        Near-duplicates are removed first. Otherwise every median would fall inside a large
        duplicate cluster, and the whole cluster would spill at each level.
        """
        sample = _deduplicate_sample(sample, threshold)
        if len(sample) < _MIN_SAMPLE_SIZE:
            return
        projected = self._project(sample)
        defaults = _median_and_margin(projected).T
        fitted_splits: dict[int, np.ndarray] = {}
        rows, nodes = self._roots(sample)
        for _ in range(self.depth):
            order = np.argsort(nodes, kind="stable")
            rows, nodes = rows[order], nodes[order]
            values = projected[rows, _direction_index(nodes)]
            is_fitted = np.zeros(len(nodes), bool)
            for group in iter_key_slices(nodes):
                if group.stop - group.start >= _MIN_SAMPLE_SIZE:
                    fitted_splits[int(nodes[group.start])] = _median_and_margin(
                        values[group]
                    )
                    is_fitted[group] = True
            fitted_nodes = sorted(fitted_splits)
            by_node = np.array([fitted_splits[node] for node in fitted_nodes])
            splits = _Splits(np.array(fitted_nodes, np.uint64), by_node, defaults)
            self._splits[sample.shape[1]] = splits
            rows, nodes = _descend(projected, rows[is_fitted], nodes[is_fitted], splits)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign unit vectors to leaves, returning row indices and leaf ids sorted by both."""
        dim = vectors.shape[1]
        origin_splits = np.tile([0, _MARGIN / dim**0.5], (_NUM_DIRECTIONS, 1))
        splits = self._splits.get(dim) or _Splits(
            np.empty(0), np.empty(0), origin_splits
        )
        projected = self._project(vectors)
        rows, nodes = self._roots(vectors)
        for _ in range(self.depth):
            rows, nodes = _descend(projected, rows, nodes, splits)
        leaf_ids = nodes.view(np.int64)
        order = np.lexsort([leaf_ids, rows])
        return rows[order], leaf_ids[order]

    def _trial_recall(self, sample: np.ndarray, threshold: float) -> float:
        """Estimate recall as the fraction of the sample's trial pairs that share a leaf."""
        sample = _deduplicate_sample(sample, threshold)
        projected = self._project(sample)
        splits = self._splits[sample.shape[1]]
        recalls = []
        for neighbours in map(
            self._project, _generate_trial_neighbours(sample, threshold)
        ):
            rows, nodes = self._roots(sample)
            for _ in range(self.depth):
                masks = _compute_child_masks(projected, rows, nodes, splits)
                rows, nodes = _route_to_children(
                    rows,
                    nodes,
                    masks & _compute_child_masks(neighbours, rows, nodes, splits),
                )
            recalls.append(len(np.unique(rows)) / len(sample))
        return float(np.mean(recalls))

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        directions = rng.standard_normal((vectors.shape[1], _NUM_DIRECTIONS))
        return vectors @ (directions / np.linalg.norm(directions, axis=0))

    def _roots(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        num_vectors, dim = vectors.shape
        num_trees = self._grown.get(dim, self.trees)
        roots = mix64(np.arange(num_trees, dtype=np.uint64) + np.uint64(dim << 32))
        return np.repeat(np.arange(num_vectors), num_trees), np.tile(roots, num_vectors)


def _deduplicate_sample(sample: np.ndarray, threshold: float) -> np.ndarray:
    return sample[~np.tril(sample @ sample.T >= threshold, -1).any(axis=1)]


def _generate_trial_neighbours(
    sample: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield batches of synthetic neighbours, one per vector, at cosine similarity `threshold`.

    Each vector is rotated towards one of its nearest neighbours to stay within the data
    distribution. A random rotation would move it to regions where splits separate fewer pairs.
    """
    cosines = sample @ sample.T
    np.fill_diagonal(cosines, -np.inf)
    num_batches = min(ceil(_TRIAL_PAIRS / len(sample)), len(sample) - 1)
    for nearest in np.argsort(-cosines)[:, :num_batches].T:
        orthogonal = (
            sample[nearest] - sample * cosines[np.arange(len(sample)), nearest, None]
        )
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-12)
        yield threshold * sample + (1 - threshold**2) ** 0.5 * orthogonal


def _direction_index(nodes: np.ndarray) -> np.ndarray:
    return (nodes % np.uint64(_NUM_DIRECTIONS)).astype(np.intp)


def _median_and_margin(values: np.ndarray) -> np.ndarray:
    return np.array([np.median(values, axis=0), _MARGIN * values.std(axis=0)])


def _descend(
    projected: np.ndarray, rows: np.ndarray, nodes: np.ndarray, splits: _Splits
) -> tuple[np.ndarray, np.ndarray]:
    return _route_to_children(
        rows, nodes, _compute_child_masks(projected, rows, nodes, splits)
    )


def _compute_child_masks(
    projected: np.ndarray, rows: np.ndarray, nodes: np.ndarray, splits: _Splits
) -> np.ndarray:
    """Return boolean masks for the rows routed to their node's low and high children."""
    medians, margins = splits.of(nodes).T
    offsets = projected[rows, _direction_index(nodes)] - medians
    return np.array([offsets <= margins, offsets > -margins])


def _route_to_children(
    rows: np.ndarray, nodes: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    low_mask, high_mask = masks
    children = np.concatenate(
        [nodes[low_mask] + np.uint64(1), nodes[high_mask] + np.uint64(2)]
    )
    return np.concatenate([rows[low_mask], rows[high_mask]]), mix64(children)
