"""Learned partitions of a vector space (Dong, Indyk, Razenshteyn and Wagner, ICLR 2020).

The k-NN graph of a bounded sample is split into balanced partitions with a small edge cut. A softmax *placement*
classifier learns these partitions and assigns rows to them. A *routing* classifier then learns which partitions hold
a query's top inner-product neighbors. The two differ when norms vary, since high-norm vectors match queries far from
their own direction.

One sample supports only a few hundred partitions, so the top-level ones serve as *regions*, each of which can be
subdivided the same way from its own sample. A partition's probability is P(region) * P(partition | region).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, floor

import numpy as np

from starblend.llm.texts import lengths_to_offsets

GRAPH_NEIGHBORS = 10
# Maximum relative deviation of a partition's size from the mean.
IMBALANCE = 0.1
PROPAGATION_ROUNDS = 40
TRAINING_STEPS = 150
# Maximum number of inner products held in memory at once.
BLOCK_CELLS = 1 << 21

_PLACING, _ROUTING = 0, 1


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit L2 norm."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _with_bias(points: np.ndarray) -> np.ndarray:
    return np.column_stack([points, np.ones(len(points), np.float32)])


@dataclass(frozen=True)
class Router:
    """Two-level linear classifiers that map unit vectors to regions, then to partitions within each region.

    Each weight array stacks the placement and routing weights, with one column per class and biases in the last row.
    `offsets` delimits each region's columns in `partitions`.
    """

    regions: np.ndarray
    partitions: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, region_weights: np.ndarray, partition_weights: Sequence[np.ndarray]
    ) -> "Router":
        """Build a router from the region classifiers and each region's partition classifiers."""
        return cls(
            region_weights,
            np.dstack(partition_weights),
            lengths_to_offsets([w.shape[2] for w in partition_weights]),
        )

    @property
    def width(self) -> int:
        """The vector dimension."""
        return self.regions.shape[1] - 1

    @property
    def n_partitions(self) -> int:
        """The total number of partitions across all regions."""
        return int(self.offsets[-1])

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable partition of its most probable region."""
        features = _with_bias(normalize_vectors(vectors))
        region_ids = (features @ self.regions[_PLACING]).argmax(axis=1)
        partition_ids = self.offsets[region_ids]
        for region in np.unique(region_ids):
            in_region, (start, end) = (
                region_ids == region,
                self.offsets[region : region + 2],
            )
            partition_ids[in_region] += (
                features[in_region] @ self.partitions[_PLACING, :, start:end]
            ).argmax(axis=1)
        return partition_ids

    def rankings(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield all partition ids for each vector, ordered by descending routing probability."""
        region_starts = self.offsets[:-1]
        counts = np.diff(self.offsets)
        batch_size = max(1, BLOCK_CELLS // self.n_partitions)
        for start in range(0, len(vectors), batch_size):
            features = _with_bias(
                normalize_vectors(vectors[start : start + batch_size])
            )
            logits = features @ self.partitions[_ROUTING]
            region_scores = features @ self.regions[_ROUTING] - np.logaddexp.reduceat(
                logits, region_starts, axis=1
            )
            yield from np.argsort(
                -(logits + np.repeat(region_scores, counts, axis=1)),
                axis=1,
                kind="stable",
            )


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's top `k` neighbors by inner product, excluding the point itself."""
    neighbors = []
    batch_size = max(1, BLOCK_CELLS // len(points))
    for start in range(0, len(points), batch_size):
        scores = points[start : start + batch_size] @ points.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        neighbors.append(np.argpartition(scores, -k, axis=1)[:, -k:].copy())
    return np.concatenate(neighbors)


def _bisect(points: np.ndarray, n_parts: int) -> np.ndarray:
    """Build equal-sized initial partitions by recursive bisection on the first principal component."""
    labels = np.zeros(len(points), int)
    if n_parts > 1:
        centered = points - points.mean(axis=0)
        axis = points[0]
        for _ in range(10):
            axis = centered.T @ (centered @ axis)
            axis /= np.linalg.norm(axis) or 1
        low, high = np.split(
            np.argsort(centered @ axis, kind="stable"),
            [len(points) * (n_parts // 2) // n_parts],
        )
        labels[low] = _bisect(points[low], n_parts // 2)
        labels[high] = _bisect(points[high], n_parts - n_parts // 2) + n_parts // 2
    return labels


def rank_within_group(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its group, in input order."""
    order = np.argsort(groups, kind="stable")
    ranks = np.empty(len(groups), int)
    ranks[order] = np.arange(len(groups)) - np.searchsorted(
        groups[order], groups[order]
    )
    return ranks


def _count_votes(
    point_ids: np.ndarray, labels: np.ndarray, n_points: int, n_parts: int
) -> np.ndarray:
    return np.bincount(
        point_ids * n_parts + labels, minlength=n_points * n_parts
    ).reshape(n_points, n_parts)


def partition_graph(
    points: np.ndarray, graph: np.ndarray, n_parts: int, seed: int
) -> np.ndarray:
    """Partition the graph by balanced label propagation.

    Each point moves to the partition it has the most edges to, subject to size limits on both partitions.
    """
    labels = _bisect(points, n_parts)
    rng = np.random.default_rng(seed)
    point_ids = np.arange(len(points))
    sources = np.repeat(point_ids, graph.shape[1])
    edge_src = np.concatenate([sources, graph.ravel()])
    edge_dst = np.concatenate([graph.ravel(), sources])
    mean_size = len(points) / n_parts
    min_size = floor(mean_size * (1 - IMBALANCE))
    max_size = ceil(mean_size * (1 + IMBALANCE))
    for _ in range(PROPAGATION_ROUNDS):
        votes = _count_votes(edge_src, labels[edge_dst], len(points), n_parts)
        sizes = np.bincount(labels, minlength=n_parts)
        targets = votes.argmax(axis=1)
        gains = votes[point_ids, targets] - votes[point_ids, labels]
        # Update only a random half of the points per round, or neighbors would swap labels indefinitely.
        candidates = np.flatnonzero((gains > 0) & (rng.random(len(points)) < 0.5))
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        candidates = candidates[
            rank_within_group(targets[candidates])
            < max_size - sizes[targets[candidates]]
        ]
        candidates = candidates[
            rank_within_group(labels[candidates]) < sizes[labels[candidates]] - min_size
        ]
        labels[candidates] = targets[candidates]
    return labels


def _fit_softmax(points: np.ndarray, labels: np.ndarray, n_parts: int) -> np.ndarray:
    """Fit a softmax classifier to the label distribution in each point's row of `labels`.

    Uses gradient descent with momentum, preconditioned by the second-moment matrix.
    """
    votes = _count_votes(
        np.repeat(np.arange(len(points)), labels.shape[1]),
        labels.ravel(),
        len(points),
        n_parts,
    )
    targets = (votes / labels.shape[1]).astype(np.float32)
    features = _with_bias(points)
    moments = (
        features.T @ features
        + np.eye(features.shape[1], dtype=np.float32) * len(features) * 1e-4
    )
    preconditioned = np.linalg.solve(moments, features.T)
    weights = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(TRAINING_STEPS):
        logits = features @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        velocity = 0.9 * velocity + 2 * (
            preconditioned
            @ (targets - exp_logits / exp_logits.sum(axis=1, keepdims=True))
        )
        weights += velocity
    return weights


def single_class_classifiers(dim: int) -> np.ndarray:
    """Return all-zero placement and routing weights for a single class."""
    return np.zeros((2, dim + 1, 1), np.float32)


def fit_classifiers(sample: np.ndarray, n_parts: int, seed: int) -> np.ndarray:
    """Partition the normalized sample's k-NN graph, then fit the placement and routing classifiers."""
    if n_parts == 1:
        return single_class_classifiers(sample.shape[1])
    points = normalize_vectors(sample)
    k = min(GRAPH_NEIGHBORS, len(sample) - 1)
    graph = build_knn_graph(points, k)
    labels = partition_graph(points, graph, n_parts, seed)
    placement_weights = _fit_softmax(
        points, np.column_stack([labels, labels[graph]]), n_parts
    )
    partition_ids = (_with_bias(points) @ placement_weights).argmax(axis=1)
    inner_product_graph = build_knn_graph(
        (sample / np.abs(sample).max()).astype(np.float32), k
    )
    return np.stack(
        [
            placement_weights,
            _fit_softmax(points, partition_ids[inner_product_graph], n_parts),
        ]
    )
