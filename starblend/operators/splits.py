"""Task-local routines for growing a regression tree: histogram construction and split finding.

`bins` has shape `(n_features, n_rows)`; bin 0 is reserved for missing values. A tree is an array of `NODE_DTYPE` sorted
by node number. Node 1 is the root, and the children of node k are 2k and 2k + 1.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np

# Sentinel `feature` values: a LEAF doesn't split, and an OPEN node has not been evaluated yet.
LEAF, OPEN = -1, -2
# Maximum number of nodes that a task splits in one step. Each node's histograms take 2 KB per feature.
NODES_PER_BATCH = 128

# A row goes left if its bin is between 1 and `last_left`, or is 0 and `missing_left` is set. `n` is the number of sampled
# rows that reach the node, `mean` is their mean residual, and `gain` is the split's reduction in squared error.
NODE_DTYPE = np.dtype(
    [
        ("number", np.int64),
        ("n", np.int64),
        ("mean", float),
        ("gain", float),
        ("feature", np.int32),
        ("last_left", np.int32),
        ("missing_left", bool),
    ]
)


def init_tree() -> np.ndarray:
    """Create a tree containing only an open root node."""
    return np.array([(1, 0, 0.0, 0.0, OPEN, 0, False)], NODE_DTYPE)


def merge_nodes(*node_arrays: np.ndarray) -> np.ndarray:
    """Merge node arrays, sorted by node number and deduplicated to the last version of each node."""
    nodes = np.concatenate(node_arrays[::-1])
    return nodes[np.unique(nodes["number"], return_index=True)[1]]


def child_indices(tree: np.ndarray) -> np.ndarray:
    """Return the indices of each node's two children. A node without a split gets its own index for both."""
    children = np.searchsorted(tree["number"], 2 * tree["number"])[:, None] + [0, 1]
    return np.where(
        tree["feature"][:, None] >= 0, children, np.arange(len(tree))[:, None]
    )


def traverse_tree(
    values: np.ndarray,
    rows: np.ndarray,
    offsets: np.ndarray,
    thresholds: np.ndarray,
    children: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return the node index that each row reaches from index 0, going right if `values[row + offset] >= threshold`."""
    # Node indices are doubled, so that adding the branch direction (0 or 1) locates the child.
    offsets = offsets.repeat(2)
    thresholds = thresholds.repeat(2)
    next_node = 2 * children.ravel().astype(np.intp)
    current = np.zeros(len(rows), np.intp)
    for _ in range(depth):
        current = next_node.take(
            current
            + (values.take(rows + offsets.take(current)) >= thresholds.take(current))
        )
    return current >> 1


def find_leaf_indices(
    tree: np.ndarray, bins: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the index of the leaf or open node reached by each of the `rows` of `bins`."""
    depth = int(tree["number"][-1]).bit_length() - 1
    return traverse_tree(
        _encode_missing_directions(bins),
        rows,
        *_split_conditions(tree, bins),
        child_indices(tree),
        depth,
    )


def _encode_missing_directions(bins: np.ndarray) -> np.ndarray:
    """Concatenate and flatten `bins` and `bins - 1`. Unsigned wraparound makes missing values largest in the latter."""
    return np.concatenate([bins, bins - 1]).ravel()


def _split_conditions(
    nodes: np.ndarray, bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's offset into `_encode_missing_directions(bins)` and the lowest encoded value that goes right."""
    feature_index = (
        nodes["feature"].clip(0).astype(np.intp) + len(bins) * ~nodes["missing_left"]
    )
    return feature_index * bins.shape[1], (
        nodes["last_left"] + nodes["missing_left"]
    ).astype(bins.dtype)


def among(
    rows: np.ndarray, row_nodes: np.ndarray, n_nodes: int, node_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows whose node is in `node_indices`, and the position of each row's node in that array."""
    node_positions = np.full(n_nodes, -1)
    node_positions[node_indices] = np.arange(len(node_indices))
    selected = np.flatnonzero((node_positions >= 0).take(row_nodes))
    return rows.take(selected), node_positions.take(row_nodes.take(selected))


def child_histograms(
    parent_hists: np.ndarray,
    children: np.ndarray,
    mask: np.ndarray,
    build_histograms: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and histograms of the children selected by `mask`.

    `build_histograms` is only called for the smaller sibling. The other is derived by subtraction from the parent.
    """
    parents = np.flatnonzero(mask[::2] | mask[1::2])
    smaller = 2 * parents + (
        children["n"][2 * parents + 1] < children["n"][2 * parents]
    )
    smaller_hists = build_histograms(smaller)
    indices = np.concatenate([smaller, smaller ^ 1])
    return (
        indices[mask[indices]],
        np.concatenate([smaller_hists, parent_hists[parents] - smaller_hists])[
            mask[indices]
        ],
    )


@dataclass(frozen=True)
class Splitter:
    """Histogram-based split finder for one tree. `width` is the number of bins, and `seed` is the per-tree seed."""

    width: int
    max_depth: int
    min_leaf_rows: int
    feature_fraction: float
    seed: int

    def histograms(
        self,
        bins: np.ndarray,
        residuals: np.ndarray,
        rows: np.ndarray,
        row_nodes: np.ndarray,
        n_nodes: int,
        node_indices: np.ndarray,
    ) -> np.ndarray:
        """Compute the row count and residual sum per bin, for each node in `node_indices` and each feature."""
        rows, positions = among(rows, row_nodes, n_nodes, node_indices)
        hists = np.empty((len(node_indices), len(bins), 2, self.width))
        offsets = positions * self.width
        row_residuals = residuals.take(rows)
        for feature, feature_bins in enumerate(bins):
            bin_indices = offsets + feature_bins.take(rows)
            for stat, weights in enumerate((None, row_residuals)):
                hists[:, feature, stat] = np.bincount(
                    bin_indices, weights, len(node_indices) * self.width
                ).reshape(-1, self.width)
        return hists

    def split(
        self, nodes: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes with their best splits, and two children for each. A leaf's children are empty placeholders."""
        nodes, node_indices = nodes.copy(), np.arange(len(nodes))
        n, total = histograms[:, 0].sum(axis=-1).T
        nodes["n"], nodes["mean"] = n, total / n.clip(1)
        sampled_features = self._drawn_features(nodes["number"], histograms.shape[1])
        cumulative = histograms[node_indices[:, None], sampled_features].cumsum(axis=-1)
        left = np.stack([cumulative - cumulative[..., :1], cumulative], axis=1)
        n_left = left[..., 0, :].reshape(len(nodes), -1)
        sum_left = left[..., 1, :].reshape(n_left.shape)
        n_right = n[:, None] - n_left
        gains = np.square(sum_left - n_left * nodes["mean"][:, None]) / np.maximum(
            n_left * n_right, 1
        )
        gains[np.minimum(n_left, n_right) < self.min_leaf_rows] = 0
        best = gains.argmax(axis=1)
        has_split = gains[node_indices, best] > 0
        nodes["missing_left"], feature_index, nodes["last_left"] = np.unravel_index(
            best, (2, sampled_features.shape[1], self.width)
        )
        nodes["feature"] = np.where(
            has_split, sampled_features[node_indices, feature_index], LEAF
        )
        nodes["gain"] = np.where(has_split, gains[node_indices, best] * n, 0)

        children = np.zeros((len(nodes), 2), NODE_DTYPE)
        best_sum_left = sum_left[node_indices, best]
        children["number"] = 2 * nodes["number"][:, None] + [0, 1]
        children["n"] = (
            np.column_stack([n_left[node_indices, best], n_right[node_indices, best]])
            * has_split[:, None]
        )
        children["mean"] = np.column_stack(
            [best_sum_left, total - best_sum_left]
        ) / children["n"].clip(1)
        can_split = (children["n"] >= 2 * self.min_leaf_rows) & (
            children["number"] < 2**self.max_depth
        )
        children["feature"] = np.where(can_split, OPEN, LEAF)
        return nodes, children.ravel()

    def _drawn_features(self, node_numbers: np.ndarray, n_features: int) -> np.ndarray:
        """Sample each node's candidate features. Hashing (SplitMix64) makes the sample deterministic across tasks."""
        keys = (node_numbers[:, None] * n_features + np.arange(n_features)).astype(
            np.uint64
        )
        keys = keys * 0x9E3779B97F4A7C15 + self.seed
        keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
        keys = (keys ^ keys >> 27) * 0x94D049BB133111EB
        n_sampled = max(1, ceil(round(self.feature_fraction * n_features, 6)))
        return np.sort((keys ^ keys >> 31).argsort(axis=1)[:, :n_sampled])

    def finish(
        self,
        nodes: np.ndarray,
        bins: np.ndarray,
        residuals: np.ndarray,
        row_nodes: np.ndarray,
    ) -> np.ndarray:
        """Grow the full subtrees rooted at the open `nodes`, given all their rows. `row_nodes` is each row's node index."""
        encoded_bins, rows, node_arrays = (
            _encode_missing_directions(bins),
            np.arange(len(row_nodes)),
            [],
        )
        build_histograms = partial(self.histograms, bins, residuals)
        stack = [
            (
                nodes,
                build_histograms(rows, row_nodes, len(nodes), np.arange(len(nodes))),
                rows,
                row_nodes.astype(np.intp),
            )
        ]
        while stack:
            nodes, histograms, rows, row_nodes = stack.pop()
            if len(nodes) > NODES_PER_BATCH:
                halves = np.array_split(np.arange(len(nodes)), 2)
                stack += [
                    (
                        nodes[half],
                        histograms[half],
                        *among(rows, row_nodes, len(nodes), half),
                    )
                    for half in halves
                ]
                continue
            nodes, children = self.split(nodes, histograms)
            node_arrays += [nodes, children[children["n"] > 0]]
            if (is_open := children["feature"] == OPEN).any():
                offsets, thresholds = _split_conditions(nodes, bins)
                row_children = 2 * row_nodes + (
                    encoded_bins.take(rows + offsets.take(row_nodes))
                    >= thresholds.take(row_nodes)
                )
                open_indices, child_hists = child_histograms(
                    histograms,
                    children,
                    is_open,
                    partial(build_histograms, rows, row_children, len(children)),
                )
                stack.append(
                    (
                        children[open_indices],
                        child_hists,
                        *among(rows, row_children, len(children), open_indices),
                    )
                )
        return merge_nodes(*node_arrays)
