"""A tree ensemble stored as flat arrays, for scoring rows and tracing their decision paths.

The settings bound a forest's size regardless of row count: 37 bytes per node for at most
`n_trees * 2 ** (max_depth + 1)` nodes, which is 91 MB by default and usually a tenth of that. The forest is broadcast,
and each task traverses it with blocks of rows.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import ArrayType, DoubleType, StructType

from starblend.operators.joins import repartition_if_small
from starblend.operators.splits import LEAF, child_indices, traverse_tree
from starblend.sources import files
from starblend.sources.shipping import ship_package

# Rows per scoring batch, sized so that their features stay in the CPU cache between trees.
SCORING_BATCH_ROWS = 4_096
# Maximum number of (row, tree) pairs traversed at once.
BLOCK_CELLS = 1 << 17

Blocks = Iterator[tuple[pa.RecordBatch, np.ndarray]]

_NODE_COLUMNS = ("feature", "threshold", "missing_left", "value", "gain")


@dataclass(frozen=True)
class Forest:
    """A tree ensemble whose unclamped score is `start` plus the `value` of the leaf reached from each of the `roots`.

    A row goes to the first of a node's `children` if its `feature` is below the `threshold`, or is missing and
    `missing_left` is true. `gain` is the split's reduction in squared error. Each tree's nodes are contiguous.
    """

    features: tuple[str, ...]
    start: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    children: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(
        cls,
        trees: Sequence[np.ndarray],
        weights: Sequence[float],
        base_score: float,
        cut_points: Mapping[str, list[float]],
    ) -> "Forest":
        """Build a forest from trees trained on features binned by `cut_points`."""
        nodes = np.concatenate(trees)
        tree_sizes = [len(tree) for tree in trees]
        roots = np.cumsum([0, *tree_sizes[:-1]])
        feature = nodes["feature"].clip(LEAF)
        return cls(
            features=tuple(cut_points),
            start=base_score,
            roots=roots,
            feature=feature,
            threshold=_upper_edges(cut_points)[
                feature, nodes["last_left"] * (feature != LEAF)
            ],
            missing_left=nodes["missing_left"].copy(),
            children=np.concatenate(
                [child_indices(tree) + root for tree, root in zip(trees, roots)]
            ).astype(np.int32),
            value=np.where(
                feature == LEAF, nodes["mean"] * np.repeat(weights, tree_sizes), 0.0
            ),
            gain=nodes["gain"].copy(),
        )

    def save(self, spark: SparkSession, model_path: str) -> None:
        """Write one Parquet row per tree, with its nodes in parallel arrays."""
        columns = {name: getattr(self, name) for name in _NODE_COLUMNS} | dict(
            zip(("left", "right"), self.children.T)
        )
        offsets = np.append(self.roots, len(self.value)).astype(np.int32)
        arrays = {
            name: pa.ListArray.from_arrays(offsets, pa.array(column))
            for name, column in columns.items()
        }
        spark.createDataFrame(pa.table({"root": self.roots} | arrays)).write.parquet(
            f"{model_path}/trees", "overwrite"
        )

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> "Forest":
        """Load the trees of a saved model."""
        metadata = files.read_json(spark, f"{model_path}/model.json")
        if "start" not in metadata:
            return cls._from_mllib(spark, model_path, metadata)
        trees = spark.read.parquet(f"{model_path}/trees").toArrow().sort_by("root")

        def flatten_column(name: str) -> np.ndarray:
            return trees[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)

        return cls(
            features=tuple(metadata["summary"]["cut_points"]),
            start=metadata["start"],
            roots=trees["root"].to_numpy(),
            children=np.column_stack([flatten_column("left"), flatten_column("right")]),
            **{name: flatten_column(name) for name in _NODE_COLUMNS},
        )

    @classmethod
    def _from_mllib(
        cls, spark: SparkSession, model_path: str, metadata: dict
    ) -> "Forest":
        """Convert a legacy model that was saved as an MLlib ensemble.

        Its nodes split on feature vector slots. The vector holds all binned features with missing values sorted last,
        then the features that have missing values again, with those sorted first. A base score from the mean is stored
        as a separate tree.
        """
        cut_points = metadata["summary"]["cut_points"]
        n_missing = metadata["summary"]["n_missing"]
        slot_features = [
            *range(len(cut_points)),
            *(i for i, name in enumerate(cut_points) if n_missing[name]),
        ]
        tree_metadata = sorted(
            spark.read.parquet(f"{model_path}/trees/treesMetadata").collect()
        )
        weights = np.array([weight for _, _, weight in tree_metadata])
        n_base_trees = len(weights) - metadata["settings"]["n_trees"]
        node_exprs = (
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            "prediction",
            "gain * impurityStats[0]",
        )
        split_exprs = (
            "split.featureIndex",
            "int(coalesce(get(split.leftCategoriesOrThreshold, 0), 0))",
        )
        nodes = spark.read.parquet(f"{model_path}/trees/data").select(
            "treeID", "nodeData.*"
        )
        nodes = (
            nodes.selectExpr(*node_exprs, *split_exprs)
            .toArrow()
            .sort_by([("treeID", "ascending"), ("id", "ascending")])
        )
        tree_id, node_id, left, right, prediction, gain, slot, last_left = map(
            np.asarray, nodes.slice(n_base_trees).columns
        )
        is_leaf = left < 0
        roots = np.flatnonzero(node_id == 0)
        source_slot = np.array(metadata.get("slots", range(len(slot_features))))[slot]
        feature = np.array(slot_features, np.int32)[source_slot]
        missing_left = source_slot >= len(cut_points)
        return cls(
            features=tuple(cut_points),
            start=nodes["prediction"][0].as_py() if n_base_trees else 0.0,
            roots=roots,
            feature=np.where(is_leaf, LEAF, feature),
            threshold=_upper_edges(cut_points)[feature, last_left + ~missing_left],
            missing_left=missing_left,
            children=(
                np.column_stack([left, right]) + roots[tree_id - n_base_trees, None]
            ).astype(np.int32),
            value=np.where(is_leaf, prediction * weights[tree_id], 0.0),
            gain=np.where(is_leaf, 0.0, gain),
        )

    def scores_after(self, spark: SparkSession, tree_counts: Sequence[int]) -> Column:
        """Return an array column of unclamped scores from the first n trees, for each n in ascending `tree_counts`."""
        ship_package(spark)
        broadcast_forest = spark.sparkContext.broadcast(self)

        @arrow_udf(ArrayType(DoubleType()))
        def scores(*columns: pa.Array) -> pa.Array:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            flat_scores = broadcast_forest.value._scores_after(
                values, tree_counts
            ).ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(flat_scores) + 1, len(tree_counts), np.int32),
                flat_scores,
            )

        return scores(*(col(name).cast("double") for name in self.features))

    def _scores_after(
        self, values: np.ndarray, tree_counts: Sequence[int]
    ) -> np.ndarray:
        # NaN is never >= a threshold, so splits that send missing values right read a copy with NaN replaced by inf.
        flat_values = np.hstack(
            [values, np.where(np.isnan(values), np.inf, values)]
        ).ravel()
        row_width = 2 * len(self.features)
        feature_offsets = self.feature.clip(0) + len(self.features) * ~self.missing_left
        children = np.where(
            self.feature[:, None] == LEAF,
            np.arange(len(self.value))[:, None],
            self.children,
        )
        tree_slices = [
            slice(*bounds)
            for bounds in zip(self.roots, [*self.roots[1:], len(self.value)])
        ]
        depth = len(self.levels())
        staged_scores = np.empty((len(values), len(tree_counts)))
        for rows in np.array_split(
            np.arange(len(values)), len(values) // SCORING_BATCH_ROWS + 1
        ):
            scores = np.full(len(rows), self.start)
            row_offsets = rows * row_width
            for stage, (start, end) in enumerate(zip([0, *tree_counts], tree_counts)):
                for tree in tree_slices[start:end]:
                    leaves = traverse_tree(
                        flat_values,
                        row_offsets,
                        feature_offsets[tree],
                        self.threshold[tree],
                        children[tree] - tree.start,
                        depth,
                    )
                    scores += self.value[tree].take(leaves)
                staged_scores[rows, stage] = scores
        return staged_scores

    def levels(self, roots: np.ndarray | None = None) -> list[np.ndarray]:
        """Return the indices of the internal nodes, grouped by depth."""
        nodes = self.roots if roots is None else roots
        nodes_by_depth = []
        while len(nodes := nodes[self.feature[nodes] != LEAF]):
            nodes_by_depth.append(nodes)
            nodes = self.children[nodes].ravel()
        return nodes_by_depth

    def summed_up(self, leaf_values: np.ndarray) -> np.ndarray:
        """Sum `leaf_values` over each node's subtree."""
        totals = leaf_values.copy()
        for nodes in reversed(self.levels()):
            totals[nodes] = totals[self.children[nodes]].sum(axis=1)
        return totals

    def sides(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the branch (0 for left, 1 for right) each node takes for its feature value. NaN means missing."""
        goes_right = (values >= self.threshold[nodes]) | np.isnan(
            values
        ) & ~self.missing_left[nodes]
        return goes_right.view(np.uint8)

    def steps(
        self, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse all trees, yielding the path ids (`row * n_trees + tree`), parents and children at each level."""
        paths = np.arange(len(values) * len(self.roots))
        nodes = np.tile(self.roots, len(values))
        while (is_internal := self.feature[nodes] != LEAF).any():
            paths = paths[is_internal]
            parents = nodes[is_internal]
            nodes = self.children[
                parents,
                self.sides(
                    parents, values[paths // len(self.roots), self.feature[parents]]
                ),
            ]
            yield paths, parents, nodes

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches in each tree."""
        leaf_indices = np.tile(self.roots, len(values))
        for paths, _, children in self.steps(values):
            leaf_indices[paths] = children
        return leaf_indices.reshape(len(values), -1)

    def map_rows(
        self,
        df: DataFrame,
        func: Callable[["Forest", Blocks], Iterator[pa.RecordBatch]],
        schema: StructType | str,
        block_rows: int | None = None,
    ) -> DataFrame:
        """Apply `func` to each partition, passing the forest and blocks of (record batch, feature matrix)."""
        ship_package(df.sparkSession)
        broadcast_forest = df.sparkSession.sparkContext.broadcast(self)
        block_size = block_rows or BLOCK_CELLS // len(self.roots) + 1
        return repartition_if_small(df).mapInArrow(
            lambda batches: func(
                broadcast_forest.value,
                broadcast_forest.value._blocks(batches, block_size),
            ),
            schema,
        )

    def _blocks(self, batches: Iterator[pa.RecordBatch], block_size: int) -> Blocks:
        for batch in batches:
            values = np.column_stack(
                [batch[name].to_numpy(zero_copy_only=False) for name in self.features]
            ).astype(float)
            for start in range(0, len(batch), block_size):
                yield batch.slice(start, block_size), values[start : start + block_size]

    def training_totals(self, labelled_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's row count and residual sum, where a residual is `stars` minus the score before its tree.

        The base score counts as part of the first tree. Each task emits one row per leaf, regardless of its input size.
        """
        partial_totals = self.map_rows(
            labelled_df.select("seq", "stars", *self.features),
            _aggregate_leaf_totals,
            _LEAF_TOTALS_SCHEMA,
        )
        leaves, *leaf_totals = (
            partial_totals.groupBy("leaf")
            .agg(F.sum("n"), F.sum("residual"))
            .toArrow()
            .columns
        )
        counts, sums = (
            self.summed_up(np.bincount(leaves, totals, len(self.value)))
            for totals in leaf_totals
        )
        return counts.astype(np.int64), sums


def _upper_edges(cut_points: Mapping[str, list[float]]) -> np.ndarray:
    """Return the exclusive upper bound of each bin, per feature. No non-missing value falls in bin 0."""
    edges = np.full(
        (len(cut_points), max(map(len, cut_points.values())) + 3), sys.float_info.max
    )
    for feature_edges, cuts in zip(edges, cut_points.values()):
        feature_edges[: len(cuts) + 1] = [-sys.float_info.max, *cuts]
    return edges


_LEAF_TOTALS_SCHEMA = "leaf bigint, n bigint, residual double"


def _aggregate_leaf_totals(forest: Forest, blocks: Blocks) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(forest.value), np.int64)
    sums = np.zeros(len(forest.value))
    for batch, values in blocks:
        leaf_indices = forest.leaves(values)
        tree_scores = forest.value[leaf_indices]
        tree_scores[:, 0] += forest.start
        residuals = batch["stars"].to_numpy()[:, None] - (
            tree_scores.cumsum(axis=1) - tree_scores
        )
        np.add.at(counts, leaf_indices.ravel(), 1)
        np.add.at(sums, leaf_indices.ravel(), residuals.ravel())
    leaves = np.flatnonzero(counts)
    yield pa.record_batch(
        {"leaf": leaves, "n": counts[leaves], "residual": sums[leaves]}
    )
