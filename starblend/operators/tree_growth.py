"""Grow regression trees on cached blocks of binned rows, using few Spark jobs per tree.

Large nodes are split level by level, using histograms aggregated across all tasks. For the many small nodes below
them, the histograms would be far larger than the rows themselves. Those rows are instead shuffled once by node, and
each task grows its subtrees locally (Panda, Herbach, Basu and Bayardo, PLANET, VLDB 2009). Both strategies use all
sampled rows of a node and find the same split.
"""

import gc
from collections.abc import Iterable, Iterator
from functools import cache, partial
from math import ceil, fsum, log
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lpad, transform, unhex

from starblend.operators.splits import (
    OPEN,
    Splitter,
    among,
    child_histograms,
    merge_nodes,
    find_leaf_indices,
    init_tree,
)
from starblend.sources import files
from starblend.sources.scratch import get_scratch_root
from starblend.sources.shipping import ship_package

# Max blocks per task once every core has a task. Launching a task costs more than computing a block's histograms.
BLOCKS_PER_TASK = 16
# Largest node a single task may grow locally, as a multiple of the block size: 16 MB by default, with 18 features.
MAX_BRANCH_SIZE = 8
# While larger nodes still need histogram passes, nodes of at least this fraction of a block are included too.
MIN_HISTOGRAM_FRACTION = 1 / 4
# Above this many tasks, histograms are aggregated on the executors with treeReduce.
FAN_IN = 16
# Checkpointing truncates the lineage: every task is serialized with all trees since the last checkpoint.
TREES_PER_CHECKPOINT = 15
# Adding this rounds a residual to a multiple of 2 ** -32, so sums up to two million are exact in any order.
_ROUNDING_OFFSET = 1.5 * 2**20


class Block(NamedTuple):
    """The binned features and current residuals of a batch of training rows."""

    number: int
    bins: np.ndarray
    residuals: np.ndarray


class RowSampler(NamedTuple):
    """Samples a fraction of the training rows for one tree, without replacement."""

    fraction: float
    seed: int

    def of(
        self, block: Block, tree: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's rounded residuals, its sampled row indices, and each sampled row's leaf index."""
        draws = np.random.default_rng([self.seed, block.number]).random(
            len(block.residuals), np.float32
        )
        rows = np.flatnonzero(draws < self.fraction)
        return (
            block.residuals + _ROUNDING_OFFSET - _ROUNDING_OFFSET,
            rows,
            find_leaf_indices(tree, block.bins, rows),
        )


class Residuals:
    """Context manager that caches the training rows during a fit and releases the cache and checkpoint on exit.

    `rows` has the columns `bins` (values below `width`) and `stars`. Each partition, of about `block_rows` rows,
    becomes one block.
    """

    def __init__(self, rows: DataFrame, width: int, block_rows: int):
        self._spark = rows.sparkSession
        self._block_rows = block_rows
        self._cached = []
        self._stored = None
        self._n_unstored = 0
        ship_package(self._spark)
        bin_dtype = np.min_scalar_type(width - 1)
        hex_bins = transform(
            "bins",
            lambda bin_index: lpad(F.hex(bin_index), 2 * bin_dtype.itemsize, "0"),
        )
        packed = rows.select(
            unhex(array_join(hex_bins, "")), col("stars").cast("double")
        ).rdd
        n_blocks = packed.getNumPartitions()
        n_cores = self._spark.sparkContext.defaultParallelism
        self._is_one_block = n_blocks == 1
        self._tasks = max(min(n_blocks, n_cores), ceil(n_blocks / BLOCKS_PER_TASK))
        self._keep(
            packed.mapPartitionsWithIndex(partial(_to_block, bin_dtype)).coalesce(
                self._tasks
            )
        )

    def __enter__(self) -> "Residuals":
        return self

    def __exit__(self, *exc_info) -> None:
        self._release(keep=0)
        if self._stored:
            self._stored.discard()

    def center(self) -> float:
        """Center the residuals and return the mean that was subtracted."""
        sums, counts = zip(
            *self._blocks.map(
                lambda block: (block.residuals.sum(), len(block.residuals))
            ).collect()
        )
        mean = fsum(sums) / sum(counts)
        self._keep(
            self._blocks.map(
                lambda block: block._replace(residuals=block.residuals - mean)
            )
        )
        return mean

    def grow(self, splitter: Splitter, sample: RowSampler) -> np.ndarray:
        """Fit one tree to a sample of the residuals."""
        tree = init_tree() if self._is_one_block else self._trunk(splitter, sample)
        if (tree["feature"] == OPEN).any():
            tree = merge_nodes(tree, *self._branches(splitter, sample, tree))
        self._release(keep=1)
        return tree

    def subtract(self, tree: np.ndarray, weight: float) -> None:
        """Subtract a tree's weighted leaf means from the residuals of all rows."""
        blocks = self._blocks.map(partial(_update_residuals, tree, weight))
        self._n_unstored += 1
        if self._n_unstored == TREES_PER_CHECKPOINT:
            blocks, self._n_unstored = self._checkpoint(blocks), 0
        self._keep(blocks)

    def _trunk(self, splitter: Splitter, sample: RowSampler) -> np.ndarray:
        """Grow the top levels of a tree until every open node fits in a single task."""
        tree = nodes = init_tree()
        histograms = self._count(splitter, sample, tree, nodes, np.arange(1))
        while True:
            nodes, children = splitter.split(nodes, histograms)
            tree = merge_nodes(tree, nodes, children[children["n"] > 0])
            sizes = children["n"] * (children["feature"] == OPEN) / self._block_rows
            if sizes.max() <= MAX_BRANCH_SIZE:
                return tree
            histogram_fn = partial(self._count, splitter, sample, tree, children)
            indices, histograms = child_histograms(
                histograms, children, sizes >= MIN_HISTOGRAM_FRACTION, histogram_fn
            )
            nodes = children[indices]

    def _count(
        self,
        splitter: Splitter,
        sample: RowSampler,
        tree: np.ndarray,
        nodes: np.ndarray,
        selected: np.ndarray,
    ) -> np.ndarray:
        node_indices = np.searchsorted(tree["number"], nodes["number"][selected])
        partials = self._blocks.mapPartitions(
            partial(_sum_block_histograms, splitter, sample, tree, node_indices)
        )
        return (
            partials.reduce(add)
            if self._tasks <= FAN_IN
            else partials.treeReduce(add, ceil(log(self._tasks, FAN_IN)))
        )

    def _branches(
        self, splitter: Splitter, sample: RowSampler, tree: np.ndarray
    ) -> list[np.ndarray]:
        groups = _balance_node_groups(
            tree, self._tasks, MAX_BRANCH_SIZE * self._block_rows
        )
        chunks = self._blocks.flatMap(
            partial(_split_block_by_group, sample, tree, groups)
        )
        grow_subtrees = partial(
            _grow_group_subtrees,
            splitter,
            [tree[node_indices] for node_indices in groups],
        )
        if self._is_one_block:
            return chunks.mapPartitionsWithIndex(grow_subtrees).collect()
        shuffled = chunks.partitionBy(len(groups), int)
        subtrees = shuffled.mapPartitionsWithIndex(grow_subtrees).collect()
        # Clean up now, or the shuffle files of all trees accumulate until the next garbage collection.
        shuffled.cleanShuffleDependencies()
        return subtrees

    @property
    def _blocks(self) -> RDD:
        return self._cached[-1]

    def _keep(self, blocks: RDD) -> None:
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _checkpoint(self, blocks: RDD) -> RDD:
        previous, self._stored = self._stored, files.Workspace(
            self._spark, get_scratch_root(self._spark), "residuals"
        )
        path = f"{self._stored.path}/blocks"
        blocks.saveAsPickleFile(path, batchSize=1)
        if previous:
            previous.discard()
        return self._spark.sparkContext.pickleFile(path, 1).coalesce(self._tasks)


def _balance_node_groups(
    tree: np.ndarray, n_tasks: int, max_rows: int
) -> list[np.ndarray]:
    """Partition the indices of the open nodes into groups with roughly equal row counts."""
    open_indices = np.flatnonzero(tree["feature"] == OPEN)
    sizes = tree["n"][open_indices]
    group_ids = np.empty_like(open_indices)
    loads = np.zeros(min(len(open_indices), max(n_tasks, ceil(sizes.sum() / max_rows))))
    for node in np.argsort(-sizes):
        group_ids[node] = loads.argmin()
        loads[group_ids[node]] += sizes[node]
    return [open_indices[group_ids == group] for group in range(len(loads))]


@cache
def _freeze_worker_gc() -> None:
    """Exclude a worker's modules from the garbage collection after each task, which is slower than a data pass."""
    gc.collect()
    gc.freeze()


def _to_block(cell: np.dtype, number: int, rows: Iterable[Row]) -> Iterator[Block]:
    if rows := list(rows):
        packed, stars = zip(*rows)
        bins = np.frombuffer(b"".join(packed), cell.newbyteorder(">"))
        labels = np.array(stars, float)
        if not np.isfinite(labels).all():
            raise ValueError("every training row needs finite stars")
        yield Block(
            number, bins.reshape(len(rows), -1).T.astype(cell, order="C"), labels
        )


def _update_residuals(tree: np.ndarray, weight: float, block: Block) -> Block:
    leaf_indices = find_leaf_indices(tree, block.bins, np.arange(len(block.residuals)))
    return block._replace(
        residuals=block.residuals - (weight * tree["mean"]).take(leaf_indices)
    )


def _sum_block_histograms(
    splitter: Splitter,
    sample: RowSampler,
    tree: np.ndarray,
    places: np.ndarray,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    _freeze_worker_gc()
    yield sum(
        splitter.histograms(block.bins, *sample.of(block, tree), len(tree), places)
        for block in blocks
    )


def _split_block_by_group(
    sample: RowSampler, tree: np.ndarray, groups: list[np.ndarray], block: Block
) -> Iterator[tuple]:
    """Yield the bins, residuals and node slots of the block's sampled rows, keyed by node group."""
    residuals, rows, leaf_indices = sample.of(block, tree)
    rows, slots = among(rows, leaf_indices, len(tree), np.concatenate(groups))
    offsets = np.cumsum([0, *map(len, groups)])
    order = slots.astype(np.min_scalar_type(offsets[-1])).argsort(kind="stable")
    for group, indices in enumerate(
        np.split(order, np.searchsorted(slots.take(order), offsets[1:-1]))
    ):
        if len(indices):
            group_rows = rows.take(indices)
            local_slots = slots.take(indices) - offsets[group]
            compact_slots = local_slots.astype(np.min_scalar_type(local_slots[-1]))
            yield group, (
                block.bins.take(group_rows, axis=1),
                residuals.take(group_rows),
                compact_slots,
            )


def _grow_group_subtrees(
    splitter: Splitter, nodes: list[np.ndarray], group: int, pieces: Iterable[tuple]
) -> Iterator[np.ndarray]:
    _freeze_worker_gc()
    if columns := [
        np.concatenate(column, axis=-1)
        for column in zip(*(chunk for _, chunk in pieces))
    ]:
        yield splitter.finish(nodes[group], *columns)
