"""Gradient boosting on rows that are packed as one byte per feature.

The trees are those of MLlib's ``GBTClassifier``: least squares on the labels first, and then on the
gradient of the log loss. MLlib visits every row as an object at every level. Here a level is one
aggregation over cached columnar blocks, and counts only the smaller child of each split. What
reaches the driver depends on the depth and the number of bins, not on the number of rows.

One tree moves the residuals so little that the next root split can mostly be foreseen. Its two
sides are counted along with the root, which saves a job whenever the exact totals confirm it.
"""

import gc
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from tickerloom.models.mllib_trees import Node

# Executors receive this module's functions with the task, and need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block stays in a core's cache while it is counted.
_BLOCK_ROWS = 60_000
# A double holds the sum of this many scaled residuals exactly. No block is as long.
_MAX_EXACT_ROWS = 1 << 18
_MIN_ROWS_PER_TASK = 250_000
_MAX_ROWS_PER_TASK = 8_000_000
_RESULTS_PER_REDUCER = 64
_CHECKPOINT_TREES = 25
# How fast a residual falls as its margin rises, at even odds.
_RESIDUAL_SCALE = 2
# Imported libraries leave more objects than this in a worker; a task of ours makes far fewer.
_GC_OBJECT_THRESHOLD = 10_000
# Once the C allocator has freed this much in one piece, it keeps as much for later arrays.
_RETAINED_HEAP_BYTES = 30 << 20

# For each node that is split: its feature, the last bin that goes left, and its left child.
Splits = dict[int, tuple[int, int, int]]
# Some rows of one class: the class, a line of bins for each feature, and their margins so far.
Block = tuple[int, np.ndarray, np.ndarray]
# The number of features, and the most bins that one of them has.
HistogramShape = tuple[int, int]


class BinnedDataset(NamedTuple):
    """Training rows as blocks that have no margins yet, and the cut values between their bins."""

    blocks: RDD
    row_count: int
    cuts: Sequence[np.ndarray]


def build_binned_dataset(
    rows: DataFrame, row_count: int, cuts: Sequence[np.ndarray]
) -> BinnedDataset:
    """Replace values by their bins, and deal the rows evenly over whole waves of tasks.

    ``rows`` holds the features and then a 0 or 1 target, ``cuts`` each feature's ascending cut
    values. However many fits read the result, the rows are binned once.
    """
    kind = np.min_scalar_type(max(map(len, cuts)))
    lines = len(cuts) + 1

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                *values, target = (
                    c.to_numpy() for c in batch.slice(start, _BLOCK_ROWS).columns
                )
                piece = np.array([*map(np.searchsorted, cuts, values), target]).astype(
                    kind
                )
                yield pa.record_batch({"piece": [piece.tobytes()]})

    def gather(pieces: Iterable[tuple[bytes]]) -> Iterator[tuple[int, np.ndarray]]:
        by_class = [], []
        for (piece,) in pieces:
            piece = np.frombuffer(piece, kind).reshape(lines, -1)
            for target, held in enumerate(by_class):
                held.append(piece[:-1].compress(piece[-1] == target, axis=1))
                if sum(bins.shape[1] for bins in held) >= _BLOCK_ROWS:
                    yield target, np.hstack(held)
                    held.clear()
        for target, held in enumerate(by_class):
            if any(bins.size for bins in held):
                yield target, np.hstack(held)

    cores = rows.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(row_count / (cores * _MAX_ROWS_PER_TASK))
    tasks = min(cores * waves, math.ceil(row_count / _MIN_ROWS_PER_TASK))
    pieces = rows.mapInArrow(to_bins, "piece binary").repartition(tasks).rdd
    return BinnedDataset(pieces.mapPartitions(gather), row_count, cuts)


def _route_rows(
    bins: np.ndarray, splits: Splits, wanted: dict[int, np.integer], node: int = 0
) -> np.ndarray | np.integer:
    """Give each row the place that ``wanted`` has for its node, or 0. Equal places come as one."""
    if node not in splits:
        return wanted.get(node, np.uint8(0))
    feature, last_bin, child = splits[node]
    left = _route_rows(bins, splits, wanted, child)
    right = _route_rows(bins, splits, wanted, child + 1)
    difference = left ^ right
    if not (difference.ndim or difference):
        return left
    # Arithmetic picks between the two sides many times faster than ``np.where`` does.
    places = (bins[feature] <= last_bin).view(np.uint8) * difference
    places ^= right
    return places


def _index_nodes(nodes: Sequence[int]) -> dict[int, np.integer]:
    """Give each node its place, from 1, in the narrowest type that holds them all."""
    return dict(
        zip(nodes, np.arange(1, len(nodes) + 1).astype(np.min_scalar_type(len(nodes))))
    )


def _predict_tree(
    bins: np.ndarray, splits: Splits, leaves: dict[int, float]
) -> np.ndarray:
    """Give the value of the leaf that each row reaches."""
    places = _route_rows(bins, splits, _index_nodes(list(leaves)))
    return np.take([0.0, *leaves.values()], places, mode="wrap")


def _update_margins(
    splits: Splits, leaves: dict[int, float], blocks: Iterable[Block]
) -> Iterator[Block]:
    for target, bins, margins in blocks:
        yield target, bins, margins + _predict_tree(bins, splits, leaves)


def _compute_residuals(
    target: int, margins: np.ndarray, *, units: np.ndarray, is_first_tree: bool
) -> np.ndarray:
    """Give what the next tree is fitted to. ``units`` is what 1 counts for in each class.

    These are whole numbers, so their totals are the same however the rows are shared out.
    """
    sign = 2 * target - 1
    if is_first_tree:
        return np.full(len(margins), np.rint(sign * units[target]))
    residuals = margins * (2 * sign)
    np.exp(residuals, out=residuals)
    residuals += 1
    np.divide(4, residuals, out=residuals)
    residuals *= sign * units[target]
    return np.rint(residuals, out=residuals)


def _count_root(shape: HistogramShape, blocks: Iterable[Block]) -> Iterator[np.ndarray]:
    """Count all rows by class, feature and bin."""
    counts = np.zeros((2, *shape), np.int64)
    for target, bins, _ in blocks:
        counts[target] += [np.bincount(line, minlength=shape[1]) for line in bins]
    yield counts


def _build_root_histogram(
    shape: HistogramShape, residuals_of: Callable, blocks: Iterable[Block]
) -> Iterator[np.ndarray]:
    """Total the residuals of all rows by feature and bin."""
    sums = np.zeros(shape, np.int64)
    for target, bins, margins in blocks:
        residuals = residuals_of(target, margins)
        sums += np.array(
            [np.bincount(line, residuals, shape[1]) for line in bins], np.int64
        )
    yield sums


def _build_node_histograms(
    shape: HistogramShape,
    residuals_of: Callable,
    splits: Splits,
    nodes: Sequence[int],
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Total the other rows, the rises and the residuals of each node, by feature and bin.

    A row's count rides in the imaginary part of its residual, so that one pass adds up both.
    """
    features, width = shape
    cells = len(nodes) * width
    wanted = _index_nodes(nodes)
    totals = np.zeros((3, features, cells), np.int64)
    running = np.zeros((2, features, cells), complex)
    running_rows = [0, 0]

    def settle(target: int) -> None:
        totals[target] += running[target].imag.astype(np.int64)
        totals[2] += running[target].real.astype(np.int64)
        running[target], running_rows[target] = 0, 0

    for target, bins, margins in blocks:
        places = _route_rows(bins, splits, wanted)
        rows = np.flatnonzero(places > 0)
        if running_rows[target] + len(rows) > _MAX_EXACT_ROWS:
            settle(target)
        running_rows[target] += len(rows)
        if len(rows) < len(places):
            bins, margins, places = (
                x.take(rows, -1, mode="wrap") for x in (bins, margins, places)
            )
        entries = np.empty(len(rows), complex)
        entries.real, entries.imag = residuals_of(target, margins), 1
        starts = (places - 1) * np.min_scalar_type(cells).type(width)
        for of_feature, line in zip(running[target], bins):
            np.add.at(of_feature, (starts + line).astype(np.intp), entries)
    settle(0)
    settle(1)
    yield totals.reshape(3, features, len(nodes), width)


def _run_partition_step(step: Callable, blocks: Iterable[Block]) -> Iterator:
    # A worker collects garbage after every task. Going through the imported libraries each time
    # would hold up the next level, so their objects are set aside once.
    if len(gc.get_objects()) > _GC_OBJECT_THRESHOLD:
        gc.collect()
        gc.freeze()
    # Otherwise the working arrays of every block go back to the system, and are paged in afresh.
    np.empty(_RETAINED_HEAP_BYTES, np.uint8)
    return step(blocks)


def _map_partitions(blocks: RDD, step: Callable, *arguments: object) -> RDD:
    return blocks.mapPartitions(partial(_run_partition_step, partial(step, *arguments)))


def _add_up(blocks: RDD, total: Callable, *arguments: object) -> np.ndarray:
    by_task = _map_partitions(blocks, total, *arguments)
    is_wide = blocks.getNumPartitions() > _RESULTS_PER_REDUCER
    return by_task.treeReduce(np.add) if is_wide else by_task.reduce(np.add)


def _extract_splits(tree: Sequence[Node]) -> Splits:
    return {
        n: (node.feature, node.last_bin, node.left)
        for n, node in enumerate(tree)
        if node.left
    }


def _split_node(
    tree: list[Node], number: int, totals: np.ndarray, units: np.ndarray
) -> list[int]:
    """Split a node where that lowers the variance most. Give its children, the smaller first."""
    left = totals.cumsum(axis=2)
    others, rises, residuals = np.stack([left, left[:, :, -1:] - left], axis=1)
    weights = others * units[0] + rises * units[1]
    means = np.divide(residuals, weights, out=np.zeros_like(weights), where=weights > 0)

    node = tree[number]
    node.value, node.weight = means[0, 0, -1], weights[0, 0, -1]
    gains = weights[0] * weights[1] * ((means[0] - means[1]) / node.weight) ** 2
    feature, last_bin = divmod(int(gains.argmax()), gains.shape[1])
    if gains[feature, last_bin] <= sys.float_info.epsilon:
        return []
    node.feature, node.last_bin, node.left = feature, last_bin, len(tree)
    node.gain = gains[feature, last_bin]
    tree += map(Node, means[:, feature, last_bin], weights[:, feature, last_bin])
    sizes = others[:, feature, last_bin] + rises[:, feature, last_bin]
    return (node.left + sizes.argsort()).tolist()


def _grow_tree(
    blocks: RDD,
    depth: int,
    class_counts: np.ndarray,
    units: np.ndarray,
    likely_root: Splits,
    is_first_tree: bool,
) -> tuple[list[Node], dict[int, np.ndarray]]:
    """Grow one tree, with a job a level at most, and give it with the totals of its nodes.

    A larger child's totals are what its sibling leaves. ``class_counts`` are the root's rows by
    class, feature and bin, which no tree changes. ``likely_root`` never changes the tree.
    """
    shape = class_counts.shape[1:]
    residuals_of = partial(_compute_residuals, units=units, is_first_tree=is_first_tree)

    def totals_of(splits: Splits, nodes: Sequence[int]) -> dict[int, np.ndarray]:
        counted = _add_up(
            blocks, _build_node_histograms, shape, residuals_of, splits, nodes
        )
        return dict(zip(nodes, np.moveaxis(counted, 2, 0)))

    if likely_root:
        totals = totals_of(likely_root, [1, 2])
        totals[0] = totals[1] + totals[2]
    else:
        totals = {
            0: np.stack(
                [
                    *class_counts,
                    _add_up(blocks, _build_root_histogram, shape, residuals_of),
                ]
            )
        }

    tree, level, known = [Node()], [0], {0: totals[0]}
    for levels_left in reversed(range(depth)):
        children = {node: _split_node(tree, node, known[node], units) for node in level}
        families = [(node, *pair) for node, pair in children.items() if pair]
        if not (families and levels_left):
            break
        if _extract_splits(tree) != likely_root:
            totals = totals_of(
                _extract_splits(tree), [smaller for _, smaller, _ in families]
            )
        for parent, smaller, larger in families:
            known |= {smaller: totals[smaller], larger: known[parent] - totals[smaller]}
        level = [child for _, *pair in families for child in pair]
    return tree, known


def _likely_root(
    tree: Sequence[Node],
    totals: dict[int, np.ndarray],
    tree_weight: float,
    units: np.ndarray,
) -> Splits:
    """Foresee the next root split, from about what this tree leaves of the residuals."""
    expected = totals[0].astype(float)
    for number, (others, rises, _) in totals.items():
        node = tree[number]
        if node.left and node.left in totals:
            continue
        values = np.full(others.shape, node.value)
        if node.left:
            values[node.feature, : node.last_bin + 1] = tree[node.left].value
            values[node.feature, node.last_bin + 1 :] = tree[node.left + 1].value
        weights = others * units[0] + rises * units[1]
        expected[2] -= _RESIDUAL_SCALE * tree_weight * values * weights
    stump = [Node()]
    _split_node(stump, 0, expected, units)
    return _extract_splits(stump)


def fit_boosted_trees(
    rows: BinnedDataset,
    positive_weight: float,
    tree_weights: Sequence[float],
    depth: int,
) -> list[list[Node]]:
    """Fit a tree for each of ``tree_weights`` on all ``rows``.

    The margins are checkpointed every few trees, so the session needs a checkpoint folder.
    """
    # A residual is at most 4. At this scale a block's sum is exact, and the whole sum fits a long.
    scale = 2.0 ** min(33, 60 - rows.row_count.bit_length())
    units = np.array([1.0, positive_weight]) * scale / max(1.0, positive_weight)
    shape = len(rows.cuts), max(map(len, rows.cuts)) + 1

    trees, held, likely_root = [], [], {}
    blocks = rows.blocks.map(lambda block: (*block, np.zeros(block[1].shape[1])))
    try:
        for number, tree_weight in enumerate(tree_weights):
            held.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if number and number % _CHECKPOINT_TREES == 0:
                blocks.checkpoint()
            if not trees:
                class_counts = _add_up(blocks, _count_root, shape)
            tree, totals = _grow_tree(
                blocks, depth, class_counts, units, likely_root, not trees
            )
            trees.append(tree)
            likely_root = _likely_root(tree, totals, tree_weight, units)
            if len(held) > 1:
                held.pop(0).unpersist()
            leaves = {
                n: float(tree_weight * x.value)
                for n, x in enumerate(tree)
                if not x.left
            }
            blocks = _map_partitions(
                blocks, _update_margins, _extract_splits(tree), leaves
            )
    finally:
        for cached in held:
            cached.unpersist()
    return trees
