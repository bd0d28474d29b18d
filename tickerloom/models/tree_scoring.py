"""Vectorized batch scoring for gradient-boosted trees.

MLlib traverses every tree once per row. This module bins each batch by the split thresholds,
evaluates each threshold once regardless of how many splits use it, and routes rows with bitmasks.
"""

import re
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.models.binned_boosting import Splits

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# MLlib's debug string lists nodes in preorder and prints numbers at full precision.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
# For smaller blocks, the NumPy call overhead per split exceeds the cost of the comparison.
_BLOCK_ROWS = 60_000

Tree = tuple[Splits, dict[int, float]]
# A feature index and the highest bin routed to the left child.
Cut = tuple[int, int]


def _parse_tree(
    nodes: Iterator[tuple[str, ...]], thresholds: Sequence[np.ndarray], weight: float
) -> Tree:
    """Parse the next tree from ``nodes``, storing leaves as weighted margin contributions."""
    splits, leaves, stack = {}, {}, [0]
    while stack:
        node_id, (feature, threshold, value) = stack.pop(), next(nodes)
        if value:
            leaves[node_id] = weight * float(value)
        else:
            left = 2 * len(splits) + 1
            splits[node_id] = (
                int(feature),
                int(thresholds[int(feature)].searchsorted(float(threshold))),
                left,
            )
            stack += left + 1, left
    return splits, leaves


def _parse_model(model: GBTClassificationModel) -> tuple[list[np.ndarray], list[Tree]]:
    nodes = _NODE_PATTERN.findall(model.toDebugString)
    raw_thresholds = [[] for _ in range(model.numFeatures)]
    for feature, threshold, _ in nodes:
        if feature:
            raw_thresholds[int(feature)].append(float(threshold))
    thresholds = [np.unique(values) for values in raw_thresholds]
    node_iter = iter(nodes)
    return thresholds, [
        _parse_tree(node_iter, thresholds, weight) for weight in model.treeWeights
    ]


def _gathered(batches: Iterator[pa.StructArray]) -> Iterator[np.ndarray]:
    """Concatenate Arrow batches into blocks of shape (features, rows)."""
    buffer = []
    for batch in batches:
        buffer.append(
            np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.flatten()]
            )
        )
        if sum(values.shape[1] for values in buffer) >= _BLOCK_ROWS:
            yield np.hstack(buffer)
            buffer = []
    if buffer:
        yield np.hstack(buffer)


def _rows_above(bins: np.ndarray, last_bin: int) -> np.ndarray:
    return np.packbits(bins > last_bin, bitorder="little")


def _compute_leaf_masks(
    tree: Tree, split_masks: Mapping[Cut, np.ndarray], row_count: int
) -> np.ndarray:
    """Return a row bitmask per leaf, given the masks of the rows each split routes right."""
    splits, leaves = tree
    node_masks = {0: np.full((row_count + 7) // 8, 255, np.uint8)}
    for node_id, (feature, last_bin, left) in splits.items():
        parent_mask = node_masks.pop(node_id)
        node_masks[left + 1] = parent_mask & split_masks[feature, last_bin]
        node_masks[left] = np.bitwise_xor(
            parent_mask, node_masks[left + 1], out=parent_mask
        )
    return np.array([node_masks[leaf] for leaf in leaves])


def _masks_to_leaf_indices(masks: np.ndarray, row_count: int) -> np.ndarray:
    """Convert leaf bitmasks to a leaf index per row, one bit plane at a time."""
    leaf_indices = np.zeros(row_count, np.min_scalar_type(len(masks) - 1))
    bit_planes = []
    while len(masks) > 1:
        masks, odd_masks = masks[::2], masks[1::2]
        bit_planes.append(np.bitwise_or.reduce(odd_masks))
        masks[: len(odd_masks)] |= odd_masks
    for bit_plane in reversed(bit_planes):
        leaf_indices += leaf_indices
        leaf_indices |= np.unpackbits(bit_plane, count=row_count, bitorder="little")
    return leaf_indices


def _compute_split_masks(
    bins: np.ndarray, trees: Sequence[Tree]
) -> dict[Cut, np.ndarray]:
    """Return a bitmask of the rows routed right by each distinct split."""
    distinct_cuts = {split[:2] for splits, _ in trees for split in splits.values()}
    return {cut: _rows_above(bins[cut[0]], cut[1]) for cut in sorted(distinct_cuts)}


def _predict_tree(
    tree: Tree, split_masks: Mapping[Cut, np.ndarray], row_count: int
) -> np.ndarray:
    leaf_indices = _masks_to_leaf_indices(
        _compute_leaf_masks(tree, split_masks, row_count), row_count
    )
    return np.take(list(tree[1].values()), leaf_indices, mode="wrap")


def _stages(
    bins: np.ndarray, trees: Sequence[Tree], tree_counts: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield a block's cumulative margins at each ensemble size in ``tree_counts``."""
    split_masks = _compute_split_masks(bins, trees)
    margin = np.zeros(bins.shape[1])
    for count, tree in enumerate(trees, start=1):
        margin += _predict_tree(tree, split_masks, len(margin))
        if count in tree_counts:
            yield margin.copy()


def _prune_for_fixed_feature(tree: Tree, fixed_feature: int, fixed_bin: int) -> Tree:
    """Return the tree pruned for rows whose ``fixed_feature`` falls in ``fixed_bin``."""
    splits, leaves, stack = {}, {}, [(0, 0)]
    while stack:
        node_id, original_id = stack.pop()
        if original_id in tree[1]:
            leaves[node_id] = tree[1][original_id]
            continue
        feature, last_bin, original_left = tree[0][original_id]
        if feature == fixed_feature:
            stack.append((node_id, original_left + (fixed_bin > last_bin)))
        else:
            left = 2 * len(splits) + 1
            splits[node_id] = feature, last_bin, left
            stack += (left + 1, original_left + 1), (left, original_left)
    return splits, leaves


def _compute_variant_margins(
    bins: np.ndarray, variants_by_tree: Sequence[Sequence[Tree]]
) -> np.ndarray:
    """Return margins of shape (variants, rows). Each tree's first variant must be unpruned."""
    split_masks = _compute_split_masks(
        bins, [variants[0] for variants in variants_by_tree]
    )
    margins = np.zeros((len(variants_by_tree[0]), bins.shape[1]))
    for variants in variants_by_tree:
        baseline = _predict_tree(variants[0], split_masks, bins.shape[1])
        for margin, tree in zip(margins, variants):
            margin += (
                baseline
                if tree == variants[0]
                else _predict_tree(tree, split_masks, len(margin))
            )
    return margins


def _bin_values(values: np.ndarray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    if np.isnan(values).any():
        raise ValueError("Cannot score a row with a null or NaN feature.")
    dtype = np.min_scalar_type(max(map(len, thresholds)))
    return np.array([*map(np.searchsorted, thresholds, values)]).astype(dtype)


def _score_in_blocks(
    features: Sequence[str], thresholds: Sequence[np.ndarray], score_block: Callable
) -> Column:
    """Apply ``score_block`` to each binned block and return an array of margins per row."""

    @F.arrow_udf("array<double>")
    def tree_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _gathered(batches):
            margins = np.column_stack(list(score_block(_bin_values(block, thresholds))))
            offsets = np.arange(len(margins) + 1) * margins.shape[1]
            yield pa.ListArray.from_arrays(offsets, margins.ravel())

    return tree_margins(F.struct(*(F.col(name).cast("double") for name in features)))


def predict_staged_margins(
    model: GBTClassificationModel, features: Sequence[str], tree_counts: Sequence[int]
) -> Column:
    """Return each row's margins at the ascending ensemble sizes in ``tree_counts``.

    A null or NaN feature fails the job, as it does in MLlib.
    """
    thresholds, trees = _parse_model(model)
    return _score_in_blocks(
        features, thresholds, lambda bins: _stages(bins, trees, tree_counts)
    )


def predict_ablation_margins(
    model: GBTClassificationModel, features: Sequence[str], fill_values: Sequence[float]
) -> Column:
    """Return each row's baseline margin, then one per feature replaced by its fill value."""
    thresholds, trees = _parse_model(model)
    ablations = list(
        enumerate(_bin_values(np.array(fill_values, float), thresholds).tolist())
    )
    variants_by_tree = [
        [tree, *(_prune_for_fixed_feature(tree, *ablation) for ablation in ablations)]
        for tree in trees
    ]
    return _score_in_blocks(
        features,
        thresholds,
        lambda bins: _compute_variant_margins(bins, variants_by_tree),
    )


def probability(margin: Column) -> Column:
    """Convert a margin to the probability of class 1."""
    return 1 - 1 / (1 + F.exp(2 * margin))
