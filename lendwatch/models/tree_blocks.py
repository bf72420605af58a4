"""Executor-side NumPy routines for tree scoring and gradient boosting on blocks of loans."""

import math
import pickle
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (column index, threshold or category level, is categorical). Rows above the threshold or equal to the level go right.
Split = tuple[int, float, bool]
# Splits and leaf values by node ID. The root is node 1, and node n has children 2n and 2n + 1.
Tree = tuple[Mapping[int, Split], Sequence[float]]

# Limit the depth so that the node IDs of a boosted tree fit in a byte.
MAX_DEPTH = 7

# Limit the histogram size so that it fits in the CPU cache.
_MAX_TABLE_CELLS = 8_192


def find_leaf_nodes(
    splits: Mapping[int, Split], columns: Sequence[np.ndarray], node: int = 1
) -> np.ndarray:
    """Return each row's leaf node ID, or a scalar ID if ``node`` has no split."""
    if node not in splits:
        return np.min_scalar_type(node).type(node)
    column, split_value, is_categorical = splits[node]
    goes_right = (
        columns[column] == split_value
        if is_categorical
        else columns[column] > split_value
    )
    left = find_leaf_nodes(splits, columns, 2 * node)
    right = find_leaf_nodes(splits, columns, 2 * node + 1)
    # Branchless selection is many times faster than np.where, which branches for every row.
    return left ^ (goes_right.view(np.uint8) * (left ^ right))


def margins(
    trees: Iterable[Tree],
    columns: Sequence[np.ndarray],
    base_margin: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Add each row's leaf values to ``base_margin``, in tree order so that identical rows get identical sums."""
    total = base_margin + np.zeros(len(columns[0]))
    for splits, values in trees:
        total += np.take(values, find_leaf_nodes(splits, columns))
    return total


def permuted_margins(
    trees: Sequence[Tree],
    columns: Sequence[np.ndarray],
    permuted: Sequence[np.ndarray],
    num_variants: int,
) -> np.ndarray:
    """Compute ``margins`` for each variant i, replacing column i, if it exists, with ``permuted[i]``.

    Each tree is re-evaluated only for the columns it splits on.
    """
    totals = np.zeros((num_variants, len(columns[0])))
    for splits, values in trees:
        outputs = [np.take(values, find_leaf_nodes(splits, columns))] * num_variants
        for i in {column for column, _, _ in splits.values()}:
            outputs[i] = np.take(
                values,
                find_leaf_nodes(splits, [*columns[:i], permuted[i], *columns[i + 1 :]]),
            )
        for total, output in zip(totals, outputs):
            total += output
    return totals


def margin_probability(margin: np.ndarray) -> np.ndarray:
    return 1 - 1 / (1 + np.exp(2 * margin))


def residuals(sign: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """Return the pseudo-residuals used to fit the next tree: the negative gradient of the logistic loss."""
    return 4 * sign / (1 + np.exp(2 * sign * margin))


def to_numpy_columns(arrays, width: int) -> list[np.ndarray]:
    """Convert an Arrow column of ``width``-element arrays to one NumPy array per position, with nulls as NaN."""
    return list(
        np.ascontiguousarray(
            arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).T
        )
    )


def assign_bins(
    values: np.ndarray, bounds: np.ndarray, is_categorical: bool
) -> np.ndarray:
    """Return the index of the first bound >= each value (equal, if categorical), or ``len(bounds)`` if none."""
    bins = np.searchsorted(bounds, values)
    if is_categorical:
        bins[np.append(bounds, np.nan)[bins] != values] = len(bounds)
    return bins.astype(np.min_scalar_type(len(bounds)))


def bin_encoded_features(
    encoded, bounds: Sequence[np.ndarray], numbers: int
) -> list[np.ndarray]:
    """Bin an Arrow column of encoded features. The first ``numbers`` features are numeric, the rest categorical."""
    columns = to_numpy_columns(encoded, len(bounds))
    return [
        assign_bins(values, bounds[column], column >= numbers)
        for column, values in enumerate(columns)
    ]


def reservoir_samples(
    draws: Iterable[float], size: int, width: int
) -> Iterator[np.ndarray]:
    """Yield samples of ``size`` out of ``width`` indices. Each consumes ``max(width - size, 1)`` uniform draws."""
    remaining = np.arange(size, width)
    for sample_draws in batched(draws, max(len(remaining), 1)):
        reservoir = np.arange(width)
        np.maximum.at(
            reservoir, (np.array(sample_draws) * (remaining + 1)).astype(int), remaining
        )
        yield reservoir[:size]


def packed(batch, bounds: Sequence[np.ndarray], numbers: int, stretches: int) -> bytes:
    """Serialize an Arrow batch of encoded features, label signs, weights and sample flags, binning the features."""
    encoded, sign, weight, flags = batch.columns
    bins = bin_encoded_features(encoded, bounds, numbers)
    return pickle.dumps(
        [
            sign.to_numpy(),
            weight.to_numpy(),
            np.array(to_numpy_columns(flags, stretches), np.uint8),
            *bins,
        ]
    )


def blocks(
    packs: Iterable[bytes], trees: Sequence[Tree], stretch: int
) -> Iterator[tuple]:
    """Deserialize batches and concatenate them into blocks, eight batches at a time.

    Each block includes its margins under ``trees`` and the sample flags for ``stretch``, a group of boosting rounds.
    """
    for group in batched(map(pickle.loads, packs), 8):
        sign, weight, flags, *bins = (
            np.concatenate(parts, axis=-1) for parts in zip(*group)
        )
        # Dictionary-encode the weights, since every pass sends the block to a Python worker again.
        weights, codes = np.unique(weight, return_inverse=True)
        yield bins, sign, weights, codes.astype(
            np.min_scalar_type(len(weights))
        ), flags[stretch], margins(trees, bins)


def level_sums(
    own_blocks: Iterable[tuple],
    recent_trees: Sequence[Tree],
    is_first_tree: bool,
    splits: Mapping[int, Split],
    nodes: Sequence[int],
    first_bins: Sequence[int],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Aggregate split statistics over the rows sampled for the next tree.

    ``recent_trees`` are the trees already fitted in the current group of boosting rounds. Yields the sums of
    weight and weighted residual per bin for each of ``nodes``, and the same two sums plus the weighted squared
    residual for every node reached by the current ``splits``.
    """
    sizes = np.diff(first_bins).tolist()
    # Pack both sums into a complex number to accumulate them in a single pass.
    histograms = {
        group: np.zeros([len(nodes), *(sizes[column] for column in group)], complex)
        for group in _group_columns(sizes)
    }
    node_sums = np.zeros((2 << MAX_DEPTH, 3))
    for bins, sign, weights, codes, flags, margin in own_blocks:
        weight = weights.take(codes)
        residual = (
            sign
            if is_first_tree
            else residuals(sign, margins(recent_trees, bins, margin))
        )
        weighted_residual = weight * residual
        # Unsampled rows are assigned to node 0.
        leaf_ids = find_leaf_nodes(splits, bins) * (flags >> len(recent_trees) & 1)
        leaf_indices = leaf_ids.astype(np.intp)
        for moment, values in enumerate(
            (weight, weighted_residual, weighted_residual * residual)
        ):
            node_sums[:, moment] += np.bincount(leaf_indices, values, len(node_sums))
        node_positions = sum(
            (leaf_ids == node).view(np.uint8) * position
            for position, node in enumerate(nodes, 1)
        )
        active_rows = np.flatnonzero(node_positions > 0)
        values = (
            np.stack(
                [weight.take(active_rows), weighted_residual.take(active_rows)], axis=1
            )
            .view(complex)
            .ravel()
        )
        for group, histogram in histograms.items():
            flat_indices = np.subtract(
                node_positions, 1, dtype=np.min_scalar_type(histogram.size)
            )
            for column in group:
                flat_indices *= sizes[column]
                flat_indices += bins[column]
            np.add.at(
                histogram.ravel(),
                flat_indices.take(active_rows, mode="wrap").astype(np.intp),
                values,
            )
    column_histograms = {
        column: np.einsum(histogram, range(histogram.ndim), [0, axis])
        for group, histogram in histograms.items()
        for axis, column in enumerate(group, 1)
    }
    bin_sums = np.hstack([column_histograms[column] for column in range(len(sizes))])
    yield np.stack([bin_sums.real, bin_sums.imag], axis=1), node_sums


def _group_columns(sizes: Sequence[int]) -> Iterator[tuple[int, ...]]:
    """Yield groups of columns with few enough bin combinations to share a joint histogram built in one pass."""
    remaining = sorted(range(len(sizes)), key=sizes.__getitem__)
    while remaining:
        group = [remaining.pop()]
        while (
            remaining
            and math.prod(max(sizes[column], 2) for column in (*group, remaining[0]))
            <= _MAX_TABLE_CELLS
        ):
            group.append(remaining.pop(0))
        yield tuple(group)


def added(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> list[np.ndarray]:
    return [a + b for a, b in zip(left, right)]
