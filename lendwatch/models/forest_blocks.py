"""Executor-side functions that process blocks of rows during random forest training."""

import pickle
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle

from lendwatch.models.tree_blocks import Split, bin_encoded_features

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACK_SCHEMA = "part bigint, pack binary"

_DRAW_BATCH_SIZE = 100_000


def packed_cells(
    batches: Iterable[pa.RecordBatch], bounds: Sequence[np.ndarray], numbers: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's encoded features and labels into one integer per row and feature: ``2 * bin + label``."""
    dtypes = [
        np.min_scalar_type(2 * len(column_bounds) + 1) for column_bounds in bounds
    ]
    chunks = []
    for encoded, label in (batch.columns for batch in batches):
        labels = label.to_numpy().astype(np.uint8)
        chunks.append(
            [
                2 * bins.astype(dtype) + labels
                for bins, dtype in zip(
                    bin_encoded_features(encoded, bounds, numbers), dtypes
                )
            ]
        )
    if chunks:
        payload = pickle.dumps([np.concatenate(column) for column in zip(*chunks)])
        yield pa.record_batch(
            {"part": [TaskContext.get().partitionId()], "pack": [payload]}
        )


def counted_draws(
    part: int, drawn: Iterator[int], sizes: Mapping[int, int], trees: int
) -> Iterator[tuple]:
    """Yield a partition's bootstrap counts per tree and row, given sampled indices ``row * trees + tree_id``."""
    counts = np.zeros(sizes.get(part, 0) * trees, np.uint8)
    while len(indices := np.fromiter(islice(drawn, _DRAW_BATCH_SIZE), np.intp)):
        np.add.at(counts, indices[indices < len(counts)], np.uint8(1))
    yield part, np.ascontiguousarray(counts.reshape(-1, trees).T)


def level_counts(
    own_blocks: Iterable[Sequence],
    growing: Mapping[int, tuple[Mapping[int, Split], Mapping[int, np.ndarray]]],
    sizes: Sequence[int],
    first_slots: Sequence[int],
    numbers: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's bootstrapped class counts for its frontier nodes and the right side of their candidate splits.

    ``growing`` holds each tree's current splits and the feature slots of its frontier nodes. ``sizes`` holds the
    number of bin boundaries per column. Counts are ordered by ascending node ID, with each node's totals first,
    followed by its candidate splits in ascending order.
    """
    candidates = {
        tree_id: _group_slots_by_column(slots_by_node, first_slots)
        for tree_id, (_, slots_by_node) in growing.items()
    }
    histograms = {}
    for packed_columns, bootstrap_counts in own_blocks:
        for tree_id, (splits, slots_by_node) in growing.items():
            rows_by_node = dict(
                _iter_leaf_rows(
                    splits,
                    packed_columns,
                    np.flatnonzero(bootstrap_counts[tree_id] > 0),
                )
            )
            counts = []
            for node in sorted(slots_by_node):
                row_indices = rows_by_node[node]
                sample_weights = (
                    bootstrap_counts[tree_id].take(row_indices).astype(float)
                )
                right_counts = []
                for column, levels in candidates[tree_id][node].items():
                    bin_counts = np.bincount(
                        packed_columns[column].take(row_indices),
                        sample_weights,
                        2 * sizes[column] + 2,
                    ).reshape(-1, 2)
                    right_counts.append(
                        bin_counts[:0:-1].cumsum(axis=0)[::-1]
                        if column < numbers
                        else bin_counts[levels]
                    )
                counts += [
                    np.bincount(
                        packed_columns[0].take(row_indices) & 1, sample_weights, 2
                    )[None],
                    *right_counts,
                ]
            histograms[tree_id] = histograms.get(tree_id, 0) + np.concatenate(counts)
    yield from histograms.items()


def _group_slots_by_column(
    slots_by_node: Mapping[int, np.ndarray], first_slots: Sequence[int]
) -> dict[int, dict[int, list[int]]]:
    """Group each node's feature slots by column, as ascending offsets within that column."""
    column_by_slot = np.repeat(
        np.arange(len(first_slots) - 1), np.diff(first_slots)
    ).tolist()
    offsets_by_node = {}
    for node, slots in slots_by_node.items():
        offsets = offsets_by_node[node] = {}
        for slot in sorted(slots.tolist()):
            offsets.setdefault(column_by_slot[slot], []).append(
                slot - first_slots[column_by_slot[slot]]
            )
    return offsets_by_node


def _iter_leaf_rows(
    splits: Mapping[int, Split],
    packed_columns: Sequence[np.ndarray],
    row_indices: np.ndarray,
    node: int = 1,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf node with the indices of the rows routed to it."""
    if node not in splits:
        yield node, row_indices
        return
    column, split_bin, is_categorical = splits[node]
    bins = packed_columns[column].take(row_indices) >> 1
    goes_right = bins == split_bin if is_categorical else bins > split_bin
    yield from _iter_leaf_rows(
        splits, packed_columns, row_indices.compress(~goes_right), 2 * node
    )
    yield from _iter_leaf_rows(
        splits, packed_columns, row_indices.compress(goes_right), 2 * node + 1
    )


def vote_probability(votes: np.ndarray) -> np.ndarray:
    """Cap summed votes at 1, since floating-point rounding can push a unanimous vote slightly above it."""
    return np.minimum(votes, 1.0)
