"""Gradient-boosted trees for large training sets, at a cost that does not grow with the one-hot width.

MLlib scans every one-hot slot of every loan at each level of each tree, and the slot count grows with the data.
Here each loan is stored as one small bin index per feature. Tasks aggregate histograms, and only those are sent
to the driver. Binning, row sampling and feature sampling follow ``GBTClassifier``, so the fitted trees are
identical, except where MLlib breaks a tie by floating-point rounding.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.mllib.random import RandomRDDs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, expr, transform

from lendwatch.models import tree_blocks
from lendwatch.models.binned_trees import (
    EPSILON,
    TIE_TOLERANCE,
    Bins,
    TreeEnsemble,
    sample_for_binning,
    fit_bins,
    num_tasks_per_pass,
)
from lendwatch.models.preprocessing import ENCODED, Preprocessor
from lendwatch.models.tree_blocks import Split, Tree, packed

_SUPPORTED_PARAMS = {
    "labelCol",
    "weightCol",
    "maxIter",
    "maxDepth",
    "maxBins",
    "stepSize",
    "subsamplingRate",
    "featureSubsetStrategy",
    "seed",
}

# Cached margins are refreshed after each batch of this many rounds, whose subsampling flags fit in one byte.
_ROUNDS_PER_BATCH = 8
_MAX_SUMS_TO_DRIVER = 64

# A tree's first pass also aggregates both sides of this many candidate root splits; each doubles its histograms.
_NUM_ROOT_CANDIDATES = 2


class BoostedTrees(TreeEnsemble):
    """Trees whose leaf values are scaled by the learning rate and sum to a margin."""

    link = staticmethod(tree_blocks.margin_probability)


class _RootSplitPredictor:
    """Predicts likely root splits for the next tree. Affects only the number of passes, never the chosen splits.

    The previous root's exact histogram is adjusted by the residual changes its tree caused in a row sample.
    """

    def __init__(self, sample: pa.Table, bins: Bins) -> None:
        self._bins = bins
        self._columns = tree_blocks.bin_encoded_features(
            sample[ENCODED].combine_chunks(), bins.bounds, bins.numbers
        )
        self._sign = sample["sign"].to_numpy()
        self._weight = sample["weight"].to_numpy()
        self._margin, self._residual = 0.0, self._sign
        self._root = self._histogram(self._residual)

    def likely(self, slots: np.ndarray, min_weight: float) -> list[Split]:
        right = self._bins.sums_on_the_right(self._root)
        left = self._root[:, : self._bins.first[1]].sum(axis=1, keepdims=True) - right
        valid_indices, gains = _compute_split_gains(
            left, right, np.isin(self._bins.slots, slots), min_weight
        )
        return [
            self._bins.splits[i]
            for i in valid_indices[np.argsort(-gains)[:_NUM_ROOT_CANDIDATES]]
        ]

    def follow(self, tree: Tree, root: np.ndarray) -> None:
        """Update the estimate from a fitted tree and its root histogram."""
        self._margin = tree_blocks.margins([tree], self._columns, self._margin)
        previous_residual, self._residual = self._residual, tree_blocks.residuals(
            self._sign, self._margin
        )
        weight, delta = self._histogram(self._residual - previous_residual)
        self._root = np.stack(
            [root[0], root[1] + root[0] * delta / np.maximum(weight, EPSILON)]
        )

    def _histogram(self, residual: np.ndarray) -> np.ndarray:
        columns_with_sizes = list(zip(self._columns, np.diff(self._bins.first)))
        row_stats = self._weight, self._weight * residual
        return np.stack(
            [
                np.hstack(
                    [
                        np.bincount(column, stat, size)
                        for column, size in columns_with_sizes
                    ]
                )
                for stat in row_stats
            ]
        )


def is_supported(estimator: object) -> bool:
    """Return whether ``fit_boosted_trees`` supports every parameter set on the estimator."""
    return (
        isinstance(estimator, GBTClassifier)
        and {"weightCol"}
        <= {param.name for param in estimator.params if estimator.isSet(param)}
        <= _SUPPORTED_PARAMS
        and 1 <= estimator.getMaxDepth() <= tree_blocks.MAX_DEPTH
        and re.fullmatch(r"0\.\d+|1\.0", estimator.getFeatureSubsetStrategy())
        is not None
    )


def fit_boosted_trees(
    settings: GBTClassifier, rows: DataFrame, preprocessor: Preprocessor
) -> BoostedTrees:
    """Fit on checkpointed rows with ``ENCODED`` features and the label and positive weight named in ``settings``."""
    spark = rows.sparkSession
    sign = (2 * col(settings.getLabelCol()) - 1).cast("tinyint")
    rows = rows.select(
        ENCODED,
        sign.alias("sign"),
        col(settings.getWeightCol()).cast("double").alias("weight"),
    )
    num_rows, total_weight, min_weight = rows.agg(
        count("*"), F.sum("weight"), F.min("weight")
    ).first()
    sample = sample_for_binning(settings, rows, num_rows)
    bins = fit_bins(settings, sample, preprocessor, num_rows, total_weight)
    root_predictor = _RootSplitPredictor(sample, bins)
    packed_rdd = _pack_binned_rows(
        settings, rows, bins, num_tasks_per_pass(spark, num_rows)
    )

    trees: list[Tree] = []
    for batch_index, rounds in enumerate(_batch_rounds(settings)):
        blocks = packed_rdd.mapPartitions(
            partial(tree_blocks.blocks, trees=trees[:], stretch=batch_index)
        )
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for round_index, feature_subsets in zip(
                rounds,
                _sample_feature_subsets(spark, settings, preprocessor.width, rounds),
            ):
                run_pass = partial(
                    _level_sums, blocks, bins, trees[rounds[0] :], round_index == 0
                )
                root_histogram, get_level_sums = _run_root_pass(
                    run_pass, root_predictor.likely(feature_subsets[0], min_weight)
                )
                splits, means = _grow_tree(
                    get_level_sums,
                    bins,
                    iter(feature_subsets),
                    settings.getMaxDepth(),
                    min_weight,
                )
                trees.append(
                    (splits, means * (settings.getStepSize() if round_index else 1.0))
                )
                root_predictor.follow(trees[-1], root_histogram)
        finally:
            blocks.unpersist()
    fitted_trees = [
        ({node: bins.with_bound(splits[node]) for node in splits}, values.tolist())
        for splits, values in trees
    ]
    return BoostedTrees(len(bins.bounds), fitted_trees)


def _batch_rounds(settings: GBTClassifier) -> list[tuple[int, ...]]:
    return list(batched(range(settings.getMaxIter()), _ROUNDS_PER_BATCH))


def _pack_binned_rows(
    settings: GBTClassifier, rows: DataFrame, bins: Bins, num_partitions: int
) -> RDD:
    """Pack binned rows into batches and repartition. Subsampling happens first, so the shuffle cannot affect it."""
    seed = settings.getSeed() + 1
    subsampling_rate = settings.getSubsamplingRate()
    flags = [
        expr(
            " + ".join(
                f"int(rand({seed + round_index}) < {subsampling_rate}D) * {1 << bit}"
                for bit, round_index in enumerate(rounds)
            )
        )
        for rounds in _batch_rounds(settings)
    ]
    pack_batch = partial(
        packed, bounds=bins.bounds, numbers=bins.numbers, stretches=len(flags)
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch({"pack": [pack_batch(batch)]}) for batch in batches)

    packed_df = rows.withColumn("flags", _wide_array(flags)).mapInArrow(
        pack_batches, "pack binary"
    )
    return packed_df.repartition(num_partitions).rdd.map(itemgetter(0))


def _wide_array(numbers: Sequence[Column]) -> Column:
    """Combine large integer expressions into an array, keeping generated methods small enough to compile.

    Whole-stage code generation would put them all in one method. A lambda disables it for the projection, but
    every expression under a lambda is interpreted, so the lambda is applied to a separate empty array.
    """
    return concat(array(*numbers), transform(array().cast("array<int>"), lambda x: x))


def _sample_feature_subsets(
    spark: SparkSession, settings: GBTClassifier, width: int, rounds: Sequence[int]
) -> list[list[np.ndarray]]:
    """Reservoir-sample the slots each node may split on. Return one list per round, in node processing order."""
    subset_size = math.ceil(float(settings.getFeatureSubsetStrategy()) * width)
    num_nodes = 2 ** settings.getMaxDepth() - 1
    sc = spark.sparkContext
    draws_per_round = num_nodes * max(width - subset_size, 1)
    random_rdds = [
        RandomRDDs.uniformRDD(
            sc, draws_per_round, num_nodes, settings.getSeed() + round_index
        )
        for round_index in rounds
    ]
    draws = sc.union([rdd.coalesce(1) for rdd in random_rdds]).collect()
    return [
        list(tree_blocks.reservoir_samples(round_draws, subset_size, width))
        for round_draws in batched(draws, draws_per_round)
    ]


def _level_sums(
    blocks: RDD,
    bins: Bins,
    recent_trees: Sequence[Tree],
    is_first_tree: bool,
    **level: object,
) -> Sequence[np.ndarray]:
    aggregate_partition = partial(
        tree_blocks.level_sums,
        recent_trees=recent_trees,
        is_first_tree=is_first_tree,
        first_bins=bins.first,
        **level,
    )
    sums = blocks.mapPartitions(aggregate_partition)
    return (
        sums.reduce
        if blocks.getNumPartitions() <= _MAX_SUMS_TO_DRIVER
        else sums.treeReduce
    )(tree_blocks.added)


def _run_root_pass(
    run_pass: Callable[..., Sequence[np.ndarray]], likely: Sequence[Split]
) -> tuple[np.ndarray, Callable[..., Sequence[np.ndarray]]]:
    """Return the root histogram and a level-sums function reusing this pass for the root and its likely children.

    Rows are aggregated separately for every combination of the likely splits' sides, still in a single scan.
    """
    leaves = np.arange(1 << len(likely), 2 << len(likely))
    speculative_splits = {
        node: likely[node.bit_length() - 1] for node in range(1, len(leaves))
    }
    bin_sums, leaf_sums = run_pass(splits=speculative_splits, nodes=leaves.tolist())

    def get_level_sums(
        splits: Mapping[int, Split], nodes: Sequence[int]
    ) -> Sequence[np.ndarray]:
        if not splits:
            leaf_to_node = np.ones_like(leaves)
        elif len(splits) == 1 and splits[1] in likely:
            leaf_to_node = 2 + (leaves >> likely[::-1].index(splits[1]) & 1)
        else:
            return run_pass(splits=splits, nodes=nodes)
        node_sums = np.zeros_like(leaf_sums)
        np.add.at(node_sums, leaf_to_node, leaf_sums[leaves])
        return (
            np.stack([bin_sums[leaf_to_node == node].sum(axis=0) for node in nodes]),
            node_sums,
        )

    return bin_sums.sum(axis=0), get_level_sums


def _grow_tree(
    get_level_sums: Callable[..., Sequence[np.ndarray]],
    bins: Bins,
    feature_subsets: Iterator[np.ndarray],
    depth: int,
    min_weight: float,
) -> tuple[dict[int, Split], np.ndarray]:
    """Grow one regression tree level by level and return its splits and mean residuals by node.

    Uses histogram subtraction: only the lower-weight child is aggregated, and its sibling is derived from the parent.
    """
    splits = {}
    means = np.zeros(2 << depth)
    histograms = {}
    level_nodes, nodes_to_aggregate = [1], [1]
    for _ in range(depth):
        bin_sums, node_sums = get_level_sums(
            splits=dict(splits), nodes=nodes_to_aggregate
        )
        histograms.update(zip(nodes_to_aggregate, bin_sums))
        histograms.update(
            {
                node ^ 1: histograms[node // 2] - histograms[node]
                for node in nodes_to_aggregate
                if node > 1
            }
        )
        parents, level_nodes, nodes_to_aggregate = level_nodes, [], []
        for node in parents:
            weight, residual_sum, sum_of_squares = node_sums[node]
            means[node] = residual_sum / weight if weight else 0.0
            if abs(sum_of_squares - residual_sum * means[node]) <= EPSILON * weight:
                continue
            right = bins.sums_on_the_right(histograms[node])
            left = node_sums[node, :2, None] - right
            best_index = _find_best_split(
                left, right, bins, next(feature_subsets), min_weight
            )
            if best_index is not None:
                splits[node] = bins.splits[best_index]
                children = [2 * node, 2 * node + 1]
                means[children] = [
                    side[1, best_index] / side[0, best_index] for side in (left, right)
                ]
                nodes_to_aggregate.append(
                    children[int(right[0, best_index] < left[0, best_index])]
                )
                # Children get feature subsets in reverse order. MLlib sorts a categorical split's children by mean.
                _, _, is_categorical = splits[node]
                level_nodes[:0] = reversed(
                    sorted(children, key=means.item) if is_categorical else children
                )
        if not level_nodes:
            break
    return splits, means


def _find_best_split(
    left: np.ndarray,
    right: np.ndarray,
    bins: Bins,
    slots: np.ndarray,
    min_weight: float,
) -> int | None:
    """Return the index of the split on ``slots`` that reduces variance most, if any; ties go to the earlier slot."""
    slot_ranks = np.full(bins.first_slots[-1], -1)
    slot_ranks[slots] = np.arange(len(slots))
    slot_ranks = slot_ranks[bins.slots]
    valid_indices, gains = _compute_split_gains(
        left, right, slot_ranks >= 0, min_weight
    )
    if not gains.any():
        return None
    best_indices = valid_indices[gains >= gains.max() * (1 - TIE_TOLERANCE)]
    return int(best_indices[slot_ranks[best_indices].argmin()])


def _compute_split_gains(
    left: np.ndarray, right: np.ndarray, is_candidate: np.ndarray, min_weight: float
) -> Sequence[np.ndarray]:
    """Return the indices of candidate splits with two non-empty children, and their unnormalized variance reduction."""
    valid_indices = np.flatnonzero(
        is_candidate & (np.minimum(left[0], right[0]) > min_weight / 2)
    )
    (left_weight, left_total), (right_weight, right_total) = (
        left[:, valid_indices],
        right[:, valid_indices],
    )
    return (
        valid_indices,
        left_weight
        * right_weight
        * (left_total / left_weight - right_total / right_weight) ** 2,
    )
