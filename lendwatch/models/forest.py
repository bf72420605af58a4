"""Random forest training for large datasets, with a per-row cost independent of the one-hot width.

MLlib stores every one-hot slot for every row, and the slot count grows with the data. Here each row is stored as one
small integer per feature and one per tree. Each pass grows all trees by one level, and only histograms are collected
to the driver. Binning, bootstrap sampling and feature subsampling replicate ``RandomForestClassifier``, so the fitted
trees are identical except where MLlib breaks a tie through floating-point rounding.
"""

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.random import RandomRDDs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from lendwatch.models import forest_blocks
from lendwatch.models.binned_trees import (
    EPSILON,
    TIE_TOLERANCE,
    Bins,
    TreeEnsemble,
    sample_for_binning,
    fit_bins,
    num_tasks_per_pass,
)
from lendwatch.models.forest_blocks import PACK_SCHEMA, counted_draws, packed_cells
from lendwatch.models.preprocessing import ENCODED, Preprocessor
from lendwatch.models.tree_blocks import Split, Tree, reservoir_samples

_SUPPORTED_PARAMS = {
    "labelCol",
    "weightCol",
    "numTrees",
    "maxDepth",
    "minInstancesPerNode",
    "featureSubsetStrategy",
    "cacheNodeIds",
    "seed",
}

# A level's histograms must fit in one task, so forests that could exceed this leaf count fall back to MLlib.
_MAX_LEAVES = 1 << 15


class Forest(TreeEnsemble):
    """A tree ensemble whose leaf values are the weighted default rate divided by the number of trees."""

    link = staticmethod(forest_blocks.vote_probability)


@dataclass
class _GrowingTree:
    """A partially trained tree: its current splits and the weighted class counts of each node."""

    splits: dict[int, Split] = field(default_factory=dict)
    weights: dict[int, np.ndarray] = field(default_factory=dict)

    def divide(
        self, node: int, split: Split, left: np.ndarray, right: np.ndarray
    ) -> list[int]:
        """Split a node and return its impure children.

        As in MLlib, the children of a categorical split are ordered by weighted default count.
        """
        children, (_, _, is_categorical) = [2 * node, 2 * node + 1], split
        self.splits[node] = split
        self.weights.update(zip(children, (left, right)))
        if is_categorical and right[1] < left[1]:
            children.reverse()
        return [child for child in children if self.weights[child].all()]

    def finished(self, bins: Bins, trees: int) -> Tree:
        """Return the final tree, pruning splits whose two leaves predict the same class."""
        splits = {}
        for node in sorted(self.splits, reverse=True):
            left, right = 2 * node, 2 * node + 1
            if (
                left in splits
                or right in splits
                or self.weights[left].argmax() != self.weights[right].argmax()
            ):
                splits[node] = bins.with_bound(self.splits[node])
        values = [0.0] * (max(self.weights) + 1)
        for node, (repaid, defaulted) in self.weights.items():
            values[node] = float(defaulted and defaulted / (repaid + defaulted) / trees)
        return splits, values


def is_supported(estimator: object) -> bool:
    """Return whether ``fit_forest`` supports the estimator and every parameter set on it."""
    return (
        isinstance(estimator, RandomForestClassifier)
        and {"weightCol"}
        <= {param.name for param in estimator.params if estimator.isSet(param)}
        <= _SUPPORTED_PARAMS
        and estimator.getMaxDepth() >= 1
        and estimator.getNumTrees() << estimator.getMaxDepth() <= _MAX_LEAVES
        and estimator.getFeatureSubsetStrategy() == "sqrt"
    )


def fit_forest(
    settings: RandomForestClassifier, rows: DataFrame, preprocessor: Preprocessor
) -> Forest:
    """Fit a random forest using the parameters of ``settings``.

    ``rows`` must be checkpointed and contain ``ENCODED`` and the configured label and class weight columns.
    """
    label = col(settings.getLabelCol()).cast("int")
    weight = col(settings.getWeightCol()).cast("double")
    rows = rows.select(ENCODED, label.alias("label"), weight.alias("weight"))
    counts_pdf = (
        rows.groupBy(spark_partition_id().alias("part"), "label", "weight")
        .count()
        .toArrow()
        .to_pandas()
    )
    weights_by_class = counts_pdf.groupby("label")["weight"]
    partition_sizes = counts_pdf.groupby("part")["count"].sum().to_dict()
    if weights_by_class.nunique().max() > 1:
        raise ValueError("The forest needs one weight for all loans of a class.")
    num_rows = sum(partition_sizes.values())
    class_weights = weights_by_class.first().reindex([0, 1], fill_value=0.0).to_numpy()
    sample = sample_for_binning(settings, rows, num_rows)
    bins = fit_bins(
        settings,
        sample,
        preprocessor,
        num_rows,
        math.fsum(counts_pdf["weight"] * counts_pdf["count"]),
    )

    blocks = _build_blocks(settings, rows, bins, partition_sizes).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        trees = _grow_trees(rows.sparkSession, settings, blocks, bins, class_weights)
    finally:
        blocks.unpersist()
    non_empty_trees = [tree for tree in trees if tree.weights[1].any()]
    return Forest(
        len(bins.bounds),
        [tree.finished(bins, len(non_empty_trees)) for tree in non_empty_trees],
    )


def _build_blocks(
    settings: RandomForestClassifier,
    rows: DataFrame,
    bins: Bins,
    sizes: Mapping[int, int],
) -> RDD:
    """Join each partition's binned rows with their bootstrap counts and distribute the blocks across tasks."""
    spark = rows.sparkSession
    num_trees = settings.getNumTrees()
    packed_df = rows.drop("weight").mapInArrow(
        partial(packed_cells, bounds=bins.bounds, numbers=bins.numbers), PACK_SCHEMA
    )
    samples = _draw_bootstrap_samples(
        spark.sparkContext,
        max(sizes) + 1,
        max(sizes.values()) * num_trees,
        settings.getSeed(),
    )
    bootstrap_counts = samples.mapPartitionsWithIndex(
        partial(counted_draws, sizes=sizes, trees=num_trees)
    )
    return (
        packed_df.rdd.mapValues(pickle.loads)
        .join(bootstrap_counts, num_tasks_per_pass(spark, sum(sizes.values())))
        .values()
    )


def _draw_bootstrap_samples(
    sc: SparkContext, num_partitions: int, size: int, seed: int
) -> RDD:
    """Sample ``range(size)`` with replacement in each partition.

    Uses the JVM's ``sampleByKey`` because, unlike the Python version, it reproduces MLlib's bootstrap samples.
    """
    indices_rdd = sc._jsc.sc().range(0, size, 1, 1).toJavaRDD()
    keyed_rdd = sc._jsc.parallelize([0] * num_partitions, num_partitions).cartesian(
        indices_rdd
    )
    return callJavaFunc(sc, keyed_rdd.sampleByKey(True, {0: 1.0}, seed + 1).values)


def _sample_feature_subsets(
    spark: SparkSession, settings: RandomForestClassifier, width: int
) -> Iterator[np.ndarray]:
    """Return an iterator over reservoir samples of candidate feature slots, one per node of the forest."""
    subset_size = math.ceil(math.sqrt(width))
    max_nodes = settings.getNumTrees() * (2 ** settings.getMaxDepth() - 1)
    uniform_rdd = RandomRDDs.uniformRDD(
        spark.sparkContext,
        max_nodes * max(width - subset_size, 1),
        max_nodes,
        settings.getSeed(),
    )
    uniform_rdd = uniform_rdd.coalesce(spark.sparkContext.defaultParallelism)
    return iter(
        uniform_rdd.mapPartitions(
            partial(reservoir_samples, size=subset_size, width=width)
        ).collect()
    )


def _grow_trees(
    spark: SparkSession,
    settings: RandomForestClassifier,
    blocks: RDD,
    bins: Bins,
    class_weights: np.ndarray,
) -> list[_GrowingTree]:
    """Grow all trees breadth-first, with one pass over the blocks per level."""
    width = bins.first_slots[-1]
    min_instances = settings.getMinInstancesPerNode()
    feature_subsets = _sample_feature_subsets(spark, settings, width)
    splits_by_slot = np.split(
        np.arange(len(bins.slots)), np.searchsorted(bins.slots, np.arange(1, width))
    )
    trees = [_GrowingTree() for _ in range(settings.getNumTrees())]
    frontier = [(tree_id, 1) for tree_id in range(len(trees))]
    for _ in range(settings.getMaxDepth()):
        slots_by_tree: dict[int, dict[int, np.ndarray]] = {}
        # Assign feature subsets to nodes in reverse order.
        for tree_id, node in reversed(frontier):
            slots_by_tree.setdefault(tree_id, {})[node] = next(feature_subsets)
        histograms = _compute_level_histograms(blocks, bins, trees, slots_by_tree)
        frontier = []
        for tree_id in _mllib_tree_order(spark, sorted(slots_by_tree)):
            tree, slots_by_node = trees[tree_id], slots_by_tree[tree_id]
            candidates = {
                node: np.concatenate(
                    [splits_by_slot[slot] for slot in slots_by_node[node]]
                )
                for node in sorted(slots_by_node)
            }
            counts_by_node = dict(
                zip(
                    candidates,
                    np.split(
                        histograms[tree_id],
                        np.cumsum([len(splits) + 1 for splits in candidates.values()]),
                    ),
                )
            )
            for node in slots_by_node:
                total = counts_by_node[node][0]
                right = counts_by_node[node][1 + candidates[node].argsort().argsort()]
                tree.weights[node] = total * class_weights
                best = _find_best_split(
                    total - right, right, class_weights, min_instances
                )
                if best is not None:
                    child_weights = (total - right[best]) * class_weights, right[
                        best
                    ] * class_weights
                    frontier += [
                        (tree_id, child)
                        for child in tree.divide(
                            node, bins.splits[candidates[node][best]], *child_weights
                        )
                    ]
        if not frontier:
            break
    return trees


def _compute_level_histograms(
    blocks: RDD,
    bins: Bins,
    trees: Sequence[_GrowingTree],
    slots_by_tree: Mapping[int, Mapping[int, np.ndarray]],
) -> dict[int, np.ndarray]:
    aggregate_partition = partial(
        forest_blocks.level_counts,
        growing={
            tree_id: (trees[tree_id].splits, slots_by_node)
            for tree_id, slots_by_node in slots_by_tree.items()
        },
        sizes=[len(bounds) for bounds in bins.bounds],
        first_slots=bins.first_slots,
        numbers=bins.numbers,
    )
    return (
        blocks.mapPartitions(aggregate_partition)
        .reduceByKey(add, min(blocks.getNumPartitions(), len(slots_by_tree)))
        .collectAsMap()
    )


def _mllib_tree_order(spark: SparkSession, trees: Sequence[int]) -> list[int]:
    """Return tree IDs in Scala map iteration order, which MLlib follows when sampling feature subsets."""
    keys = spark._jvm.PythonUtils.toScalaMap(dict.fromkeys(trees, 0)).keysIterator()
    return [int(tree_id) for tree_id in keys.mkString(" ").split()]


def _find_best_split(
    left: np.ndarray, right: np.ndarray, class_weights: np.ndarray, min_instances: int
) -> int | None:
    """Return the index of the first valid split with the highest Gini gain, or None if none reduces impurity.

    ``left`` and ``right`` hold the per-class row counts on each side of every candidate split.
    """
    valid_splits = np.flatnonzero(
        np.minimum(left.sum(axis=1), right.sum(axis=1)) >= min_instances
    )
    left = left[valid_splits] * class_weights
    right = right[valid_splits] * class_weights
    left_weight = left.sum(axis=1)
    right_weight = right.sum(axis=1)
    rate_diff = left[:, 1] / left_weight - right[:, 1] / right_weight
    gains = (
        2 * left_weight * right_weight * (rate_diff / (left_weight + right_weight)) ** 2
    )
    if gains.max(initial=0.0) < EPSILON:
        return None
    return int(valid_splits[np.argmax(gains >= gains.max() * (1 - TIE_TOLERANCE))])
