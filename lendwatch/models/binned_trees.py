"""Shared utilities for fitting random forests and gradient-boosted trees on binned features."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from lendwatch.models.preprocessing import ENCODED, Preprocessor
from lendwatch.models.tree_blocks import (
    Split,
    Tree,
    to_numpy_columns,
    permuted_margins,
    margins,
)
from lendwatch.sources import files

TIE_TOLERANCE = 1e-11
EPSILON = np.finfo(float).eps

# Only numeric split thresholds are estimated from a sample, which is about the same size as MLlib's.
_MIN_BINNING_SAMPLE_ROWS = 10_000
_MIN_ROWS_PER_TASK = 30_000
_MAX_ROWS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class TreeEnsemble:
    """Fitted trees over an encoded array of length ``features``; ``link`` maps their sum to a probability."""

    features: int
    trees: Sequence[Tree]
    link: ClassVar[Callable[[np.ndarray], np.ndarray]]

    def probability(self, encoded_col: str) -> Column:
        trees = self.trees
        num_features = self.features
        link = self.link

        @arrow_udf("double")
        def default_probability(rows: pa.Array) -> pa.Array:
            return pa.array(link(margins(trees, to_numpy_columns(rows, num_features))))

        return default_probability(encoded_col)

    def probabilities_borrowing(
        self, encoded_col: str, donor_col: str, num_variants: int
    ) -> Column:
        """Return an array whose entry i is the ``probability`` with feature i, if any, replaced by the donor's."""
        trees = self.trees
        num_features = self.features
        link = self.link

        @arrow_udf("array<double>")
        def default_probabilities(rows: pa.Array, donors: pa.Array) -> pa.Array:
            scores = link(
                permuted_margins(
                    trees,
                    to_numpy_columns(rows, num_features),
                    to_numpy_columns(donors, num_features),
                    num_variants,
                )
            )
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * num_variants,
                scores.T.ravel(),
            )

        return default_probabilities(encoded_col, donor_col)

    def save(self, spark: SparkSession, path: str) -> None:
        trees = [(list(splits.items()), values) for splits, values in self.trees]
        files.write_json(
            spark, f"{path}/trees.json", {"features": self.features, "trees": trees}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        payload = files.read_json(spark, f"{path}/trees.json")
        trees = [
            ({node: tuple(split) for node, split in splits}, values)
            for splits, values in payload["trees"]
        ]
        return cls(payload["features"], trees)


@dataclass(frozen=True)
class Bins:
    """Split bounds per feature: thresholds for the first ``numbers`` features, category indices for the rest.

    A histogram concatenates the bins of all features. Each has one bin per bound and a final catch-all bin.
    """

    bounds: Sequence[np.ndarray]
    numbers: int
    first_slots: Sequence[int]

    @cached_property
    def first(self) -> list[int]:
        return np.cumsum([0, *(len(bounds) + 1 for bounds in self.bounds)]).tolist()

    @cached_property
    def splits(self) -> list[Split]:
        """All candidate splits, with the bin index in place of the bound."""
        sizes = enumerate(map(len, self.bounds))
        return [
            (column, bin_index, column >= self.numbers)
            for column, size in sizes
            for bin_index in range(size)
        ]

    @cached_property
    def slots(self) -> np.ndarray:
        """The one-hot vector slot tested by each of the ``splits``."""
        splits = map(self.with_bound, self.splits)
        return np.array(
            [
                self.first_slots[column] + is_categorical * bound
                for column, bound, is_categorical in splits
            ],
            int,
        )

    def with_bound(self, split: Split) -> Split:
        column, bin_index, is_categorical = split
        return column, float(self.bounds[column][bin_index]), is_categorical

    def sums_on_the_right(self, histogram: np.ndarray) -> np.ndarray:
        """Return the right child's total weight and weighted residual for each of the ``splits``."""
        feature_histograms = np.split(histogram, self.first[1:-1], axis=1)
        suffix_sums = [
            hist[:, :0:-1].cumsum(axis=1)[:, ::-1]
            for hist in feature_histograms[: self.numbers]
        ]
        return np.hstack(
            [
                *suffix_sums,
                *(hist[:, :-1] for hist in feature_histograms[self.numbers :]),
            ]
        )


def num_tasks_per_pass(spark: SparkSession, num_rows: int) -> int:
    """Return the task count. Training runs many short passes, so use one task per core, within task size limits."""
    num_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _MIN_ROWS_PER_TASK)
    )
    return max(num_cores, math.ceil(num_rows / _MAX_ROWS_PER_TASK))


def sample_for_binning(
    estimator: GBTClassifier | RandomForestClassifier, df: DataFrame, num_rows: int
) -> pa.Table:
    """Sample the same rows that MLlib uses for binning; ``DataFrame.sample`` would select different ones."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        estimator.getSeed()
    ).nextInt()
    sample_rdd = df._jdf.javaRDD().sample(
        False, _sample_fraction(estimator, num_rows), sample_seed
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, df._jdf.schema()), spark
    ).toArrow()


def fit_bins(
    estimator: GBTClassifier | RandomForestClassifier,
    sample: pa.Table,
    preprocessor: Preprocessor,
    num_rows: int,
    total_weight: float,
) -> Bins:
    """Fit bins for ``num_rows`` rows from their ``sample_for_binning`` sample (``ENCODED`` features, ``weight``)."""
    fraction = _sample_fraction(estimator, num_rows)
    columns = to_numpy_columns(
        sample[ENCODED].combine_chunks(), len(preprocessor.feature_names)
    )
    weights = sample["weight"].to_numpy()
    max_bins = min(estimator.getMaxBins(), num_rows)
    num_numeric = len(preprocessor.numeric)
    thresholds = [
        _find_split_thresholds(values, weights, fraction * total_weight, max_bins)
        for values in columns[:num_numeric]
    ]
    category_indices = [
        np.arange(feature.width, dtype=float) for feature in preprocessor.categorical
    ]
    return Bins([*thresholds, *category_indices], num_numeric, preprocessor.first_slots)


def _sample_fraction(
    estimator: GBTClassifier | RandomForestClassifier, num_rows: int
) -> float:
    return min(
        1.0, max(estimator.getMaxBins() ** 2, _MIN_BINNING_SAMPLE_ROWS) / num_rows
    )


def _find_split_thresholds(
    sample: np.ndarray, weights: np.ndarray, expected_weight: float, max_bins: int
) -> np.ndarray:
    """Return midpoints that split a sample into bins of roughly equal weight. Zero gets any remaining weight."""
    values, value_indices = np.unique(sample[sample != 0], return_inverse=True)
    value_weights = np.bincount(value_indices, weights[sample != 0])
    if (
        remaining_weight := expected_weight - value_weights.sum()
    ) > 100 * EPSILON * len(value_indices):
        zero_index = np.searchsorted(values, 0.0)
        values = np.insert(values, zero_index, 0.0)
        value_weights = np.insert(value_weights, zero_index, remaining_weight)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    thresholds = []
    target = expected_weight / max_bins
    cum_weights = value_weights.cumsum().tolist()
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            thresholds.append(midpoint)
            target += expected_weight / max_bins
    return np.array(thresholds)
