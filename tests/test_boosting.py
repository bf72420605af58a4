"""Tests for gradient-boosted trees on training sets that are too large or too wide for MLlib to fit quickly."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from lendwatch.columns import LABEL, LOAN_KEY, SCORE
from lendwatch.models import boosting, tree_blocks
from lendwatch.models.boosting import BoostedTrees, is_supported
from lendwatch.models.candidates import (
    ClassBalance,
    gradient_boosted_trees,
    random_forest,
)
from lendwatch.models.explain import permutation_importance
from lendwatch.models.risk_model import RiskModel
from lendwatch.models.training import BLOCK_BOOSTING_CELLS_KEY, fit_candidates
from lendwatch.sources.scratch import materialize
from tests.support import assert_same_rows


def make_synthetic_loans(spark, start_id: int, num_rows: int, branches: int):
    """Generate synthetic loans with some null features and a default risk that depends on rate, amount and grade."""

    def hash_uniform(salt: int):
        return pmod(xxhash64("id", lit(salt)), 10_000) / 10_000

    default_probability = (
        0.4 * hash_uniform(1)
        + 0.2 * hash_uniform(2)
        + 0.3 * (hash_uniform(3) < 0.3).cast("int")
    )
    return materialize(
        spark.range(start_id, start_id + num_rows).select(
            col("id").alias("loan_id"),
            col("id").alias("customer_id"),
            lit("2025-01-01").cast("date").alias("loan_start_date"),
            (9_000 * hash_uniform(2)).alias("loan_amt"),
            lit(12).alias("tenure"),
            when(hash_uniform(4) < 0.9, hash_uniform(1)).alias("rate"),
            when(hash_uniform(3) < 0.3, "weak")
            .when(hash_uniform(3) < 0.7, "fair")
            .when(hash_uniform(3) < 0.95, "strong")
            .alias("grade"),
            (col("id") % branches).cast("string").alias("branch"),
            (hash_uniform(5) < default_probability).cast("int").alias(LABEL),
        )
    )


def fit_boosted_model(loans_df) -> RiskModel:
    candidates = {
        "boosted": lambda balance: gradient_boosted_trees(balance)
        .setMaxIter(10)
        .setMaxDepth(3)
    }
    return fit_candidates(loans_df, candidates)["boosted"]


@pytest.fixture(scope="module")
def train(spark):
    return make_synthetic_loans(spark, 0, 24_000, branches=1_000)


@pytest.fixture(scope="module")
def unseen(spark):
    return make_synthetic_loans(spark, 24_000, 2_000, branches=1_200)


@pytest.fixture(scope="module")
def model(train):
    return fit_boosted_model(train)


@pytest.fixture(scope="module")
def mllib_model(spark, train):
    spark.conf.set(BLOCK_BOOSTING_CELLS_KEY, str(10**12))
    try:
        return fit_boosted_model(train)
    finally:
        spark.conf.unset(BLOCK_BOOSTING_CELLS_KEY)


def test_wide_training_set_skips_one_hot_expansion_and_matches_mllib(
    model, mllib_model, unseen
):
    assert isinstance(mllib_model.classifier, GBTClassificationModel) and isinstance(
        model.classifier, BoostedTrees
    )
    assert (model.classifier.features, mllib_model.classifier.numFeatures) == (5, 1_006)
    expected = mllib_model.score(unseen, LOAN_KEY).collect()
    assert_same_rows(model.score(unseen, LOAN_KEY).collect(), expected, tolerance=1e-12)


def test_root_split_prediction_saves_passes_and_misprediction_preserves_splits(
    train, monkeypatch
):
    passes, level_sums = [], boosting._level_sums
    monkeypatch.setattr(
        boosting,
        "_level_sums",
        lambda *args, **kwargs: passes.append(1) or level_sums(*args, **kwargs),
    )
    baseline_trees = fit_boosted_model(train).classifier.trees
    assert len(passes) <= 25

    monkeypatch.setattr(
        boosting._RootSplitPredictor, "likely", lambda *_: [(4, 7, True)]
    )
    for (splits, values), expected in zip(
        fit_boosted_model(train).classifier.trees, baseline_trees, strict=True
    ):
        assert splits == expected[0] and values == pytest.approx(expected[1], abs=1e-12)


def test_save_and_load_preserves_scores(spark, model, unseen, tmp_path):
    model.save(str(tmp_path))
    reloaded_scores_df = RiskModel.load(spark, str(tmp_path)).score(
        unseen.repartition(3), LOAN_KEY
    )
    assert_same_rows(
        reloaded_scores_df.collect(),
        model.score(unseen, LOAN_KEY).collect(),
        tolerance=0,
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_set_scores_close_to_its_label(unseen, settings, label):
    settings({BLOCK_BOOSTING_CELLS_KEY: "0"})
    scores = (
        fit_boosted_model(unseen.filter(col(LABEL) == label))
        .score(unseen, [])
        .collect()
    )
    assert len(scores) == 2_000 and all(abs(row[SCORE] - label) < 0.2 for row in scores)


def test_unsupported_params_and_estimators_fall_back_to_mllib(spark):
    balance = ClassBalance(3, 1)
    assert is_supported(gradient_boosted_trees(balance))
    assert not is_supported(gradient_boosted_trees(balance).setMinInstancesPerNode(5))
    assert not is_supported(gradient_boosted_trees(balance).setMaxDepth(8))
    assert not is_supported(
        gradient_boosted_trees(balance).setFeatureSubsetStrategy("sqrt")
    )
    assert not is_supported(random_forest(balance))


def test_permutation_importance_matches_mllib_without_duplicating_rows_per_feature(
    model, mllib_model, unseen, monkeypatch
):
    holdout_df = unseen.withColumn("never_trained_on", lit(1.0))
    expected = permutation_importance(mllib_model, holdout_df).collect()
    monkeypatch.delattr(RiskModel, "score_vectors")
    assert_same_rows(
        permutation_importance(model, holdout_df).collect(), expected, tolerance=1e-12
    )


def test_low_cardinality_columns_share_a_scan_and_keep_separate_histograms():
    bin_counts = [32, 32, 1, 32, 32, 3, 256, 9_000]
    nodes = [5, 6]
    rng = np.random.default_rng(0)
    bins = [
        rng.integers(num_bins, size=5_000).astype(np.min_scalar_type(num_bins - 1))
        for num_bins in bin_counts
    ]
    (labels, sample_mask), class_weights = rng.integers(
        2, size=(2, 5_000), dtype=np.uint8
    ), np.array([1.0, 2.5])
    signed_labels = 2 * labels.astype(np.int8) - 1
    splits = {1: (0, 15, False), 2: (5, 1, True), 3: (1, 7, False)}
    block = bins, signed_labels, class_weights, labels, sample_mask, np.zeros(5_000)

    ((histograms, _),) = tree_blocks.level_sums(
        [block], [], True, splits, nodes, np.cumsum([0, *bin_counts])
    )

    assert len(list(tree_blocks._group_columns(bin_counts))) == 4
    for node_histograms, node in zip(histograms, nodes, strict=True):
        row_weights = (
            class_weights[labels]
            * sample_mask
            * (tree_blocks.find_leaf_nodes(splits, bins) == node)
        )
        for actual, row_values in zip(
            node_histograms, (row_weights, row_weights * signed_labels), strict=True
        ):
            expected = [
                np.bincount(column, row_values, num_bins)
                for column, num_bins in zip(bins, bin_counts)
            ]
            assert np.array_equal(actual, np.concatenate(expected))
