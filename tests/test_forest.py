"""Tests for random forests on training sets that are too large or too wide for MLlib to fit quickly."""

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql.functions import col

from lendwatch.columns import LABEL, LOAN_KEY, SCORE
from lendwatch.models.candidates import (
    ClassBalance,
    gradient_boosted_trees,
    random_forest,
)
from lendwatch.models.explain import permutation_importance
from lendwatch.models.forest import Forest, is_supported
from lendwatch.models.risk_model import RiskModel
from lendwatch.models.training import (
    BLOCK_BOOSTING_CELLS_KEY,
    FITTING_TASKS_KEY,
    fit_candidates,
)
from tests.support import assert_same_rows
from tests.test_boosting import make_synthetic_loans

# Setting a param that the block-based trainer does not support, even to its default, forces the MLlib fallback.
FOREST_IMPLEMENTATIONS = {
    "blocks": random_forest,
    "mllib": lambda balance: random_forest(balance).setImpurity("gini"),
}


@pytest.fixture(scope="module")
def unseen(spark):
    return make_synthetic_loans(spark, 24_000, 2_000, branches=1_200)


@pytest.fixture(scope="module")
def models(spark):
    return fit_candidates(
        make_synthetic_loans(spark, 0, 24_000, branches=1_000), FOREST_IMPLEMENTATIONS
    )


def assert_same_scores(models, loans_df) -> None:
    assert isinstance(models["blocks"].classifier, Forest)
    assert isinstance(models["mllib"].classifier, RandomForestClassificationModel)
    assert_same_rows(
        *(model.score(loans_df, LOAN_KEY).collect() for model in models.values()),
        tolerance=1e-12,
    )


def test_wide_training_set_skips_one_hot_expansion_and_matches_mllib(models, unseen):
    assert (
        models["blocks"].classifier.features,
        models["mllib"].classifier.numFeatures,
    ) == (5, 1_006)
    assert_same_scores(models, unseen)


def test_scores_match_mllib_at_max_depth(spark, unseen, settings):
    settings({BLOCK_BOOSTING_CELLS_KEY: "0"})
    deep_models = fit_candidates(
        make_synthetic_loans(spark, 0, 24_000, branches=10), FOREST_IMPLEMENTATIONS
    )
    assert (
        max(max(splits) for splits, _ in deep_models["blocks"].classifier.trees) >= 128
    )
    assert_same_scores(deep_models, unseen)


def test_scores_match_mllib_with_empty_partitions_and_bootstrap_samples(
    spark, unseen, settings
):
    settings({BLOCK_BOOSTING_CELLS_KEY: "0", FITTING_TASKS_KEY: "5"})
    loans_df = make_synthetic_loans(spark, 0, 2, branches=2).withColumn(
        LABEL, col("loan_id").cast("int")
    )
    assert_same_scores(fit_candidates(loans_df, FOREST_IMPLEMENTATIONS), unseen)


@pytest.mark.parametrize("label", [0, 1])
def test_forest_trained_on_single_class_predicts_that_class(unseen, settings, label):
    settings({BLOCK_BOOSTING_CELLS_KEY: "0"})
    model = fit_candidates(
        unseen.filter(col(LABEL) == label), {"forest": random_forest}
    )["forest"]
    scores = [row[SCORE] for row in model.score(unseen, []).collect()]
    assert (
        scores == pytest.approx([label] * 2_000, abs=1e-12)
        and 0 <= min(scores) <= max(scores) <= 1
    )


def test_save_and_load_preserves_scores(spark, models, unseen, tmp_path):
    models["blocks"].save(str(tmp_path))
    reloaded_scores_df = RiskModel.load(spark, str(tmp_path)).score(
        unseen.repartition(3), LOAN_KEY
    )
    assert_same_rows(
        reloaded_scores_df.collect(),
        models["blocks"].score(unseen, LOAN_KEY).collect(),
        tolerance=0,
    )


def test_permutation_importance_matches_mllib(models, unseen):
    assert_same_rows(
        *(permutation_importance(model, unseen).collect() for model in models.values()),
        tolerance=1e-12,
    )


def test_unsupported_params_and_estimators_fall_back_to_mllib(spark):
    balance = ClassBalance(3, 1)
    assert is_supported(random_forest(balance))
    assert not is_supported(random_forest(balance).setSubsamplingRate(0.5))
    assert not is_supported(random_forest(balance).setMaxDepth(20))
    assert not is_supported(random_forest(balance).setFeatureSubsetStrategy("all"))
    assert not is_supported(gradient_boosted_trees(balance))
