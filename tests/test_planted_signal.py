"""Tests for the model jobs on edge-case tables where only the loan amount predicts default."""

import math

import pytest

from lendwatch.columns import LABEL, LOAN_KEY, MONTH, SCORE, SPLIT
from lendwatch.models.risk_model import RiskModel
from lendwatch.models.split import HOLDOUT
from lendwatch.plans import training
from lendwatch.plans.scoring import application_scoring
from lendwatch.plans.validation import EmptyTableError
from lendwatch.sources import datamart
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import APPLICATIONS
from lendwatch.streaming.applications import stream_application_scoring
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, pairwise_auc, read_rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("planted")
    write_edge_case_tables(directory, rows=3000)
    return str(directory)


@pytest.mark.parametrize(
    "job", [training.train_random_forest, training.train_boosted_trees]
)
def test_tree_models_learn_signal_and_scores_match_after_reload(
    spark, data_dir, tmp_path, job
):
    scored_rows = job(spark, data_dir, str(tmp_path)).collect()
    holdout_rows = [row for row in scored_rows if row[SPLIT] == HOLDOUT]
    assert len(holdout_rows) == math.ceil(len(scored_rows) / 4) and all(
        0 <= row[SCORE] <= 1 for row in scored_rows
    )
    assert (
        pairwise_auc(
            [row[LABEL] for row in holdout_rows], [row[SCORE] for row in holdout_rows]
        )
        > 0.7
    )

    (model_path,) = (tmp_path / "candidates").iterdir()
    silver_df = Datamart.at(spark, str(tmp_path)).read(datamart.SILVER)
    rescored_rows = (
        RiskModel.load(spark, str(model_path)).score(silver_df, LOAN_KEY).collect()
    )
    assert_same_rows(
        rescored_rows,
        [(*row[: len(LOAN_KEY)], row[SCORE]) for row in scored_rows],
        tolerance=0,
    )


def test_loan_amount_ranks_first_and_unused_features_have_zero_importance(
    spark, data_dir, quick_candidates
):
    candidates = {
        "stump": lambda balance: quick_candidates["stump"](
            balance
        ).setFeatureSubsetStrategy("all")
    }
    importance_df = training.permutation_feature_importance(
        spark, data_dir, candidates=candidates
    )
    top_row, *other_rows = importance_df.sort("importance_rank").collect()
    assert top_row.feature == "loan_amt" and top_row.permuted_auc == pytest.approx(
        0.5, abs=0.1
    )
    assert len(other_rows) == 43 and {row.importance for row in other_rows} == {0}


def test_scores_all_applications_despite_missing_values(
    spark, data_dir, empty_dir, tmp_path, quick_candidates
):
    root = str(tmp_path)
    champion, challenger = training.train_and_select_model(
        spark, data_dir, root, quick_candidates
    ).collect()
    assert champion.selected and not challenger.selected and champion.roc_auc > 0.7

    scored_rows = application_scoring(spark, data_dir, root).collect()
    assert {row.loan_id for row in scored_rows} == {
        row["loan_id"] for row in read_rows(data_dir, APPLICATIONS)
    } - {None}
    assert all(
        0 <= row[SCORE] <= 1 and (row[MONTH] is None) == (row.loan_start_date is None)
        for row in scored_rows
    )
    streamed_rows = (
        stream_application_scoring(spark, data_dir, root)
        .select("loan_id", SCORE)
        .collect()
    )
    assert_same_rows(
        streamed_rows, [(row.loan_id, row[SCORE]) for row in scored_rows], tolerance=0
    )
    with pytest.raises(EmptyTableError):
        application_scoring(spark, empty_dir, root)
