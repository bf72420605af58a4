"""Tests for the production candidate models, using their full hyperparameters on the sample tables."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from lendwatch import cli
from lendwatch.columns import LABEL, LOAN_KEY, MONTH, PSI, SCORE, SPLIT
from lendwatch.models.candidates import BENCHMARK, CANDIDATES, single_candidate
from lendwatch.models.explain import permutation_importance
from lendwatch.models.odds import odds_ratios
from lendwatch.models.risk_model import RiskModel, score_with_models
from lendwatch.models.split import HOLDOUT, SEED, TRAIN, with_split
from lendwatch.models.training import fit_candidates, select_model
from lendwatch.operators.features import categorical_features, numeric_features
from lendwatch.operators.ordering import with_random_row_number
from lendwatch.plans import training
from lendwatch.plans.scoring import application_scoring, batch_inference
from lendwatch.plans.silver import APPLICATION_FEATURES, silver_training_table
from lendwatch.plans.silver_sql import SILVER_TRAINING_TABLE
from lendwatch.sources import datamart
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import APPLICATIONS, CUSTOMER_FEEDS, RAW_FEEDS
from lendwatch.streaming.applications import stream_application_scoring
from tests.support import (
    as_arrow,
    assert_matches_sql,
    assert_same_rows,
    pairwise_auc,
    reference_psi,
    read_rows,
    write_source,
)


@pytest.fixture(scope="module", autouse=True)
def long_fits(spark, sample_dir, request):
    """Start the selected slow tests' training jobs in the background so they overlap with other tests."""
    large_data_dir = str(Path(sample_dir).with_name("sf0.1"))
    jobs = {
        "backtest": lambda: training.out_of_time_backtest(spark, sample_dir).collect(),
        "importance": lambda: training.permutation_feature_importance(
            spark, large_data_dir
        ).collect(),
    }
    requested_fixtures = {
        name for item in request.session.items for name in item.fixturenames
    }
    with ThreadPoolExecutor() as pool:
        yield {
            name: pool.submit(job)
            for name, job in jobs.items()
            if name in requested_fixtures
        }


@pytest.fixture
def backtest(long_fits):
    return long_fits["backtest"].result()


@pytest.fixture
def importance(long_fits):
    return long_fits["importance"].result()


@pytest.fixture(scope="module")
def mart(spark, sample_dir, tmp_path_factory):
    """Return a datamart populated by a single direct pipeline run from the CLI."""
    root = str(tmp_path_factory.mktemp("mart"))
    cli.main(["run", "--data", sample_dir, "--root", root])
    return Datamart.at(spark, root)


@pytest.fixture(scope="module")
def silver(mart):
    return mart.read(datamart.SILVER).checkpoint()


@pytest.fixture(scope="module")
def holdout(silver):
    return with_split(silver).where(col(SPLIT) == HOLDOUT)


def compute_auc(rows) -> float:
    return pairwise_auc([row[LABEL] for row in rows], [row[SCORE] for row in rows])


def test_all_candidates_reach_expected_auc_and_best_model_is_saved(
    mart, silver, holdout
):
    results = mart.read(datamart.TRAINING_METRICS).collect()
    loan_count = silver.count()
    assert {row.model_name for row in results} == {
        "logistic_regression",
        "random_forest",
        "gradient_boosted_trees",
    }
    assert [row.selected for row in results] == [True, False, False]
    assert 0.90 > results[0].roc_auc >= results[1].roc_auc >= results[2].roc_auc > 0.68
    assert all(
        (row.holdout_rows, row.train_rows)
        == (math.ceil(loan_count / 4), loan_count * 3 // 4)
        for row in results
    )
    assert json.loads(Path(mart.path(datamart.MODEL_METADATA)).read_text()) == {
        "best_model": results[0].model_name,
        "selection_metric": "roc_auc",
        "roc_auc": results[0].roc_auc,
    }
    reloaded_model = training.get_model_store(mart).load()
    assert compute_auc(
        reloaded_model.score(holdout, [LABEL]).collect()
    ) == pytest.approx(results[0].roc_auc, abs=1e-12)


def test_monitoring_metrics_match_predictions_from_same_run(mart, sample_dir):
    assert_matches_sql(mart.read(datamart.SILVER), SILVER_TRAINING_TABLE, sample_dir)
    predictions = mart.read(datamart.PREDICTIONS).collect()
    monthly_metrics = mart.read(datamart.MONITORING).collect()
    assert [metrics[MONTH] for metrics in monthly_metrics] == sorted(
        {row[MONTH] for row in predictions}
    )
    baseline_scores = [
        row[SCORE] for row in predictions if row[MONTH] == monthly_metrics[0][MONTH]
    ]
    for metrics in monthly_metrics:
        rows = [row for row in predictions if row[MONTH] == metrics[MONTH]]
        expected = (
            len(rows),
            compute_auc(rows),
            reference_psi(baseline_scores, [row[SCORE] for row in rows]),
        )
        assert (metrics.records, metrics.roc_auc, metrics[PSI]) == pytest.approx(
            expected
        )
    assert (
        monthly_metrics[0][PSI] == 0
        and fmean(metrics.roc_auc for metrics in monthly_metrics) >= 0.70
    )
    assert "0.25" in Path(mart.path(datamart.GOVERNANCE_NOTE)).read_text()


def test_batch_inference_uses_saved_model_and_overwrites_predictions(
    spark, sample_dir, mart, silver
):
    previous_rows = mart.read(datamart.PREDICTIONS).collect()
    rows = batch_inference(spark, sample_dir, mart.root).collect()
    assert training.get_model_store(mart).versions() == [1]
    assert_same_rows(rows, previous_rows, tolerance=0)
    assert len(rows) == silver.count() and 0.70 < compute_auc(rows) < 0.97
    assert all(
        0 <= row[SCORE] <= 1 and row.prediction_label == (row[SCORE] >= 0.5)
        for row in rows
    )


def test_streaming_application_scores_match_batch_with_out_of_order_versions(
    spark, sample_dir, mart, tmp_path
):
    batch_df = application_scoring(spark, sample_dir, mart.root)
    assert batch_df.columns == [
        "loan_id",
        "customer_id",
        "loan_start_date",
        SCORE,
        "prediction_label",
        MONTH,
    ]
    avg_score_by_credit_mix = dict(
        batch_df.join(mart.read(APPLICATION_FEATURES), "loan_id")
        .groupBy("credit_mix")
        .avg(SCORE)
        .collect()
    )
    assert avg_score_by_credit_mix["Weak"] >= avg_score_by_credit_mix["Strong"] + 0.1

    for source in CUSTOMER_FEEDS.values():
        write_source(tmp_path, source, read_rows(sample_dir, source))
    (tmp_path / "loan_applications").mkdir()
    rows_by_seq_desc = sorted(
        read_rows(sample_dir, APPLICATIONS), key=lambda row: -row["row_seq"]
    )
    for file_index in (0, 1):
        arrow_table = as_arrow(APPLICATIONS, rows_by_seq_desc[file_index::2])
        pq.write_table(
            arrow_table, tmp_path / f"loan_applications/{file_index}.parquet"
        )
        streamed_df = stream_application_scoring(spark, str(tmp_path), mart.root)
    columns = ("loan_id", SCORE, "prediction_label")
    assert_same_rows(
        streamed_df.select(*columns).collect(),
        batch_df.select(*columns).collect(),
        tolerance=0,
    )


def test_dashboard_command_prints_saved_results(mart, capsys):
    cli.main(["dashboard", "--root", mart.root])
    output = capsys.readouterr().out
    assert (
        "Gradient Boosted Trees" in output
        and training.get_model_store(mart).metadata()["best_model"] in output
    )


def test_permutation_importance_matches_permuting_raw_column(mart, holdout):
    model = training.get_model_store(mart).load()
    rows = permutation_importance(model, holdout).orderBy("importance_rank").collect()
    assert [row.importance_rank for row in rows] == list(range(1, 45))
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.feature))
    assert "loan_amt" in [row.feature for row in rows[:10]]
    assert {row.baseline_auc for row in rows} == {
        training.get_model_store(mart).metadata()["roc_auc"]
    }

    base_df, replacement_df = (
        with_random_row_number(holdout, LOAN_KEY, SEED + offset, "place")
        for offset in (1, 2)
    )
    for row in rows:
        if row.feature in ("interest_rate", "credit_mix"):
            permuted_df = base_df.drop(row.feature).join(
                replacement_df.select("place", row.feature), "place"
            )
            assert compute_auc(
                model.score(permuted_df, [LABEL]).collect()
            ) == pytest.approx(row.permuted_auc, abs=1e-12)


def test_logistic_benchmark_balances_classes_and_scores_match_after_reload(
    spark, sample_dir, silver, tmp_path
):
    scored_df = training.train_logistic_regression(spark, sample_dir, str(tmp_path))
    rows = scored_df.collect()
    class_means = [
        fmean(row[SCORE] for row in rows if row[SPLIT] == TRAIN and row[LABEL] == y)
        for y in (0, 1)
    ]
    assert sum(class_means) == pytest.approx(1, abs=0.02)
    assert 0.68 < compute_auc([row for row in rows if row[SPLIT] == HOLDOUT]) < 0.90
    reloaded_model = RiskModel.load(
        spark, str(tmp_path / "candidates/logistic_regression")
    )
    assert_same_rows(
        reloaded_model.score(silver, LOAN_KEY).collect(),
        scored_df.drop(LABEL, SPLIT).collect(),
        tolerance=0,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_odds_ratios_match_numpy_reference(spark, request, tables):
    silver_df = silver_training_table(spark, request.getfixturevalue(tables))
    silver_pdf = silver_df.toPandas()
    numeric_pdf = (
        silver_pdf[numeric_features(silver_df)]
        .astype(float)
        .replace([np.inf, -np.inf], np.nan)
    )
    numeric_pdf = numeric_pdf.fillna(numeric_pdf.median()).dropna(axis="columns")
    scales = numeric_pdf.std(ddof=0).where(numeric_pdf.nunique() > 1, 1.0)
    design_matrix = ((numeric_pdf - numeric_pdf.mean()) / scales).assign(intercept=1.0)

    x = design_matrix.to_numpy()
    y = silver_pdf[LABEL].to_numpy()
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag((design_matrix.columns != "intercept").astype(float))
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x.T * (weights * p * (1 - p))) @ x + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ beta)
    assert_same_rows(
        odds_ratios(silver_df).collect(),
        zip(design_matrix.columns, np.exp(beta).tolist()),
        tolerance=1e-10,
    )
    assert odds_ratios(silver_df.where(col(LABEL) == 0)).isEmpty()


def test_benchmark_and_odds_ratios_minimise_same_loss(silver):
    numeric_df = silver.drop(*categorical_features(silver))
    model = fit_candidates(numeric_df, single_candidate(BENCHMARK))[BENCHMARK]
    coefficients = [
        *model.classifier.coefficients.toArray(),
        model.classifier.intercept,
    ]
    model_odds_ratios = zip(
        [*model.preprocessor.feature_names, "intercept"], map(math.exp, coefficients)
    )
    assert_same_rows(model_odds_ratios, odds_ratios(silver).collect(), tolerance=1e-3)


def test_model_is_independent_of_holdout_rows_and_row_order(silver, quick_candidates):
    def compute_training_scores(df):
        selection = select_model(df, {"boosted": quick_candidates["boosted"]})
        return selection.model.score(
            selection.rows.where(col(SPLIT) == TRAIN), LOAN_KEY
        ).collect()

    is_holdout = col(SPLIT) == HOLDOUT
    corrupted_df = with_split(silver).withColumns(
        {
            "interest_rate": when(is_holdout, 1e6).otherwise(col("interest_rate")),
            "credit_mix": when(is_holdout, "Absurd").otherwise(col("credit_mix")),
        }
    )
    assert_same_rows(
        compute_training_scores(corrupted_df.drop(SPLIT).repartition(3).checkpoint()),
        compute_training_scores(silver),
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_gives_scores_near_label_and_null_auc(
    spark, odd_dir, quick_candidates, label
):
    silver_df = silver_training_table(spark, odd_dir).where(col(LABEL) == label)
    selection = select_model(silver_df, quick_candidates)
    assert [(result.model_name, result.roc_auc) for result in selection.results] == [
        ("stump", None),
        ("boosted", None),
    ]
    scores = score_with_models(
        fit_candidates(silver_df, {**single_candidate(BENCHMARK), **quick_candidates}),
        silver_df,
        [],
    ).collect()
    assert len(scores) == 3 * silver_df.count() and all(
        abs(row[SCORE] - label) < 0.2 for row in scores
    )


def test_backtest_does_not_leak_post_cutoff_arrears(
    spark, odd_dir, tmp_path, quick_candidates
):
    for source in RAW_FEEDS.values():
        rows = read_rows(odd_dir, source)
        for row in rows:
            if (
                row["snapshot_date"] is None
                or row["snapshot_date"] >= training.TRAINING_END
            ):
                row["overdue_amt"] = 500.0
        write_source(tmp_path, source, rows)
    mart = Datamart.at(spark, str(tmp_path / "mart"))
    original_df = training.out_of_time_backtest(
        spark, odd_dir, mart.root, candidates=quick_candidates
    )
    modified_df = training.out_of_time_backtest(
        spark, str(tmp_path), candidates=quick_candidates
    )
    assert_same_rows(
        modified_df.drop(LABEL).collect(), original_df.drop(LABEL).collect()
    )

    out_of_time_df = silver_training_table(spark, odd_dir).where(
        col("loan_start_date") >= training.TRAINING_END
    )
    assert_same_rows(
        original_df.select(*LOAN_KEY, LABEL).collect(),
        out_of_time_df.select(*LOAN_KEY, LABEL).collect() * 2,
    )
    assert mart.read(training.BACKTEST_METRICS).count() == 2 * 3


def test_all_candidates_reach_expected_out_of_time_auc(backtest):
    for name in CANDIDATES:
        assert (
            0.60
            < compute_auc([row for row in backtest if row.model_name == name])
            < 0.90
        )


def test_importance_is_high_for_loan_amount_and_negligible_for_noise_on_large_dataset(
    importance,
):
    rows_by_feature = {row.feature: row for row in importance}
    assert (
        rows_by_feature["loan_amt"].baseline_auc >= 0.70
        and rows_by_feature["loan_amt"].importance_rank <= 10
    )
    assert abs(rows_by_feature["fe_5"].importance) < 0.005


def test_random_forest_caches_node_ids_without_changing_trees(silver):
    def build_small_forest(balance):
        return CANDIDATES["random_forest"](balance).setNumTrees(4)

    candidates = {
        "remembering": build_small_forest,
        "plain": lambda balance: build_small_forest(balance).setCacheNodeIds(False),
    }
    cached_forest, uncached_forest = (
        model.classifier for model in fit_candidates(silver, candidates).values()
    )
    assert cached_forest.getCacheNodeIds()
    assert (
        cached_forest.toDebugString.splitlines()[1:]
        == uncached_forest.toDebugString.splitlines()[1:]
    )
