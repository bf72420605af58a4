"""Train, select, backtest and explain loan default classifiers."""

from collections.abc import Callable, Mapping
from dataclasses import astuple
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from lendwatch.columns import LABEL, LOAN_KEY, MONTH, SCORE, SPLIT
from lendwatch.functions.values import indicator
from lendwatch.models import explain
from lendwatch.models.candidates import CANDIDATES, Candidate, single_candidate
from lendwatch.models.odds import odds_ratios
from lendwatch.models.risk_model import score_with_models
from lendwatch.models.split import TRAIN, with_split
from lendwatch.models.store import ModelStore
from lendwatch.models.training import CandidateResult, fit_candidates, select_model
from lendwatch.operators.features import with_customer_features
from lendwatch.operators.labels import label_loans
from lendwatch.operators.monitoring import monthly_performance
from lendwatch.plans.defaults import TRAINING_END
from lendwatch.plans.silver import silver_training_table
from lendwatch.sources import datamart, files
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import LEDGER
from lendwatch.sources.scratch import create_local_dataframe, materialize
from lendwatch.sources.tables import read_customer_feeds, read_source

BACKTEST_SCORES = "gold/backtest_scores"
BACKTEST_METRICS = "gold/backtest_metrics"

_RESULTS_SCHEMA = (
    "model_name string, train_rows bigint, holdout_rows bigint, "
    "roc_auc double, average_precision double, accuracy double"
)


def get_model_store(mart: Datamart) -> ModelStore:
    return ModelStore(mart.spark, mart.path(datamart.MODEL_STORE))


def get_or_bootstrap_store(
    mart: Datamart,
    load_silver: Callable[[], DataFrame],
    candidates: Mapping[str, Candidate] = CANDIDATES,
) -> ModelStore:
    """Return the model store, calling ``load_silver`` to train an initial model only if the store is empty."""
    store = get_model_store(mart)
    if not store.versions():
        train_and_publish(mart, load_silver(), candidates)
    return store


def train_and_publish(
    mart: Datamart,
    silver: DataFrame,
    candidates: Mapping[str, Candidate] = CANDIDATES,
    **tags: Any,
) -> None:
    """Train the candidates and deploy the best one.

    ``tags``, such as a run id, are stored in the metadata and act as an idempotency key: repeating them redeploys
    their version. Without tags, no version is added if the deployed one had the same results on the same loans.
    """
    store = get_model_store(mart)
    if tags and (version := store.version_with(**tags)):
        store.deploy(version)
    else:
        selection = select_model(silver, candidates)
        if (
            tags
            or not store.versions()
            or store.metadata().get("signature") != selection.signature
        ):
            store.publish_winner(selection, **tags)
    write_deployed_model_tables(mart)


def get_holdout_rows(
    store: ModelStore, silver: DataFrame, version: int | None = None
) -> DataFrame:
    """Return the training table rows in a version's holdout set. Defaults to the deployed version."""
    return silver.join(store.holdout_scores(version), list(LOAN_KEY), "left_semi")


def write_deployed_model_tables(mart: Datamart) -> None:
    """Write the deployed version's gold metrics table, best candidate first, and its metadata."""
    metadata = get_model_store(mart).metadata()
    results = [astuple(CandidateResult(**fields)) for fields in metadata["candidates"]]
    metrics = create_local_dataframe(mart.spark, results, _RESULTS_SCHEMA)
    metrics = metrics.withColumn(
        "selected", col("model_name") == metadata["best_model"]
    )
    mart.write(
        datamart.TRAINING_METRICS, metrics.orderBy(desc("selected"), desc("roc_auc"))
    )
    summary = {
        name: metadata[name] for name in ("best_model", "selection_metric", "roc_auc")
    }
    files.write_json(mart.spark, mart.path(datamart.MODEL_METADATA), summary)


def train_and_select_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    candidates: Mapping[str, Candidate] = CANDIDATES,
) -> DataFrame:
    """Train the candidates on the same split, publish the best, and return each candidate's holdout metrics."""
    mart = Datamart.at(spark, root)
    train_and_publish(
        mart, silver_training_table(spark, data_dir, mart.root), candidates
    )
    return mart.read(datamart.TRAINING_METRICS)


def train_logistic_regression(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train the benchmark, a class-balanced logistic regression, and return each loan's split and score."""
    return _train_single_candidate(spark, data_dir, root, "logistic_regression")


def train_random_forest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train a class-balanced random forest and return each loan's split and score."""
    return _train_single_candidate(spark, data_dir, root, "random_forest")


def train_boosted_trees(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train gradient-boosted trees with a class weight on defaults and return each loan's split and score."""
    return _train_single_candidate(spark, data_dir, root, "gradient_boosted_trees")


def out_of_time_backtest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    training_end: date = TRAINING_END,
    candidates: Mapping[str, Candidate] = CANDIDATES,
) -> DataFrame:
    """Train candidates only on loans and arrears dated before ``training_end``, then score the later loans.

    A random holdout overestimates performance because it covers the same months as the training rows. Each
    candidate's monthly out-of-time ROC-AUC is written alongside the scores.
    """
    mart = Datamart.at(spark, root)
    is_training = col("loan_start_date") < training_end
    label_at_cutoff = indicator(col("first_overdue_date") < training_end)
    loans = label_loans(read_source(spark, data_dir, LEDGER)).select(
        *LOAN_KEY, when(is_training, label_at_cutoff).otherwise(col(LABEL)).alias(LABEL)
    )
    silver = materialize(
        with_customer_features(loans, read_customer_feeds(spark, data_dir))
    )
    models = fit_candidates(silver.filter(is_training), candidates)
    scored = score_with_models(models, silver.filter(~is_training), [*LOAN_KEY, LABEL])
    scores = mart.write(
        BACKTEST_SCORES, scored.select(*LOAN_KEY, "model_name", LABEL, SCORE)
    )
    mart.write(
        BACKTEST_METRICS,
        monthly_performance(scores, ["model_name"]).orderBy("model_name", MONTH),
    )
    return scores


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's univariate ROC-AUC. A value near 0 or 1 suggests label leakage."""
    return explain.univariate_auc(silver_training_table(spark, data_dir))


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's odds ratio for loan default, per standard deviation."""
    return odds_ratios(silver_training_table(spark, data_dir))


def permutation_feature_importance(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    candidates: Mapping[str, Candidate] = CANDIDATES,
) -> DataFrame:
    """Rank features by the deployed model's holdout ROC-AUC drop when each is permuted. Trains a model if needed."""
    mart = Datamart.at(spark, root)
    silver = silver_training_table(spark, data_dir, mart.root)
    store = get_or_bootstrap_store(mart, lambda: silver, candidates)
    return explain.permutation_importance(store.load(), get_holdout_rows(store, silver))


def _train_single_candidate(
    spark: SparkSession, data_dir: str, root: str | None, name: str
) -> DataFrame:
    """Train one candidate and score all loans. It skips model selection, so it is saved outside the store, undeployed."""
    mart = Datamart.at(spark, root)
    silver = with_split(silver_training_table(spark, data_dir, mart.root))
    model = fit_candidates(silver.filter(col(SPLIT) == TRAIN), single_candidate(name))[
        name
    ]
    model.save(mart.path(f"candidates/{name}"))
    return model.score(silver, [*LOAN_KEY, LABEL, SPLIT])
