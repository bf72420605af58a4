"""Fit candidate models on a shared training set and select the best one on a holdout set."""

import math
from collections.abc import Callable, Mapping
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendwatch.columns import LABEL, LOAN_KEY, SPLIT
from lendwatch.models import boosting, forest
from lendwatch.models.candidates import (
    CANDIDATES,
    TWO_CLASS_LABEL,
    Candidate,
    ClassBalance,
)
from lendwatch.models.preprocessing import ENCODED, Preprocessor, nominal_metadata
from lendwatch.models.risk_model import RiskModel, score_with_models
from lendwatch.models.split import HOLDOUT, SEED, TRAIN, with_split
from lendwatch.operators.metrics import holdout_metrics
from lendwatch.operators.ordering import seeded_hash
from lendwatch.operators.reshape import content_digest
from lendwatch.session import run_concurrently
from lendwatch.sources.scratch import checkpoint, materialize

# Spark config key for the number of tasks used to fit a model. The default is derived from the number of loans.
FITTING_TASKS_KEY = "spark.lendwatch.fittingTasks"

# Spark config key for the minimum size (loans x one-hot width) at which boosted trees and forests are fitted on blocks
# of binned features. Below it, task startup dominates each pass, and MLlib has less startup overhead.
BLOCK_BOOSTING_CELLS_KEY = "spark.lendwatch.blockBoostingCells"

_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 500_000
_LARGE_DATASET_CELLS = 20_000_000


@dataclass(frozen=True)
class CandidateResult:
    """Holdout metrics for one candidate. Undefined metrics are None."""

    model_name: str
    train_rows: int
    holdout_rows: int
    roc_auc: float | None
    average_precision: float | None
    accuracy: float | None


@dataclass(frozen=True)
class ModelSelection:
    """The best model, all candidate results from best to worst, and the input rows with their ``split_name``.

    Two selections have the same ``signature`` if they produced the same results from the same rows.
    """

    model: RiskModel
    results: list[CandidateResult]
    rows: DataFrame
    holdout_scores: DataFrame
    signature: str

    @property
    def holdout(self) -> DataFrame:
        return self.rows.filter(col(SPLIT) == HOLDOUT)


def fit_candidates(
    train_df: DataFrame, candidates: Mapping[str, Candidate] = CANDIDATES
) -> dict[str, RiskModel]:
    """Fit the preprocessor once, then fit all candidates concurrently on its output.

    ``train_df`` is scanned several times, so it should be a materialized table or a filter on one.
    """
    balance = ClassBalance.of(train_df)
    if not balance.rows:
        raise ValueError("There are no labelled loans to train on.")
    spark = train_df.sparkSession
    preprocessor = Preprocessor.fit(train_df)
    is_large = balance.rows * preprocessor.width >= int(
        spark.conf.get(BLOCK_BOOSTING_CELLS_KEY, str(_LARGE_DATASET_CELLS))
    )
    estimators = [candidate(balance) for candidate in candidates.values()]
    block_fitters = [
        _get_block_fitter(estimator) if is_large else None for estimator in estimators
    ]
    # Checkpoint to preserve the partition layout after executor loss and keep the preprocessing lineage out of tasks.
    prepared_df = _prepare_training_rows(train_df, preprocessor, balance)
    encoded_df = checkpoint(prepared_df) if any(block_fitters) else prepared_df
    vectors_df = (
        None
        if all(block_fitters)
        else checkpoint(preprocessor.assemble(encoded_df).drop(ENCODED))
    )
    fit_jobs = [
        (
            partial(fitter, estimator, encoded_df, preprocessor)
            if fitter
            else partial(estimator.fit, vectors_df)
        )
        for estimator, fitter in zip(estimators, block_fitters)
    ]
    classifiers = run_concurrently(spark, fit_jobs)
    return {
        name: RiskModel(name, preprocessor, classifier)
        for name, classifier in zip(candidates, classifiers)
    }


def select_model(
    silver_df: DataFrame, candidates: Mapping[str, Candidate] = CANDIDATES
) -> ModelSelection:
    """Train on 75% of the loans and select the candidate with the best holdout ROC-AUC, without refitting."""
    split_df = with_split(silver_df)
    train_df = split_df.filter(col(SPLIT) == TRAIN)
    models = fit_candidates(train_df, candidates)
    scores_df = materialize(
        score_with_models(
            models, split_df.filter(col(SPLIT) == HOLDOUT), [*LOAN_KEY, LABEL]
        )
    )
    metrics_by_model = {
        row.model_name: row
        for row in holdout_metrics(scores_df, ["model_name"]).collect()
    }
    num_loans, digest = content_digest(silver_df)
    results = [
        CandidateResult(
            row.model_name,
            num_loans - row.records,
            row.records,
            row.roc_auc,
            row.average_precision,
            row.accuracy,
        )
        for row in map(metrics_by_model.get, candidates)
    ]
    # The sort is stable, so the earlier candidate wins a tie.
    results.sort(
        key=lambda result: math.inf if result.roc_auc is None else -result.roc_auc
    )
    fields = (
        f"{value:.9f}" if isinstance(value, float) else str(value)
        for row in results
        for value in astuple(row)
    )
    return ModelSelection(
        models[results[0].model_name],
        results,
        split_df,
        scores_df,
        " ".join([digest, *fields]),
    )


def _get_block_fitter(estimator: object) -> Callable | None:
    """Return the function that fits the estimator on blocks of binned features, or None if unsupported."""
    if boosting.is_supported(estimator):
        return boosting.fit_boosted_trees
    return forest.fit_forest if forest.is_supported(estimator) else None


def _prepare_training_rows(
    train_df: DataFrame, preprocessor: Preprocessor, balance: ClassBalance
) -> DataFrame:
    """Encode, weight and deterministically partition the rows, regardless of file layout or cluster size.

    Trees sample rows by position within a partition, so a fixed layout lets a restarted run fit the same model.
    """
    return (
        preprocessor.encode(
            train_df.withColumn("_draw", seeded_hash(LOAN_KEY, SEED)), ["_draw", LABEL]
        )
        .repartition(_num_fitting_tasks(train_df.sparkSession, balance.rows), "_draw")
        .sortWithinPartitions("_draw")
        .select(
            LABEL,
            col(LABEL).alias(TWO_CLASS_LABEL, metadata=nominal_metadata(2)),
            ENCODED,
        )
        .withColumns(balance.weights())
    )


def _num_fitting_tasks(spark: SparkSession, num_rows: int) -> int:
    """Return the configured task count, or derive it from the row count.

    Fitting makes hundreds of short passes, so task count and size scale together, with size capped to fit in memory.
    """
    if configured_tasks := spark.conf.get(FITTING_TASKS_KEY, None):
        return int(configured_tasks)
    return max(
        1,
        round(math.sqrt(num_rows / _MIN_ROWS_PER_TASK)),
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
    )
