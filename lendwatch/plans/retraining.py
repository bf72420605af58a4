"""Apply the retraining policy to the deployed model, or replay it over the portfolio's history."""

from collections.abc import Mapping
from datetime import date, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, desc, last_day, lit

from lendwatch.columns import LABEL, LOAN_KEY, MONTH, PSI, SCORE
from lendwatch.models.candidates import (
    BENCHMARK,
    CANDIDATES,
    Candidate,
    single_candidate,
)
from lendwatch.models.store import ModelStore
from lendwatch.models.training import fit_candidates
from lendwatch.operators.governance import RETRAIN, flag_consecutive_breaches
from lendwatch.operators.monitoring import (
    COHORT,
    assign_cohorts,
    build_monitoring_table,
)
from lendwatch.operators.runs import RUN, format_run_id
from lendwatch.plans.defaults import FIRST_MODEL_END, RUN_TIME
from lendwatch.plans.governance import log_decisions, monitor_and_decide
from lendwatch.plans.scoring import publish_predictions
from lendwatch.plans.silver import silver_training_table
from lendwatch.plans.training import (
    write_deployed_model_tables,
    get_model_store,
    get_or_bootstrap_store,
    train_and_publish,
)
from lendwatch.policy import DEFAULT_POLICY, Policy
from lendwatch.sources import datamart
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.scratch import create_local_dataframe, materialize

VERSION_SCORES = "gold/scores_by_version"
REPLAY_RESULTS = "walk_forward/months"
REPLAY_MODELS = "walk_forward/models"

_REPLAY_SCHEMA = (
    "prediction_month string, records bigint, default_rate double, model_version int, train_rows bigint, "
    "roc_auc double, psi double, breached boolean, retrained boolean"
)
_VERSIONS_SCHEMA = (
    "model_version int, model_name string, silver_rows bigint, holdout_rows bigint, "
    "roc_auc double, store_state string"
)


def triggered_retraining(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
    policy: Policy = DEFAULT_POLICY,
    candidates: Mapping[str, Candidate] = CANDIDATES,
    first_model_end: date = FIRST_MODEL_END,
) -> DataFrame:
    """Log the retraining decision, then train and promote a new model only if required.

    An empty store is bootstrapped with the benchmark model, trained on loans started before ``first_model_end``.
    Promotion is idempotent: each decision, identified by its month and metrics, promotes at most one version.
    Returns the store's versions.
    """
    mart = Datamart.at(spark, root)
    load_silver = cache(lambda: silver_training_table(spark, data_dir, mart.root))
    get_or_bootstrap_store(
        mart,
        lambda: load_silver().filter(col("loan_start_date") < first_model_end),
        single_candidate(BENCHMARK),
    )

    run_id = format_run_id(run_time)
    record = log_decisions(
        mart, monitor_and_decide(mart, data_dir, policy).withColumn(RUN, lit(run_id))
    ).first()
    metrics = (
        None if value is None else round(value, 9)
        for value in (record.latest_auc, record.latest_psi)
    )
    decision_key = [record.latest_month, *metrics]
    if record.decision == RETRAIN and not get_model_store(mart).version_with(
        retrained_for=decision_key
    ):
        train_and_publish(
            mart,
            load_silver(),
            candidates,
            retrained_for=decision_key,
            reason=record.reason,
        )
    else:
        write_deployed_model_tables(mart)
    return list_model_versions(mart)


def roll_back(spark: SparkSession, root: str, version: int) -> DataFrame:
    """Redeploy an earlier version, rescore the stored training table if present, and return the store's versions."""
    mart = Datamart.at(spark, root)
    get_model_store(mart).deploy(version)
    write_deployed_model_tables(mart)
    if mart.has(datamart.SILVER):
        publish_predictions(
            mart, get_model_store(mart).load(), mart.read(datamart.SILVER)
        )
    return list_model_versions(mart)


def model_rollback(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    version: int = 1,
    candidates: Mapping[str, Candidate] = CANDIDATES,
    first_model_end: date = FIRST_MODEL_END,
) -> DataFrame:
    """Roll back to a version and return its original and recomputed scores per loan for comparison.

    An empty store is bootstrapped with the benchmark model, trained on loans started before ``first_model_end``.
    If the store has only one version, the best candidate on all loans is published before the rollback.
    Each version's scores are persisted on first use; ``replaced_score`` comes from the latest version.
    """
    mart = Datamart.at(spark, root)
    silver = silver_training_table(spark, data_dir, mart.root)
    store = get_or_bootstrap_store(
        mart,
        lambda: silver.filter(col("loan_start_date") < first_model_end),
        single_candidate(BENCHMARK),
    )

    def get_or_compute_scores(model_version: int, score_column: str) -> DataFrame:
        scores_table = mart.keyed_table(f"{VERSION_SCORES}/{model_version}", *LOAN_KEY)
        if not scores_table.exists():
            scores_table.overwrite(store.load(model_version).score(silver, LOAN_KEY))
        return scores_table.read().withColumnRenamed(SCORE, score_column)

    earlier_scores = get_or_compute_scores(version, "earlier_score")
    if len(store.versions()) == 1:
        train_and_publish(mart, silver, candidates)
    replaced_scores = get_or_compute_scores(store.versions()[-1], "replaced_score")
    roll_back(spark, mart.root, version)
    scores = (
        store.load()
        .score(silver, [*LOAN_KEY, LABEL])
        .withColumn("model_version", lit(store.deployed_version()))
    )
    return (
        scores.join(earlier_scores, list(LOAN_KEY), "left")
        .join(replaced_scores, list(LOAN_KEY), "left")
        .select(
            *LOAN_KEY, LABEL, "model_version", "earlier_score", "replaced_score", SCORE
        )
    )


def list_model_versions(mart: Datamart) -> DataFrame:
    """List every stored model version with its row counts, holdout ROC-AUC and deployment state."""
    store = get_model_store(mart)
    rows = []
    for version in store.versions():
        best_result = store.metadata(version)["candidates"][0]
        loan_count = best_result["train_rows"] + best_result["holdout_rows"]
        state = "current" if version == store.deployed_version() else "rollback"
        rows.append(
            (
                version,
                best_result["model_name"],
                loan_count,
                best_result["holdout_rows"],
                best_result["roc_auc"],
                state,
            )
        )
    return create_local_dataframe(mart.spark, rows, _VERSIONS_SCHEMA)


def walk_forward_retraining(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    initial_months: int = 6,
) -> DataFrame:
    """Replay the policy: score month by month, and retrain after two consecutive months in breach.

    The loop runs once per model version, not once per month. Completed months and all versions are
    persisted, so an interrupted replay resumes from the first incomplete month.
    """
    mart = Datamart.at(spark, root)
    silver = silver_training_table(spark, data_dir, mart.root)
    months = sorted(
        f"{row[COHORT]:%Y-%m}"
        for row in assign_cohorts(silver).select(COHORT).distinct().collect()
    )
    results = mart.keyed_table(REPLAY_RESULTS, MONTH)
    store = ModelStore(spark, mart.path(REPLAY_MODELS))
    if len(months) <= initial_months:
        return create_local_dataframe(spark, [], _REPLAY_SCHEMA)

    while True:
        latest_result = (
            results.read().orderBy(desc(MONTH)).first() if results.exists() else None
        )
        last_completed_month = (
            latest_result[MONTH] if latest_result else months[initial_months - 1]
        )
        version = (
            latest_result.model_version + latest_result.retrained
            if latest_result
            else 1
        )
        if version not in store.versions():
            _publish_trained_through(store, silver, last_completed_month)
        if last_completed_month >= months[-1]:
            return results.read()
        results.upsert(
            _replay_active_months(store, version, silver, policy).filter(
                col(MONTH) > last_completed_month
            )
        )


def _publish_trained_through(store: ModelStore, silver: DataFrame, month: str) -> None:
    train = silver.filter(col("loan_start_date") <= last_day(lit(month).cast("date")))
    model = fit_candidates(train, single_candidate(BENCHMARK))[BENCHMARK]
    store.publish(model, {"trained_through": month, "train_rows": train.count()})


def _replay_active_months(
    store: ModelStore, version: int, silver: DataFrame, policy: Policy
) -> DataFrame:
    """Return a version's monthly metrics after its training cutoff, through its second consecutive breach."""
    metadata = store.metadata(version)
    baseline_month = metadata["trained_through"]
    loans = silver.filter(col("loan_start_date") >= lit(baseline_month).cast("date"))
    scores = materialize(store.load(version).score(loans, ["loan_start_date", LABEL]))
    monthly_metrics = flag_consecutive_breaches(
        build_monitoring_table(scores).filter(col(MONTH) > baseline_month), policy
    )
    prior_months_window = Window.orderBy(MONTH).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        monthly_metrics.withColumn(
            "replaced", count_if("retrain").over(prior_months_window) > 0
        )
        .filter(~col("replaced"))
        .select(
            MONTH,
            "records",
            "default_rate",
            lit(version).alias("model_version"),
            lit(metadata["train_rows"]).cast("bigint").alias("train_rows"),
            "roc_auc",
            col(PSI).alias("psi"),
            (col("auc_breach") | col("psi_breach")).alias("breached"),
            col("retrain").alias("retrained"),
        )
    )
