"""Jobs for retraining decisions, their audit trail and run archiving."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lendwatch import reports
from lendwatch.columns import MONTH, SCORE
from lendwatch.functions.values import finite_or_null
from lendwatch.operators.governance import (
    compare_to_benchmark,
    flag_consecutive_breaches,
    decide_retraining,
)
from lendwatch.operators.metrics import performance
from lendwatch.operators.monitoring import (
    MONITORED_COLUMNS,
    filter_first_and_last_month,
    build_monitoring_table,
    monthly_performance,
)
from lendwatch.operators.reshape import union_by_name
from lendwatch.operators.runs import (
    RUN,
    filter_latest_run,
    format_run_id,
    format_run_time,
)
from lendwatch.plans.defaults import RUN_TIME
from lendwatch.plans.monitoring import monthly_monitoring
from lendwatch.policy import DEFAULT_POLICY, Policy
from lendwatch.sources import datamart
from lendwatch.sources.archive import RunArchive
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import ARCHIVED_SCORES, HOLDOUT_SCORES, LOAN_SCORES
from lendwatch.sources.scratch import materialize
from lendwatch.sources.tables import find_source, read_source


def retraining_decision(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Monitor the deployed model's scores and decide whether to retrain based on the latest month."""
    return monitor_and_decide(Datamart.at(spark, root), data_dir, policy).drop("reason")


def monitor_and_decide(
    mart: Datamart, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Decide whether to retrain from the stored monitoring table, refreshing it first if scores exist.

    If there is no monitoring table, no retraining is required.
    """
    if find_source(mart.spark, data_dir, LOAN_SCORES):
        monthly_monitoring(mart.spark, data_dir, mart.root, policy)
    return decide_retraining(
        mart.read_or_empty(datamart.MONITORING, datamart.MONITORING_SCHEMA),
        policy=policy,
    )


def retraining_decision_log(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Log a retraining decision for each archived run, based on that run's predictions."""
    archived_scores = read_source(spark, data_dir, ARCHIVED_SCORES)
    baseline_and_latest = materialize(
        filter_first_and_last_month(
            archived_scores.select(RUN, *MONITORED_COLUMNS), [RUN]
        )
    )
    monitoring = build_monitoring_table(baseline_and_latest, [RUN], policy)
    # A run with no dated predictions has no monitoring rows but still needs a decision record.
    all_runs = union_by_name([monitoring, archived_scores.select(RUN).distinct()])
    return log_decisions(
        Datamart.at(spark, root), decide_retraining(all_runs, [RUN], policy)
    )


def log_decisions(mart: Datamart, decisions: DataFrame) -> DataFrame:
    """Overwrite each run's decision record and notes so that no stale alerts remain."""
    records = materialize(
        decisions.select(
            RUN, format_run_time().alias("decided_at"), *decisions.drop(RUN).columns
        )
    )
    mart.write_runs(datamart.DECISION_LOG, records)
    mart.write_runs(
        datamart.DECISION_NOTES,
        records.select(RUN, reports.build_decision_notes().alias("text")),
        "text",
    )
    return records


def consecutive_breach(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag months where the model has breached a threshold for two consecutive calendar months."""
    monitoring = build_monitoring_table(read_source(spark, data_dir, LOAN_SCORES))
    return flag_consecutive_breaches(monitoring, policy).select(
        MONTH, "auc_breach", "psi_breach", "retrain"
    )


def auc_degradation(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag months whose ROC-AUC is materially below the champion's holdout ROC-AUC."""
    candidate_metrics = performance(
        filter_latest_run(read_source(spark, data_dir, HOLDOUT_SCORES)), ["model_name"]
    )
    monthly_auc = monthly_performance(read_source(spark, data_dir, LOAN_SCORES)).select(
        MONTH, "roc_auc"
    )
    return compare_to_benchmark(monthly_auc, candidate_metrics, policy)


def run_archive(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Archive the previous and current runs, and return each score table's row count and score sum as a checksum."""
    archive = RunArchive(Datamart.at(spark, root))
    historical_sources = {"predictions": ARCHIVED_SCORES, "holdout": HOLDOUT_SCORES}
    for artifact, source in historical_sources.items():
        archive.store_runs(artifact, read_source(spark, data_dir, source))
    archive.store_outputs(format_run_id(run_time))
    archive.store(
        format_run_id(run_time),
        "predictions",
        read_source(spark, data_dir, LOAN_SCORES),
    )
    return (
        archive.read_all(f"{SCORE} double")
        .filter(col("artifact").isin(*historical_sources))
        .groupBy(RUN, "artifact")
        .agg(
            count("*").alias("row_count"),
            F.sum(finite_or_null(SCORE)).alias("score_sum"),
        )
    )
