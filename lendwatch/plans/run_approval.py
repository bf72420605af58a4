"""Verify a completed run against its stored model for the model owner's sign-off."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from lendwatch import reports
from lendwatch.columns import LABEL, NON_FEATURE_COLUMNS
from lendwatch.models.candidates import CANDIDATES, Candidate
from lendwatch.models.store import EmptyStoreError
from lendwatch.operators.metrics import performance
from lendwatch.operators.reshape import union_by_name
from lendwatch.operators.runs import format_run_id
from lendwatch.plans.defaults import RUN_TIME
from lendwatch.plans.runs import scheduled_monthly_run
from lendwatch.plans.silver import point_in_time_leakage_audit
from lendwatch.plans.training import get_holdout_rows, get_model_store
from lendwatch.policy import DEFAULT_POLICY, Policy
from lendwatch.session import run_concurrently
from lendwatch.sources import datamart
from lendwatch.sources.archive import RunArchive
from lendwatch.sources.datamart import Datamart, run_partition_path
from lendwatch.sources.schemas import CUSTOMER_FEEDS
from lendwatch.sources.scratch import create_local_dataframe

EVIDENCE = "gold/run_approval"
REPORTS = "reports/run_approval"
DEPLOYED = "deployed"


def stored_run_approval(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
    policy: Policy = DEFAULT_POLICY,
    candidates: Mapping[str, Candidate] = CANDIDATES,
) -> DataFrame:
    """Complete the scheduled run for ``run_time`` if needed, then return its ``approval_evidence``."""
    mart = Datamart.at(spark, root)
    scheduled_monthly_run(spark, data_dir, mart.root, run_time, policy, candidates)
    return approval_evidence(spark, data_dir, mart.root, run_time, policy)


def approval_evidence(
    spark: SparkSession,
    data_dir: str,
    root: str,
    run_time: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Verify a completed run from its artifacts and write a text report, without fitting or deploying a model.

    Returns one row per ``section`` and ``subject``. 'metrics' pairs each recorded ROC-AUC with one recomputed from
    the candidate's stored holdout scores or, for 'deployed', with the run's reloaded model. 'leakage' counts loans
    that use a snapshot loaded after their start date, 'features' counts missing cells, and 'rollback' counts
    earlier versions.
    """
    mart = Datamart.at(spark, root)
    run_id = format_run_id(run_time)
    version = get_model_store(mart).version_with(run_id=run_id)
    if version is None:
        raise EmptyStoreError(f"Run {run_id} has no model in {root}.")
    earlier_version_count = sum(
        other < version for other in get_model_store(mart).versions()
    )
    feature_profile = (
        RunArchive(mart)
        .read(run_id, "profile")
        .filter(~col("column_name").isin(*NON_FEATURE_COLUMNS))
    )
    metrics, leakage = run_concurrently(
        spark,
        [
            lambda: _metric_evidence(mart, run_id, version),
            lambda: _leakage_evidence(spark, data_dir),
        ],
    )
    sections = {
        "metrics": metrics,
        "leakage": leakage,
        "features": feature_profile.select("column_name", "missing_cells").toDF(
            "subject", "item_count"
        ),
        "rollback": create_local_dataframe(
            spark,
            [("earlier_versions", earlier_version_count)],
            "subject string, item_count bigint",
        ),
    }
    evidence_rows = union_by_name(
        df.select(lit(name).alias("section"), "*") for name, df in sections.items()
    )
    evidence = mart.write(run_partition_path(EVIDENCE, run_id), evidence_rows)
    mart.write_text(
        f"{REPORTS}/{run_id}.txt",
        reports.format_run_approval(run_id, version, policy, evidence.collect()),
    )
    return evidence


def _metric_evidence(mart: Datamart, run_id: str, version: int) -> DataFrame:
    store = get_model_store(mart)
    archive = RunArchive(mart)
    recomputed_scores = store.load(version).score(
        get_holdout_rows(store, mart.read(datamart.SILVER), version), [LABEL]
    )
    scores = union_by_name([store.holdout_scores(version), recomputed_scores]).fillna(
        {"model_name": DEPLOYED}
    )
    recorded_metrics = union_by_name(
        archive.read(run_id, name) for name in ("metrics", "metadata")
    ).fillna({"model_name": DEPLOYED})
    return (
        recorded_metrics.select("model_name", col("roc_auc").alias("recorded_auc"))
        .join(performance(scores, ["model_name"]), "model_name", "left")
        .select("model_name", "records", "recorded_auc", "roc_auc")
        .toDF("subject", "item_count", "recorded_auc", "measured_auc")
    )


def _leakage_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    feed_names = [source.name for source in CUSTOMER_FEEDS.values()]
    late_features = point_in_time_leakage_audit(spark, data_dir)
    counts = late_features.agg(
        *(count_if(col("source_name") == name).alias(name) for name in feed_names)
    )
    return counts.unpivot([], feed_names, "subject", "item_count")
