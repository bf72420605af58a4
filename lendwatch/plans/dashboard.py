"""Data for the model dashboard. Missing tables are treated as empty so the page works before the first run."""

from pyspark.sql import DataFrame, SparkSession

from lendwatch import reports
from lendwatch.operators.dashboard import (
    sample_oldest_predictions,
    compute_kpis,
    combine_dashboard_views,
    model_comparison,
    monitoring_trends,
)
from lendwatch.operators.metrics import holdout_metrics
from lendwatch.operators.monitoring import build_monitoring_table
from lendwatch.operators.runs import filter_latest_run
from lendwatch.operators.selection import select_champions
from lendwatch.plans.outputs import RUN_OUTPUTS, publish_supplied_scores
from lendwatch.policy import DEFAULT_POLICY, Policy
from lendwatch.session import run_concurrently
from lendwatch.sources import datamart
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import HOLDOUT_SCORES, LOAN_SCORES
from lendwatch.sources.scratch import create_local_dataframe
from lendwatch.sources.tables import read_source_or_empty


def dashboard_kpis(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the best model and its ROC-AUC, the prediction count, the latest metrics and the model status."""
    scores = read_source_or_empty(spark, data_dir, LOAN_SCORES)
    metadata, monitoring = run_concurrently(
        spark,
        [
            lambda: select_champions(_read_latest_holdout(spark, data_dir)),
            lambda: build_monitoring_table(scores),
        ],
    )
    return compute_kpis(metadata, scores, monitoring, policy)


def dashboard_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data comparing the latest run's candidate models on three holdout metrics."""
    return model_comparison(
        holdout_metrics(_read_latest_holdout(spark, data_dir), ["model_name"])
    )


def dashboard_monitoring_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the monthly ROC-AUC, default rate, mean score and PSI."""
    return monitoring_trends(
        build_monitoring_table(read_source_or_empty(spark, data_dir, LOAN_SCORES))
    )


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 predictions by loan start date for the dashboard overview."""
    return sample_oldest_predictions(read_source_or_empty(spark, data_dir, LOAN_SCORES))


def stored_dashboard(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Combine the KPIs, sample and both charts into one long-format table using only stored run outputs.

    If the datamart has none of these outputs, it is first populated from the score tables.
    """
    mart = Datamart.at(spark, root)
    if not any(map(mart.has, RUN_OUTPUTS)):
        publish_supplied_scores(mart, data_dir, policy)
    kpis, sample, comparison, trends, *_ = stored_views(
        spark, mart.root, policy
    ).values()
    return combine_dashboard_views(kpis, sample, comparison, trends)


def stored_views(
    spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY
) -> dict[str, DataFrame]:
    """Build all dashboard views, keyed by title, from the outputs available in the datamart."""
    mart = Datamart.at(spark, root)
    predictions = mart.read_or_empty(datamart.PREDICTIONS, datamart.PREDICTIONS_SCHEMA)
    monitoring = mart.read_or_empty(datamart.MONITORING, datamart.MONITORING_SCHEMA)
    metrics = mart.read_or_empty(datamart.TRAINING_METRICS, datamart.METRICS_SCHEMA)
    return {
        "Headline figures": compute_kpis(
            mart.read_metadata(), predictions, monitoring, policy
        ),
        "Prediction sample": sample_oldest_predictions(predictions),
        "Model comparison": model_comparison(metrics),
        "Monitoring trends": monitoring_trends(monitoring),
        "Monitoring": monitoring,
        "Governance rules": create_local_dataframe(
            spark,
            reports.describe_policy_rules(policy).items(),
            "topic string, rule string",
        ),
    }


def _read_latest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_latest_run(read_source_or_empty(spark, data_dir, HOLDOUT_SCORES))
