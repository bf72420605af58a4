"""Populate a datamart from supplied score tables, for models that were trained and run externally."""

from lendwatch.columns import NO_MODEL
from lendwatch.operators.dashboard import COMPARED_METRICS
from lendwatch.operators.monitoring import format_predictions
from lendwatch.operators.runs import filter_latest_run
from lendwatch.operators.selection import SELECTION_METRIC, training_metrics
from lendwatch.plans.monitoring import publish_monitoring
from lendwatch.policy import DEFAULT_POLICY, Policy
from lendwatch.session import run_concurrently
from lendwatch.sources import datamart, files
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import HOLDOUT_SCORES, LOAN_SCORES
from lendwatch.sources.scratch import create_local_dataframe
from lendwatch.sources.tables import read_source_or_empty

RUN_OUTPUTS = (
    datamart.PREDICTIONS,
    datamart.MONITORING,
    datamart.TRAINING_METRICS,
    datamart.MODEL_METADATA,
)


def publish_supplied_scores(
    mart: Datamart, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> None:
    """Write the standard run outputs: predictions, monitoring, and the latest run's training metrics and metadata."""
    scores = read_source_or_empty(mart.spark, data_dir, LOAN_SCORES)

    def write_metrics_and_metadata() -> None:
        ranked_metrics = training_metrics(
            filter_latest_run(
                read_source_or_empty(mart.spark, data_dir, HOLDOUT_SCORES)
            )
        )
        metrics = (
            ranked_metrics.orderBy("model_rank")
            .select("model_name", *COMPARED_METRICS)
            .collect()
        )
        mart.write(
            datamart.TRAINING_METRICS,
            create_local_dataframe(
                mart.spark, metrics, datamart.METRICS_SCHEMA
            ).coalesce(1),
        )
        best_model, auc = next(
            (row[:2] for row in metrics if row.roc_auc is not None), (NO_MODEL, None)
        )
        metadata = {
            "best_model": best_model,
            "selection_metric": SELECTION_METRIC,
            "roc_auc": auc,
        }
        files.write_json(mart.spark, mart.path(datamart.MODEL_METADATA), metadata)

    run_concurrently(
        mart.spark,
        [
            lambda: mart.write(datamart.PREDICTIONS, format_predictions(scores)),
            lambda: publish_monitoring(mart, scores, policy),
            write_metrics_and_metadata,
        ],
    )
