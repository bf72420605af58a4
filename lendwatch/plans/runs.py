"""End-to-end pipeline runs from the raw sources. Each stage reads the persisted outputs of upstream stages."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lendwatch import reports
from lendwatch.models.candidates import CANDIDATES, Candidate
from lendwatch.operators.governance import decide_retraining
from lendwatch.operators.reshape import combine_single_rows
from lendwatch.operators.runs import RUN, format_run_id
from lendwatch.plans.defaults import RUN_TIME
from lendwatch.plans.governance import log_decisions
from lendwatch.plans.monitoring import monitor_stored_predictions, publish_monitoring
from lendwatch.plans.scoring import publish_predictions
from lendwatch.plans.silver import profile_silver, silver_training_table
from lendwatch.plans.training import get_model_store, train_and_publish
from lendwatch.plans.validation import raw_source_validation
from lendwatch.policy import DEFAULT_POLICY, Policy
from lendwatch.sources import datamart, files
from lendwatch.sources.archive import RunArchive
from lendwatch.sources.datamart import Datamart, run_partition_path
from lendwatch.sources.scratch import TableScope

log = logging.getLogger(__name__)


class _Stage(NamedTuple):
    """A stage of the scheduled run. ``outputs`` lists its outputs that other jobs may also write."""

    work: Callable[[], object]
    outputs: tuple[str, ...] = ()


def raw_to_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    candidates: Mapping[str, Candidate] = CANDIDATES,
) -> DataFrame:
    """Build the training table, select a model, score every loan and return the monthly monitoring table.

    A rerun overwrites every table. It adds a model version only if the loans or the results have changed.
    """
    mart = Datamart.at(spark, root)
    silver = silver_training_table(spark, data_dir, mart.root)
    train_and_publish(mart, silver, candidates)
    predictions = publish_predictions(mart, get_model_store(mart).load(), silver)
    monitoring = publish_monitoring(mart, predictions, policy)
    mart.write_text(datamart.GOVERNANCE_NOTE, reports.format_governance_note(policy))
    return monitoring


def scheduled_monthly_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
    policy: Policy = DEFAULT_POLICY,
    candidates: Mapping[str, Candidate] = CANDIDATES,
    allow_fallback: bool = False,
) -> DataFrame:
    """Validate, label, profile, train, score, monitor, decide and archive, then return one summary row.

    A restart with the same ``root`` and ``run_time`` resumes at the first stage that is incomplete or whose outputs
    another job has since overwritten. A run always uses the model that it trained.
    With ``allow_fallback``, a monitoring failure produces a flagged fallback record instead of failing the run.
    """
    # Fail fast on a missing source or column, before anything is written.
    with TableScope() as validation_scope:
        raw_source_validation(spark, data_dir)
    validation_scope.discard()
    mart = Datamart.at(spark, root)
    run_id = format_run_id(run_time)

    def monitor_and_decide() -> None:
        monitoring = monitor_stored_predictions(mart, run_time, policy, allow_fallback)
        log_decisions(
            mart,
            decide_retraining(monitoring, policy=policy).withColumn(RUN, lit(run_id)),
        )

    def score() -> None:
        store = get_model_store(mart)
        publish_predictions(
            mart,
            store.load(store.version_with(run_id=run_id)),
            mart.read(datamart.SILVER),
        )

    stages = {
        "silver": _Stage(
            lambda: silver_training_table(spark, data_dir, mart.root),
            (datamart.SILVER,),
        ),
        "profile": _Stage(
            lambda: profile_silver(mart),
            (datamart.SILVER_PROFILE, datamart.FEATURE_REPORT),
        ),
        "train": _Stage(
            lambda: train_and_publish(
                mart, mart.read(datamart.SILVER), candidates, run_id=run_id
            ),
            (datamart.TRAINING_METRICS, datamart.MODEL_METADATA),
        ),
        "score": _Stage(score, (datamart.PREDICTIONS,)),
        "monitor": _Stage(
            monitor_and_decide,
            (datamart.MONITORING, run_partition_path(datamart.DECISION_LOG, run_id)),
        ),
        "governance": _Stage(
            lambda: mart.write_text(
                datamart.GOVERNANCE_NOTE, reports.format_governance_note(policy)
            ),
            (datamart.GOVERNANCE_NOTE,),
        ),
        "archive": _Stage(lambda: RunArchive(mart).store_outputs(run_id)),
    }
    _run_pending_stages(mart, run_id, stages)
    return run_summary(mart, run_id)


def run_summary(mart: Datamart, run_id: str) -> DataFrame:
    """Return a one-row summary of a completed run, read from its archive, which later runs do not modify."""
    archive = RunArchive(mart)
    parts = [
        archive.read(run_id, "profile").select(col("row_count").alias("silver_rows")),
        archive.read(run_id, "predictions").agg(count("*").alias("prediction_rows")),
        archive.read_or_empty(run_id, "monitoring", datamart.MONITORING_SCHEMA).agg(
            count("*").alias("monitored_months")
        ),
        archive.read(run_id, "metadata").select(
            "best_model", col("roc_auc").alias("holdout_auc")
        ),
        archive.read(run_id, "decision"),
    ]
    return combine_single_rows(parts).select(
        lit(run_id).alias(RUN),
        "silver_rows",
        "prediction_rows",
        "monitored_months",
        "latest_month",
        "best_model",
        "holdout_auc",
        "latest_auc",
        "latest_psi",
        "decision",
    )


def _run_pending_stages(
    mart: Datamart, run_id: str, stages: Mapping[str, _Stage]
) -> None:
    """Run the pending stages, checkpointing each on completion with a fingerprint of its outputs.

    In a partially completed run, checkpoints are invalidated from the first stage whose outputs have since changed.
    """
    checkpoint_path = f"runs/{run_id}.txt"
    checkpoints = (
        files.read_text(mart.spark, mart.path(checkpoint_path)).splitlines()
        if mart.has(checkpoint_path)
        else []
    )
    if len(checkpoints) == len(stages):
        return
    for position, (name, stage) in enumerate(stages.items()):
        if checkpoints[position : position + 1] != [
            f"{name} {mart.stamp(*stage.outputs)}"
        ]:
            log.info("Run %s: %s", run_id, name)
            with TableScope() as stage_scope:
                stage.work()
            stage_scope.discard()
            checkpoints[position:] = [f"{name} {mart.stamp(*stage.outputs)}"]
            mart.write_text(checkpoint_path, "\n".join(checkpoints))
