"""Monthly monitoring of the deployed model, with a fallback record for runs where monitoring fails."""

import logging
from collections.abc import Callable
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from lendwatch.columns import MONTH
from lendwatch.operators.governance import AUC_NAMES, metric_column
from lendwatch.operators.metrics import performance
from lendwatch.operators.monitoring import (
    MONITORED_COLUMNS,
    assign_cohorts,
    build_monitoring_table,
    monthly_performance,
)
from lendwatch.operators.runs import to_utc, filter_latest_run, format_run_id
from lendwatch.operators.snapshots import bulk_asof_join
from lendwatch.plans.defaults import RUN_TIME
from lendwatch.policy import DEFAULT_POLICY, Policy
from lendwatch.sources import datamart
from lendwatch.sources.datamart import Datamart, run_partition_path
from lendwatch.sources.schemas import FINANCIALS, HOLDOUT_SCORES, LOAN_SCORES
from lendwatch.sources.scratch import create_local_dataframe, materialize
from lendwatch.sources.tables import MissingColumnError, MissingTableError, read_source

log = logging.getLogger(__name__)

# Placeholder values that a fallback record uses instead of measured metrics.
FALLBACK_AUC = 0.90
FALLBACK_PSI = 0.10
FALLBACK_STATUS = "No Drift"
FALLBACK_NOTE = "Fallback record, not a measurement: monitoring failed in this run."

NO_SEGMENT = "(none)"

_FALLBACK_SCHEMA = (
    "run_date string, auc double, psi double, drift_status string, note string"
)
_JOB_FAILURES = (MissingTableError, MissingColumnError, PySparkException, Py4JJavaError)
# Spark error classes that indicate a missing or unreadable table.
_READ_ERROR_CLASSES = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
)


def monthly_monitoring(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the deployed model's volume, default rate, mean score, ROC-AUC and PSI by origination month."""
    return publish_monitoring(
        Datamart.at(spark, root), read_source(spark, data_dir, LOAN_SCORES), policy
    )


def segment_monitoring(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute performance by month and credit mix to find underperforming segments masked by overall metrics."""
    scores = assign_cohorts(read_source(spark, data_dir, LOAN_SCORES)).select(
        "customer_id", *MONITORED_COLUMNS
    )
    financials = read_source(spark, data_dir, FINANCIALS).select(
        *FINANCIALS.required, "credit_mix"
    )
    segment = coalesce("financials.credit_mix", lit(NO_SEGMENT)).alias("segment")
    segmented_scores = bulk_asof_join(scores, {"financials": financials}).select(
        *MONITORED_COLUMNS, segment
    )
    return monthly_performance(materialize(segmented_scores), ["segment"]).select(
        MONTH,
        "segment",
        "records",
        "default_rate",
        "avg_score",
        "roc_auc",
        policy.performance_status("roc_auc"),
    )


def monitoring_fallback(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write a fallback record for a run whose monitoring failed, using the latest run's holdout scores."""

    def compute_latest_metrics() -> DataFrame:
        return performance(
            filter_latest_run(read_source(spark, data_dir, HOLDOUT_SCORES)),
            ["model_name"],
        )

    return publish_fallback(Datamart.at(spark, root), run_time, compute_latest_metrics)


def publish_monitoring(
    mart: Datamart, predictions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    return mart.write(
        datamart.MONITORING,
        build_monitoring_table(predictions, policy=policy).orderBy(MONTH),
    )


def monitor_stored_predictions(
    mart: Datamart,
    run_time: datetime,
    policy: Policy = DEFAULT_POLICY,
    allow_fallback: bool = False,
) -> DataFrame:
    """Publish monitoring metrics for the stored predictions. Failures are raised unless ``allow_fallback`` is set."""
    try:
        monitoring = publish_monitoring(mart, mart.read(datamart.PREDICTIONS), policy)
    except _JOB_FAILURES:
        if not allow_fallback:
            raise
        log.exception("Monitoring failed; storing a fallback record.")
        return publish_fallback(
            mart, run_time, lambda: mart.read(datamart.TRAINING_METRICS)
        )
    fallback_path = run_partition_path(
        datamart.MONITORING_FALLBACK, format_run_id(run_time)
    )
    if mart.has(fallback_path):
        # Clear the stale fallback record left by an earlier failed attempt at this run.
        mart.write(
            fallback_path, create_local_dataframe(mart.spark, [], _FALLBACK_SCHEMA)
        )
    return monitoring


def publish_fallback(
    mart: Datamart, run_time: datetime, load_metrics: Callable[[], DataFrame]
) -> DataFrame:
    """Write a record flagged as a fallback to the run's partition, separate from the monitoring history.

    The record uses the lowest candidate ROC-AUC, or ``FALLBACK_AUC`` if the metrics are missing or unreadable.
    Any other failure, such as a lost executor, is re-raised rather than masked by a placeholder value.
    """
    try:
        metrics_df = load_metrics()
        (min_auc,) = metrics_df.agg(F.min(metric_column(metrics_df, AUC_NAMES))).first()
    except _JOB_FAILURES as error:
        is_missing = isinstance(error, MissingTableError | MissingColumnError)
        if not is_missing and not any(
            error_class in str(error) for error_class in _READ_ERROR_CLASSES
        ):
            raise
        log.warning("The training metrics cannot be read: %s", error)
        min_auc = None
    auc = FALLBACK_AUC if min_auc is None else min_auc
    row = (
        f"{to_utc(run_time):%Y-%m-%d %H:%M:%S}",
        auc,
        FALLBACK_PSI,
        FALLBACK_STATUS,
        FALLBACK_NOTE,
    )
    fallback_df = create_local_dataframe(mart.spark, [row], _FALLBACK_SCHEMA)
    return mart.write(
        run_partition_path(datamart.MONITORING_FALLBACK, format_run_id(run_time)),
        fallback_df,
    )
