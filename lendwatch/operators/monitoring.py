"""Model monitoring by origination month: the month a loan started, not the month it was scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day

from lendwatch.columns import LABEL, MONTH, PSI, SCORE
from lendwatch.functions.values import (
    DEFAULT_THRESHOLD,
    finite_or_null,
    format_month,
    month_start,
    predicted_label,
)
from lendwatch.operators.drift import Baseline, filter_earliest_month
from lendwatch.operators.lookup import Lookup
from lendwatch.operators.metrics import (
    performance,
    performance_from_counts,
    materialize_score_counts,
)
from lendwatch.policy import DEFAULT_POLICY, Policy
from lendwatch.session import run_concurrently

COHORT = "_cohort"
MONITORED_COLUMNS = ("loan_start_date", LABEL, SCORE)


def format_predictions(
    scores_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Project scored loans to the output schema: IDs, label if present, score, predicted class and month."""
    return scores_df.select(
        *(
            name
            for name in ("loan_id", "customer_id", "loan_start_date", LABEL)
            if name in scores_df.columns
        ),
        finite_or_null(SCORE).alias(SCORE),
        predicted_label(SCORE, threshold).alias("prediction_label"),
        format_month("loan_start_date").alias(MONTH),
    )


def assign_cohorts(loans_df: DataFrame) -> DataFrame:
    """Drop rows with a null start date and add the first day of the origination month as ``COHORT``."""
    return loans_df.filter(col("loan_start_date").isNotNull()).withColumn(
        COHORT, month_start("loan_start_date")
    )


def score_sample(predictions_df: DataFrame) -> DataFrame:
    """Add the score as the ``value`` column expected by the drift operators; non-finite scores become null."""
    return predictions_df.withColumn("value", finite_or_null(SCORE))


def monthly_performance(
    predictions_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute record count, default rate, mean score and ROC-AUC per key and month."""
    return performance(assign_cohorts(predictions_df), [*keys, COHORT]).select(
        *keys,
        format_month(COHORT).alias(MONTH),
        "records",
        "default_rate",
        "avg_score",
        "roc_auc",
    )


def score_drift(
    predictions_df: DataFrame, keys: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Measure each month's score drift from the earliest month using ``Baseline.compare``."""
    sample_df = score_sample(assign_cohorts(predictions_df))
    baseline = Baseline.fit(filter_earliest_month(sample_df, keys), keys, exact=exact)
    return baseline.compare(sample_df, [COHORT]).withColumn(MONTH, format_month(COHORT))


def build_monitoring_table(
    predictions_df: DataFrame, keys: Sequence[str] = (), policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute monthly record count, default rate, mean score, ROC-AUC, PSI, and performance and stability statuses.

    With ``keys``, such as a run ID, each key uses its own earliest month as the baseline. The predictions are
    scanned once; all metrics are derived from the class counts per month and score.
    """
    cohort_keys = [*keys, COHORT]
    counts_df = materialize_score_counts(assign_cohorts(predictions_df), cohort_keys)
    sample_df = counts_df.withColumnsRenamed({"score": "value", "records": "count"})

    def compute_drift() -> DataFrame:
        baseline = Baseline.of_counts(
            filter_earliest_month(sample_df, keys, COHORT), keys
        )
        return baseline.compare(sample_df, [COHORT], weight="count").select(
            *cohort_keys, col("psi").alias(PSI)
        )

    performance_lookup, drift_df = run_concurrently(
        predictions_df.sparkSession,
        [
            lambda: Lookup(
                performance_from_counts(counts_df, cohort_keys), cohort_keys
            ),
            compute_drift,
        ],
    )
    return performance_lookup.attach(drift_df).select(
        *keys,
        format_month(COHORT).alias(MONTH),
        *("records", "default_rate", "avg_score", "roc_auc", PSI),
        policy.performance_status("roc_auc"),
        policy.stability_status(PSI),
    )


def filter_first_and_last_month(
    predictions_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Filter to each key's baseline and latest months, the only ones needed for a retraining decision."""
    start_date = col("loan_start_date")
    bounds_df = predictions_df.groupBy(*keys).agg(
        last_day(F.min(start_date)).alias("_first_ends"),
        month_start(F.max(start_date)).alias("_last_starts"),
    )
    return (
        Lookup(bounds_df, keys)
        .attach(predictions_df)
        .filter(
            (start_date <= col("_first_ends")) | (start_date >= col("_last_starts"))
        )
        .select(*predictions_df.columns)
    )
