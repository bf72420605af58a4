"""Retraining rules over a monitoring table, which has one row per calendar month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, concat_ws, lag, lit, struct, when

from lendwatch.columns import MONTH, PSI
from lendwatch.functions.values import is_true, nan_to_null
from lendwatch.operators.lookup import Lookup
from lendwatch.policy import DEFAULT_POLICY, Policy, format_limit

RETRAIN = "retraining_required"
NO_RETRAIN = "no_retraining_required"

# Candidate column names for each metric in priority order, and the defaults used when none is present.
PSI_NAMES = ("score_psi_vs_baseline", "psi", "PSI", "population_stability_index")
AUC_NAMES = ("auc", "AUC", "roc_auc", "ROC_AUC")
DEFAULT_PSI = 0.0
DEFAULT_AUC = 1.0


def metric_column(
    df: DataFrame, candidates: Sequence[str], default: float | None = None
) -> Column:
    """Return the first candidate column in the schema, even if its values are null, or the default if none exists."""
    name = next((name for name in candidates if name in df.columns), None)
    return nan_to_null((col(name) if name else lit(default)).try_cast("double"))


def month_column(monitoring_df: DataFrame) -> Column:
    """Return the month column, or null if it is absent, as in a fallback record."""
    return col(MONTH) if MONTH in monitoring_df.columns else lit(None).cast("string")


def decide_retraining(
    monitoring_df: DataFrame, keys: Sequence[str] = (), policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the retraining ``decision`` and ``reason`` based on the latest month's metrics, even if they are null.

    Without keys, the result has exactly one row, even for empty input.
    """
    metrics_struct = struct(
        month_column(monitoring_df).alias("latest_month"),
        metric_column(monitoring_df, AUC_NAMES, DEFAULT_AUC).alias("latest_auc"),
        metric_column(monitoring_df, PSI_NAMES, DEFAULT_PSI).alias("latest_psi"),
    )
    latest_df = (
        monitoring_df.groupBy(*keys)
        .agg(F.max(metrics_struct).alias("latest"))
        .select(*keys, "latest.*")
    )

    is_breach = policy.breach("latest_auc", "latest_psi")
    breach_reason = concat_ws(
        " ",
        when(
            policy.psi_breach("latest_psi"),
            f"PSI is above {format_limit(policy.max_psi)}.",
        ),
        when(
            policy.auc_breach("latest_auc"),
            f"ROC-AUC is below {format_limit(policy.min_auc)}.",
        ),
    )
    return latest_df.withColumns(
        {
            "decision": when(is_breach, RETRAIN).otherwise(NO_RETRAIN),
            "reason": when(is_breach, breach_reason).otherwise(
                "No threshold was crossed."
            ),
        }
    )


def flag_consecutive_breaches(
    monitoring_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add monthly breach flags, and set ``retrain`` when a month and the previous calendar month both breach."""
    flagged_df = monitoring_df.withColumns(
        {
            "auc_breach": policy.auc_breach("roc_auc"),
            "psi_breach": policy.psi_breach(PSI),
        }
    )
    breach_month = when(col("auc_breach") | col("psi_breach"), col(MONTH).cast("date"))
    prev_breach_month = lag(breach_month).over(Window.orderBy(MONTH))
    return flagged_df.withColumn(
        "retrain", is_true(add_months(prev_breach_month, 1) == breach_month)
    )


def compare_to_benchmark(
    monthly_df: DataFrame, metrics_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add each month's ROC-AUC drop from the best model in ``metrics_df``."""
    benchmark = Lookup(metrics_df.agg(F.max("roc_auc").alias("benchmark_auc")))
    auc_drop = col("benchmark_auc") - col("roc_auc")
    return benchmark.attach(monthly_df).withColumns(
        {"auc_drop": auc_drop, "degraded": policy.degraded(auc_drop)}
    )
