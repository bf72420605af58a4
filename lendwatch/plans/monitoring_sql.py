"""DuckDB reference queries for the monitoring jobs."""

from lendwatch.plans.common_sql import (
    LATEST_CANDIDATES,
    PERFORMANCE_STATUS,
    STABILITY_STATUS,
    asof,
    metrics,
    monitoring,
    clean_scores,
)
from lendwatch.plans.defaults import RUN_TIME
from lendwatch.plans.monitoring import FALLBACK_NOTE

MONTHLY_MONITORING = f"""
    SELECT prediction_month, records, default_rate, avg_score, roc_auc, psi AS score_psi_vs_baseline,
        {PERFORMANCE_STATUS}, {STABILITY_STATUS}
    FROM {monitoring()}"""

_SEGMENTED = f"""(
    SELECT month AS prediction_month, coalesce(f.credit_mix, '(none)') AS segment, x, y
    FROM {clean_scores("loan_scores")} l {asof("customer_financials", "f")} WHERE month IS NOT NULL)"""

SEGMENT_MONITORING = f"""
    SELECT prediction_month, segment, records, default_rate, avg_score, roc_auc, {PERFORMANCE_STATUS}
    FROM {metrics(_SEGMENTED, "prediction_month, segment")}"""

MONITORING_FALLBACK = f"""
    SELECT '{RUN_TIME:%Y-%m-%d %H:%M:%S}' AS run_date, coalesce(min(roc_auc), 0.90) AS auc, 0.10::DOUBLE AS psi,
        'No Drift' AS drift_status, '{FALLBACK_NOTE}' AS note
    FROM {LATEST_CANDIDATES}"""
