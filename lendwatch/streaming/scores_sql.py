"""DuckDB batch SQL that computes the final state of the score streams."""

from lendwatch.plans.common_sql import (
    IS_OVERDUE,
    STABILITY_STATUS,
    monthly_score_sample,
    monitoring,
    clean_scores,
)

COHORT_STATS = f"""
    SELECT c AS prediction_month, count(*) AS records, avg(y) AS default_rate,
        count(DISTINCT y)::INTEGER AS label_classes, avg(x) AS avg_score,
        count(*) FILTER (x >= 0.5) AS flagged_rows
    FROM {monthly_score_sample("loan_scores")} GROUP BY c"""

SCORE_DRIFT = f"""
    SELECT prediction_month, size AS scores, psi AS score_psi_vs_baseline, {STABILITY_STATUS}
    FROM {monitoring()}"""

SCORE_OUTCOMES = f"""
    SELECT loan_id, first_score, first_overdue_date, first_score >= 0.5 AS caught
    FROM (
        SELECT loan_id, first(x ORDER BY scored_at, x) AS first_score
        FROM {clean_scores("loan_scores")} WHERE x IS NOT NULL GROUP BY loan_id)
    JOIN (SELECT loan_id, min(snapshot_date) AS first_overdue_date FROM loan_ledger WHERE {IS_OVERDUE} GROUP BY loan_id)
    USING (loan_id)"""
