"""DuckDB reference queries for the governance jobs."""

from lendwatch.plans.common_sql import LATEST_CANDIDATES, finite_or_null, monitoring
from lendwatch.plans.defaults import RUN_TIME

_DECISION_COLUMNS = """
    max(c) AS latest_month, first(roc_auc ORDER BY c DESC) AS latest_auc, first(psi ORDER BY c DESC) AS latest_psi,
    CASE WHEN latest_psi > 0.25 OR latest_auc < 0.60 THEN 'retraining_required'
        ELSE 'no_retraining_required' END AS decision"""

_CURRENT_RUN_ID = f"'{RUN_TIME:%Y%m%d_%H%M%S}'"

RETRAINING_DECISION = f"SELECT {_DECISION_COLUMNS} FROM {monitoring()}"

RETRAINING_DECISION_LOG = f"""
    SELECT *, CASE WHEN decision = 'no_retraining_required' THEN 'No threshold was crossed.' ELSE concat_ws(' ',
        CASE WHEN latest_psi > 0.25 THEN 'PSI is above 0.25.' END,
        CASE WHEN latest_auc < 0.60 THEN 'ROC-AUC is below 0.60.' END) END AS reason
    FROM (
        SELECT run_id, strftime(try_strptime(run_id, '%Y%m%d_%H%M%S'), '%Y-%m-%d %H:%M:%S') AS decided_at, {_DECISION_COLUMNS}
        FROM (SELECT DISTINCT run_id FROM archived_scores)
        LEFT JOIN {monitoring("archived_scores", "run_id")} ON k = run_id GROUP BY run_id)"""

CONSECUTIVE_BREACH = f"""
    WITH months AS MATERIALIZED (
        SELECT prediction_month, coalesce(roc_auc < 0.60, false) AS auc_breach,
            coalesce(psi > 0.25, false) AS psi_breach
        FROM {monitoring()})
    SELECT *, (auc_breach OR psi_breach) AND strftime((prediction_month || '-01')::DATE - 1, '%Y-%m') IN (
        SELECT prediction_month FROM months WHERE auc_breach OR psi_breach) AS retrain
    FROM months"""

AUC_DEGRADATION = f"""
    SELECT *, benchmark_auc - roc_auc AS auc_drop, coalesce(auc_drop > 0.05, false) AS degraded
    FROM (
        SELECT prediction_month, roc_auc, (SELECT max(roc_auc) FROM {LATEST_CANDIDATES}) AS benchmark_auc
        FROM {monitoring()})"""

RUN_ARCHIVE = f"""
    SELECT run_id, artifact, count(*) AS row_count, sum({finite_or_null("prediction_score")}) AS score_sum
    FROM (
        SELECT run_id, 'predictions' AS artifact, prediction_score FROM archived_scores WHERE run_id <> {_CURRENT_RUN_ID}
        UNION ALL SELECT run_id, 'holdout', prediction_score FROM holdout_scores
        UNION ALL SELECT {_CURRENT_RUN_ID}, 'predictions', prediction_score FROM loan_scores)
    GROUP BY 1, 2"""
