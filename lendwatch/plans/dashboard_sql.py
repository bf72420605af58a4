"""DuckDB reference queries for the dashboard jobs."""

from lendwatch.plans.common_sql import LATEST_CANDIDATES, monitoring
from lendwatch.plans.export_sql import GOLD_PREDICTIONS_EXPORT

DASHBOARD_KPIS = f"""
    WITH best AS (SELECT * FROM {LATEST_CANDIDATES} WHERE model_rank = 1 AND roc_auc IS NOT NULL)
    SELECT coalesce((SELECT model_name FROM best), 'N/A') AS best_model, (SELECT roc_auc FROM best) AS best_auc,
        (SELECT count(*) FROM loan_scores) AS prediction_rows, *,
        CASE WHEN latest_psi > 0.25 OR latest_auc < 0.60 THEN 'Retraining Required'
            ELSE 'Model Stable' END AS model_status
    FROM (
        SELECT first(roc_auc ORDER BY c DESC) FILTER (roc_auc IS NOT NULL) AS latest_auc,
            first(psi ORDER BY c DESC) FILTER (psi IS NOT NULL) AS latest_psi
        FROM {monitoring()})"""

DASHBOARD_MODEL_COMPARISON = f"""
    SELECT model_name, unnest(['roc_auc', 'average_precision', 'accuracy']) AS metric,
        array_to_string(
            [upper(word[1]) || lower(word[2:]) FOR word IN string_split(replace(model_name, '_', ' '), ' ')],
            ' ') AS display_name,
        unnest([roc_auc, average_precision, accuracy]) AS metric_value
    FROM {LATEST_CANDIDATES}"""

DASHBOARD_MONITORING_TRENDS = f"""
    SELECT prediction_month, unnest(['roc_auc', 'default_rate', 'avg_score', 'score_psi_vs_baseline']) AS metric,
        month_number, unnest([roc_auc, default_rate, avg_score, psi]) AS metric_value
    FROM (SELECT *, (row_number() OVER (ORDER BY c))::INTEGER AS month_number FROM {monitoring()})"""

PREDICTION_SAMPLE = f"""
    SELECT (row_number() OVER (
        ORDER BY loan_start_date NULLS LAST, loan_id, prediction_score NULLS LAST, customer_id NULLS LAST,
            target_default NULLS LAST))::INTEGER AS sample_rank, *
    FROM ({GOLD_PREDICTIONS_EXPORT}) QUALIFY sample_rank <= 20"""

STORED_DASHBOARD = f"""
    SELECT 'kpis' AS view_name, 'all' AS item,
        unnest(['best_model', 'best_auc', 'prediction_rows', 'latest_auc', 'latest_psi', 'model_status']) AS metric,
        unnest([NULL, best_auc, prediction_rows, latest_auc, latest_psi, NULL]) AS number_value,
        unnest([best_model, NULL, NULL, NULL, NULL, model_status]) AS text_value
    FROM ({DASHBOARD_KPIS})
    UNION ALL
    SELECT 'sample', sample_rank::VARCHAR, 'prediction_score', prediction_score, loan_id::VARCHAR
    FROM ({PREDICTION_SAMPLE})
    UNION ALL
    SELECT 'comparison', model_name, metric, metric_value, display_name FROM ({DASHBOARD_MODEL_COMPARISON})
    UNION ALL
    SELECT 'trends', prediction_month, metric, metric_value, NULL FROM ({DASHBOARD_MONITORING_TRENDS})"""
