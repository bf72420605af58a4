"""DuckDB reference queries for the export jobs."""

from lendwatch.plans.common_sql import LATEST_CANDIDATES, clean_scores
from lendwatch.plans.monitoring_sql import MONTHLY_MONITORING
from lendwatch.plans.silver_sql import SILVER_TRAINING_TABLE

GOLD_PREDICTIONS_EXPORT = f"""
    SELECT loan_id, customer_id, loan_start_date, target_default, x AS prediction_score,
        coalesce(x >= 0.5, false)::INTEGER AS prediction_label, month AS prediction_month
    FROM {clean_scores("loan_scores")}"""

DATAMART_CSV_EXPORT = f"""
    SELECT 'silver_training_table' AS table_name, * FROM ({SILVER_TRAINING_TABLE})
    UNION ALL BY NAME
    SELECT 'gold_model_training_metrics' AS table_name, model_name, roc_auc, average_precision, accuracy
    FROM {LATEST_CANDIDATES}
    UNION ALL BY NAME
    SELECT 'gold_model_monitoring' AS table_name, * FROM ({MONTHLY_MONITORING})"""
