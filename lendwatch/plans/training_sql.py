"""DuckDB reference queries for the training jobs that do not fit a model."""

from lendwatch.plans.common_sql import unpivot_features, metrics
from lendwatch.plans.silver_sql import SILVER_NUMERIC_COLUMNS, SILVER_TRAINING_TABLE

SINGLE_FEATURE_AUC = f"""
    WITH silver AS MATERIALIZED ({SILVER_TRAINING_TABLE})
    SELECT feature, coalesce(positives + negatives, 0) AS loans_used, coalesce(positives, 0) AS defaults_used,
        roc_auc
    FROM (SELECT unnest({SILVER_NUMERIC_COLUMNS}) AS feature)
    LEFT JOIN {metrics(unpivot_features("silver", SILVER_NUMERIC_COLUMNS, "target_default AS y", True), "feature")} USING (feature)"""
