"""Tests that each job expressible in SQL matches its DuckDB reference query, including column names and types."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from lendwatch.plans import (
    dashboard,
    dashboard_sql,
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    export,
    export_sql,
    governance,
    governance_sql,
    incremental,
    incremental_sql,
    ingest,
    ingest_sql,
    labels,
    labels_sql,
    monitoring,
    monitoring_sql,
    preprocessing,
    preprocessing_sql,
    silver,
    silver_sql,
    training,
    training_sql,
    validation,
    validation_sql,
)
from lendwatch.streaming import (
    applications,
    applications_sql,
    ledger,
    ledger_sql,
    scores,
    scores_sql,
)
from tests.support import assert_matches_sql, physical_plan

STATEMENTS = {
    applications.stream_application_financials: applications_sql.APPLICATION_FINANCIALS,
    dashboard.dashboard_kpis: dashboard_sql.DASHBOARD_KPIS,
    dashboard.dashboard_model_comparison: dashboard_sql.DASHBOARD_MODEL_COMPARISON,
    dashboard.dashboard_monitoring_trends: dashboard_sql.DASHBOARD_MONITORING_TRENDS,
    dashboard.prediction_sample: dashboard_sql.PREDICTION_SAMPLE,
    dashboard.stored_dashboard: dashboard_sql.STORED_DASHBOARD,
    drift.application_feature_drift: drift_sql.APPLICATION_FEATURE_DRIFT,
    drift.baseline_score_breaks: drift_sql.BASELINE_SCORE_BREAKS,
    drift.categorical_feature_drift: drift_sql.CATEGORICAL_FEATURE_DRIFT,
    drift.numeric_feature_drift: drift_sql.NUMERIC_FEATURE_DRIFT,
    drift.rolling_baseline_psi: drift_sql.ROLLING_BASELINE_PSI,
    drift.run_to_run_psi: drift_sql.RUN_TO_RUN_PSI,
    drift.score_bin_shares: drift_sql.SCORE_BIN_SHARES,
    evaluation.candidate_metrics: evaluation_sql.CANDIDATE_METRICS,
    evaluation.champion_challenger_swaps: evaluation_sql.CHAMPION_CHALLENGER_SWAPS,
    evaluation.champion_lead_significance: evaluation_sql.CHAMPION_LEAD_SIGNIFICANCE,
    evaluation.champion_metadata: evaluation_sql.CHAMPION_METADATA,
    evaluation.overall_score_metrics: evaluation_sql.OVERALL_SCORE_METRICS,
    evaluation.roc_pr_curve: evaluation_sql.ROC_PR_CURVE,
    evaluation.run_prediction_changes: evaluation_sql.RUN_PREDICTION_CHANGES,
    evaluation.score_decile_calibration: evaluation_sql.SCORE_DECILE_CALIBRATION,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    export.datamart_csv_export: export_sql.DATAMART_CSV_EXPORT,
    export.gold_predictions_export: export_sql.GOLD_PREDICTIONS_EXPORT,
    governance.auc_degradation: governance_sql.AUC_DEGRADATION,
    governance.consecutive_breach: governance_sql.CONSECUTIVE_BREACH,
    governance.retraining_decision: governance_sql.RETRAINING_DECISION,
    governance.retraining_decision_log: governance_sql.RETRAINING_DECISION_LOG,
    governance.run_archive: governance_sql.RUN_ARCHIVE,
    incremental.csv_delivery_label_merge: incremental_sql.CSV_DELIVERY_LABEL_MERGE,
    incremental.current_features_upsert: incremental_sql.CURRENT_FEATURES_UPSERT,
    incremental.financial_validity_history: incremental_sql.FINANCIAL_VALIDITY_HISTORY,
    incremental.loan_label_upsert: incremental_sql.LOAN_LABEL_UPSERT,
    incremental.monitoring_incremental_refresh: incremental_sql.MONITORING_INCREMENTAL_REFRESH,
    incremental.prediction_outcome_backfill: incremental_sql.PREDICTION_OUTCOME_BACKFILL,
    incremental.silver_incremental_refresh: incremental_sql.SILVER_INCREMENTAL_REFRESH,
    ingest.csv_feature_roles: ingest_sql.CSV_FEATURE_ROLES,
    ingest.feature_csv_ingest: ingest_sql.FEATURE_CSV_INGEST,
    ingest.ledger_csv_ingest: ingest_sql.LEDGER_CSV_INGEST,
    labels.class_weights: labels_sql.CLASS_WEIGHTS,
    labels.label_maturity_curves: labels_sql.LABEL_MATURITY_CURVES,
    labels.ledger_key_audit: labels_sql.LEDGER_KEY_AUDIT,
    labels.loan_labels: labels_sql.LOAN_LABELS,
    ledger.stream_ledger_landing: ledger_sql.LANDED_LEDGER,
    ledger.stream_loan_labels: ledger_sql.LIVE_LOAN_LABELS,
    monitoring.monitoring_fallback: monitoring_sql.MONITORING_FALLBACK,
    monitoring.monthly_monitoring: monitoring_sql.MONTHLY_MONITORING,
    monitoring.segment_monitoring: monitoring_sql.SEGMENT_MONITORING,
    preprocessing.feature_matrix: preprocessing_sql.FEATURE_MATRIX,
    preprocessing.median_imputation: preprocessing_sql.MEDIAN_IMPUTATION,
    preprocessing.mode_imputation: preprocessing_sql.MODE_IMPUTATION,
    preprocessing.one_hot_encoding: preprocessing_sql.ONE_HOT_ENCODING,
    preprocessing.standard_scaling: preprocessing_sql.STANDARD_SCALING,
    scores.stream_cohort_stats: scores_sql.COHORT_STATS,
    scores.stream_score_drift: scores_sql.SCORE_DRIFT,
    scores.stream_score_outcomes: scores_sql.SCORE_OUTCOMES,
    silver.application_features: silver_sql.APPLICATION_FEATURES,
    silver.feature_coverage_by_month: silver_sql.FEATURE_COVERAGE_BY_MONTH,
    silver.financials_cleaning: silver_sql.FINANCIALS_CLEANING,
    silver.loan_financials_asof: silver_sql.LOAN_FINANCIALS_ASOF,
    silver.point_in_time_leakage_audit: silver_sql.POINT_IN_TIME_LEAKAGE_AUDIT,
    silver.silver_feature_summary: silver_sql.SILVER_FEATURE_SUMMARY,
    silver.silver_training_table: silver_sql.SILVER_TRAINING_TABLE,
    training.single_feature_auc: training_sql.SINGLE_FEATURE_AUC,
    validation.prediction_validation: validation_sql.PREDICTION_VALIDATION,
    validation.raw_source_validation: validation_sql.RAW_SOURCE_VALIDATION,
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, since a single job this small leaves most cores idle."""

    def compare_with_sql(job, data_dir):
        result_df = job(spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result_df)
        )
        assert_matches_sql(result_df, STATEMENTS[job], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["job"], case["tables"]): pool.submit(
            compare_with_sql, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, tables):
    if (job, tables) == (validation.prediction_validation, "empty_dir"):
        assert isinstance(
            comparisons[job, tables].exception(), validation.EmptyTableError
        )
    else:
        comparisons[job, tables].result()
