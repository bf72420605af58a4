"""Tests of job outputs against hand-calculated results for a synthetic portfolio of four loans."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import log, sqrt

import pytest

from lendwatch.plans import (
    dashboard,
    drift,
    evaluation,
    governance,
    incremental,
    ingest,
    labels,
    monitoring,
    silver,
    training,
)
from lendwatch.sources import schemas
from tests.support import assert_same_rows, write_source

JAN, FEB = date(2025, 1, 10), date(2025, 2, 10)
LOGISTIC = "logistic_regression"
FOREST = "random_forest"
FINANCIALS = "customer_financials"

TABLES = {
    schemas.LEDGER.name: (
        "loan_id customer_id loan_start_date loan_amt tenure snapshot_date overdue_amt",
        (1, 1, JAN, 100, 6, FEB, 5),
        (2, 2, JAN, 200, 6, FEB, 0),
        (3, 3, FEB, 100, 6, FEB, 0),
        (3, 3, FEB, 100, None, FEB, 9),
        (4, 1, FEB, 300, 6, FEB, 0),
    ),
    FINANCIALS: (
        "customer_id snapshot_date credit_mix loaded_at",
        (1, date(2025, 1, 1), "Weak", datetime(2025, 1, 13)),
        (2, date(2025, 1, 20), "Fair", datetime(2025, 1, 20)),
        (3, date(2025, 2, 5), "New", datetime(2025, 2, 5)),
    ),
    schemas.APPLICATIONS.name: ("loan_id loan_amt", (8, 100), (9, None)),
    schemas.LOAN_SCORES.name: (
        "loan_id customer_id loan_start_date target_default prediction_score",
        (4, 1, FEB, 0, 0.9),
        (3, 3, FEB, 1, 0.2),
        (2, 2, JAN, 0, 0.2),
        (1, 1, JAN, 1, 0.8),
    ),
    schemas.HOLDOUT_SCORES.name: (
        "run_id model_name loan_id target_default prediction_score",
        *(
            ("r", LOGISTIC, *loan)
            for loan in [(1, 1, 0.9), (2, 1, 0.6), (3, 0, 0.4), (4, 0, 0.1)]
        ),
        *(
            ("r", FOREST, *loan)
            for loan in [(1, 1, 0.7), (2, 1, 0.3), (3, 0, 0.6), (4, 0, 0.2)]
        ),
    ),
    schemas.ARCHIVED_SCORES.name: (
        "run_id loan_id prediction_score",
        *[("a", 1, 0.2), ("a", 2, 0.8), ("b", 2, 0.2), ("b", 3, 0.9)],
    ),
    schemas.CSV_LINES.name: (
        "line_id feed file_name line_text",
        (1, "ledger", "l", "header"),
        (2, "ledger", "l", "2,2,2025-01-10,200,6,2025-03-10,7,1"),
        (3, "ledger", "l", "5,5,2025-02-10,50,3,2025-03-10,0,50"),
        (4, "attributes", "a", "header"),
        (5, "attributes", "a", '1,2025-02-10,"Doe, Jo",old,NA,Cook'),
        (6, "attributes", "a", "2,2025-02-10,,41.5,,7"),
    ),
}

# PSI term for a bin whose share drops from 50% to 0%, and total PSI when the other bin rises from 50% to 100%.
EMPTY_BIN_PSI = (0.0001 - 0.5) * log(0.0001 / 0.5)
SINGLE_BIN_PSI = EMPTY_BIN_PSI + 0.5 * log(2)

# Maps each job to (output filter predicate, expected rows).
EXAMPLES = {
    labels.class_weights: ("true", [(0, 3, 4 / 6, 1.0), (1, 1, 2.0, 3.0)]),
    labels.ledger_key_audit: ("true", [(3, 2, 1, 1, True)]),
    labels.label_maturity_curves: (
        "true",
        [
            ("2025-01", 0, 2, 0, 0.0),
            ("2025-01", 1, 2, 1, 0.5),
            ("2025-02", 0, 2, 0, 0.0),
        ],
    ),
    silver.feature_coverage_by_month: (
        f"source_name = '{FINANCIALS}'",
        [
            ("2025-01", FINANCIALS, 2, 1, 1, 9.0, 9),
            ("2025-02", FINANCIALS, 2, 2, 0, 22.5, 40),
        ],
    ),
    silver.point_in_time_leakage_audit: (
        "true",
        [(1, 1, JAN, 100.0, 6, FINANCIALS, 0, 3, None)],
    ),
    training.single_feature_auc: (
        "loans_used > 0",
        [("loan_amt", 4, 1, 0.5 / 3), ("tenure", 4, 1, 0.5)],
    ),
    drift.numeric_feature_drift: (
        "feature = 'loan_amt'",
        [
            ("loan_amt", "2025-01", 2, 0, 0.0, "ok"),
            ("loan_amt", "2025-02", 2, 0, SINGLE_BIN_PSI, "drift_alert"),
        ],
    ),
    drift.application_feature_drift: (
        "feature = 'loan_amt'",
        [
            (
                "loan_amt",
                1,
                1,
                0.5 * log(2) + 2 * (0.0001 - 0.25) * log(0.0001 / 0.25),
                "drift_alert",
            )
        ],
    ),
    drift.categorical_feature_drift: (
        "feature = 'credit_mix'",
        [
            ("credit_mix", "2025-01", 2, 0, 0.0),
            ("credit_mix", "2025-02", 1, 1, 2 * EMPTY_BIN_PSI + 0.9999 * log(10_000)),
        ],
    ),
    drift.score_bin_shares: (
        "psi_term > 0",
        [
            ("2025-02", 1, 0.2, 0.26, 1, 1.0, 0.5, 0.5 * log(2)),
            ("2025-02", 10, 0.74, 0.8, 0, 0.0, 0.5, EMPTY_BIN_PSI),
        ],
    ),
    drift.rolling_baseline_psi: (
        "true",
        [
            ("2025-01", 2, 0, None, "ok"),
            ("2025-02", 2, 2, SINGLE_BIN_PSI, "drift_alert"),
        ],
    ),
    drift.run_to_run_psi: ("true", [("b", "a", 2, 2, SINGLE_BIN_PSI)]),
    evaluation.run_prediction_changes: ("true", [("b", "a", 1, 1, 1, 0, 1, 0.6, 0.6)]),
    evaluation.roc_pr_curve: (
        "true",
        [
            (0.9, 0, 1, 0.0, 0.5, 0.0),
            (0.8, 1, 1, 0.5, 0.5, 0.5),
            (0.2, 2, 2, 1.0, 1.0, 0.5),
        ],
    ),
    evaluation.score_decile_calibration: (
        "true",
        [
            (1, 1, 0.9, 0.9, 0.9, 0.0, 0.0),
            (3, 1, 0.8, 0.8, 0.8, 1.0, 0.5),
            (6, 2, 0.2, 0.2, 0.2, 0.5, 1.0),
        ],
    ),
    evaluation.threshold_sweep: (
        "threshold_pct = 60",
        [("r", LOGISTIC, 60, 2, 0, 2, 0, 1.0), ("r", FOREST, 60, 1, 1, 1, 1, 0.5)],
    ),
    evaluation.champion_challenger_swaps: (
        "true",
        [("r", FOREST, LOGISTIC, 4, 1, 1, 1, 0)],
    ),
    evaluation.champion_lead_significance: (
        "true",
        [("r", FOREST, LOGISTIC, 2, 2, 1.0, 0.75, sqrt(0.125), False)],
    ),
    governance.auc_degradation: (
        "true",
        [("2025-01", 1.0, 1.0, 0.0, False), ("2025-02", 0.0, 1.0, 1.0, True)],
    ),
    monitoring.segment_monitoring: (
        "prediction_month = '2025-01'",
        [
            ("2025-01", "Weak", 1, 1.0, 0.8, None, "ok"),
            ("2025-01", "(none)", 1, 0.0, 0.2, None, "ok"),
        ],
    ),
    dashboard.prediction_sample: (
        "sample_rank IN (1, 3)",
        [(1, 1, 1, JAN, 1, 0.8, 1, "2025-01"), (3, 3, 3, FEB, 1, 0.2, 0, "2025-02")],
    ),
    ingest.csv_feature_roles: (
        "present_values > 0",
        [
            ("attributes", "age", 2, 1, "categorical"),
            ("attributes", "occupation", 2, 1, "categorical"),
        ],
    ),
    ingest.feature_csv_ingest: (
        "coalesce(text_value, string(number_value)) IS NOT NULL",
        [
            ("attributes", 1, FEB, "full_name", "Doe, Jo", None),
            ("attributes", 1, FEB, "occupation", "Cook", None),
            ("attributes", 2, FEB, "age", None, 41.5),
            ("attributes", 2, FEB, "occupation", "7", None),
        ],
    ),
    incremental.csv_delivery_label_merge: (
        "change_type <> 'kept'",
        [
            (2, 2, JAN, 200.0, 6, 7.0, 1, "relabelled"),
            (5, 5, FEB, 50.0, 3, 0.0, 0, "inserted"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per job. Jobs run concurrently because one job this small leaves most cores idle."""
    source_dir = tmp_path_factory.mktemp("portfolio")
    for source in schemas.SOURCES:
        header, *rows = TABLES.get(source.name, ("",))
        write_source(
            source_dir,
            source,
            (dict(zip(header.split(), row), row_seq=n) for n, row in enumerate(rows)),
        )

    def collect_filtered_rows(job):
        return job(spark, str(source_dir)).filter(EXAMPLES[job][0]).collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {job: pool.submit(collect_filtered_rows, job) for job in EXAMPLES}


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_output_matches_hand_calculated_result(results, job):
    assert_same_rows(results[job].result(), EXAMPLES[job][1])
