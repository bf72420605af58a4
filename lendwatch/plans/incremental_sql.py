"""DuckDB reference queries for the incremental jobs. Each query recomputes its table from scratch."""

from collections.abc import Callable

from lendwatch.plans.common_sql import (
    CUSTOMER_TABLES,
    KEY,
    IS_OVERDUE,
    START_MONTH,
    asof,
    deduplicate_daily,
    parse_income,
    loans,
    monitoring,
    nan_to_null,
    clean_scores,
)
from lendwatch.plans.defaults import DELIVERY_START
from lendwatch.plans.ingest_sql import LEDGER_CSV_INGEST

_START = f"TIMESTAMP '{DELIVERY_START}'"


def _rows_before_delivery(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE loaded_at < {_START})"


def _match_snapshots(get_relation: Callable[[str], str]) -> str:
    return f"""(
        SELECT l.*, f.row_seq AS financials_seq, a.row_seq AS attributes_seq, c.row_seq AS clickstream_seq
        FROM {loans(get_relation("loan_ledger"))} l {" ".join(map(asof, map(get_relation, CUSTOMER_TABLES), "fac"))})"""


def _latest_per_customer(table: str) -> str:
    return f"(SELECT * FROM {deduplicate_daily(table)} QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customer_id))"


def _merged_labels(previous_ledger: str, full_ledger: str) -> str:
    return f"""
        SELECT {KEY}, worst AS max_overdue_amt, n.target_default, CASE WHEN o.target_default IS NULL THEN 'inserted'
            WHEN o.target_default < n.target_default THEN 'relabelled' ELSE 'kept' END AS change_type
        FROM {loans(full_ledger)} n
        JOIN (SELECT {KEY}, max({nan_to_null("overdue_amt")}) AS worst FROM {full_ledger} GROUP BY ALL) USING ({KEY})
        LEFT JOIN {loans(previous_ledger)} o USING ({KEY})"""


LOAN_LABEL_UPSERT = _merged_labels(_rows_before_delivery("loan_ledger"), "loan_ledger")

CSV_DELIVERY_LABEL_MERGE = _merged_labels(
    "loan_ledger", f"(FROM loan_ledger UNION ALL BY NAME {LEDGER_CSV_INGEST})"
)

SILVER_INCREMENTAL_REFRESH = f"""
    SELECT n.*, CASE WHEN o.target_default IS NULL THEN 'inserted'
        WHEN n.target_default <> o.target_default OR n.financials_seq IS DISTINCT FROM o.financials_seq
            OR n.attributes_seq IS DISTINCT FROM o.attributes_seq
            OR n.clickstream_seq IS DISTINCT FROM o.clickstream_seq THEN 'updated'
        ELSE 'unchanged' END AS change_type
    FROM {_match_snapshots(str)} n LEFT JOIN {_match_snapshots(_rows_before_delivery)} o USING ({KEY})"""

CURRENT_FEATURES_UPSERT = f"""
    SELECT customer_id, f.snapshot_date AS financials_date, {parse_income("f.annual_income")} AS annual_income,
        {nan_to_null("f.outstanding_debt")} AS outstanding_debt, credit_mix, a.snapshot_date AS attributes_date,
        age, occupation, c.snapshot_date AS clickstream_date, {nan_to_null("c.fe_1")} AS fe_1,
        {nan_to_null("c.fe_20")} AS fe_20
    FROM {_latest_per_customer("customer_financials")} f
    FULL JOIN {_latest_per_customer("customer_attributes")} a USING (customer_id)
    FULL JOIN {_latest_per_customer("customer_clickstream")} c USING (customer_id)"""

FINANCIAL_VALIDITY_HISTORY = f"""
    SELECT customer_id, snapshot_date AS valid_from,
        lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS valid_to,
        valid_to IS NULL AS is_current, row_seq, {nan_to_null("f.outstanding_debt")} AS outstanding_debt, credit_mix
    FROM {deduplicate_daily("customer_financials")} f"""

PREDICTION_OUTCOME_BACKFILL = f"""
    SELECT loan_id, score AS prediction_score, coalesce(observed, reported) AS target_default,
        CASE WHEN observed IS NOT NULL THEN 'ledger' WHEN reported IS NOT NULL THEN 'reported'
            ELSE 'none' END AS outcome_source
    FROM (
        SELECT loan_id, first(x ORDER BY scored_at DESC, x DESC) FILTER (x IS NOT NULL) AS score, max(y) AS reported
        FROM {clean_scores("loan_scores")} GROUP BY loan_id)
    LEFT JOIN (SELECT loan_id, bool_or({IS_OVERDUE})::INTEGER AS observed FROM loan_ledger GROUP BY loan_id)
    USING (loan_id)"""

MONITORING_INCREMENTAL_REFRESH = f"""
    SELECT prediction_month, records, roc_auc, psi AS score_psi_vs_baseline,
        CASE WHEN NOT had_rows THEN 'inserted'
            WHEN got_rows OR first(got_rows) OVER (ORDER BY prediction_month) THEN 'updated'
            ELSE 'unchanged' END AS change_type
    FROM {monitoring()} JOIN (
        SELECT {START_MONTH} AS prediction_month, bool_or(scored_at < {_START}) AS had_rows,
            bool_or(scored_at >= {_START}) AS got_rows
        FROM loan_scores GROUP BY 1) USING (prediction_month)"""
