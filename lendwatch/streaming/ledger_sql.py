"""DuckDB batch SQL that computes the final state of the ledger streams."""

from lendwatch.plans.common_sql import KEY, HAS_LOAN_KEY, IS_OVERDUE, nan_to_null
from lendwatch.plans.labels_sql import FINAL_BALANCE

LANDED_LEDGER = f"""
    SELECT DISTINCT row_seq, {KEY}, snapshot_date, {nan_to_null("t.overdue_amt")} AS overdue_amt,
        {nan_to_null("t.balance")} AS balance
    FROM loan_ledger t WHERE {HAS_LOAN_KEY}"""

LIVE_LOAN_LABELS = f"""
    SELECT {KEY}, bool_or({IS_OVERDUE})::INTEGER AS target_default,
        min(snapshot_date) FILTER ({IS_OVERDUE}) AS first_overdue_date, {FINAL_BALANCE} AS final_balance
    FROM loan_ledger WHERE {HAS_LOAN_KEY} GROUP BY {KEY}"""
