"""DuckDB batch SQL that computes the final state of the application financials stream, which needs no model."""

from lendwatch.plans.common_sql import APPLICATIONS, asof, nan_to_null

APPLICATION_FINANCIALS = f"""
    SELECT l.loan_id, l.customer_id, l.loan_start_date, f.row_seq AS financials_seq, f.snapshot_date,
        {nan_to_null("f.outstanding_debt")} AS outstanding_debt, f.credit_mix
    FROM {APPLICATIONS} l {asof("customer_financials", "f")}"""
