"""DuckDB reference queries for the ledger jobs."""

from lendwatch.plans.common_sql import KEY, HAS_LOAN_KEY, IS_OVERDUE, loans, nan_to_null

FINAL_BALANCE = "first(balance ORDER BY snapshot_date DESC NULLS LAST, row_seq DESC) FILTER (NOT isnan(balance))"

LOAN_LABELS = f"""
    SELECT {KEY}, max({nan_to_null("overdue_amt")}) AS max_overdue_amt, {FINAL_BALANCE} AS final_balance,
        bool_or({IS_OVERDUE})::INTEGER AS target_default
    FROM loan_ledger WHERE {HAS_LOAN_KEY} GROUP BY {KEY}"""

LEDGER_KEY_AUDIT = f"""
    SELECT loan_id, count(*) AS ledger_rows, count(*) FILTER (NOT keyed) AS keyless_rows,
        count(DISTINCT ({KEY})) FILTER (keyed) AS term_sets,
        bool_or(overdue AND NOT keyed) AND NOT bool_or(overdue AND keyed) AS lost_default
    FROM (SELECT DISTINCT ON (row_seq) *, {HAS_LOAN_KEY} AS keyed, {IS_OVERDUE} AS overdue FROM loan_ledger)
    WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING keyless_rows > 0 OR term_sets <> 1"""

LABEL_MATURITY_CURVES = f"""
    WITH aged AS (
        SELECT {KEY}, date_diff('month', loan_start_date, min(snapshot_date) FILTER ({IS_OVERDUE})) AS default_age
        FROM loan_ledger WHERE {HAS_LOAN_KEY} GROUP BY {KEY}),
    observed AS (
        SELECT *, unnest(generate_series(
            0, date_diff('month', loan_start_date, (SELECT max(snapshot_date) FROM loan_ledger)))) AS on_book
        FROM aged)
    SELECT strftime(loan_start_date, '%Y-%m') AS prediction_month, on_book::INTEGER AS months_on_book,
        count(*) AS loans, count(*) FILTER (default_age <= on_book) AS defaulted_loans,
        defaulted_loans / loans AS default_rate
    FROM observed GROUP BY 1, 2"""

CLASS_WEIGHTS = f"""
    SELECT target_default, loans, sum(loans) OVER () / (2 * loans) AS balanced_weight,
        CASE WHEN target_default = 0 THEN 1 ELSE (sum(loans) OVER () - loans) / loans END AS boosting_weight
    FROM (SELECT target_default, count(*) AS loans FROM {loans()} GROUP BY ALL)"""
