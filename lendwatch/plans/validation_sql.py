"""DuckDB reference queries for the validation jobs."""

from lendwatch.plans.common_sql import (
    CUSTOMER_TABLES,
    HAS_LOAN_KEY,
    clean_scores,
    union,
)

_VALID_ROW_PREDICATES = {"loan_ledger": HAS_LOAN_KEY} | dict.fromkeys(
    CUSTOMER_TABLES, "customer_id IS NOT NULL AND snapshot_date IS NOT NULL"
)

RAW_SOURCE_VALIDATION = union(f"""
    SELECT '{table}' AS source_name, count(*) AS row_count, count(*) FILTER (NOT ({predicate})) AS keyless_rows,
        count(*) - count(DISTINCT row_seq) AS repeated_rows
    FROM {table}""" for table, predicate in _VALID_ROW_PREDICATES.items())

PREDICTION_VALIDATION = f"""
    SELECT count(*) AS prediction_rows, count(DISTINCT loan_id) AS distinct_loans,
        count(*) FILTER (x IS NULL OR x < 0 OR x > 1) AS invalid_scores,
        count(*) - count(y) AS unlabelled_rows, count(*) - count(month) AS undated_rows
    FROM {clean_scores("loan_scores")}"""
