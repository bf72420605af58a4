"""DuckDB reference queries for the silver jobs."""

from lendwatch.plans.common_sql import (
    APPLICATIONS,
    CUSTOMER_TABLES,
    FINANCIAL_CATEGORICAL_COLUMNS,
    FINANCIAL_NUMERIC_COLUMNS,
    KEY,
    CLICKSTREAM_MEASURES,
    START_MONTH,
    asof,
    parse_history_months,
    parse_income,
    loans,
    nan_to_null,
    union,
)
from lendwatch.sources.schemas import FINANCIALS

_FEATURES = {
    "annual_income": parse_income("f.annual_income"),
    **{
        name: nan_to_null(f"f.{name}") if dtype == "double" else f"f.{name}"
        for name, dtype in FINANCIALS.columns.items()
        if name in FINANCIAL_NUMERIC_COLUMNS + FINANCIAL_CATEGORICAL_COLUMNS
    },
    "credit_history_age_months": parse_history_months("f.credit_history_age"),
    "age": "a.age",
    "occupation": "a.occupation",
    **{name: nan_to_null(f"c.{name}") for name in CLICKSTREAM_MEASURES},
}
_COLUMNS = [*KEY.split(", "), "target_default", *_FEATURES]

SILVER_CATEGORICAL_COLUMNS = [*FINANCIAL_CATEGORICAL_COLUMNS, "occupation"]
SILVER_NUMERIC_COLUMNS = [
    "loan_amt",
    "tenure",
    *(name for name in _FEATURES if name not in SILVER_CATEGORICAL_COLUMNS),
]


def _with_features(relation: str) -> str:
    features = ", ".join(f"{expr} AS {name}" for name, expr in _FEATURES.items())
    return f"SELECT l.*, {features} FROM {relation} l {' '.join(map(asof, CUSTOMER_TABLES, 'fac'))}"


SILVER_TRAINING_TABLE = _with_features(loans())

APPLICATION_FEATURES = _with_features(f"(SELECT {KEY} FROM {APPLICATIONS})")

_MISSING_BY_COLUMN = union(f"""
    SELECT '{name}' AS column_name, {position} AS column_position, count(*) - count({name}) AS missing_cells,
        count(*) AS row_count
    FROM silver""" for position, name in enumerate(_COLUMNS, start=1))

SILVER_FEATURE_SUMMARY = f"""
    WITH silver AS MATERIALIZED ({SILVER_TRAINING_TABLE})
    SELECT *, (count(*) OVER ())::INTEGER AS column_count, (sum(missing_cells) OVER ())::BIGINT AS total_missing
    FROM ({_MISSING_BY_COLUMN})"""

FINANCIALS_CLEANING = f"""
    SELECT row_seq, customer_id, snapshot_date, {parse_income("f.annual_income")} AS annual_income,
        {parse_history_months("credit_history_age")} AS credit_history_age_months
    FROM customer_financials f"""

LOAN_FINANCIALS_ASOF = f"""
    SELECT l.* EXCLUDE (target_default), f.row_seq AS financials_seq, f.snapshot_date,
        (l.loan_start_date - f.snapshot_date)::INTEGER AS snapshot_age_days,
        {nan_to_null("f.monthly_inhand_salary")} AS monthly_inhand_salary,
        {nan_to_null("f.outstanding_debt")} AS outstanding_debt, f.credit_mix
    FROM {loans()} l {asof("customer_financials", "f")}"""

FEATURE_COVERAGE_BY_MONTH = union(f"""
    SELECT {START_MONTH} AS prediction_month, '{table}' AS source_name, count(*) AS loans,
        count(age_days) AS matched_loans,
        count(*) FILTER (age_days IS NULL AND last_date > loan_start_date) AS future_only_loans,
        avg(age_days) AS avg_age_days, max(age_days)::INTEGER AS max_age_days
    FROM (SELECT l.*, l.loan_start_date - m.snapshot_date AS age_days FROM {loans()} l {asof(table, "m")})
    LEFT JOIN (SELECT customer_id, max(snapshot_date) AS last_date FROM {table} GROUP BY ALL) USING (customer_id)
    GROUP BY 1, 2""" for table in CUSTOMER_TABLES)

POINT_IN_TIME_LEAKAGE_AUDIT = union(f"""
    SELECT l.* EXCLUDE (target_default), '{table}' AS source_name, m.row_seq AS used_seq,
        (m.loaded_at::DATE - l.loan_start_date)::INTEGER AS days_late,
        (SELECT k.row_seq FROM {table} k
         WHERE k.customer_id = l.customer_id AND k.snapshot_date <= l.loan_start_date
            AND k.loaded_at::DATE <= l.loan_start_date
         ORDER BY k.snapshot_date DESC, k.row_seq DESC LIMIT 1) AS known_seq
    FROM {loans()} l {asof(table, "m")}
    WHERE m.loaded_at::DATE > l.loan_start_date""" for table in CUSTOMER_TABLES)
