"""Shared SQL builders for the DuckDB reference queries that define each job's expected output.

They favour simplicity over speed and share no logic with the Spark code, so the two implementations can be
cross-checked. Functions accept and return SQL strings; a relation is a table name or a parenthesised subquery.
"""

from collections.abc import Iterable, Sequence

from lendwatch.sources.schemas import CLICKSTREAM, FINANCIALS

KEY = "loan_id, customer_id, loan_start_date, loan_amt, tenure"
HAS_LOAN_KEY = (
    "loan_id IS NOT NULL AND customer_id IS NOT NULL AND loan_start_date IS NOT NULL "
    "AND loan_amt IS NOT NULL AND NOT isnan(loan_amt) AND tenure IS NOT NULL"
)
IS_OVERDUE = "coalesce(overdue_amt > 0 AND NOT isnan(overdue_amt), false)"
START_MONTH = "strftime(loan_start_date, '%Y-%m')"

CUSTOMER_TABLES = ("customer_financials", "customer_attributes", "customer_clickstream")
FINANCIAL_NUMERIC_COLUMNS = [
    name for name, dtype in FINANCIALS.columns.items() if dtype in ("int", "double")
]
FINANCIAL_CATEGORICAL_COLUMNS = [
    "type_of_loan",
    "credit_mix",
    "payment_of_min_amount",
    "payment_behaviour",
]
CLICKSTREAM_MEASURES = [
    name for name, dtype in CLICKSTREAM.columns.items() if dtype == "double"
]


def union(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def nan_to_null(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def is_decimal(expr: str) -> str:
    return rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def parse_decimal(expr: str) -> str:
    return f"CASE WHEN {is_decimal(expr)} THEN {finite_or_null(f'try_cast(trim({expr}) AS DOUBLE)')} END"


def parse_income(expr: str) -> str:
    return parse_decimal(f"replace({expr}, '_', '')")


def parse_history_months(expr: str) -> str:
    years, months = (
        rf"try_cast('0' || regexp_extract({expr}, '([0-9]+)\s*{unit}', 1) AS DOUBLE)"
        for unit in ("Year", "Month")
    )
    return f"try_cast(12 * {years} + {months} AS INTEGER)"


def loans(ledger: str = "loan_ledger") -> str:
    return f"(SELECT {KEY}, bool_or({IS_OVERDUE})::INTEGER AS target_default FROM {ledger} WHERE {HAS_LOAN_KEY} GROUP BY ALL)"


def deduplicate_daily(feed: str) -> str:
    return f"""(
        SELECT * FROM {feed} WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY row_seq DESC) = 1)"""


def asof(feed: str, alias: str) -> str:
    """Build an as-of join matching each loan in ``l`` to the latest customer snapshot on or before its start date."""
    return f"""
        ASOF LEFT JOIN {deduplicate_daily(feed)} {alias}
        ON l.customer_id = {alias}.customer_id AND l.loan_start_date >= {alias}.snapshot_date"""


def clean_scores(table: str) -> str:
    """Add the finite score as ``x``, the 0/1 label as ``y`` and, except for holdout scores, ``month``."""
    month_column = "" if table == "holdout_scores" else f"{START_MONTH} AS month,"
    return f"""(
        SELECT *, {month_column} {finite_or_null("prediction_score")} AS x,
            CASE WHEN target_default IN (0, 1) THEN target_default END AS y
        FROM {table})"""


def metrics(relation: str, group_by: str) -> str:
    """Compute rank-sum ROC-AUC, average precision and accuracy per group from score ``x`` and label ``y``."""
    partition_clause = f"PARTITION BY {group_by}, x IS NULL OR y IS NULL"
    return f"""(
        SELECT {group_by}, count(*) AS records, avg(y) AS default_rate, avg(x) AS avg_score,
            count(x) FILTER (y = 1) AS positives, count(x) FILTER (y = 0) AS negatives,
            (sum(mid_rank) FILTER (y = 1 AND x IS NOT NULL) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS roc_auc,
            avg(precision_here) FILTER (y = 1 AND x IS NOT NULL) AS average_precision,
            avg(((x >= 0.5) = (y = 1))::INTEGER) AS accuracy
        FROM (
            SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank,
                avg(y) OVER ({partition_clause} ORDER BY x DESC) AS precision_here
            FROM {relation} WINDOW upwards AS ({partition_clause} ORDER BY x))
        GROUP BY {group_by})"""


def breaks(baseline: str) -> str:
    """Compute the distinct deciles of ``x`` for each key ``k``, one row per bin ``edge``."""
    deciles = ", ".join(str(step / 10) for step in range(11))
    return f"""(
        SELECT DISTINCT k, round(edge, 9) AS edge
        FROM (SELECT k, unnest(quantile_cont(x, [{deciles}])) AS edge FROM {baseline} GROUP BY k))"""


def bin_shares(baseline: str, sample: str) -> str:
    """Compute counts, shares and the PSI term for each key ``k``, sample cohort ``c`` and baseline bin."""
    in_bin = "round(x, 9) <= upper_break AND (round(x, 9) > lower_break OR bin_index = 1 AND round(x, 9) = lower_break)"
    actual, expected = (
        f"coalesce(nullif({share}, 0), 0.0001)" for share in ("share", "baseline_share")
    )
    return f"""(
        WITH baseline AS MATERIALIZED (SELECT * FROM {baseline}),
        compared AS MATERIALIZED (SELECT * FROM {sample}),
        bins AS MATERIALIZED (
            SELECT k, row_number() OVER edges AS bin_index, edge AS lower_break,
                lead(edge) OVER edges AS upper_break
            FROM {breaks("baseline")} WINDOW edges AS (PARTITION BY k ORDER BY edge)
            QUALIFY upper_break IS NOT NULL),
        expected AS (
            SELECT k, bin_index, count(*) FILTER ({in_bin}) / count(x) AS baseline_share
            FROM baseline JOIN bins USING (k) GROUP BY k, bin_index),
        counted AS (
            SELECT k, c, bin_index, lower_break, upper_break, count(*) FILTER ({in_bin}) AS records
            FROM compared JOIN bins USING (k) GROUP BY k, c, bin_index, lower_break, upper_break),
        actual AS (
            SELECT *, coalesce(records / nullif(sum(records) OVER (PARTITION BY k, c), 0), 0) AS share
            FROM counted)
        SELECT *, ({actual} - {expected}) * ln({actual} / {expected}) AS psi_term FROM actual JOIN expected USING (k, bin_index))"""


def psi(baseline: str, sample: str) -> str:
    """Compute the sample size, baseline size and PSI for each key ``k`` and cohort ``c``."""
    return f"""(
        SELECT k, c, size, missing, coalesce(baseline_size, 0) AS baseline_size,
            CASE WHEN size > 0 AND baseline_size > 0 THEN coalesce(total, 0) END AS psi
        FROM (SELECT k, c, count(x) AS size, count(*) - count(x) AS missing FROM {sample} GROUP BY k, c)
        LEFT JOIN (SELECT k, count(x) AS baseline_size FROM {baseline} GROUP BY k) USING (k)
        LEFT JOIN (
            SELECT k, c, sum(psi_term) AS total FROM {bin_shares(baseline, sample)} GROUP BY k, c) USING (k, c))"""


def monthly_score_sample(table: str, key: str = "0") -> str:
    """Select the scores that have a loan start date, using the start month as cohort ``c``."""
    return f"(SELECT {key} AS k, month AS c, x, y FROM {clean_scores(table)} WHERE month IS NOT NULL)"


def first_cohort(sample: str) -> str:
    return f"(SELECT * FROM {sample} QUALIFY c = min(c) OVER (PARTITION BY k))"


def monitoring(table: str = "loan_scores", key: str = "0") -> str:
    sample = monthly_score_sample(table, key)
    return f"""(
        SELECT *, c AS prediction_month
        FROM {metrics(sample, "k, c")} JOIN {psi(first_cohort(sample), sample)} USING (k, c))"""


def unpivot_features(
    table: str, features: Sequence[str], id_columns: str, is_numeric: bool
) -> str:
    """Unpivot to long format: the ``feature`` name, its list index ``place`` and its value ``x``."""
    selects = (
        f"SELECT {id_columns}, '{name}' AS feature, {index} AS place, {finite_or_null(name) if is_numeric else name} AS x FROM {table}"
        for index, name in enumerate(features)
    )
    return f"({union(selects)})"


PERFORMANCE_STATUS = (
    "CASE WHEN roc_auc < 0.60 THEN 'review' ELSE 'ok' END AS performance_status"
)
STABILITY_STATUS = (
    "CASE WHEN psi > 0.25 THEN 'drift_alert' ELSE 'ok' END AS stability_status"
)

APPLICATIONS = f"""(
    SELECT * REPLACE ({nan_to_null("loan_amt")} AS loan_amt) FROM loan_applications WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY row_seq DESC) = 1)"""

RANKED_CANDIDATES = f"""(
    SELECT *, row_number() OVER (
        PARTITION BY run_id ORDER BY roc_auc DESC NULLS LAST,
        model_name <> 'logistic_regression', model_name <> 'random_forest', model_name)::INTEGER AS model_rank
    FROM {metrics(clean_scores("holdout_scores"), "run_id, model_name")})"""

LATEST_CANDIDATES = f"(SELECT * FROM {RANKED_CANDIDATES} WHERE run_id = (SELECT max(run_id) FROM holdout_scores))"
