"""DuckDB reference queries for the drift jobs."""

from lendwatch.plans.common_sql import (
    FINANCIAL_CATEGORICAL_COLUMNS,
    STABILITY_STATUS,
    START_MONTH,
    bin_shares,
    breaks,
    monthly_score_sample,
    unpivot_features,
    first_cohort,
    psi,
    clean_scores,
)
from lendwatch.plans.evaluation_sql import RUN_PAIRS
from lendwatch.plans.silver_sql import (
    APPLICATION_FEATURES,
    SILVER_NUMERIC_COLUMNS,
    SILVER_TRAINING_TABLE,
)

_MONTHLY_SCORES = monthly_score_sample("loan_scores")

_BASELINE_SCORES = f"""(
    SELECT month AS k, x FROM {clean_scores("loan_scores")} QUALIFY month IS NOT DISTINCT FROM min(month) OVER ())"""

BASELINE_SCORE_BREAKS = f"""
    SELECT (row_number() OVER (ORDER BY edge) - 1)::INTEGER AS break_index, k AS baseline_month,
        edge AS break_value
    FROM {breaks(_BASELINE_SCORES)}"""

SCORE_BIN_SHARES = f"""
    SELECT c AS prediction_month, bin_index::INTEGER AS bin_index, lower_break, upper_break, records,
        share AS month_share, baseline_share, psi_term
    FROM {bin_shares(first_cohort(_MONTHLY_SCORES), _MONTHLY_SCORES)}"""

_ROLLING_BASELINE_SCORES = f"""(
    SELECT m.c AS k, s.x FROM (SELECT DISTINCT c FROM {_MONTHLY_SCORES}) m
    JOIN {_MONTHLY_SCORES} s ON date_diff('month', (s.c || '-01')::DATE, (m.c || '-01')::DATE) BETWEEN 1 AND 3)"""

ROLLING_BASELINE_PSI = f"""
    SELECT c AS prediction_month, size AS scores, baseline_size AS baseline_scores, psi, {STABILITY_STATUS}
    FROM {psi(_ROLLING_BASELINE_SCORES, f"(SELECT c AS k, c, x FROM {_MONTHLY_SCORES})")}"""


def _run_scores(run_id_column: str) -> str:
    return f"""(
        SELECT p.run_id AS k, p.previous_run_id AS c, x
        FROM {RUN_PAIRS} p JOIN {clean_scores("archived_scores")} s ON s.run_id = p.{run_id_column})"""


RUN_TO_RUN_PSI = f"""
    SELECT k AS run_id, c AS previous_run_id, size AS scores, baseline_size AS previous_scores, psi
    FROM {psi(_run_scores("previous_run_id"), _run_scores("run_id"))}"""

NUMERIC_FEATURE_DRIFT = f"""
    WITH silver AS MATERIALIZED ({SILVER_TRAINING_TABLE}),
    numbers AS MATERIALIZED (
        SELECT feature AS k, c, x FROM {unpivot_features("silver", SILVER_NUMERIC_COLUMNS, f"{START_MONTH} AS c", True)})
    SELECT k AS feature, c AS prediction_month, size AS present_values, missing AS missing_values, psi,
        {STABILITY_STATUS}
    FROM {psi(first_cohort("numbers"), "numbers")}"""

APPLICATION_FEATURE_DRIFT = f"""
    WITH silver AS MATERIALIZED ({SILVER_TRAINING_TABLE}),
    waiting AS MATERIALIZED ({APPLICATION_FEATURES}),
    trained_on AS MATERIALIZED (SELECT feature AS k, x FROM {unpivot_features("silver", SILVER_NUMERIC_COLUMNS, "0 AS c", True)}),
    to_score AS MATERIALIZED (SELECT feature AS k, c, x FROM {unpivot_features("waiting", SILVER_NUMERIC_COLUMNS, "0 AS c", True)})
    SELECT k AS feature, size AS present_values, missing AS missing_values, psi, {STABILITY_STATUS}
    FROM {psi("trained_on", "to_score")}"""

_SNAPSHOT_MONTH = "strftime(snapshot_date, '%Y-%m') AS month"

CATEGORICAL_FEATURE_DRIFT = f"""
    WITH texts AS MATERIALIZED (
        SELECT * FROM {unpivot_features("customer_financials", FINANCIAL_CATEGORICAL_COLUMNS, _SNAPSHOT_MONTH, False)}
        WHERE month IS NOT NULL),
    months AS (SELECT feature, month, min(month) OVER () AS first_month FROM texts GROUP BY feature, month),
    levels AS (
        SELECT m.feature, m.month, x, count(x) FILTER (t.month = m.month) AS now,
            count(x) FILTER (t.month = first_month) AS at_first
        FROM months m JOIN texts t ON t.feature = m.feature AND t.month IN (m.month, first_month)
        GROUP BY 1, 2, 3),
    shares AS (
        SELECT *, CASE WHEN now = 0 THEN 0.0001 ELSE now / sum(now) OVER one_month END AS a,
            CASE WHEN at_first = 0 THEN 0.0001 ELSE at_first / sum(at_first) OVER one_month END AS e
        FROM levels WINDOW one_month AS (PARTITION BY feature, month))
    SELECT feature, month AS snapshot_month, sum(now)::BIGINT AS present_values,
        coalesce(sum(now) FILTER (at_first = 0), 0)::BIGINT AS unseen_values,
        CASE WHEN sum(now) > 0 AND sum(at_first) > 0 THEN sum((a - e) * ln(a / e)) END AS psi
    FROM shares GROUP BY 1, 2"""
