"""DuckDB reference queries for the evaluation jobs."""

from lendwatch.plans.common_sql import RANKED_CANDIDATES, metrics, clean_scores

_LABELLED_SCORES = f"(SELECT *, 0 AS k FROM {clean_scores('loan_scores')} WHERE x IS NOT NULL AND y IS NOT NULL)"
_LABELLED_HOLDOUT_SCORES = f"(SELECT * FROM {clean_scores('holdout_scores')} WHERE x IS NOT NULL AND y IS NOT NULL)"

RUN_PAIRS = """(
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT run_id FROM archived_scores) QUALIFY previous_run_id IS NOT NULL)"""

CANDIDATE_METRICS = f"""
    SELECT run_id, model_name, positives + negatives AS holdout_rows, roc_auc, average_precision, accuracy,
        model_rank
    FROM {RANKED_CANDIDATES}"""

CHAMPION_METADATA = f"""
    SELECT run_id, CASE WHEN roc_auc IS NULL THEN 'N/A' ELSE model_name END AS best_model,
        'roc_auc' AS selection_metric, roc_auc
    FROM {RANKED_CANDIDATES} WHERE model_rank = 1"""

CHAMPION_CHALLENGER_SWAPS = f"""
    WITH verdicts AS (
        SELECT run_id, model_name, loan_id, max(x) >= 0.5 AS flags, max(y) AS y FROM {_LABELLED_HOLDOUT_SCORES} GROUP BY ALL)
    SELECT a.run_id, a.model_name AS challenger, w.model_name AS champion, count(b.loan_id) AS shared_loans,
        count(*) FILTER (b.flags AND NOT a.flags) AS champion_only,
        count(*) FILTER (a.flags AND NOT b.flags) AS challenger_only,
        count(*) FILTER (b.flags AND NOT a.flags AND a.y + b.y > 0) AS champion_only_defaults,
        count(*) FILTER (a.flags AND NOT b.flags AND a.y + b.y > 0) AS challenger_only_defaults
    FROM verdicts a
    JOIN {RANKED_CANDIDATES} w
        ON w.run_id = a.run_id AND w.model_rank = 1 AND w.roc_auc IS NOT NULL AND w.model_name <> a.model_name
    LEFT JOIN verdicts b ON b.run_id = a.run_id AND b.model_name = w.model_name AND b.loan_id = a.loan_id
    GROUP BY 1, 2, 3"""


def _placement_count(score_column: str) -> str:
    """Count lower-scoring loans of the opposite class (ties count half) as overall minus within-class mid-rank."""
    overall_window, class_window = (
        f"(PARTITION BY run_id, challenger{class_key} ORDER BY {score_column})"
        for class_key in ("", ", y")
    )
    return f"(rank() OVER {overall_window} + count(*) OVER {overall_window} - rank() OVER {class_window} - count(*) OVER {class_window}) / 2"


CHAMPION_LEAD_SIGNIFICANCE = f"""
    WITH best AS (SELECT run_id, model_name, loan_id, max(x) AS x, max(y) AS y FROM {_LABELLED_HOLDOUT_SCORES} GROUP BY ALL),
    contests AS (
        SELECT DISTINCT b.run_id, b.model_name AS challenger, w.model_name AS champion
        FROM best b JOIN {RANKED_CANDIDATES} w
            ON w.run_id = b.run_id AND w.model_rank = 1 AND w.roc_auc IS NOT NULL AND w.model_name <> b.model_name),
    shared AS (
        SELECT c.run_id, challenger, greatest(a.y, b.y) AS y, a.x AS ours, b.x AS theirs
        FROM contests c JOIN best a ON a.run_id = c.run_id AND a.model_name = champion
        JOIN best b ON b.run_id = c.run_id AND b.model_name = challenger AND b.loan_id = a.loan_id),
    placed AS (SELECT run_id, challenger, y, {_placement_count("ours")} AS a, {_placement_count("theirs")} AS b FROM shared)
    SELECT *, coalesce(champion_auc - challenger_auc > 1.96 * std_error, false) AS significant
    FROM (
        SELECT run_id, challenger, champion, count(*) FILTER (y = 1) AS positives, count(*) FILTER (y = 0) AS negatives,
            avg(a) FILTER (y = 1) / nullif(negatives, 0) AS champion_auc,
            avg(b) FILTER (y = 1) / nullif(negatives, 0) AS challenger_auc,
            sqrt(var_samp(a - b) FILTER (y = 1) / nullif(negatives * negatives * positives, 0)
                + var_samp(a - b) FILTER (y = 0) / nullif(positives * positives * negatives, 0)) AS std_error
        FROM contests LEFT JOIN placed USING (run_id, challenger) GROUP BY 1, 2, 3)"""

THRESHOLD_SWEEP = f"""
    SELECT run_id, model_name, pct::INTEGER AS threshold_pct,
        count(*) FILTER (x >= pct / 100 AND y = 1) AS true_positives,
        count(*) FILTER (x >= pct / 100 AND y = 0) AS false_positives,
        count(*) FILTER (x < pct / 100 AND y = 0) AS true_negatives,
        count(*) FILTER (x < pct / 100 AND y = 1) AS false_negatives,
        (true_positives + true_negatives) / count(*) AS accuracy
    FROM (SELECT *, unnest(generate_series(0, 100)) AS pct FROM {_LABELLED_HOLDOUT_SCORES}) GROUP BY 1, 2, 3"""

OVERALL_SCORE_METRICS = f"""
    SELECT coalesce(max(records), 0) AS records, coalesce(max(positives), 0) AS positives,
        max(roc_auc) AS roc_auc, max(average_precision) AS average_precision, max(accuracy) AS accuracy
    FROM {metrics(_LABELLED_SCORES, "k")}"""

ROC_PR_CURVE = f"""
    SELECT DISTINCT x AS threshold, (sum(y) OVER above)::BIGINT AS true_positives,
        (sum(1 - y) OVER above)::BIGINT AS false_positives,
        sum(y) OVER above / nullif(sum(y) OVER (), 0) AS true_positive_rate,
        sum(1 - y) OVER above / nullif(sum(1 - y) OVER (), 0) AS false_positive_rate,
        avg(y) OVER above AS precision_rate
    FROM {_LABELLED_SCORES} WINDOW above AS (ORDER BY x DESC)"""

SCORE_DECILE_CALIBRATION = f"""
    SELECT decile::INTEGER AS decile, count(*) AS records, min(x) AS min_score, max(x) AS max_score,
        avg(x) AS avg_score, avg(y) AS default_rate,
        sum(sum(y)) OVER (ORDER BY decile) / nullif(sum(sum(y)) OVER (), 0) AS captured_share
    FROM (SELECT *, 1 + 10 * (rank() OVER (ORDER BY x DESC) - 1) // count(*) OVER () AS decile FROM {_LABELLED_SCORES})
    GROUP BY decile"""

RUN_PREDICTION_CHANGES = f"""
    WITH held AS (
        SELECT p.run_id, p.previous_run_id, loan_id, max(x) FILTER (s.run_id = p.run_id) AS newer,
            max(x) FILTER (s.run_id = p.previous_run_id) AS older
        FROM {RUN_PAIRS} p JOIN {clean_scores("archived_scores")} s ON s.run_id IN (p.run_id, p.previous_run_id)
        GROUP BY 1, 2, 3)
    SELECT run_id, previous_run_id, count(newer) FILTER (older IS NULL) AS added_loans,
        count(older) FILTER (newer IS NULL) AS dropped_loans, count(newer + older) AS shared_loans,
        count(*) FILTER (older < 0.5 AND newer >= 0.5) AS newly_flagged,
        count(*) FILTER (older >= 0.5 AND newer < 0.5) AS newly_cleared,
        avg(abs(newer - older)) AS mean_abs_change, max(abs(newer - older)) AS max_abs_change
    FROM held GROUP BY 1, 2"""
