"""Streaming jobs that monitor the deployed model's scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, struct

from lendwatch.columns import LABEL, MONTH, PSI, SCORE
from lendwatch.functions.values import (
    binary_label,
    finite_or_null,
    indicator,
    format_month,
    predicted_label,
)
from lendwatch.operators.drift import Baseline, filter_earliest_month
from lendwatch.operators.labels import is_overdue
from lendwatch.operators.monitoring import COHORT, assign_cohorts, score_sample
from lendwatch.operators.reshape import union_by_name
from lendwatch.policy import DEFAULT_POLICY, Policy
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import LEDGER, LOAN_SCORES
from lendwatch.sources.tables import read_source
from lendwatch.streaming.runner import AVAILABLE_NOW, Pace, run_foreach_batch

COHORT_STATS = "live/cohort_stats"
SCORE_BASELINE = "live/score_baseline"
SCORE_DRIFT = "live/score_drift"
SCORE_OUTCOMES = "live/score_outcomes"


def stream_cohort_stats(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each origination month's volume, default rate and mean score as scores arrive."""
    mart = Datamart.at(spark, root)
    table = mart.keyed_table(COHORT_STATS, MONTH)
    class_count = F.max(indicator(col(LABEL) == 0)) + F.max(indicator(col(LABEL) == 1))
    stats = (
        assign_cohorts(pace.read(spark, data_dir, LOAN_SCORES))
        .groupBy(col(COHORT).alias(MONTH))
        .agg(
            count("*").alias("records"),
            avg(binary_label(LABEL)).alias("default_rate"),
            class_count.alias("label_classes"),
            avg(finite_or_null(SCORE)).alias("avg_score"),
            F.sum(predicted_label(SCORE)).alias("flagged_rows"),
        )
        .withColumn(MONTH, format_month(MONTH))
    )
    run_foreach_batch(mart, COHORT_STATS, stats, table.upsert, pace)
    return table.read_or_empty(stats.schema)


def stream_score_drift(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish each month's PSI and stability status as scores arrive. State holds ten bin counts per month.

    The baseline is persisted before the first run and never refitted, since the counts depend on its bins.
    """
    mart = Datamart.at(spark, root)
    table = mart.keyed_table(SCORE_DRIFT, MONTH)
    baseline = mart.keyed_table(SCORE_BASELINE)
    if not baseline.exists():
        stored_scores = score_sample(read_source(spark, data_dir, LOAN_SCORES))
        baseline.overwrite(Baseline.fit(filter_earliest_month(stored_scores)).table)
    score_stream = score_sample(assign_cohorts(pace.read(spark, data_dir, LOAN_SCORES)))
    drift = (
        Baseline(baseline.read())
        .compare(score_stream, [COHORT])
        .select(
            format_month(COHORT).alias(MONTH),
            col("size").alias("scores"),
            col("psi").alias(PSI),
            policy.stability_status("psi"),
        )
    )
    run_foreach_batch(mart, SCORE_DRIFT, drift, table.upsert, pace)
    return table.read_or_empty(drift.schema)


def stream_score_outcomes(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Match arrears to predictions as both arrive, flagging whether a loan's first score predicted its default.

    The two streams are unioned and aggregated by loan, keeping one state row per loan. A stream-stream join
    would have to retain every row from both sides indefinitely.
    """
    mart = Datamart.at(spark, root)
    table = mart.keyed_table(SCORE_OUTCOMES, "loan_id")
    scores = (
        pace.read(spark, data_dir, LOAN_SCORES)
        .filter(finite_or_null(SCORE).isNotNull())
        .select("loan_id", struct("scored_at", SCORE).alias("score"))
    )
    arrears = (
        pace.read(spark, data_dir, LEDGER)
        .filter(is_overdue() & isnotnull("loan_id"))
        .select("loan_id", "snapshot_date", lit(True).alias("overdue"))
    )
    outcomes = (
        union_by_name([scores, arrears])
        .groupBy("loan_id")
        .agg(
            F.min("score")[SCORE].alias("first_score"),
            F.min("snapshot_date").alias("first_overdue_date"),
            F.max("overdue").alias("overdue"),
        )
        .filter(col("overdue") & isnotnull("first_score"))
        .select(
            "loan_id",
            "first_score",
            "first_overdue_date",
            (predicted_label("first_score") == 1).alias("caught"),
        )
    )
    run_foreach_batch(mart, SCORE_OUTCOMES, outcomes, table.upsert, pace)
    return table.read_or_empty(outcomes.schema)
