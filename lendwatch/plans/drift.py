"""Jobs that measure score and feature drift and identify its sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    explode,
    isnull,
    last_day,
    posexplode,
)

from lendwatch.columns import MONTH
from lendwatch.functions.values import format_month
from lendwatch.operators.drift import (
    Baseline,
    explode_bins,
    filter_earliest_month,
    exact_breaks,
    compute_categorical_drift,
)
from lendwatch.operators.features import (
    FREE_TEXT_NUMERIC_COLUMNS,
    categorical_features,
    numeric_features,
)
from lendwatch.operators.lookup import Lookup
from lendwatch.operators.monitoring import (
    COHORT,
    assign_cohorts,
    score_drift,
    score_sample,
)
from lendwatch.operators.reshape import unpivot_numeric_features
from lendwatch.operators.runs import drift_between_runs
from lendwatch.plans.silver import application_features, silver_training_table
from lendwatch.policy import DEFAULT_POLICY, Policy
from lendwatch.session import run_concurrently
from lendwatch.sources.schemas import ARCHIVED_SCORES, FINANCIALS, LOAN_SCORES
from lendwatch.sources.tables import read_source


def baseline_score_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift bin edges: score deciles of the earliest month, or of all rows if none has a date."""
    scores = score_sample(read_source(spark, data_dir, LOAN_SCORES))
    month_end = Lookup(
        scores.agg(last_day(F.min("loan_start_date")).alias("month_end"))
    )
    in_baseline = isnull("month_end") | (col("loan_start_date") <= col("month_end"))
    breaks = exact_breaks(month_end.attach(scores).filter(in_baseline))
    return (
        month_end.attach(breaks)
        .select("month_end", posexplode("breaks").alias("break_index", "break_value"))
        .select(
            "break_index",
            format_month("month_end").alias("baseline_month"),
            "break_value",
        )
    )


def score_bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of scores, baseline share and PSI contribution for each month and baseline bin."""
    drift = score_drift(read_source(spark, data_dir, LOAN_SCORES))
    return explode_bins(drift, [MONTH]).withColumnRenamed("share", "month_share")


def approx_monthly_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly score PSI using approximate baseline deciles, which need one pass fewer than exact ones."""
    return score_drift(read_source(spark, data_dir, LOAN_SCORES), exact=False).select(
        MONTH,
        col("size").alias("scores"),
        coalesce("breaks", array()).alias("breaks"),
        "psi",
    )


def rolling_baseline_psi(
    spark: SparkSession, data_dir: str, months: int = 3, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute monthly score PSI against the preceding calendar months. Detects sudden shifts, not gradual drift."""
    sample = score_sample(
        assign_cohorts(read_source(spark, data_dir, LOAN_SCORES))
    ).select(COHORT, "value")
    target_cohort = explode(
        array(*(add_months(COHORT, offset) for offset in range(1, months + 1)))
    )
    baseline = Baseline.fit(
        sample.select(target_cohort.alias(COHORT), "value"), [COHORT]
    )
    return baseline.compare(sample).select(
        format_month(COHORT).alias(MONTH),
        col("size").alias("scores"),
        col("baseline_size").alias("baseline_scores"),
        "psi",
        policy.stability_status("psi"),
    )


def run_to_run_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archived run's score PSI against the previous run."""
    return drift_between_runs(read_source(spark, data_dir, ARCHIVED_SCORES))


def numeric_feature_drift(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each numeric feature's PSI by origination month, using the earliest month as the baseline."""
    silver = silver_training_table(spark, data_dir)
    features = numeric_features(silver)
    baseline = Baseline.fit(
        unpivot_numeric_features(filter_earliest_month(silver), features), ["feature"]
    )
    return baseline.compare(
        unpivot_numeric_features(assign_cohorts(silver), features, [COHORT]), [COHORT]
    ).select(
        "feature", format_month(COHORT).alias(MONTH), *_feature_drift_columns(policy)
    )


def application_feature_drift(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each numeric feature's PSI for pending applications against the training table.

    This detects drift before loans are scored, whereas monitoring only detects it afterwards.
    """
    silver, applications = run_concurrently(
        spark,
        [
            lambda: silver_training_table(spark, data_dir),
            lambda: application_features(spark, data_dir),
        ],
    )
    features = numeric_features(silver)
    baseline = Baseline.fit(unpivot_numeric_features(silver, features), ["feature"])
    return baseline.compare(unpivot_numeric_features(applications, features)).select(
        "feature", *_feature_drift_columns(policy)
    )


def categorical_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI and unseen-value counts for the financial feed's categorical features by snapshot month."""
    financials = read_source(spark, data_dir, FINANCIALS).drop(
        *FREE_TEXT_NUMERIC_COLUMNS
    )
    return compute_categorical_drift(financials, categorical_features(financials))


def _feature_drift_columns(policy: Policy) -> list[Column]:
    counts = [
        col("size").alias("present_values"),
        col("missing").alias("missing_values"),
    ]
    return [*counts, col("psi"), policy.stability_status("psi")]
