"""Jobs that evaluate how well the deployed model and each run's candidate models predict defaults."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendwatch.columns import LABEL, MONTH, SCORE
from lendwatch.functions.values import format_month
from lendwatch.models.calibration import (
    apply_calibration,
    fit_calibration,
    probability_or_null,
)
from lendwatch.operators import metrics, selection
from lendwatch.operators.monitoring import COHORT, assign_cohorts
from lendwatch.operators.runs import changes_between_runs
from lendwatch.operators.significance import auc_difference_significance
from lendwatch.plans.defaults import TRAINING_END
from lendwatch.sources import datamart
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import ARCHIVED_SCORES, HOLDOUT_SCORES, LOAN_SCORES
from lendwatch.sources.tables import read_source

METRICS_BY_RUN = "gold/training_metrics_by_run"
METADATA_BY_RUN = "gold/model_metadata_by_run"
CALIBRATION = "calibration"


def candidate_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each run's ranked candidates with their holdout ROC-AUC, average precision and accuracy."""
    ranked_candidates = selection.training_metrics(
        read_source(spark, data_dir, HOLDOUT_SCORES)
    )
    return Datamart.at(spark, root).write(METRICS_BY_RUN, ranked_candidates)


def champion_metadata(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each run's champion metadata as JSON, then read back and return the records."""
    mart = Datamart.at(spark, root)
    mart.write_runs(
        METADATA_BY_RUN,
        selection.select_champions(read_source(spark, data_dir, HOLDOUT_SCORES)),
        "json",
    )
    metadata = mart.read_metadata(
        METADATA_BY_RUN, f"{datamart.METADATA_SCHEMA}, run_id string"
    )
    return metadata.select("run_id", "best_model", "selection_metric", "roc_auc")


def champion_challenger_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans where each challenger disagrees with the champion (the swap set) and their defaults."""
    return selection.decision_swaps(read_source(spark, data_dir, HOLDOUT_SCORES))


def champion_lead_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each run's champion has a significantly higher ROC-AUC than each challenger."""
    return auc_difference_significance(read_source(spark, data_dir, HOLDOUT_SCORES))


def score_recalibration(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Calibrate all scores to default probabilities with a model fitted before ``training_end`` and saved for reuse."""
    scores = read_source(spark, data_dir, LOAN_SCORES)
    calibration = fit_calibration(scores.filter(col("loan_start_date") < training_end))
    if calibration:
        calibration.write().overwrite().save(Datamart.at(spark, root).path(CALIBRATION))
    loans = scores.select(
        "loan_id", "loan_start_date", LABEL, probability_or_null().alias(SCORE)
    )
    return apply_calibration(loans, calibration)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's confusion matrix at 1% threshold steps to help choose an operating point."""
    return metrics.confusion_by_cut_off(
        read_source(spark, data_dir, HOLDOUT_SCORES), ["run_id", "model_name"]
    )


def overall_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's exact ROC-AUC, average precision and accuracy over the whole portfolio."""
    return metrics.holdout_metrics(read_source(spark, data_dir, LOAN_SCORES), [])


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's full ROC and precision-recall curves."""
    return metrics.curve_points(read_source(spark, data_dir, LOAN_SCORES))


def score_decile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and observed default rates and the cumulative capture rate by risk decile."""
    return metrics.risk_deciles(read_source(spark, data_dir, LOAN_SCORES))


def approx_monthly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each archived run's monthly ROC-AUC from score histograms in a single pass over the archive."""
    labelled_scores = assign_cohorts(
        read_source(spark, data_dir, ARCHIVED_SCORES)
    ).filter(metrics.has_score_and_label())
    return metrics.approximate_performance(labelled_scores, ["run_id", COHORT]).select(
        "run_id", format_month(COHORT).alias(MONTH), "positives", "negatives", "roc_auc"
    )


def run_prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how each archived run's loan predictions differ from the previous run's."""
    return changes_between_runs(read_source(spark, data_dir, ARCHIVED_SCORES))
