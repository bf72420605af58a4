"""Model selection by holdout ROC-AUC, and champion-challenger comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc_nulls_last,
    greatest,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from lendwatch.columns import LABEL, NO_MODEL, SCORE
from lendwatch.functions.values import DEFAULT_THRESHOLD
from lendwatch.operators.lookup import Lookup
from lendwatch.operators.metrics import (
    holdout_metrics,
    has_score_and_label,
    performance,
)

SELECTION_METRIC = "roc_auc"

# Tie-break order, simplest model first. Unlisted models follow, sorted by name.
MODEL_PREFERENCE = ("logistic_regression", "random_forest")


def rank_models(metrics: DataFrame) -> DataFrame:
    """Add ``model_rank`` per run, where 1 is the highest ROC-AUC and null ROC-AUCs rank last."""
    preference = nullif(
        array_position(lit(list(MODEL_PREFERENCE)), col("model_name")), lit(0)
    )
    window = Window.partitionBy("run_id").orderBy(
        desc_nulls_last(SELECTION_METRIC), preference.asc_nulls_last(), "model_name"
    )
    return metrics.withColumn("model_rank", row_number().over(window))


def training_metrics(holdout: DataFrame) -> DataFrame:
    """Compute holdout metrics and ranks for each run's candidate models."""
    metrics = holdout_metrics(holdout, ["run_id", "model_name"])
    return rank_models(
        metrics.withColumnRenamed("records", "holdout_rows").drop("positives")
    )


def select_champions(holdout: DataFrame) -> DataFrame:
    """Return each run's best model with the name and value of the selection metric."""
    ranked = rank_models(performance(holdout, ["run_id", "model_name"]))
    best_model = when(col(SELECTION_METRIC).isNotNull(), col("model_name")).otherwise(
        NO_MODEL
    )
    return ranked.filter(col("model_rank") == 1).select(
        "run_id",
        best_model.alias("best_model"),
        lit(SELECTION_METRIC).alias("selection_metric"),
        SELECTION_METRIC,
    )


def pair_with_champion_scores(holdout: DataFrame) -> DataFrame:
    """Return one row per run, ``challenger`` and loan it scored, with the label and both models' scores.

    Duplicates resolve to each model's maximum score and the maximum label across both. ``champion_score`` is
    null if the champion did not score the loan. Runs without a champion are excluded.
    """
    valid_scores = holdout.filter(has_score_and_label())
    champions = select_champions(valid_scores).filter(col(SELECTION_METRIC).isNotNull())
    champion_lookup = Lookup(
        champions.select("run_id", col("best_model").alias("champion")), ["run_id"]
    )
    loans = valid_scores.groupBy("run_id", "model_name", "loan_id").agg(
        F.max(SCORE).alias(SCORE), F.max(LABEL).alias(LABEL)
    )
    # After aggregation each loan has one row per candidate, so the window partitions stay small.
    is_champion = col("model_name") == col("champion")
    champion_record = F.max(when(is_champion, struct(SCORE, LABEL))).over(
        Window.partitionBy("run_id", "loan_id")
    )
    return (
        champion_lookup.attach(loans)
        .withColumn("rival", champion_record)
        .filter(~is_champion)
        .select(
            "run_id",
            col("model_name").alias("challenger"),
            "champion",
            "loan_id",
            greatest(LABEL, f"rival.{LABEL}").alias(LABEL),
            col(f"rival.{SCORE}").alias("champion_score"),
            col(SCORE).alias("challenger_score"),
        )
    )


def decision_swaps(
    holdout: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count the loans flagged by only one of the two models, and their defaults, per run and challenger."""
    champion_flagged = col("champion_score") >= threshold
    challenger_flagged = col("challenger_score") >= threshold
    champion_only = champion_flagged & ~challenger_flagged
    challenger_only = challenger_flagged & ~champion_flagged
    defaulted = col(LABEL) == 1
    return (
        pair_with_champion_scores(holdout)
        .groupBy("run_id", "challenger", "champion")
        .agg(
            count("champion_score").alias("shared_loans"),
            count_if(champion_only).alias("champion_only"),
            count_if(challenger_only).alias("challenger_only"),
            count_if(champion_only & defaulted).alias("champion_only_defaults"),
            count_if(challenger_only & defaulted).alias("challenger_only_defaults"),
        )
    )
