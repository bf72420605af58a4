"""Incremental pipeline between retrainings: score a delivery with the deployed model and decide whether to retrain."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from lendwatch.columns import LABEL, LOAN_KEY, MONTH, SCORE
from lendwatch.models.candidates import CANDIDATES, Candidate
from lendwatch.models.risk_model import RiskModel
from lendwatch.operators.features import unpack_features
from lendwatch.operators.governance import decide_retraining
from lendwatch.operators.monitoring import build_monitoring_table
from lendwatch.operators.refresh import loan_state_struct, merge_monitoring
from lendwatch.operators.runs import RUN, format_run_id
from lendwatch.plans.defaults import DELIVERY_START, RUN_TIME
from lendwatch.plans.governance import log_decisions
from lendwatch.plans.incremental import refresh_silver
from lendwatch.plans.runs import raw_to_monitoring_run
from lendwatch.plans.training import get_model_store
from lendwatch.policy import DEFAULT_POLICY, Policy
from lendwatch.sources import datamart
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.keyed_table import KeyedTable
from lendwatch.sources.schemas import CUSTOMER_FEEDS
from lendwatch.sources.scratch import materialize
from lendwatch.sources.tables import InputConfig

PREDICTIONS = "incremental/predictions"
MONITORING = "incremental/predictions_monitoring"

_TRACKING_COLUMNS = ("matches", "delivery", "change_type", "previous_score")


def incremental_scoring_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    delivery_start: date = DELIVERY_START,
    run_time: datetime = RUN_TIME,
    policy: Policy = DEFAULT_POLICY,
    candidates: Mapping[str, Candidate] = CANDIDATES,
) -> DataFrame:
    """Score only new and changed loans, then update predictions, monitoring and the retraining decision.

    The delivery consists of all rows that arrived on or after ``delivery_start``. If the model store is empty,
    ``raw_to_monitoring_run`` first bootstraps it from the earlier rows. Returns every loan with its change type
    for this delivery: 'inserted', 'rescored' (new snapshot), 'relabelled' (new outcome only) or 'unchanged'.
    Each step compares against the stored state, so the run is idempotent and safe to retry after an interruption.
    """
    mart = Datamart.at(spark, root)
    if not get_model_store(mart).versions():
        raw_to_monitoring_run(
            spark,
            InputConfig.of(data_dir, loaded_before=delivery_start),
            mart.root,
            policy,
            candidates,
        )
    model = get_model_store(mart).load()
    predictions = mart.keyed_table(PREDICTIONS, *LOAN_KEY)
    monitoring = mart.keyed_table(MONITORING, MONTH)

    def initialise_tables(silver: DataFrame) -> None:
        if not predictions.exists():
            null_column_types = {
                "delivery": "date",
                "change_type": "string",
                "previous_score": "double",
            }
            loans = _with_matches(silver).withColumns(
                {
                    name: lit(None).cast(dtype)
                    for name, dtype in null_column_types.items()
                }
            )
            predictions.overwrite(_score_loans(model, loans))
        if not monitoring.exists():
            monitoring.overwrite(
                build_monitoring_table(predictions.read(), policy=policy)
            )

    _, affected_loans = refresh_silver(
        mart, data_dir, delivery_start, beforehand=initialise_tables
    )
    _merge_scores(
        predictions, model, affected_loans.withColumn("delivery", lit(delivery_start))
    )
    is_current_delivery = col("delivery").eqNullSafe(delivery_start)
    merge_monitoring(
        monitoring,
        predictions.read(near=affected_loans).filter(is_current_delivery),
        predictions.read(),
        policy,
    )
    monthly_metrics = mart.write(datamart.MONITORING, monitoring.read().orderBy(MONTH))
    log_decisions(
        mart,
        decide_retraining(monthly_metrics, policy=policy).withColumn(
            RUN, lit(format_run_id(run_time))
        ),
    )
    return predictions.read().select(
        *LOAN_KEY,
        LABEL,
        when(is_current_delivery, col("change_type"))
        .otherwise("unchanged")
        .alias("change_type"),
        when(is_current_delivery, col("previous_score"))
        .otherwise(col(SCORE))
        .alias("previous_score"),
        SCORE,
    )


def _merge_scores(predictions: KeyedTable, model: RiskModel, loans: DataFrame) -> None:
    """Upsert predictions for new and changed loans, reusing the stored score when only the label changed."""
    stored_df = predictions.read(near=loans).select(
        *LOAN_KEY, struct(LABEL, SCORE, "matches").alias("_stored")
    )
    change_type = (
        when(isnull("_stored"), "inserted")
        .when(col("matches") != col("_stored.matches"), "rescored")
        .when(col(LABEL) != col(f"_stored.{LABEL}"), "relabelled")
    )
    changed_df = materialize(
        _with_matches(loans)
        .join(stored_df, list(LOAN_KEY), "left")
        .withColumns(
            {"change_type": change_type, "previous_score": col(f"_stored.{SCORE}")}
        )
        .filter(isnotnull("change_type"))
        .drop("_stored")
    )
    is_relabelled = col("change_type") == "relabelled"
    relabelled_df = changed_df.filter(is_relabelled).select(
        *LOAN_KEY, LABEL, *_TRACKING_COLUMNS, col("previous_score").alias(SCORE)
    )
    predictions.upsert(
        _score_loans(model, changed_df.filter(~is_relabelled)).unionByName(
            relabelled_df
        )
    )


def _with_matches(loans: DataFrame) -> DataFrame:
    return loans.withColumn(
        "matches", loan_state_struct(CUSTOMER_FEEDS).dropFields(LABEL)
    )


def _score_loans(model: RiskModel, loans: DataFrame) -> DataFrame:
    return model.score(
        unpack_features(loans, CUSTOMER_FEEDS), [*LOAN_KEY, LABEL, *_TRACKING_COLUMNS]
    )
