"""Jobs that merge a new delivery into a stored table and report what it changed.

A delivery consists of all rows that arrived on or after ``delivery_start``. If the target table does not
exist, it is first initialised from the rows that arrived before that date.
"""

from collections.abc import Callable, Mapping
from datetime import date
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from lendwatch.columns import LABEL, LOAN_KEY, MONTH, PSI
from lendwatch.operators import refresh
from lendwatch.operators.monitoring import build_monitoring_table
from lendwatch.operators.snapshots import CUSTOMER
from lendwatch.plans.defaults import DELIVERY_START
from lendwatch.plans.ingest import load_delivery
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.keyed_table import KeyedTable
from lendwatch.sources.schemas import (
    CSV_LINES,
    CUSTOMER_FEEDS,
    FINANCIALS,
    LEDGER,
    LOAN_SCORES,
    SNAPSHOT_KEY,
)
from lendwatch.sources.tables import read_customer_feeds, read_source

LABELS = "incremental/loan_labels"
SILVER = "incremental/training_table"
SNAPSHOTS = "incremental/customer_snapshots"
CURRENT_FEATURES = "incremental/current_features"
FINANCIAL_HISTORY = "incremental/financial_history"
PREDICTION_OUTCOMES = "incremental/prediction_outcomes"
MONITORING = "incremental/monitoring"

Rows = TypeVar("Rows")


def loan_label_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    delivery_start: date = DELIVERY_START,
) -> DataFrame:
    """Upsert loan labels without rereading the ledger's history."""
    table = Datamart.at(spark, root).keyed_table(LABELS, *LOAN_KEY)
    history, delivery = _split_by_arrival(
        read_source(spark, data_dir, LEDGER), delivery_start
    )
    previous_df = _get_or_create_table(table, refresh.merge_labels, history).read()
    refresh.merge_labels(table, delivery)
    return _with_change_type(
        table, previous_df, col(LABEL), changed="relabelled", same="kept"
    )


def csv_delivery_label_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the raw ledger CSV delivery, merge it into the stored labels and report the changes."""
    mart = Datamart.at(spark, root)
    table = mart.keyed_table(LABELS, *LOAN_KEY)
    previous_df = _get_or_create_table(
        table, refresh.merge_labels, read_source(spark, data_dir, LEDGER)
    ).read()
    bronze_tables = load_delivery(
        mart,
        read_source(spark, data_dir, CSV_LINES),
        {"ledger": LEDGER.delivered_columns},
    )
    refresh.merge_labels(
        table, bronze_tables["ledger"].withColumnRenamed("line_id", "row_seq")
    )
    return _with_change_type(
        table, previous_df, col(LABEL), changed="relabelled", same="kept"
    )


def silver_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    delivery_start: date = DELIVERY_START,
) -> DataFrame:
    """Refresh the stored training table with new loans, new repayments and late-arriving snapshots."""
    mart = Datamart.at(spark, root)
    state = refresh.loan_state_struct(CUSTOMER_FEEDS)
    previous_df, _ = refresh_silver(mart, data_dir, delivery_start)
    report = _with_change_type(
        mart.keyed_table(SILVER, *LOAN_KEY),
        previous_df,
        state,
        changed="updated",
        same="unchanged",
    )
    return report.withColumn("state", state).select(*LOAN_KEY, "state.*", "change_type")


def refresh_silver(
    mart: Datamart,
    data_dir: str,
    delivery_start: date,
    beforehand: Callable[[DataFrame], None] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Merge the delivery into the silver table; return the pre-merge table and the potentially affected loans.

    ``beforehand`` is an optional callback, invoked with the table's contents before the merge.
    """
    table = mart.keyed_table(SILVER, *LOAN_KEY)
    snapshots = mart.keyed_table(SNAPSHOTS, *SNAPSHOT_KEY)
    inputs = mart.inputs(data_dir)
    ledger_history, ledger_delivery = _split_by_arrival(
        read_source(mart.spark, inputs, LEDGER), delivery_start
    )
    feed_history, feed_delivery = _split_feeds_by_arrival(
        read_customer_feeds(mart.spark, inputs), delivery_start
    )
    previous_df = (
        table.read()
        if table.exists()
        else refresh.merge_silver(table, snapshots, ledger_history, feed_history)
    )
    if beforehand:
        beforehand(previous_df)
    return previous_df, refresh.merge_silver(
        table, snapshots, ledger_delivery, feed_delivery
    )


def current_features_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    delivery_start: date = DELIVERY_START,
) -> DataFrame:
    """Upsert each customer's latest features from the three feeds; return the snapshot dates and main features."""
    table = Datamart.at(spark, root).keyed_table(CURRENT_FEATURES, CUSTOMER)
    history, delivery = _split_feeds_by_arrival(
        read_customer_feeds(spark, data_dir), delivery_start
    )
    refresh.merge_current_features(
        _get_or_create_table(table, refresh.merge_current_features, history), delivery
    )
    output_features = {
        "financials": ("annual_income", "outstanding_debt", "credit_mix"),
        "attributes": ("age", "occupation"),
        "clickstream": ("fe_1", "fe_20"),
    }
    columns = [col(CUSTOMER)]
    for feed, features in output_features.items():
        columns.append(col(feed)["snapshot_date"].alias(f"{feed}_date"))
        columns.extend(col(feed)[name].alias(name) for name in features)
    return table.read().select(*columns)


def financial_validity_history(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    delivery_start: date = DELIVERY_START,
) -> DataFrame:
    """Maintain financial snapshots as contiguous validity intervals (SCD Type 2).

    A late-arriving snapshot splits or replaces an existing interval.
    """
    table = Datamart.at(spark, root).keyed_table(FINANCIAL_HISTORY, *FINANCIALS.key)
    history, delivery = _split_by_arrival(
        read_source(spark, data_dir, FINANCIALS), delivery_start
    )
    refresh.merge_history(
        _get_or_create_table(table, refresh.merge_history, history), delivery
    )
    return table.read().select(
        CUSTOMER,
        col("snapshot_date").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "row_seq",
        "outstanding_debt",
        "credit_mix",
    )


def prediction_outcome_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store the latest prediction per loan, then backfill outcomes from the ledger for monitoring."""
    table = Datamart.at(spark, root).keyed_table(PREDICTION_OUTCOMES, "loan_id")
    refresh.merge_predictions(table, read_source(spark, data_dir, LOAN_SCORES))
    refresh.merge_outcomes(table, read_source(spark, data_dir, LEDGER))
    return table.read().drop("scored_at")


def monitoring_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    delivery_start: date = DELIVERY_START,
) -> DataFrame:
    """Update the stored monitoring table only for months affected by new or late-arriving scores."""
    table = Datamart.at(spark, root).keyed_table(MONITORING, MONTH)
    scores = read_source(spark, data_dir, LOAN_SCORES)
    history, delivery = _split_by_arrival(scores, delivery_start, "scored_at")
    if not table.exists():
        table.overwrite(build_monitoring_table(history))
    existing_months = table.read().select(MONTH, lit(True).alias("stored"))
    refreshed_months = refresh.merge_monitoring(table, delivery, scores).select(
        MONTH, lit(True).alias("refreshed")
    )
    change_type = (
        when(isnull("stored"), "inserted")
        .when(col("refreshed"), "updated")
        .otherwise("unchanged")
    )
    return (
        table.read()
        .join(existing_months, MONTH, "left")
        .join(refreshed_months, MONTH, "left")
        .select(MONTH, "records", "roc_auc", PSI, change_type.alias("change_type"))
    )


def _split_by_arrival(
    df: DataFrame, cutoff_date: date, arrival_col: str = "loaded_at"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that arrived before ``cutoff_date`` and those that arrived on or after it."""
    is_before_cutoff = col(arrival_col) < lit(cutoff_date).cast("timestamp_ntz")
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def _split_feeds_by_arrival(
    feeds: Mapping[str, DataFrame], cutoff_date: date
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    history, delivery = zip(
        *(_split_by_arrival(feed, cutoff_date) for feed in feeds.values())
    )
    return dict(zip(feeds, history)), dict(zip(feeds, delivery))


def _get_or_create_table(
    table: KeyedTable, merge: Callable[[KeyedTable, Rows], None], initial_rows: Rows
) -> KeyedTable:
    """Return the table, initialising it from ``initial_rows`` if it does not exist."""
    if not table.exists():
        merge(table, initial_rows)
    return table


def _with_change_type(
    table: KeyedTable, previous_df: DataFrame, state: Column, changed: str, same: str
) -> DataFrame:
    """Read the table and add ``change_type`` by comparing each row's ``state`` with its value in ``previous_df``."""
    change_type = (
        when(isnull("_before"), "inserted")
        .when(state == col("_before"), same)
        .otherwise(changed)
    )
    return (
        table.read()
        .join(
            previous_df.select(*table.key, state.alias("_before")),
            list(table.key),
            "left",
        )
        .withColumn("change_type", change_type)
        .drop("_before")
    )
