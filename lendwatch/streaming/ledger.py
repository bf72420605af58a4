"""Streaming jobs for the repayment ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lendwatch.columns import LABEL, LOAN_KEY
from lendwatch.operators.labels import has_loan_key, label_loans
from lendwatch.operators.reshape import replace_nan_with_null
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import LEDGER
from lendwatch.streaming.runner import AVAILABLE_NOW, Pace, run_foreach_batch

LANDING = "live/ledger"
LABELS = "live/loan_labels"

LANDED, QUARANTINED = "landed", "quarantined"


def stream_ledger_landing(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each ledger row exactly once, however late a duplicate arrives, and return the landed rows.

    The stream is stateless: each micro-batch is deduplicated against only the overlapping ``row_seq`` ranges of
    the landing table. Rows without a loan key go to the same table with ``status`` 'quarantined', so a single
    commit covers both outcomes and every row ends up with exactly one status.
    """
    mart = Datamart.at(spark, root)
    table = mart.keyed_table(LANDING, "row_seq")
    ledger_df = replace_nan_with_null(pace.read(spark, data_dir, LEDGER))
    routed_df = ledger_df.withColumn(
        "status", when(has_loan_key(), LANDED).otherwise(QUARANTINED)
    )

    def insert_new_rows(batch_df: DataFrame) -> None:
        deduped_df = batch_df.distinct()
        table.upsert(
            deduped_df.join(table.read(near=batch_df), "row_seq", "left_anti")
            if table.exists()
            else deduped_df
        )

    run_foreach_batch(mart, LANDING, routed_df, insert_new_rows, pace)
    landed_df = table.read_or_empty(routed_df.schema).filter(col("status") == LANDED)
    return landed_df.select("row_seq", *LEDGER.delivered_columns)


def stream_loan_labels(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each loan's label, first overdue date and latest balance as snapshots arrive."""
    mart = Datamart.at(spark, root)
    table = mart.keyed_table(LABELS, *LOAN_KEY)
    labels = label_loans(pace.read(spark, data_dir, LEDGER))
    labels = labels.select(*LOAN_KEY, LABEL, "first_overdue_date", "final_balance")
    run_foreach_batch(mart, LABELS, labels, table.upsert, pace)
    return table.read_or_empty(labels.schema)
