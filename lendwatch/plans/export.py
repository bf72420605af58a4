"""CSV exports for consumers that do not read Parquet."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from lendwatch.columns import MONTH
from lendwatch.operators.monitoring import format_predictions
from lendwatch.operators.reshape import union_by_name
from lendwatch.plans.outputs import publish_supplied_scores
from lendwatch.plans.silver import silver_training_table
from lendwatch.session import run_concurrently
from lendwatch.sources import datamart
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import LOAN_SCORES
from lendwatch.sources.scratch import create_local_dataframe
from lendwatch.sources.tables import read_source

EXPORT = "export"
EXPORTED_TABLES = (
    datamart.SILVER,
    datamart.TRAINING_METRICS,
    datamart.PREDICTIONS,
    datamart.MONITORING,
)
PUBLISHED_NAMES = {
    datamart.SILVER: "silver_training_table",
    datamart.TRAINING_METRICS: "gold_model_training_metrics",
    datamart.MONITORING: "gold_model_monitoring",
}


def gold_predictions_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the deployed model's scores to the predictions CSV, then read back and return the rows."""
    predictions = format_predictions(read_source(spark, data_dir, LOAN_SCORES))
    return Datamart.at(spark, root).write_csv(
        f"{EXPORT}/{datamart.PREDICTIONS}", predictions
    )


def datamart_csv_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the training, training metrics and monitoring tables, then read back and return their rows.

    If the datamart has none of these tables, it is first populated from the raw and score tables.
    """
    mart = Datamart.at(spark, root)
    if not any(map(mart.has, PUBLISHED_NAMES)):
        build_silver = partial(silver_training_table, spark, data_dir, mart.root)
        run_concurrently(
            spark, [build_silver, partial(publish_supplied_scores, mart, data_dir)]
        )
    table_names = [name for name in PUBLISHED_NAMES if mart.has(name)]
    exported = zip(
        table_names,
        run_concurrently(
            spark, [partial(_export_table, mart, name) for name in table_names]
        ),
        strict=True,
    )
    records = union_by_name(
        df.select(lit(PUBLISHED_NAMES[name]).alias("table_name"), "*")
        for name, df in exported
    )
    # Metrics written by a training run have extra columns, which are kept only in the CSV files.
    return records.drop("train_rows", "holdout_rows", "selected")


def export_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Export the datamart's training, metrics, predictions and monitoring tables to CSV, skipping missing ones."""
    mart = Datamart.at(spark, root)
    table_names = [name for name in EXPORTED_TABLES if mart.has(name)]
    run_concurrently(
        spark, [partial(_export_table, mart, name) for name in table_names]
    )
    export_paths = [(name, mart.path(f"{EXPORT}/{name}")) for name in table_names]
    return create_local_dataframe(
        spark, export_paths, "table_name string, folder string"
    )


def _export_table(mart: Datamart, name: str) -> DataFrame:
    """Export a table to CSV. Metrics and monitoring each become one sorted file; others keep their partitioning."""
    sort_keys = {
        datamart.TRAINING_METRICS: [desc("roc_auc"), "model_name"],
        datamart.MONITORING: [MONTH],
    }
    df = (
        mart.read(name).coalesce(1).sortWithinPartitions(sort_keys[name])
        if name in sort_keys
        else mart.read(name)
    )
    return mart.write_csv(f"{EXPORT}/{name}", df)
