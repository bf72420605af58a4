"""Score loans and applications with the deployed model and publish the predictions."""

from pyspark.sql import DataFrame, SparkSession

from lendwatch.columns import NON_FEATURE_COLUMNS
from lendwatch.models.risk_model import RiskModel
from lendwatch.operators.monitoring import format_predictions
from lendwatch.plans.silver import application_features, silver_training_table
from lendwatch.plans.training import get_or_bootstrap_store
from lendwatch.plans.validation import require_rows
from lendwatch.sources import datamart
from lendwatch.sources.datamart import Datamart

APPLICATION_PREDICTIONS = "gold/application_predictions"


def batch_inference(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score every loan in the training table with the deployed model, training one if none exists."""
    mart = Datamart.at(spark, root)
    silver = silver_training_table(spark, data_dir, mart.root)
    return publish_predictions(
        mart, get_or_bootstrap_store(mart, lambda: silver).load(), silver
    )


def application_scoring(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score pending applications with the deployed model, training one if none exists."""
    mart = Datamart.at(spark, root)
    features = application_features(spark, data_dir, mart.root)
    model = get_or_bootstrap_store(
        mart, lambda: silver_training_table(spark, data_dir, mart.root)
    ).load()
    return publish_predictions(mart, model, features, APPLICATION_PREDICTIONS)


def publish_predictions(
    mart: Datamart, model: RiskModel, df: DataFrame, table: str = datamart.PREDICTIONS
) -> DataFrame:
    """Score labelled or unlabelled rows and overwrite a predictions table. Raises if the result is empty."""
    scores = model.score(
        df, [name for name in df.columns if name in NON_FEATURE_COLUMNS]
    )
    # Sort by date so monitoring can use Parquet statistics to skip to the baseline month.
    return require_rows(
        mart.write(
            table, format_predictions(scores).sortWithinPartitions("loan_start_date")
        ),
        table,
    )
