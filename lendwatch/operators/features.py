"""Point-in-time customer features as of the loan start date, shared by training and scoring."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import BooleanType, NumericType, StringType

from lendwatch.columns import LABEL, LOAN_KEY, NON_FEATURE_COLUMNS
from lendwatch.functions.parsing import duration_months, underscored_number
from lendwatch.operators.labels import label_loans
from lendwatch.operators.reshape import replace_nan_with_null
from lendwatch.operators.snapshots import bulk_asof_join
from lendwatch.sources.schemas import LOADER_COLUMNS
from lendwatch.sources.scratch import materialize

# Excluded from model inputs: PII, and repayment columns, which would leak the label.
PII_COLUMNS = ("name", "full_name", "ssn")
REPAYMENT_COLUMNS = ("overdue_amt", "max_overdue_amt", "final_balance")

# Delivered as free text and parsed to numbers by `clean_snapshots`.
FREE_TEXT_NUMERIC_COLUMNS = ("annual_income", "credit_history_age")

# Per-feed suffixes used to resolve column name collisions.
COLLISION_SUFFIXES = {
    "financials": "_fin",
    "attributes": "_attr",
    "clickstream": "_click",
}


def clean_snapshots(feed_df: DataFrame) -> DataFrame:
    """Parse a customer feed's free-text numbers, drop columns excluded from models and replace NaN with null."""
    if "annual_income" in feed_df.columns:
        feed_df = feed_df.withColumn(
            "annual_income", underscored_number("annual_income")
        )
    if "credit_history_age" in feed_df.columns:
        feed_df = feed_df.withColumn(
            "credit_history_age_months", duration_months("credit_history_age")
        )
    excluded_cols = (
        *PII_COLUMNS,
        *REPAYMENT_COLUMNS,
        "credit_history_age",
        "loaded_at",
    )
    return replace_nan_with_null(
        feed_df.drop(
            *(name for name in feed_df.columns if name.lower() in excluded_cols)
        )
    )


def clean_feeds(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: clean_snapshots(feed_df) for name, feed_df in feeds.items()}


def unpack_features(df: DataFrame, feeds: Iterable[str]) -> DataFrame:
    """Flatten each feed's snapshot struct into feature columns, excluding ``snapshot_date`` and ``row_seq``."""
    feeds = list(feeds)
    columns = {name.lower(): col(name) for name in df.columns if name not in feeds}
    for feed in feeds:
        for field in df.schema[feed].dataType.names:
            if field in ("snapshot_date", *LOADER_COLUMNS):
                continue
            name = field
            while name.lower() in columns or name.lower() in NON_FEATURE_COLUMNS:
                name += COLLISION_SUFFIXES.get(feed, f"_{feed}")
            columns[name.lower()] = col(f"{feed}.{field}").alias(name)
    return df.select(*columns.values())


def with_customer_features(
    loans_df: DataFrame, feeds: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each feed's features as of the loan start date. Features are null if the customer has no snapshot yet."""
    return unpack_features(
        bulk_asof_join(materialize(loans_df), clean_feeds(feeds)), feeds
    )


def build_training_table(
    ledger_df: DataFrame, feeds: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per loan with its terms, label and customer features."""
    return with_customer_features(
        label_loans(ledger_df).select(*LOAN_KEY, LABEL), feeds
    )


def get_latest_applications(applications_df: DataFrame) -> DataFrame:
    """Return the latest version of each application, with its ``row_seq``. Also supports streaming DataFrames."""
    latest_record = F.max(struct("row_seq", *LOAN_KEY[1:])).alias("_newest")
    latest_df = (
        applications_df.filter(col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(latest_record)
    )
    return replace_nan_with_null(latest_df.select("loan_id", "_newest.*"))


def numeric_features(df: DataFrame) -> list[str]:
    """Return the names of the numeric and boolean features, in column order."""
    return _features_of_type(df, (NumericType, BooleanType))


def categorical_features(df: DataFrame) -> list[str]:
    """Return the names of the string features, in column order. Dates and timestamps are never used as features."""
    return _features_of_type(df, (StringType,))


def _features_of_type(df: DataFrame, data_types: tuple[type, ...]) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_types)
        and field.name not in (*NON_FEATURE_COLUMNS, *LOADER_COLUMNS)
    ]
