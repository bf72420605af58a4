"""Build and audit the silver layer: point-in-time features for loans and applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from lendwatch import reports
from lendwatch.columns import LOAN_KEY
from lendwatch.operators.features import (
    clean_snapshots,
    get_latest_applications,
    build_training_table,
    with_customer_features,
)
from lendwatch.operators.labels import distinct_loans
from lendwatch.operators.quality import (
    feature_coverage,
    find_late_arriving_features,
    profile_table,
)
from lendwatch.operators.snapshots import bulk_asof_join, bloom_filter_feeds
from lendwatch.sources import datamart
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import APPLICATIONS, CUSTOMER_FEEDS, FINANCIALS, LEDGER
from lendwatch.sources.scratch import materialize
from lendwatch.sources.tables import read_customer_feeds, read_source

APPLICATION_FEATURES = "silver/application_features"


def silver_training_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one labelled row per loan, with customer features as of the loan's start date.

    Sources may be Parquet tables or CSV files. Malformed CSV records are quarantined in the datamart.
    """
    mart = Datamart.at(spark, root)
    inputs = mart.inputs(data_dir)
    silver = build_training_table(
        read_source(spark, inputs, LEDGER), read_customer_feeds(spark, inputs)
    )
    return mart.write(datamart.SILVER, silver)


def silver_feature_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the training table and profile its size, column order and missing cells."""
    mart = Datamart.at(spark, root)
    silver_training_table(spark, data_dir, mart.root)
    return profile_silver(mart)


def profile_silver(mart: Datamart) -> DataFrame | None:
    """Write the stored training table's profile and text report. Returns None if the table does not exist."""
    if not mart.has(datamart.SILVER):
        return None
    profile = mart.write(
        datamart.SILVER_PROFILE, profile_table(mart.read(datamart.SILVER))
    )
    mart.write_text(
        datamart.FEATURE_REPORT, reports.format_feature_report(profile.collect())
    )
    return profile


def application_features(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write features for the latest version of each application, using the same logic as training."""
    mart = Datamart.at(spark, root)
    inputs = mart.inputs(data_dir)
    applications = materialize(
        get_latest_applications(read_source(spark, inputs, APPLICATIONS)).select(
            *LOAN_KEY
        )
    )
    feeds = bloom_filter_feeds(applications, read_customer_feeds(spark, inputs))
    return mart.write(APPLICATION_FEATURES, with_customer_features(applications, feeds))


def financials_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each financial snapshot's free-text income and credit history age into numbers."""
    cleaned = clean_snapshots(read_source(spark, data_dir, FINANCIALS))
    return cleaned.select(
        "row_seq", *FINANCIALS.key, "annual_income", "credit_history_age_months"
    )


def loan_financials_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each loan to its financial snapshot, returning the snapshot's age and main features."""
    loans = distinct_loans(read_source(spark, data_dir, LEDGER))
    feature_columns = ("monthly_inhand_salary", "outstanding_debt", "credit_mix")
    financials = read_source(spark, data_dir, FINANCIALS).select(
        *FINANCIALS.required, *feature_columns
    )
    return bulk_asof_join(
        materialize(loans), {"match": clean_snapshots(financials)}
    ).select(
        *LOAN_KEY,
        col("match.row_seq").alias("financials_seq"),
        "match.snapshot_date",
        datediff("loan_start_date", "match.snapshot_date").alias("snapshot_age_days"),
        *(f"match.{name}" for name in feature_columns),
    )


def feature_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshot coverage and staleness for each feed by loan origination month."""
    return feature_coverage(*_read_loans_and_feeds(spark, data_dir))


def point_in_time_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving training features: dated on or before the loan's start date but loaded after it."""
    return find_late_arriving_features(*_read_loans_and_feeds(spark, data_dir))


def _read_loans_and_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    feeds = {
        source.name: read_source(spark, data_dir, source)
        for source in CUSTOMER_FEEDS.values()
    }
    return distinct_loans(read_source(spark, data_dir, LEDGER)), feeds
