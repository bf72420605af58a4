"""Data quality checks and profiles for a run's inputs and outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendwatch.operators.features import categorical_features, clean_snapshots
from lendwatch.operators.quality import (
    estimate_distinct_counts,
    check_feed_quality,
    check_prediction_quality,
)
from lendwatch.operators.reshape import union_by_name
from lendwatch.sources.schemas import LOAN_SCORES, RAW_FEEDS, Source
from lendwatch.sources.tables import read_source


class EmptyTableError(ValueError):
    """Raised when a table required by downstream stages has no rows."""


def raw_source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, missing-key and duplicate rows per raw source. Fails fast on a missing source or column."""
    return union_by_name(
        _with_source_name(
            source, check_feed_quality(read_source(spark, data_dir, source), source.key)
        )
        for source in RAW_FEEDS.values()
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of loan ids, customer ids and categorical columns, to size joins and one-hot encodings."""

    def profile_source(source: Source) -> DataFrame:
        df = read_source(spark, data_dir, source)
        id_columns = [name for name in source.key if name.endswith("_id")]
        categorical_columns = [
            name
            for name in categorical_features(clean_snapshots(df))
            if name in source.columns
        ]
        return _with_source_name(
            source, estimate_distinct_counts(df, id_columns + categorical_columns)
        )

    return union_by_name(map(profile_source, RAW_FEEDS.values()))


def prediction_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and missing or invalid values in the deployed model's scores. Raises if the table is empty."""
    return check_prediction_quality(
        require_rows(read_source(spark, data_dir, LOAN_SCORES), LOAN_SCORES.name)
    )


def require_rows(df: DataFrame, table_name: str) -> DataFrame:
    if df.isEmpty():
        raise EmptyTableError(f"Table {table_name} has no rows.")
    return df


def _with_source_name(source: Source, metrics: DataFrame) -> DataFrame:
    return metrics.select(lit(source.name).alias("source_name"), "*")
