"""Preprocessing jobs. Each step is fitted on the training period, saved, and applied to all rows."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, get, inline, lit, struct

from lendwatch.columns import LOAN_KEY
from lendwatch.functions.values import null_to_zero
from lendwatch.models.categorical import (
    count_levels,
    summarise_levels,
    with_level_indices,
)
from lendwatch.models.numeric import imputed_values, standardised_values
from lendwatch.models.preprocessing import Preprocessor
from lendwatch.operators.features import (
    FREE_TEXT_NUMERIC_COLUMNS,
    categorical_features,
    numeric_features,
)
from lendwatch.operators.ordering import coalesce_for_sketch
from lendwatch.operators.quantiles import approx_quantiles
from lendwatch.operators.reshape import (
    unpivot_numeric_features,
    add_missing_feature_rows,
)
from lendwatch.plans.defaults import TRAINING_END
from lendwatch.plans.silver import silver_training_table
from lendwatch.sources import files
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import CLICKSTREAM, FINANCIALS
from lendwatch.sources.tables import read_source

FINANCIAL_MEDIANS = "preprocessing/financial_medians"
FINANCIAL_MODES = "preprocessing/financial_modes.json"
FINANCIAL_LEVELS = "preprocessing/financial_levels"
CLICKSTREAM_SCALING = "preprocessing/clickstream_scaling"
TRAINING_TABLE = "preprocessing/training_table"


def median_imputation(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Impute missing values in the numeric financial features with exact training medians."""
    df = read_source(spark, data_dir, FINANCIALS)
    columns = numeric_features(df)
    preprocessor = _fit_and_save(
        df, columns, training_end, Datamart.at(spark, root).path(FINANCIAL_MEDIANS)
    )
    return _array_to_columns(
        df, columns, preprocessor.feature_names, imputed_values(preprocessor.numeric)
    )


def standard_scaling(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Impute and standardise the clickstream features using training statistics."""
    df = read_source(spark, data_dir, CLICKSTREAM)
    columns = numeric_features(df)
    preprocessor = _fit_and_save(
        df, columns, training_end, Datamart.at(spark, root).path(CLICKSTREAM_SCALING)
    )
    return _array_to_columns(
        df,
        columns,
        preprocessor.feature_names,
        standardised_values(preprocessor.numeric),
    )


def mode_imputation(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Impute missing values in the categorical financial features with the most frequent training value."""
    df = read_source(spark, data_dir, FINANCIALS).drop(*FREE_TEXT_NUMERIC_COLUMNS)
    columns = categorical_features(df)
    counts = count_levels(df.filter(col("snapshot_date") < training_end), columns)
    features = summarise_levels(counts, columns)
    files.write_json(
        spark, Datamart.at(spark, root).path(FINANCIAL_MODES), [*map(asdict, features)]
    )
    imputed = array(*(feature.filled() for feature in features)).cast("array<string>")
    return _array_to_columns(
        df, columns, [feature.name for feature in features], imputed
    )


def one_hot_encoding(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Return the one-hot index and vector size for each financial snapshot and categorical feature."""
    df = read_source(spark, data_dir, FINANCIALS).drop(*FREE_TEXT_NUMERIC_COLUMNS)
    columns = categorical_features(df)
    preprocessor = _fit_and_save(
        df, columns, training_end, Datamart.at(spark, root).path(FINANCIAL_LEVELS)
    )
    fitted_features = {feature.name: feature for feature in preprocessor.categorical}
    encodings = (
        struct(
            lit(name).alias("feature"),
            (
                col(fitted_features[name].position_column)
                if name in fitted_features
                else lit(None).cast("int")
            ).alias("hot_index"),
            lit(fitted_features[name].width if name in fitted_features else 0).alias(
                "block_width"
            ),
        )
        for name in columns
    )
    return with_level_indices(df, preprocessor.categorical, preprocessor.levels).select(
        "row_seq", inline(array(*encodings))
    )


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Return the preprocessed training table in long format: a vector index and value per loan and feature."""
    mart = Datamart.at(spark, root)
    silver = silver_training_table(spark, data_dir, mart.root)
    preprocessor = _fit_and_save(
        silver,
        silver.columns,
        training_end,
        mart.path(TRAINING_TABLE),
        "loan_start_date",
    )
    return preprocessor.slots(silver, LOAN_KEY)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of each clickstream feature in a single pass."""
    df = read_source(spark, data_dir, CLICKSTREAM)
    features = numeric_features(df)
    deciles = range(1, 10)
    values = coalesce_for_sketch(unpivot_numeric_features(df, features))
    quantiles = values.groupBy("feature").agg(
        count("value").alias("value_count"),
        approx_quantiles("value", [decile / 10 for decile in deciles]).alias(
            "estimates"
        ),
    )
    return (
        add_missing_feature_rows(quantiles, features)
        .withColumn("decile", explode(lit(list(deciles))))
        .select(
            "feature",
            "decile",
            null_to_zero("value_count").alias("value_count"),
            get("estimates", col("decile") - 1).alias("estimate"),
        )
    )


def _fit_and_save(
    df: DataFrame,
    columns: Sequence[str],
    training_end: date,
    path: str,
    date_col: str = "snapshot_date",
) -> Preprocessor:
    """Fit a preprocessor on rows dated before ``training_end``, save it to ``path`` and return the reloaded copy."""
    Preprocessor.fit(df.filter(col(date_col) < training_end).select(*columns)).save(
        path
    )
    return Preprocessor.load(df.sparkSession, path)


def _array_to_columns(
    df: DataFrame, columns: Sequence[str], fitted_columns: list[str], values: Column
) -> DataFrame:
    """Select ``row_seq`` and expand the ``values`` array into one column per feature.

    Array elements follow the order of ``fitted_columns``. Features dropped during fitting are null.
    """
    indices = {
        name: fitted_columns.index(name) if name in fitted_columns else -1
        for name in columns
    }
    return df.select("row_seq", values.alias("values")).select(
        "row_seq",
        *(get("values", index).alias(name) for name, index in indices.items())
    )
