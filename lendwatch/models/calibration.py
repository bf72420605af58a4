"""Calibrate the inflated scores of a class-balanced model to observed default rates."""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from lendwatch.columns import LABEL, SCORE
from lendwatch.functions.values import binary_label
from lendwatch.sources.scratch import materialize

CALIBRATED_SCORE = "calibrated_score"


def probability_or_null() -> Column:
    """Return the score if it is in [0, 1], otherwise null."""
    return when(col(SCORE).between(0, 1), col(SCORE))


def fit_calibration(scores_df: DataFrame) -> IsotonicRegressionModel | None:
    """Fit an exact isotonic regression of labels on scores, or return None if no row has a valid score and label.

    Rows are pre-aggregated by score so that frequent scores do not cause skew. MLlib pools score ranges in
    parallel and merges only the resulting steps, which for binary labels are far fewer than the rows.
    """
    valid_df = scores_df.select(
        (probability_or_null() + 0.0).alias("_score"), binary_label(LABEL).alias(LABEL)
    ).dropna()
    rates_df = materialize(
        valid_df.groupBy("_score").agg(
            avg(LABEL).alias("_rate"), count("*").alias("_rows")
        )
    )
    regression = IsotonicRegression(
        featuresCol="_score",
        labelCol="_rate",
        weightCol="_rows",
        predictionCol=CALIBRATED_SCORE,
    )
    return None if rates_df.isEmpty() else regression.fit(rates_df)


def apply_calibration(
    df: DataFrame, calibration: IsotonicRegressionModel | None
) -> DataFrame:
    """Add ``calibrated_score``, interpolated linearly between training scores and clamped outside their range.

    The result is null if the score is not a valid probability or there is no calibration model.
    """
    if calibration is None:
        return df.withColumn(CALIBRATED_SCORE, lit(None).cast("double"))
    calibrated_df = calibration.transform(
        df.withColumn("_score", coalesce(probability_or_null() + 0.0, lit(0.0)))
    )
    return calibrated_df.withColumn(
        CALIBRATED_SCORE, when(probability_or_null().isNotNull(), col(CALIBRATED_SCORE))
    ).drop("_score")
