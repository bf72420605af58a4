"""Odds ratios from a class-balanced logistic regression, for model documentation.

MLlib's L-BFGS is accurate enough for scoring, but its coefficients stall at six or seven digits after dozens
of passes. With only the numeric features, Newton's method converges to the exact minimum in about eight passes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col

from lendwatch.columns import LABEL
from lendwatch.models.candidates import BALANCED_WEIGHT, ClassBalance
from lendwatch.models.numeric import fit_numeric, standardised_values
from lendwatch.operators.features import numeric_features
from lendwatch.sources.scratch import create_local_dataframe, materialize

_TOLERANCE = 1e-9
_MAX_PASSES = 100


def odds_ratios(silver_df: DataFrame) -> DataFrame:
    """Compute the odds ratio of default for a one standard deviation increase in each numeric feature.

    The model is fitted on all rows, with an L2 penalty (C = 1) that excludes the intercept. The result is
    empty unless both classes are present.
    """
    ratios = []
    balance = ClassBalance.of(silver_df)
    if balance.repaid and balance.defaulted:
        features = fit_numeric(silver_df, numeric_features(silver_df))
        terms = [*(feature.name for feature in features), "intercept"]
        design_df = silver_df.select(
            array_append(standardised_values(features), 1.0).alias("x"),
            col(LABEL).alias("y"),
            balance.weights()[BALANCED_WEIGHT].alias("weight"),
        )
        ratios = zip(
            terms, map(math.exp, _minimise_loss(materialize(design_df), len(terms)))
        )
    return create_local_dataframe(
        silver_df.sparkSession, ratios, "term string, odds_ratio double"
    )


def _minimise_loss(design_df: DataFrame, num_terms: int) -> np.ndarray:
    """Fit coefficients by Newton's method, starting from zero and halving each step while it increases the loss."""
    penalty = np.diag([1.0] * (num_terms - 1) + [0.0])
    best = np.zeros(num_terms)
    step = np.zeros(num_terms)
    best_loss = math.inf
    for _ in range(_MAX_PASSES):
        trial = best - step
        loss, gradient, hessian = _compute_loss_and_derivatives(design_df, trial)
        loss += trial @ penalty @ trial / 2
        if loss > best_loss * (1 + _TOLERANCE):
            step /= 2
            continue
        best, best_loss = trial, loss
        step = np.linalg.solve(hessian + penalty, gradient + penalty @ best)
        if np.abs(step).max() < _TOLERANCE:
            return best - step
    raise RuntimeError(f"The logistic model did not converge in {_MAX_PASSES} passes.")


def _compute_loss_and_derivatives(
    design_df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss, gradient and Hessian in a single pass.

    Each partition is aggregated locally, so its shuffle output depends only on the number of terms.
    """
    num_terms = len(coefficients)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + num_terms + num_terms**2)
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, num_terms)
            y = batch["y"].to_numpy()
            weight = batch["weight"].to_numpy()
            margin = x @ coefficients
            softplus = np.logaddexp(0, margin)
            p = np.exp(margin - softplus)
            hessian = (x.T * (weight * p * (1 - p))) @ x
            sums += np.hstack(
                [
                    weight @ (softplus - y * margin),
                    (weight * (p - y)) @ x,
                    hessian.ravel(),
                ]
            )
        yield pa.record_batch({"cell": np.arange(len(sums)), "total": sums})

    totals_df = (
        design_df.mapInArrow(aggregate_partition, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
    )
    sums = totals_df.toArrow().sort_by("cell")["total"].to_numpy()
    return (
        sums[0],
        sums[1 : 1 + num_terms],
        sums[1 + num_terms :].reshape(num_terms, num_terms),
    )
