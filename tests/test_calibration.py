from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegressionModel

from lendwatch.columns import LABEL, SCORE
from lendwatch.models.calibration import apply_calibration, fit_calibration
from lendwatch.plans.defaults import TRAINING_END
from lendwatch.plans.evaluation import CALIBRATION, score_recalibration
from lendwatch.sources.schemas import LOAN_SCORES
from lendwatch.sources.scratch import create_local_dataframe
from tests.support import assert_same_rows, read_rows


def reference_isotonic_fit(
    labels_by_score: dict[float, list[int]],
) -> tuple[list[float], np.ndarray]:
    """Fit isotonic regression with the max-min formula: max over starts of the min interval mean over ends."""
    scores = sorted(labels_by_score)
    cum_defaults, cum_counts = (
        np.cumsum([0, *(agg(labels_by_score[score]) for score in scores)])
        for agg in (sum, len)
    )
    fitted = np.zeros(len(scores))
    for start in range(len(scores)):
        means = (cum_defaults[start + 1 :] - cum_defaults[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return scores, fitted


def test_pools_adjacent_violators_and_interpolates_unseen_scores(spark):
    train_rows = [
        (0.2, 0),
        (0.4, 1),
        (0.4, 1),
        (0.6, 0),
        (0.8, 1),
        (0.9, None),
        (1.5, 0),
    ]
    calibration_model = fit_calibration(
        create_local_dataframe(spark, train_rows, f"{SCORE} double, {LABEL} int")
    )
    scores_df = create_local_dataframe(
        spark, zip([0.0, 0.3, 0.5, 0.7, 1.0, 1.5, None]), f"{SCORE} double"
    )
    calibrated_scores = [
        row.calibrated_score
        for row in apply_calibration(scores_df, calibration_model).collect()
    ]
    assert calibrated_scores == pytest.approx([0, 1 / 3, 2 / 3, 5 / 6, 1, None, None])


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_recalibration_matches_reference_fit_and_saves_model(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    labels_by_score = defaultdict(list)
    loans = []
    for row in read_rows(data_dir, LOAN_SCORES):
        score = row[SCORE] if row[SCORE] is not None and 0 <= row[SCORE] <= 1 else None
        loans.append((row["loan_id"], row["loan_start_date"], row[LABEL], score))
        if (
            score is not None
            and row[LABEL] in (0, 1)
            and (row["loan_start_date"] or TRAINING_END) < TRAINING_END
        ):
            labels_by_score[score].append(row[LABEL])
    reference_fit = reference_isotonic_fit(labels_by_score)
    expected = [
        (*loan, None if loan[3] is None else float(np.interp(loan[3], *reference_fit)))
        for loan in loans
    ]
    assert_same_rows(
        score_recalibration(spark, data_dir, str(tmp_path)).collect(), expected
    )
    if loans:
        saved_model = IsotonicRegressionModel.load(str(tmp_path / CALIBRATION))
        assert saved_model.predict(0.5) == pytest.approx(np.interp(0.5, *reference_fit))
