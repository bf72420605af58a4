"""Tests that the sketch-based jobs stay within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from lendwatch.plans.drift import approx_monthly_psi
from lendwatch.plans.evaluation import approx_monthly_auc
from lendwatch.plans.preprocessing import approx_feature_quantiles
from lendwatch.plans.validation import approx_distinct_profile
from lendwatch.sources.schemas import (
    ARCHIVED_SCORES,
    CLICKSTREAM,
    LOAN_SCORES,
    RAW_FEEDS,
)
from tests.support import pairwise_auc, reference_psi, read_rows


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def finite_values(rows, column):
    values = np.array([row[column] for row in rows], dtype=float)
    return values[np.isfinite(values)]


def group_by_month(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        if row["loan_start_date"]:
            groups[
                *(row[key] for key in keys), f"{row['loan_start_date']:%Y-%m}"
            ].append(row)
    return groups


def is_near_quantile(estimate, values, quantile):
    tolerance = 0.001 * len(values) + 1
    return (
        (values < estimate).sum() - tolerance
        <= quantile * len(values)
        <= (values <= estimate).sum() + tolerance
    )


def test_feature_deciles(spark, data_dir):
    rows = read_rows(data_dir, CLICKSTREAM)
    estimates = approx_feature_quantiles(spark, data_dir).collect()
    assert (
        len({(row.feature, row.decile) for row in estimates})
        == len(estimates)
        == 20 * 9
    )
    for row in estimates:
        values = finite_values(rows, row.feature)
        assert row.value_count == len(values)
        assert (
            is_near_quantile(row.estimate, values, row.decile / 10)
            if len(values)
            else row.estimate is None
        )


def test_monthly_auc(spark, data_dir):
    valid_rows = [
        row
        for row in read_rows(data_dir, ARCHIVED_SCORES)
        if row["target_default"] in (0, 1)
        and len(finite_values([row], "prediction_score"))
    ]
    groups = group_by_month(valid_rows, "run_id")
    estimates = approx_monthly_auc(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(groups)
    for row in estimates:
        labels, scores = (
            finite_values(groups[row[:2]], name)
            for name in ("target_default", "prediction_score")
        )
        assert (row.positives, row.negatives) == (
            (labels == 1).sum(),
            (labels == 0).sum(),
        )
        if row.positives and row.negatives:
            score_diffs = abs(scores[labels == 1, None] - scores[labels == 0])
            error_bound = (
                (score_diffs > 0) & (score_diffs <= 0.001)
            ).mean() / 2 + 1e-12
            assert abs(row.roc_auc - pairwise_auc(labels, scores)) <= error_bound
        else:
            assert row.roc_auc is None


def test_monthly_psi(spark, data_dir):
    groups = group_by_month(read_rows(data_dir, LOAN_SCORES))
    scores_by_month = {
        month: finite_values(rows, "prediction_score")
        for (month,), rows in groups.items()
    }
    estimates = approx_monthly_psi(spark, data_dir).collect()
    assert sorted(row.prediction_month for row in estimates) == sorted(scores_by_month)
    for row in estimates:
        baseline, scores = (
            scores_by_month[min(scores_by_month)],
            scores_by_month[row.prediction_month],
        )
        assert row.breaks == sorted(set(estimates[0].breaks)) and len(row.breaks) <= 11
        assert (row.breaks[0], row.breaks[-1]) == (baseline.min(), baseline.max())
        assert all(
            any(is_near_quantile(edge, baseline, k / 10) for edge in row.breaks)
            for k in range(1, 10)
        )
        assert (row.scores, row.psi) == (
            len(scores),
            pytest.approx(reference_psi(baseline, scores, row.breaks)),
        )


def test_distinct_counts(spark, data_dir):
    tables = {source.name: read_rows(data_dir, source) for source in RAW_FEEDS.values()}
    estimates = approx_distinct_profile(spark, data_dir).collect()
    assert len({row[:2] for row in estimates}) == len(estimates) == 10
    for row in estimates:
        values = [
            record[row.column_name]
            for record in tables[row.source_name]
            if record[row.column_name] is not None
        ]
        assert row.present_values == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05)
