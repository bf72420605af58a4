import math
import random
from datetime import date

import pytest

from lendwatch.operators import metrics
from lendwatch.operators.drift import Baseline, exact_breaks
from lendwatch.operators.monitoring import build_monitoring_table
from lendwatch.operators.ordering import SLICE
from lendwatch.operators.selection import select_champions
from lendwatch.sources.scratch import create_local_dataframe
from tests.support import assert_same_rows, pairwise_auc

SCORES_SCHEMA = "target_default int, prediction_score double"


def test_metrics_match_hand_computed_values(spark):
    scores_df = create_local_dataframe(
        spark,
        [(0, 0.2), (1, 0.5), (0, 0.5), (1, 0.9), (1, math.nan), (None, 0.1), (2, 0.1)],
        SCORES_SCHEMA,
    )
    assert tuple(metrics.holdout_metrics(scores_df, []).first()) == pytest.approx(
        (4, 2, 0.875, 5 / 6, 0.75)
    )
    assert metrics.performance(scores_df, []).first().roc_auc == 0.875


def test_auc_matches_pairwise_reference(spark):
    rng = random.Random(3)
    samplers = {
        "spread": rng.random,
        "tied": lambda: rng.choice([0.0, -0.0, 0.5, 1.0]),
        "crowded": lambda: 0.5 + rng.randrange(500) * 1e-15,
        "any sign": lambda: rng.gauss(0, 1e6),
    }
    groups = {
        name: [(rng.randint(0, 1), sampler()) for _ in range(700)]
        for name, sampler in samplers.items()
    }
    scores_df = create_local_dataframe(
        spark,
        [(name, *row) for name, rows in groups.items() for row in rows],
        f"name string, {SCORES_SCHEMA}",
    )
    expected = [(name, pairwise_auc(*zip(*rows))) for name, rows in groups.items()]
    for compute_metrics in (metrics.performance, metrics.holdout_metrics):
        assert_same_rows(
            compute_metrics(scores_df, ["name"]).select("name", "roc_auc").collect(),
            expected,
            1e-14,
        )


def test_auc_handles_pair_counts_exceeding_int64(spark):
    base_count = 10**12
    counts_df = create_local_dataframe(
        spark,
        [
            (0.2, 0, 4 * base_count, base_count, 3 * base_count),
            (0.8, 1, 4 * base_count, 3 * base_count, base_count),
        ],
        f"score double, {SLICE} int, records bigint, positives bigint, negatives bigint",
    )
    assert metrics.performance_from_counts(
        counts_df, []
    ).first().roc_auc == pytest.approx(0.75)


def test_champion_selection_prefers_simpler_model_on_ties(spark):
    runs = {
        "1": ["zeta", "random_forest", "logistic_regression"],
        "2": ["alpha", "random_forest"],
        "3": ["b", "a"],
    }
    rows = [
        (run_id, name, label, label / 2)
        for run_id, names in runs.items()
        for name in names
        for label in (0, 1)
    ]
    holdout_df = create_local_dataframe(
        spark,
        [*rows, ("4", "a", 1, 0.9)],
        f"run_id string, model_name string, {SCORES_SCHEMA}",
    )
    assert_same_rows(
        select_champions(holdout_df)
        .select("run_id", "best_model", "roc_auc")
        .collect(),
        [
            ("1", "logistic_regression", 1.0),
            ("2", "random_forest", 1.0),
            ("3", "a", 1.0),
            ("4", "N/A", None),
        ],
    )


def test_psi_matches_hand_computed_values(spark):
    values = [1.0, 2.0, 3.0, 4.0]
    cases = {
        "right-closed bins, outsiders ignored": (
            values,
            [1.0, 2.0, 2.5, 4.0, 99.0, None],
            0.25 * math.log(3),
        ),
        "all outside": (values, [99.0], 2 * 0.4999 * math.log(5000)),
        "unchanged": (values, values, 0.0),
        "constant baseline": ([1.0, 1.0], [5.0], 0.0),
        "empty sample": (values, [None], None),
        "empty baseline": ([None], values, None),
        "no baseline": ([], values, None),
    }
    baseline_df, sample_df = (
        create_local_dataframe(
            spark,
            [(name, v) for name, case in cases.items() for v in case[index]],
            "name string, value double",
        )
        for index in (0, 1)
    )
    psi_df = Baseline.fit(baseline_df, ["name"], bins=2).compare(sample_df)
    assert_same_rows(
        psi_df.select("name", "psi").collect(),
        [(name, case[2]) for name, case in cases.items()],
    )


def test_bin_edges_round_half_away_from_zero_to_nine_decimals(spark):
    rows = [
        (sign, sign * value)
        for sign in (1, -1)
        for value in (0.1, 0.410960032, 0.410960033, 0.9)
    ]
    breaks_df = exact_breaks(
        create_local_dataframe(spark, rows, "sign int, value double"), ["sign"], bins=2
    )
    assert dict(breaks_df.collect()) == {
        1: [0.1, 0.410960033, 0.9],
        -1: [-0.9, -0.410960033, -0.1],
    }


def test_monitoring_status_is_ok_for_single_class_or_unscored_months(spark):
    january, february, march = (date(2025, month, 28) for month in (1, 2, 3))
    rows = [
        (january, 1, 0.2),
        (january, 0, 0.2),
        (february, 0, 0.2),
        (march, 1, math.nan),
        (None, 1, 0.9),
    ]
    assert_same_rows(
        build_monitoring_table(
            create_local_dataframe(
                spark, rows, f"loan_start_date date, {SCORES_SCHEMA}"
            )
        ).collect(),
        [
            ("2025-01", 2, 0.5, 0.2, 0.5, 0.0, "review", "ok"),
            ("2025-02", 1, 0.0, 0.2, None, 0.0, "ok", "ok"),
            ("2025-03", 1, 1.0, None, None, None, "ok", "ok"),
        ],
    )
