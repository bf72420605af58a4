"""Tests for medians and moments on tables too large to feed every value into a quantile sketch."""

import numpy as np
import pytest

from lendwatch.models import numeric
from lendwatch.operators import quantiles


@pytest.fixture(scope="module")
def train(spark):
    return spark.range(0, 30_000, 1, 3).selectExpr(
        "sin(id) AS `odd name`",
        "int(id % 4) AS tied",
        "id % 3 = 0 AS flag",
        "if(id % 9000 = 1, id, NULL) AS sparse",
        "CASE id % 5 WHEN 0 THEN double('nan') WHEN 1 THEN double('-inf') ELSE sqrt(id) END AS spoiled",
        "id * 1e200 AS value",
        "0.1D AS column",
        "double(NULL) AS empty",
    )


def test_large_table_path_fits_same_statistics_without_full_sketch(train, monkeypatch):
    expected = numeric.fit_numeric(train, train.columns)
    monkeypatch.setattr(numeric, "MAX_SORTED_VALUES", 0)
    monkeypatch.delattr(numeric, "exact_quantiles")
    monkeypatch.delattr(quantiles, "exact_quantiles")
    assert numeric.fit_numeric(train, train.columns) == expected and len(expected) == 7
    assert numeric.fit_numeric(train, ["empty"]) == []


def test_medians_outside_estimated_bounds_are_exact(train, monkeypatch):
    monkeypatch.setattr(
        quantiles,
        "_median_brackets",
        lambda *_: [(0.5, 0.6), (1.2, 1.8), (0.0, 9_001.0)],
    )
    medians = quantiles.column_medians(
        train, {"odd name": 30_000, "tied": 30_000, "sparse": 4}
    )
    sine_values = [row[0] for row in train.select("`odd name`").collect()]
    assert medians == {
        "odd name": np.median(sine_values),
        "tied": 1.5,
        "sparse": 13_501.0,
    }
