"""Tests for numeric imputation and scaling with codegen-compatible expressions."""

import math

from lendwatch.models.numeric import NumericFeature, imputed_values, standardised_values


def test_imputation_and_scaling_are_exact_and_run_outside_interpreted_lambdas(
    spark, capsys
):
    features = [
        NumericFeature("odd name", 0.1 + 0.2, -1 / 3, 7e-300),
        NumericFeature("flag", 1.0, 2 / 3, 1e150),
    ]
    rows = [(2.5, False), (None, None), (math.nan, True), (-math.inf, True)]
    df = spark.createDataFrame(rows, "`odd name` double, flag boolean")
    encoded_df = df.select(
        imputed_values(features).alias("filled"),
        standardised_values(features).alias("scaled"),
    )

    expected_imputed = [[2.5, 0.0], *[[0.1 + 0.2, 1.0]] * 3]
    expected_scaled = [
        [(value - f.mean) / f.scale for value, f in zip(row, features)]
        for row in expected_imputed
    ]
    assert encoded_df.collect() == list(zip(expected_imputed, expected_scaled))
    assert df.select(standardised_values([])).first() == ([],)
    encoded_df.explain()
    lambda_bodies = capsys.readouterr().out.split("lambdafunction(")[1:]
    assert all(body.partition(",")[0].startswith("lambda ") for body in lambda_bodies)
