import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from lendwatch.columns import LABEL, LOAN_KEY, SPLIT
from lendwatch.models.categorical import fit_categorical, with_level_indices
from lendwatch.models.numeric import NumericFeature, fit_numeric
from lendwatch.models.preprocessing import Preprocessor
from lendwatch.models.split import HOLDOUT, allocate_holdout_quotas, with_split
from lendwatch.plans.labels import loan_labels, stratified_split
from lendwatch.plans.silver import silver_training_table
from lendwatch.sources.scratch import create_local_dataframe
from tests.support import assert_same_rows


def collect_feature_vectors(preprocessor, df, key_col):
    encoded_rows = preprocessor.transform(df, [key_col]).collect()
    return {row[key_col]: row.features.toArray().tolist() for row in encoded_rows}


def test_numeric_features_are_imputed_with_median_and_scaled_by_population_stddev(
    spark,
):
    rows = [
        (1, 0.1, None),
        (2, 0.1, math.nan),
        (3, 0.1, math.inf),
        (4, None, None),
        (None, 0.1, None),
    ]
    train_df = create_local_dataframe(
        spark, rows, "steps int, constant double, empty double"
    )
    steps, constant = fit_numeric(train_df, train_df.columns)
    assert (steps.median, steps.mean, steps.scale) == pytest.approx((2.5, 2.5, 1.0))
    assert constant == NumericFeature("constant", median=0.1, mean=0.1, scale=1.0)


def test_very_large_values_produce_finite_vectors(spark):
    train_df = create_local_dataframe(
        spark, [(1, 1e300), (2, -1e300), (3, 5.0)], "loan_id int, income double"
    )
    assert np.isfinite(
        list(
            collect_feature_vectors(
                Preprocessor.fit(train_df), train_df, "loan_id"
            ).values()
        )
    ).all()


@pytest.mark.parametrize(
    "values",
    [[*range(99), 1e200, None], [1e-170, 3e-170, None], [1.7e308, 1.6e308, 0.0]],
)
def test_extreme_values_are_scaled_to_zero_mean_and_unit_variance(spark, values):
    train_df = create_local_dataframe(
        spark, enumerate(values), "loan_id int, income double"
    )
    scaled = np.array(
        list(
            collect_feature_vectors(
                Preprocessor.fit(train_df), train_df, "loan_id"
            ).values()
        )
    )
    assert (scaled.mean(), scaled.var()) == pytest.approx((0, 1), abs=1e-12)


def test_features_keep_fitted_encoding_when_column_types_change(spark):
    train_df = create_local_dataframe(
        spark, [(1, 0.0, "7"), (2, 2.0, "7")], "loan_id int, pets double, branch string"
    )
    test_df = create_local_dataframe(
        spark,
        [(1, "2", 7), (2, "none", 8), (3, "False", None)],
        "loan_id int, pets string, branch int",
    )
    assert collect_feature_vectors(Preprocessor.fit(train_df), test_df, "loan_id") == {
        1: [1, 1],
        2: [0, 0],
        3: [-1, 1],
    }


def test_rare_levels_share_an_index_and_unseen_levels_encode_as_zeros(spark):
    train_df = create_local_dataframe(
        spark, zip(["a"] * 20 + ["b"] * 19 + ["c"]), "level string"
    )
    test_df = create_local_dataframe(
        spark, zip(["a", "b", "c", "z", None]), "level string"
    )
    expected = {"a": [1, 0], "b": [0, 1], "c": [0, 1], "z": [0, 0], None: [1, 0]}
    assert (
        collect_feature_vectors(Preprocessor.fit(train_df), test_df, "level")
        == expected
    )


def test_levels_are_counted_after_imputing_with_smallest_mode(spark):
    train_df = create_local_dataframe(
        spark, zip(["b"] * 10 + ["a"] * 10 + [None] * 10), "level string"
    )
    (feature,), levels_df = fit_categorical(train_df, ["level"])
    assert (feature.mode, feature.width) == ("a", 2)
    for max_broadcast_bytes in (0, feature.level_bytes):
        indexed_df = with_level_indices(
            train_df.distinct(), [feature], levels_df, max_broadcast_bytes
        )
        assert dict(indexed_df.collect()) == {"a": 0, None: 0, "b": 1}


def test_large_vocabulary_is_indexed_across_partitions(spark, settings, monkeypatch):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr("lendwatch.models.categorical._MAX_LEVELS_PER_TASK", 100)
    train_df = spark.range(1000).selectExpr(
        "string(id % 500) AS code", "string(id % 7) AS kind"
    )
    _, levels_df = fit_categorical(train_df, train_df.columns, min_frequency=2)
    expected = [
        (feature, level, index)
        for feature, cardinality in (("code", 500), ("kind", 7))
        for index, level in enumerate(sorted(map(str, range(cardinality))))
    ]
    assert_same_rows(levels_df.collect(), expected)


def test_feature_types_are_inferred_from_schema(spark):
    train_df = create_local_dataframe(
        spark,
        [
            (1, 2, 0, "x", True, date(2025, 1, 1), 3),
            (2, 2, 1, "x", False, date(2025, 1, 2), 3),
        ],
        f"loan_id int, customer_id int, {LABEL} int, `job title` string, `has car` boolean, seen date, tenure int",
    )
    preprocessor = Preprocessor.fit(train_df)
    assert preprocessor.feature_names == ["has car", "tenure", "job title"]
    assert collect_feature_vectors(preprocessor, train_df, "loan_id") == {
        1: [1, 0, 1],
        2: [-1, 0, 1],
    }


def test_reloaded_preprocessor_vectors_match_long_format_output(
    spark, odd_dir, tmp_path
):
    silver_df = silver_training_table(spark, odd_dir)
    preprocessor = Preprocessor.fit(
        silver_df.filter("loan_start_date < '2025-07-01'"), min_frequency=4
    )
    preprocessor.save(str(tmp_path))
    keyed_df = silver_df.withColumn("loan", struct(*LOAN_KEY))
    actual = collect_feature_vectors(
        Preprocessor.load(spark, str(tmp_path)), keyed_df, "loan"
    )
    expected = {loan_key: [0.0] * len(vector) for loan_key, vector in actual.items()}
    for row in preprocessor.slots(keyed_df, ["loan"]).collect():
        expected[row.loan][row.slot] = row.slot_value
    assert len(actual) == silver_df.count() and actual == expected


@pytest.mark.parametrize(
    "sizes, quotas",
    [
        ({0: 80, 1: 20}, {0: 20, 1: 5}),
        ({0: 7, 1: 2}, {0: 2, 1: 1}),
        ({0: 3, 1: 1}, {0: 1, 1: 0}),
        ({1: 1}, {1: 1}),
        ({}, {}),
    ],
)
def test_holdout_quotas_use_largest_remainder_method(sizes, quotas):
    assert allocate_holdout_quotas(sizes) == quotas


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_stratified_split_preserves_all_loans_and_matches_quotas(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = stratified_split(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        loan_labels(spark, data_dir).select(*LOAN_KEY, LABEL).collect(),
    )
    holdout_counts = Counter(row[LABEL] for row in rows if row[SPLIT] == HOLDOUT)
    assert holdout_counts == Counter(
        allocate_holdout_quotas(Counter(row[LABEL] for row in rows))
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    def collect_holdout_ids(num_partitions, seed):
        df = spark.range(0, 40_000, 1, num_partitions).withColumn(
            LABEL, (col("id") % 5 == 0).cast("int")
        )
        return {
            row.id
            for row in with_split(df, ["id"], seed=seed)
            .filter(col(SPLIT) == HOLDOUT)
            .collect()
        }

    holdout_ids = collect_holdout_ids(2, seed=42)
    assert len(holdout_ids) == 10_000 and collect_holdout_ids(7, seed=42) == holdout_ids
    assert len(holdout_ids & collect_holdout_ids(2, seed=43)) == pytest.approx(
        2_500, rel=0.1
    )
    assert all(
        190 <= count <= 310
        for count in Counter(loan_id // 1000 for loan_id in holdout_ids).values()
    )
