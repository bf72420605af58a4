"""Tests for the operators that rank large groups using range partitioning."""

from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendwatch.operators import quantiles
from lendwatch.operators.lookup import Lookup
from lendwatch.operators.ordering import (
    SLICE,
    in_range_slices,
    with_running_totals,
    compute_slice_edges,
    with_random_row_number,
    with_value_slices,
)
from lendwatch.operators.quantiles import MAX_SORTED_VALUES, exact_quantiles
from lendwatch.sources.scratch import create_local_dataframe, materialize
from tests.support import assert_same_rows


def make_samples() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "smooth": rng.normal(size=60_001),
        "a third tied": np.concatenate([np.full(20_000, 0.5), rng.random(40_000)]),
        "two halves far apart": np.concatenate(
            [rng.random(15_000), 1e9 + rng.random(15_000)]
        ),
        "few levels": rng.integers(0, 4, 30_000).astype(float),
        "constant": np.full(25_000, 0.1),
        "small": np.array([4.0, 1.0, 3.0, 2.0]),
        "single": np.array([7.0]),
    }


SAMPLES = make_samples()


@pytest.fixture(scope="module")
def samples(spark):
    samples_pdf = pd.concat(
        pd.DataFrame({"name": name, "value": values})
        for name, values in SAMPLES.items()
    )
    return materialize(
        spark.createDataFrame(
            pa.Table.from_pandas(samples_pdf, preserve_index=False)
        ).repartition(5)
    )


@pytest.mark.parametrize(
    "max_sorted_values", [0, MAX_SORTED_VALUES], ids=["bracketed", "sorted"]
)
def test_quantiles_are_exact(samples, max_sorted_values):
    actual = dict(
        exact_quantiles(
            samples, ["name"], range(11), 10, max_sorted_values=max_sorted_values
        ).collect()
    )
    assert actual.keys() == SAMPLES.keys()
    for name, values in SAMPLES.items():
        assert actual[name] == pytest.approx(
            np.percentile(values, range(0, 101, 10)), rel=1e-12
        ), name


def test_bracketed_median_without_groups(samples):
    (median,) = (
        exact_quantiles(samples, [], [1], 2, max_sorted_values=0).first().quantiles
    )
    assert median == np.median(np.concatenate(list(SAMPLES.values())))


@pytest.mark.parametrize(
    "margin", [0.0, 0.5], ids=["brackets miss", "brackets hold everything"]
)
def test_quantiles_are_exact_regardless_of_sketch_accuracy(
    samples, settings, monkeypatch, margin
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(quantiles, "_BRACKET_MARGIN", margin)
    sliced_dfs = []

    def spy_in_range_slices(*args):
        sliced_dfs.append(in_range_slices(*args))
        return sliced_dfs[-1]

    monkeypatch.setattr(quantiles, "in_range_slices", spy_in_range_slices)
    actual = dict(
        exact_quantiles(samples, ["name"], [1, 5], 10, max_sorted_values=0).collect()
    )
    for name, values in SAMPLES.items():
        assert actual[name] == pytest.approx(
            np.percentile(values, [10, 50]), rel=1e-12
        ), name
    assert len(sliced_dfs) == (1 if margin else 2)
    rows_per_slice = [
        row["count"] for row in sliced_dfs[-1].groupBy(SLICE).count().collect()
    ]
    assert max(rows_per_slice) < sum(rows_per_slice) / 4


def test_slices_avoid_skew_for_tightly_clustered_values(spark):
    clustered_df = spark.range(30_000).select((0.5 + col("id") * 1e-15).alias("value"))
    sliced_df = with_value_slices(
        clustered_df, "value", compute_slice_edges(clustered_df, "value")
    )
    assert sliced_df.groupBy(SLICE).count().agg(F.max("count")).first()[0] < 30_000 / 15


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_span_slices_and_keep_null_keys(spark, descending):
    rows = [
        (key, position, position // 7, position % 5)
        for key in ("a", None)
        for position in range(40)
    ]
    df = create_local_dataframe(
        spark, rows, f"key string, place int, {SLICE} int, amount int"
    )
    totals_df = with_running_totals(df, ["key"], ["place"], ["amount"], descending)
    positions = sorted(range(40), reverse=descending)
    running_totals = list(accumulate(position % 5 for position in positions))
    expected = [
        (key, position, total, running_totals[-1])
        for key in ("a", None)
        for position, total in zip(positions, running_totals)
    ]
    assert_same_rows(
        totals_df.select("key", "place", "amount_so_far", "amount_total").collect(),
        expected,
    )


def test_random_row_numbers_are_a_deterministic_permutation(spark):
    def collect_row_numbers(num_partitions, seed):
        return dict(
            with_random_row_number(
                spark.range(0, 2000, 1, num_partitions), ["id"], seed, "place"
            ).collect()
        )

    row_numbers = collect_row_numbers(3, seed=1)
    assert sorted(row_numbers.values()) == list(range(1, 2001))
    assert abs(np.corrcoef(list(row_numbers), list(row_numbers.values()))[0, 1]) < 0.1
    assert (
        collect_row_numbers(7, seed=1) == row_numbers != collect_row_numbers(3, seed=2)
    )


@pytest.mark.parametrize("limit, broadcast", [(5, True), (4, False)])
def test_lookup_broadcasts_only_within_row_limit(spark, limit, broadcast):
    lookup = Lookup(
        spark.range(5).withColumn("double", col("id") * 2),
        ["id"],
        max_broadcast_rows=limit,
    )
    joined_df = lookup.attach(spark.range(3, 7))
    assert_same_rows(joined_df.collect(), [(3, 6), (4, 8), (5, None), (6, None)])
    assert (
        "broadcast" in joined_df._jdf.queryExecution().analyzed().toString()
    ) == broadcast
    assert lookup.sum_is_at_most("double", 20) == broadcast
