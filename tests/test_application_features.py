"""Tests that snapshots are pre-filtered to customers with an application before the join. All rows are synthetic."""

import pytest

from lendwatch.operators.snapshots import bloom_filter_feeds
from lendwatch.plans.silver import application_features
from lendwatch.sources.schemas import APPLICATIONS, CUSTOMER_FEEDS
from tests.support import measured_work


def write_source(spark, data_dir, source, n_rows: int) -> None:
    """Write one row per customer, with every numeric column set to the customer ID."""
    dtypes = source.columns
    exprs = {
        name: "'2024-01-01'" if dtype.startswith(("date", "time")) else "id"
        for name, dtype in dtypes.items()
    }
    df = spark.range(n_rows).selectExpr(
        *(f"CAST({expr} AS {dtypes[name]}) AS {name}" for name, expr in exprs.items())
    )
    df.write.parquet(f"{data_dir}/{source.name}.parquet")


def test_snapshots_of_customers_without_an_application_are_not_shuffled(
    spark, tmp_path
):
    write_source(spark, tmp_path, APPLICATIONS, 50)
    for source in CUSTOMER_FEEDS.values():
        write_source(spark, tmp_path, source, 10_000)
    with measured_work(spark) as metrics:
        features_df = application_features(spark, str(tmp_path))
    assert metrics["shuffled"] < 2_000
    actual = features_df.select("loan_id", "outstanding_debt", "age", "fe_1").collect()
    assert sorted(actual) == [(customer_id,) * 4 for customer_id in range(50)]


@pytest.mark.parametrize(
    "slots, id_type", [(64, "bigint"), (4_096, "int"), (1 << 26, "string")]
)
def test_bloom_filter_of_any_size_keeps_each_matching_snapshot_once(
    spark, slots, id_type
):
    customers_df = spark.range(600).selectExpr(
        f"CAST(nullif(id % 300, 0) AS {id_type}) AS customer_id"
    )
    feed_df = spark.range(2_000).selectExpr("id % 1000 AS customer_id")
    filtered_df = bloom_filter_feeds(customers_df, {"feed": feed_df}, slots)[
        "feed"
    ].filter("customer_id BETWEEN 1 AND 299")
    assert sorted(row.customer_id for row in filtered_df.collect()) == sorted(
        2 * [*range(1, 300)]
    )
