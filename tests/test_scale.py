"""Tests that query plans avoid unnecessary scans and shuffles and distribute hot keys across partitions."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from lendwatch.models import categorical
from lendwatch.operators.drift import filter_earliest_month
from lendwatch.operators.features import build_training_table
from lendwatch.operators.metrics import performance
from lendwatch.operators.monitoring import build_monitoring_table
from lendwatch.operators.refresh import started_in_months
from lendwatch.operators.runs import filter_latest_run
from lendwatch.operators.snapshots import asof_join, bulk_asof_join, semi_join_feeds
from lendwatch.plans.labels import loan_labels, stratified_split
from lendwatch.plans.silver import (
    feature_coverage_by_month,
    loan_financials_asof,
    point_in_time_leakage_audit,
)
from lendwatch.sources.schemas import HOLDOUT_SCORES, LEDGER, LOAN_SCORES
from lendwatch.sources.scratch import materialize
from lendwatch.sources.tables import read_customer_feeds, read_source
from tests.support import measured_work, physical_plan

NO_AQE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan(df), re.MULTILINE))


def pushed_filters(df) -> str:
    return " ".join(re.findall("PushedFilters: .*", physical_plan(df)))


def read_columns(df) -> set[str]:
    return set(
        re.findall(
            r"[<,](\w+):", " ".join(re.findall("ReadSchema: .*", physical_plan(df)))
        )
    )


def assert_balanced_partitions(df, expected_count: int) -> None:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == expected_count
        and max(partition_sizes) < expected_count / 6
    )


def test_loan_labels_shuffles_once_and_prunes_columns(spark, sample_dir):
    labels_df = loan_labels(spark, sample_dir).select("loan_id", "target_default")
    assert count_shuffles(labels_df) == 1
    assert read_columns(labels_df) == {*LEDGER.key, "overdue_amt"}


def test_asof_join_prunes_unused_feature_columns(spark, sample_dir):
    assert not {"type_of_loan", "annual_income"} & read_columns(
        loan_financials_asof(spark, sample_dir)
    )


def test_training_table_joins_all_feeds_in_one_shuffle(spark, sample_dir):
    silver_df = build_training_table(
        read_source(spark, sample_dir, LEDGER), read_customer_feeds(spark, sample_dir)
    )
    assert count_shuffles(silver_df) == 1
    assert not {"full_name", "ssn"} & read_columns(silver_df)


def test_stratified_split_does_not_shuffle(spark, sample_dir):
    assert count_shuffles(stratified_split(spark, sample_dir)) == 0


def test_auc_plan_has_no_join_or_single_partition_exchange(spark, sample_dir):
    plan = physical_plan(
        performance(read_source(spark, sample_dir, HOLDOUT_SCORES), ["run_id"])
    )
    assert "Join" not in plan and "SinglePartition" not in plan


def test_baseline_month_and_latest_run_filters_are_pushed_down(spark, sample_dir):
    baseline_df = filter_earliest_month(read_source(spark, sample_dir, LOAN_SCORES))
    assert "LessThanOrEqual(loan_start_date," in pushed_filters(baseline_df)
    assert "EqualTo(run_id," in pushed_filters(
        filter_latest_run(read_source(spark, sample_dir, HOLDOUT_SCORES))
    )


def test_semi_join_filters_feeds_only_within_max_customers(spark):
    customers_df = spark.range(3).toDF("customer_id")
    feeds = {"feed": spark.range(10).toDF("customer_id")}
    assert semi_join_feeds(customers_df, feeds, max_customers=3)["feed"].count() == 3
    assert semi_join_feeds(customers_df, feeds, max_customers=2) is feeds


@pytest.mark.parametrize("join", [asof_join, bulk_asof_join])
@pytest.mark.parametrize("hot_customer, days", [("-1", 700), ("NULL", 700), ("-1", 1)])
def test_asof_join_distributes_hot_key_across_partitions(
    spark, settings, join, hot_customer, days
):
    settings(NO_AQE_OR_BROADCAST_SETTINGS)
    row_count = 180_000
    loans_df = spark.range(row_count).selectExpr(
        "id AS loan_id",
        f"if(id % 3 = 0, {hot_customer}, id) AS customer_id",
        f"date_add(DATE '2024-01-01', int(id % {days})) AS loan_start_date",
    )
    joined_df = join(
        loans_df, {"feed": loans_df.toDF("row_seq", "customer_id", "snapshot_date")}
    )
    assert_balanced_partitions(joined_df, row_count)


def test_bulk_asof_join_distributes_duplicate_hot_key_rows(spark, settings):
    settings(NO_AQE_OR_BROADCAST_SETTINGS)
    loans_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS customer_id", "DATE '2024-01-01' AS day"
    )
    feed_df = loans_df.selectExpr("1 AS row_seq", "customer_id", "day AS snapshot_date")
    assert_balanced_partitions(
        bulk_asof_join(loans_df, {"feed": feed_df}, "day", busy_rows=5_000), 30_000
    )


def test_bulk_asof_join_salts_any_number_of_hot_keys(spark, monkeypatch):
    loans_df = spark.range(9_000).selectExpr(
        "id AS row_seq", "id % 3000 AS customer_id", "DATE '2024-01-01' AS day"
    )
    salted_inputs = []
    monkeypatch.setattr(
        "lendwatch.operators.snapshots.asof_join",
        lambda df, *args: salted_inputs.append(df) or asof_join(df, *args),
    )
    bulk_asof_join(
        loans_df,
        {"feed": loans_df.withColumnRenamed("day", "snapshot_date")},
        "day",
        busy_rows=5,
    )
    assert salted_inputs[0].count() == 9_000


def test_frequent_levels_of_high_cardinality_column_are_not_shuffled(
    spark, settings, monkeypatch
):
    settings(NO_AQE_OR_BROADCAST_SETTINGS)
    monkeypatch.setattr(categorical, "MAX_BROADCAST_BYTES", 0)
    level_expr = "CASE WHEN id % 10 < 3 THEN 'mode' WHEN id % 10 < 5 THEN 'second' WHEN id % 10 > 5 THEN string(id) END"
    df = spark.range(0, 30_000, 1, 8).selectExpr(f"{level_expr} AS kind")
    indexed_df = categorical.with_level_indices(
        df, *categorical.fit_categorical(df, ["kind"]), max_broadcast_bytes=0
    )
    assert_balanced_partitions(indexed_df, 30_000)
    assert dict(indexed_df.groupBy("_position_kind").count().collect()) == {
        0: 12_000,
        1: 6_000,
        2: 12_000,
    }


@pytest.mark.parametrize(
    "job, expected",
    [
        (loan_financials_asof, 1),
        (point_in_time_leakage_audit, 1),
        (feature_coverage_by_month, 2),
    ],
)
def test_asof_join_shuffles_once_for_non_skewed_keys(
    spark, sample_dir, settings, job, expected
):
    settings(NO_AQE_OR_BROADCAST_SETTINGS)
    result_df = job(spark, sample_dir)
    assert count_shuffles(result_df) == expected and "Join" not in physical_plan(
        result_df
    )


def test_monitoring_scans_predictions_once(spark):
    exprs = ("add_months('2024-01-01', int(id % 3))", "int(id % 2)", "id % 20 / 20")
    df = (
        spark.range(50_000)
        .selectExpr(*exprs)
        .toDF("loan_start_date", "target_default", "prediction_score")
    )
    predictions_df = materialize(df)
    with measured_work(spark) as metrics:
        assert len(build_monitoring_table(predictions_df).collect()) == 3
    assert 50_000 <= metrics["read"] < 51_000


def test_refresh_month_filter_is_pushed_down_as_date_ranges(spark, sample_dir):
    months = {date(2024, 1, 1), date(2024, 12, 1), date(2025, 1, 1)}
    filters = pushed_filters(
        read_source(spark, sample_dir, LOAN_SCORES).filter(started_in_months(months))
    )
    assert re.findall(r"\d{4}-\d\d-\d\d", filters) == [
        "2024-01-01",
        "2024-01-31",
        "2024-12-01",
        "2025-01-31",
    ]
