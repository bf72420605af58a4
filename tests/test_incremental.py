"""Tests that incremental merges match a full rebuild, even after duplicate deliveries or job failures."""

from datetime import date, datetime

import pytest

from lendwatch.columns import LABEL, LOAN_KEY, SCORE
from lendwatch.operators.features import unpack_features
from lendwatch.operators.monitoring import build_monitoring_table
from lendwatch.operators.refresh import (
    build_daily_snapshots,
    get_feeds_for_customers,
    merge_outcomes,
    merge_predictions,
    merge_silver,
)
from lendwatch.operators.snapshots import asof_join, bulk_asof_join
from lendwatch.plans import incremental, incremental_scoring
from lendwatch.plans.incremental_sql import (
    MONITORING_INCREMENTAL_REFRESH,
    SILVER_INCREMENTAL_REFRESH,
)
from lendwatch.plans.monitoring_sql import MONTHLY_MONITORING
from lendwatch.plans.silver import silver_training_table
from lendwatch.plans.silver_sql import SILVER_TRAINING_TABLE
from lendwatch.plans.training import get_model_store
from lendwatch.sources import datamart, files
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import (
    ATTRIBUTES,
    CUSTOMER_FEEDS,
    LEDGER,
    LOAN_SCORES,
    SNAPSHOT_KEY,
)
from lendwatch.sources.scratch import create_local_dataframe
from lendwatch.sources.tables import read_customer_feeds, read_source
from tests.odd_tables import SKEWED_CUSTOMER_ID
from tests.support import (
    Stop,
    as_arrow,
    assert_matches_sql,
    assert_same_rows,
    measured_work,
    physical_plan,
    read_rows,
    run_sql,
    stop,
    write_source,
)

JOBS = [
    incremental.loan_label_upsert,
    incremental.silver_incremental_refresh,
    incremental.current_features_upsert,
    incremental.financial_validity_history,
    incremental.prediction_outcome_backfill,
    incremental.monitoring_incremental_refresh,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_merge_recovers_from_failure_and_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    expected_df = job(spark, odd_dir)
    commit_fns = iter([files.commit, stop])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "commit", lambda *args: next(commit_fns)(*args))
        job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)).collect(), expected_df.collect()
    )
    rerun_df = job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        rerun_df.drop("change_type").collect(),
        expected_df.drop("change_type").collect(),
    )


@pytest.mark.parametrize("delivery_start", [date(2025, 2, 1), date(2025, 10, 1)])
def test_merged_training_table_matches_full_rebuild_on_all_features(
    spark, odd_dir, tmp_path, delivery_start
):
    incremental.silver_incremental_refresh(
        spark, odd_dir, str(tmp_path), delivery_start
    )
    silver_df = (
        Datamart.at(spark, str(tmp_path))
        .keyed_table(incremental.SILVER, *LOAN_KEY)
        .read()
    )
    assert_matches_sql(
        unpack_features(silver_df, CUSTOMER_FEEDS), SILVER_TRAINING_TABLE, odd_dir
    )


def test_new_scores_and_ledger_rows_do_not_overwrite_observed_default(spark, tmp_path):
    table = Datamart.at(spark, str(tmp_path)).keyed_table("predictions", "loan_id")

    def make_source_df(source, **values):
        return spark.createDataFrame(as_arrow(source, [{"loan_id": 1, **values}]))

    def make_scores_df(score, day):
        return make_source_df(
            LOAN_SCORES,
            prediction_score=score,
            target_default=0,
            scored_at=datetime(2025, 1, day),
        )

    merge_predictions(table, make_scores_df(0.8, day=2))
    merge_outcomes(table, make_source_df(LEDGER, overdue_amt=5.0))
    merge_predictions(table, make_scores_df(0.2, day=3))
    merge_predictions(table, make_scores_df(0.9, day=1))
    merge_outcomes(table, make_source_df(LEDGER, overdue_amt=0.0))
    assert table.read().collect() == [(1, datetime(2025, 1, 3), 0.2, 1, "ledger")]


def test_months_without_new_scores_are_not_rewritten(spark, odd_dir, tmp_path):
    scores = [
        row
        for row in read_rows(odd_dir, LOAN_SCORES)
        if row["scored_at"].date() < date(2025, 10, 1)
        or row["loan_start_date"] == date(2025, 8, 9)
    ]
    write_source(tmp_path, LOAN_SCORES, scores)
    mart = Datamart.at(spark, str(tmp_path / "mart"))
    report_df = incremental.monitoring_incremental_refresh(
        spark, str(tmp_path), mart.root
    )
    assert_matches_sql(report_df, MONITORING_INCREMENTAL_REFRESH, str(tmp_path))
    table = mart.keyed_table(incremental.MONITORING, "prediction_month")
    assert_matches_sql(table.read(), MONTHLY_MONITORING, str(tmp_path))
    assert spark.read.parquet(table.live_folders()[-1]).select(
        "prediction_month"
    ).collect() == [("2025-08",)]


def test_single_customer_merge_reads_and_shuffles_a_fraction_of_full_build(
    spark, sample_dir, settings
):
    mart = Datamart.at(spark)
    silver = mart.keyed_table("silver", *LOAN_KEY)
    snapshots = mart.keyed_table("snapshots", *SNAPSHOT_KEY)
    with measured_work(spark) as build_stats:
        merge_silver(
            silver,
            snapshots,
            read_source(spark, sample_dir, LEDGER),
            read_customer_feeds(spark, sample_dir),
        )
    loan = (
        silver.read()
        .filter(f"customer_id <> {SKEWED_CUSTOMER_ID}")
        .orderBy("loan_id")
        .first()
    )
    row = {
        **loan.asDict(),
        "row_seq": 2**60,
        "snapshot_date": loan.loan_start_date,
        "overdue_amt": 1.0,
        "age": 99,
    }
    feeds = {
        name: spark.createDataFrame(as_arrow(source, [row]))
        for name, source in CUSTOMER_FEEDS.items()
    }

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with measured_work(spark) as merge_stats:
        merge_silver(
            silver, snapshots, spark.createDataFrame(as_arrow(LEDGER, [row])), feeds
        )
    assert (
        merge_stats["read"] < build_stats["read"] / 8
        and merge_stats["shuffled"] < build_stats["shuffled"] / 30
    )
    assert (loan.loan_id, 1) in silver.read().filter("attributes.age = 99").select(
        "loan_id", LABEL
    ).collect()


@pytest.mark.parametrize("join", [asof_join, bulk_asof_join])
def test_stored_feeds_avoid_anti_join_and_asof_join_uses_latest_correction(
    spark, tmp_path, join
):
    snapshots = Datamart.at(spark, str(tmp_path)).keyed_table(
        "snapshots", *SNAPSHOT_KEY
    )
    day = date(2025, 1, 1)
    for row_seq, age in [(1, 30), (2, None), (3, 32)]:
        row = {"customer_id": 7, "snapshot_date": day, "row_seq": row_seq, "age": age}
        snapshots.upsert(
            build_daily_snapshots(
                {"attributes": spark.createDataFrame(as_arrow(ATTRIBUTES, [row]))}
            )
        )
    loans_df = create_local_dataframe(
        spark, [(7, day)], "customer_id bigint, loan_start_date date"
    )
    feeds = get_feeds_for_customers(loans_df, snapshots)
    assert "LeftAnti" not in physical_plan(feeds["attributes"])
    assert join(loans_df, feeds).select(
        "attributes.row_seq", "attributes.age"
    ).collect() == [(3, 32)]


def test_incremental_scoring_matches_full_rebuild_after_failure(
    spark, odd_dir, tmp_path, monkeypatch, quick_candidates
):
    mart = Datamart.at(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(incremental_scoring, "merge_monitoring", stop)
        incremental_scoring.incremental_scoring_run(
            spark, odd_dir, mart.root, candidates=quick_candidates
        )
    rows = incremental_scoring.incremental_scoring_run(
        spark, odd_dir, mart.root
    ).collect()

    rebuilt_df = (
        get_model_store(mart)
        .load()
        .score(silver_training_table(spark, odd_dir), [*LOAN_KEY, LABEL])
    )
    assert_same_rows([(*row[:6], row[SCORE]) for row in rows], rebuilt_df.collect())
    assert_same_rows(
        mart.read(datamart.MONITORING).collect(),
        build_monitoring_table(rebuilt_df).collect(),
    )
    assert mart.read(datamart.DECISION_LOG).count() == 1 and get_model_store(
        mart
    ).versions() == [1]

    change_type_map = {"rescored": "updated", "relabelled": "updated"}
    changes = [
        (*row[:5], row[-1]) for row in run_sql(SILVER_INCREMENTAL_REFRESH, odd_dir)[1]
    ]
    assert_same_rows(
        [
            (*row[:5], change_type_map.get(row.change_type, row.change_type))
            for row in rows
        ],
        changes,
    )
    initial_scores = mart.read(datamart.PREDICTIONS).select("loan_id", SCORE).collect()
    assert_same_rows(
        [
            (row.loan_id, row.previous_score)
            for row in rows
            if row.change_type != "inserted"
        ],
        initial_scores,
    )
    assert all(
        row.previous_score == row[SCORE]
        for row in rows
        if row.change_type in ("relabelled", "unchanged")
    )
