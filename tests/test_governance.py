import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from lendwatch.operators.dashboard import compute_kpis, monitoring_trends
from lendwatch.operators.governance import (
    NO_RETRAIN,
    RETRAIN,
    flag_consecutive_breaches,
    decide_retraining,
)
from lendwatch.operators.runs import format_run_id
from lendwatch.plans import dashboard
from lendwatch.plans.defaults import RUN_TIME
from lendwatch.plans.governance import log_decisions, retraining_decision, run_archive
from lendwatch.plans.monitoring import (
    monitor_stored_predictions,
    monitoring_fallback,
    publish_fallback,
)
from lendwatch.policy import Policy
from lendwatch.sources import datamart
from lendwatch.sources.archive import RunArchive
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.scratch import create_local_dataframe
from lendwatch.sources.tables import MissingTableError
from tests.support import assert_same_rows

MONTHLY_METRICS_SCHEMA = (
    "prediction_month string, roc_auc double, score_psi_vs_baseline double"
)


@pytest.fixture
def mart(spark, tmp_path):
    return Datamart.at(spark, str(tmp_path))


@pytest.mark.parametrize(
    "auc, psi, decision",
    [
        (0.60, 0.25, NO_RETRAIN),
        (0.59, 0.0, RETRAIN),
        (0.9, 0.26, RETRAIN),
        (None, math.nan, NO_RETRAIN),
    ],
)
def test_decision_uses_latest_month_and_exclusive_thresholds(spark, auc, psi, decision):
    monitoring_df = create_local_dataframe(
        spark, [("2025-02", auc, psi), ("2025-01", 0.1, 9.0)], MONTHLY_METRICS_SCHEMA
    )
    assert decide_retraining(monitoring_df).first().decision == decision


def test_reason_includes_configured_thresholds(spark):
    monitoring_df = create_local_dataframe(
        spark, [("2025-01", 0.7, 0.2)], MONTHLY_METRICS_SCHEMA
    )
    reason = (
        decide_retraining(monitoring_df, policy=Policy(min_auc=0.8, max_psi=0.125))
        .first()
        .reason
    )
    assert reason == "PSI is above 0.125. ROC-AUC is below 0.80."


def test_metrics_come_from_the_first_existing_column(spark):
    aliased_metrics_df = create_local_dataframe(
        spark,
        [(0.1, None, 0.3)],
        "roc_auc double, AUC double, population_stability_index double",
    )
    assert decide_retraining(aliased_metrics_df).first()[1:4] == (None, 0.3, RETRAIN)
    no_metrics_df = create_local_dataframe(
        spark, [("2025-01",)], "prediction_month string"
    )
    assert decide_retraining(no_metrics_df).first()[:4] == (
        "2025-01",
        1.0,
        0.0,
        NO_RETRAIN,
    )


def test_dashboard_uses_last_non_null_metric_but_decision_does_not(spark, mart):
    monitoring_df = create_local_dataframe(
        spark, [("2025-01", 0.5, 0.0), ("2025-02", None, 0.1)], MONTHLY_METRICS_SCHEMA
    )
    assert decide_retraining(monitoring_df).first().decision == NO_RETRAIN
    kpis = compute_kpis(mart.read_metadata(), spark.range(3), monitoring_df).first()
    assert kpis == ("N/A", None, 3, 0.5, 0.1, "Retraining Required")


def test_consecutive_breaches_require_adjacent_calendar_months(spark):
    rows = [
        ("2024-08", 0.8, 0.3),
        ("2024-09", 0.8, 0.2),
        ("2024-10", 0.8, 0.3),
        ("2024-12", 0.5, 0.0),
    ]
    breaches_df = flag_consecutive_breaches(
        create_local_dataframe(
            spark, [*rows, ("2025-01", None, 0.3)], MONTHLY_METRICS_SCHEMA
        )
    )
    assert [
        row.prediction_month for row in breaches_df.filter("retrain").collect()
    ] == ["2025-01"]


def test_logging_same_run_overwrites_its_record_and_notes(spark, mart, tmp_path):
    def log_run(run_id, psi):
        decision_df = decide_retraining(
            create_local_dataframe(
                spark, [("2025-01", 0.8, psi)], MONTHLY_METRICS_SCHEMA
            )
        )
        log_decisions(mart, decision_df.withColumn("run_id", lit(run_id)))

    def read_notes(run_id):
        partition_dir = tmp_path / datamart.run_partition_path(
            datamart.DECISION_NOTES, run_id
        )
        return "".join(path.read_text() for path in partition_dir.glob("*.txt"))

    first_run_id = "20250101_030000"
    second_run_id = "20250201_030000"
    for run_id, psi in (
        (first_run_id, 0.9),
        (second_run_id, 0.9),
        (second_run_id, 0.0),
    ):
        log_run(run_id, psi)
    assert_same_rows(
        mart.read(datamart.DECISION_LOG)
        .select("run_id", "decided_at", "decision")
        .collect(),
        [
            (first_run_id, "2025-01-01 03:00:00", RETRAIN),
            (second_run_id, "2025-02-01 03:00:00", NO_RETRAIN),
        ],
    )
    assert "Retraining alert" in read_notes(
        first_run_id
    ) and "Retraining trigger" in read_notes(first_run_id)
    assert "No retraining required" in read_notes(
        second_run_id
    ) and "alert" not in read_notes(second_run_id)


def test_monitoring_failure_raises_unless_fallback_is_enabled(mart):
    with pytest.raises(MissingTableError):
        monitor_stored_predictions(mart, RUN_TIME)
    assert not mart.has(datamart.MONITORING_FALLBACK)


def test_fallback_uses_lowest_candidate_auc_and_preserves_history(spark, mart):
    mart.write(
        datamart.MONITORING,
        create_local_dataframe(spark, [("2025-01", 0.8, 0.0)], MONTHLY_METRICS_SCHEMA),
    )
    mart.write(
        datamart.TRAINING_METRICS,
        create_local_dataframe(spark, [(0.8,), (0.7,), (None,)], "roc_auc double"),
    )
    fallback_df = monitor_stored_predictions(mart, RUN_TIME, allow_fallback=True)
    assert fallback_df.first()[:4] == ("2026-04-01 03:00:00", 0.7, 0.10, "No Drift")
    assert decide_retraining(fallback_df).first().decision == NO_RETRAIN
    assert mart.read(datamart.MONITORING).collect() == [("2025-01", 0.8, 0.0)]


def test_fallback_uses_default_auc_when_metrics_are_missing_or_corrupt(
    spark, mart, tmp_path
):
    assert monitoring_fallback(spark, str(tmp_path)).first().auc == 0.90
    # Simulate a corrupt Parquet file.
    mart.write_text(f"{datamart.TRAINING_METRICS}/part-0.parquet", "not a table")
    assert (
        monitor_stored_predictions(mart, RUN_TIME, allow_fallback=True).first().auc
        == 0.90
    )


def test_fallback_propagates_unexpected_errors(spark, mart):
    failing_df = spark.range(1).selectExpr(
        "if(id = 0, raise_error('executor lost'), 0.5) AS roc_auc"
    )
    with pytest.raises(PySparkException, match="executor lost"):
        publish_fallback(mart, RUN_TIME, lambda: failing_df)


def test_missing_tables_are_treated_as_empty(spark, tmp_path):
    empty_root = str(tmp_path)
    assert retraining_decision(spark, empty_root).collect() == [
        (None, None, None, NO_RETRAIN)
    ]
    default_kpis = [("N/A", None, 0, None, None, "Model Stable")]
    assert dashboard.dashboard_kpis(spark, empty_root).collect() == default_kpis
    assert dashboard.dashboard_model_comparison(spark, empty_root).isEmpty()
    assert dashboard.dashboard_monitoring_trends(spark, empty_root).isEmpty()
    kpis, *tables, rules = (
        view.collect() for view in dashboard.stored_views(spark, empty_root).values()
    )
    assert kpis == default_kpis and not any(tables) and rules


def test_trends_use_only_available_metric_columns(spark):
    trends_df = monitoring_trends(
        create_local_dataframe(spark, [("2025-01", None, 0.0)], MONTHLY_METRICS_SCHEMA)
    )
    assert_same_rows(
        trends_df.collect(),
        [("2025-01", "roc_auc", 1, None), ("2025-01", "score_psi_vs_baseline", 1, 0.0)],
    )
    assert monitoring_trends(
        create_local_dataframe(spark, [(0.9,)], "auc double")
    ).isEmpty()


def test_archiving_is_idempotent(spark, odd_dir, mart):
    archive = RunArchive(mart)
    archive.store(
        "20200101_000000",
        "monitoring",
        create_local_dataframe(spark, [("2019-12", 0.8, 0.0)], MONTHLY_METRICS_SCHEMA),
    )
    first_run_rows = run_archive(spark, odd_dir, mart.root).collect()
    assert_same_rows(run_archive(spark, odd_dir, mart.root).collect(), first_run_rows)
    assert archive.read("20200101_000000", "monitoring").count() == 1


def test_run_ids_are_in_utc():
    assert (
        format_run_id(datetime(2026, 4, 1, 5, 0, tzinfo=timezone(timedelta(hours=2))))
        == "20260401_030000"
    )
    assert format_run_id(datetime(2026, 4, 1, 3, 0)) == "20260401_030000"
