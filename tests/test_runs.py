"""End-to-end tests of pipeline runs, retraining and approval: persisted outputs and failure recovery."""

import csv
import math
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from statistics import fmean

import pytest

from lendwatch import cli
from lendwatch.columns import LABEL, MONTH, SCORE
from lendwatch.models.risk_model import RiskModel
from lendwatch.models.store import EmptyStoreError, ModelStore
from lendwatch.plans import approval, retraining, runs
from lendwatch.plans.dashboard import stored_dashboard
from lendwatch.plans.export import datamart_csv_export
from lendwatch.plans.run_approval import stored_run_approval
from lendwatch.plans.silver import profile_silver, silver_training_table
from lendwatch.plans.silver_sql import (
    POINT_IN_TIME_LEAKAGE_AUDIT,
    SILVER_FEATURE_SUMMARY,
)
from lendwatch.plans.training import get_model_store, train_and_publish
from lendwatch.policy import Policy
from lendwatch.sources import datamart
from lendwatch.sources.archive import RunArchive
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import LEDGER, RAW_FEEDS
from lendwatch.sources.tables import MissingTableError
from tests.support import (
    Stop,
    assert_same_rows,
    pairwise_auc,
    reference_psi,
    read_rows,
    run_sql,
    stop,
    write_source,
)

RUN_ID = "20260401_030000"
NEXT_MONTH = datetime(2026, 5, 1, 3, 0)


@pytest.fixture
def mart(spark, tmp_path):
    return Datamart.at(spark, str(tmp_path / "mart"))


@pytest.fixture(scope="module")
def undisturbed(spark, odd_dir, quick_candidates):
    """Return a reference datamart built by one uninterrupted scheduled run."""
    mart = Datamart.at(spark)
    runs.scheduled_monthly_run(spark, odd_dir, mart.root, candidates=quick_candidates)
    return mart


def test_run_writes_nothing_when_source_is_missing(spark, mart, tmp_path):
    write_source(tmp_path, LEDGER, [])
    with pytest.raises(MissingTableError):
        runs.scheduled_monthly_run(spark, str(tmp_path), mart.root)
    assert profile_silver(mart) is None
    assert not Path(mart.root).exists()


def test_run_resumed_after_failure_at_each_stage_matches_uninterrupted_run(
    spark, odd_dir, mart, monkeypatch, quick_candidates, undisturbed
):
    expected = runs.run_summary(undisturbed, RUN_ID).collect()
    failed_stages = []

    def fail_once_per_checkpoint(self, name, text, write_text=Datamart.write_text):
        if name == f"runs/{RUN_ID}.txt" and text.count("\n") not in failed_stages:
            failed_stages.append(text.count("\n"))
            raise Stop
        write_text(self, name, text)

    monkeypatch.setattr(Datamart, "write_text", fail_once_per_checkpoint)
    for _ in range(7):
        with pytest.raises(Stop):
            runs.scheduled_monthly_run(
                spark, odd_dir, mart.root, candidates=quick_candidates
            )
    summary = runs.scheduled_monthly_run(
        spark, odd_dir, mart.root, candidates=quick_candidates
    ).collect()

    assert_same_rows(summary, expected)
    loan_count = mart.read(datamart.SILVER).count()
    assert summary[0][:5] == (RUN_ID, loan_count, loan_count, 7, "2025-10")
    assert get_model_store(mart).versions() == [1]
    (archive_dir,) = Path(mart.path(datamart.ARCHIVE)).iterdir()
    expected_artifacts = {
        "predictions",
        "metrics",
        "monitoring",
        "profile",
        "decision",
        "metadata",
        "notes",
    }
    assert {
        path.name.removeprefix("artifact=") for path in archive_dir.iterdir()
    } == expected_artifacts
    notes = dict(RunArchive(mart).read(RUN_ID, "notes").collect())
    assert (
        len(notes) == 3
        and f"{loan_count} loans, 48 columns" in notes["feature_summary.txt"]
    )

    monkeypatch.undo()
    monkeypatch.setattr(
        "lendwatch.plans.monitoring.publish_monitoring",
        lambda mart, *_: mart.read("absent"),
    )
    fallback_run = runs.scheduled_monthly_run(
        spark,
        odd_dir,
        mart.root,
        NEXT_MONTH,
        candidates=quick_candidates,
        allow_fallback=True,
    ).first()
    assert (
        fallback_run.monitored_months,
        fallback_run.latest_month,
        fallback_run.latest_psi,
    ) == (0, None, 0.10)
    assert_same_rows(
        runs.scheduled_monthly_run(spark, odd_dir, mart.root).collect(), expected
    )


def test_raw_to_monitoring_run_reads_csv_and_overwrites_outputs_on_rerun(
    spark, odd_dir, mart, tmp_path, quick_candidates
):
    for source in RAW_FEEDS.values():
        with open(tmp_path / f"{source.name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(
                file, source.delivered_columns, extrasaction="ignore"
            )
            writer.writeheader()
            writer.writerows(read_rows(odd_dir, source))
    first_run = runs.raw_to_monitoring_run(
        spark, str(tmp_path), mart.root, candidates=quick_candidates
    ).collect()
    second_run = runs.raw_to_monitoring_run(
        spark, str(tmp_path), mart.root, candidates=quick_candidates
    ).collect()
    assert_same_rows(second_run, first_run)
    assert (
        sum(month.records for month in first_run)
        == mart.read(datamart.PREDICTIONS).count()
        > 50
    )
    assert get_model_store(mart).versions() == [1] and not mart.has(
        datamart.FILE_QUARANTINE
    )


def test_resumed_run_archives_its_own_model_after_another_job_publishes(
    spark, odd_dir, mart, monkeypatch, quick_candidates, undisturbed
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(runs, "publish_predictions", stop)
        runs.scheduled_monthly_run(
            spark, odd_dir, mart.root, candidates=quick_candidates
        )
    train_and_publish(
        mart,
        mart.read(datamart.SILVER).where("tenure > 3"),
        {"other": quick_candidates["stump"]},
    )
    summary_df = runs.scheduled_monthly_run(
        spark, odd_dir, mart.root, candidates=quick_candidates
    )
    assert_same_rows(
        summary_df.collect(), runs.run_summary(undisturbed, RUN_ID).collect()
    )
    assert_same_rows(
        *(
            RunArchive(m).read(RUN_ID, "predictions").collect()
            for m in (mart, undisturbed)
        )
    )
    assert (
        get_model_store(mart).versions(),
        get_model_store(mart).deployed_version(),
    ) == ([1, 2], 1)


def test_run_approval_uses_raw_tables_and_stored_outputs(
    spark, odd_dir, tmp_path, undisturbed
):
    for source in RAW_FEEDS.values():
        write_source(tmp_path, source, read_rows(odd_dir, source))
    stamp_before = undisturbed.stamp(
        datamart.SILVER, datamart.MODEL_METADATA, datamart.PREDICTIONS
    )
    evidence = stored_run_approval(spark, str(tmp_path), undisturbed.root).collect()
    sections = {
        name: {r.subject: r for r in evidence if r.section == name}
        for name, *_ in evidence
    }
    holdout_count = math.ceil(undisturbed.read(datamart.SILVER).count() / 4)
    assert (
        sections["metrics"].keys() == {"stump", "boosted", "deployed"}
        and len(evidence) == 3 + 3 + 44 + 1
    )
    assert all(
        r[2:4] == (holdout_count, pytest.approx(r.measured_auc))
        for r in sections["metrics"].values()
    )
    assert sections["metrics"]["deployed"].recorded_auc == max(
        r.recorded_auc for r in sections["metrics"].values()
    )
    leakage_counts = Counter(
        row[5] for row in run_sql(POINT_IN_TIME_LEAKAGE_AUDIT, odd_dir)[1]
    )
    assert {
        name: row.item_count for name, row in sections["leakage"].items()
    } == leakage_counts
    missing_counts = {
        name: count
        for name, _, count, *_ in run_sql(SILVER_FEATURE_SUMMARY, odd_dir)[1]
    }
    assert all(
        row[2:] == (missing_counts[name], None, None)
        for name, row in sections["features"].items()
    )
    assert ("rollback", "earlier_versions", 0, None, None) in evidence
    assert (
        "There is no rollback model."
        in Path(undisturbed.path(f"reports/run_approval/{RUN_ID}.txt")).read_text()
    )

    report = approval.model_approval_report(
        spark, str(tmp_path), undisturbed.root
    ).collect()
    assert {row.item for row in report if row.section == "candidates"} == {
        "stump",
        "boosted",
    }
    assert {row.section for row in report} == set(approval.SECTIONS)
    view_counts_df = (
        stored_dashboard(spark, str(tmp_path), undisturbed.root)
        .groupBy("view_name")
        .count()
    )
    assert dict(view_counts_df.collect()) == {
        "kpis": 6,
        "sample": 20,
        "comparison": 2 * 3,
        "trends": 7 * 4,
    }
    assert (
        len(datamart_csv_export(spark, str(tmp_path), undisturbed.root).first()) == 60
    )
    assert (
        undisturbed.stamp(
            datamart.SILVER, datamart.MODEL_METADATA, datamart.PREDICTIONS
        )
        == stamp_before
    )


def test_rollback_reproduces_previous_scores_and_retains_replaced_model(
    spark, odd_dir, mart, quick_candidates
):
    options = {"candidates": quick_candidates, "first_model_end": date(2025, 7, 1)}
    rows = retraining.model_rollback(spark, odd_dir, mart.root, **options).collect()
    assert len(rows) == mart.read(datamart.SILVER).count() and {
        row.model_version for row in rows
    } == {1}
    assert all(row.earlier_score == row[SCORE] != row.replaced_score for row in rows)
    assert sorted(
        row[SCORE] for row in mart.read(datamart.PREDICTIONS).collect()
    ) == sorted(row[SCORE] for row in rows)

    store = get_model_store(mart)
    stored_files = sorted(Path(store.path).rglob("*"))
    store.deploy(1)
    with pytest.raises(EmptyStoreError):
        retraining.roll_back(spark, mart.root, 3)
    assert (
        sorted(Path(store.path).rglob("*")) == stored_files
        and store.load(2).name in quick_candidates
    )
    assert store.publish(store.load(2), {}) == store.deployed_version() == 3


def test_retraining_promotes_once_and_only_when_required(
    spark, sample_dir, mart, monkeypatch, quick_candidates
):
    def run_retraining(**options):
        return retraining.triggered_retraining(
            spark, sample_dir, mart.root, candidates=quick_candidates, **options
        )

    (initial,) = run_retraining(policy=Policy(min_auc=0, max_psi=math.inf)).collect()
    assert (initial.model_name, initial.store_state) == (
        "logistic_regression",
        "current",
    )
    assert (
        initial.holdout_rows == math.ceil(initial.silver_rows / 4)
        and 0.62 < initial.roc_auc < 0.90
    )

    def save_then_fail(model, path, save=RiskModel.save):
        save(model, path)
        raise Stop

    always_retrain_policy = Policy(max_psi=-1)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(RiskModel, "save", save_then_fail)
        run_retraining(policy=always_retrain_policy)
    assert get_model_store(mart).load().name == "logistic_regression"

    versions = run_retraining(policy=always_retrain_policy).collect()
    assert [(row.model_version, row.store_state) for row in versions] == [
        (1, "rollback"),
        (2, "current"),
    ]
    assert (
        versions[1].silver_rows
        == mart.read(datamart.SILVER).count()
        > initial.silver_rows
    )
    assert [row.decision for row in mart.read(datamart.DECISION_LOG).collect()] == [
        "retraining_required"
    ]
    assert (
        run_retraining(policy=always_retrain_policy, run_time=NEXT_MONTH).collect()
        == versions
    )

    cli.main(["rollback", "--root", mart.root, "--version", "1"])
    assert (
        get_model_store(mart).load().name
        == mart.read_metadata().first().best_model
        == "logistic_regression"
    )


def test_scheduled_run_with_same_timestamp_does_not_suppress_retraining(
    spark, odd_dir, mart, quick_candidates
):
    stump = {"stump": quick_candidates["stump"]}
    train_and_publish(mart, silver_training_table(spark, odd_dir), stump, run_id=RUN_ID)
    versions_df = retraining.triggered_retraining(
        spark, odd_dir, mart.root, policy=Policy(max_psi=-1), candidates=stump
    )
    assert [row.model_version for row in versions_df.collect()] == [1, 2]


def test_walk_forward_retraining_follows_policy_and_resumes_after_failure(
    spark, sample_dir, mart, monkeypatch
):
    publish_side_effects = iter([ModelStore.publish, stop])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            ModelStore, "publish", lambda *args: next(publish_side_effects)(*args)
        )
        retraining.walk_forward_retraining(spark, sample_dir, mart.root)
    backtest_rows = (
        retraining.walk_forward_retraining(spark, sample_dir, mart.root)
        .orderBy(MONTH)
        .collect()
    )

    store = ModelStore(spark, mart.path(retraining.REPLAY_MODELS))
    silver_df = mart.read(datamart.SILVER)
    predictions = {
        v: store.load(v).score(silver_df, ["loan_start_date", LABEL]).toPandas()
        for v in store.versions()
    }
    months = sorted({f"{day:%Y-%m}" for day in predictions[1].loan_start_date})
    assert [row[MONTH] for row in backtest_rows] == months[6:]

    version = 1
    train_end_month = months[5]
    prev_breached = False
    for row in backtest_rows:
        loans_pdf = predictions[version]
        loan_months = loans_pdf.loan_start_date.map("{:%Y-%m}".format)
        month_pdf = loans_pdf[loan_months == row[MONTH]]
        auc = pairwise_auc(month_pdf[LABEL], month_pdf[SCORE])
        psi = reference_psi(
            loans_pdf[loan_months == train_end_month][SCORE], month_pdf[SCORE]
        )
        breached = auc < 0.60 or psi > 0.25
        train_count = int((loan_months <= train_end_month).sum())
        expected = (
            len(month_pdf),
            month_pdf[LABEL].mean(),
            version,
            train_count,
            auc,
            psi,
            breached,
            breached and prev_breached,
        )
        assert row[1:] == pytest.approx(expected)
        prev_breached = breached and not row.retrained
        if row.retrained:
            version, train_end_month = version + 1, row[MONTH]
    assert (
        store.versions() == list(range(1, version + 1))
        and fmean(row.roc_auc for row in backtest_rows) >= 0.65
    )


def test_approval_report_includes_all_sections(spark, sample_dir, mart):
    report = approval.model_approval_report(spark, sample_dir, mart.root).collect()
    sections = {
        name: [row for row in report if row.section == name]
        for name in approval.SECTIONS
    }
    assert all(sections.values()) and len({row[:2] for row in report}) == len(report)
    assert (
        len(sections["features"]),
        len(sections["leakage"]),
        len(sections["rollback"]),
    ) == (44, 4, 1)
    (champion,) = (
        row for row in sections["candidates"] if row.detail.startswith("Champion")
    )
    assert champion.value == max(row.value for row in sections["candidates"])
    text = Path(mart.path(approval.APPROVAL_TEXT)).read_text()
    assert all(f"[{row.status}] {row.item}: {row.detail}" in text for row in report)


def test_approval_report_flags_missing_rollback_model(spark, empty_dir):
    rollback_rows = (
        approval.model_approval_report(spark, empty_dir)
        .where("section = 'rollback'")
        .collect()
    )
    assert [(row.status, row.detail) for row in rollback_rows] == [
        ("attention", "No earlier model is archived.")
    ]
