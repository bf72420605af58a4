"""Streams reach the batch result whatever the arrival order, batch boundaries and stops."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendwatch.sources import files
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import APPLICATIONS, FINANCIALS, LEDGER, LOAN_SCORES
from lendwatch.streaming import (
    applications,
    applications_sql,
    ledger,
    ledger_sql,
    scores,
    scores_sql,
)
from lendwatch.streaming.runner import Pace
from tests.support import Stop, as_arrow, assert_matches_sql, read_rows

UPSERT_STREAMS = {
    ledger.stream_loan_labels: ledger_sql.LIVE_LOAN_LABELS,
    scores.stream_cohort_stats: scores_sql.COHORT_STATS,
    scores.stream_score_drift: scores_sql.SCORE_DRIFT,
    scores.stream_score_outcomes: scores_sql.SCORE_OUTCOMES,
    applications.stream_application_financials: applications_sql.APPLICATION_FINANCIALS,
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
NUM_DELIVERIES = 3


class FileStreamSimulator:
    """A folder into which the rows of some tables arrive in random order, a file per table at a time.

    The earliest month's scores are all in the first file, since the drift baseline is fixed from it.
    """

    def __init__(self, tables: str, folder: Path) -> None:
        self.path = str(folder)
        self._files = [[] for _ in range(NUM_DELIVERIES)]
        for source in (LEDGER, LOAN_SCORES, APPLICATIONS, FINANCIALS):
            (folder / f"{source.name}.parquet").mkdir(parents=True)
            rows = read_rows(tables, source)
            random.Random(5).shuffle(rows)
            if source is LOAN_SCORES:
                rows.sort(key=lambda row: row["loan_start_date"] != date(2024, 12, 31))
            size = len(rows) // NUM_DELIVERIES + 1
            for number, delivery in enumerate(self._files):
                part = as_arrow(source, rows[number * size : (number + 1) * size])
                delivery.append(
                    (part, folder / f"{source.name}.parquet" / f"{number}.parquet")
                )

    def deliver(self, count: int = 1) -> None:
        for _ in range(count):
            for part, path in self._files.pop(0):
                # A running stream must not see a file before it is complete.
                hidden = path.with_name(f"_{path.name}")
                pq.write_table(part, hidden)
                hidden.rename(path)


@pytest.fixture
def inbox(odd_dir, tmp_path):
    return FileStreamSimulator(odd_dir, tmp_path / "inbox")


@pytest.mark.parametrize("job", UPSERT_STREAMS, ids=lambda job: job.__name__)
def test_a_batch_written_just_before_a_stop_is_not_counted_twice(
    spark, inbox, tmp_path, monkeypatch, job
):
    root = str(tmp_path / "mart")
    inbox.deliver()
    assert_matches_sql(job(spark, inbox.path, root), UPSERT_STREAMS[job], inbox.path)

    def commit_and_stop(*arguments, commit=files.commit):
        commit(*arguments)
        raise Stop

    inbox.deliver(2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "commit", commit_and_stop)
        job(spark, inbox.path, root, ONE_FILE_PER_BATCH)
    assert_matches_sql(
        job(spark, inbox.path, root, ONE_FILE_PER_BATCH),
        UPSERT_STREAMS[job],
        inbox.path,
    )


def test_every_ledger_row_lands_or_is_quarantined_exactly_once(
    spark, odd_dir, inbox, tmp_path
):
    root = str(tmp_path / "mart")
    for count in (0, 1, 2):
        inbox.deliver(count)
        landed = ledger.stream_ledger_landing(
            spark, inbox.path, root, ONE_FILE_PER_BATCH
        )
    assert_matches_sql(landed, ledger_sql.LANDED_LEDGER, odd_dir)
    stored = [
        row.row_seq
        for row in Datamart.at(spark, root)
        .keyed_table(ledger.LANDING, "row_seq")
        .read()
        .collect()
    ]
    assert not Path(root, "checkpoints", ledger.LANDING, "state").exists()
    assert sorted(stored) == sorted(
        {row["row_seq"] for row in read_rows(odd_dir, LEDGER)}
    )


def test_a_running_stream_picks_up_files_as_they_arrive(spark, odd_dir, inbox):
    with ThreadPoolExecutor(max_workers=1) as pool:
        running = pool.submit(
            scores.stream_cohort_stats,
            spark,
            inbox.path,
            pace=Pace(every="200 milliseconds"),
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for _ in range(NUM_DELIVERIES):
                inbox.deliver()
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(running.result(), scores_sql.COHORT_STATS, odd_dir)


def test_a_stream_without_files_gives_no_rows_and_leaves_the_session_as_it_was(
    spark, inbox
):
    before = spark.conf.getAll
    assert ledger.stream_loan_labels(spark, inbox.path).isEmpty()
    assert spark.conf.getAll == before and not spark.streams.active
