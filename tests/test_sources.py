import csv
from io import StringIO

import pyarrow.parquet as pq
import pytest

from lendwatch import cli
from lendwatch.plans.export import gold_predictions_export
from lendwatch.plans.ingest import ledger_csv_ingest
from lendwatch.plans.validation import prediction_validation, raw_source_validation
from lendwatch.session import run_concurrently
from lendwatch.sources import datamart, files
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.keyed_table import KeyedTable
from lendwatch.sources.schemas import CSV_LINES, LEDGER
from lendwatch.sources.scratch import TableScope, create_local_dataframe, materialize
from lendwatch.sources.tables import MissingColumnError, MissingTableError
from tests.support import Stop, as_arrow, assert_same_rows, stop, write_source


def test_missing_source_error_includes_table_name(spark, tmp_path):
    write_source(tmp_path, LEDGER, [])
    with pytest.raises(MissingTableError, match="customer_financials"):
        raw_source_validation(spark, str(tmp_path))
    with pytest.raises(MissingTableError, match="loan_scores"):
        prediction_validation(spark, str(tmp_path))


def test_missing_column_error_includes_column_name(spark, tmp_path):
    pq.write_table(
        as_arrow(LEDGER, []).drop_columns("balance"), tmp_path / "loan_ledger.parquet"
    )
    with pytest.raises(MissingColumnError, match="loan_ledger.*balance"):
        raw_source_validation(spark, str(tmp_path))


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    # The malformed lines are synthetic test data.
    texts = ["loan_id,customer_id", "1,2", "", '3,4,"cut off', "5,6,,,,,,,"]
    lines = [
        {"line_id": i, "feed": "ledger", "file_name": "f", "line_text": text}
        for i, text in enumerate(texts)
    ]
    write_source(tmp_path, CSV_LINES, lines)
    mart = Datamart.at(spark, str(tmp_path / "mart"))
    assert ledger_csv_ingest(spark, str(tmp_path), mart.root).collect() == [
        (1, 2, *[None] * 6)
    ]
    quarantine_df = mart.read("quarantine/loan_ledger").select("line_text", "rejection")
    assert_same_rows(
        quarantine_df.collect(),
        [(texts[3], "unclosed quote"), (texts[4], "surplus fields")],
    )

    write_source(
        tmp_path, CSV_LINES, [*lines[:2], {**lines[3], "line_text": '7,"also cut off'}]
    )
    for _ in range(2):
        assert ledger_csv_ingest(spark, str(tmp_path), mart.root).count() == 1
    assert (
        mart.read("bronze/loan_ledger").count(),
        mart.read("quarantine/loan_ledger").count(),
    ) == (2, 3)


def test_predictions_export_is_idempotent(spark, odd_dir, tmp_path):
    first_export = gold_predictions_export(spark, odd_dir, str(tmp_path)).collect()
    assert_same_rows(
        gold_predictions_export(spark, odd_dir, str(tmp_path)).collect(),
        first_export,
        tolerance=0,
    )


def test_csv_export_round_trips_edge_case_strings(spark, tmp_path):
    texts = [
        " padded ",
        'a, "b"',
        "two\nlines",
        "two\r\nlines",
        "two\rlines",
        "back\\slash",
        "",
        None,
        "NA",
    ]
    mart = Datamart.at(spark, str(tmp_path))
    df = mart.write(
        datamart.SILVER,
        create_local_dataframe(
            spark, enumerate(texts), "loan_id int, occupation string"
        ),
    )
    assert_same_rows(mart.write_csv("copy", df).collect(), enumerate(texts))

    cli.main(["export", "--root", mart.root])
    buffers = (
        StringIO(path.read_bytes().decode(), newline="")
        for path in tmp_path.glob("export/**/*.csv")
    )
    exported_rows = [row for buffer in buffers for row in csv.DictReader(buffer)]
    assert sorted(row["occupation"] for row in exported_rows) == sorted(
        text or "" for text in texts
    )


@pytest.mark.parametrize("gap", ["", "\n  "], ids=["one line", "indented"])
def test_read_metadata_parses_single_line_and_multiline_json(spark, tmp_path, gap):
    mart = Datamart.at(spark, str(tmp_path))
    mart.write_text(
        datamart.MODEL_METADATA,
        f'{{{gap}"roc_auc": 0.75,{gap}"best_model": "random_forest"}}',
    )
    assert mart.read_metadata().collect() == [("random_forest", None, 0.75)]


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert all(
        str(tmp_path) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_table_scope_deletes_only_tables_created_in_scope(spark):
    with TableScope() as scope:
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
    unscoped_df = materialize(scoped_df)
    scope.discard()
    assert (
        not any(files.exists(spark, path) for path in scoped_df.inputFiles())
        and unscoped_df.count() == 3
    )


def test_cluster_without_checkpoint_dir_falls_back_to_datamart_root(
    spark, tmp_path, monkeypatch, settings
):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": "",
        }
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    Datamart.at(spark, str(tmp_path))
    assert all(
        f"{tmp_path}/scratch/" in path
        for path in materialize(spark.range(3)).inputFiles()
    )


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(spark, str(tmp_path / "table"), ["loan_id"], compact_after=3)

    @pytest.fixture
    def rows(self, spark):
        return lambda values_by_id: create_local_dataframe(
            spark, values_by_id.items(), "loan_id int, value string"
        )

    def test_read_returns_latest_row_per_key_before_and_after_compaction(
        self, table, rows, tmp_path
    ):
        expected = {}
        for updates in (
            {1: "a", 2: "a"},
            {2: "b", 3: "b"},
            {2: "c"},
            {2: None},
            {},
            {1: "c"},
        ):
            table.upsert(rows(updates))
            expected |= updates
            assert sorted(table.read().collect()) == sorted(expected.items())
        assert len(list((tmp_path / "table").glob("0*"))) == 6 + 1

    def test_read_and_compaction_process_only_changed_bucket(self, table, rows):
        table.upsert(rows({key: str(key * key) for key in range(100_000)}))
        for value in "abc":
            table.upsert(rows({7: value}))
        pruned_df = table.read(near=rows({7: None}))
        assert pruned_df.count() < 100_000 / 10 and pruned_df.filter(
            "loan_id = 7"
        ).collect() == [(7, "c")]
        _, compacted_dir = table.live_folders()
        assert (
            table.spark.read.parquet(compacted_dir).count() == 1
            and table.read().count() == 100_000
        )

    def test_read_tolerates_empty_or_stale_latest_version_pointer(self, table, rows):
        for value in "ab":
            table.upsert(rows({1: value}))
        for pointer in ("", "1"):
            files.write_text(table.spark, f"{table.path}/_latest", pointer)
            assert table.read().collect() == [(1, "b")]

    def test_failed_upsert_leaves_table_unchanged(self, table, rows, monkeypatch):
        table.upsert(rows({1: "a"}))
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(files, "commit", stop)
            table.upsert(rows({1: "lost", 2: "lost"}))
        assert table.read().collect() == [(1, "a")]
        table.upsert(rows({1: "b"}))
        assert table.read().collect() == [(1, "b")]

    def test_upsert_rejects_schema_mismatch(self, table, rows):
        table.upsert(rows({1: "a"}))
        with pytest.raises(ValueError, match="columns differ"):
            table.upsert(rows({2: "b"}).selectExpr("*", "1 AS added"))

    def test_read_snapshot_is_isolated_from_later_overwrite(self, table, rows):
        table.upsert(rows({1: "a"}))
        snapshot_df = table.read()
        table.overwrite(rows({2: "b"}))
        assert (snapshot_df.collect(), table.read().collect()) == (
            [(1, "a")],
            [(2, "b")],
        )
