"""Tests for lossless raw CSV ingestion. All rows, names and numbers are synthetic, including malformed records."""

import csv
import gzip
import random
from datetime import date

import pytest

from lendwatch import cli
from lendwatch.plans.silver import silver_training_table
from lendwatch.sources import datamart
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import ATTRIBUTES
from lendwatch.sources.tables import InputConfig, read_source

LEDGER_HEADER = "loan_id,Customer_ID,loan_start_date,loan_amt,tenure,snapshot_date,overdue_amt,balance"
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "1",
}


def test_applies_declared_schema_and_infers_types_of_extra_columns(spark, tmp_path):
    (tmp_path / "customer_attributes.csv").write_text(
        "Customer_ID,snapshot_date,Age,Occupation,height.cm,pets\n"
        '7,2025-01-31,41.0,"Cook, ""chef""",180,2\n'
        "8,2025-02-30,old,N/A,NA,none\n"
    )
    df = (
        read_source(spark, str(tmp_path), ATTRIBUTES).orderBy("row_seq").drop("row_seq")
    )
    assert df.columns == [
        "customer_id",
        "snapshot_date",
        "age",
        "occupation",
        "height_cm",
        "pets",
    ]
    assert df.collect() == [
        ("7", date(2025, 1, 31), 41, 'Cook, "chef"', 180.0, "2"),
        ("8", *[None] * 4, "none"),
    ]


def test_row_seq_follows_line_order_across_files_and_splits(spark, tmp_path, settings):
    source_dir = tmp_path / "customer_attributes.csv"
    source_dir.mkdir()
    for name, ids in (("a 1.csv", range(500)), ("b.csv", range(500, 3000))):
        (source_dir / name).write_text(
            "customer_id,snapshot_date\n" + "".join(f"{i},2025-01-01\n" for i in ids)
        )
    settings(SMALL_SPLIT_SETTINGS)
    rows = (
        read_source(spark, str(tmp_path), ATTRIBUTES)
        .select("row_seq", "customer_id")
        .collect()
    )
    assert len({row.row_seq for row in rows}) == 3000
    assert [int(row.customer_id) for row in sorted(rows)] == list(range(3000))


def test_supports_non_numeric_ids(spark, tmp_path):
    tables = {
        "loan_ledger": [
            LEDGER_HEADER,
            "L-1,C-a,2025-03-01,100,6,2025-04-01,5,90",
            "L-2,C-b,2025-03-01,100,6,2025-04-01,0,80",
        ],
        "customer_financials": [
            "Customer_ID,snapshot_date,Annual_Income",
            "C-a,2025-01-01,1",
            "C-a,2025-01-01,2_",
        ],
        "customer_attributes": [
            "Customer_ID,snapshot_date,Name,Age",
            "C-b,2025-03-01,Nobody,30",
        ],
        "customer_clickstream": ["Customer_ID,snapshot_date,fe_1", "C-b,2025-03-02,9"],
    }
    for name, lines in tables.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    silver_df = silver_training_table(spark, str(tmp_path)).drop(
        "loan_start_date", "loan_amt", "tenure"
    )
    assert sorted(silver_df.collect()) == [
        ("L-1", "C-a", 1, 2.0, None, None),
        ("L-2", "C-b", 0, None, 30, None),
    ]


def test_loads_mixed_ids_decimals_and_booleans_and_quarantines_malformed_records(
    spark, tmp_path
):
    malformed_lines = [
        "2,2025-01-01,Doe, Jo,41,000-00-0000,Nurse,True",
        '3,2025-01-01,Al,50,000-00-0001,"Cut off,False',
    ]
    tables = {
        "loan_ledger": [
            LEDGER_HEADER,
            *(f"L-{n},{n},2025-03-01,100,6,2025-04-01,0,80" for n in range(100)),
            "777,C-7,2025-03-01,100,6,2025-04-01,5,80",
        ],
        "customer_financials": [
            "Customer_ID,snapshot_date,num_of_loan",
            "C-7,2025-01-01,2.5",
            "01,2025-01-01,9",
        ],
        "customer_attributes": [
            "Customer_ID,snapshot_date,Name,Age,SSN,Occupation,owns_home",
            "2,2024-01-01,Jo,40,000-00-0000,Cook,False",
            *malformed_lines,
            "4,2025-01-01,Bo,41.5,000-00-0002,Clerk,True",
            'C-7,2025-01-01,Cy,30,000-00-0003,"Head\nof\nSales",',
        ],
        "customer_clickstream": ["Customer_ID,snapshot_date,fe_1"],
    }
    cli_args = ["silver", "--data", str(tmp_path), "--root", str(tmp_path / "mart")]
    for index, (name, lines) in enumerate(tables.items()):
        (tmp_path / f"{index}.csv").write_text("\n".join(lines))
        cli_args += ["--source", name, str(tmp_path / f"{index}.csv")]
    cli.main(cli_args)

    mart = Datamart.at(spark, str(tmp_path / "mart"))
    features_by_loan = {
        row.loan_id: row[6:] for row in mart.read(datamart.SILVER).collect()
    }
    assert len(features_by_loan) == 101
    assert {
        loan_id: features
        for loan_id, features in features_by_loan.items()
        if any(features)
    } == {
        "L-2": (None, 40, "Cook", 0, None),
        "L-4": (None, 41.5, "Clerk", 1, None),
        "777": (2.5, 30, "Head\nof\nSales", None, None),
    }
    quarantine_df = mart.read(datamart.FILE_QUARANTINE).select(
        "source_name", "line", "text", "rejection"
    )
    assert sorted(quarantine_df.collect()) == [
        ("customer_attributes", 3, malformed_lines[0], "surplus fields"),
        ("customer_attributes", 4, malformed_lines[1], "unclosed quote"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_quoted_fields_across_file_splits_and_unclosed_quotes(
    spark, tmp_path, settings, line_end
):
    rng = random.Random(3)
    tokens = ["a", "b c", ",", '"', "\n", "\n", "\r\n", "é"]
    records = [
        [str(n), *("".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in "ab")]
        for n in range(900)
    ]
    with open(
        tmp_path / "customer_attributes.csv", "w", newline="", encoding="utf-8-sig"
    ) as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(["customer_id", "occupation", "note", "snapshot_date"])
        for record in records:
            if rng.random() < 0.05:
                file.write(f'x,"never closed{line_end}')
            writer.writerow([*record, "2025-01-01"])
    settings(SMALL_SPLIT_SETTINGS)
    rows = read_source(spark, str(tmp_path), ATTRIBUTES).orderBy("row_seq").collect()
    assert [list(row[:3]) for row in rows] == records


def test_maps_columns_by_file_header_and_quarantines_id_type_mismatches(
    spark, tmp_path
):
    source_dir = tmp_path / "customer_attributes"
    source_dir.mkdir()
    (source_dir / "a.csv").write_text(
        "\ncustomer_id,snapshot_date,age\n1,2025-01-01,30\n\nC-2,2025-01-01,31\n"
    )
    (source_dir / "b.csv.gz").write_bytes(
        gzip.compress(b"Age,customer_id,age,,snapshot_date\n32,3,99\n")
    )
    inputs = InputConfig(
        str(tmp_path), id_type="bigint", quarantine=str(tmp_path / "rejected")
    )
    assert sorted(
        read_source(spark, inputs, ATTRIBUTES).select("customer_id", "age").collect()
    ) == [(1, 30), (3, 32)]
    quarantine_df = spark.read.parquet(inputs.quarantine).select(
        "line", "text", "rejection"
    )
    assert quarantine_df.collect() == [
        (5, "C-2,2025-01-01,31", "unreadable customer_id")
    ]
