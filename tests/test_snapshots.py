from datetime import date
from functools import partial

import pytest

from lendwatch.columns import LABEL, LOAN_KEY
from lendwatch.operators.features import build_training_table
from lendwatch.operators.labels import label_loans
from lendwatch.operators.snapshots import asof_join, bulk_asof_join
from lendwatch.sources.schemas import APPLICATIONS, CUSTOMER_FEEDS, LEDGER
from lendwatch.sources.scratch import create_local_dataframe
from lendwatch.sources.tables import read_customer_feeds, read_source
from tests.support import as_arrow, assert_same_rows, read_rows

JOINS = {
    "timeline": asof_join,
    "no busy customer": bulk_asof_join,
    "pooled account busy": partial(bulk_asof_join, busy_rows=200),
    "everyone busy": partial(bulk_asof_join, busy_rows=1),
}
parametrize_joins = pytest.mark.parametrize("join", JOINS.values(), ids=JOINS)

LOAN = {
    "loan_id": 1,
    "customer_id": 7,
    "loan_start_date": date(2025, 3, 1),
    "loan_amt": 100.0,
    "tenure": 6,
}


def make_ledger(spark, rows):
    return spark.createDataFrame(
        as_arrow(LEDGER, ({**LOAN, "row_seq": i, **row} for i, row in enumerate(rows)))
    )


@parametrize_joins
def test_asof_join_selects_entire_latest_snapshot_on_or_before_date(spark, join):
    start_dates = [
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 1, 15),
        date(2025, 2, 2),
        None,
    ]
    loans_df = create_local_dataframe(
        spark,
        [(7, day) for day in start_dates],
        "customer_id bigint, loan_start_date date",
    )
    feed_df = create_local_dataframe(
        spark,
        [
            (7, date(2025, 1, 1), 5, 1),
            (7, date(2025, 1, 1), 4, 9),
            (7, date(2025, 2, 1), 3, None),
            (7, None, 6, 8),
        ],
        "customer_id bigint, snapshot_date date, row_seq bigint, x int",
    )
    # Map columns are not orderable, so this also verifies that the join orders only by date and row_seq.
    feed_df = feed_df.selectExpr("*", "map('source', 'branch') AS tags")
    values_by_date = dict(
        join(loans_df, {"feed": feed_df}).select("loan_start_date", "feed.x").collect()
    )
    assert [values_by_date[day] for day in start_dates] == [None, 1, 1, None, None]


@parametrize_joins
def test_asof_join_matches_brute_force_search(spark, odd_dir, join):
    feeds = [read_rows(odd_dir, source) for source in CUSTOMER_FEEDS.values()]

    def find_asof_row_seq(row, feed):
        if row["customer_id"] is None or row["loan_start_date"] is None:
            return None
        candidates = [
            (snapshot["snapshot_date"], snapshot["row_seq"])
            for snapshot in feed
            if snapshot["customer_id"] == row["customer_id"]
            and (snapshot["snapshot_date"] or date.max) <= row["loan_start_date"]
        ]
        return max(candidates)[1] if candidates else None

    expected = [
        (row["row_seq"], *(find_asof_row_seq(row, feed) for feed in feeds))
        for row in read_rows(odd_dir, APPLICATIONS)
    ]
    joined_df = join(
        read_source(spark, odd_dir, APPLICATIONS), read_customer_feeds(spark, odd_dir)
    )
    assert_same_rows(
        joined_df.select(
            "row_seq", *(f"{feed}.row_seq" for feed in CUSTOMER_FEEDS)
        ).collect(),
        expected,
    )


def test_labels_and_final_balances(spark):
    ledger_df = make_ledger(
        spark,
        [
            {
                "loan_id": 1,
                "overdue_amt": 0.0,
                "balance": 40.0,
                "snapshot_date": date(2025, 5, 1),
            },
            {
                "loan_id": 1,
                "overdue_amt": -2.0,
                "balance": 90.0,
                "snapshot_date": date(2025, 4, 1),
            },
            {"loan_id": 1, "balance": float("nan"), "snapshot_date": date(2025, 6, 1)},
            {"loan_id": 1, "balance": 7.0},
            {"loan_id": 2, "overdue_amt": 5.0},
            {"loan_id": 2, "overdue_amt": 0.0},
            {"loan_id": 3, "overdue_amt": float("nan")},
            {"loan_id": 4, "overdue_amt": 9.0, "tenure": None},
        ],
    )
    labels_df = label_loans(ledger_df).select(
        "loan_id", "max_overdue_amt", "final_balance", LABEL
    )
    assert_same_rows(
        labels_df.collect(), [(1, 0.0, 40.0, 0), (2, 5.0, None, 1), (3, None, None, 0)]
    )


def test_training_table_keeps_extra_columns_and_drops_pii(spark):
    key_schema = "customer_id bigint, snapshot_date date, row_seq bigint"
    key_values = (7, date(2025, 1, 1), 1)
    feeds = {
        "financials": create_local_dataframe(
            spark,
            [(*key_values, "north", 99)],
            f"{key_schema}, region string, tenure int",
        ),
        # The name and SSN are synthetic test data.
        "attributes": create_local_dataframe(
            spark,
            [(*key_values, "south", "A. Body", "000-00-0000")],
            f"{key_schema}, region string, Name string, SSN string",
        ),
        "clickstream": create_local_dataframe(
            spark,
            [(*key_values, "west", True)],
            f"{key_schema}, region string, `on mobile` boolean",
        ),
    }
    row = build_training_table(make_ledger(spark, [{}]), feeds).first().asDict()
    extra_columns = {
        "region": "north",
        "tenure_fin": 99,
        "region_attr": "south",
        "region_click": "west",
        "on mobile": True,
    }
    assert row == {**LOAN, LABEL: 0, **extra_columns}
    assert list(row) == [*LOAN_KEY, LABEL, *extra_columns]
