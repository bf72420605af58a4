"""Schema definitions for the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from lendwatch.columns import LABEL, LOAN_KEY, SCORE

# Added to every feed at ingestion: the row's sequence number (higher is later) and its load timestamp.
LOADER_COLUMNS = ("row_seq", "loaded_at")

SNAPSHOT_KEY = ("customer_id", "snapshot_date")


@dataclass(frozen=True)
class Source:
    """An input table definition. Rows with an incomplete ``key`` are invalid; extra columns are allowed."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    also_required: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return self.key + self.also_required

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def delivered_columns(self) -> dict[str, str]:
        """The columns provided by the upstream source, excluding ingestion metadata."""
        return {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name not in LOADER_COLUMNS
        }

    @property
    def measured_columns(self) -> dict[str, str]:
        """The delivered columns with int widened to double, to preserve fractional counts such as 2.5."""
        return {
            name: "double" if sql_type == "int" else sql_type
            for name, sql_type in self.delivered_columns.items()
        }


def _build_feed_columns(**columns: str) -> dict[str, str]:
    return {"row_seq": "bigint", **columns, "loaded_at": "timestamp_ntz"}


def _build_customer_feed(name: str, **features: str) -> Source:
    columns = _build_feed_columns(
        customer_id="bigint", snapshot_date="date", **features
    )
    return Source(name, columns, SNAPSHOT_KEY, ("row_seq",))


_LOAN_COLUMNS = {
    "loan_id": "bigint",
    "customer_id": "bigint",
    "loan_start_date": "date",
}
_LOAN_TERMS_COLUMNS = {**_LOAN_COLUMNS, "loan_amt": "double", "tenure": "int"}
_OUTCOME_COLUMNS = {LABEL: "int", SCORE: "double"}

LEDGER = Source(
    "loan_ledger",
    _build_feed_columns(
        **_LOAN_TERMS_COLUMNS,
        snapshot_date="date",
        overdue_amt="double",
        balance="double",
    ),
    key=LOAN_KEY,
    also_required=("snapshot_date", "overdue_amt", "balance", "row_seq"),
)

APPLICATIONS = Source(
    "loan_applications",
    _build_feed_columns(**_LOAN_TERMS_COLUMNS),
    key=("loan_id",),
    also_required=(*LOAN_KEY[1:], "row_seq"),
)

FINANCIALS = _build_customer_feed(
    "customer_financials",
    annual_income="string",
    monthly_inhand_salary="double",
    num_bank_accounts="int",
    num_credit_card="int",
    interest_rate="double",
    num_of_loan="int",
    type_of_loan="string",
    delay_from_due_date="int",
    num_of_delayed_payment="int",
    changed_credit_limit="double",
    num_credit_inquiries="double",
    credit_mix="string",
    outstanding_debt="double",
    credit_utilization_ratio="double",
    credit_history_age="string",
    payment_of_min_amount="string",
    total_emi_per_month="double",
    amount_invested_monthly="double",
    payment_behaviour="string",
    monthly_balance="double",
)

ATTRIBUTES = _build_customer_feed(
    "customer_attributes",
    full_name="string",
    age="int",
    ssn="string",
    occupation="string",
)

CLICKSTREAM = _build_customer_feed(
    "customer_clickstream", **{f"fe_{index}": "double" for index in range(1, 21)}
)

CUSTOMER_FEEDS = {
    "financials": FINANCIALS,
    "attributes": ATTRIBUTES,
    "clickstream": CLICKSTREAM,
}
RAW_FEEDS = {"ledger": LEDGER, **CUSTOMER_FEEDS}

CSV_LINES = Source(
    "csv_lines",
    {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "line_text": "string",
    },
    key=("line_id",),
    also_required=("feed", "file_name", "line_text"),
)

LOAN_SCORES = Source(
    "loan_scores",
    {**_LOAN_COLUMNS, **_OUTCOME_COLUMNS, "scored_at": "timestamp_ntz"},
    key=("loan_id",),
    also_required=("customer_id", "loan_start_date", LABEL, SCORE),
)

ARCHIVED_SCORES = Source(
    "archived_scores",
    {"run_id": "string", **_LOAN_COLUMNS, **_OUTCOME_COLUMNS},
    key=("run_id", "loan_id"),
    also_required=("loan_start_date", LABEL, SCORE),
)

HOLDOUT_SCORES = Source(
    "holdout_scores",
    {
        "run_id": "string",
        "model_name": "string",
        "loan_id": "bigint",
        **_OUTCOME_COLUMNS,
    },
    key=("run_id", "model_name", "loan_id"),
    also_required=(LABEL, SCORE),
)

SOURCES = (
    *RAW_FEEDS.values(),
    APPLICATIONS,
    CSV_LINES,
    LOAN_SCORES,
    ARCHIVED_SCORES,
    HOLDOUT_SCORES,
)
