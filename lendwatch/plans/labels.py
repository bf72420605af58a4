"""Jobs that read only the repayment ledger: labelling, label audits, the stratified split and class weights."""

from pyspark.sql import DataFrame, SparkSession

from lendwatch.columns import LABEL, LOAN_KEY
from lendwatch.models.candidates import ClassBalance
from lendwatch.models.split import with_split
from lendwatch.operators.labels import (
    find_invalid_loan_keys,
    label_loans,
    maturity_curves,
)
from lendwatch.sources.schemas import LEDGER
from lendwatch.sources.scratch import create_local_dataframe, materialize
from lendwatch.sources.tables import read_source


def loan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per loan with its maximum overdue amount, final balance and default label."""
    labels = label_loans(read_source(spark, data_dir, LEDGER))
    return labels.select(*LOAN_KEY, "max_overdue_amt", "final_balance", LABEL)


def ledger_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans that labelling would silently drop, split or mislabel due to missing or inconsistent key values."""
    return find_invalid_loan_keys(read_source(spark, data_dir, LEDGER))


def label_maturity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative default rates by origination month and loan age; recent cohorts have immature labels."""
    return maturity_curves(read_source(spark, data_dir, LEDGER))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign loans to a deterministic 75/25 stratified split that preserves class proportions exactly."""
    return with_split(
        materialize(loan_labels(spark, data_dir).select(*LOAN_KEY, LABEL))
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count and training weights for each non-empty class."""
    balance = ClassBalance.of(loan_labels(spark, data_dir))
    class_counts = create_local_dataframe(
        spark,
        [(0, balance.repaid), (1, balance.defaulted)],
        f"{LABEL} int, loans bigint",
    )
    return class_counts.filter("loans > 0").withColumns(balance.weights())
