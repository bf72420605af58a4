"""Default labels from the repayment ledger. A loan has defaulted if it was ever in arrears."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnan,
    lit,
    sequence,
    struct,
    when,
)

from lendwatch.columns import LABEL, LOAN_KEY, MONTH
from lendwatch.functions.values import (
    calendar_months_between,
    indicator,
    is_true,
    format_month,
    month_start,
    nan_to_null,
)
from lendwatch.operators.lookup import Lookup


def has_loan_key() -> Column:
    """Check that none of a ledger row's loan key columns is null or NaN."""
    is_complete = ~isnan("loan_amt")
    for name in LOAN_KEY:
        is_complete &= col(name).isNotNull()
    return is_complete


def is_overdue() -> Column:
    return (col("overdue_amt") > 0) & ~isnan("overdue_amt")


def label_loans(ledger_df: DataFrame) -> DataFrame:
    """Return one row per loan with its maximum overdue amount, first overdue date, final balance and label.

    Any arrears count as a default, even if cured later. The final balance is the latest non-missing
    balance, with null dates sorted first. The result is independent of duplicates and row order, so this
    also works on a stream. Spark prunes any aggregates the caller does not select.
    """
    balance = nan_to_null("balance")
    dated_balance = when(
        balance.isNotNull(), struct("snapshot_date", "row_seq", "balance")
    )
    loans_df = (
        ledger_df.filter(has_loan_key())
        .groupBy(*LOAN_KEY)
        .agg(
            F.max(nan_to_null("overdue_amt")).alias("max_overdue_amt"),
            F.min(when(is_overdue(), col("snapshot_date"))).alias("first_overdue_date"),
            F.max(dated_balance)["balance"].alias("final_balance"),
        )
    )
    return loans_df.withColumn(LABEL, indicator(col("max_overdue_amt") > 0))


def distinct_loans(ledger_df: DataFrame) -> DataFrame:
    return ledger_df.filter(has_loan_key()).select(*LOAN_KEY).distinct()


def combine_labels(labels: DataFrame) -> DataFrame:
    """Merge labels from multiple batches into one row per loan."""
    return labels.groupBy(*LOAN_KEY).agg(
        *(F.max(name).alias(name) for name in ("max_overdue_amt", LABEL))
    )


def find_invalid_loan_keys(ledger_df: DataFrame) -> DataFrame:
    """Find loan IDs that labelling drops, splits or mislabels due to missing or inconsistent key columns."""
    has_key = col("keyed")
    overdue = col("overdue")
    # Duplicates are identical in every column, so distinct() is enough to deduplicate.
    deduplicated_df = (
        ledger_df.filter(col("loan_id").isNotNull())
        .select("row_seq", *LOAN_KEY, is_true(is_overdue()).alias("overdue"))
        .distinct()
    )
    key_stats_df = (
        deduplicated_df.groupBy(*LOAN_KEY)
        .agg(count("*").alias("rows"), bool_or(overdue).alias("overdue"))
        .withColumn("keyed", has_loan_key())
    )
    return (
        key_stats_df.groupBy("loan_id")
        .agg(
            F.sum("rows").alias("ledger_rows"),
            F.sum(when(has_key, 0).otherwise(col("rows"))).alias("keyless_rows"),
            count_if(has_key).alias("term_sets"),
            (bool_or(overdue & ~has_key) & ~bool_or(overdue & has_key)).alias(
                "lost_default"
            ),
        )
        .filter((col("keyless_rows") > 0) | (col("term_sets") != 1))
    )


def maturity_curves(ledger_df: DataFrame) -> DataFrame:
    """Compute the cumulative default rate by origination month and loan age, up to the ledger's last month."""
    age_at_default = calendar_months_between("loan_start_date", "first_overdue_date")
    cohorts_df = (
        label_loans(ledger_df)
        .groupBy(
            month_start("loan_start_date").alias("cohort"), age_at_default.alias("age")
        )
        .agg(count("*").alias("loans"))
        .groupBy("cohort")
        .agg(
            F.sum("loans").alias("loans"),
            collect_list(struct("age", "loans")).alias("by_age"),
        )
    )
    ledger_end = Lookup(ledger_df.agg(F.max("snapshot_date").alias("ledger_end")))
    months_observed = calendar_months_between("cohort", "ledger_end")
    defaults_to_date = F.filter(
        "by_age", lambda entry: entry.age <= col("months_on_book")
    )
    cumulative_defaults = aggregate(
        defaults_to_date, lit(0).cast("bigint"), lambda acc, entry: acc + entry.loans
    )
    return (
        ledger_end.attach(cohorts_df)
        .withColumn(
            "months_on_book",
            explode(when(months_observed >= 0, sequence(lit(0), months_observed))),
        )
        .select(
            format_month("cohort").alias(MONTH),
            "months_on_book",
            "loans",
            cumulative_defaults.alias("defaulted_loans"),
            (cumulative_defaults / col("loans")).alias("default_rate"),
        )
    )
