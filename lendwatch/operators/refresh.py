"""Incremental merges that apply a new batch to stored tables, rewriting only the affected rows.

Every merge is idempotent and independent of batch order: the result equals a full rebuild from all
batches. The first batch creates the table.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    greatest,
    isnotnull,
    last_day,
    lit,
    struct,
    when,
)

from lendwatch.columns import LABEL, LOAN_KEY, MONTH, SCORE
from lendwatch.functions.values import (
    binary_label,
    finite_or_null,
    indicator,
    format_month,
    month_start,
)
from lendwatch.operators.features import clean_feeds, clean_snapshots
from lendwatch.operators.labels import combine_labels, is_overdue, label_loans
from lendwatch.operators.lookup import Lookup
from lendwatch.operators.monitoring import (
    COHORT,
    assign_cohorts,
    build_monitoring_table,
)
from lendwatch.operators.reshape import union_by_name
from lendwatch.operators.snapshots import (
    CUSTOMER,
    MAX_BROADCAST_CUSTOMERS,
    bulk_asof_join,
    keep_latest,
    get_latest_per_customer,
    semi_join_feeds,
    pack_snapshot,
    usable,
    validity_intervals,
)
from lendwatch.policy import DEFAULT_POLICY, Policy
from lendwatch.session import run_concurrently
from lendwatch.sources.keyed_table import KeyedTable
from lendwatch.sources.schemas import SNAPSHOT_KEY
from lendwatch.sources.scratch import materialize

# Sources of a loan's outcome, in ascending order of precedence.
_OUTCOME_SOURCES = ["none", "reported", "ledger"]


def merge_labels(labels: KeyedTable, ledger_delivery: DataFrame) -> None:
    """Merge ledger rows into a table of each loan's maximum overdue amount and label."""
    labels.merge(
        label_loans(ledger_delivery).select(*LOAN_KEY, "max_overdue_amt", LABEL),
        combine_labels,
    )


def merge_current_features(
    features: KeyedTable, delivery: Mapping[str, DataFrame]
) -> None:
    """Merge snapshots into a table of each customer's latest snapshot per feed."""
    features.merge(get_latest_per_customer(clean_feeds(delivery)), keep_latest)


def merge_history(history: KeyedTable, delivery: DataFrame) -> None:
    """Merge snapshots into the history table, recomputing validity intervals for the affected customers."""
    history.merge(
        usable(clean_snapshots(delivery)), validity_intervals, scope=[CUSTOMER]
    )


def build_daily_snapshots(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per customer and day, with each feed's latest cleaned snapshot of that day as a struct."""
    return keep_latest(_union_packed_snapshots(feeds), SNAPSHOT_KEY)


def _union_packed_snapshots(feeds: Mapping[str, DataFrame]) -> DataFrame:
    cleaned = clean_feeds(feeds).items()
    return union_by_name(
        usable(feed).select(*SNAPSHOT_KEY, pack_snapshot(feed).alias(name))
        for name, feed in cleaned
    )


def get_feeds_for_customers(
    df: DataFrame, snapshots: KeyedTable
) -> dict[str, DataFrame]:
    """Read the feeds from a ``build_daily_snapshots`` table, pruning the read by the customers in ``df``.

    Like the raw feeds, these may contain several snapshots per day, and an as-of join picks the latest.
    Deduplicating them up front would reshuffle the whole table once per feed.
    """
    (stored,) = semi_join_feeds(
        df, {"stored": snapshots.read_with_replaced(near=df)}
    ).values()
    feed_names = stored.drop(*SNAPSHOT_KEY).columns
    return {
        name: stored.filter(isnotnull(name)).select(CUSTOMER, f"{name}.*")
        for name in feed_names
    }


def loan_state_struct(feed_names: Iterable[str]) -> Column:
    """Build a change-detection struct from a loan's label and the ``row_seq`` matched in each feed."""
    return struct(
        LABEL, *(col(f"{name}.row_seq").alias(f"{name}_seq") for name in feed_names)
    )


def merge_silver(
    silver: KeyedTable,
    snapshots: KeyedTable,
    ledger_delivery: DataFrame,
    feed_delivery: Mapping[str, DataFrame],
) -> DataFrame:
    """Merge a batch into a training table that stores each feed's matched snapshot as a struct.

    Earlier batches are not reread. A new loan may match an old snapshot, so ``snapshots`` stores them by
    customer. Both tables are pruned to the buckets of the batch's customers, and only loans starting on or
    after the customer's earliest date in the batch are rejoined. Returns the current state of those loans,
    changed or not; ``unpack_features`` converts them to model input.
    """

    def merge_snapshots() -> None:
        snapshots.merge(
            _union_packed_snapshots(feed_delivery),
            lambda df: keep_latest(df, SNAPSHOT_KEY),
        )

    labels = label_loans(ledger_delivery).select(*LOAN_KEY, LABEL)
    incoming_loans, _ = run_concurrently(
        silver.spark, [lambda: materialize(labels), merge_snapshots]
    )
    if not silver.exists():
        silver.overwrite(bulk_asof_join(incoming_loans, clean_feeds(feed_delivery)))
        return silver.read()

    batch_dates = [
        usable(feed).select(*SNAPSHOT_KEY) for feed in feed_delivery.values()
    ]
    batch_dates.append(
        incoming_loans.select(CUSTOMER, col("loan_start_date").alias("snapshot_date"))
    )
    min_dates = materialize(
        union_by_name(batch_dates)
        .groupBy(CUSTOMER)
        .agg(F.min("snapshot_date").alias("_since"))
    )
    state = loan_state_struct(feed_delivery)
    stored_loans = (
        Lookup(min_dates, [CUSTOMER], MAX_BROADCAST_CUSTOMERS)
        .attach(silver.read(near=min_dates))
        .filter(col("loan_start_date") >= col("_since"))
        .select(*LOAN_KEY, LABEL, state.alias("_stored"))
    )
    grouped_loans = union_by_name([stored_loans, incoming_loans]).groupBy(*LOAN_KEY)
    loans = materialize(
        grouped_loans.agg(F.max(LABEL).alias(LABEL), F.max("_stored").alias("_stored"))
    )
    matched = materialize(
        bulk_asof_join(loans, get_feeds_for_customers(loans, snapshots))
    )
    silver.upsert(matched.filter(~state.eqNullSafe(col("_stored"))).drop("_stored"))
    return matched.drop("_stored")


def merge_predictions(predictions: KeyedTable, score_delivery: DataFrame) -> None:
    """Merge scores, keeping each loan's latest finite score, its ``scored_at`` and its maximum reported outcome.

    Outcomes sourced from the ledger are preserved.
    """

    def deduplicate_predictions(df: DataFrame) -> DataFrame:
        precedence = array_position(lit(_OUTCOME_SOURCES), col("outcome_source"))
        loans = df.groupBy("loan_id").agg(
            F.max(
                when(finite_or_null(SCORE).isNotNull(), struct("scored_at", SCORE))
            ).alias("score"),
            F.max(struct(precedence, LABEL, "outcome_source")).alias("outcome"),
        )
        return loans.select(
            "loan_id", "score.*", f"outcome.{LABEL}", "outcome.outcome_source"
        )

    label = binary_label(LABEL)
    source = when(label.isNull(), "none").otherwise("reported").alias("outcome_source")
    predictions.merge(
        score_delivery.select(
            "loan_id", SCORE, label.alias(LABEL), source, "scored_at"
        ),
        deduplicate_predictions,
    )


def merge_outcomes(predictions: KeyedTable, ledger_delivery: DataFrame) -> None:
    """Update stored predictions with ledger outcomes, which take precedence over reported outcomes."""
    outcomes = materialize(
        ledger_delivery.groupBy("loan_id").agg(
            F.max(indicator(is_overdue())).alias("_overdue")
        )
    )
    stored_ledger_outcome = when(col("outcome_source") == "ledger", col(LABEL))
    outcome = greatest("_overdue", stored_ledger_outcome)
    predictions.upsert(
        predictions.read(near=outcomes)
        .join(outcomes, "loan_id")
        .filter(~outcome.eqNullSafe(stored_ledger_outcome))
        .withColumns({LABEL: outcome, "outcome_source": lit("ledger")})
        .drop("_overdue")
    )


def merge_monitoring(
    monitoring: KeyedTable,
    delivery: DataFrame,
    scores: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Recompute and upsert the months affected by a batch of scores, and return the refreshed rows.

    ``scores`` must contain all scores, including ``delivery``. New rows in the baseline month affect every
    month. Otherwise the affected months and the baseline are pushed down to the scan as date ranges.
    """
    months = {
        row[COHORT]
        for row in assign_cohorts(delivery).select(COHORT).distinct().collect()
    }
    (baseline,) = scores.agg(month_start(F.min("loan_start_date"))).first()
    if baseline is None or baseline in months:
        refreshed = build_monitoring_table(scores, policy=policy)
    else:
        refreshed = build_monitoring_table(
            scores.filter(started_in_months({baseline, *months})), policy=policy
        )
        refreshed = refreshed.filter(col(MONTH) != format_month(lit(baseline)))
    refreshed = materialize(refreshed)
    monitoring.upsert(refreshed)
    return refreshed


def started_in_months(months: set[date]) -> Column:
    """Build a predicate for loans that started in any of ``months``, given as month start dates.

    Consecutive months are merged into a single date range.
    """
    consecutive_groups = groupby(
        enumerate(sorted(months)),
        key=lambda entry: entry[1].year * 12 + entry[1].month - entry[0],
    )
    spans = ([month for _, month in group] for _, group in consecutive_groups)
    return reduce(
        or_,
        (
            col("loan_start_date").between(span[0], last_day(lit(span[-1])))
            for span in spans
        ),
    )
