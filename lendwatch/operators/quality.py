"""Data quality profiles of raw, silver and prediction tables, and audits of the point-in-time features."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_distinct,
    count_if,
    datediff,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from lendwatch.columns import LABEL, MONTH, SCORE
from lendwatch.functions.values import (
    binary_label,
    is_true,
    format_month,
    month_start,
    null_to_zero,
)
from lendwatch.operators.ordering import coalesce_for_sketch
from lendwatch.operators.snapshots import CUSTOMER, bulk_asof_join
from lendwatch.sources.scratch import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def missing_cells(df: DataFrame) -> dict[str, Column]:
    """Return a null-or-NaN predicate for each column."""
    return {
        name: (
            isnull(name) | isnan(name)
            if sql_type in ("double", "float")
            else isnull(name)
        )
        for name, sql_type in df.dtypes
    }


def check_feed_quality(feed_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row counting total rows, rows with an incomplete key, and duplicates from retried loads."""
    is_missing_key = reduce(or_, missing_cells(feed_df.select(*key_cols)).values())
    return feed_df.agg(
        F.count("*").alias("row_count"),
        count_if(is_missing_key).alias("keyless_rows"),
        (F.count("*") - count_distinct("row_seq")).alias("repeated_rows"),
    )


def check_prediction_quality(predictions_df: DataFrame) -> DataFrame:
    """Return one row counting total rows, distinct loans, and rows without a valid probability, label or date."""
    label = binary_label(LABEL) if LABEL in predictions_df.columns else lit(None)
    return predictions_df.agg(
        F.count("*").alias("prediction_rows"),
        count_distinct("loan_id").alias("distinct_loans"),
        count_if(~is_true(col(SCORE).between(0, 1))).alias("invalid_scores"),
        count_if(label.isNull()).alias("unlabelled_rows"),
        count_if(isnull("loan_start_date")).alias("undated_rows"),
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, missing value count and table-level totals, in one pass."""
    missing_counts = array(
        *(count_if(is_missing) for is_missing in missing_cells(df).values())
    )
    total_missing = aggregate(
        "missing", lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    return (
        df.agg(F.count("*").alias("row_count"), missing_counts.alias("missing"))
        .select("*", posexplode(lit(df.columns)).alias("index", "column_name"))
        .select(
            "column_name",
            (col("index") + 1).alias("column_position"),
            get("missing", "index").alias("missing_cells"),
            "row_count",
            size("missing").alias("column_count"),
            total_missing.alias("total_missing"),
        )
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact non-null count and HyperLogLog distinct count estimate in one pass."""

    def build_column_stats(name: str) -> Column:
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _SKETCH_BITS)
        return struct(
            lit(name).alias("column_name"),
            F.count(name).alias("present_values"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    return (
        coalesce_for_sketch(df)
        .agg(array(*map(build_column_stats, columns)).alias("columns"))
        .select(inline("columns"))
    )


def feature_coverage(loans_df: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the number of loans with a matching snapshot, and the snapshot age, per origination month and feed.

    ``future_only_loans`` counts loans whose customer has snapshots only after the loan start date.
    """
    snapshot_dates = {
        name: feed_df.select(CUSTOMER, "snapshot_date", "row_seq")
        for name, feed_df in feeds.items()
    }
    # A second as-of join treats every snapshot as always visible, to check whether the customer is in the feed at all.
    all_time_feeds = {
        f"{name}_ever": feed_df for name, feed_df in snapshot_dates.items()
    }
    loan_counts_df = materialize(
        loans_df.groupBy(CUSTOMER, "loan_start_date").agg(F.count("*").alias("loans"))
    )
    feed_matches = array(
        *(
            struct(
                lit(name).alias("source_name"),
                datediff("loan_start_date", f"{name}.snapshot_date").alias("age"),
                isnotnull(f"{name}_ever").alias("known"),
            )
            for name in feeds
        )
    )
    loan_count, age = col("loans"), col("age")
    matched_count = null_to_zero(F.sum(when(age.isNotNull(), loan_count)))
    return (
        bulk_asof_join(
            loan_counts_df,
            snapshot_dates | all_time_feeds,
            visible_from=dict.fromkeys(all_time_feeds, lit("0001-01-01").cast("date")),
        )
        .select(
            month_start("loan_start_date").alias(MONTH), "loans", inline(feed_matches)
        )
        .groupBy(MONTH, "source_name")
        .agg(
            F.sum(loan_count).alias("loans"),
            matched_count.alias("matched_loans"),
            null_to_zero(F.sum(when(age.isNull() & col("known"), loan_count))).alias(
                "future_only_loans"
            ),
            try_divide(F.sum(age * loan_count), matched_count).alias("avg_age_days"),
            F.max(age).alias("max_age_days"),
        )
        .withColumn(MONTH, format_month(MONTH))
    )


def find_late_arriving_features(
    loans_df: DataFrame, feeds: Mapping[str, DataFrame]
) -> DataFrame:
    """Find, per loan and feed, snapshots that match by date but were loaded after the loan start date.

    ``known_seq`` identifies the snapshot actually available at the time. It comes from a second as-of join in
    which a snapshot is not visible before its load date. Both joins for all feeds share one shuffle.
    """
    load_dates = {
        name: feed_df.select(
            CUSTOMER,
            "snapshot_date",
            "row_seq",
            to_date("loaded_at").alias("loaded_on"),
        )
        for name, feed_df in feeds.items()
    }
    as_loaded_feeds = {f"{name}_known": feed_df for name, feed_df in load_dates.items()}
    visible_from = dict.fromkeys(
        as_loaded_feeds, greatest("snapshot_date", "loaded_on")
    )
    feed_matches = array(
        *(
            struct(
                lit(name).alias("source_name"),
                col(f"{name}.row_seq").alias("used_seq"),
                datediff(f"{name}.loaded_on", "loan_start_date").alias("days_late"),
                col(f"{name}_known.row_seq").alias("known_seq"),
            )
            for name in feeds
        )
    )
    return (
        bulk_asof_join(
            materialize(loans_df),
            load_dates | as_loaded_feeds,
            visible_from=visible_from,
        )
        .select(*loans_df.columns, inline(feed_matches))
        .filter(col("days_late") > 0)
    )
