"""Point-in-time lookups in feeds of dated customer snapshots.

In this module, the *latest* snapshot is the one with the greatest ``snapshot_date``, with ties broken by
the greatest ``row_seq``. It is selected as a whole: its nulls are never filled from older snapshots.
Snapshots with a null customer or date are ignored.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_max,
    asc_nulls_first,
    asc_nulls_last,
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from lendwatch.functions.values import is_true
from lendwatch.operators.ordering import cumulative_window
from lendwatch.operators.reshape import union_by_name
from lendwatch.sources.scratch import materialize

CUSTOMER = "customer_id"
RECENCY_COLUMNS = ("snapshot_date", "row_seq")

_NUM_SALTS = 128

# Approximate row count at which a customer is a skewed key, too large to sort in one task.
SKEWED_CUSTOMER_ROWS = 50_000
_SKEW_SAMPLE_ROWS = 500
_CUSTOMER_BUCKETS = 1 << 22

MAX_BROADCAST_CUSTOMERS = 1_000_000

# Bloom filter size: one bit per hash bucket, 8 MB in total.
_BLOOM_FILTER_BITS = 1 << 26


def usable(feed: DataFrame) -> DataFrame:
    return feed.filter(col(CUSTOMER).isNotNull() & col("snapshot_date").isNotNull())


def pack_snapshot(feed: DataFrame) -> Column:
    """Pack a snapshot into a single struct, with ``RECENCY_COLUMNS`` as the leading fields."""
    return struct(
        *RECENCY_COLUMNS,
        *(name for name in feed.columns if name not in (CUSTOMER, *RECENCY_COLUMNS)),
    )


def latest_snapshot(name: str) -> Column:
    """Aggregate a column of packed snapshots to the latest one, or null if there is none."""
    return max_by(name, struct(*(col(name)[field] for field in RECENCY_COLUMNS)))


def asof_join(
    rows: DataFrame,
    feeds: Mapping[str, DataFrame],
    day: str = "loan_start_date",
    visible_from: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join each row to its customer's latest snapshot on or before ``day``, adding one struct per feed.

    Each struct is named after its feed and is null if there is no match; the row count is preserved. ``rows``
    is evaluated twice and must be deterministic.
    ``visible_from`` optionally overrides ``snapshot_date`` as the date a feed's snapshots become visible.

    Map-side aggregation first reduces the feeds to one timeline row per customer and day, and ``rows`` to
    one lookup key per customer, day and salt. The forward-fill window is therefore bounded by the number of
    dates, even for a pooled account with a third of all rows. The input rows bypass the window and are
    equi-joined to its results, where salting spreads out even a single skewed day.
    """
    visible_from = visible_from or {}
    salted = rows.withColumn("_salt", pmod(xxhash64(*rows.columns), _NUM_SALTS))
    lookup_keys = salted.select(CUSTOMER, col(day).alias("_day"), "_salt")
    matches = (
        union_by_name([lookup_keys, *_offered(feeds, visible_from)])
        .groupBy(CUSTOMER, "_day", "_salt")
        .agg(*(latest_snapshot(name).alias(name) for name in feeds))
        .withColumns(
            _forward_fill_columns(
                feeds,
                visible_from,
                cumulative_window([CUSTOMER], ["_day", asc_nulls_first("_salt")]),
            )
        )
        .filter(isnotnull("_salt"))
        .withColumnRenamed("_day", day)
    )
    return salted.join(matches, [CUSTOMER, day, "_salt"], "left").select(
        *rows.columns, *feeds
    )


def bulk_asof_join(
    rows: DataFrame,
    feeds: Mapping[str, DataFrame],
    day: str = "loan_start_date",
    visible_from: Mapping[str, Column] | None = None,
    busy_rows: int = SKEWED_CUSTOMER_ROWS,
) -> DataFrame:
    """Compute the same result as ``asof_join``, optimized for large, wide feeds.

    The salted join shuffles the snapshots three times and is only needed for skewed customers. A sampled count
    detects any number of those; all other customers are joined in a single shuffle. ``rows`` is evaluated
    several times, so it should be materialized. IDs are compared as strings if any input has string IDs.
    """
    if (
        len({dict(df.dtypes)[CUSTOMER] == "string" for df in (rows, *feeds.values())})
        > 1
    ):
        string_id = col(CUSTOMER).cast("string")
        rows = rows.withColumn(CUSTOMER, string_id)
        feeds = {
            name: feed.withColumn(CUSTOMER, string_id) for name, feed in feeds.items()
        }
    skewed_buckets = _find_skewed_buckets(
        [rows, *map(usable, feeds.values())], busy_rows
    )
    if skewed_buckets is None:
        return _asof_join_by_window(rows, feeds, day, visible_from or {})

    def filter_by_skew(how: str) -> tuple[DataFrame, dict[str, DataFrame]]:
        filtered_rows, *filtered_feeds = (
            df.join(skewed_buckets, _customer_bucket() == col("_slot"), how)
            for df in (rows, *feeds.values())
        )
        return filtered_rows, dict(zip(feeds, filtered_feeds, strict=True))

    skewed_rows, skewed_feeds = filter_by_skew("left_semi")
    # Materialize a unique ID per row so that even duplicate rows are spread across salts.
    rows_with_id = materialize(
        skewed_rows.withColumn("_number", monotonically_increasing_id())
    )
    skewed_result = asof_join(rows_with_id, skewed_feeds, day, visible_from).drop(
        "_number"
    )
    return _asof_join_by_window(
        *filter_by_skew("left_anti"), day, visible_from or {}
    ).unionByName(skewed_result)


def flag_outdated_matches(
    rows: DataFrame,
    delivery: Mapping[str, DataFrame],
    matches: Mapping[str, Column],
    output_columns: Sequence[str],
) -> DataFrame:
    """Return ``output_columns`` and an ``outdated`` flag for rows whose match is superseded by a new snapshot.

    ``matches`` maps each feed to the ``RECENCY_COLUMNS`` struct of the current match, with null fields if unmatched.
    """
    matched = rows.select(
        *output_columns, *(match.alias(f"_{name}") for name, match in matches.items())
    )
    new_snapshots = {
        name: feed.select(CUSTOMER, *RECENCY_COLUMNS) for name, feed in delivery.items()
    }
    outdated_flags = array(
        *(is_true(col(name) > col(f"_{name}")) for name in new_snapshots)
    )
    return asof_join(matched, new_snapshots).select(
        *output_columns, array_max(outdated_flags).alias("outdated")
    )


def semi_join_feeds(
    rows: DataFrame,
    feeds: Mapping[str, DataFrame],
    max_customers: int = MAX_BROADCAST_CUSTOMERS,
) -> Mapping[str, DataFrame]:
    """Filter the feeds to the customers in ``rows`` to reduce shuffle volume for small batches.

    Skipped if there are too many customers to broadcast, since the semi-join would then need a shuffle itself.
    """
    customers = rows.select(CUSTOMER).distinct()
    if customers.count() > max_customers:
        return feeds
    return {
        name: feed.join(broadcast(customers), CUSTOMER, "left_semi")
        for name, feed in feeds.items()
    }


def bloom_filter_feeds(
    rows: DataFrame, feeds: Mapping[str, DataFrame], num_bits: int = _BLOOM_FILTER_BITS
) -> dict[str, DataFrame]:
    """Filter the feeds with a Bloom filter of the customers in ``rows``; some false positives may remain.

    Unlike ``semi_join_feeds``, this scales to any number of customers: only one bit per hash bucket is
    broadcast, and more customers only raise the false positive rate.
    """
    word_index = shiftright(_customer_bucket(num_bits), 6)
    bit_index = (_customer_bucket(num_bits) % 64).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))
    bloom_filter = broadcast(
        materialize(rows.groupBy(word_index.alias("_word")).agg(bitmask.alias("_bits")))
    )
    might_contain = (word_index == col("_word")) & (getbit("_bits", bit_index) == 1)
    return {
        name: feed.join(bloom_filter, might_contain, "left_semi")
        for name, feed in feeds.items()
    }


def get_latest_per_customer(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per customer in any feed, with each feed's latest snapshot as a struct."""
    snapshots = union_by_name(
        usable(feed).select(CUSTOMER, pack_snapshot(feed).alias(name))
        for name, feed in feeds.items()
    )
    return keep_latest(snapshots)


def keep_latest(snapshots: DataFrame, key: Sequence[str] = (CUSTOMER,)) -> DataFrame:
    """Deduplicate packed snapshots by key, selecting the latest from each feed independently."""
    feed_names = [name for name in snapshots.columns if name not in key]
    return snapshots.groupBy(*key).agg(
        *(latest_snapshot(name).alias(name) for name in feed_names)
    )


def get_latest_per_day(feed: DataFrame) -> DataFrame:
    """Return the latest snapshot for each customer and date."""
    grouped = (
        usable(feed)
        .withColumn("_snapshot", pack_snapshot(feed))
        .groupBy(CUSTOMER, "snapshot_date")
    )
    return grouped.agg(latest_snapshot("_snapshot").alias("_latest")).select(
        CUSTOMER, "_latest.*"
    )


def validity_intervals(feed: DataFrame) -> DataFrame:
    """Return each day's latest snapshot with ``valid_to``: the customer's next snapshot date, or null if none."""
    window = Window.partitionBy(CUSTOMER).orderBy("snapshot_date")
    return get_latest_per_day(feed).withColumn(
        "valid_to", lead("snapshot_date").over(window)
    )


def _customer_bucket(num_buckets: int = _CUSTOMER_BUCKETS) -> Column:
    return pmod(xxhash64(col(CUSTOMER).cast("string")), lit(num_buckets))


def _find_skewed_buckets(dfs: Sequence[DataFrame], busy_rows: int) -> DataFrame | None:
    """Return the hash buckets of skewed customers, estimated from a sample, or None if there are none.

    The bucket count is bounded, so the result is always small enough to broadcast. Buckets only select the
    join strategy for a row and never affect its result.
    """
    fraction = min(1.0, _SKEW_SAMPLE_ROWS / busy_rows)
    sample = union_by_name(df.select(CUSTOMER) for df in dfs).sample(fraction, seed=0)
    counts = (
        sample.groupBy(CUSTOMER).count().filter(col("count") >= fraction * busy_rows)
    )
    buckets = counts.select(_customer_bucket().alias("_slot")).distinct().toArrow()
    return (
        broadcast(sample.sparkSession.createDataFrame(buckets))
        if buckets.num_rows
        else None
    )


def _asof_join_by_window(
    rows: DataFrame,
    feeds: Mapping[str, DataFrame],
    day: str,
    visible_from: Mapping[str, Column],
) -> DataFrame:
    """Sort each customer's snapshots and rows by day, snapshots first on ties, and forward-fill the snapshots."""
    packed_rows = rows.select(
        CUSTOMER, col(day).alias("_day"), struct(*rows.columns).alias("_row")
    )
    window = cumulative_window([CUSTOMER], ["_day", asc_nulls_last("row_seq")])
    return (
        union_by_name([packed_rows, *_offered(feeds, visible_from)])
        .withColumns(_forward_fill_columns(feeds, visible_from, window))
        .filter(isnotnull("_row"))
        .select("_row.*", *feeds)
    )


def _offered(
    feeds: Mapping[str, DataFrame], visible_from: Mapping[str, Column]
) -> list[DataFrame]:
    """Return each feed's packed snapshots, with the date they become visible as ``_day``."""
    visible_dates = {
        name: visible_from.get(name, col("snapshot_date")).alias("_day")
        for name in feeds
    }
    return [
        usable(feed).select(
            CUSTOMER, visible_dates[name], "row_seq", pack_snapshot(feed).alias(name)
        )
        for name, feed in feeds.items()
    ]


def _forward_fill_columns(
    feeds: Iterable[str], visible_from: Mapping[str, Column], window: WindowSpec
) -> dict[str, Column]:
    """Build expressions that forward-fill each feed's latest snapshot over ``window``.

    Feeds without a ``visible_from`` override are already in date order, so the cheaper ``last`` replaces ``max_by``.
    """
    return {
        name: (
            latest_snapshot(name) if name in visible_from else last(name, True)
        ).over(window)
        for name in feeds
    }
