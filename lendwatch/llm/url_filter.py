"""Point-in-time URL filtering against blocklists and allowlists.

A domain that is malicious today may have been harmless when it was crawled, and vice versa. Dated list entries
are therefore converted to validity intervals, and every capture is classified as of its fetch time.

An entry has a ``list_name``, a ``pattern``, an ``action`` (``block``, ``allow`` or ``remove``), a ``listed_at``
timestamp and optionally ``expires_at``. The pattern ``example.com`` matches that domain and its subdomains;
``example.com/a/b`` matches only their paths at or below ``/a/b``. Case and percent-encoding are ignored.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    floor,
    lead,
    least,
    length,
    lit,
    lower,
    min_by,
    nullif,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    try_url_decode,
    unix_seconds,
    when,
    xxhash64,
)

from lendwatch.llm.bloom import BloomFilter
from lendwatch.llm.documents import unique_row_id
from lendwatch.llm.urls import extract_host, extract_path
from lendwatch.operators.lookup import skew_safe_join
from lendwatch.sources.scratch import materialize

# In ascending priority, for breaking ties between entries with the same pattern, list and timestamp.
_ACTIONS = ("remove", "allow", "block")
_TIME_BUCKET_SIZE = timedelta(days=30)
_MAX_DATE = "9999-12-31"


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Return ``list_name``, ``rule``, ``action``, ``valid_from`` and ``valid_to`` (exclusive; null if open-ended).

    An entry is valid until it expires or its list's next entry for the same pattern supersedes it. Undated
    entries are valid from the start. Duplicates count once, and ties resolve as ``block`` > ``allow`` > ``remove``.
    Entries with an invalid pattern or action are ignored. Successors are found within 30-day buckets and
    then across them, so no task sorts the full history of a frequently updated rule.
    """
    pattern = col("pattern")
    priority = array_position(lit(list(_ACTIONS)), lower("action"))
    expiry = (
        _parse_timestamp("expires_at")
        if "expires_at" in entries_df.columns
        else lit(None).cast("timestamp")
    )
    changes_df = (
        entries_df.filter(extract_host(pattern).isNotNull() & (priority > 0))
        .select(
            coalesce(col("list_name").cast("string"), lit("")).alias("list_name"),
            concat_ws(
                "/",
                regexp_replace(extract_host(pattern), r"^\*\.", ""),
                _path_segments(pattern),
            ).alias("rule"),
            coalesce(
                _parse_timestamp("listed_at"), lit("1900-01-02").cast("timestamp")
            ).alias("valid_from"),
            priority.cast("int").alias("strength"),
            coalesce(expiry, _max_timestamp()).alias("expiry"),
        )
        .groupBy("list_name", "rule", "valid_from")
        .agg(F.max(struct("strength", "expiry")).alias("entry"))
        .withColumn("period", _time_bucket(col("valid_from")))
    )
    bucket_keys = ["list_name", "rule", "period"]
    next_bucket_valid_from = lead("first").over(
        Window.partitionBy("list_name", "rule").orderBy("period")
    )
    buckets_df = (
        changes_df.groupBy(bucket_keys)
        .agg(F.min("valid_from").alias("first"))
        .withColumn("later", next_bucket_valid_from)
    )
    next_valid_from = coalesce(
        lead("valid_from").over(Window.partitionBy(bucket_keys).orderBy("valid_from")),
        "later",
    )
    return (
        changes_df.join(buckets_df, bucket_keys)
        .select(
            "list_name",
            "rule",
            element_at(lit(list(_ACTIONS)), col("entry.strength")).alias("action"),
            "valid_from",
            least(next_valid_from, "entry.expiry").alias("valid_to"),
        )
        .filter((col("action") != "remove") & (col("valid_from") < col("valid_to")))
        .withColumn("valid_to", nullif(col("valid_to"), _max_timestamp()))
    )


def classify_captures(
    captures_df: DataFrame,
    entries_df: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Return each capture's id, URL, fetch time, ``decision``, ``kept`` flag and the interval that was applied.

    The decision is ``block``, ``allow``, ``unlisted`` or, for a null, empty or malformed URL, ``invalid``;
    ``kept`` is false for blocked and invalid captures. Active rules are ranked by longest domain, then longest
    path, then ``allow``, then list name. A capture without a fetch time matches only open-ended intervals.
    Duplicate rows get the same decision. Empty lists leave all captures unlisted, and empty input returns an
    empty DataFrame. Regardless of URL length, lookups use at most as many URL components as the rules have.
    Other columns are ignored, regardless of their names.
    """
    intervals_df = materialize(build_validity_intervals(entries_df))
    keyed_df = materialize(
        captures_df.select(
            unique_row_id(),
            col(id_col).alias("id"),
            col(url_col).cast("string").alias("url"),
            _parse_timestamp(time_col).alias("time"),
        )
    )
    precedence = struct(
        -length(substring_index("rule", "/", 1)), -length("rule"), "action", "list_name"
    )
    interval = struct("action", "list_name", "rule", "valid_from", "valid_to")
    matches_df = _join_active_intervals(
        _build_probes(keyed_df, intervals_df), intervals_df
    )
    best_match_df = matches_df.groupBy("row").agg(
        min_by(interval, precedence).alias("by")
    )
    decision = when(extract_host(col("url")).isNull(), "invalid").otherwise(
        coalesce("by.action", lit("unlisted"))
    )
    return keyed_df.join(best_match_df, "row", "left").select(
        col("id").alias(id_col),
        col("url").alias(url_col),
        col("time").alias(time_col),
        decision.alias("decision"),
        decision.isin("allow", "unlisted").alias("kept"),
        "by.list_name",
        "by.rule",
        "by.valid_from",
        "by.valid_to",
    )


def _build_probes(captures_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Generate each capture's candidate rules, using a Bloom filter to drop nearly all that were never listed."""
    max_labels, max_segments = intervals_df.agg(
        F.max(size(split(substring_index("rule", "/", 1), r"\."))),
        F.max(size(split("rule", "/")) - 1),
    ).first()
    url_parts_df = captures_df.select(
        "row",
        coalesce("time", _max_timestamp()).alias("time"),
        extract_host(col("url")).alias("host"),
        F.slice(_path_segments(col("url")), 1, max_segments or 0).alias("segments"),
    ).filter(col("host").isNotNull())
    label_counts = sequence(
        lit(1), least(size(split("host", r"\.")), lit(max_labels or 1))
    )
    rule = concat_ws(
        "/",
        expr("substring_index(host, '.', -labels)"),
        F.slice("segments", 1, col("depth")),
    )
    probes_df = (
        url_parts_df.withColumn("labels", explode(label_counts))
        .withColumn("depth", explode(sequence(lit(0), size("segments"))))
        .select(
            "row", "time", rule.alias("rule"), _time_bucket(col("time")).alias("period")
        )
    )
    candidates_df, _ = BloomFilter.of(intervals_df, xxhash64("rule")).split(
        probes_df, xxhash64("rule")
    )
    return materialize(candidates_df)


def _join_active_intervals(probes_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """As-of join probes to intervals, using rule and time bucket as join keys and salting hot keys."""
    first_bucket = _time_bucket(col("valid_from"))
    last_bucket = _time_bucket(coalesce("valid_to", _max_timestamp()))
    probe_keys_df = probes_df.select("rule", "period").distinct()
    bucketed_df = skew_safe_join(
        intervals_df,
        probe_keys_df,
        ["rule"],
        spread_by=["list_name", "valid_from"],
        how="inner",
    ).filter(col("period").between(first_bucket, last_bucket))
    fetch_time = col("time")
    valid_to = col("valid_to")
    return skew_safe_join(
        probes_df, bucketed_df, ["rule", "period"], spread_by=["row"], how="inner"
    ).filter(
        (fetch_time >= col("valid_from"))
        & (valid_to.isNull() | (fetch_time < valid_to))
    )


def _path_segments(url: Column) -> Column:
    path = extract_path(url)
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    return array_remove(split(lower(decoded), "/"), "")


def _parse_timestamp(column: str) -> Column:
    return col(column).try_cast("timestamp")


def _time_bucket(timestamp: Column) -> Column:
    return floor(unix_seconds(timestamp) / _TIME_BUCKET_SIZE.total_seconds())


def _max_timestamp() -> Column:
    return lit(_MAX_DATE).cast("timestamp")
