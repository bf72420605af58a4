"""Helpers for keying documents in narrow intermediate tables and filtering the source documents by those keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from lendwatch.llm.bloom import MAX_WORDS, BloomFilter
from lendwatch.sources.scratch import materialize


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def identity_columns(id_col: str, text_col: str) -> list[Column]:
    """Return ``id`` and a composite join ``key`` (id, text hash) that distinguishes rows with null or reused ids."""
    key = struct(
        col(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("text")
    )
    return [col(id_col).alias("id"), key.alias("key")]


def unique_row_id() -> Column:
    """Return a ``row`` id that is unique even across duplicate rows. It is only stable once materialized."""
    return monotonically_increasing_id().alias("row")


def exclude_documents(
    docs: DataFrame, excluded_keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the documents whose ``key`` is not in ``excluded_keys``."""
    excluded_keys = materialize(excluded_keys.select("key"))
    candidates, unmatched = _split_by_bloom_filter(
        docs, excluded_keys, id_col, text_col, MAX_WORDS
    )
    return unmatched.unionByName(
        candidates.join(excluded_keys, "key", "left_anti")
    ).select("row.*")


def deduplicate_by_group(
    docs: DataFrame,
    members: DataFrame,
    id_col: str,
    text_col: str,
    max_filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Return one row per duplicate group, plus all documents that belong to no group.

    ``members`` holds the ``key`` of every grouped row, its 64-bit ``group`` id and the group's ``keep_id``. The
    rows to keep are chosen from that table, so only dropped rows and rows with duplicate keys are shuffled with
    their text, and only once.
    """
    members = materialize(members.groupBy("key", "group", "keep_id").count())
    keep_candidates = members.filter(col("key.id").eqNullSafe(col("keep_id")))
    keys_to_keep = keep_candidates.groupBy("group", "keep_id").agg(
        F.min("key").alias("key")
    )
    keys_to_drop = materialize(
        members.join(keys_to_keep, "key", "left_anti").select("key")
    )
    duplicate_keys = members.filter(col("count") > 1).select("key")
    candidates, unmatched = _split_by_bloom_filter(
        docs, keys_to_drop.union(duplicate_keys), id_col, text_col, max_filter_words
    )
    return unmatched.unionByName(
        candidates.dropDuplicates(["key"]).join(keys_to_drop, "key", "left_anti")
    ).select("row.*")


def _split_by_bloom_filter(
    docs: DataFrame, keys: DataFrame, id_col: str, text_col: str, max_filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches for ``keys`` and definite non-matches, which can skip the shuffle."""
    keyed_docs = docs.select(
        struct("*").alias("row"), *identity_columns(id_col, text_col)
    )
    return BloomFilter.of(keys, xxhash64("key"), max_filter_words).split(
        keyed_docs, xxhash64("key")
    )
