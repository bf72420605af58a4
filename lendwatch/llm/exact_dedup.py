"""Exact deduplication by two-pass Bloom filtering.

The first pass counts text digests in a Bloom filter to identify possible duplicates. The second pass shuffles
and compares only the rows with those digests; all other rows skip the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_replace, sha2, unhex, xxhash64

from lendwatch.llm.bloom import MAX_WORDS, BloomFilter
from lendwatch.llm.documents import (
    identity_columns,
    deduplicate_by_group,
    unique_row_id,
    text_or_empty,
)
from lendwatch.operators.lookup import skew_safe_join
from lendwatch.sources.scratch import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` flag and binary text ``digest``.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space.
    They are compared in full, without trimming or truncation. Null and empty texts form one group. The smallest
    id in each group is kept; a null id is kept only if the group has no other id. Identical rows each count
    towards ``group_size`` and get the same result. Empty input returns an empty report.
    Other columns are ignored regardless of their names.
    """
    candidates, unique_rows = _split_duplicate_candidates(
        docs, id_col, text_col, max_filter_words
    )
    singleton_groups = unique_rows.withColumns(
        {"keep_id": col("id"), "group_size": lit(1).cast("bigint")}
    )
    is_kept = col("id").eqNullSafe(col("keep_id"))
    return candidates.unionByName(singleton_groups).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept. If several share the smallest id, keep one."""
    candidates, _ = _split_duplicate_candidates(
        docs, id_col, text_col, max_filter_words
    )
    members = candidates.filter(col("group_size") > 1).withColumn(
        "group", xxhash64("digest")
    )
    return deduplicate_by_group(docs, members, id_col, text_col, max_filter_words)


def _split_duplicate_candidates(
    docs: DataFrame, id_col: str, text_col: str, max_filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates, with their group's ``keep_id`` and ``group_size``, and known unique rows."""
    digest = _text_digest(text_or_empty(text_col)).alias("digest")
    digests = materialize(
        docs.select(unique_row_id(), *identity_columns(id_col, text_col), digest)
    )
    digest_hash = xxhash64("digest")
    candidates, unique_rows = BloomFilter.of_repeats(
        digests, digest_hash, max_filter_words
    ).split(digests, digest_hash)
    groups = candidates.groupBy("digest").agg(
        F.min("id").alias("keep_id"), count("*").alias("group_size")
    )
    return (
        skew_safe_join(candidates, groups, ["digest"], spread_by=["row"]),
        unique_rows,
    )


def _text_digest(text: Column) -> Column:
    return unhex(sha2(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256))
