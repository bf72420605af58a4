"""Near-duplicate detection by SimHash, with a byte-position inverted index and count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index maps each
(position, byte) to a posting list of fingerprints. Shared bytes are counted for each pair in a list, and
candidate pairs that reach the minimum are verified by exact Hamming distance.

A single index would have only 2,048 posting lists, each growing with the corpus, so it is sharded
by *anchors*: sets of four byte positions, chosen so that every similar pair matches on at least one. A shard
holds the fingerprints that match on an anchor, and indexes their other four bytes.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)
from xxhash import xxh64_intdigest

from lendwatch.llm.batches import replace_column
from lendwatch.llm.components import connected_components
from lendwatch.llm.documents import (
    identity_columns,
    deduplicate_by_group,
    unique_row_id,
    text_or_empty,
)
from lendwatch.operators.lookup import skew_safe_join
from lendwatch.sources.scratch import materialize

SEED = 42
MAX_POSTING_LIST_LENGTH = 16

_FINGERPRINT_BYTES = 8
_ANCHOR_BYTES = 4
_SHINGLE_BATCH_SIZE = 1 << 16


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return each row's id, 64-bit ``fingerprint``, ``component_id`` and ``component_size``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits (0 to 3). Each connected
    component is identified by its minimum id, which is null only if all its ids are. Texts are not truncated.
    Null texts and texts without words have fingerprint zero and are linked like any other. Duplicate rows
    each count towards the size and get the same result. Empty input returns an empty DataFrame.
    Other columns are ignored, regardless of their names.
    """
    return _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    ).select(
        col("id").alias(id_col),
        "fingerprint",
        coalesce("keep_id", "id").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Deduplicate documents, keeping one row with the minimum id per ``find_near_duplicates`` component."""
    members = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    ).filter(col("group").isNotNull())
    return deduplicate_by_group(docs, members, id_col, text_col)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text as a signed integer, by strict bitwise majority of its shingle hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, start, None) for start in range(shingle_size)), strict=False
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    max_list_length: int = MAX_POSTING_LIST_LENGTH,
) -> DataFrame:
    """Return edges (``left``, ``right``) that connect any two distinct fingerprints within ``max_distance`` bits.

    A large near-duplicate cluster skews a few posting lists. Lists longer than ``max_list_length`` are not expanded
    into pairs; ``_link_by_midpoints`` connects their members instead, with no approximation.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES - _ANCHOR_BYTES:
        raise ValueError("max_distance must be between 0 and 3.")
    min_shared_bytes = _FINGERPRINT_BYTES - max_distance
    key_cols = ["anchor", "shard", "position", "byte"]
    postings = _build_postings(fingerprints, min_shared_bytes).withColumn(
        "listed", count("*").over(Window.partitionBy(key_cols))
    )
    posting_lists = postings.filter(col("listed").between(2, max_list_length)).groupBy(
        key_cols
    )
    verified_pairs = (
        posting_lists.agg(sort_array(collect_list("fingerprint")).alias("members"))
        .select(
            "anchor", "shard", "members", posexplode("members").alias("place", "left")
        )
        .withColumn(
            "right", explode(F.slice("members", col("place") + 2, max_list_length))
        )
        .groupBy("anchor", "shard", "left", "right")
        .agg((count("*") + _ANCHOR_BYTES).alias("shared_bytes"))
        .filter(col("shared_bytes") >= min_shared_bytes)
        .filter(bit_count(col("left").bitwiseXOR(col("right"))) <= max_distance)
    )
    skewed_fingerprints = (
        postings.filter(col("listed") > max_list_length)
        .select("fingerprint")
        .distinct()
    )
    return verified_pairs.select("left", "right").union(
        _link_by_midpoints(skewed_fingerprints, max_distance)
    )


def select_anchors(min_shared_bytes: int) -> list[tuple[int, ...]]:
    """Greedily select sets of four byte positions so that any ``min_shared_bytes`` positions include one of them."""
    uncovered = [
        set(positions)
        for positions in combinations(range(_FINGERPRINT_BYTES), min_shared_bytes)
    ]
    anchors = []
    while uncovered:
        candidates = combinations(range(_FINGERPRINT_BYTES), _ANCHOR_BYTES)
        anchors.append(
            max(
                candidates,
                key=lambda anchor: sum(
                    shared.issuperset(anchor) for shared in uncovered
                ),
            )
        )
        uncovered = [
            shared for shared in uncovered if not shared.issuperset(anchors[-1])
        ]
    return anchors


def _build_postings(fingerprints: DataFrame, min_shared_bytes: int) -> DataFrame:
    """Build the inverted index. Its single shuffle, by shard, is reused to group postings and count shared bytes."""
    masks = [
        _to_signed_int64(sum(0xFF << 8 * position for position in anchor))
        for anchor in select_anchors(min_shared_bytes)
    ]
    shards = (
        fingerprints.select(
            "fingerprint", explode(lit(np.array(masks, np.int64))).alias("anchor")
        )
        .withColumn("shard", col("fingerprint").bitwiseAND(col("anchor")))
        .withColumn("in_shard", count("*").over(Window.partitionBy("anchor", "shard")))
    )
    return (
        shards.filter(col("in_shard") > 1)
        .withColumn("position", explode(sequence(lit(0), lit(_FINGERPRINT_BYTES - 1))))
        .filter(getbit("anchor", col("position") * 8) == 0)
        .withColumn("byte", expr("shiftright(fingerprint, position * 8) & 255"))
    )


def _link_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect similar fingerprints with constant work per fingerprint, regardless of cluster size.

    Two similar fingerprints share a midpoint within half of ``max_distance`` bits of each, rounded down for one
    and up for the other. All fingerprints around a midpoint are linked to one hub within the smaller radius.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        _to_signed_int64(sum(1 << bit for bit in bits))
        for n in range(outer_radius + 1)
        for bits in combinations(range(64), n)
    ]
    midpoint_window = Window.partitionBy(col("fingerprint").bitwiseXOR(col("flip")))
    hub = F.min(when(bit_count("flip") <= inner_radius, col("fingerprint"))).over(
        midpoint_window
    )
    exploded_df = fingerprints.withColumn(
        "flip", explode(lit(np.array(flip_masks, np.int64)))
    )
    return exploded_df.select(
        hub.alias("left"), col("fingerprint").alias("right")
    ).filter(col("left") != col("right"))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's identity and fingerprint, plus ``group``, ``keep_id`` and ``size`` (null for singletons)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [fingerprint(text, shingle_words) for text in texts.to_pylist()],
                pa.int64(),
            )
        ]

    texts = docs.select(
        unique_row_id(),
        *identity_columns(id_col, text_col),
        text_or_empty(text_col).cast("binary").alias("text")
    )
    hashed_docs = materialize(
        replace_column(texts, "text", compute_fingerprints, "fingerprint bigint")
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("id").alias("first_id"), count("*").alias("copies")
        )
    )
    components = connected_components(
        link_similar_fingerprints(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    duplicates = materialize(
        fingerprints.join(components, "fingerprint", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select(
            "fingerprint",
            "first_id",
            "copies",
            coalesce("component", "fingerprint").alias("group"),
        )
    )
    group_stats = duplicates.groupBy("group").agg(
        F.min("first_id").alias("keep_id"), F.sum("copies").alias("size")
    )
    groups = skew_safe_join(
        duplicates.select("fingerprint", "group"),
        group_stats,
        ["group"],
        spread_by=["fingerprint"],
    )
    return skew_safe_join(hashed_docs, groups, ["fingerprint"], spread_by=["row"])


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
