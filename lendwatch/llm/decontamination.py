"""Benchmark decontamination using templated n-grams, which also detects questions with changed numbers or names.

Documents and benchmark items are converted to templates (see ``templates``), and their sliding token windows are
joined on a hash. Windows with the same offset between a document and an item form an alignment. An alignment counts
only if its slots are consistent: wherever the item repeats a name or unit, the document repeats its corresponding
value, and distinct names remain distinct. Numbers may change freely.

Documents with the same matching windows at the same relative positions are aligned once, as a single *passage*. An
instruction that prefixes thousands of items and appears in millions of documents is therefore joined to those items
once rather than once per document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    initcap,
    inline,
    least,
    lit,
    lower,
    min_by,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lendwatch.llm.bloom import BloomFilter
from lendwatch.llm.documents import (
    identity_columns,
    unique_row_id,
    text_or_empty,
    exclude_documents,
)
from lendwatch.llm.templates import NAME, UNIT, normalize_unit, with_template
from lendwatch.operators.lookup import skew_safe_join
from lendwatch.sources.scratch import materialize

_SEGMENT_TOKENS = 256


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for flagging a document as contaminated.

    A document is contaminated if it matches at least ``tokens`` tokens of one item, or at least the fraction
    ``share`` of a shorter item. Tokens are matched in n-grams of size ``window``. Items shorter than ``window`` are
    matched in full. Items with fewer than ``shortest_item`` tokens are skipped because they could match by chance.
    """

    window: int = 8
    tokens: int = 13
    share: float = 0.7
    shortest_item: int = 5


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    overlap: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``contaminated`` flag, leaked item count (``n_items``) and top match.

    The top match is the item with the largest overlap. It is described by ``item_id`` (the smallest on a tie),
    ``matched_tokens``, ``coverage`` of the item and ``changed_slots`` (zero for a verbatim copy). ``benchmark``
    must have ``item_id`` and ``text`` columns, and is deduplicated by text.

    The full text is searched, ignoring punctuation and whitespace; lower, upper and title case variants also match.
    Null and empty texts are never flagged, and an empty benchmark flags nothing. Duplicate rows get the same result,
    rows with null ids are evaluated by their text, and empty input returns an empty report.
    Other columns are ignored regardless of their names.
    """
    doc_passages, leaks = _find_leaks(docs, benchmark, overlap, id_col, text_col)
    match_metrics = struct("item_id", "matched_tokens", "coverage", "changed_slots")
    doc_keys = materialize(
        docs.select(unique_row_id(), *identity_columns(id_col, text_col))
    )
    top_matches = leaks.groupBy("passage").agg(
        count("*").alias("n_items"),
        min_by(
            match_metrics, struct(-col("matched_tokens"), "changed_slots", "item_id")
        ).alias("worst"),
    )
    doc_matches = skew_safe_join(
        doc_passages, top_matches, ["passage"], spread_by=["key"], how="inner"
    ).drop("passage")
    return skew_safe_join(doc_keys, doc_matches, ["key"], spread_by=["row"]).select(
        col("id").alias(id_col),
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "worst.item_id",
        *(
            zeroifnull(f"worst.{name}").alias(name)
            for name in ("matched_tokens", "coverage", "changed_slots")
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    overlap: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags. Duplicates of clean rows are preserved."""
    doc_passages, leaks = _find_leaks(docs, benchmark, overlap, id_col, text_col)
    contaminated = skew_safe_join(
        doc_passages,
        leaks.select("passage").distinct(),
        ["passage"],
        spread_by=["key"],
        how="inner",
    )
    return exclude_documents(docs, contaminated, id_col, text_col)


def _find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``key`` and ``passage`` of each document with a matching window, and the leaked items per passage.

    A Bloom filter built from the item windows discards nearly all corpus windows map-side. This avoids
    shuffling the corpus even when the benchmark is too large to broadcast.
    """
    item_windows, widths = _build_item_windows(benchmark, overlap)
    texts = docs.select(
        *identity_columns(id_col, text_col), text_or_empty(text_col).alias("text")
    ).drop("id")
    bloom_hits, _ = BloomFilter.of(item_windows, col("hash")).split(
        _explode_windows(with_template(texts), widths), col("hash")
    )
    candidates = materialize(_slice_window_tokens(bloom_hits).distinct())
    matched_windows = skew_safe_join(
        candidates,
        item_windows.select("hash").distinct(),
        ["hash"],
        spread_by=["key"],
        how="inner",
    )
    passage_windows = materialize(_with_passage_hash(matched_windows))
    doc_passages = (
        passage_windows.filter(col("start") == 0).select("key", "passage").distinct()
    )
    return doc_passages, _find_leaked_items(
        passage_windows.drop("key").distinct(), item_windows, overlap
    )


def _with_passage_hash(matched_windows: DataFrame) -> DataFrame:
    """Make ``start`` relative to each document's first window and add ``passage``, a 128-bit hash of its windows."""
    by_doc = Window.partitionBy("key")
    hash_parts = (
        bit_xor(xxhash64(lit(seed), "start", "words", "template")).over(by_doc)
        for seed in range(2)
    )
    rebased = matched_windows.withColumn(
        "start", col("start") - F.min("start").over(by_doc)
    )
    return rebased.withColumn("passage", array(*hash_parts))


def _find_leaked_items(
    passages: DataFrame, item_windows: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Align passage and item windows, and keep the items whose consistent alignments meet an overlap threshold."""
    matches = skew_safe_join(
        passages, item_windows, ["hash", "template"], spread_by=["passage"], how="inner"
    )
    aligned = matches.select(
        "passage",
        "item",
        (col("start") - col("item_start")).alias("offset"),
        sequence("item_start", col("item_start") + size("template") - 1).alias(
            "places"
        ),
        F.filter(
            arrays_zip("template", "item_words", "words"),
            lambda t: t["template"] != t["words"],
        ).alias("slots"),
    )
    changed_slots = F.filter("slots", lambda slot: slot["item_words"] != slot["words"])
    return (
        aligned.repartition("passage", "item")
        .groupBy("passage", "item", "offset")
        .agg(
            _collect_array_union("places").alias("places"),
            _collect_array_union("slots").alias("slots"),
        )
        .filter(_is_consistent(col("slots")))
        .groupBy("passage", "item")
        .agg(
            size(_collect_array_union("places")).alias("matched_tokens"),
            size(_collect_array_union(changed_slots)).alias("changed_slots"),
        )
        .withColumns(
            {
                "item_id": col("item.id"),
                "coverage": col("matched_tokens") / col("item.tokens"),
            }
        )
        .filter(
            (col("matched_tokens") >= overlap.tokens)
            | (col("coverage") >= overlap.share)
        )
    )


def _build_item_windows(
    benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, list[int]]:
    """Return the token windows of every item in original, lower and title case, and the window widths used."""
    items = benchmark.groupBy(text_or_empty("text").alias("text")).agg(
        F.min("item_id").alias("id")
    )
    case_variant = explode(array("text", lower("text"), initcap("text")))
    item_variants = items.withColumn("key", xxhash64("text")).withColumn(
        "text", case_variant
    )
    item = struct("id", "key", size("words").alias("tokens"))
    templates = materialize(
        with_template(item_variants).select(item.alias("item"), "words", "template")
    )
    eligible = templates.filter(col("item.tokens") >= overlap.shortest_item)
    width = least("item.tokens", lit(overlap.window))
    widths = sorted(row[0] for row in eligible.select(width).distinct().collect()) or [
        overlap.window
    ]
    windows = _slice_window_tokens(
        _explode_windows(eligible, widths).filter(col("width") == width)
    ).distinct()
    return (
        materialize(
            windows.withColumnsRenamed({"start": "item_start", "words": "item_words"})
        ),
        widths,
    )


def _explode_windows(templates: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per token window, with its ``hash``, ``width`` and offset (``at``) within a text ``segment``.

    Texts are first split into overlapping segments so that no query plan copies a long text into every window row.
    A window that is mostly slots would match any table of numbers or list of names, so its words are hashed instead.
    """
    passthrough_cols = [
        name for name in templates.columns if name not in ("words", "template")
    ]

    def slice_segment(start: Column) -> Column:
        length = _SEGMENT_TOKENS + max(widths) - 1
        arrays = (
            F.slice(name, start + 1, length).alias(name)
            for name in ("words", "template")
        )
        return struct(start.alias("segment"), *arrays)

    def hash_window(width: int) -> Column:
        words, template = (
            [get(name, col("at") + i) for i in range(width)]
            for name in ("words", "template")
        )
        literal_count = sum(
            word.eqNullSafe(token).cast("int")
            for word, token in zip(words, template, strict=True)
        )
        return when(3 * literal_count >= width, xxhash64(*template)).otherwise(
            xxhash64(*words)
        )

    window_hash = hash_window(widths[-1])
    for width in widths[:-1]:
        window_hash = when(col("width") == width, hash_window(width)).otherwise(
            window_hash
        )
    segment_starts = sequence(lit(0), size("words"), lit(_SEGMENT_TOKENS))
    max_offset = least(size("words") - col("width"), lit(_SEGMENT_TOKENS - 1))
    return (
        templates.select(
            *passthrough_cols, inline(transform(segment_starts, slice_segment))
        )
        .withColumn("width", explode(lit(widths)))
        .withColumn("at", explode(when(max_offset >= 0, sequence(lit(0), max_offset))))
        .withColumn("hash", window_hash)
    )


def _slice_window_tokens(windows: DataFrame) -> DataFrame:
    """Slice each segment's ``words`` and ``template`` to the window, and add its ``start`` offset in the text."""
    sliced_cols = {
        name: F.slice(name, col("at") + 1, col("width"))
        for name in ("words", "template")
    }
    return windows.withColumns(
        {**sliced_cols, "start": col("segment") + col("at")}
    ).drop("segment", "at", "width")


def _is_consistent(slots: Column) -> Column:
    def count_distinct(slot_type: int, *fields: str) -> Column:
        def get_values(slot: Column) -> Column:
            return array(
                *(
                    normalize_unit(slot[field]) if slot_type == UNIT else slot[field]
                    for field in fields
                )
            )

        return size(
            array_distinct(
                transform(
                    F.filter(slots, lambda slot: slot["template"] == slot_type),
                    get_values,
                )
            )
        )

    name_pair_count = count_distinct(NAME, "item_words", "words")
    return (
        (name_pair_count == count_distinct(NAME, "item_words"))
        & (name_pair_count == count_distinct(NAME, "words"))
        & (
            count_distinct(UNIT, "item_words", "words")
            == count_distinct(UNIT, "item_words")
        )
    )


def _collect_array_union(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_list(arrays)))
