"""Main-text extraction by diffing each page against the pages with adjacent URLs.

Pages on the same host with adjacent paths usually share a template. Their text lines are aligned by longest
common subsequence, and the shared lines are removed as boilerplate.

Diffing cannot detect boilerplate that varies between pages, such as ads and comments, and would remove a
paragraph that two articles happen to share. Where the markup identifies either case, it takes precedence.
"""

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    first,
    get,
    lead,
    length,
    md5,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from lendwatch.llm.alignment import longest_common_subsequence
from lendwatch.llm.batches import replace_column, sanitize_utf8
from lendwatch.llm.documents import unique_row_id
from lendwatch.llm.html_lines import LineRole, read_page
from lendwatch.llm.urls import extract_host, extract_path, extract_query
from lendwatch.operators.lookup import skew_safe_join
from lendwatch.operators.ordering import SLICE, in_range_slices
from lendwatch.sources.scratch import materialize

_PAIR_BATCH_SIZE = 256


def extract_main_text(
    pages: DataFrame,
    *,
    duplicate_threshold: float = 0.8,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html"
) -> DataFrame:
    """Return each row's id, URL and ``text``: all of the page's non-boilerplate lines, separated by blank lines.

    Each page is compared with the previous and next distinct pages on its host, ordered by path. An adjacent page
    with the same title and heading that shares at least ``duplicate_threshold`` of the text is treated as a
    near-duplicate of the article, so it causes no lines to be removed. A page with an unparseable URL, or with no
    other page on its host, is classified by its markup only. Null and empty pages produce an empty string.
    Duplicate rows and identical pages get the same text, and equal URLs are ordered by content. Empty input
    returns an empty result.
    Other columns are ignored regardless of their names.
    """
    parsed = materialize(
        _parse_pages(pages, id_col, url_col, html_col), compression="zstd"
    )
    pairs = _pair_adjacent_pages(parsed.filter(col("host").isNotNull()))

    def diff_page_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"version": pa.binary(), "shared": pa.list_(pa.bool_())})
        for batch in batches:
            for start in range(0, len(batch), _PAIR_BATCH_SIZE):
                chunk = batch.slice(start, _PAIR_BATCH_SIZE).to_pylist()
                results = [
                    page
                    for pair in chunk
                    for page in _find_shared_lines(
                        pair["page"], pair["next"], duplicate_threshold
                    )
                ]
                yield pa.RecordBatch.from_pylist(results, schema)

    merged_mask = zip_with(
        F.min("shared"), F.max("shared"), lambda left, right: left | right
    )
    boilerplate_masks = (
        pairs.mapInArrow(diff_page_pairs, "version binary, shared array<boolean>")
        .groupBy("version")
        .agg(merged_mask.alias("shared"))
    )
    content_lines = F.filter(
        "lines",
        lambda _, i: (get("roles", i) != LineRole.FURNITURE.value)
        & ~get("shared", i).eqNullSafe(True),
    )
    return skew_safe_join(
        parsed, boilerplate_masks, ["version"], spread_by=["row"]
    ).select(
        col("id").alias(id_col),
        col("url").alias(url_col),
        array_join(content_lines, "\n\n").alias("text"),
    )


def _parse_pages(
    pages: DataFrame, id_col: str, url_col: str, html_col: str
) -> DataFrame:
    """Parse pages into lines with hashes and lengths, and add a ``version`` shared by identical pages on a host."""

    def parse_batch(documents: pa.Array) -> list[pa.Array]:
        headlines, lines, roles = zip(
            *map(read_page, documents.to_pylist()), strict=True
        )
        return [
            pa.array(headlines),
            pa.array(lines, pa.list_(pa.string())),
            pa.array(roles, pa.list_(pa.int8())),
        ]

    url = col("url")
    raw_pages = pages.select(
        col(id_col).alias("id"),
        col(url_col).cast("string").alias("url"),
        sanitize_utf8(html_col).alias("html"),
    )
    return (
        replace_column(
            raw_pages,
            "html",
            parse_batch,
            "headline string, lines array<string>, roles array<tinyint>",
        )
        .withColumns(
            {
                "row": unique_row_id(),
                "host": extract_host(url),
                "path": concat(extract_path(url), extract_query(url)),
                "headline": xxhash64("headline"),
                "hashes": transform("lines", lambda line: xxhash64(line)),
                "sizes": transform("lines", lambda line: length(line)),
            }
        )
        .withColumn(
            "version",
            unhex(md5(to_json(struct("host", "headline", "hashes", "roles")))),
        )
    )


def _pair_adjacent_pages(parsed: DataFrame) -> DataFrame:
    """Pair the metadata of each distinct ``page`` with that of the ``next`` page on its host, without shuffling text.

    Pages are range-partitioned into balanced slices so that a large host is sorted across many tasks. The last
    page of a slice is paired with the first page of the host's next slice.
    """
    page_paths = parsed.groupBy("host", "version").agg(F.min("path").alias("path"))
    partitioned = in_range_slices(page_paths, ["host", "path", "version"])
    slice_boundaries = (
        partitioned.groupBy("host", SLICE)
        .agg(F.min(struct("path", "version"))["version"].alias("first"))
        .withColumn(
            "beyond", lead("first").over(Window.partitionBy("host").orderBy(SLICE))
        )
    )
    next_in_slice = lead("version").over(
        Window.partitionBy("host", SLICE).orderBy("path", "version")
    )
    pairs = partitioned.join(slice_boundaries, ["host", SLICE]).select(
        "version", coalesce(next_in_slice, "beyond").alias("following")
    )
    metadata_struct = struct("version", "headline", "hashes", "sizes", "roles")
    metadata = parsed.groupBy("version").agg(first(metadata_struct).alias("page"))
    return (
        pairs.join(metadata, "version")
        .join(metadata.toDF("following", "next"), "following")
        .select("page", "next")
    )


def _find_shared_lines(
    left: dict[str, Any], right: dict[str, Any], duplicate_threshold: float
) -> Iterator[dict[str, Any]]:
    """Yield a boolean mask of the shared lines to remove, for each page in the pair that has any."""
    aligned = longest_common_subsequence(left["hashes"], right["hashes"])
    content_size = sum(
        size
        for size, role in zip(left["sizes"], left["roles"], strict=True)
        if role != LineRole.FURNITURE
    )
    shared_size = sum(
        left["sizes"][i] for i, _ in aligned if left["roles"][i] != LineRole.FURNITURE
    )
    if (
        left["headline"] == right["headline"]
        and shared_size >= duplicate_threshold * content_size
    ):
        return
    for side, page in enumerate((left, right)):
        aligned_indices = {pair[side] for pair in aligned}
        shared_mask = [
            role == LineRole.OPEN and i in aligned_indices
            for i, role in enumerate(page["roles"])
        ]
        # A page that would lose all its content is a subset of the other page, so treat it as a duplicate too.
        if (
            0
            < sum(shared_mask)
            < sum(role != LineRole.FURNITURE for role in page["roles"])
        ):
            yield {"version": page["version"], "shared": shared_mask}
