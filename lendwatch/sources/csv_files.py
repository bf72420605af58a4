"""Read CSV files with headers, isolating malformed records so they do not corrupt valid ones.

Spark's built-in reader either splits records at quoted newlines or, with ``multiLine``, reads each file in one
task and lets an unclosed quote consume subsequent records. This reader splits files into lines in parallel,
then sorts only the few lines with an odd number of quotes to detect multiline records.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
)

from lendwatch.functions.parsing import (
    FLAG_TYPE,
    csv_fields,
    csv_rejection_reason,
    has_unclosed_quote,
    is_decimal,
    present_text,
    parse_flag,
)
from lendwatch.operators.lookup import Lookup
from lendwatch.operators.reshape import union_by_name
from lendwatch.sources.scratch import materialize

# A quoted field spanning more lines than this is treated as unclosed.
MAX_RECORD_LINES = 1_000

# Lines and records are stored as text, which zstd compresses much better than the default codec.
TEXT_COMPRESSION = "zstd"

_MAX_BROADCAST_BLOCKS = 200_000
_MAX_HEADERS = 100

# Match lines that end inside a quoted field (multiline start) or begin inside one (multiline end).
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_MULTILINE_START_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_MULTILINE_END_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z'


def read_csv(
    spark: SparkSession, path: str, max_record_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Read a CSV file or directory, with one string column per name in each file's header.

    The ``_record`` struct holds each record's source ``file``, ``line`` number, global line ``position``, raw
    ``text`` and ``rejection`` reason (null if valid). Blank lines are skipped and short records are null-padded.
    """
    lines_df, headers = _read_numbered_lines(spark, path)
    records_df = (
        _merge_multiline_records(lines_df, max_record_lines)
        .withColumn("text", regexp_replace("text", r"\r\z", ""))
        .filter((col("text") != "") & (col("position") > col("header.position")))
        .withColumn("fields", csv_fields("text"))
    )

    def select_records_for_header(header: str) -> DataFrame:
        column_names = _parse_column_names(header)
        rejection_reason = csv_rejection_reason(
            "text", "fields", lit(len(column_names))
        ).alias("rejection")
        return records_df.filter(col("header.text") == header).select(
            *(
                get("fields", index).alias(name)
                for index, name in enumerate(column_names)
            ),
            struct("file", "line", "position", "text", rejection_reason).alias(
                "_record"
            ),
        )

    return union_by_name(map(select_records_for_header, headers or [""]))


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer each column as double or a True/False flag if all non-missing values parse as such, otherwise string."""
    if not columns:
        return {}

    def infer_column_type(name: str) -> Column:
        value = present_text(name)
        all_flags = count(value) == count(parse_flag(value))
        return (
            when(count_if(~is_decimal(value)) == 0, "double")
            .when(all_flags, FLAG_TYPE)
            .otherwise("string")
        )

    return dict(
        zip(columns, df.agg(*map(infer_column_type, columns)).first(), strict=True)
    )


def _parse_column_names(header: str) -> list[str]:
    """Parse a header line, suffixing blank or duplicate names with their 1-based column index."""
    names: list[str] = []
    for index, name in enumerate(
        map(str.strip, next(csv.reader([header]), [])), start=1
    ):
        names.append(
            name
            if name and name.lower() not in map(str.lower, names)
            else f"{name or 'column'}_{index}"
        )
    return names


def _read_numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return the lines with their global ``position``, per-file ``line`` and ``header``, plus the distinct headers.

    Row IDs are consecutive within a task, so per-block line counts give a global order without sorting the lines.
    """
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row"),
            col("value").alias("text"),
        ),
        TEXT_COMPRESSION,
    )
    non_blank_row_id = when(~col("text").isin("", "\r"), col("row"))
    block_start = F.sum("lines").over(Window.orderBy("file", "block")) - col("lines")
    file_window = Window.partitionBy("file")
    block_offsets_df = (
        lines_df.groupBy("file", "block")
        .agg(
            count("*").alias("lines"),
            F.min("row").alias("first"),
            F.min(non_blank_row_id).alias("first_filled"),
        )
        .withColumn("shift", block_start - col("first"))
        .select(
            "file",
            "block",
            "shift",
            F.min(col("first") + col("shift")).over(file_window).alias("file_start"),
            F.min(col("first_filled") + col("shift"))
            .over(file_window)
            .alias("header_position"),
        )
    )
    numbered_df = (
        Lookup(block_offsets_df, ["file", "block"], _MAX_BROADCAST_BLOCKS)
        .attach(lines_df)
        .withColumn("position", col("row") + col("shift"))
        .withColumn("line", col("position") - col("file_start") + 1)
    )
    header_lines_df = numbered_df.filter(col("position") == col("header_position"))
    file_headers_df = materialize(
        header_lines_df.select("file", struct("position", "text").alias("header"))
    )
    headers = sorted(
        row.text
        for row in file_headers_df.select("header.text")
        .distinct()
        .take(_MAX_HEADERS + 1)
    )
    if len(headers) > _MAX_HEADERS:
        raise ValueError(
            f"The files in {path} begin with over {_MAX_HEADERS} different lines; do they lack headers?"
        )
    with_header_df = Lookup(file_headers_df, ["file"], _MAX_BROADCAST_BLOCKS).attach(
        numbered_df
    )
    return with_header_df.select("file", "header", "position", "line", "text"), headers


def _merge_multiline_records(lines_df: DataFrame, max_record_lines: int) -> DataFrame:
    """Merge each multiline record into one row, keeping the ``position`` and ``line`` of its first line."""
    spans_df = _find_multiline_spans(lines_df, max_record_lines)
    positions_df = materialize(
        spans_df.select(explode(sequence("first", "last")).alias("position"), "first")
    )
    if positions_df.isEmpty():
        return lines_df
    sorted_lines = sort_array(collect_list(struct("position", "text")))["text"]
    merged_df = (
        lines_df.join(positions_df, "position")
        .groupBy("file", "header", "first")
        .agg(F.min("line").alias("line"), array_join(sorted_lines, "\n").alias("text"))
        .withColumnRenamed("first", "position")
    )
    return lines_df.join(positions_df, "position", "left_anti").unionByName(merged_df)


def _find_multiline_spans(lines_df: DataFrame, max_record_lines: int) -> DataFrame:
    """Return the ``first`` and ``last`` line positions of each record containing a quoted newline.

    Most lines with an odd number of quotes unambiguously open or close a field. Ambiguous lines are resolved by
    alternating backwards from the next unambiguous line, so an unclosed quote does not affect later lines.
    """
    text = col("text")
    opens = col("opens")
    closes = col("closes")
    reverse_window = Window.partitionBy("file").orderBy(desc("position"))
    segment_window = Window.partitionBy("file", "stretch").orderBy(desc("position"))
    return (
        lines_df.filter(text.contains('"') & has_unclosed_quote(text))
        .select(
            "file",
            "position",
            text.rlike(_MULTILINE_START_PATTERN).alias("opens"),
            text.rlike(_MULTILINE_END_PATTERN).alias("closes"),
        )
        .withColumn("stretch", count_if(~(opens & closes)).over(reverse_window))
        .withColumn("first", lead(when(opens, col("position"))).over(reverse_window))
        .withColumn("is_last", count_if(closes).over(segment_window) % 2 == 1)
        .filter(col("is_last") & (col("position") - col("first") < max_record_lines))
        .select("first", col("position").alias("last"))
    )
