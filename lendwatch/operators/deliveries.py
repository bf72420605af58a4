"""Parse CSV deliveries ingested as a table of numbered lines, with multiple files per feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from lendwatch.functions.parsing import (
    csv_fields,
    csv_rejection_reason,
    is_decimal,
    parse_as,
    present_text,
)
from lendwatch.functions.values import null_to_zero
from lendwatch.operators.features import FREE_TEXT_NUMERIC_COLUMNS, PII_COLUMNS
from lendwatch.operators.lookup import Lookup
from lendwatch.sources.schemas import SNAPSHOT_KEY, Source
from lendwatch.sources.scratch import create_local_dataframe

# Each file adds only its header's line ID to the broadcast table.
_MAX_BROADCAST_FILES = 500_000


def split_lines(lines_df: DataFrame, sources: Mapping[str, Source]) -> DataFrame:
    """Parse the given feeds' data lines into ``fields``, with a ``rejection`` reason that is null for valid lines.

    The first line of each file is its header. Headers and empty lines are dropped.
    """
    lines_df = lines_df.filter(col("feed").isin(*sources))
    header_ids_df = lines_df.groupBy("feed", "file_name").agg(
        F.min("line_id").alias("line_id")
    )
    headers = Lookup(
        header_ids_df.select("line_id", lit(True).alias("_header")),
        ["line_id"],
        _MAX_BROADCAST_FILES,
    )
    expected_field_count = coalesce(
        *(
            when(col("feed") == feed, len(source.delivered_columns))
            for feed, source in sources.items()
        )
    )
    return (
        headers.attach(lines_df)
        .filter(isnull("_header") & (col("line_text") != ""))
        .drop("_header")
        .withColumn("fields", csv_fields("line_text"))
        .withColumn(
            "rejection",
            csv_rejection_reason("line_text", "fields", expected_field_count),
        )
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("rejection").isNotNull()).drop("fields")


def extract_text_columns(parsed_df: DataFrame, feed: str, source: Source) -> DataFrame:
    """Return ``line_id`` and the declared columns as strings for a feed's valid lines. Short lines are null-padded."""
    valid_df = parsed_df.filter((col("feed") == feed) & col("rejection").isNull())
    fields = (
        get("fields", index).alias(name)
        for index, name in enumerate(source.delivered_columns)
    )
    return valid_df.select("line_id", *fields)


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {name: parse_as(name, sql_type) for name, sql_type in column_types.items()}
    )


def unpivot_feed_values(typed_df: DataFrame, source: Source) -> DataFrame:
    """Unpivot a typed customer feed to one ``text_value`` or ``number_value`` per row and feature."""
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")
    structs = (
        struct(
            lit(name).alias("column_name"),
            (col(name) if sql_type == "string" else null_string).alias("text_value"),
            (null_double if sql_type == "string" else col(name)).alias("number_value"),
        )
        for name, sql_type in source.delivered_columns.items()
        if name not in SNAPSHOT_KEY
    )
    return typed_df.select(*SNAPSHOT_KEY, inline(array(*structs)))


def infer_feature_roles(
    parsed_df: DataFrame, sources: Mapping[str, Source]
) -> DataFrame:
    """Infer whether each feature is numeric or categorical.

    A single non-numeric value makes a column categorical, unless it is in ``FREE_TEXT_NUMERIC_COLUMNS``.
    """
    declared_features = [
        (feed, index, name)
        for feed, source in sources.items()
        for index, name in enumerate(source.delivered_columns)
        if name not in (*SNAPSHOT_KEY, *PII_COLUMNS)
    ]
    valid_fields = when(col("rejection").isNull(), col("fields"))
    counts_df = (
        parsed_df.select("feed", posexplode(valid_fields).alias("index", "field"))
        .filter(present_text("field").isNotNull())
        .groupBy("feed", "index")
        .agg(
            count("*").alias("present"), count_if(~is_decimal("field")).alias("strays")
        )
    )
    is_categorical = (col("strays") > 0) & ~col("column_name").isin(
        *FREE_TEXT_NUMERIC_COLUMNS
    )
    return (
        create_local_dataframe(
            parsed_df.sparkSession,
            declared_features,
            "feed string, index int, column_name string",
        )
        .join(counts_df, ["feed", "index"], "left")
        .select(
            "feed",
            "column_name",
            null_to_zero("present").alias("present_values"),
            null_to_zero("strays").alias("non_numeric_values"),
            when(is_categorical, "categorical")
            .otherwise("numeric")
            .alias("feature_role"),
        )
    )
