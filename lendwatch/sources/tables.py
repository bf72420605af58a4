"""Readers for input tables stored as Parquet or as CSV files with headers."""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from lendwatch.functions.parsing import parse_as, present_text
from lendwatch.operators.reshape import content_digest
from lendwatch.session import run_concurrently
from lendwatch.sources import csv_files, files
from lendwatch.sources.schemas import CUSTOMER_FEEDS, SOURCES, Source
from lendwatch.sources.scratch import TableScope, create_local_dataframe, materialize

log = logging.getLogger(__name__)

_ID_COLUMNS = ("loan_id", "customer_id")


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist."""


class MissingColumnError(ValueError):
    """Raised when a source is missing a required column."""


@dataclass(frozen=True)
class InputConfig:
    """Source locations and read options. Every job accepts this in place of a directory path.

    ``paths`` maps source names to locations outside ``folder``; CSV files may be compressed.
    ``id_type`` is the data type of all loan and customer IDs. It defaults to string if any source is CSV, which is
    lossless; it is never inferred from values. ``loaded_before`` keeps only rows loaded before the given date.
    Malformed CSV records are dropped, counted in the log and written to the ``quarantine`` directory if one is set.
    """

    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)
    id_type: str | None = None
    loaded_before: date | None = None
    max_record_lines: int = csv_files.MAX_RECORD_LINES
    quarantine: str | None = None

    @classmethod
    def of(cls, data_dir: "str | Inputs", **defaults: object) -> Self:
        """Build a config from a path or an existing config, filling unset options from ``defaults``."""
        config = data_dir if isinstance(data_dir, cls) else cls(str(data_dir))
        return replace(
            config,
            **{
                name: value
                for name, value in defaults.items()
                if getattr(config, name) is None
            },
        )


def find_source(
    spark: SparkSession, data_dir: str | InputConfig, source: Source
) -> str | None:
    """Return the configured path, or else ``name.parquet``, ``name.csv`` or directory ``name``; None if missing."""
    config = InputConfig.of(data_dir)
    default_paths = [
        f"{config.folder}/{source.name}{suffix}" for suffix in (".parquet", ".csv", "")
    ]
    paths = (
        [config.paths[source.name]] if source.name in config.paths else default_paths
    )
    return next((path for path in paths if files.exists(spark, path)), None)


def read_source(
    spark: SparkSession, data_dir: str | InputConfig, source: Source
) -> DataFrame:
    """Read a source with its declared column names and types; undeclared columns pass through."""
    config = InputConfig.of(data_dir)
    path = require_source(spark, config, source)
    id_type = config.id_type or ("string" if _has_csv_source(spark, config) else None)
    if _is_csv(spark, path):
        df = _read_csv_source(spark, path, source, id_type, config)
    else:
        df = _read_parquet_source(spark, path, source, id_type)
    if config.loaded_before and "loaded_at" in df.columns:
        return df.filter(
            col("loaded_at") < lit(config.loaded_before).cast("timestamp_ntz")
        )
    return df


def read_source_or_empty(
    spark: SparkSession, data_dir: str | InputConfig, source: Source
) -> DataFrame:
    try:
        return read_source(spark, data_dir, source)
    except MissingTableError:
        return create_local_dataframe(spark, [], source.schema)


def read_customer_feeds(
    spark: SparkSession, data_dir: str | InputConfig
) -> dict[str, DataFrame]:
    """Read the financials, attributes and clickstream feeds and return them in feature order."""
    read_tasks = [
        partial(read_source, spark, data_dir, source)
        for source in CUSTOMER_FEEDS.values()
    ]
    return dict(zip(CUSTOMER_FEEDS, run_concurrently(spark, read_tasks), strict=True))


def stream_source(
    spark: SparkSession,
    data_dir: str | InputConfig,
    source: Source,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the source's existing and newly arriving Parquet files using its declared schema."""
    path = require_source(spark, data_dir, source)
    if not files.is_folder(spark, path):
        # File streams require a directory or glob, so wrap a single file in a glob that matches only that file.
        parent_dir, _, filename = path.rpartition("/")
        path = f"{files.escape_glob(parent_dir)}/{{{filename}}}"
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(source.schema).options(**options).parquet(path)


def require_source(
    spark: SparkSession, data_dir: str | InputConfig, source: Source
) -> str:
    """Return the path from ``find_source``, raising ``MissingTableError`` if the source does not exist."""
    config = InputConfig.of(data_dir)
    path = find_source(spark, config, source)
    if path is None:
        raise MissingTableError(
            f"Source {source.name} is absent from {config.paths.get(source.name, config.folder)}."
        )
    return path


def _is_csv(spark: SparkSession, path: str) -> bool:
    """Detect CSV from the path's extension, falling back to the extensions of the files it contains."""
    if extension_match := re.search(r"\.(csv|parquet)(\.\w+)?/?$", path):
        return extension_match[1] == "csv"
    return bool(files.glob_status(spark, f"{files.escape_glob(path)}/*.{{csv,csv.gz}}"))


def _has_csv_source(spark: SparkSession, config: InputConfig) -> bool:
    source_names = ",".join(source.name for source in SOURCES)
    entries = files.glob_status(
        spark, f"{files.escape_glob(config.folder)}/{{{source_names}}}{{,.csv}}"
    )
    paths = [
        *config.paths.values(),
        *(f"{config.folder}/{entry.name}" for entry in entries),
    ]
    return any(_is_csv(spark, path) for path in paths)


def _read_parquet_source(
    spark: SparkSession, path: str, source: Source, id_type: str | None
) -> DataFrame:
    """Read a Parquet source. String IDs are cast only if ``id_type`` is set; an invalid one then fails the job."""
    df = _normalize_column_names(spark.read.parquet(path), source)
    dtypes = dict(df.dtypes)
    id_types = {
        name: id_type or (dtypes[name] if dtypes[name] == "string" else "bigint")
        for name in _ID_COLUMNS
        if name in dtypes
    }

    def cast_column(name: str, target_type: str) -> Column:
        if dtypes[name] != "string":
            return col(name).try_cast(target_type)
        return (
            col(name).cast(target_type)
            if name in id_types
            else parse_as(name, target_type)
        )

    target_types = source.columns | id_types
    casts = {
        name: cast_column(name, dtype)
        for name, dtype in target_types.items()
        if dtypes.get(name, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df


def _read_csv_source(
    spark: SparkSession, path: str, source: Source, id_type: str, config: InputConfig
) -> DataFrame:
    """Read a CSV source, deriving ``row_seq`` from line order if missing. Customer feeds keep fractional counts."""
    with TableScope() as lines_scope:
        raw_df = csv_files.read_csv(spark, path, config.max_record_lines)
    if "row_seq" not in map(str.lower, raw_df.columns):
        raw_df = raw_df.withColumn("row_seq", col("_record.position").cast("string"))
    raw_df = _normalize_column_names(raw_df, source)
    id_types = {name: id_type for name in _ID_COLUMNS if name in raw_df.columns}
    id_errors = (
        when(
            present_text(n).isNotNull() & parse_as(n, id_type).isNull(),
            f"unreadable {n}",
        )
        for n in id_types
    )
    reject_reason = coalesce("_record.rejection", *id_errors)
    rejected_record = when(
        reject_reason.isNotNull(), col("_record").withField("rejection", reject_reason)
    )
    raw_df = materialize(
        raw_df.withColumn("_record", rejected_record), csv_files.TEXT_COMPRESSION
    )
    lines_scope.discard()
    _quarantine_records(
        raw_df.filter(isnotnull("_record")).select("_record.*").drop("position"),
        source,
        config.quarantine,
    )

    valid_df = raw_df.filter(isnull("_record")).drop("_record")
    inferred_types = csv_files.infer_types(
        valid_df,
        [name for name in valid_df.columns if name not in source.columns | id_types],
    )
    target_types = (
        source.columns
        | (source.measured_columns if source in CUSTOMER_FEEDS.values() else {})
        | id_types
        | inferred_types
    )
    return valid_df.select(
        *(parse_as(name, target_types[name]).alias(name) for name in valid_df.columns)
    )


def _quarantine_records(
    rejected_df: DataFrame, source: Source, quarantine_dir: str | None
) -> None:
    """Quarantine rejected records by content hash, so reruns are idempotent and other rejects never overwrite them."""
    count, digest = content_digest(rejected_df)
    if count:
        log.warning(
            "Source %s: %d malformed records were left out.", source.name, count
        )
    if count and quarantine_dir:
        quarantine_df = rejected_df.select(lit(source.name).alias("source_name"), "*")
        quarantine_df.write.mode("overwrite").parquet(
            f"{quarantine_dir}/delivery={digest}"
        )


def _normalize_column_names(df: DataFrame, source: Source) -> DataFrame:
    """Match declared columns case-insensitively and sanitize other names, as dots would parse as field access."""
    names = [
        name.lower() if name.lower() in source.columns else re.sub(r"[.`]", "_", name)
        for name in df.columns
    ]
    missing_columns = [name for name in source.required if name not in names]
    if missing_columns:
        raise MissingColumnError(
            f"Source {source.name} lacks required columns: {', '.join(missing_columns)}."
        )
    return df if names == df.columns else df.toDF(*names)
