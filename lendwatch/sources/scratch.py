"""Materialize intermediate tables to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextvars import ContextVar
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendwatch.sources import files

_SCRATCH_ROOT_KEY = "spark.lendwatch.rootScratch"

_scope: ContextVar["TableScope | None"] = ContextVar("scope", default=None)


class TableScope:
    """Tracks the tables materialized inside its ``with`` block so long-running jobs can delete them early."""

    def __init__(self) -> None:
        self.removals: list[Callable[[], object]] = []

    def __enter__(self) -> Self:
        self._token = _scope.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _scope.reset(self._token)

    def discard(self) -> None:
        """Delete the tracked tables. DataFrames derived from them can no longer be evaluated."""
        while self.removals:
            self.removals.pop()()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a cluster uses the folder of ``offer_scratch``, and a single machine a temporary one.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_root:
        return scratch_root
    if sc.master.partition("[")[0] == "local":
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendwatch-"))
        return sc.getCheckpointDir()
    if scratch_root := spark.conf.get(_SCRATCH_ROOT_KEY, None):
        return scratch_root
    raise RuntimeError(
        "Give the job a root, or set spark.checkpoint.dir to a folder that every executor can reach."
    )


def set_fallback_scratch_root(spark: SparkSession, path: str) -> None:
    """Name a folder that every executor can reach, for a cluster that has no ``spark.checkpoint.dir``."""
    spark.conf.set(_SCRATCH_ROOT_KEY, path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the scratch root. It is deleted on application exit."""
    scratch_dir = _new_scratch_path(spark)
    files.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def materialize(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Evaluate the DataFrame once and truncate its lineage.

    Uses Parquet rather than a checkpoint so downstream reads benefit from column pruning and the
    planner has size statistics when choosing a join strategy.
    """
    return _materialize_to_parquet(df, compression)[0]


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its on-disk size in bytes."""
    materialized_df, path = _materialize_to_parquet(df, "snappy")
    return materialized_df, files.size_in_bytes(df.sparkSession, path)


def _materialize_to_parquet(df: DataFrame, compression: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    scratch_dir = _new_scratch_path(spark)
    cleanup = files.make_temporary_folder(spark, scratch_dir)
    if scope := _scope.get():
        scope.removals.append(cleanup)
    path = f"{scratch_dir}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path), path


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{get_scratch_root(spark).rstrip('/')}/lendwatch-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint to shared storage, truncating lineage while preserving partitioning and row order."""
    sc = df.sparkSession.sparkContext
    scratch_root = get_scratch_root(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root)
    return df.checkpoint()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
