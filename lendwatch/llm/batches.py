"""Apply Python functions to text inside Spark tasks, using size-limited slices of Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

import lendwatch
from lendwatch.llm.documents import text_or_empty
from lendwatch.sources import files
from lendwatch.sources.scratch import create_scratch_folder

SLICE_BYTES = 2 << 20

_MIN_BYTES_PER_ROW = 512
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "3m"
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def sanitize_utf8(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so that Python can decode the column."""
    return make_valid_utf8(text_or_empty(column))


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices that limit task memory. A value over ``max_bytes`` gets its own slice and is not split."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                side="right",
            )
        )
        stop = min(
            max(byte_limit_stop, start + 1),
            start + max(max_bytes // _MIN_BYTES_PER_ROW, 1),
        )
        yield slice(start, stop)
        start = stop


def map_slices(
    df: DataFrame,
    column: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each slice of rows. Slices are sized by ``column``, which must not contain nulls."""
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[column], max_bytes):
                yield transform(batch[row_slice])

    return df.mapInArrow(process_partition, schema)


def replace_column(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    result_schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace a text or binary column with derived columns, declared as a DDL string in ``result_schema``."""
    schema = StructType([*df.drop(column).schema, *StructType.fromDDL(result_schema)])
    column_names = schema.names

    def transform_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            [*batch.drop_columns(column).columns, *compute(batch[column])], column_names
        )

    return map_slices(df, column, transform_batch, schema, max_bytes)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size unless one is already configured.

    Spark's default of 10,000 rows suits narrow tables, but buffers hundreds of megabytes per task for full documents.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(lendwatch.__file__).parent
    # A package imported from an archive has already been distributed through --py-files.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        path = f"{create_scratch_folder(spark)}/lendwatch-modules.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)
