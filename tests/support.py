"""Helpers for building small test tables, and reference implementations for validating Spark results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lendwatch.sources.schemas import Source

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def as_arrow(source: Source, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the source's schema, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in source.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_source(data_dir: Path, source: Source, rows: Iterable[Mapping]) -> None:
    pq.write_table(as_arrow(source, rows), Path(data_dir) / f"{source.name}.parquet")


def read_rows(data_dir: str, source: Source) -> list[dict]:
    return pq.read_table(f"{data_dir}/{source.name}.parquet").to_pylist()


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC-AUC as the fraction of (defaulted, repaid) pairs ranked correctly, counting ties as half."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def reference_psi(
    baseline: Iterable[float], sample: Iterable[float], bin_edges: Sequence[float] = ()
) -> float:
    """Compute the population stability index (PSI). Bin edges default to the baseline's deciles."""
    baseline = np.array(list(baseline))
    sample = np.array(list(sample))
    if not bin_edges:
        bin_edges = np.unique(np.percentile(baseline, range(0, 101, 10)).round(9))
        baseline = baseline.round(9)
        sample = sample.round(9)

    def compute_bin_proportions(values: np.ndarray) -> np.ndarray:
        cumulative_counts = [
            (values < bin_edges[0]).sum(),
            *((values <= edge).sum() for edge in bin_edges[1:]),
        ]
        counts = np.diff(cumulative_counts)
        return np.where(counts > 0, counts / max(counts.sum(), 1), 0.0001)

    actual = compute_bin_proportions(sample)
    expected = compute_bin_proportions(baseline)
    return float((actual - expected) @ (np.log(actual) - np.log(expected)))


class Stop(Exception):
    """Raised to simulate a job being killed."""


def stop(*_args: object, **_options: object) -> None:
    raise Stop


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter]:
    """Collect record metrics for the Spark jobs started inside the block.

    On exit, the yielded counter holds the input (``read``) and shuffle write (``shuffled``) record counts.
    """
    sc = spark.sparkContext
    metrics = Counter()
    tag = uuid4().hex
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Stage info may be missing: Spark evicts skipped stages from the status store first.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet files in ``data_dir`` and return its Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            # Load through Arrow because DuckDB relies on Parquet statistics, which exclude NaN.
            connection.register(path.stem, pq.read_table(path))
        result = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared within ``tolerance``."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error does not reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        exact_values,
        [float(f"{value:.7f}") for value in row if isinstance(value, float)],
        [value is None for value in row],
    )
