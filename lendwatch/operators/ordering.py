"""Running totals and ranks for groups too large for one task.

A window over a whole group sorts it in a single task. To avoid this, each group is range-partitioned into
*slices*: contiguous ranges of the sort order, identified by the ``SLICE`` column. Rows are sorted only within
their slice, and only the per-slice totals are combined in a single task.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from lendwatch.functions.values import ColumnOrName, null_to_zero
from lendwatch.session import get_parallelism
from lendwatch.sources.scratch import materialize

SLICE = "_slice"

_HASH_SLICE_BITS = 12
_MAX_SKETCH_TASKS = 4_096
_MIN_VALUE_SLICES, _MAX_VALUE_SLICES = 32, 8_192


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Cap the partition count at the larger of ``_MAX_SKETCH_TASKS`` and the cluster parallelism, without a shuffle.

    All of a group's partial sketches are merged in one task, so their number must not grow with the data.
    """
    return df.coalesce(max(get_parallelism(df.sparkSession), _MAX_SKETCH_TASKS))


def compute_slice_edges(df: DataFrame, value_col: str) -> list[float]:
    """Compute boundaries that split a column of finite values into roughly equal-frequency slices, two per task.

    The boundaries come from a quantile sketch, so slices stay balanced even when values are tightly clustered.
    They affect only load balancing, never the results.
    """
    num_slices = min(
        max(2 * get_parallelism(df.sparkSession), _MIN_VALUE_SLICES), _MAX_VALUE_SLICES
    )
    return coalesce_for_sketch(df).approxQuantile(
        value_col,
        [step / num_slices for step in range(1, num_slices)],
        0.25 / num_slices,
    )


def with_value_slices(
    df: DataFrame, value_col: str, edges: Sequence[float]
) -> DataFrame:
    """Assign each row a slice ID, or -1 for nulls. Equal values share a slice, so pre-aggregate ties to avoid skew."""
    splits = sorted({-math.inf, 0.0, math.inf, *edges})
    sliced_df = Bucketizer(
        splits=splits, inputCol=value_col, outputCol=SLICE
    ).transform(df)
    return sliced_df.withColumn(SLICE, coalesce(col(SLICE).cast("int"), lit(-1)))


def in_range_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition rows into balanced slices. The result is materialized because the boundaries are sampled."""
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(SLICE, spark_partition_id())
    )


def cumulative_window(
    partition_cols: Sequence[ColumnOrName], order_cols: Sequence[ColumnOrName]
) -> WindowSpec:
    """Return a running-total window covering the current row and all preceding rows."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_running_totals(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``<col>_so_far`` (current row included) and ``<col>_total`` for each of ``sum_cols``, grouped by ``keys``.

    ``sliced_df`` must have a ``SLICE`` column that is non-decreasing when sorted by ``order_cols``.
    """
    direction = desc if descending else asc
    # Use one struct as both the window partition key and the join key, so they share a shuffle and null keys match.
    sliced_df = sliced_df.withColumn("_part", struct(*keys, SLICE))
    group_cols = [col("_part")[key] for key in keys]
    offset_window = cumulative_window(group_cols, [direction(col("_part")[SLICE])])
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sliced_df.groupBy("_part")
        .agg(*(null_to_zero(F.sum(name)).alias(name) for name in sum_cols))
        .select(
            "_part",
            *(
                (F.sum(name).over(offset_window) - col(name)).alias(f"{name}_so_far")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )
    slice_window = cumulative_window(
        ["_part"], [direction(name) for name in order_cols]
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(slice_window)
        for name in sum_cols
    }
    return sliced_df.join(offsets_df, "_part").withColumns(running_totals).drop("_part")


def seeded_hash(key_cols: Sequence[str], seed: int) -> Column:
    """Return a deterministic 64-bit hash of the key and seed: pseudorandom, but stable across task retries."""
    return xxhash64(lit(seed), *key_cols)


def hash_slice(hash_col: ColumnOrName) -> Column:
    """Map a hash to one of 4,096 slices by its leading bits. Hashes are uniform, so the slices are balanced."""
    return shiftright(hash_col, 64 - _HASH_SLICE_BITS)


def with_random_row_number(
    df: DataFrame, key_cols: Sequence[str], seed: int, output_col: str
) -> DataFrame:
    """Number rows from 1 to n in a reproducible random order. ``key_cols`` must uniquely identify each row."""
    row_hash = seeded_hash(key_cols, seed)
    hashed_df = df.withColumns(
        {"_draw": row_hash, SLICE: hash_slice(row_hash), "_row": lit(1)}
    )
    numbered_df = with_running_totals(hashed_df, [], ["_draw", *key_cols], ["_row"])
    return numbered_df.select(*df.columns, col("_row_so_far").alias(output_col))
