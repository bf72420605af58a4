"""Helpers for joining per-group aggregates, such as quantiles or totals, back to the source rows."""

from collections.abc import Sequence
from functools import cached_property

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from lendwatch.session import get_broadcast_threshold, get_parallelism
from lendwatch.sources.scratch import materialize, materialize_with_size

MAX_BROADCAST_ROWS = 20_000


class Lookup:
    """An eagerly evaluated, materialized lookup table with one narrow row per key.

    Materializing matters for sketches, which may give different results when a failed task is retried.
    Without keys, the single row is added as literal columns. With keys, the table is broadcast if it has
    at most ``max_broadcast_rows`` rows; a larger one is written to storage and shuffle-joined, with adaptive
    query execution handling skewed keys.
    """

    def __init__(
        self,
        summary_df: DataFrame,
        keys: Sequence[str] = (),
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> None:
        self._summary = summary_df
        self._keys = list(keys)
        self._head = summary_df.limit(max_broadcast_rows + 1).toArrow()
        self._is_small = self._head.num_rows <= max_broadcast_rows

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the lookup columns to ``df``; unmatched rows get nulls."""
        return (
            df.join(self._table, self._keys, "left")
            if self._keys
            else df.withColumns(self._literals)
        )

    def sum_is_at_most(self, column: str, limit: int) -> bool:
        """Check that a column sums to at most ``limit``. Always false if the lookup is too large to broadcast."""
        return (
            self._is_small and pc.sum(self._head[column], min_count=0).as_py() <= limit
        )

    @cached_property
    def _table(self) -> DataFrame:
        if self._is_small:
            return broadcast(
                self._summary.sparkSession.createDataFrame(
                    self._head, self._summary.schema
                )
            )
        return materialize(self._summary)

    @cached_property
    def _literals(self) -> dict[str, Column]:
        (row,) = self._head.to_pylist() or [{}]
        return {
            name: lit(row.get(name)).cast(sql_type)
            for name, sql_type in self._summary.dtypes
        }


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that has few rows per join key.

    The lookup table is materialized, then broadcast if it fits the session's broadcast threshold. Otherwise
    ``df`` is salted by ``spread_by`` and each lookup row is replicated only for the salts its key occurs with.
    This distributes hot keys across all tasks without inflating rare ones, but scans ``df`` twice.
    """
    spark = df.sparkSession
    materialized_df, size_bytes = materialize_with_size(lookup_df)
    if size_bytes <= get_broadcast_threshold(spark):
        return df.join(broadcast(materialized_df), list(join_keys), how)
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(*spread_by), lit(get_parallelism(spark)))
    )
    replicated_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(materialized_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
