"""Mode imputation and one-hot indexing for categorical features, with rare levels grouped together.

Strings are compared exactly and sorted by code point. Unseen levels get no index, unlike rare ones, so
every training level must be stored. Cardinality can approach the row count, so the levels are kept in a
lookup table and resolved with a join.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from lendwatch.functions.values import null_to_zero
from lendwatch.operators.ordering import in_range_slices, with_running_totals
from lendwatch.operators.reshape import unpivot_features
from lendwatch.sources.scratch import create_local_dataframe, materialize

MIN_FREQUENCY = 20
LEVELS_SCHEMA = "feature string, level string, position int"

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_LEVEL = 48
_MAX_LEVELS_PER_TASK = 500_000
_MAX_COMMON_LEVELS = 1_000


@dataclass(frozen=True)
class CategoricalFeature:
    """Fitted statistics for a categorical column. ``level_bytes`` is the in-memory size of its levels.

    If the vocabulary is too large to broadcast, ``common_levels`` holds the hashes of its most common levels.
    """

    name: str
    mode: str
    frequent_levels: int
    rare_levels: int
    level_bytes: int
    common_levels: Sequence[int] = ()

    @property
    def width(self) -> int:
        """The one-hot width: one position per frequent level, plus a final one shared by any rare levels."""
        return self.frequent_levels + (self.rare_levels > 0)

    @property
    def position_column(self) -> str:
        return f"_position_{self.name}"

    def filled(self) -> Column:
        return coalesce(col(self.name).cast("string"), lit(self.mode))

    def is_common(self, level: Column) -> Column:
        return (level == self.mode) | xxhash64(level).isin(list(self.common_levels))


def count_levels(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``feature`` and ``level``. Missing values are counted under the null level."""
    unpivoted_df = unpivot_features(train, columns)
    return unpivoted_df.groupBy("feature", col("value").alias("level")).agg(
        count("*").alias("rows")
    )


def summarise_levels(
    counts_df: DataFrame, columns: Sequence[str], min_frequency: int = MIN_FREQUENCY
) -> list[CategoricalFeature]:
    """Compute each column's mode (the smallest value on ties) and cardinality, omitting all-null columns."""
    is_not_null = col("level").isNotNull()
    summary_df = counts_df.groupBy("feature").agg(
        F.min(
            when(is_not_null, struct((-col("rows")).alias("minus_rows"), "level"))
        ).alias("mode"),
        null_to_zero(F.sum(when(~is_not_null, col("rows")))).alias("gaps"),
        count("level").alias("levels"),
        count_if(is_not_null & (col("rows") >= min_frequency)).alias("frequent"),
        F.sum(octet_length("level") + _BYTES_PER_LEVEL).alias("level_bytes"),
    )
    fitted = {}
    for row in summary_df.filter(col("levels") > 0).collect():
        # Imputation can push only the mode up to min_frequency, and only if no level had already reached it.
        num_frequent = row.frequent or int(
            row.gaps - row.mode.minus_rows >= min_frequency
        )
        fitted[row.feature] = CategoricalFeature(
            row.feature,
            row.mode.level,
            num_frequent,
            row.levels - num_frequent,
            row.level_bytes,
        )
    return [fitted[name] for name in columns if name in fitted]


def fit_categorical(
    train: DataFrame, columns: Sequence[str], min_frequency: int = MIN_FREQUENCY
) -> tuple[list[CategoricalFeature], DataFrame]:
    """Fit all columns together and return the features and a level-to-position lookup table."""
    spark = train.sparkSession
    if not columns:
        return [], create_local_dataframe(spark, [], LEVELS_SCHEMA)
    counts_df = materialize(count_levels(train, columns))
    features = [
        _with_common_levels(feature, counts_df)
        for feature in summarise_levels(counts_df, columns, min_frequency)
    ]
    summary_df = create_local_dataframe(
        spark,
        [(feature.name, feature.mode, feature.frequent_levels) for feature in features],
        "feature string, mode string, frequent_levels int",
    )
    levels_df = counts_df.filter(col("level").isNotNull()).join(
        broadcast(summary_df), "feature"
    )
    is_frequent = (col("rows") >= min_frequency) | (
        (col("level") == col("mode")) & (col("frequent_levels") > 0)
    )
    frequent_df = _index_levels(
        levels_df.filter(is_frequent),
        sum(feature.frequent_levels for feature in features),
    )
    rare_df = levels_df.filter(~is_frequent).select(
        "feature", "level", col("frequent_levels").alias("position")
    )
    return features, materialize(frequent_df.unionByName(rare_df))


def with_level_indices(
    rows: DataFrame,
    features: Sequence[CategoricalFeature],
    levels_df: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each feature's ``position_column``, which is null for levels not seen in training.

    A feature's levels are broadcast if they fit within ``max_broadcast_bytes``. Otherwise only the 1,000 most
    common are broadcast and the remaining rows use a shuffle join, which avoids skew from hot keys.
    """
    for feature in features:
        lookup_df = levels_df.filter(col("feature") == feature.name).select(
            col("level").alias("_level"), col("position").alias(feature.position_column)
        )
        level = feature.filled()
        join_condition = feature.filled() == col("_level")
        if feature.level_bytes <= max_broadcast_bytes:
            rows = rows.join(broadcast(lookup_df), join_condition, "left").drop(
                "_level"
            )
            continue
        common_lookup_df = broadcast(lookup_df.filter(feature.is_common(col("_level"))))
        common_df = rows.filter(feature.is_common(level)).join(
            common_lookup_df, join_condition, "left"
        )
        rows = common_df.unionByName(
            rows.filter(~feature.is_common(level)).join(
                lookup_df, join_condition, "left"
            )
        ).drop("_level")
    return rows


def _with_common_levels(
    feature: CategoricalFeature, counts_df: DataFrame
) -> CategoricalFeature:
    if feature.level_bytes <= MAX_BROADCAST_BYTES:
        return feature
    top_levels_df = (
        counts_df.filter(col("feature") == feature.name)
        .orderBy(desc("rows"), "level")
        .limit(_MAX_COMMON_LEVELS)
    )
    return replace(
        feature,
        common_levels=[
            row[0] for row in top_levels_df.select(xxhash64("level")).collect()
        ],
    )


def _index_levels(levels_df: DataFrame, num_levels: int) -> DataFrame:
    """Index each feature's levels in sorted order, range-partitioning them if there are too many for one task."""
    if num_levels <= _MAX_LEVELS_PER_TASK:
        rank = row_number().over(Window.partitionBy("feature").orderBy("level"))
    else:
        partitioned_df = in_range_slices(
            levels_df.select("feature", "level", lit(1).alias("levels")),
            ["feature", "level"],
        )
        levels_df = with_running_totals(
            partitioned_df, ["feature"], ["level"], ["levels"]
        )
        rank = col("levels_so_far")
    return levels_df.select(
        "feature", "level", (rank - 1).cast("int").alias("position")
    )
