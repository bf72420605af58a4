"""Helpers for unioning and unpivoting DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, xxhash64

from lendwatch.functions.values import finite_or_null
from lendwatch.sources.scratch import create_local_dataframe


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row; an empty DataFrame contributes nulls."""
    unioned = union_by_name(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features into ``feature`` and ``value`` columns so that one aggregation covers them all."""
    return df.unpivot(list(id_columns), list(features), "feature", "value")


def unpivot_numeric_features(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric and boolean features, converting each value to a finite double or null."""
    doubles = df.selectExpr(
        *id_columns, *(f"double(`{name}`) AS `{name}`" for name in features)
    )
    return unpivot_features(doubles, features, id_columns).withColumn(
        "value", finite_or_null("value")
    )


def posexplode_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Reshape like ``unpivot_numeric_features``, but identify features by ``column`` index instead of name.

    Intended for large, wide tables. Unpivoting generates code per feature and quickly exceeds the JVM's
    compilation limit, whereas ``posexplode`` generates one short loop.
    """
    cast_exprs = ", ".join(f"double(`{name}`)" for name in features)
    return df.selectExpr(
        f"posexplode(array({cast_exprs})) AS (column, value)"
    ).withColumn("value", finite_or_null("value"))


def add_missing_feature_rows(stats: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each feature missing from the per-feature statistics."""
    all_features = create_local_dataframe(
        stats.sparkSession, zip(features), "feature string"
    )
    return all_features.join(stats, "feature", "left")


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        name for name, sql_type in df.dtypes if sql_type in ("double", "float")
    ]
    return df.withColumns(
        {name: expr(f"nanvl(`{name}`, NULL)") for name in float_columns}
    )


def content_digest(df: DataFrame) -> tuple[int, str]:
    """Return the row count and a short content hash that is independent of row order."""
    count, hash_sum = df.agg(
        F.count("*"), F.sum(xxhash64(struct("*")).cast("decimal(38,0)"))
    ).first()
    return count, f"x{int(hash_sum or 0) % 2**64:016x}"
