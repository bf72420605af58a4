"""Numeric features: gaps filled with the exact median, then standardised.

MLlib's ``Imputer`` takes an approximate median and its ``StandardScaler`` the sample deviation. Here the
median is exact and the deviation is that of the population, so training rows get a variance of exactly 1.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, stddev_pop, transform

from lendwatch.functions.parsing import parse_decimal, parse_flag
from lendwatch.functions.values import finite_or_null
from lendwatch.operators.quantiles import (
    MAX_SORTED_VALUES,
    column_medians,
    exact_quantiles,
)
from lendwatch.operators.reshape import unpivot_numeric_features, posexplode_features

# Beyond these magnitudes, squares leave the range in which a double is precise.
_SAFE_MAGNITUDE_RANGE = (1e-100, 1e100)


@dataclass(frozen=True)
class NumericFeature:
    """What training taught about one column; ``mean`` and ``scale`` describe it after filling."""

    name: str
    median: float
    mean: float
    scale: float


def fit_numeric(train: DataFrame, columns: Sequence[str]) -> list[NumericFeature]:
    """Learn all columns at once. Those without a finite training value are left out."""
    if not columns:
        return []
    statistics = (
        _compute_stats_large
        if train.count() * len(columns) > MAX_SORTED_VALUES
        else _compute_stats_small
    )
    learned = {
        row.feature: _fit_imputed_feature(train, row)
        for row in statistics(train, columns)
    }
    return [learned[name] for name in columns if name in learned]


def parse_numeric_features(
    rows: DataFrame, features: Sequence[NumericFeature]
) -> DataFrame:
    """Parse numeric features that arrive as text, as one stray cell in a CSV file makes them; strays become gaps."""
    types = dict(rows.dtypes)
    spoiled = [
        feature.name for feature in features if types.get(feature.name) == "string"
    ]
    return rows.withColumns(
        {name: coalesce(parse_decimal(name), parse_flag(name)) for name in spoiled}
    )


def imputed_values(features: Sequence[NumericFeature]) -> Column:
    """The features as one array of doubles, with medians in place of null and non-finite values."""
    return _to_double_array(map(_imputation_sql, features))


def standardised_values(features: Sequence[NumericFeature]) -> Column:
    """``filled_values``, centred and scaled."""
    return _to_double_array(
        f"({_imputation_sql(f)} - double('{f.mean}')) / double('{f.scale}')"
        for f in features
    )


def _moment_aggregates() -> dict[str, Column]:
    return {
        "present": count("value"),
        "present_share": count("value") / count("*"),
        "mean": avg("value"),
        "deviation": stddev_pop("value"),
        "lowest": F.min("value"),
        "highest": F.max("value"),
    }


def _compute_stats_small(train: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Each feature's median and moments, in the fewest jobs."""
    return exact_quantiles(
        unpivot_numeric_features(train, columns),
        ["feature"],
        steps=[1],
        parts=2,
        also=_moment_aggregates(),
    ).collect()


def _compute_stats_large(train: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Each feature's median and moments, with the least work per row."""
    aggregates = [
        aggregate.alias(name) for name, aggregate in _moment_aggregates().items()
    ]
    by_column = posexplode_features(train, columns).groupBy("column").agg(*aggregates)
    moments = {
        columns[row.column]: row for row in sorted(by_column.collect()) if row.present
    }
    medians = column_medians(
        train, {name: row.present for name, row in moments.items()}
    )
    return [
        Row(feature=name, quantiles=[medians[name]], **row.asDict())
        for name, row in moments.items()
    ]


def _imputation_sql(feature: NumericFeature) -> str:
    value = f"try_cast(`{feature.name}` AS double)"
    return f"if(abs({value}) < double('inf'), {value}, double('{feature.median}'))"


def _to_double_array(expressions: Iterable[str]) -> Column:
    """SQL expressions as an array of doubles, computed by generated code.

    Lambdas are interpreted, so this one does no arithmetic. It keeps the array out of whole-stage code generation,
    where an expression per column would make a method too long for the JVM to compile.
    """
    return transform(
        expr(f"array({', '.join(expressions)})").cast("array<double>"),
        lambda value: value,
    )


def _fit_imputed_feature(train: DataFrame, present: Row) -> NumericFeature:
    """The filled column is a mixture of the present values and the median, so it needs no further pass.

    Only a column of extreme magnitude is read again, to take its moments in units of its own extent.
    """
    (median,) = present.quantiles
    if present.lowest == present.highest:
        return NumericFeature(present.feature, median, mean=median, scale=1.0)
    unit = 1.0
    mean = present.mean
    deviation = present.deviation
    extent = max(abs(present.lowest), abs(present.highest))
    if not _SAFE_MAGNITUDE_RANGE[0] < extent < _SAFE_MAGNITUDE_RANGE[1]:
        unit = extent
        scaled = finite_or_null(col(f"`{present.feature}`")) / extent
        mean, deviation = train.agg(avg(scaled), stddev_pop(scaled)).first()
    share = present.present_share
    gap = mean - median / unit
    scale = math.sqrt(share) * math.hypot(deviation, math.sqrt(1 - share) * gap)
    return NumericFeature(
        present.feature,
        median,
        mean=(median / unit + share * gap) * unit,
        scale=scale * unit,
    )
