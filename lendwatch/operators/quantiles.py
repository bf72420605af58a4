"""Exact and approximate quantiles per group, without collecting a large group's values in a single task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    call_function,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    sort_array,
    struct,
    transform,
    when,
)

from lendwatch.operators.lookup import Lookup
from lendwatch.operators.ordering import (
    coalesce_for_sketch,
    in_range_slices,
    with_running_totals,
)
from lendwatch.operators.reshape import unpivot_numeric_features, posexplode_features
from lendwatch.sources.scratch import materialize

# An approximate quantile of n values has a rank error of at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000

# Inputs with up to this many values in total (16 MB of doubles) are sorted in memory.
MAX_SORTED_VALUES = 2_000_000

# A KLL sketch of this size has a rank error below 0.02% with 99% confidence. Brackets allow four times that,
# plus one rank on either side once a group has _MIN_ROWS_FOR_BRACKETING values; smaller groups need no brackets.
_BRACKET_SKETCH_SIZE = 16_384
_BRACKET_MARGIN = 0.0008
_MIN_ROWS_FOR_BRACKETING = 20_000

# A sample-based bracket extends this many standard errors to either side of the sample median.
_BRACKET_ERRORS = 4.5
_UNBOUNDED = (-math.inf, math.inf)


def approx_quantiles(value: str, probabilities: Sequence[float]) -> Column:
    """Aggregate a group into an array of approximate quantiles, one per probability; null for an empty group."""
    return percentile_approx(value, list(probabilities), SKETCH_ACCURACY)


def exact_quantiles(
    sample: DataFrame,
    keys: Sequence[str],
    steps: Sequence[int],
    parts: int,
    also: Mapping[str, Column] | None = None,
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute a per-group ``quantiles`` array of ``value`` at ``step / parts`` for each of the ascending ``steps``.

    Each quantile is linearly interpolated at position ``step * (n - 1) / parts`` of the group's n sorted values.
    Values must be finite or null; an all-null group is omitted or gets nulls. ``also`` maps column names to
    additional aggregates computed in the first pass.

    Spark's built-in ``percentile`` keeps every distinct value of a group in one task's memory. Here, a first pass
    counts the values and uses a sketch to bracket each quantile between a lower and an upper bound. Unless the
    input is small enough to sort, a second pass only counts the values outside the brackets and ranks the few
    inside, which keeps the shuffle small. Ranking is done in slices, so no task holds a whole bracket.
    The sketch affects only performance, never the result.
    """
    also = also or {}
    probabilities = [
        min(max(step / parts + sign * _BRACKET_MARGIN, 0.0), 1.0)
        for step in steps
        for sign in (-1, 1)
    ]
    sketch = kll_sketch_agg_double("value", _BRACKET_SKETCH_SIZE)
    brackets = when(
        count("value") >= _MIN_ROWS_FOR_BRACKETING,
        kll_sketch_get_quantile_double(sketch, lit(probabilities)),
    )
    aggregates = {"_size": count("value"), "_edges": brackets, **also}
    stats_df = (
        coalesce_for_sketch(sample)
        .groupBy(*keys)
        .agg(*(column.alias(name) for name, column in aggregates.items()))
    )
    stats_lookup = Lookup(stats_df, keys)

    values_df = sample.select(*keys, "value").filter(isnotnull("value"))
    if stats_lookup.sum_is_at_most("_size", max_sorted_values):
        quantiles_df = _quantiles_by_sorting(values_df, keys, steps, parts)
    else:
        quantiles_df = _quantiles_by_bracketing(
            stats_lookup.attach(values_df), keys, steps, parts
        )
    return (
        stats_lookup.attach(quantiles_df).select(*keys, "quantiles", *also)
        if also
        else quantiles_df
    )


def quantiles_from_counts(
    sliced_df: DataFrame, keys: Sequence[str], steps: Sequence[int], parts: int
) -> DataFrame:
    """Compute ``exact_quantiles`` from a sliced frequency table with a ``count`` per distinct ``value``."""
    return _interpolate_quantiles(
        _find_neighbour_rows(sliced_df, keys, ["value"], steps, parts), keys, steps
    )


def column_medians(rows: DataFrame, sizes: Mapping[str, int]) -> dict[str, float]:
    """Compute the exact median of each column's finite values. ``sizes`` gives their counts, each at least 1.

    Intended for many columns of a large table, where sketching every value dominates the cost of ``exact_quantiles``.
    Brackets are estimated from a sample instead; values outside them are only counted, and the few inside are ranked.
    If a median is outside its bracket, this falls back to ``exact_quantiles``, so sampling never affects the result.
    """
    if not sizes:
        return {}
    names, value = list(sizes), col("value")
    lower, upper = (
        get(lit(list(bounds)), "column")
        for bounds in zip(*_median_brackets(rows, sizes))
    )
    bracketed_value = (
        when(value < lower, -math.inf).when(value > upper, math.inf).otherwise(value)
    )
    counts_df = materialize(
        posexplode_features(rows, names)
        .groupBy("column", bracketed_value.alias("value"))
        .count()
    )
    sliced_df = in_range_slices(
        counts_df.filter(value.isNotNull()), ["column", "value"]
    )
    medians_df = quantiles_from_counts(sliced_df, ["column"], steps=[1], parts=2)
    medians = {
        names[col_index]: median for col_index, (median,) in medians_df.collect()
    }
    if fallback_cols := [name for name in names if not math.isfinite(medians[name])]:
        fallback_df = exact_quantiles(
            unpivot_numeric_features(rows, fallback_cols),
            ["feature"],
            steps=[1],
            parts=2,
        )
        medians |= {name: median for name, (median,) in fallback_df.collect()}
    return medians


def _median_brackets(
    rows: DataFrame, sizes: Mapping[str, int]
) -> list[Sequence[float]]:
    """Estimate a confidence interval for each column's median. Columns with fewer values get wider intervals."""
    # This fraction roughly balances the cost of sketching the sample and ranking the values inside the brackets.
    fraction = min(1.0, 6 / math.cbrt(max(sizes.values())))
    margins = [
        _BRACKET_ERRORS / (2 * math.sqrt(fraction * size)) + 1 / SKETCH_ACCURACY
        for size in sizes.values()
    ]
    probabilities = [
        0.5 + sign * min(margin, 0.5) for margin in margins for sign in (-1, 1)
    ]
    sample = coalesce_for_sketch(
        posexplode_features(rows.sample(fraction, seed=0), list(sizes))
    )
    bounds = dict(
        sample.groupBy("column").agg(approx_quantiles("value", probabilities)).collect()
    )
    return [
        (
            bounds[col_index][2 * col_index : 2 * col_index + 2]
            if bounds.get(col_index) and margin < 0.5
            else _UNBOUNDED
        )
        for col_index, margin in enumerate(margins)
    ]


def _neighbour_ranks(
    step: Column, size: Column, parts: int
) -> tuple[Column, Column, Column]:
    """Return a quantile's zero-based lower and upper ranks and the upper rank's weight, using exact arithmetic."""
    position = step * (size.cast("bigint") - 1)
    lower, upper = (
        call_function("div", position + offset, lit(parts)) for offset in (0, parts - 1)
    )
    return lower, upper, position % parts / parts


def _interpolate(lower: Column, upper: Column, weight: Column) -> Column:
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def _quantiles_by_sorting(
    values_df: DataFrame, keys: Sequence[str], steps: Sequence[int], parts: int
) -> DataFrame:
    def compute_quantile(step: Column) -> Column:
        lower, upper, weight = _neighbour_ranks(step, F.size("sorted"), parts)
        return _interpolate(
            get("sorted", lower.cast("int")), get("sorted", upper.cast("int")), weight
        )

    sorted_df = values_df.groupBy(*keys).agg(
        sort_array(collect_list("value")).alias("sorted")
    )
    return sorted_df.select(
        *keys, transform(lit(list(steps)), compute_quantile).alias("quantiles")
    )


def _quantiles_by_bracketing(
    values_df: DataFrame, keys: Sequence[str], steps: Sequence[int], parts: int
) -> DataFrame:
    """Compute quantiles from per-value counts inside the ``_edges`` brackets and one total per gap between them.

    If a target rank falls in a gap, that gap is recounted per distinct value.
    """
    value = col("value")
    bucket = when(isnull("_edges"), 1)
    for index in range(len(steps)):
        lower = get("_edges", 2 * index)
        upper = get("_edges", 2 * index + 1)
        bucket = bucket.when(value < lower, 2 * index).when(
            value <= upper, 2 * index + 1
        )
    bucketed_df = values_df.withColumn("stretch", bucket.otherwise(2 * len(steps)))
    bucket_keys = [*keys, "stretch"]

    def find_neighbours(counts_df: DataFrame) -> DataFrame:
        return _find_neighbour_rows(
            in_range_slices(counts_df, [*bucket_keys, "value"]),
            keys,
            ["stretch", "value"],
            steps,
            parts,
        )

    counts_df = materialize(
        bucketed_df.groupBy(
            *bucket_keys, when(col("stretch") % 2 == 1, value).alias("value")
        ).count()
    )
    neighbours_df = materialize(find_neighbours(counts_df))
    gaps_df = neighbours_df.filter(value.isNull()).select(*bucket_keys)
    if not gaps_df.isEmpty():
        gap_counts_df = (
            bucketed_df.join(gaps_df, bucket_keys, "left_semi")
            .groupBy(*bucket_keys, "value")
            .count()
        )
        neighbours_df = find_neighbours(
            counts_df.join(gaps_df, bucket_keys, "left_anti").unionByName(gap_counts_df)
        )
    return _interpolate_quantiles(neighbours_df, keys, steps)


def _find_neighbour_rows(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    steps: Sequence[int],
    parts: int,
) -> DataFrame:
    """For each ``step``, return the one or two frequency table rows covering its quantile's lower and upper ranks."""
    lower, upper, weight = _neighbour_ranks(col("step"), col("count_total"), parts)
    cumulative_count = col("count_so_far")
    return (
        with_running_totals(sliced_df, keys, order_cols, ["count"])
        .withColumn("step", explode(lit(list(steps))))
        .filter((cumulative_count - col("count") <= upper) & (lower < cumulative_count))
        .withColumn("weight", weight)
    )


def _interpolate_quantiles(
    neighbours_df: DataFrame, keys: Sequence[str], steps: Sequence[int]
) -> DataFrame:
    def compute_quantile(step: Column) -> Column:
        pair = F.filter("neighbours", lambda neighbour: neighbour.step == step)
        return _interpolate(
            array_min(pair).value, array_max(pair).value, array_min(pair).weight
        )

    return (
        neighbours_df.groupBy(*keys)
        .agg(collect_list(struct("step", "value", "weight")).alias("neighbours"))
        .select(*keys, transform(lit(list(steps)), compute_quantile).alias("quantiles"))
    )
