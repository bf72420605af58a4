"""Measure distribution drift from a baseline using the Population Stability Index (PSI).

Numeric samples are DataFrames with a ``value`` column that is finite or null. ``keys`` identify separate
baselines, such as one per feature or run; ``cohort_cols`` group the sample that is compared with each baseline.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    col,
    concat,
    count,
    count_if,
    get,
    isnotnull,
    last_day,
    lit,
    posexplode,
    size,
    transform,
    try_divide,
    when,
)

from lendwatch.functions.stability import (
    MIN_BREAKS,
    bin_number,
    distinct_breaks,
    psi,
    psi_term,
    shares,
    round_to_nine_decimals,
)
from lendwatch.functions.values import format_month, month_start, null_to_zero
from lendwatch.operators.lookup import Lookup
from lendwatch.operators.ordering import coalesce_for_sketch
from lendwatch.operators.quantiles import (
    exact_quantiles,
    quantiles_from_counts,
    approx_quantiles,
)
from lendwatch.operators.reshape import unpivot_features
from lendwatch.sources.scratch import materialize

BINS = 10


def filter_earliest_month(
    df: DataFrame, keys: Sequence[str] = (), day: str = "loan_start_date"
) -> DataFrame:
    """Return the rows in each group's earliest month. Without keys, the date filter is pushed down to the scan."""
    month_end = Lookup(
        df.groupBy(*keys).agg(last_day(F.min(day)).alias("_month_end")), keys
    )
    return month_end.attach(df).filter(col(day) <= col("_month_end")).drop("_month_end")


def exact_breaks(
    sample: DataFrame, keys: Sequence[str] = (), bins: int = BINS
) -> DataFrame:
    """Compute ``breaks`` per group as its distinct interpolated quantiles, including the minimum and maximum."""
    return _quantiles_to_breaks(
        exact_quantiles(sample, keys, range(bins + 1), bins), keys
    )


def sketched_breaks(
    sample: DataFrame, keys: Sequence[str] = (), bins: int = BINS
) -> DataFrame:
    """Compute ``breaks`` in one pass from the exact min and max and approximate quantiles. All are observed values."""
    inner_edges = approx_quantiles("value", [step / bins for step in range(1, bins)])
    edges = transform(
        concat(array(F.min("value"), F.max("value")), inner_edges),
        lambda edge: edge + 0.0,
    )
    return (
        coalesce_for_sketch(sample)
        .groupBy(*keys)
        .agg(array_sort(array_distinct(edges)).alias("breaks"))
    )


@dataclass(frozen=True)
class Baseline:
    """Fixed reference distributions, stored as ``breaks``, ``baseline_size`` and ``baseline_counts`` per key.

    Bins are right-closed, and the first also includes its lower break. Out-of-range values are excluded from bin
    counts and proportions. If ``rounded`` is set, the breaks have nine decimals and values are rounded to match.
    """

    table: DataFrame
    keys: Sequence[str] = ()
    bins: int = BINS
    rounded: bool = True

    @classmethod
    def fit(
        cls,
        sample: DataFrame,
        keys: Sequence[str] = (),
        bins: int = BINS,
        exact: bool = True,
    ) -> Self:
        breaks = Lookup(
            (exact_breaks if exact else sketched_breaks)(sample, keys, bins), keys
        )
        return cls(
            _build_baseline_table(sample, breaks, keys, bins, exact), keys, bins, exact
        )

    @classmethod
    def of_counts(
        cls, counts_df: DataFrame, keys: Sequence[str] = (), bins: int = BINS
    ) -> Self:
        """Build an exact baseline from a ``count`` per distinct ``value``. Rows must already be assigned to slices."""
        quantiles_df = quantiles_from_counts(
            counts_df.filter(isnotnull("value")), keys, range(bins + 1), bins
        )
        breaks = Lookup(_quantiles_to_breaks(quantiles_df, keys), keys)
        return cls(
            _build_baseline_table(
                counts_df, breaks, keys, bins, rounded=True, weight="count"
            ),
            keys,
            bins,
        )

    def compare(
        self,
        sample: DataFrame,
        cohort_cols: Sequence[str] = (),
        weight: str | None = None,
    ) -> DataFrame:
        """Return ``size``, ``missing``, bin ``counts``, ``psi`` and the baseline columns per key and cohort.

        The PSI is null if either side is empty; otherwise it is 0 if the baseline has fewer than three breaks.
        ``weight`` names a frequency weight column. Without keys, ``sample`` may be a streaming DataFrame.
        """
        baseline = Lookup(self.table, self.keys)
        histogram_df = _histogram(
            baseline.attach(sample),
            [*self.keys, *cohort_cols],
            self.bins,
            self.rounded,
            weight,
        )
        is_comparable = (col("size") > 0) & (col("baseline_size") > 0)
        psi_value = when(size("breaks") < MIN_BREAKS, 0.0).otherwise(
            psi("counts", "baseline_counts")
        )
        return baseline.attach(histogram_df).withColumns(
            {
                "psi": when(is_comparable, psi_value),
                "baseline_size": null_to_zero("baseline_size"),
            }
        )


def explode_bins(comparison_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode a ``Baseline.compare`` result to one row per bin, with both proportions and the bin's PSI term."""
    lower_breaks = when(
        size("breaks") >= MIN_BREAKS, F.slice("breaks", 1, size("breaks") - 1)
    )
    bins_df = comparison_df.select(
        "*", posexplode(lower_breaks).alias("_bin", "lower_break")
    )
    share = get(shares("counts"), "_bin")
    baseline_share = get(shares("baseline_counts"), "_bin")
    return bins_df.select(
        *keep_cols,
        (col("_bin") + 1).alias("bin_index"),
        "lower_break",
        get("breaks", col("_bin") + 1).alias("upper_break"),
        get("counts", "_bin").alias("records"),
        share.alias("share"),
        baseline_share.alias("baseline_share"),
        psi_term(share, baseline_share).alias("psi_term"),
    )


def compute_categorical_drift(
    df: DataFrame, features: Sequence[str], day: str = "snapshot_date"
) -> DataFrame:
    """Compute the PSI and unseen value count per categorical feature and month, against the earliest month.

    Cardinality can approach the row count, so levels are matched with a shuffle join. Levels absent from a month
    are never enumerated: their PSI contribution is the total for all baseline levels minus that of those present.
    """
    monthly_df = df.filter(col(day).isNotNull()).withColumn("month", month_start(day))
    unpivoted_df = unpivot_features(monthly_df, features, ["month"])
    counts_df = materialize(
        unpivoted_df.groupBy("feature", "month", "value").agg(
            count("value").alias("rows")
        )
    )
    month_keys = ["feature", "month"]
    monthly_totals = Lookup(
        counts_df.groupBy(*month_keys).agg(F.sum("rows").alias("size")), month_keys
    )
    levels_df = monthly_totals.attach(counts_df).withColumn(
        "share", try_divide("rows", "size")
    )

    baseline_df = (
        filter_earliest_month(levels_df, day="month")
        .filter(col("value").isNotNull())
        .select("feature", "value", col("share").alias("expected"))
    )
    in_baseline = col("expected").isNotNull()
    term_if_absent = when(in_baseline, psi_term(lit(0.0), "expected"))
    baseline_totals_df = baseline_df.groupBy("feature").agg(
        count("*").alias("baseline_levels"), F.sum(term_if_absent).alias("all_vanished")
    )
    monthly_stats_df = (
        levels_df.join(baseline_df, ["feature", "value"], "left")
        .groupBy(*month_keys)
        .agg(
            F.sum("rows").alias("present_values"),
            F.sum(when(in_baseline, 0).otherwise(col("rows"))).alias("unseen_values"),
            F.sum(psi_term("share", "expected")).alias("present_terms"),
            count("expected").alias("kept_levels"),
            null_to_zero(F.sum(term_if_absent)).alias("kept_terms"),
        )
        .join(baseline_totals_df, "feature", "left")
    )
    absent_terms = when(col("kept_levels") == col("baseline_levels"), 0.0).otherwise(
        col("all_vanished") - col("kept_terms")
    )
    return monthly_stats_df.select(
        "feature",
        format_month("month").alias("snapshot_month"),
        "present_values",
        "unseen_values",
        when(col("present_values") > 0, col("present_terms") + absent_terms).alias(
            "psi"
        ),
    )


def _quantiles_to_breaks(quantiles_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return quantiles_df.select(
        *keys, distinct_breaks(array_compact("quantiles")).alias("breaks")
    )


def _build_baseline_table(
    sample: DataFrame,
    breaks: Lookup,
    keys: Sequence[str],
    bins: int,
    rounded: bool,
    weight: str | None = None,
) -> DataFrame:
    histogram_df = _histogram(breaks.attach(sample), keys, bins, rounded, weight)
    baseline_df = histogram_df.select(
        *keys, *(col(name).alias(f"baseline_{name}") for name in ("size", "counts"))
    )
    return breaks.attach(baseline_df)


def _histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    bins: int,
    rounded: bool,
    weight: str | None,
) -> DataFrame:
    """Count non-null values, nulls and values per bin for each group. ``df`` must have a ``breaks`` column."""

    def count_where(condition: Column) -> Column:
        return (
            null_to_zero(F.sum(when(condition, col(weight))))
            if weight
            else count_if(condition)
        )

    if rounded:
        df = df.withColumn("value", round_to_nine_decimals("value"))
    counts = array(
        *(count_where(col("_bin") == bin_index) for bin_index in range(1, bins + 1))
    )
    has_value = isnotnull("value")
    return (
        df.withColumn("_bin", bin_number("value", "breaks", bins))
        .groupBy(*group_cols)
        .agg(
            count_where(has_value).alias("size"),
            count_where(~has_value).alias("missing"),
            counts.alias("counts"),
        )
    )
