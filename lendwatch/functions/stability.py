"""Population Stability Index (PSI) calculations over arrays of bin edges and bin counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_sort,
    floor,
    get,
    greatest,
    lit,
    log,
    signum,
    transform,
    when,
    zip_with,
)

from lendwatch.functions.values import ColumnOrName, as_column

# Fraction assigned to empty bins to avoid log(0).
EMPTY_BIN_FRACTION = 0.0001

# Fewer edges give at most one bin, which cannot reveal a distribution shift.
MIN_BREAKS = 3

_ROUNDING_SCALE = 1e9


def round_to_nine_decimals(value: ColumnOrName) -> Column:
    """Round so that floating-point error in an interpolated edge cannot move boundary values to another bin.

    Ties round away from zero, matching Spark's built-in rounding without allocating a BigDecimal per row.
    """
    value = as_column(value)
    rounded = (
        signum(value) * floor(F.abs(value) * _ROUNDING_SCALE + 0.5) / _ROUNDING_SCALE
    )
    return when(F.abs(value) < 2**52 / _ROUNDING_SCALE, rounded).otherwise(value)


def distinct_breaks(quantiles: ColumnOrName) -> Column:
    """Return sorted, distinct bin edges from quantiles. Adding zero converts -0.0 to 0.0 for deduplication."""
    return array_sort(
        array_distinct(transform(quantiles, lambda q: round_to_nine_decimals(q) + 0.0))
    )


def bin_number(value: ColumnOrName, breaks: ColumnOrName, max_bins: int) -> Column:
    """Return the value's 1-based bin index among ``[b0, b1], (b1, b2], ...``, or null if it is out of range."""
    value = as_column(value)
    bin_expr = when(value < get(breaks, 0), None)
    for bin_index in range(1, max_bins + 1):
        bin_expr = bin_expr.when(value <= get(breaks, bin_index), bin_index)
    return bin_expr


def shares(counts: ColumnOrName) -> Column:
    """Convert counts to fractions of their total. Return zeros if the total is 0."""
    total = aggregate(counts, lit(0.0), lambda acc, count: acc + count)
    return transform(counts, lambda count: count / greatest(total, lit(1.0)))


def psi_term(actual: ColumnOrName, expected: ColumnOrName) -> Column:
    """Compute one bin's PSI term. Zero and null fractions become ``EMPTY_BIN_FRACTION``, without renormalising."""
    a, e = (
        when(fraction > 0, fraction).otherwise(EMPTY_BIN_FRACTION)
        for fraction in map(as_column, (actual, expected))
    )
    return (a - e) * log(a / e)


def psi(counts: ColumnOrName, baseline_counts: ColumnOrName) -> Column:
    """Compute the PSI between two histograms with the same bins."""
    terms = zip_with(shares(counts), shares(baseline_counts), psi_term)
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
