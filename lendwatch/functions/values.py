"""Column helpers for validating and normalising numbers, labels, predictions and months."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    initcap,
    lit,
    month,
    nanvl,
    translate,
    trunc,
    when,
    year,
)

ColumnOrName = Column | str

DEFAULT_THRESHOLD = 0.5
MONTH_FORMAT = "yyyy-MM"


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def null_to_zero(count: ColumnOrName) -> Column:
    return coalesce(count, lit(0))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Use before any comparison or maximum, as Spark orders NaN above every number."""
    return nanvl(value, lit(None))


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def binary_label(label: ColumnOrName) -> Column:
    """Return the label if it is 0 or 1, otherwise null."""
    label = as_column(label)
    return when(label.isin(0, 1), label)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def predicted_label(
    score: ColumnOrName, threshold: float = DEFAULT_THRESHOLD
) -> Column:
    """Return 1 for scores at or above the threshold, or 0 for lower, null or non-finite scores."""
    return indicator(finite_or_null(score) >= threshold)


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to its month. As a grouping key, this is much cheaper than formatting each row's date."""
    return trunc(date, "month")


def format_month(date: ColumnOrName) -> Column:
    return date_format(date, MONTH_FORMAT)


def calendar_months_between(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count the month boundaries between two dates. The result is negative if ``end_date`` is in an earlier month."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def display_name(name: ColumnOrName) -> Column:
    """``random_forest`` becomes ``Random Forest``."""
    return initcap(translate(name, "_", " "))
