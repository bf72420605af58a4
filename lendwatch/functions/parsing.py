"""Parse raw strings into typed values. Malformed input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    trim,
    try_add,
    try_multiply,
    when,
)

from lendwatch.functions.values import ColumnOrName, as_column, finite_or_null

# Strings that represent a missing value in source data.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
)

# Type name for True/False columns, which are parsed as 1/0.
FLAG_TYPE = "flag"

# Spark's casts also accept strings such as "1d", "0x1p3" or "2024-1", so validate the format first.
# Possessive quantifiers keep matching linear on very long fields.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+([+-]?[0-9]++)(?:\.0*+)? *+\z"
_DATE_PATTERN = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z"
_CSV_FIELD_PATTERN = r',((?:"[^"]*+"|[^",]++)*+)'

# Year and month components of a duration such as "12 Years and 9 Months".
_YEARS_PATTERN = r"(?<![0-9])([0-9]++)\s*+Year"
_MONTHS_PATTERN = r"(?<![0-9])([0-9]++)\s*+Month"


def present_text(text: ColumnOrName) -> Column:
    """Return the text unchanged, or null if it exactly matches one of ``MISSING_TOKENS``."""
    text = as_column(text)
    return when(~text.isin(*MISSING_TOKENS), text)


def is_decimal(text: ColumnOrName) -> Column:
    """Check whether the text is a decimal number, allowing a sign, an exponent and surrounding spaces."""
    return as_column(text).rlike(_DECIMAL_PATTERN)


def parse_decimal(text: ColumnOrName) -> Column:
    return when(is_decimal(text), finite_or_null(as_column(text).try_cast("double")))


def whole_number(text: ColumnOrName, sql_type: str = "bigint") -> Column:
    """Parse an integer that fits ``sql_type``. A zero fractional part, as in ``12.0``, is allowed."""
    return nullif(regexp_extract(text, _INTEGER_PATTERN, 1), lit("")).try_cast(sql_type)


def calendar_day(text: ColumnOrName) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_flag(text: ColumnOrName) -> Column:
    """Parse True as 1.0 and False as 0.0, ignoring case."""
    normalized = lower(trim(text))
    return when(normalized == "true", 1.0).when(normalized == "false", 0.0)


def parse_as(text: ColumnOrName, sql_type: str) -> Column:
    """Parse a source field as its declared type."""
    if sql_type in ("int", "bigint"):
        return whole_number(text, sql_type)
    if sql_type == "double":
        return parse_decimal(text)
    if sql_type == "date":
        return calendar_day(text)
    if sql_type == FLAG_TYPE:
        return parse_flag(text)
    return present_text(text).try_cast(sql_type)


def underscored_number(text: ColumnOrName) -> Column:
    """Parse a decimal number after removing all underscores: ``__10__`` yields 10 and ``_`` yields null."""
    return parse_decimal(replace(as_column(text).cast("string"), lit("_")))


def duration_months(text: ColumnOrName) -> Column:
    """Convert "Y Years and M Months" to a total number of months.

    Each component is extracted independently and defaults to 0, so unparseable text yields 0.
    The result is null only for null input or 32-bit integer overflow.
    """
    text = as_column(text).cast("string")
    years, months = (
        concat(lit("0"), regexp_extract(text, pattern, 1)).try_cast("int")
        for pattern in (_YEARS_PATTERN, _MONTHS_PATTERN)
    )
    return try_add(try_multiply(years, lit(12)), months)


def has_unclosed_quote(line: ColumnOrName) -> Column:
    return regexp_count(line, lit('"')) % 2 == 1


def csv_rejection_reason(
    record: ColumnOrName, fields: ColumnOrName, width: Column
) -> Column:
    """Return the rejection reason if a record's fields may be misaligned with the header, otherwise null."""
    return when(has_unclosed_quote(record), "unclosed quote").when(
        size(fields) > width, "surplus fields"
    )


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of unquoted fields.

    Unlike ``from_csv``, this preserves the field count, so callers can detect missing or extra fields.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    fields = transform(
        regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1), unquote
    )
    return when(as_column(line).contains('"'), fields).otherwise(split(line, ","))
