"""DuckDB reference queries for the CSV ingestion jobs."""

from lendwatch.plans.common_sql import parse_decimal, is_decimal, union
from lendwatch.sources.schemas import CUSTOMER_FEEDS, RAW_FEEDS

_NULL_MARKERS = (
    "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')"
)


def _accepted_lines(feed: str) -> str:
    """Build a subquery that parses a feed's valid lines into one string column per field."""
    names = list(RAW_FEEDS[feed].delivered_columns)
    fields = ", ".join(
        f"""CASE WHEN raw[{index}] LIKE '"%"' THEN replace(raw[{index}][2:-2], '""', '"')
            ELSE raw[{index}] END AS {name}"""
        for index, name in enumerate(names, start=1)
    )
    return f"""(
        SELECT {fields} FROM (
            SELECT line_text, regexp_extract_all(',' || line_text, ',(("[^"]*"|[^",])*)', 1) AS raw
            FROM csv_lines WHERE feed = '{feed}' QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name))
        WHERE line_text <> '' AND len(raw) <= {len(names)} AND len(string_split(line_text, '"')) % 2 = 1)"""


def _parse_integer(expr: str, dtype: str) -> str:
    return (
        rf"try_cast(regexp_extract({expr}, '^ *([+-]?[0-9]+)(\.0*)? *$', 1) AS {dtype})"
    )


def _parse_date(expr: str) -> str:
    pattern = "' *[0-9]{4}-[0-9]{2}-[0-9]{2} *'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN try_cast(trim({expr}) AS DATE) END"


def _null_if_missing(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {_NULL_MARKERS} THEN {expr} END"


_FEED_CTES = "WITH " + ", ".join(
    f"{feed} AS MATERIALIZED {_accepted_lines(feed)}" for feed in CUSTOMER_FEEDS
)
_FEATURES = [
    (feed, name, dtype)
    for feed, source in CUSTOMER_FEEDS.items()
    for name, dtype in source.delivered_columns.items()
    if name not in source.key
]

LEDGER_CSV_INGEST = f"""
    SELECT {_parse_integer("t.loan_id", "BIGINT")} AS loan_id, {_parse_integer("t.customer_id", "BIGINT")} AS customer_id,
        {_parse_date("t.loan_start_date")} AS loan_start_date, {parse_decimal("t.loan_amt")} AS loan_amt,
        {_parse_integer("t.tenure", "INTEGER")} AS tenure, {_parse_date("t.snapshot_date")} AS snapshot_date,
        {parse_decimal("t.overdue_amt")} AS overdue_amt, {parse_decimal("t.balance")} AS balance
    FROM {_accepted_lines("ledger")} t"""

FEATURE_CSV_INGEST = _FEED_CTES + union(f"""
    SELECT '{feed}' AS feed, {_parse_integer("t.customer_id", "BIGINT")} AS customer_id,
        {_parse_date("t.snapshot_date")} AS snapshot_date, '{name}' AS column_name,
        ({_null_if_missing(name) if dtype == "string" else "NULL"})::VARCHAR AS text_value,
        ({"NULL" if dtype == "string" else parse_decimal(name)})::DOUBLE AS number_value
    FROM {feed} t""" for feed, name, dtype in _FEATURES)

CSV_FEATURE_ROLES = _FEED_CTES + union(f"""
    SELECT '{feed}' AS feed, '{name}' AS column_name, count({_null_if_missing(name)}) AS present_values,
        count(*) FILTER (NOT {is_decimal(_null_if_missing(name))}) AS non_numeric_values,
        CASE WHEN non_numeric_values = 0 OR '{name}' IN ('annual_income', 'credit_history_age')
            THEN 'numeric' ELSE 'categorical' END AS feature_role
    FROM {feed}""" for feed, name, _ in _FEATURES if name not in ("full_name", "ssn"))
