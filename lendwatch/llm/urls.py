"""Column expressions for parsing URLs. Any input is accepted; invalid URLs have a null host."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, nullif, regexp_extract, rtrim

_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^\s/?#:]++)(?::\d*+)?(?=[/?#]|\s*+$)([^?#]*+)([^#]*+)"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or trailing dot. The URL scheme is optional."""
    return nullif(lower(btrim(regexp_extract(url, _URL_PATTERN, 1), lit("."))), lit(""))


def extract_path(url: Column) -> Column:
    return rtrim(regexp_extract(url, _URL_PATTERN, 2))


def extract_query(url: Column) -> Column:
    """Return the query string including the leading ``?``, or an empty string if there is none."""
    return regexp_extract(url, _URL_PATTERN, 3)
