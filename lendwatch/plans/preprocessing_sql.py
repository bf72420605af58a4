"""DuckDB reference queries for the preprocessing jobs."""

from lendwatch.plans.common_sql import (
    FINANCIAL_CATEGORICAL_COLUMNS,
    FINANCIAL_NUMERIC_COLUMNS,
    KEY,
    CLICKSTREAM_MEASURES,
    unpivot_features,
    finite_or_null,
)
from lendwatch.plans.defaults import TRAINING_END
from lendwatch.plans.silver_sql import (
    SILVER_CATEGORICAL_COLUMNS,
    SILVER_NUMERIC_COLUMNS,
    SILVER_TRAINING_TABLE,
)

_IS_TRAINING_ROW = f"snapshot_date < DATE '{TRAINING_END}'"


def _impute(value: str, fill_value: str) -> str:
    """Build SQL that replaces nulls with ``fill_value``. If that is null too, the whole column becomes null."""
    return f"CASE WHEN ({fill_value}) IS NOT NULL THEN coalesce({value}, ({fill_value})) END"


def _impute_medians(table: str, columns: list[str]) -> str:
    medians = {
        name: f"SELECT median({finite_or_null(name)}) FROM {table} WHERE {_IS_TRAINING_ROW}"
        for name in columns
    }
    imputed_columns = ", ".join(
        f"{_impute(finite_or_null(f't.{name}'), median)} AS {name}"
        for name, median in medians.items()
    )
    return f"SELECT row_seq, {_IS_TRAINING_ROW} AS trains, {imputed_columns} FROM {table} t"


def _standardise(value: str, window: str = "") -> str:
    def aggregate_training(agg_func: str) -> str:
        return f"{agg_func}({value}) FILTER (trains) OVER ({window})"

    return f"""({value} - {aggregate_training("avg")})
        / CASE WHEN {aggregate_training("min")} = {aggregate_training("max")} THEN 1 ELSE {aggregate_training("stddev_pop")} END"""


def _one_hot_indices(categorical_values: str) -> str:
    """Build a subquery that adds ``hot_index`` and ``block_width`` to unpivoted categorical values."""
    return f"""(
        WITH text_cells AS MATERIALIZED (SELECT * FROM {categorical_values}),
        modes AS (
            SELECT feature, first(x ORDER BY seen DESC, x) AS most_common
            FROM (SELECT feature, x, count(*) AS seen FROM text_cells WHERE trains AND x IS NOT NULL GROUP BY ALL)
            GROUP BY feature),
        filled AS (SELECT * REPLACE (coalesce(x, most_common) AS x) FROM text_cells LEFT JOIN modes USING (feature)),
        levels AS (
            SELECT feature, x, dense_rank() OVER (
                PARTITION BY feature ORDER BY CASE WHEN count(*) >= 20 THEN x END NULLS LAST) - 1 AS hot_index
            FROM filled WHERE trains AND x IS NOT NULL GROUP BY feature, x)
        SELECT filled.*, hot_index::INTEGER AS hot_index, coalesce(width, 0)::INTEGER AS block_width
        FROM filled LEFT JOIN levels USING (feature, x)
        LEFT JOIN (SELECT feature, max(hot_index) + 1 AS width FROM levels GROUP BY feature) USING (feature))"""


MEDIAN_IMPUTATION = f"SELECT * EXCLUDE (trains) FROM ({_impute_medians('customer_financials', FINANCIAL_NUMERIC_COLUMNS)})"

STANDARD_SCALING = f"""
    SELECT row_seq, {", ".join(f"{_standardise(f'f.{name}')} AS {name}" for name in CLICKSTREAM_MEASURES)}
    FROM ({_impute_medians("customer_clickstream", CLICKSTREAM_MEASURES)}) f"""

_MODES = {
    name: f"""
        SELECT {name} FROM customer_financials WHERE {_IS_TRAINING_ROW} AND {name} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"""
    for name in FINANCIAL_CATEGORICAL_COLUMNS
}

MODE_IMPUTATION = f"""
    SELECT row_seq, {", ".join(f"{_impute(f't.{name}', mode)} AS {name}" for name, mode in _MODES.items())}
    FROM customer_financials t"""

ONE_HOT_ENCODING = f"""
    SELECT row_seq, feature, hot_index, block_width
    FROM {_one_hot_indices(unpivot_features("customer_financials", FINANCIAL_CATEGORICAL_COLUMNS, f"row_seq, {_IS_TRAINING_ROW} AS trains", False))}"""

FEATURE_MATRIX = f"""
    WITH silver AS MATERIALIZED (
        SELECT *, loan_start_date < DATE '{TRAINING_END}' AS trains FROM ({SILVER_TRAINING_TABLE})),
    numbers AS MATERIALIZED (
        SELECT *, coalesce(x, median(x) FILTER (trains) OVER (PARTITION BY feature)) AS filled
        FROM {unpivot_features("silver", SILVER_NUMERIC_COLUMNS, f"{KEY}, trains", True)}
        QUALIFY count(x) FILTER (trains) OVER (PARTITION BY feature) > 0),
    texts AS MATERIALIZED (SELECT * FROM {_one_hot_indices(unpivot_features("silver", SILVER_CATEGORICAL_COLUMNS, f"{KEY}, trains", False))}),
    blocks AS (
        SELECT feature, (SELECT count(DISTINCT feature) FROM numbers)
            + sum(block_width) OVER (ORDER BY place) - block_width AS block_start
        FROM (SELECT DISTINCT feature, place, block_width FROM texts))
    SELECT {KEY}, feature, (dense_rank() OVER (ORDER BY place) - 1)::INTEGER AS slot,
        {_standardise("filled", "PARTITION BY feature")} AS slot_value
    FROM numbers
    UNION ALL
    SELECT {KEY}, feature, (block_start + hot_index)::INTEGER, 1
    FROM texts JOIN blocks USING (feature) WHERE hot_index IS NOT NULL"""
