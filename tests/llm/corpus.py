"""Synthetic text and edge-case tables for testing the corpus operators."""

import random
from collections.abc import Iterable
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendwatch.sources.scratch import create_local_dataframe

WORDS = [
    "".join(syllables)
    for syllables in product("ba de fi go ku la mé no pü ri sa to".split(), repeat=3)
]

# Column names that the operators use internally.
CLASHING_NAMES = """
    id key row group keep_id score digest fingerprint words template hash host version findings match decision
    token_ids license _salt _block _word
    """.split()


def generate_text(seed: int, num_words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


LONG_TEXT = generate_text(0, 150_000)

# Covers null, empty and very long texts, null IDs, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG_TEXT),
    (None, generate_text(5)),
    (None, None),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (7, generate_text(7)),
    (7, generate_text(8) + " 😀 \x00 字"),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id`` and ``text``, plus a null column for each clashing name."""
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(None).cast("string")
            for name in CLASHING_NAMES
            if name not in df.columns
        }
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def sorted_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
