import duckdb
import pytest
from pyspark.sql.functions import array_repeat, col, explode, xxhash64

from lendwatch.llm.bloom import BloomFilter
from lendwatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from lendwatch.llm.queries import exact_duplicate_groups
from lendwatch.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    physical_plan,
    generate_text,
)


def test_job_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(EXACT_DUPLICATE_GROUPS)
    groups = exact_duplicate_groups(spark, sample_dir)
    assert groups.columns == expected.columns
    assert sorted_rows(groups.collect()) == sorted_rows(expected.fetchall())


def test_bloom_filter_matches_all_duplicate_keys_with_few_false_positives(spark):
    # Keys 1 to 40 occur 2 to 41 times, so their counts reach and exceed the counter limit.
    duplicates_df = spark.range(1, 41).select(
        explode(array_repeat("id", col("id").cast("int"))).alias("id")
    )
    keys_df = spark.range(20_000).union(duplicates_df)
    candidates_df, unique_df = BloomFilter.of_repeats(keys_df, xxhash64("id")).split(
        keys_df, xxhash64("id")
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert set(range(1, 41)) <= candidate_ids and len(candidate_ids) < 600
    assert candidates_df.count() + unique_df.count() == keys_df.count()
    assert "Exchange hashpartitioning" not in physical_plan(unique_df)


@pytest.mark.parametrize("max_filter_words", [1, 1 << 22])
def test_skewed_group_is_exact_regardless_of_bloom_filter_size(
    spark, no_broadcasts, max_filter_words
):
    docs = make_documents(
        spark,
        [(n, "same" if n % 3 == 0 else generate_text(n, 8)) for n in range(3, 900)],
    )
    groups = find_exact_duplicates(docs, max_filter_words=max_filter_words).select(
        "doc_id", "keep_id", "group_size"
    )
    assert sorted(groups.collect()) == [
        (n, 3, 299) if n % 3 == 0 else (n, n, 1) for n in range(3, 900)
    ]


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = [
        "a b",
        "a \t\r\n\x0b\x0c b",
        "a\nb",
        " a b",
        "a\xa0b",
        "A b",
        LONG_TEXT,
        LONG_TEXT + ".",
    ]
    groups = find_exact_duplicates(make_documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [row.keep_id for row in groups.collect()] == [0, 0, 0, 3, 4, 5, 6, 7]


def test_handles_edge_case_rows_and_keeps_one_per_group(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    report = find_exact_duplicates(docs).drop("digest").collect()
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, None, 7, 7)]
    empty_text_rows = [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)]
    assert sorted_rows(report) == sorted_rows(
        [*unique_rows, *empty_text_rows, (6, 6, 2, True), (6, 6, 2, True)]
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_rows(set(EDGE_CASE_ROWS) - {(2, ""), (None, None)})


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents(spark, [])).count() == 0
