"""Filter toxic, duplicate, near-duplicate and benchmark-contaminated documents, then tokenize the rest.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages but
the last are filters that preserve the input schema and values. Every stage reads texts without truncation,
treats null text as empty, allows nulls in other columns and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lendwatch.llm import queries
from lendwatch.llm.decontamination import drop_contaminated
from lendwatch.llm.exact_dedup import drop_exact_duplicates
from lendwatch.llm.simhash import drop_near_duplicates
from lendwatch.llm.toxicity import drop_toxic
from lendwatch.session import build_session
from lendwatch.sources.scratch import TableScope, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``sf_dir``. Duplicate rows get the same result."""
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), threshold=queries.THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Keep one row with the smallest id per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or re-parameterise a benchmark item. Duplicate rows get the same result."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Empty text has no tokens."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet in shared storage.

    A stage's tables are deleted once the next stage's output is written, so at most two copies of the corpus exist.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_scope = TableScope()
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        with TableScope() as current_scope:
            docs = materialize(stage(spark, docs, sf_dir), compression="zstd")
        previous_scope.discard()
        previous_scope = current_scope
    return final_stage(spark, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the token table")
    args = parser.parse_args(argv)
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
