"""Queries that run the corpus operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``NAME.parquet``.
"""

import os
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from lendwatch.llm.bpe import Tokenizer, encode_documents
from lendwatch.llm.decontamination import detect_contamination
from lendwatch.llm.exact_dedup import find_exact_duplicates
from lendwatch.llm.html_extraction import extract_main_text
from lendwatch.llm.quality import fit_quality, quality_scores
from lendwatch.llm.secret_scan import BASE_RULES, RULES, scan_secrets
from lendwatch.llm.simhash import find_near_duplicates
from lendwatch.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_scores

THRESHOLD = 0.7
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the one-third holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and holdout flag."""
    scores = toxicity_scores(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return _classify_scores(scores, _is_toxicity_holdout())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and whether it is in the 25% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, of=4)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~is_holdout))
    return _classify_scores(quality_scores(docs, model), is_holdout)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its duplicate group's canonical id, the group size and the text's digest."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and by verdict, and a digest of the base rules' spans.

    A document's source is used as its owner, and each document is treated as a separate repository.
    Base rule spans cover the full match, so an assignment's span starts at the key name.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    kinds = [rule.kind for rule in BASE_RULES]
    rules = [replace(rule, whole_match=rule in BASE_RULES) for rule in RULES]
    docs = read_table(spark, data_dir, "documents")
    return scan_secrets(
        docs, rules=rules, repository_col="doc_id", owner_col="source"
    ).select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_findings("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        *(
            size(filter_findings("verdict", verdict))
            .cast("bigint")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's packed token ids, token count, and digests of the ids and the decoded text.

    The vocabulary is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = Tokenizer.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    return encode_documents(docs, tokenizer, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash, with the minimum id and size of its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _classify_scores(scores: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )
