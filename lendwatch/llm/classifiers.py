"""Shared helpers for document classifiers: size-limited training samples and shuffle-free scoring."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    xxhash64,
)

from lendwatch.llm.batches import prepare_workers, iter_slices, sanitize_utf8

Scorer = Callable[[pa.Array], np.ndarray]


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    label_col: str,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning the hash (``draw``), ``label`` and full ``text``.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids resolve to the highest label and the
    first text in sort order.
    """
    label = col(label_col).try_cast("double")
    valid_labels = labels.select(col(id_col).alias("id"), label.alias("label")).filter(
        "id IS NOT NULL AND label IN (0, 1)"
    )
    (approx_id_count,) = valid_labels.agg(approx_count_distinct("id")).first()
    # Pre-filter by hash so that only likely candidates are shuffled and sorted, regardless of the label count.
    sample_fraction = (2 * max_rows + 100) / max(approx_id_count, 1)
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64("id"))
        .filter(col("draw") / 2.0**64 + 0.5 <= sample_fraction)
        .groupBy("id", "draw")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy("draw")
        .limit(max_rows)
    )
    sampled_docs = docs.select(
        col(id_col).alias("id"), col(text_col).alias("text")
    ).join(broadcast(sampled_labels), "id")
    return sampled_docs.groupBy("draw", "label").agg(
        F.min(sanitize_utf8("text")).alias("text")
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def score_column(docs: DataFrame, scorer: Scorer, text_col: str) -> Column:
    """Return a column that scores each row's full text with an Arrow UDF, without a shuffle."""
    prepare_workers(docs.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.zeros(0),
                    *(scorer(texts[row_slice]) for row_slice in iter_slices(texts)),
                ]
            )
        )

    return score(sanitize_utf8(text_col))
