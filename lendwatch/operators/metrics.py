"""Exact classification metrics for any number of groups at once.

Rows are pre-aggregated by distinct score, which collapses ties before the shuffle, and then ranked in
slices (see ``ordering``), so no task holds a whole group. Non-finite scores and labels other than 0 and 1
are treated as missing; rows are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from lendwatch.columns import LABEL, SCORE
from lendwatch.functions.values import (
    DEFAULT_THRESHOLD,
    binary_label,
    finite_or_null,
    null_to_zero,
)
from lendwatch.operators.ordering import (
    SLICE,
    with_running_totals,
    compute_slice_edges,
    cumulative_window,
    with_value_slices,
)
from lendwatch.sources.scratch import materialize

_CLASSES = ("positives", "negatives")

# Scores that round to the same multiple of this step are treated as ties in the approximate ROC-AUC.
SCORE_STEP = 1 / 1024


def has_score_and_label() -> Column:
    """Check that a row has both a finite score and a binary label."""
    return finite_or_null(SCORE).isNotNull() & binary_label(LABEL).isNotNull()


def performance(rows: DataFrame, keys: Sequence[str], score: str = SCORE) -> DataFrame:
    """Compute ``records``, ``default_rate``, ``avg_score`` and the exact ``roc_auc`` per group.

    ``positives`` and ``negatives`` count the rows used for the ROC-AUC: those with both a score and a label.
    Tied pairs count as 0.5, and the ROC-AUC is null unless both classes are present.
    """
    return performance_from_counts(_sliced_counts(rows, keys, score), keys)


def materialize_score_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize ``records``, ``positives`` and ``negatives`` per group and distinct ``score``, and assign slices.

    This lets callers derive multiple metrics from a single scan of the input.
    """
    counts_df = materialize(
        _score_counts(
            rows.select(*keys, LABEL, finite_or_null(SCORE).alias("score")), keys
        )
    )
    return with_value_slices(
        counts_df, "score", compute_slice_edges(counts_df, "score")
    )


def approximate_performance(
    rows: DataFrame, keys: Sequence[str], score: str = SCORE
) -> DataFrame:
    """Compute ``performance`` on scores rounded to ``SCORE_STEP`` in one pass, shuffling 1,025 counts per group."""
    exact_score = finite_or_null(score)
    rounded_score = coalesce(
        finite_or_null(rint(exact_score / SCORE_STEP) * SCORE_STEP), exact_score
    )
    counts_df = _score_counts(
        rows.select(*keys, LABEL, rounded_score.alias("score")), keys
    )
    return performance_from_counts(counts_df.withColumn(SLICE, floor("score")), keys)


def holdout_metrics(
    rows: DataFrame, keys: Sequence[str], cut_off: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute ``records``, ``positives``, ``roc_auc``, ``average_precision`` and ``accuracy`` per group.

    Only rows with both a score and a label are counted. Average precision is not interpolated: each
    positive contributes the precision at its own score.
    """
    positives, negatives = map(col, _CLASSES)
    precision = try_divide(
        "positives_so_far", col("positives_so_far") + col("negatives_so_far")
    )
    correct_count = when(col("score") >= cut_off, positives).otherwise(negatives)
    negatives_below = col("negatives_total") - col("negatives_so_far")
    doubled_u_statistic = _pairs(positives, 2 * negatives_below + negatives)
    return (
        _cumulative_class_counts(rows, keys)
        .groupBy(*keys)
        .agg(
            null_to_zero(F.sum(positives + negatives)).alias("records"),
            null_to_zero(F.sum(positives)).alias("positives"),
            _roc_auc(
                F.sum(doubled_u_statistic), F.sum(positives), F.sum(negatives)
            ).alias("roc_auc"),
            try_divide(F.sum(positives * precision), F.sum(positives)).alias(
                "average_precision"
            ),
            try_divide(F.sum(correct_count), F.sum(positives + negatives)).alias(
                "accuracy"
            ),
        )
    )


def curve_points(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the full ROC and precision-recall curves, with one point per distinct score."""
    true_positives = col("positives_so_far")
    false_positives = col("negatives_so_far")
    return _cumulative_class_counts(rows.filter(has_score_and_label()), keys).select(
        *keys,
        col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, "positives_total").alias("true_positive_rate"),
        try_divide(false_positives, "negatives_total").alias("false_positive_rate"),
        (true_positives / (true_positives + false_positives)).alias("precision_rate"),
    )


def risk_deciles(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute mean score and default rate by decile. Decile 1 is the riskiest; tied scores share a decile."""
    record_count = col("positives") + col("negatives")
    records_above = col("positives_so_far") + col("negatives_so_far") - record_count
    decile_index = call_function(
        "div", 10 * records_above, col("positives_total") + col("negatives_total")
    )
    return (
        _cumulative_class_counts(rows.filter(has_score_and_label()), keys)
        .groupBy(*keys, (decile_index + 1).cast("int").alias("decile"))
        .agg(
            F.sum(record_count).alias("records"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            (F.sum(col("score") * record_count) / F.sum(record_count)).alias(
                "avg_score"
            ),
            (F.sum("positives") / F.sum(record_count)).alias("default_rate"),
            try_divide(F.max("positives_so_far"), F.max("positives_total")).alias(
                "captured_share"
            ),
        )
    )


def confusion_by_cut_off(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and accuracy at thresholds from 0% to 100% in steps of 1%.

    Rows are binned by the highest threshold they meet, so only the histograms are exploded across thresholds.
    """
    score = greatest(least(col(SCORE), lit(1.0)), lit(-0.01))
    rounded_pct = rint(score * 100)
    score_bin = when(score >= rounded_pct / 100, rounded_pct).otherwise(rounded_pct - 1)
    histograms_df = (
        _score_counts(
            rows.filter(has_score_and_label()).select(
                *keys, LABEL, score_bin.alias("score")
            ),
            keys,
        )
        .groupBy(*keys)
        .agg(
            collect_list(struct("score", *_CLASSES)).alias("steps"),
            *(F.sum(name).alias(name) for name in _CLASSES),
        )
    )

    def count_predicted_positive(class_name: str) -> Column:
        matching_bins = F.filter(
            "steps", lambda entry: entry.score >= col("threshold_pct")
        )
        return aggregate(
            matching_bins,
            lit(0).cast("bigint"),
            lambda acc, entry: acc + entry[class_name],
        )

    positives, negatives = map(col, _CLASSES)
    true_positives = col("true_positives")
    false_positives = col("false_positives")
    return (
        histograms_df.withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .withColumns(
            {
                "true_positives": count_predicted_positive("positives"),
                "false_positives": count_predicted_positive("negatives"),
            }
        )
        .select(
            *keys,
            "threshold_pct",
            true_positives,
            false_positives,
            (negatives - false_positives).alias("true_negatives"),
            (positives - true_positives).alias("false_negatives"),
            (
                (true_positives + negatives - false_positives) / (positives + negatives)
            ).alias("accuracy"),
        )
    )


def _score_counts(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scores_df.groupBy(*keys, "score").agg(
        count("*").alias("records"),
        count_if(col(LABEL) == 1).alias("positives"),
        count_if(col(LABEL) == 0).alias("negatives"),
    )


def _sliced_counts(rows: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    scores_df = rows.select(*keys, LABEL, finite_or_null(score).alias("score"))
    return with_value_slices(
        _score_counts(scores_df, keys), "score", compute_slice_edges(scores_df, "score")
    )


def _scored_class_counts() -> dict[str, Column]:
    """Zero the class counts for null scores. The rows are kept so that their groups still appear in the result."""
    return {
        name: when(col("score").isNotNull(), col(name)).otherwise(0)
        for name in _CLASSES
    }


def _cumulative_class_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return class counts per distinct score, with running totals in descending score order."""
    counts_df = _sliced_counts(rows, keys, SCORE).withColumns(_scored_class_counts())
    return with_running_totals(counts_df, keys, ["score"], _CLASSES, descending=True)


def performance_from_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate sliced score counts into performance metrics in two stages: by slice, then by group.

    ``half_wins`` is twice the Mann-Whitney U statistic: each positive adds 1 per tied negative and 2 per
    lower-scored negative. The first stage counts negatives in the same slice, the second those in lower slices.
    """
    totals_df = counts_df.withColumns(
        {
            "defaults": col("positives"),
            "labelled": col("positives") + col("negatives"),
            "scored": when(col("score").isNotNull(), col("records")),
            "score_sum": col("score") * col("records"),
            "half_wins": _pairs(*_scored_class_counts().values()),
            **_scored_class_counts(),
        }
    )
    sum_cols = [
        name for name in totals_df.columns if name not in (*keys, SLICE, "score")
    ]
    for group_cols, order_col in (([*keys, SLICE], "score"), (keys, SLICE)):
        negatives_below = F.sum("negatives").over(
            cumulative_window(group_cols, [order_col])
        ) - col("negatives")
        doubled_u_statistic = col("half_wins") + _pairs(
            col("positives"), 2 * negatives_below
        )
        totals_df = (
            totals_df.withColumn("half_wins", doubled_u_statistic)
            .groupBy(*group_cols)
            .agg(*(F.sum(name).alias(name) for name in sum_cols))
        )
    return totals_df.select(
        *keys,
        *(null_to_zero(name).alias(name) for name in ("records", *_CLASSES)),
        try_divide("defaults", "labelled").alias("default_rate"),
        try_divide("score_sum", "scored").alias("avg_score"),
        _roc_auc(col("half_wins"), col("positives"), col("negatives")).alias("roc_auc"),
    )


def _pairs(left: Column, right: Column) -> Column:
    """Multiply counts as decimals: the product can overflow 64 bits, and equivalent models must tie exactly."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def _roc_auc(
    doubled_u_statistic: Column, positives: Column, negatives: Column
) -> Column:
    return try_divide(doubled_u_statistic.cast("double"), 2.0 * positives * negatives)
