"""DeLong test for the difference between two models' ROC-AUCs (DeLong, DeLong and Clarke-Pearson, 1988).

A default's *placement value* under a model is the fraction of repaid loans that score lower; a repaid loan's
is the fraction of defaults that score higher. Ties count as half. Placement values are computed from running
totals over distinct scores, which avoids pairwise comparisons and processing a whole run in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from lendwatch.columns import LABEL, SCORE
from lendwatch.functions.values import is_true, null_to_zero
from lendwatch.operators.lookup import skew_safe_join
from lendwatch.operators.metrics import materialize_score_counts
from lendwatch.operators.ordering import with_running_totals
from lendwatch.operators.selection import pair_with_champion_scores
from lendwatch.sources.scratch import materialize

CRITICAL_Z = 1.96

_COMPARISON_KEYS = ["run_id", "challenger", "champion"]
_SCORE_COLUMNS = ["champion_score", "challenger_score"]


def auc_difference_significance(
    holdout: DataFrame, critical_z: float = CRITICAL_Z
) -> DataFrame:
    """Compute both ROC-AUCs and the ``std_error`` of their difference, per run and challenger.

    Only loans scored by both models are used. If either class has fewer than two loans, ``std_error`` is null
    and ``significant`` is false.
    """
    loans = materialize(pair_with_champion_scores(holdout))
    shared_loans = loans.filter(isnotnull("champion_score"))
    placements = materialize(_placement_values(shared_loans))
    # Join both models' placement values to each loan. Salting avoids skew when many loans share a score.
    unpivoted = shared_loans.unpivot(
        [*_COMPARISON_KEYS, "loan_id", LABEL], _SCORE_COLUMNS, "side", "score"
    )
    placement = when(col(LABEL) == 1, col("as_positive")).otherwise(col("as_negative"))
    loan_placements = (
        skew_safe_join(
            unpivoted,
            placements,
            [*_COMPARISON_KEYS, "side", "score"],
            spread_by=["loan_id"],
            how="inner",
        )
        .groupBy(*_COMPARISON_KEYS, "loan_id", LABEL)
        .agg(
            *(
                F.max(when(col("side") == side, placement)).alias(side)
                for side in _SCORE_COLUMNS
            )
        )
    )

    def mask_by_label(label: int, value: Column) -> Column:
        return when(col(LABEL) == label, value)

    placement_diff = col("champion_score") - col("challenger_score")
    positives = count_if(col(LABEL) == 1)
    negatives = count_if(col(LABEL) == 0)
    champion_auc, challenger_auc = (
        try_divide(
            F.sum(mask_by_label(1, col(side)).cast("decimal(28,0)")).cast("double"),
            2.0 * positives * negatives,
        )
        for side in _SCORE_COLUMNS
    )
    variance = sum(
        try_divide(
            var_samp(mask_by_label(label, placement_diff)),
            4.0 * class_count * other_count * other_count,
        )
        for label, class_count, other_count in (
            (1, positives, negatives),
            (0, negatives, positives),
        )
    )
    stats = loan_placements.groupBy(_COMPARISON_KEYS).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        champion_auc.alias("champion_auc"),
        challenger_auc.alias("challenger_auc"),
        sqrt(variance).alias("std_error"),
    )
    significant = is_true(
        col("champion_auc") - col("challenger_auc") > critical_z * col("std_error")
    )
    return (
        loans.select(_COMPARISON_KEYS)
        .distinct()
        .join(stats, _COMPARISON_KEYS, "left")
        .withColumns(
            {
                "positives": null_to_zero("positives"),
                "negatives": null_to_zero("negatives"),
                "significant": significant,
            }
        )
    )


def _placement_values(shared_loans: DataFrame) -> DataFrame:
    """Compute the positive- and negative-class placement values for each model's distinct scores.

    Values are unnormalized counts: a concordant pair adds 2 and a tie adds 1.
    """
    group_keys = [*_COMPARISON_KEYS, "side"]
    counts = materialize_score_counts(
        shared_loans.unpivot([*_COMPARISON_KEYS, LABEL], _SCORE_COLUMNS, "side", SCORE),
        group_keys,
    )
    positives_above = col("positives_total") - col("positives_so_far")
    return with_running_totals(
        counts, group_keys, ["score"], ["positives", "negatives"]
    ).select(
        *group_keys,
        "score",
        (2 * col("negatives_so_far") - col("negatives")).alias("as_positive"),
        (2 * positives_above + col("positives")).alias("as_negative"),
    )
