"""Feature importance metrics for model documentation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    get,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    transform,
    when,
)

from lendwatch.columns import LABEL, LOAN_KEY, SCORE
from lendwatch.functions.values import null_to_zero
from lendwatch.models.binned_trees import TreeEnsemble
from lendwatch.models.preprocessing import ENCODED, FEATURES
from lendwatch.models.risk_model import RiskModel
from lendwatch.models.split import SEED
from lendwatch.operators.features import categorical_features, numeric_features
from lendwatch.operators.lookup import Lookup
from lendwatch.operators.metrics import performance
from lendwatch.operators.ordering import with_random_row_number
from lendwatch.operators.reshape import (
    unpivot_numeric_features,
    add_missing_feature_rows,
)
from lendwatch.session import get_parallelism
from lendwatch.sources.scratch import materialize

_BASELINE_VARIANT = ""


def univariate_auc(silver_df: DataFrame) -> DataFrame:
    """Compute the ROC-AUC of each numeric feature as a standalone score. Protective features score below 0.5."""
    features = numeric_features(silver_df)
    values_df = unpivot_numeric_features(silver_df, features, [LABEL]).filter(
        isnotnull("value")
    )
    return add_missing_feature_rows(
        performance(values_df, ["feature"], "value"), features
    ).select(
        "feature",
        null_to_zero("records").alias("loans_used"),
        null_to_zero("positives").alias("defaults_used"),
        "roc_auc",
    )


def permutation_importance(
    model: RiskModel, holdout_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the drop in ROC-AUC when each feature is permuted across the whole holdout set.

    A self-join on two random row orderings pairs each row with a donor row that supplies its permuted values.
    Each feature's encoding depends only on its own raw value, so permuting encoded values is equivalent to
    permuting raw ones, and rows are encoded and paired once for all features.
    """
    encoded_df = materialize(model.preprocessor.encode(holdout_df, [*LOAN_KEY, LABEL]))
    original_df = with_random_row_number(encoded_df, LOAN_KEY, seed + 1, "_place")
    donors_df = with_random_row_number(encoded_df, LOAN_KEY, seed + 2, "_place")
    pairs_df = original_df.join(
        donors_df.select("_place", col(ENCODED).alias("_donor")), "_place"
    )

    # Variant i permutes encoded value i. Features dropped by the model come after those, so they permute nothing.
    features = [
        *model.preprocessor.feature_names,
        *numeric_features(holdout_df),
        *categorical_features(holdout_df),
    ]
    # Scoring every variant is expensive relative to the data size, so repartition to use all cores.
    repartitioned_df = pairs_df.repartition(
        get_parallelism(holdout_df.sparkSession), *LOAN_KEY
    )
    scores_df = materialize(
        _score_variants(
            model, repartitioned_df, [*dict.fromkeys(features), _BASELINE_VARIANT]
        )
    )
    metrics_df = materialize(performance(scores_df, ["feature"]))

    # From here on there is one row per feature.
    is_baseline = col("feature") == _BASELINE_VARIANT
    baseline = Lookup(
        metrics_df.filter(is_baseline).select(col("roc_auc").alias("baseline_auc"))
    )
    return (
        baseline.attach(metrics_df.filter(~is_baseline))
        .select(
            "feature",
            col("records").alias("holdout_rows"),
            "baseline_auc",
            col("roc_auc").alias("permuted_auc"),
            (col("baseline_auc") - col("roc_auc")).alias("importance"),
        )
        .withColumn(
            "importance_rank",
            row_number().over(Window.orderBy(desc("importance"), "feature")),
        )
    )


def _score_variants(
    model: RiskModel, pairs_df: DataFrame, variant_names: list[str]
) -> DataFrame:
    """Return the label and score for each row pair and variant, with the variant name in ``feature``."""
    if isinstance(model.classifier, TreeEnsemble):
        scores = model.classifier.probabilities_borrowing(
            ENCODED, "_donor", len(variant_names)
        )
        scored_df = pairs_df.select(LABEL, scores.alias("_scores"))
        variants_df = scored_df.select(
            LABEL, posexplode_outer("_scores").alias("_variant", SCORE)
        )
        return variants_df.select(
            get(lit(variant_names), "_variant").alias("feature"), LABEL, SCORE
        )
    permuted = transform(
        ENCODED,
        lambda value, index: when(
            index == col("_variant"), get("_donor", index)
        ).otherwise(value),
    )
    variants_df = pairs_df.select(
        "*", posexplode(lit(variant_names)).alias("_variant", "feature")
    )
    vectors_df = model.preprocessor.assemble(
        variants_df.select("feature", LABEL, permuted.alias(ENCODED))
    )
    return model.score_vectors(vectors_df).drop(ENCODED, FEATURES)
