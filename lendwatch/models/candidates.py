"""Candidate classifiers for model selection and their class-balancing weights."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from lendwatch.columns import LABEL
from lendwatch.models.split import SEED

BALANCED_WEIGHT = "balanced_weight"
BOOSTING_WEIGHT = "boosting_weight"

# A copy of the label with two-class metadata. The random forest needs it to output a default probability when no
# loan has defaulted. Logistic regression must not use it, as it would treat the only class as the positive one.
TWO_CLASS_LABEL = "two_class_label"


@dataclass(frozen=True)
class ClassBalance:
    """Counts of repaid and defaulted loans in the training set."""

    repaid: int
    defaulted: int

    @classmethod
    def of(cls, train: DataFrame) -> Self:
        return cls(
            *train.agg(count_if(col(LABEL) == 0), count_if(col(LABEL) == 1)).first()
        )

    @property
    def rows(self) -> int:
        return self.repaid + self.defaulted

    def weights(self) -> dict[str, Column]:
        """Return two sample weight columns, each giving both classes the same total weight."""
        repaid = max(self.repaid, 1)
        defaulted = max(self.defaulted, 1)
        is_default = col(LABEL) == 1
        return {
            BALANCED_WEIGHT: when(is_default, self.rows / (2 * defaulted)).otherwise(
                self.rows / (2 * repaid)
            ),
            BOOSTING_WEIGHT: when(is_default, self.repaid / defaulted).otherwise(1.0),
        }


Candidate = Callable[[ClassBalance], ProbabilisticClassifier]


def logistic_regression(balance: ClassBalance) -> LogisticRegression:
    """Build an L2-regularised logistic regression with C = 1.

    Spark divides the loss by the total weight, which equals the row count, so ``regParam`` is scaled to match.
    """
    return LogisticRegression(
        labelCol=LABEL,
        weightCol=BALANCED_WEIGHT,
        family="binomial",
        maxIter=1000,
        regParam=1 / balance.rows,
        standardization=False,
    )


def random_forest(balance: ClassBalance) -> RandomForestClassifier:
    return RandomForestClassifier(
        labelCol=TWO_CLASS_LABEL,
        weightCol=BALANCED_WEIGHT,
        numTrees=40,
        maxDepth=8,
        minInstancesPerNode=30,
        featureSubsetStrategy="sqrt",
        # Avoid traversing every tree from the root for each loan at each level. The fitted trees are unchanged.
        cacheNodeIds=True,
        seed=SEED,
    )


def gradient_boosted_trees(balance: ClassBalance) -> GBTClassifier:
    return GBTClassifier(
        labelCol=LABEL,
        # Without repaid loans every boosting weight would be zero.
        weightCol=BOOSTING_WEIGHT if balance.repaid else BALANCED_WEIGHT,
        maxIter=80,
        maxDepth=4,
        stepSize=0.08,
        subsamplingRate=0.8,
        featureSubsetStrategy="0.8",
        seed=SEED,
    )


# In order of preference: ties on holdout metrics go to the earlier candidate.
CANDIDATES: Mapping[str, Candidate] = {
    "logistic_regression": logistic_regression,
    "random_forest": random_forest,
    "gradient_boosted_trees": gradient_boosted_trees,
}

BENCHMARK = "logistic_regression"


def single_candidate(name: str) -> Mapping[str, Candidate]:
    return {name: CANDIDATES[name]}
