"""A fitted classifier bundled with the preprocessor used to train it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import classification
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from lendwatch.columns import SCORE
from lendwatch.models.binned_trees import TreeEnsemble
from lendwatch.models.boosting import BoostedTrees
from lendwatch.models.forest import Forest
from lendwatch.models.preprocessing import ENCODED, FEATURES, Preprocessor
from lendwatch.sources import files

_ENSEMBLE_CLASSES = {
    ensemble_cls.__name__: ensemble_cls for ensemble_cls in (BoostedTrees, Forest)
}


@dataclass(frozen=True)
class RiskModel:
    name: str
    preprocessor: Preprocessor
    classifier: ProbabilisticClassificationModel | TreeEnsemble

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and each row's probability of default. Requires the features but not the label."""
        vectors_df = self.preprocessor.assemble(self.preprocessor.encode(df, keep_cols))
        return self.score_vectors(vectors_df).drop(ENCODED, FEATURES)

    def score_vectors(
        self, vectors_df: DataFrame, output_col: str = SCORE
    ) -> DataFrame:
        """Add the probability of default to encoded and assembled rows. Spark prunes unused vector columns."""
        if isinstance(self.classifier, TreeEnsemble):
            return vectors_df.select(
                "*", self.classifier.probability(ENCODED).alias(output_col)
            )
        probability = vector_to_array(self.classifier.getProbabilityCol())[1]
        return self.classifier.transform(vectors_df).select(
            *vectors_df.columns, probability.alias(output_col)
        )

    def save(self, path: str) -> None:
        spark = self.preprocessor.levels.sparkSession
        self.preprocessor.save(f"{path}/preprocessing")
        if isinstance(self.classifier, TreeEnsemble):
            self.classifier.save(spark, f"{path}/classifier")
        else:
            self.classifier.write().overwrite().save(f"{path}/classifier")
        metadata = {"name": self.name, "classifier": type(self.classifier).__name__}
        files.write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = files.read_json(spark, f"{path}/model.json")
        if ensemble_cls := _ENSEMBLE_CLASSES.get(metadata["classifier"]):
            classifier = ensemble_cls.load(spark, f"{path}/classifier")
        else:
            classifier = getattr(classification, metadata["classifier"]).load(
                f"{path}/classifier"
            )
        return cls(
            metadata["name"],
            Preprocessor.load(spark, f"{path}/preprocessing"),
            classifier,
        )


def score_with_models(
    models: Mapping[str, RiskModel], df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return a score per row and ``model_name``. Rows are encoded once, so the models must share a preprocessor."""
    preprocessor = next(iter(models.values())).preprocessor
    scored_df = preprocessor.assemble(preprocessor.encode(df, keep_cols))
    for name, model in models.items():
        scored_df = model.score_vectors(scored_df, name)
    return scored_df.unpivot(list(keep_cols), list(models), "model_name", SCORE)
