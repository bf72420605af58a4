"""Transform raw feature columns into feature vectors for classifiers."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    when,
)

from lendwatch.models.categorical import (
    LEVELS_SCHEMA,
    MIN_FREQUENCY,
    CategoricalFeature,
    fit_categorical,
    with_level_indices,
)
from lendwatch.models.numeric import (
    NumericFeature,
    parse_numeric_features,
    fit_numeric,
    standardised_values,
)
from lendwatch.operators.features import categorical_features, numeric_features
from lendwatch.session import run_concurrently
from lendwatch.sources import files

FEATURES = "features"
ENCODED = "_encoded"


def nominal_metadata(num_categories: int) -> dict:
    """Return column metadata declaring the number of categories, so MLlib does not scan the data to infer it."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_categories}}


@dataclass(frozen=True)
class Preprocessor:
    """A fitted preprocessor for numeric and categorical features.

    Output vectors hold the standardised numeric features in column order, then a one-hot block per categorical feature.
    """

    numeric: Sequence[NumericFeature]
    categorical: Sequence[CategoricalFeature]
    levels: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, min_frequency: int = MIN_FREQUENCY) -> Self:
        """Fit on training data, inferring feature types from the schema and excluding IDs, dates and the label."""
        numeric, (categorical, levels_df) = run_concurrently(
            train.sparkSession,
            [
                lambda: fit_numeric(train, numeric_features(train)),
                lambda: fit_categorical(
                    train, categorical_features(train), min_frequency
                ),
            ],
        )
        return cls(numeric, categorical, levels_df)

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in (*self.numeric, *self.categorical)]

    @property
    def first_slots(self) -> list[int]:
        """The start offset of each feature in the vector, followed by the vector's total width."""
        return [
            0,
            *accumulate(
                [1] * len(self.numeric)
                + [feature.width for feature in self.categorical]
            ),
        ]

    @property
    def width(self) -> int:
        return self.first_slots[-1]

    def encode(self, df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Return ``passthrough_columns`` and an ``ENCODED`` array with one standardised value or level index per feature."""
        level_indices = array(
            *(feature.position_column for feature in self.categorical)
        ).cast("array<double>")
        encoded = concat(standardised_values(self.numeric), level_indices)
        indexed_df = with_level_indices(
            parse_numeric_features(df, self.numeric), self.categorical, self.levels
        )
        return indexed_df.select(*passthrough_columns, encoded.alias(ENCODED))

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add a ``FEATURES`` vector built from the ``ENCODED`` array, stored as sparse where that saves space."""
        num_numeric = len(self.numeric)
        numeric_vector = array_to_vector(F.slice(ENCODED, 1, num_numeric))
        columns = [
            numeric_vector.alias(
                "_numbers", metadata={"ml_attr": {"num_attrs": num_numeric}}
            )
        ]
        category_columns = [f"_category_{feature.name}" for feature in self.categorical]
        one_hot_columns = [f"_block_{feature.name}" for feature in self.categorical]
        for index, feature in enumerate(self.categorical):
            # Map unseen levels to an extra category that the encoder drops, giving an all-zero one-hot vector.
            category = coalesce(get(ENCODED, num_numeric + index), lit(feature.width))
            columns.append(
                category.alias(
                    category_columns[index],
                    metadata=nominal_metadata(feature.width + 1),
                )
            )
        df = encoded_df.select("*", *columns)
        if category_columns:
            df = (
                OneHotEncoder(inputCols=category_columns, outputCols=one_hot_columns)
                .fit(df)
                .transform(df)
            )
        assembler = VectorAssembler(
            inputCols=(
                ["_numbers", *one_hot_columns] if num_numeric else one_hot_columns
            ),
            outputCol=FEATURES,
        )
        return assembler.transform(df).drop(
            "_numbers", *category_columns, *one_hot_columns
        )

    def transform(self, df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        return self.assemble(self.encode(df, passthrough_columns)).drop(ENCODED)

    def slots(self, df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Return the vectors in long format, with each feature's ``slot`` and ``slot_value``. Unseen levels are omitted."""
        exploded_df = self.encode(df, passthrough_columns).select(
            *passthrough_columns, posexplode(ENCODED)
        )
        is_numeric = col("pos") < len(self.numeric)
        encoded = col("col")
        offset = when(is_numeric, 0).otherwise(encoded.cast("int"))
        return exploded_df.filter(encoded.isNotNull()).select(
            *passthrough_columns,
            get(lit(self.feature_names), "pos").cast("string").alias("feature"),
            (get(lit(self.first_slots), "pos") + offset).alias("slot"),
            when(is_numeric, encoded).otherwise(1.0).alias("slot_value"),
        )

    def save(self, path: str) -> None:
        self.levels.write.mode("overwrite").parquet(f"{path}/levels")
        features = {
            "numeric": [*map(asdict, self.numeric)],
            "categorical": [*map(asdict, self.categorical)],
        }
        files.write_json(self.levels.sparkSession, f"{path}/features.json", features)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        features = files.read_json(spark, f"{path}/features.json")
        return cls(
            [NumericFeature(**fields) for fields in features["numeric"]],
            [CategoricalFeature(**fields) for fields in features["categorical"]],
            spark.read.schema(LEVELS_SCHEMA).parquet(f"{path}/levels"),
        )
