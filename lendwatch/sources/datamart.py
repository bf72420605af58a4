"""Storage layout and I/O for the tables, models and reports that jobs produce."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit

from lendwatch.columns import NO_MODEL
from lendwatch.sources import files
from lendwatch.sources.keyed_table import KeyedTable
from lendwatch.sources.scratch import (
    create_local_dataframe,
    set_fallback_scratch_root,
    create_scratch_folder,
)
from lendwatch.sources.tables import InputConfig, MissingTableError

# Paths of outputs shared between jobs, relative to the datamart root.
SILVER = "silver/training_table"
SILVER_PROFILE = "silver/feature_summary"
TRAINING_METRICS = "gold/training_metrics"
MODEL_METADATA = "gold/model_metadata.json"
PREDICTIONS = "gold/predictions"
MONITORING = "gold/monitoring"
MONITORING_FALLBACK = "gold/monitoring_fallback"
DECISION_LOG = "gold/decision_log"
MODEL_STORE = "model_store"
FEATURE_REPORT = "reports/feature_summary.txt"
GOVERNANCE_NOTE = "reports/governance.txt"
DECISION_NOTES = "reports/decision_notes"
ARCHIVE = "archive"
FILE_QUARANTINE = "quarantine/source_files"
SCRATCH = "scratch"

METADATA_SCHEMA = "best_model string, selection_metric string, roc_auc double"
METRICS_SCHEMA = (
    "model_name string, roc_auc double, average_precision double, accuracy double"
)
PREDICTIONS_SCHEMA = (
    "loan_id bigint, customer_id bigint, loan_start_date date, target_default int, "
    "prediction_score double, prediction_label int, prediction_month string"
)
MONITORING_SCHEMA = (
    "prediction_month string, records bigint, default_rate double, avg_score double, roc_auc double, "
    "score_psi_vs_baseline double, performance_status string, stability_status string"
)


@dataclass(frozen=True)
class Datamart:
    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Return the datamart at ``root``, or a new temporary datamart if no root is given."""
        if not root:
            return cls(spark, create_scratch_folder(spark))
        mart = cls(spark, str(root).rstrip("/"))
        set_fallback_scratch_root(spark, mart.path(SCRATCH))
        return mart

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def stamp(self, *names: str) -> str:
        """Return a fingerprint that changes whenever any of the given outputs is written."""
        return files.stamp(self.spark, *map(self.path, names))

    def inputs(self, data_dir: str | InputConfig) -> InputConfig:
        """Return an input config that quarantines malformed CSV records in this datamart."""
        return InputConfig.of(data_dir, quarantine=self.path(FILE_QUARANTINE))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a directory of CSV files with headers and read it back using the original schema."""
        dialect = {"header": True, "escape": '"'}
        write_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        df.write.csv(self.path(name), mode="overwrite", **dialect, **write_options)
        # Use a null sentinel that never occurs, so unquoted empty fields stay null and quoted ones stay empty strings.
        read_options = {"mode": "FAILFAST", "multiLine": True, "nullValue": "\0"}
        return self.spark.read.csv(
            self.path(name), df.schema, **dialect, **read_options
        )

    def write_runs(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> None:
        """Write rows partitioned by ``run_id``, overwriting only the partitions present in ``df``."""
        writer = df.write.partitionBy("run_id").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(self.path(name), file_format, mode="overwrite")

    def write_text(self, name: str, text: str) -> None:
        files.write_text(self.spark, self.path(name), text)

    def read(self, name: str) -> DataFrame:
        if not self.has(name):
            raise MissingTableError(f"Table {name} is absent from {self.root}.")
        return self.spark.read.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read the table with its stored schema, or return an empty DataFrame with ``schema`` if it is missing."""
        return (
            self.read(name)
            if self.has(name)
            else create_local_dataframe(self.spark, [], schema)
        )

    def read_metadata(
        self, name: str = MODEL_METADATA, schema: str = METADATA_SCHEMA
    ) -> DataFrame:
        """Read one JSON record per file, compact or indented. Missing metadata yields one row of N/A and nulls."""
        if self.has(name):
            metadata_df = self.spark.read.json(self.path(name), schema, multiLine=True)
        else:
            metadata_df = self.spark.range(1).select(
                inline(array(from_json(lit("{}"), schema)))
            )
        return restore_empty_run_ids(metadata_df).fillna({"best_model": NO_MODEL})

    def keyed_table(self, name: str, *key_columns: str) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), key_columns)


def run_partition_path(name: str, run_id: str) -> str:
    """Return the relative path of a run's partition in a table written by ``write_runs``."""
    return f"{name}/run_id={run_id}"


def restore_empty_run_ids(df: DataFrame) -> DataFrame:
    """Replace null run IDs with empty strings, since Spark reads empty partition values back as null."""
    return df.fillna({"run_id": ""}) if "run_id" in df.columns else df
