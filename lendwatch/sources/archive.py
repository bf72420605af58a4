"""Archive of run outputs, partitioned by run ID for audit and restore."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substring_index

from lendwatch.session import run_concurrently
from lendwatch.sources import datamart
from lendwatch.sources.datamart import (
    Datamart,
    run_partition_path,
    restore_empty_run_ids,
)

_TABLES = {
    "predictions": datamart.PREDICTIONS,
    "metrics": datamart.TRAINING_METRICS,
    "monitoring": datamart.MONITORING,
    "profile": datamart.SILVER_PROFILE,
    "metadata": datamart.MODEL_METADATA,
}


@dataclass(frozen=True)
class RunArchive:
    """Parquet tables partitioned as ``run_id=<id>/artifact=<name>``. Writing one run never modifies another."""

    mart: Datamart

    def store(self, run_id: str, artifact: str, df: DataFrame) -> None:
        self.mart.write(self._name(run_id, artifact), df)

    def store_runs(self, artifact: str, df: DataFrame) -> None:
        """Write an artifact for multiple runs in one pass, without a shuffle. Requires a ``run_id`` column."""
        writer = df.withColumn("artifact", lit(artifact)).write.partitionBy(
            "run_id", "artifact"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.mart.path(datamart.ARCHIVE), "overwrite"
        )

    def store_outputs(self, run_id: str) -> None:
        """Archive the datamart's current tables, metadata and notes under ``run_id``, skipping missing ones."""
        mart = self.mart
        tables = {
            **_TABLES,
            "decision": run_partition_path(datamart.DECISION_LOG, run_id),
        }
        fallback_table = run_partition_path(datamart.MONITORING_FALLBACK, run_id)
        if mart.has(fallback_table) and not mart.read(fallback_table).isEmpty():
            # Monitoring failed, so any existing monitoring table is stale output from an earlier run.
            del tables["monitoring"]
            tables["monitoring_fallback"] = fallback_table

        def archive_table(artifact: str, name: str) -> None:
            self.store(
                run_id,
                artifact,
                (
                    mart.read_metadata()
                    if name == datamart.MODEL_METADATA
                    else mart.read(name)
                ),
            )

        copy_jobs = [
            partial(archive_table, artifact, name)
            for artifact, name in tables.items()
            if mart.has(name)
        ]
        run_concurrently(mart.spark, [*copy_jobs, partial(self._store_notes, run_id)])

    def read(self, run_id: str, artifact: str) -> DataFrame:
        return self.mart.read(self._name(run_id, artifact))

    def read_or_empty(self, run_id: str, artifact: str, schema: str) -> DataFrame:
        return self.mart.read_or_empty(self._name(run_id, artifact), schema)

    def read_all(self, columns_ddl: str) -> DataFrame:
        """Read the given columns, plus ``run_id`` and ``artifact``, from all artifacts. Missing columns are null."""
        schema = f"{columns_ddl}, run_id string, artifact string"
        return restore_empty_run_ids(
            self.mart.spark.read.schema(schema).parquet(
                self.mart.path(datamart.ARCHIVE)
            )
        )

    def _store_notes(self, run_id: str) -> None:
        names = (
            datamart.FEATURE_REPORT,
            datamart.GOVERNANCE_NOTE,
            run_partition_path(datamart.DECISION_NOTES, run_id),
        )
        paths = [self.mart.path(name) for name in names if self.mart.has(name)]
        if paths:
            notes_df = self.mart.spark.read.text(
                paths, wholetext=True, recursiveFileLookup=True
            )
            note_name = substring_index("_metadata.file_path", "/reports/", -1)
            self.store(
                run_id,
                "notes",
                notes_df.select(note_name.alias("note"), col("value").alias("text")),
            )

    @staticmethod
    def _name(run_id: str, artifact: str) -> str:
        return f"{run_partition_path(datamart.ARCHIVE, run_id)}/artifact={artifact}"
