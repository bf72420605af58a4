"""Versioned model store. Publishing a version also deploys it; earlier versions remain available for rollback."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lendwatch.models.risk_model import RiskModel
from lendwatch.models.training import ModelSelection
from lendwatch.operators.selection import SELECTION_METRIC
from lendwatch.sources import files


class EmptyStoreError(LookupError):
    """Raised when the requested model version is not in the store."""


@dataclass(frozen=True)
class ModelStore:
    """Model store with atomic publishing: a version is visible only once committed, so interrupted saves are safe."""

    spark: SparkSession
    path: str

    def versions(self) -> list[int]:
        return [int(name) for name in files.committed_folders(self.spark, self.path)]

    def deployed_version(self) -> int:
        """Return the deployed version: the latest one, unless another was deployed after it was published."""
        redeployments = files.committed_folders(self.spark, self._redeployments())
        return (
            int(redeployments[-1].partition("-")[2])
            if redeployments
            else self.versions()[-1]
        )

    def publish(
        self,
        model: RiskModel,
        metadata: Mapping[str, Any],
        holdout_scores: DataFrame | None = None,
    ) -> int:
        """Save the model and its JSON metadata as the new deployed version and return the version number."""
        version = max(self.versions(), default=0) + 1
        version_dir = f"{self.path}/{version:06d}"
        model.save(version_dir)
        if holdout_scores is not None:
            holdout_scores.write.parquet(
                f"{version_dir}/holdout_scores", mode="overwrite"
            )
        files.write_json(
            self.spark,
            f"{version_dir}/metadata.json",
            {"best_model": model.name, **metadata},
        )
        files.commit(self.spark, version_dir)
        return version

    def publish_winner(self, selection: ModelSelection, **metadata: Any) -> int:
        """Publish the selected model along with the holdout metrics and scores of all candidates."""
        selection_metadata = {
            "selection_metric": SELECTION_METRIC,
            "roc_auc": selection.results[0].roc_auc,
            "candidates": [asdict(result) for result in selection.results],
            "signature": selection.signature,
        }
        return self.publish(
            selection.model,
            {**selection_metadata, **metadata},
            selection.holdout_scores,
        )

    def deploy(self, version: int) -> None:
        """Deploy a stored version. This is idempotent and deletes nothing."""
        if self._folder(version) != self._folder(None):
            sequence_number = (
                len(files.committed_folders(self.spark, self._redeployments())) + 1
            )
            files.commit(
                self.spark, f"{self._redeployments()}/{sequence_number:06d}-{version}"
            )

    def load(self, version: int | None = None) -> RiskModel:
        """Load the given version, defaulting to the deployed one."""
        return RiskModel.load(self.spark, self._folder(version))

    def metadata(self, version: int | None = None) -> dict[str, Any]:
        return files.read_json(self.spark, f"{self._folder(version)}/metadata.json")

    def holdout_scores(self, version: int | None = None) -> DataFrame:
        """Read the version's holdout scores, one row per holdout loan and candidate ``model_name``."""
        return self.spark.read.parquet(f"{self._folder(version)}/holdout_scores")

    def version_with(self, **metadata: Any) -> int | None:
        """Return the first version whose metadata contains the given values, or None."""
        return next(
            (
                v
                for v in self.versions()
                if metadata.items() <= self.metadata(v).items()
            ),
            None,
        )

    def _redeployments(self) -> str:
        """Return the redeployment log path. It is under the latest version, so publishing supersedes it atomically."""
        return f"{self._folder(max(self.versions(), default=1))}/redeployments"

    def _folder(self, version: int | None) -> str:
        version = self.deployed_version() if version is None else version
        version_dir = f"{self.path}/{version:06d}"
        if not files.is_committed(self.spark, version_dir):
            raise EmptyStoreError(
                f"The model store at {self.path} has no version {version}."
            )
        return version_dir
