"""Health thresholds for monitoring a deployed model."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from lendwatch.functions.values import ColumnOrName, is_true, nan_to_null


@dataclass(frozen=True)
class Policy:
    """Monitoring thresholds. Comparisons are strict, and a null or NaN metric never counts as a breach."""

    min_auc: float = 0.60
    max_psi: float = 0.25
    max_auc_drop: float = 0.05

    def auc_breach(self, auc: ColumnOrName) -> Column:
        return is_true(nan_to_null(auc) < self.min_auc)

    def psi_breach(self, psi: ColumnOrName) -> Column:
        return is_true(nan_to_null(psi) > self.max_psi)

    def breach(self, auc: ColumnOrName, psi: ColumnOrName) -> Column:
        return self.auc_breach(auc) | self.psi_breach(psi)

    def degraded(self, auc_drop: ColumnOrName) -> Column:
        return is_true(nan_to_null(auc_drop) > self.max_auc_drop)

    def performance_status(self, auc: ColumnOrName) -> Column:
        return (
            when(self.auc_breach(auc), "review")
            .otherwise("ok")
            .alias("performance_status")
        )

    def stability_status(self, psi: ColumnOrName) -> Column:
        return (
            when(self.psi_breach(psi), "drift_alert")
            .otherwise("ok")
            .alias("stability_status")
        )


DEFAULT_POLICY = Policy()


def format_limit(limit: float) -> str:
    """Format a threshold for reports with two decimals, or at full precision if rounding would change it."""
    return f"{limit:.2f}" if float(f"{limit:.2f}") == limit else str(limit)
