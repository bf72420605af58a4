"""Run-over-run comparisons. A run ID is the run's start time, formatted to sort chronologically."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    regexp_replace,
    struct,
    when,
)

from lendwatch.columns import SCORE
from lendwatch.functions.values import DEFAULT_THRESHOLD, finite_or_null
from lendwatch.operators.drift import Baseline
from lendwatch.operators.lookup import Lookup

RUN = "run_id"


def to_utc(run_time: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return run_time.astimezone(UTC) if run_time.tzinfo else run_time


def format_run_id(run_time: datetime) -> str:
    return f"{to_utc(run_time):%Y%m%d_%H%M%S}"


def format_run_time(run_id: str = RUN) -> Column:
    """Format a run ID as yyyy-MM-dd HH:mm:ss regardless of session time zone; invalid timestamps yield null."""
    pattern = r"\A([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})\z"
    formatted = regexp_replace(run_id, pattern, "$1-$2-$3 $4:$5:$6")
    return when(
        col(run_id).rlike(pattern) & formatted.try_cast("timestamp_ntz").isNotNull(),
        formatted,
    )


def filter_latest_run(df: DataFrame) -> DataFrame:
    """Filter to the latest run ID, using a predicate that is pushed down to the scan."""
    latest = Lookup(df.agg(F.max(RUN).alias("_latest")))
    return latest.attach(df).filter(col(RUN) == col("_latest")).drop("_latest")


def get_adjacent_runs(df: DataFrame) -> Lookup:
    """Return each run's ``previous_run_id`` and ``next_run_id``. The window processes only one row per run."""
    window = Window.orderBy(RUN)
    adjacent_ids = {
        "previous_run_id": lag(RUN).over(window),
        "next_run_id": lead(RUN).over(window),
    }
    return Lookup(df.select(RUN).distinct().withColumns(adjacent_ids), [RUN])


def drift_between_runs(archive: DataFrame) -> DataFrame:
    """Compute the PSI of each run's scores against the previous run."""
    adjacent_runs = get_adjacent_runs(archive)
    scores = adjacent_runs.attach(
        archive.select(RUN, finite_or_null(SCORE).alias("value"))
    )
    previous_scores = scores.filter(col("next_run_id").isNotNull()).select(
        col("next_run_id").alias(RUN), "value"
    )
    current_scores = scores.filter(col("previous_run_id").isNotNull())
    return (
        Baseline.fit(previous_scores, [RUN])
        .compare(current_scores, ["previous_run_id"])
        .withColumnsRenamed({"size": "scores", "baseline_size": "previous_scores"})
        .select(RUN, "previous_run_id", "scores", "previous_scores", "psi")
    )


def changes_between_runs(
    archive: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Summarize loan-level changes between consecutive runs, using each loan's maximum score per run.

    Each score is emitted for both its own run and the next, so one aggregation pairs them without a self-join.
    """
    adjacent_runs = get_adjacent_runs(archive)
    score = finite_or_null(SCORE)
    null_score = lit(None).cast("double")
    score_entries = array(
        struct(col(RUN), score.alias("now"), null_score.alias("before")),
        struct(
            col("next_run_id").alias(RUN),
            null_score.alias("now"),
            score.alias("before"),
        ),
    )
    loans = (
        adjacent_runs.attach(archive)
        .select("loan_id", inline(score_entries))
        .filter(col(RUN).isNotNull())
        .groupBy(RUN, "loan_id")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    current, previous = col("now"), col("before")
    changes = loans.groupBy(RUN).agg(
        count_if(current.isNotNull() & previous.isNull()).alias("added_loans"),
        count_if(current.isNull() & previous.isNotNull()).alias("dropped_loans"),
        count(current - previous).alias("shared_loans"),
        count_if((previous < threshold) & (current >= threshold)).alias(
            "newly_flagged"
        ),
        count_if((previous >= threshold) & (current < threshold)).alias(
            "newly_cleared"
        ),
        avg(F.abs(current - previous)).alias("mean_abs_change"),
        F.max(F.abs(current - previous)).alias("max_abs_change"),
    )
    return (
        adjacent_runs.attach(changes)
        .filter(col("previous_run_id").isNotNull())
        .select(RUN, "previous_run_id", *changes.columns[1:])
    )
