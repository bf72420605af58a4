"""Model approval report for the model owner to sign off before a production refresh."""

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    format_number,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from lendwatch import reports
from lendwatch.columns import MONTH, PSI
from lendwatch.functions.values import ColumnOrName, as_column
from lendwatch.models.explain import univariate_auc
from lendwatch.operators.features import categorical_features, numeric_features
from lendwatch.operators.governance import (
    compare_to_benchmark,
    flag_consecutive_breaches,
)
from lendwatch.operators.monitoring import build_monitoring_table
from lendwatch.operators.quality import profile_table
from lendwatch.operators.reshape import union_by_name
from lendwatch.operators.runs import RUN, filter_latest_run
from lendwatch.operators.selection import training_metrics
from lendwatch.plans.silver import point_in_time_leakage_audit, silver_training_table
from lendwatch.plans.training import get_model_store
from lendwatch.policy import DEFAULT_POLICY, Policy
from lendwatch.session import run_concurrently
from lendwatch.sources import datamart
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import (
    ARCHIVED_SCORES,
    CUSTOMER_FEEDS,
    HOLDOUT_SCORES,
    LOAN_SCORES,
)
from lendwatch.sources.scratch import create_local_dataframe, materialize
from lendwatch.sources.tables import read_source

APPROVAL_TABLE = "gold/approval_report"
APPROVAL_TEXT = "reports/approval.txt"

SECTIONS = ("policy", "candidates", "monitoring", "leakage", "features", "rollback")

# A univariate ROC-AUC above this threshold suggests target leakage.
SUSPICIOUS_AUC = 0.90
# Maximum fraction of loans matched to a snapshot that was loaded after the loan started.
MAX_LATE_RATE = 0.05
# Maximum fraction of loans with a missing value for a given feature.
MAX_MISSING_RATE = 0.50


def model_approval_report(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build a report with one row per finding on the policy, metrics, leakage, features and rollback model.

    The report is written as both a table and text. ``value`` is the metric that ``detail`` describes, and
    ``status`` is 'ok', 'attention' or, when there is nothing to evaluate, 'info'. If the datamart has a model
    store, its own versions and predictions are evaluated; otherwise the score tables in ``data_dir`` are read.
    """
    mart = Datamart.at(spark, root)

    def build_model_findings() -> DataFrame:
        versions = get_model_store(mart).versions()
        candidates, monitoring, previous_metrics = (
            _load_mart_evidence(mart)
            if versions
            else _load_source_evidence(spark, data_dir)
        )
        sections = (
            _candidate_findings(candidates, policy),
            _monitoring_findings(monitoring, candidates, policy),
            _rollback_findings(previous_metrics, policy),
        )
        return union_by_name(sections)

    def build_data_findings() -> DataFrame:
        silver = silver_training_table(spark, data_dir)
        feature_aucs = materialize(univariate_auc(silver))
        late_arrivals = point_in_time_leakage_audit(spark, data_dir)
        return union_by_name(
            [
                _late_arrival_findings(late_arrivals, silver.count()),
                _strongest_feature_findings(feature_aucs),
                _feature_findings(silver, feature_aucs),
            ]
        )

    findings = union_by_name(
        [
            _policy_findings(spark, policy),
            *run_concurrently(spark, [build_model_findings, build_data_findings]),
        ]
    )
    sort_keys = (array_position(lit(list(SECTIONS)), col("section")), "item")
    report = mart.write(APPROVAL_TABLE, findings).orderBy(*sort_keys)
    mart.write_text(APPROVAL_TEXT, _render_report(report))
    return report


def _load_mart_evidence(mart: Datamart) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the deployed version's ranked candidates, the monitoring table and the previous version's metrics."""
    store = get_model_store(mart)
    deployed = store.deployed_version()
    version_names = {
        version: f"version {version}"
        for version in store.versions()
        if deployed - 1 <= version <= deployed
    }
    holdouts = union_by_name(
        store.holdout_scores(version).withColumn(RUN, lit(name))
        for version, name in version_names.items()
    )
    metrics = materialize(training_metrics(holdouts))
    is_deployed = col(RUN) == version_names[deployed]
    monitoring = mart.read_or_empty(datamart.MONITORING, datamart.MONITORING_SCHEMA)
    return (
        metrics.filter(is_deployed),
        monitoring,
        metrics.filter(~is_deployed).withColumn("kept_as", col(RUN)),
    )


def _load_source_evidence(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the latest run's ranked candidates, monitoring for deployed scores and earlier archived runs' metrics."""
    metrics = materialize(
        training_metrics(read_source(spark, data_dir, HOLDOUT_SCORES))
    )
    candidates = filter_latest_run(metrics)
    archive_description = format_string(
        "run %s with %d archived predictions", RUN, count("*")
    ).alias("kept_as")
    archived = (
        read_source(spark, data_dir, ARCHIVED_SCORES)
        .groupBy(RUN)
        .agg(archive_description)
    )
    monitoring = build_monitoring_table(read_source(spark, data_dir, LOAN_SCORES))
    return (
        candidates,
        monitoring,
        metrics.join(candidates, RUN, "left_anti").join(archived, RUN),
    )


def _build_findings(
    df: DataFrame,
    section: str,
    item: ColumnOrName,
    value: ColumnOrName,
    needs_attention: Column,
    detail: Column,
) -> DataFrame:
    return df.select(
        lit(section).alias("section"),
        as_column(item).alias("item"),
        as_column(value).cast("double").alias("value"),
        when(needs_attention, "attention")
        .when(~needs_attention, "ok")
        .otherwise("info")
        .alias("status"),
        detail.alias("detail"),
    )


def _format_metric(value: ColumnOrName) -> Column:
    return coalesce(format_number(value, 3), lit("undefined"))


def _policy_findings(spark: SparkSession, policy: Policy) -> DataFrame:
    rules = create_local_dataframe(
        spark,
        reports.describe_policy_rules(policy).items(),
        "topic string, rule string",
    )
    return _build_findings(
        rules, "policy", "topic", lit(None), lit(None).cast("boolean"), col("rule")
    )


def _candidate_findings(candidates: DataFrame, policy: Policy) -> DataFrame:
    detail = format_string(
        "%s on %d holdout rows: ROC-AUC %s, average precision %s, accuracy %s.",
        when(col("model_rank") == 1, "Champion").otherwise("Challenger"),
        "holdout_rows",
        *map(_format_metric, ("roc_auc", "average_precision", "accuracy")),
    )
    fails_auc_check = isnull("roc_auc") | policy.auc_breach("roc_auc")
    return _build_findings(
        candidates, "candidates", "model_name", "roc_auc", fails_auc_check, detail
    )


def _monitoring_findings(
    monitoring: DataFrame, candidates: DataFrame, policy: Policy
) -> DataFrame:
    monthly_metrics = compare_to_benchmark(
        flag_consecutive_breaches(monitoring, policy), candidates, policy
    )
    flag_messages = {
        "auc_breach": "ROC-AUC is below the limit.",
        "degraded": "ROC-AUC is materially below the holdout result.",
        "psi_breach": "Scores have drifted.",
        "retrain": "The month before breached as well.",
    }
    detail = concat_ws(
        " ",
        format_string(
            "%d loans: ROC-AUC %s, PSI %s.",
            "records",
            _format_metric("roc_auc"),
            _format_metric(PSI),
        ),
        *(when(col(flag), message) for flag, message in flag_messages.items()),
    )
    return _build_findings(
        monthly_metrics,
        "monitoring",
        MONTH,
        "roc_auc",
        greatest(*flag_messages),
        detail,
    )


def _late_arrival_findings(late_arrivals: DataFrame, loan_count: int) -> DataFrame:
    feed_names = [source.name for source in CUSTOMER_FEEDS.values()]
    counts = late_arrivals.agg(
        *(count_if(col("source_name") == name).alias(name) for name in feed_names)
    )
    late_rate = try_divide("late_loans", lit(loan_count))
    detail = format_string(
        f"%d of {loan_count} loans use a snapshot that was loaded after their start.",
        "late_loans",
    )
    counts_by_feed = counts.unpivot([], feed_names, "feed", "late_loans")
    return _build_findings(
        counts_by_feed, "leakage", "feed", late_rate, late_rate > MAX_LATE_RATE, detail
    )


def _strongest_feature_findings(feature_aucs: DataFrame) -> DataFrame:
    strength = greatest("roc_auc", 1 - col("roc_auc"))
    top_feature = feature_aucs.agg(
        F.max(struct(strength.alias("strength"), "feature")).alias("top")
    ).select("top.*")
    detail = format_string(
        "By itself %s separates defaults with a ROC-AUC of %s.",
        "feature",
        _format_metric("strength"),
    )
    leakage_suspected = col("strength") > SUSPICIOUS_AUC
    return _build_findings(
        top_feature,
        "leakage",
        lit("strongest feature"),
        "strength",
        leakage_suspected,
        detail,
    )


def _feature_findings(silver: DataFrame, feature_aucs: DataFrame) -> DataFrame:
    numeric_columns = numeric_features(silver)
    profile = profile_table(
        silver.select(*numeric_columns, *categorical_features(silver))
    )
    features = profile.withColumnRenamed("column_name", "feature").join(
        feature_aucs, "feature", "left"
    )
    missing_rate = try_divide("missing_cells", "row_count")
    description = when(
        col("feature").isin(numeric_columns),
        format_string(
            "Numeric, with a ROC-AUC of %s by itself", _format_metric("roc_auc")
        ),
    ).otherwise("Categorical")
    detail = format_string(
        "%s; missing for %d of %d loans.", description, "missing_cells", "row_count"
    )
    return _build_findings(
        features,
        "features",
        "feature",
        missing_rate,
        missing_rate > MAX_MISSING_RATE,
        detail,
    )


def _rollback_findings(previous_metrics: DataFrame, policy: Policy) -> DataFrame:
    """Report the most recent previous champion. Always returns one row, even if there is no such model."""
    champions = previous_metrics.filter((col("model_rank") == 1) & isnotnull("roc_auc"))
    latest_champion = champions.agg(
        F.max(struct(RUN, "model_name", "roc_auc", "kept_as")).alias("newest")
    ).select("newest.*")
    description = format_string(
        "%s of %s, holdout ROC-AUC %s.",
        "model_name",
        "kept_as",
        _format_metric("roc_auc"),
    )
    detail = when(isnull(RUN), "No earlier model is archived.").otherwise(description)
    is_unusable = isnull(RUN) | policy.auc_breach("roc_auc")
    return _build_findings(
        latest_champion,
        "rollback",
        lit("previous champion"),
        "roc_auc",
        is_unusable,
        detail,
    )


def _render_report(report: DataFrame) -> str:
    """Render the report as text.

    Collecting is safe: there is one row per rule, candidate, month and feature, regardless of input size.
    """
    return "\n".join(
        reports.format_heading(section.capitalize())
        + "".join(f"[{row.status}] {row.item}: {row.detail}\n" for row in rows)
        for section, rows in groupby(report.collect(), key=lambda row: row.section)
    )
