"""KPIs and chart data for the model dashboard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    inline,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from lendwatch.columns import LABEL, MONTH, NO_MODEL, PSI, SCORE
from lendwatch.functions.values import (
    ColumnOrName,
    as_column,
    display_name,
    nan_to_null,
)
from lendwatch.operators.governance import metric_column, month_column
from lendwatch.operators.monitoring import format_predictions
from lendwatch.operators.reshape import combine_single_rows, union_by_name
from lendwatch.policy import DEFAULT_POLICY, Policy

COMPARED_METRICS = ("roc_auc", "average_precision", "accuracy")
TREND_METRICS = ("roc_auc", "default_rate", "avg_score", PSI)
SAMPLE_ROWS = 20


def compute_kpis(
    metadata_df: DataFrame,
    predictions_df: DataFrame,
    monitoring_df: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return exactly one row of KPIs, even if the inputs are empty.

    Unlike the retraining decision, this uses each metric's latest non-null monthly value.
    """

    def latest_non_null(metric: str) -> Column:
        value = metric_column(monitoring_df, [metric])
        return max_by(value, when(value.isNotNull(), month_column(monitoring_df)))

    kpis_df = combine_single_rows(
        [
            metadata_df.select("best_model", col("roc_auc").alias("best_auc")),
            predictions_df.agg(count("*").alias("prediction_rows")),
            monitoring_df.agg(
                latest_non_null("roc_auc").alias("latest_auc"),
                latest_non_null(PSI).alias("latest_psi"),
            ),
        ]
    )
    status = when(
        policy.breach("latest_auc", "latest_psi"), "Retraining Required"
    ).otherwise("Model Stable")
    return kpis_df.fillna({"best_model": NO_MODEL}).withColumn("model_status", status)


def model_comparison(metrics_df: DataFrame) -> DataFrame:
    """Return one row per model and holdout metric, with the model's display name."""
    return _unpivot_metrics(metrics_df, "model_name", COMPARED_METRICS).select(
        "model_name",
        "metric",
        display_name("model_name").alias("display_name"),
        "metric_value",
    )


def monitoring_trends(monitoring_df: DataFrame) -> DataFrame:
    """Return one row per month and monitored metric, with the month's index on the time axis."""
    month_number = row_number().over(Window.partitionBy("metric").orderBy(MONTH))
    monthly_df = monitoring_df.withColumn(MONTH, month_column(monitoring_df)).filter(
        isnotnull(MONTH)
    )
    return _unpivot_metrics(monthly_df, MONTH, TREND_METRICS).select(
        MONTH, "metric", month_number.alias("month_number"), "metric_value"
    )


def sample_oldest_predictions(
    scores_df: DataFrame, num_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return predictions for the oldest loans in a deterministic order. The limit is applied before ranking."""
    sort_cols = [
        asc_nulls_last(name)
        for name in ("loan_start_date", "loan_id", SCORE, "customer_id", LABEL)
    ]
    oldest_df = format_predictions(scores_df).orderBy(*sort_cols).limit(num_rows)
    return oldest_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("sample_rank"), "*"
    )


def combine_dashboard_views(
    kpis_df: DataFrame,
    sample_df: DataFrame,
    comparison_df: DataFrame,
    trends_df: DataFrame,
) -> DataFrame:
    """Union the four views, with a ``number_value`` and ``text_value`` per ``view_name``, ``item`` and ``metric``."""
    schema = {
        "item": "string",
        "metric": "string",
        "number_value": "double",
        "text_value": "string",
    }

    def build_view(
        name: str, df: DataFrame, *row_exprs: Sequence[ColumnOrName]
    ) -> DataFrame:
        structs = (
            struct(
                *(
                    as_column(value).cast(dtype).alias(field)
                    for value, (field, dtype) in zip(row, schema.items())
                )
            )
            for row in row_exprs
        )
        return df.select(lit(name).alias("view_name"), inline(array(*structs)))

    null_col = lit(None)
    kpi_exprs = (
        (
            lit("all"),
            lit(name),
            *((null_col, name) if dtype == "string" else (name, null_col)),
        )
        for name, dtype in kpis_df.dtypes
    )
    return union_by_name(
        [
            build_view("kpis", kpis_df, *kpi_exprs),
            build_view(
                "sample", sample_df, ("sample_rank", lit(SCORE), SCORE, "loan_id")
            ),
            build_view(
                "comparison",
                comparison_df,
                ("model_name", "metric", "metric_value", "display_name"),
            ),
            build_view(
                "trends", trends_df, (MONTH, "metric", "metric_value", null_col)
            ),
        ]
    )


def _unpivot_metrics(df: DataFrame, key_col: str, metrics: Sequence[str]) -> DataFrame:
    """Unpivot the metric columns to long format, skipping any that are missing from ``df``."""
    structs = [
        struct(lit(name), nan_to_null(col(name).cast("double")))
        for name in metrics
        if name in df.columns
    ]
    return df.select(
        key_col,
        inline(
            array(*structs).cast("array<struct<metric: string, metric_value: double>>")
        ),
    )
