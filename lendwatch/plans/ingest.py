"""Ingest CSV deliveries into typed bronze tables. Malformed lines are quarantined, never dropped."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendwatch.operators import deliveries
from lendwatch.operators.reshape import content_digest, union_by_name
from lendwatch.session import run_concurrently
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import CSV_LINES, CUSTOMER_FEEDS, LEDGER, RAW_FEEDS
from lendwatch.sources.tables import read_source


def ledger_csv_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the ledger delivery as a typed table, converting null markers and unparseable values to null."""
    lines = read_source(spark, data_dir, CSV_LINES)
    tables = load_delivery(
        Datamart.at(spark, root), lines, {"ledger": LEDGER.delivered_columns}
    )
    return tables["ledger"].drop("line_id")


def feature_csv_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the three customer feed deliveries and return their values unpivoted to one row per line and column."""
    lines = read_source(spark, data_dir, CSV_LINES)
    feed_schemas = {
        feed: source.measured_columns for feed, source in CUSTOMER_FEEDS.items()
    }
    return union_by_name(
        deliveries.unpivot_feed_values(table, CUSTOMER_FEEDS[feed]).select(
            lit(feed).alias("feed"), "*"
        )
        for feed, table in load_delivery(
            Datamart.at(spark, root), lines, feed_schemas
        ).items()
    )


def csv_feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each CSV feature is numeric or categorical, revealing those misclassified due to invalid values."""
    parsed_lines = deliveries.split_lines(
        read_source(spark, data_dir, CSV_LINES), CUSTOMER_FEEDS
    )
    return deliveries.infer_feature_roles(parsed_lines, CUSTOMER_FEEDS)


def load_delivery(
    mart: Datamart, lines: DataFrame, feed_schemas: Mapping[str, Mapping[str, str]]
) -> dict[str, DataFrame]:
    """Write each feed in ``feed_schemas`` to its bronze and quarantine tables; return the typed rows by feed.

    Tables are partitioned by a content hash of the delivery, so reloading it overwrites only its own partition.
    """
    _, delivery_digest = content_digest(lines.filter(col("feed").isin(*feed_schemas)))
    parsed_lines = deliveries.split_lines(
        lines, {feed: RAW_FEEDS[feed] for feed in feed_schemas}
    )

    def load_feed(feed: str) -> DataFrame:
        source = RAW_FEEDS[feed]
        partition_path = f"{source.name}/delivery={delivery_digest}"
        mart.write(
            f"quarantine/{partition_path}",
            deliveries.rejected_lines(parsed_lines.filter(col("feed") == feed)),
        )
        typed_df = deliveries.cast_columns(
            deliveries.extract_text_columns(parsed_lines, feed, source),
            feed_schemas[feed],
        )
        return mart.write(f"bronze/{partition_path}", typed_df)

    return dict(
        zip(
            feed_schemas,
            run_concurrently(
                mart.spark, [partial(load_feed, feed) for feed in feed_schemas]
            ),
        )
    )
