"""Streaming jobs for loan applications."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from lendwatch.columns import SCORE
from lendwatch.functions.values import predicted_label
from lendwatch.models.candidates import BENCHMARK, single_candidate
from lendwatch.operators.features import (
    clean_snapshots,
    get_latest_applications,
    unpack_features,
)
from lendwatch.operators.refresh import build_daily_snapshots, get_feeds_for_customers
from lendwatch.operators.reshape import union_by_name
from lendwatch.operators.snapshots import (
    CUSTOMER,
    asof_join,
    semi_join_feeds,
    usable,
    flag_outdated_matches,
)
from lendwatch.plans.silver import silver_training_table
from lendwatch.plans.training import get_or_bootstrap_store
from lendwatch.sources import files
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.keyed_table import KeyedTable
from lendwatch.sources.schemas import (
    APPLICATIONS,
    CUSTOMER_FEEDS,
    FINANCIALS,
    SNAPSHOT_KEY,
)
from lendwatch.sources.tables import read_customer_feeds, require_source
from lendwatch.streaming.runner import AVAILABLE_NOW, Pace, run_foreach_batch

APPLICATION_FINANCIALS = "live/application_financials"
FINANCIAL_SNAPSHOTS = "live/financial_snapshots"
APPLICATIONS_BY_CUSTOMER = "live/applications_by_customer"
CUSTOMER_SNAPSHOTS = "live/customer_snapshots"
APPLICATION_SCORES = "live/application_scores"

_APPLICATION_COLUMNS = ("loan_id", CUSTOMER, "loan_start_date")
_FINANCIAL_COLUMNS = ("outstanding_debt", "credit_mix")
_MATCHES_SCHEMA = (
    "loan_id bigint, customer_id bigint, loan_start_date date, "
    "financials_seq bigint, snapshot_date date, outstanding_debt double, credit_mix string"
)
_SCORES_SCHEMA = (
    "loan_id bigint, row_seq bigint, prediction_score double, prediction_label int"
)


def stream_application_financials(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join point-in-time financials to applications, updating matches on amendments or late-arriving snapshots.

    Streaming state holds the latest version of each application and of each customer's daily snapshot.
    State is never keyed by customer alone, so pooled accounts do not cause skew. Each micro-batch reads only
    its customers' snapshot buckets and looks up their stored applications through a customer index.
    """
    mart = Datamart.at(spark, root)
    matches = mart.keyed_table(APPLICATION_FINANCIALS, "loan_id")
    snapshots = mart.keyed_table(FINANCIAL_SNAPSHOTS, *FINANCIALS.key)
    customer_index = mart.keyed_table(APPLICATIONS_BY_CUSTOMER, CUSTOMER, "loan_id")
    applications = pace.read(spark, data_dir, APPLICATIONS).filter(isnotnull("loan_id"))
    financials = clean_snapshots(usable(pace.read(spark, data_dir, FINANCIALS)))
    events = union_by_name(
        [
            applications.select(
                "loan_id", struct("row_seq", *_APPLICATION_COLUMNS).alias("application")
            ),
            financials.select(
                *FINANCIALS.key,
                struct("row_seq", *_FINANCIAL_COLUMNS).alias("snapshot"),
            ),
        ]
    )
    latest_events = events.groupBy("loan_id", *FINANCIALS.key).agg(
        F.max("application").alias("application"), F.max("snapshot").alias("snapshot")
    )

    def upsert_matches(updates_df: DataFrame) -> None:
        batch_df = mart.write(f"batches/{FINANCIAL_SNAPSHOTS}", updates_df)
        new_snapshots = batch_df.filter(isnotnull("snapshot")).select(
            *FINANCIALS.key, "snapshot.*"
        )
        snapshots.upsert(new_snapshots)
        pending_df = (
            batch_df.filter(isnotnull("application"))
            .select("application.*")
            .select(*_APPLICATION_COLUMNS)
        )
        customer_index.upsert(pending_df.select(CUSTOMER, "loan_id").dropna())
        if matches.exists():
            affected_keys = _filter_by_customers(
                customer_index.read(near=new_snapshots), new_snapshots
            )
            stale_df = _find_stale_matches(
                matches.read(near=affected_keys), new_snapshots
            ).join(pending_df, "loan_id", "left_anti")
            pending_df = mart.write(
                f"batches/{APPLICATION_FINANCIALS}", pending_df.unionByName(stale_df)
            )
        matches.upsert(
            _join_latest_financials(pending_df, snapshots.read(near=pending_df))
        )

    run_foreach_batch(mart, APPLICATION_FINANCIALS, latest_events, upsert_matches, pace)
    return matches.read_or_empty(_MATCHES_SCHEMA)


def stream_application_scoring(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score applications as they arrive, using the stored model and the same features as the batch job.

    Streaming state holds the latest version of each application, so late-arriving older versions are ignored.
    An empty model store is bootstrapped with the benchmark model; newly published versions apply from the next
    micro-batch. Customer feeds are bucketed by customer and rebuilt only when their files change, and each
    micro-batch reads only its applicants' buckets.
    """
    mart = Datamart.at(spark, root)
    table = mart.keyed_table(APPLICATION_SCORES, "loan_id")
    store = get_or_bootstrap_store(
        mart,
        lambda: silver_training_table(spark, data_dir, mart.root),
        single_candidate(BENCHMARK),
    )
    load_model = lru_cache(maxsize=1)(store.load)

    def score_batch(updates_df: DataFrame) -> None:
        batch_df = mart.write(f"batches/{APPLICATION_SCORES}", updates_df)
        feeds = get_feeds_for_customers(
            batch_df, _get_customer_snapshot_table(mart, data_dir)
        )
        model = load_model(store.deployed_version())
        scores = model.score(
            unpack_features(asof_join(batch_df, feeds), feeds), ["loan_id", "row_seq"]
        )
        table.upsert(scores.withColumn("prediction_label", predicted_label(SCORE)))

    applications = get_latest_applications(pace.read(spark, data_dir, APPLICATIONS))
    run_foreach_batch(mart, APPLICATION_SCORES, applications, score_batch, pace)
    return table.read_or_empty(_SCORES_SCHEMA)


def _get_customer_snapshot_table(mart: Datamart, data_dir: str) -> KeyedTable:
    """Return the customer feeds bucketed by customer, rebuilding the table if the source fingerprint changed."""
    spark = mart.spark
    table = mart.keyed_table(CUSTOMER_SNAPSHOTS, *SNAPSHOT_KEY)
    fingerprint_file = f"{CUSTOMER_SNAPSHOTS}.txt"
    fingerprint = files.stamp(
        spark,
        *(
            require_source(spark, data_dir, source)
            for source in CUSTOMER_FEEDS.values()
        ),
    )
    if (
        not mart.has(fingerprint_file)
        or files.read_text(spark, mart.path(fingerprint_file)) != fingerprint
    ):
        table.overwrite(build_daily_snapshots(read_customer_feeds(spark, data_dir)))
        mart.write_text(fingerprint_file, fingerprint)
    return table


def _filter_by_customers(df: DataFrame, customers_df: DataFrame) -> DataFrame:
    return semi_join_feeds(customers_df, {"table": df})["table"]


def _find_stale_matches(matches: DataFrame, new_snapshots: DataFrame) -> DataFrame:
    """Return stored applications whose matched snapshot is superseded by a new one."""
    affected_df = _filter_by_customers(matches, new_snapshots)
    recency = struct("snapshot_date", col("financials_seq").alias("row_seq"))
    flagged_df = flag_outdated_matches(
        affected_df, {"match": new_snapshots}, {"match": recency}, _APPLICATION_COLUMNS
    )
    return flagged_df.filter("outdated").drop("outdated")


def _join_latest_financials(applications: DataFrame, snapshots: DataFrame) -> DataFrame:
    return asof_join(
        applications, semi_join_feeds(applications, {"match": snapshots})
    ).select(
        *_APPLICATION_COLUMNS,
        col("match.row_seq").alias("financials_seq"),
        *(f"match.{name}" for name in ("snapshot_date", *_FINANCIAL_COLUMNS)),
    )
