"""Helpers for running checkpointed streaming queries.

No stream uses a watermark, because repayments and snapshots can arrive months late and must still be processed.
Aggregations emit full rows for updated keys, so replaying a micro-batch after a restart is idempotent.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from lendwatch.sources.datamart import Datamart
from lendwatch.sources.schemas import Source
from lendwatch.sources.tables import stream_source

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query captures the session config at startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger options. By default a stream processes available files and stops; the next run resumes from there.

    Set ``every`` to an interval such as "1 minute" to keep it running. ``files_per_batch`` limits micro-batch size.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
        return stream_source(spark, data_dir, source, self.files_per_batch)


AVAILABLE_NOW = Pace()


def run_foreach_batch(
    mart: Datamart,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    pace: Pace,
) -> None:
    """Run a stream in update mode, passing each micro-batch of new or updated rows to ``process_batch``."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    with _QUERY_START_LOCK, _use_rocksdb_state_store(mart.spark):
        query = (
            writer.option("checkpointLocation", mart.path(f"checkpoints/{name}"))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store unless a provider is already set, as state grows with loan count."""
    has_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None
    added_keys = (
        []
        if has_provider
        else [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    )
    for key in added_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
