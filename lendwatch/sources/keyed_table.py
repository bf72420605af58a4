"""Merge-on-read upserts on plain Parquet, with cost proportional to the changes rather than the table size."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from lendwatch.session import get_parallelism
from lendwatch.sources import files
from lendwatch.sources.scratch import create_local_dataframe, materialize_with_size
from lendwatch.sources.tables import MissingTableError

MIN_BUCKETS = 16
# Broadcast the keys of changes up to this size on disk to avoid shuffling the table.
MAX_BROADCAST_BYTES = 8 << 20

_VERSION, _BUCKET = "_version", "bucket"
# Bucket by the first of these columns found in the key, to co-locate a customer's rows where possible.
_BUCKET_COLUMNS = ("customer_id", "loan_id", "row_seq")
_ROWS_PER_SEQUENCE_BUCKET = 1 << 24

# Maps each bucket to its layers as (version, size in bytes), oldest first.
Layers = dict[str, list[tuple[int, int]]]


@dataclass(frozen=True)
class _Manifest:
    version: int
    schema: dict
    buckets: int
    layers: Layers


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one row per non-null key.

    Rows are bucketed by a hash of the customer or loan ID, with the bucket count based on cluster parallelism
    at the last overwrite, or by ``row_seq`` range. Tables with other keys, such as month, are small and use a
    single bucket. An upsert appends a delta layer to each affected bucket; a bucket is compacted only when it
    has more than ``compact_after`` layers.

    Each write creates a new version directory that becomes visible only on commit, so a failed job leaves
    the previous version readable, and existing DataFrames keep reading the same snapshot.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    compact_after: int = 16

    def exists(self) -> bool:
        return self._latest_version() > 0

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``near`` is given, read only the buckets that its rows map to."""
        return self._newest_rows(self._contents_near(near))

    def read_with_replaced(self, near: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but skip the deduplication join, so superseded rows are included until compaction."""
        return self._scan(self._contents_near(near)).drop(_VERSION)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        return (
            self.read()
            if self.exists()
            else create_local_dataframe(self.spark, [], schema)
        )

    def overwrite(self, df: DataFrame) -> None:
        num_buckets = max(get_parallelism(self.spark), MIN_BUCKETS)
        self._write(
            df,
            _Manifest(
                self._latest_version(),
                df.schema.toNullable().jsonValue(),
                num_buckets,
                {},
            ),
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key. ``df`` must have at most one row per key."""
        if not self.exists():
            self.overwrite(df)
            return
        manifest = self._contents()
        if dict(df.dtypes) != {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(manifest.schema)
        }:
            raise ValueError(
                f"The rows' columns differ from those stored at {self.path}; overwrite the table."
            )
        self._compact(self._write(df, manifest))

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        scope: Sequence[str] = (),
    ) -> None:
        """Apply ``combine`` to ``df`` plus the existing rows matching on ``scope`` (default: the key), then upsert.

        The merge is idempotent if ``combine`` is insensitive to duplicates, as a max aggregation is.
        """
        if self.exists():
            (df, size), scope = materialize_with_size(df), list(scope or self.key)
            matched_df = self.read(near=df).join(
                _broadcast_if_small(df.select(*scope).distinct(), size),
                scope,
                "left_semi",
            )
            df = df.unionByName(matched_df.select(*df.columns))
        self.upsert(combine(df))

    def live_folders(self) -> list[str]:
        """Return the version directories that the current snapshot needs. A retention policy may delete the rest."""
        manifest = self._contents()
        versions = {
            manifest.version,
            *(version for layers in manifest.layers.values() for version, _ in layers),
        }
        return [self._folder(version) for version in sorted(versions)]

    def _compact(self, manifest: _Manifest) -> None:
        """Compact the deltas of buckets over the layer limit, including the base once they reach 25% of its size."""
        over_limit = {
            bucket: layers
            for bucket, layers in manifest.layers.items()
            if len(layers) > self.compact_after
        }
        if over_limit:
            retained = {
                b: ls[:1] if 4 * sum(size for _, size in ls[1:]) < ls[0][1] else []
                for b, ls in over_limit.items()
            }
            to_compact = {
                bucket: layers[len(retained[bucket]) :]
                for bucket, layers in over_limit.items()
            }
            compacted_df = self._newest_rows(replace(manifest, layers=to_compact))
            self._write(
                compacted_df, replace(manifest, layers=manifest.layers | retained)
            )

    def _contents_near(self, near: DataFrame | None) -> _Manifest:
        manifest = self._contents()
        bucket_layers = manifest.layers
        if near is not None and len(bucket_layers) > 1:
            target_buckets = {
                str(row[0])
                for row in near.select(self._bucket(manifest)).distinct().collect()
            }
            bucket_layers = {
                bucket: bucket_layers[bucket]
                for bucket in target_buckets & bucket_layers.keys()
            }
        return replace(manifest, layers=bucket_layers)

    def _scan(self, manifest: _Manifest, layer_slice: slice = slice(None)) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(_VERSION, "integer")
        paths = [
            f"{self._folder(v)}/{_BUCKET}={bucket}"
            for bucket, ls in manifest.layers.items()
            for v, _ in ls[layer_slice]
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )

    def _newest_rows(self, manifest: _Manifest) -> DataFrame:
        def scan(bucket_layers: Layers, layer_slice: slice) -> DataFrame:
            return self._scan(replace(manifest, layers=bucket_layers), layer_slice)

        with_deltas = {
            bucket: layers
            for bucket, layers in manifest.layers.items()
            if len(layers) > 1
        }
        df = scan(
            {
                bucket: layers
                for bucket, layers in manifest.layers.items()
                if len(layers) == 1
            },
            slice(None),
        )
        if with_deltas:
            deltas_df = scan(with_deltas, slice(1, None))
            keys_df = _broadcast_if_small(
                deltas_df.select(*self.key),
                sum(size for layers in with_deltas.values() for _, size in layers[1:]),
            )
            df = df.unionByName(
                scan(with_deltas, slice(1)).join(keys_df, list(self.key), "left_anti")
            )
            if max(map(len, with_deltas.values())) > 2:
                key_window = Window.partitionBy(*self.key).orderBy(desc(_VERSION))
                deltas_df = (
                    deltas_df.withColumn("_age", row_number().over(key_window))
                    .filter("_age = 1")
                    .drop("_age")
                )
            df = df.unionByName(deltas_df)
        return df.drop(_VERSION)

    def _write(self, df: DataFrame, base_manifest: _Manifest) -> _Manifest:
        version = base_manifest.version + 1
        version_dir = self._folder(version)
        bucketed_df = df.withColumns(
            {_VERSION: lit(version), _BUCKET: self._bucket(base_manifest)}
        )
        bucketed_df.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(
            version_dir, mode="overwrite"
        )
        bucket_sizes: Counter[str] = Counter()
        for file in files.glob_status(
            self.spark, f"{files.escape_glob(version_dir)}/{_BUCKET}=*/*.parquet"
        ):
            bucket_sizes[file.folder.partition("=")[2]] += file.size
        updated_layers = {
            bucket: [*base_manifest.layers.get(bucket, []), (version, size)]
            for bucket, size in bucket_sizes.items()
        }
        manifest = replace(
            base_manifest, version=version, layers=base_manifest.layers | updated_layers
        )
        files.write_json(self.spark, f"{version_dir}/_contents.json", asdict(manifest))
        files.commit(self.spark, version_dir)
        files.write_text(self.spark, f"{self.path}/_latest", str(version))
        return manifest

    def _bucket(self, manifest: _Manifest) -> Column:
        bucket_column = next(
            (name for name in _BUCKET_COLUMNS if name in self.key), None
        )
        if bucket_column is None:
            return lit(0)
        value = col(bucket_column).try_cast(
            StructType.fromJson(manifest.schema)[bucket_column].dataType
        )
        if bucket_column == "row_seq":
            return call_function("div", value, lit(_ROWS_PER_SEQUENCE_BUCKET))
        return pmod(xxhash64(value), lit(manifest.buckets))

    def _contents(self) -> _Manifest:
        version = self._latest_version()
        if not version:
            raise MissingTableError(f"No table has been stored at {self.path}.")
        return _Manifest(
            **files.read_json(self.spark, f"{self._folder(version)}/_contents.json")
        )

    def _latest_version(self) -> int:
        """Return the latest committed version, or 0 if there is none.

        The ``_latest`` hint file avoids a directory listing, but may be empty or stale after an interrupted write.
        """
        hint_path = f"{self.path}/_latest"
        version_hint = (
            files.read_text(self.spark, hint_path)
            if files.exists(self.spark, hint_path)
            else ""
        )
        version = int(
            version_hint
            or max(files.committed_folders(self.spark, self.path), default=0)
        )
        while files.is_committed(self.spark, self._folder(version + 1)):
            version += 1
        return version

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:09d}"


def _broadcast_if_small(keys_df: DataFrame, size_bytes: int) -> DataFrame:
    return broadcast(keys_df) if size_bytes <= MAX_BROADCAST_BYTES else keys_df
