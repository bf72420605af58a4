"""Deterministic stratified train/holdout split with exact class proportions."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number, when

from lendwatch.columns import LABEL, LOAN_KEY, SPLIT
from lendwatch.operators.lookup import Lookup
from lendwatch.operators.ordering import SLICE, hash_slice, seeded_hash
from lendwatch.sources.scratch import create_local_dataframe

TRAIN, HOLDOUT = "train", "holdout"
HOLDOUT_SHARE = 0.25
SEED = 42


def allocate_holdout_quotas(
    class_sizes: Mapping[int, int], fraction: float = HOLDOUT_SHARE
) -> dict[int, int]:
    """Allocate ``fraction`` of all rows, rounded up, across classes using the largest remainder method."""
    total = sum(class_sizes.values())
    holdout_size = math.ceil(Fraction(str(fraction)) * total)
    quotas = {
        label: holdout_size * size // total for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(holdout_size * class_sizes[label] % total), label),
    )
    for label in by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_split(
    df: DataFrame,
    key_cols: Sequence[str] = LOAN_KEY,
    fraction: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name`` to labelled rows with a unique key, holding out the lowest key hashes in each class.

    Avoids a full sort or shuffle. Row counts per hash bucket (4,096 per class) identify the bucket in which
    each quota is reached; only that bucket is ranked to find the cutoff hash for the holdout.
    """
    key_hash = seeded_hash(key_cols, seed)
    hashes_df = df.select(
        LABEL, key_hash.alias("_last_draw"), hash_slice(key_hash).alias(SLICE)
    )
    buckets = (
        hashes_df.groupBy(LABEL, SLICE).count().toArrow().to_pandas().sort_values(SLICE)
    )
    counts_by_class = buckets.groupby(LABEL)["count"]
    quotas = allocate_holdout_quotas(counts_by_class.sum().to_dict(), fraction)
    buckets["places"] = buckets[LABEL].map(quotas) - (
        counts_by_class.cumsum() - buckets["count"]
    )
    boundary_buckets = buckets[buckets["places"].between(1, buckets["count"])][
        [LABEL, SLICE, "places"]
    ]

    boundary_df = create_local_dataframe(
        df.sparkSession,
        boundary_buckets.itertuples(index=False),
        f"{LABEL} int, {SLICE} bigint, places bigint",
    )
    rank = row_number().over(Window.partitionBy(LABEL, SLICE).orderBy("_last_draw"))
    cutoffs_df = (
        hashes_df.join(broadcast(boundary_df), [LABEL, SLICE])
        .withColumn("rank", rank)
        .where(col("rank") == col("places"))
        .select(LABEL, "_last_draw")
    )
    split_name = when(key_hash <= col("_last_draw"), HOLDOUT).otherwise(TRAIN)
    return (
        Lookup(cutoffs_df, [LABEL])
        .attach(df)
        .select(*df.columns, split_name.alias(SPLIT))
    )
