"""Distributed connected components using iterative graph contraction, without collecting edges on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lendwatch.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another by ``edges`` (``left``, ``right``).

    Each component is identified by one of its nodes. In each iteration, every node selects the node with the
    lowest hash among itself and its neighbours as its representative, and nodes sharing a representative merge.
    Fully contracted components drop out and the rest shrink by a constant factor on average, so even a chain
    converges in a logarithmic number of iterations. Neighbours are partially aggregated before each shuffle,
    adaptive query execution handles join skew from high-degree nodes, and every iteration is materialized in
    shared storage.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mapping = materialize(_select_representatives(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("left", "right"):
            edges = (
                edges.join(mapping.toDF(endpoint, "moved"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("moved", endpoint)
            )
        edges = _deduplicate_edges(edges)

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined_df = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return materialize(canonical_edges.filter(col("left") != col("right")).distinct())


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    left_has_lower_hash = xxhash64(lit(seed), "left") < xxhash64(lit(seed), "right")
    candidates = edges.select(
        explode(array("left", "right")).alias("node"),
        when(left_has_lower_hash, col("left")).otherwise(col("right")).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        min_by("offer", xxhash64(lit(seed), "offer")).alias("component")
    )
