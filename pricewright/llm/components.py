"""Connected components of an edge list, using the large-star/small-star algorithm of Kiveris et al., 2014."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.storage import materialise


def connected_components(
    pairs_df: DataFrame, checkpoint_fn: Callable[[DataFrame], DataFrame] = materialise
) -> DataFrame:
    """Label each id linked to another by a ``(doc_id, other_id)`` pair with the minimum id in its ``component``.

    Each iteration redirects edges towards smaller ids, never increases the edge count, and is materialised by
    ``checkpoint_fn``. The number of iterations is logarithmic in the component diameter. No step collects a node's
    adjacency list: minima are partially aggregated before the shuffle, and the joins are eligible for adaptive query
    execution's skew handling when a high-degree node causes skew.
    """
    endpoint_columns = ("doc_id", "other_id")
    edges_df = pairs_df.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    edges_df = checkpoint_fn(edges_df.filter(F.col("high") != F.col("low")).distinct())
    while not _has_converged(edges_df):
        edges_df = checkpoint_fn(_small_star(_large_star(edges_df)))
    members_df = edges_df.select(
        F.col("high").alias("doc_id"), F.col("low").alias("component")
    )
    return members_df.union(
        members_df.select(F.col("component").alias("doc_id"), "component").distinct()
    )


def _min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return (
        edges_df.groupBy(F.col("high").alias(join_key))
        .agg(F.min("low").alias("least"))
        .hint("rebalance")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges_df.join(_min_neighbours(edges_df, "low"), "low", "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = edges_df.join(_min_neighbours(edges_df, "high"), "high")
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every component is a star, where any node with a smaller neighbour has no other neighbour."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").count() == 0
