"""Approximate aggregations using mergeable sketches, for when exact counts are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.algorithms.blocks import Blocks
from medlattice.algorithms.reach import estimate_two_hop_reach
from medlattice.operators.degrees import directed_degrees
from medlattice.operators.edges import filter_complete_edges
from medlattice.operators.joins import sources_fit_broadcast, skew_join
from medlattice.scratch import self_cleaning


def _estimate_distinct_count(*columns: str) -> Column:
    """Estimate the distinct count with a theta sketch.

    Exact up to 16,384 values and within about 0.8% beyond that, regardless of row order.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64(*columns), 14))


def type_cardinalities(edges: DataFrame) -> DataFrame:
    """Count rows and estimate distinct sources, targets and pairs per edge type, in one scan."""
    return (
        filter_complete_edges(edges)
        .groupBy("metaedge")
        .agg(
            F.count("*").alias("edge_rows"),
            _estimate_distinct_count("source").alias("source_count"),
            _estimate_distinct_count("target").alias("target_count"),
            _estimate_distinct_count("source", "target").alias("pair_count"),
        )
    )


def degree_quantiles(edges: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return approximate p50, p90 and p99 and exact maximum degree per edge type and direction."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx("degree", list(percentiles.values()), accuracy)
    return (
        directed_degrees(edges)
        .groupBy("metaedge", "direction")
        .agg(
            F.count("*").alias("node_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(percentiles)),
            F.max("degree").alias("max_degree"),
        )
    )


@self_cleaning
def two_hop_reach(links: DataFrame, precision: int = 11) -> DataFrame:
    """Return ``(id, neighbours, reach)``, estimating the number of ids within two hops of each node.

    ``links`` must be symmetric; duplicates count once. Each node merges its neighbours'
    neighbourhood sketches, which hold at most about ``2 ** precision`` entries. Large graphs use
    theta sketches, sent once per block of nodes; their estimates are as accurate as HyperLogLog's,
    but not identical.
    """
    if not sources_fit_broadcast(links):
        with Blocks(links) as blocks:
            if blocks.fits:
                return estimate_two_hop_reach(blocks, 2**precision)
    return _estimate_reach_by_rows(links.distinct(), precision)


def _estimate_reach_by_rows(links: DataFrame, precision: int) -> DataFrame:
    """Estimate two-hop reach for a small graph, or when a hub's links do not fit in one task.

    Each node's closed neighbourhood becomes a HyperLogLog sketch of at most ``2 ** precision``
    registers, and each node merges its neighbours' sketches. A hub therefore sends each neighbour a
    few kilobytes instead of its full adjacency list.
    """
    neighbourhood_sketch = F.hll_union(
        F.hll_sketch_agg(F.xxhash64("neighbour"), precision),
        F.hll_sketch_agg(F.xxhash64("id"), precision),
    )
    sketches = links.groupBy("id").agg(neighbourhood_sketch).toDF("neighbour", "sketch")
    return (
        skew_join(links, sketches, "neighbour")
        .groupBy("id")
        .agg(
            F.count("*").alias("neighbours"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach"),
        )
    )
