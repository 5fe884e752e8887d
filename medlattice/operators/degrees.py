"""Compute node degrees and their distributions. A degree counts distinct neighbours, not edge rows.

Deduplication shuffles on the full edge, which spreads a hub's edges across all tasks and avoids
skew; the subsequent counts use map-side aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlattice.graph import EDGE_COLUMNS, Graph
from medlattice.operators.edges import (
    EdgeTypes,
    filter_complete_edges,
    has_type,
    explode_endpoints,
    pairs,
)
from medlattice.operators.nodes import get_display_names, with_name
from medlattice.operators.ranking import top_k_per_group


def degree(edges: DataFrame, types: EdgeTypes, end: str = "source") -> DataFrame:
    """Return ``(id, degree)`` for nodes at endpoint ``end``, across all the given edge types."""
    distinct_pairs = pairs(edges, types, "source", "target")
    return distinct_pairs.groupBy(F.col(end).alias("id")).agg(
        F.count("*").alias("degree")
    )


def degrees(
    edges: DataFrame, type_groups: Mapping[str, Sequence[str]], end: str = "source"
) -> DataFrame:
    """Return ``id`` and one degree column per named group of edge types, in a single pass.

    The groups must be disjoint. A node is included if any of its degrees is positive.
    """
    group_id = F.coalesce(
        *(F.when(has_type(types), i) for i, types in enumerate(type_groups.values()))
    )
    selected_types = [metaedge for types in type_groups.values() for metaedge in types]
    tagged_edges = filter_complete_edges(edges, selected_types).select(
        "source", "target", group_id.alias("group")
    )
    return (
        tagged_edges.distinct()
        .groupBy(F.col(end).alias("id"))
        .agg(
            *(
                F.count_if(F.col("group") == i).alias(name)
                for i, name in enumerate(type_groups)
            )
        )
    )


def histogram(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows per value of ``columns`` as ``node_count``. Values with no rows are omitted."""
    return df.groupBy(*columns).agg(F.count("*").alias("node_count"))


def _distinct_edge_endpoints(edges: DataFrame) -> DataFrame:
    return explode_endpoints(
        filter_complete_edges(edges).select(*EDGE_COLUMNS).distinct()
    )


def typed_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, metaedge, out_degree, in_degree)`` for each node and incident edge type."""
    return (
        _distinct_edge_endpoints(edges)
        .groupBy("id", "metaedge")
        .agg(
            F.count_if("is_source").alias("out_degree"),
            F.count_if(~F.col("is_source")).alias("in_degree"),
        )
    )


def directed_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(metaedge, direction, id, degree)`` for every positive 'out' and 'in' degree."""
    endpoint_counts = (
        _distinct_edge_endpoints(edges).groupBy("metaedge", "is_source", "id").count()
    )
    direction = F.when(F.col("is_source"), "out").otherwise("in")
    return endpoint_counts.select(
        "metaedge", direction.alias("direction"), "id", F.col("count").alias("degree")
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return each degree's node count and the fraction at or above it, per type and direction.

    With m edges there are at most sqrt(2m) distinct degrees, so window partitions stay small.
    """
    window = Window.partitionBy("metaedge", "direction")
    cumulative_count = F.sum("node_count").over(window.orderBy(F.desc("degree")))
    degree_counts = histogram(
        directed_degrees(edges), "metaedge", "direction", "degree"
    )
    return degree_counts.withColumn(
        "share_at_least", cumulative_count / F.sum("node_count").over(window)
    )


def top_hubs(graph: Graph, k: int = 5) -> DataFrame:
    """Return the top ``k`` nodes by degree per edge type and direction, with names if available."""
    hubs = top_k_per_group(
        directed_degrees(graph.edges),
        ["metaedge", "direction"],
        [F.desc("degree"), "id"],
        k,
    )
    named_hubs = with_name(hubs, "id", get_display_names(graph.nodes), "name")
    return named_hubs.select("metaedge", "direction", "place", "id", "name", "degree")
