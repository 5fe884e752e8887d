"""Operators that match the hops of a path pattern by edge type and endpoint kind."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.graph import EDGE_COLUMNS, Graph
from medlattice.operators.edges import EdgeTypes, filter_complete_edges
from medlattice.operators.joins import skew_join
from medlattice.operators.nodes import (
    Ids,
    semi_join_on_kind,
    filter_by_ids_for_join,
    get_display_names,
    with_name,
)


def hop(
    graph: Graph,
    source_kind: str,
    types: EdgeTypes | None,
    target_kind: str,
    sources: Ids = None,
    targets: Ids = None,
) -> DataFrame:
    """Return distinct edges of ``types`` (any if None) from ``source_kind`` to ``target_kind``."""
    edges = filter_complete_edges(graph.edges, types).select(*EDGE_COLUMNS)
    edges = filter_by_ids_for_join(
        filter_by_ids_for_join(edges, "source", sources), "target", targets
    )
    edges = semi_join_on_kind(edges, "source", graph.nodes, source_kind)
    return semi_join_on_kind(edges, "target", graph.nodes, target_kind).distinct()


def filter_by_endpoint_kinds(
    graph: Graph, endpoint_kinds: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return distinct edges with the endpoint kinds given for their type, all types in one pass."""
    edges = filter_complete_edges(graph.edges, list(endpoint_kinds)).select(
        *EDGE_COLUMNS
    )
    required_kinds = sorted(
        {kind for kinds in endpoint_kinds.values() for kind in kinds}
    )
    nodes = (
        graph.nodes.filter(F.col("kind").isin(required_kinds))
        .select("id", "kind")
        .distinct()
    )
    for end, kinds in zip(("source", "target"), zip(*endpoint_kinds.values())):
        expected_kind = F.map_from_arrays(
            F.lit(list(endpoint_kinds)), F.lit(list(kinds))
        )[F.col("metaedge")]
        edges_with_kind = edges.withColumn("kind", expected_kind)
        edges = skew_join(
            edges_with_kind, nodes.toDF(end, "kind"), [end, "kind"], "left_semi"
        )
    return edges.drop("kind").distinct()


def named_hop(
    graph: Graph, source_kind: str, types: EdgeTypes | None, target_kind: str
) -> DataFrame:
    """Like ``hop``, but add ``source_name`` and ``target_name`` from nodes of the given kinds."""
    edges = filter_complete_edges(graph.edges, types).select(*EDGE_COLUMNS)
    for end, kind in (("source", source_kind), ("target", target_kind)):
        edges = with_name(
            edges, end, get_display_names(graph.nodes, kind), f"{end}_name", "inner"
        )
    return edges.distinct()
