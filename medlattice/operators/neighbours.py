"""Operators that build node profiles by aggregating neighbours."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions.arrays import empty_if_null, sorted_list
from medlattice.graph import EDGE_COLUMNS, Graph
from medlattice.operators.edges import filter_complete_edges, has_type, reverse_edges
from medlattice.operators.joins import skew_join
from medlattice.operators.nodes import (
    Ids,
    semi_join_on_kind,
    filter_by_ids_for_join,
    filter_nodes_by_kind,
    filter_by_ids,
    get_display_names,
    with_name,
)


@dataclass(frozen=True)
class Facet:
    """A profile column that lists a node's neighbours for one edge type and direction."""

    column: str
    metaedge: str
    incoming: bool = False


def facet_links(edges: DataFrame, facets: Sequence[Facet]) -> DataFrame:
    """Return the facets' edges as ``(id, metaedge, neighbour)``, with incoming edges reversed."""
    outgoing = filter_complete_edges(
        edges, [f.metaedge for f in facets if not f.incoming]
    )
    incoming = filter_complete_edges(edges, [f.metaedge for f in facets if f.incoming])
    oriented = outgoing.unionByName(reverse_edges(incoming))
    return oriented.select(*EDGE_COLUMNS).toDF("id", "metaedge", "neighbour")


def neighbour_names(
    graph: Graph, kind: str, facets: Sequence[Facet], ids: Ids = None
) -> DataFrame:
    """Return long-format profiles: distinct ``(id, metaedge, name)`` rows for nodes of one kind.

    Neighbours may be of any kind; those without a node row or a name are dropped. Row size does not
    grow with node degree, so prefer this format when a node may have millions of neighbours.
    """
    links = filter_by_ids_for_join(facet_links(graph.edges, facets), "id", ids)
    links = semi_join_on_kind(links, "id", graph.nodes, kind)
    names = graph.nodes.filter(F.isnotnull("name")).select("id", "name").distinct()
    return (
        with_name(links, "neighbour", names, "name", "inner")
        .drop("neighbour")
        .distinct()
    )


def neighbour_sets(
    graph: Graph, kind: str, facets: Sequence[Facet], ids: Ids = None
) -> DataFrame:
    """Return ``(id, metaedge, names)``: sorted neighbour names per node and non-empty facet."""
    names = neighbour_names(graph, kind, facets, ids)
    return names.groupBy("id", "metaedge").agg(sorted_list("name").alias("names"))


def neighbour_groups(
    graph: Graph, kind: str, facets: Sequence[Facet], ids: Ids = None
) -> DataFrame:
    """Return ``(id, groups)`` for each node of one kind, with its ``neighbour_sets`` as an array."""
    sets = neighbour_sets(graph, kind, facets, ids)
    groups = sets.groupBy("id").agg(
        sorted_list(F.struct("metaedge", "names")).alias("groups")
    )
    node_ids = filter_nodes_by_kind(graph.nodes, kind, ids).select("id").distinct()
    return node_ids.join(groups, "id", "left").withColumn(
        "groups", empty_if_null("groups")
    )


def profiles(
    graph: Graph, kind: str, facets: Sequence[Facet], ids: Ids = None
) -> DataFrame:
    """Return ``id``, ``name`` and a sorted, possibly empty array per facet for nodes of one kind.

    Names are deduplicated across the cluster first, so a task collects only what the output needs.
    """
    facet_names = (
        neighbour_names(graph, kind, facets, ids)
        .groupBy("id")
        .agg(*(_collect_facet_names(facet) for facet in facets))
    )
    joined = get_display_names(graph.nodes, kind, ids).join(facet_names, "id", "left")
    return joined.withColumns(
        {facet.column: empty_if_null(facet.column) for facet in facets}
    )


def _collect_facet_names(facet: Facet) -> Column:
    return sorted_list(F.when(has_type(facet.metaedge), F.col("name"))).alias(
        facet.column
    )


def match_neighbour_nodes(graph: Graph, facets: Sequence[Facet]) -> DataFrame:
    """Return each facet edge row with ``matches``: name and kind of its neighbour's node rows."""
    is_incoming = has_type([facet.metaedge for facet in facets if facet.incoming])
    neighbour = F.when(is_incoming, F.col("source")).otherwise(F.col("target"))
    edges = graph.edges.filter(has_type([f.metaedge for f in facets])).withColumn(
        "id", neighbour
    )
    matches = (
        filter_by_ids(graph.nodes, "id", edges.select("id"))
        .groupBy("id")
        .agg(sorted_list(F.struct("name", "kind")).alias("matches"))
    )
    joined = skew_join(edges, matches, "id", "left")
    return joined.select(*EDGE_COLUMNS, empty_if_null("matches").alias("matches"))
