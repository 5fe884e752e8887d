"""A stored table of repurposing candidates, refreshed incrementally from the edge feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.analysis.regulation import PAIR_KEY, Regulation
from medlattice.graph import Graph
from medlattice.operators.changes import apply_edge_updates
from medlattice.operators.edges import filter_complete_edges, select_endpoints
from medlattice.operators.nodes import filter_nodes_by_kind, filter_by_ids
from medlattice.scratch import materialize
from medlattice.sources.store import Table
from medlattice.vocabulary import (
    ANATOMY_REGULATES,
    DISEASE,
    LOCALIZES,
    REGULATES,
    TREATS,
)

_RELEVANT_EDGE_TYPES = (LOCALIZES, TREATS, *ANATOMY_REGULATES, *REGULATES)

# Above this fraction of affected diseases, filtering to them costs more than a full recompute.
_MAX_INCREMENTAL_FRACTION = 0.25


def candidate_table(spark: SparkSession, path: str) -> Table:
    """Return the ``(disease_id, compound_id)`` table at ``path``."""
    return Table(
        spark,
        path,
        "disease_id string, compound_id string, is_removal boolean",
        PAIR_KEY,
    )


def refresh_candidates(table: Table, graph: Graph, updates: DataFrame) -> DataFrame:
    """Upsert the candidate changes that result from applying ``updates`` to ``graph``.

    A new table is first initialized from ``graph``. Only diseases affected by an update are
    changed. Returns the pairs that were 'gained' or 'lost'; replaying the same feed returns no rows.
    """
    if not table.exists():
        table.replace(Regulation.of(graph).candidates(in_bulk=True))
    updates = filter_complete_edges(updates, _RELEVANT_EDGE_TYPES)
    affected = materialize(_find_affected_diseases(graph.edges, updates))
    edges = materialize(
        apply_edge_updates(
            filter_complete_edges(graph.edges, _RELEVANT_EDGE_TYPES), updates
        )
    )
    is_incremental = (
        affected.count()
        <= _MAX_INCREMENTAL_FRACTION
        * filter_nodes_by_kind(graph.nodes, DISEASE).count()
    )
    diseases = affected if is_incremental else None
    updated_regulation = Regulation.of(Graph(graph.nodes, edges), diseases)
    changes = materialize(
        updated_regulation.candidate_changes(
            filter_by_ids(table.read(), "disease_id", diseases)
        )
    )
    changes = filter_by_ids(changes, "disease_id", affected)
    table.upsert(changes)
    change_type = F.when(F.col("is_removal"), "lost").otherwise("gained")
    return changes.select(*PAIR_KEY, change_type.alias("change"))


def _find_affected_diseases(edges: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the diseases from which an updated edge is reachable through existing edges.

    This also covers new paths: on any changed path, all edges before the first updated one
    already exist.
    """
    genes = filter_complete_edges(updates, REGULATES).select("target")
    upstream_anatomies = filter_by_ids(
        filter_complete_edges(edges, ANATOMY_REGULATES), "target", genes
    ).select("source")
    anatomies = upstream_anatomies.union(
        filter_complete_edges(updates, ANATOMY_REGULATES).select("source")
    )
    sites = filter_by_ids(
        select_endpoints(edges, LOCALIZES, "disease_id", "anatomy_id"),
        "anatomy_id",
        anatomies,
    )
    return (
        sites.select("disease_id")
        .union(filter_complete_edges(updates, LOCALIZES).select("source"))
        .union(filter_complete_edges(updates, TREATS).select("target"))
        .distinct()
    )
