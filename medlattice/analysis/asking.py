"""Query a few diseases in a large store by reading only the relevant subgraph."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.analysis.profiles import DISEASE_FACETS
from medlattice.analysis.repurposing import candidate_names
from medlattice.graph import EDGE_COLUMNS, NODE_COLUMNS, Graph
from medlattice.operators.edges import has_type
from medlattice.operators.neighbours import neighbour_names
from medlattice.operators.nodes import create_id_df, filter_nodes_by_kind
from medlattice.sources.lookup import IndexedLookup
from medlattice.sources.store import GraphStore
from medlattice.vocabulary import ANATOMY_REGULATES, DISEASE, LOCALIZES, REGULATES


@dataclass(frozen=True)
class ScanStats:
    """The size of the files opened by a query and the total size of their tables."""

    bytes_opened: int
    bytes_stored: int


def read_disease_subgraph(
    store: GraphStore, disease_ids: str | Sequence[str], validated_only: bool = False
) -> tuple[Graph, ScanStats]:
    """Read the subgraph needed to compute profiles and candidates for the given diseases."""
    diseases = create_id_df(store.spark, disease_ids)
    nodes = IndexedLookup(store.nodes)
    edges = IndexedLookup(store.relationships if validated_only else store.edges)
    disease_edges = edges.find(diseases, [facet.metaedge for facet in DISEASE_FACETS])
    anatomy_edges = edges.find(
        disease_edges.filter(has_type(LOCALIZES)).select("target"), ANATOMY_REGULATES
    )
    subgraph_edges = disease_edges.union(anatomy_edges).union(
        edges.find(anatomy_edges.select("target"), REGULATES)
    )
    subgraph_nodes = nodes.find(
        diseases.union(subgraph_edges.select(F.explode(F.array("source", "target"))))
    )
    return Graph(
        subgraph_nodes.select(*NODE_COLUMNS), subgraph_edges.select(*EDGE_COLUMNS)
    ), ScanStats(
        nodes.bytes_opened() + edges.bytes_opened(),
        nodes.bytes_stored() + edges.bytes_stored(),
    )


def query_disease(
    spark: SparkSession, path: str, disease_id: str
) -> tuple[DataFrame, ScanStats]:
    """Return a disease's profile and candidates as distinct ``(disease_id, section, name)`` rows.

    The sections are 'disease', the four edge types of a profile, and 'candidate'. An id that is not
    a disease returns no rows, and an empty id raises ``ValueError`` before anything is read.
    """
    graph, scan_stats = read_disease_subgraph(GraphStore(spark, path), disease_id)
    disease = filter_nodes_by_kind(graph.nodes, DISEASE, disease_id).select(
        "id", F.lit("disease"), "name"
    )
    profile = neighbour_names(graph, DISEASE, DISEASE_FACETS, disease_id)
    candidates = candidate_names(graph, disease_id).select(
        "disease_id", F.lit("candidate"), "compound"
    )
    names = disease.distinct().union(profile).union(candidates)
    return names.toDF("disease_id", "section", "name").dropna(), scan_stats
