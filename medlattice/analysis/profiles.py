"""Profiles and summaries of the diseases, compounds and genes in the graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions.arrays import empty_if_null, sorted_set, null_if_empty
from medlattice.graph import EDGE_COLUMNS, Graph
from medlattice.operators.degrees import degrees
from medlattice.operators.edges import filter_complete_edges, explode_endpoints, pairs
from medlattice.operators.joins import fanout_join
from medlattice.operators.neighbours import Facet, profiles
from medlattice.operators.nodes import (
    Ids,
    filter_nodes_by_kind,
    filter_by_ids,
    get_display_names,
    with_name,
)
from medlattice.scratch import materialize
from medlattice.sources.results import publish, publish_sorted
from medlattice.vocabulary import (
    ACTS_ON_GENE,
    ANATOMY_REGULATES,
    ASSOCIATES,
    BINDS,
    COMPOUND,
    DISEASE,
    DOWNREGULATES,
    GENE,
    LOCALIZES,
    PALLIATES,
    TREATS,
    UPREGULATES,
)

DISEASE_FACETS = (
    Facet("treating_drugs", TREATS, incoming=True),
    Facet("palliative_drugs", PALLIATES, incoming=True),
    Facet("causing_genes", ASSOCIATES),
    Facet("disease_locations", LOCALIZES),
)
COMPOUND_FACETS = (
    Facet("treats", TREATS),
    Facet("palliates", PALLIATES),
    Facet("binds", BINDS),
    Facet("up_regulates", UPREGULATES),
    Facet("down_regulates", DOWNREGULATES),
)


def disease_profiles(graph: Graph, diseases: Ids = None) -> DataFrame:
    """Return each disease's name and the names of its drugs, genes and body locations.

    ``diseases`` is one id, a list, a DataFrame of ids, or None for all. An id that is not a disease
    returns no row; a disease without edges returns one with empty arrays.
    """
    profile_df = profiles(graph, DISEASE, DISEASE_FACETS, diseases)
    return profile_df.withColumnsRenamed({"id": "disease_id", "name": "disease_name"})


def compound_profiles(graph: Graph, compounds: Ids = None) -> DataFrame:
    """Return each compound's name and the names of the diseases and genes that it acts on."""
    profile_df = profiles(graph, COMPOUND, COMPOUND_FACETS, compounds)
    return profile_df.withColumnsRenamed({"id": "compound_id", "name": "compound_name"})


def gene_summaries(graph: Graph) -> DataFrame:
    """Count the compounds, diseases and anatomies linked to each gene.

    ``undrugged`` flags disease genes that no compound acts on.
    """
    edge_types_by_column = {
        "compound_count": ACTS_ON_GENE,
        "disease_count": [ASSOCIATES],
        "anatomy_count": ANATOMY_REGULATES,
    }
    return (
        get_display_names(graph.nodes, GENE)
        .join(degrees(graph.edges, edge_types_by_column, end="target"), "id", "left")
        .fillna(0, list(edge_types_by_column))
        .withColumnsRenamed({"id": "gene_id", "name": "gene_name"})
        .withColumn(
            "undrugged", (F.col("disease_count") > 0) & (F.col("compound_count") == 0)
        )
    )


def profile_documents(graph: Graph, diseases: Ids = None) -> DataFrame:
    """Build nested disease profile documents, with drugs grouped by edge type.

    Empty gene and location arrays become null, so they are omitted from the JSON output.
    """

    def build_field(facet: Facet) -> Column:
        if not facet.incoming:
            return null_if_empty(facet.column)
        names = F.col(facet.column)
        group = F.struct(F.lit(facet.metaedge).alias("metaedge"), names.alias("drugs"))
        return empty_if_null(F.when(F.size(names) > 0, F.array(group)))

    fields = {facet.column: build_field(facet) for facet in DISEASE_FACETS}
    return disease_profiles(graph, diseases).withColumns(fields)


def export_profile_documents(
    graph: Graph, output_dir: str, diseases: Ids = None
) -> DataFrame:
    """Write one document per disease as JSON Lines, then read back and return the output."""
    return publish(profile_documents(graph, diseases), output_dir, "json")


def disease_subgraphs(graph: Graph, diseases: Ids = None) -> DataFrame:
    """Return each disease's edges (``hop`` 1) and its anatomies' regulation edges (``hop`` 2).

    Node names are joined to an anatomy's edges before they fan out to each of its diseases.
    """
    disease_ids = materialize(
        filter_nodes_by_kind(graph.nodes, DISEASE, diseases).select("id").distinct()
    )
    edges = filter_complete_edges(graph.edges).select(*EDGE_COLUMNS)
    incident_edges = filter_by_ids(explode_endpoints(edges), "id", disease_ids).select(
        "id", *EDGE_COLUMNS
    )
    sites = materialize(
        filter_by_ids(pairs(edges, LOCALIZES, "id", "source"), "id", disease_ids)
    )
    anatomy_edges = filter_by_ids(
        filter_complete_edges(edges, ANATOMY_REGULATES),
        "source",
        sites.select("source"),
    )
    named_edges = incident_edges.unionByName(
        anatomy_edges, allowMissingColumns=True
    ).distinct()
    names = get_display_names(graph.nodes)
    for endpoint in ("source", "target"):
        named_edges = with_name(named_edges, endpoint, names, f"{endpoint}_name")
    named_edges = materialize(named_edges)
    second_hop = fanout_join(
        named_edges.filter(F.isnull("id")).drop("id"), sites, "source"
    )
    is_incident = (F.col("id") == F.col("source")) | (F.col("id") == F.col("target"))
    subgraphs = named_edges.filter(F.isnotnull("id")).unionByName(
        second_hop.filter(~is_incident)
    )
    hop = F.when(is_incident, 1).otherwise(2).alias("hop")
    return subgraphs.select(
        F.col("id").alias("disease_id"),
        *EDGE_COLUMNS,
        hop,
        "source_name",
        "target_name",
    )


def export_disease_subgraphs(
    graph: Graph, output_dir: str, diseases: Ids = None
) -> DataFrame:
    """Write the subgraphs sorted by disease to enable data skipping on ``disease_id``."""
    return publish_sorted(
        disease_subgraphs(graph, diseases), output_dir, ["disease_id", *EDGE_COLUMNS]
    )


def look_up_pairs(graph: Graph, requested_pairs: DataFrame) -> DataFrame:
    """Look up the names and connecting edges of distinct ``(compound_id, disease_id)`` pairs."""
    join_keys = ["compound_id", "disease_id"]
    edges = graph.edges.withColumnsRenamed(
        {"source": "compound_id", "target": "disease_id"}
    )
    edge_stats = (
        edges.join(requested_pairs, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("edge_rows"), sorted_set("metaedge").alias("metaedges"))
    )
    result = requested_pairs.join(edge_stats, join_keys, "left").fillna(0, "edge_rows")
    names = get_display_names(graph.nodes)
    for entity in ("compound", "disease"):
        # Distinct ids are not skewed, so the join can use the node table's existing bucketing.
        ids = requested_pairs.select(F.col(f"{entity}_id").alias("id")).distinct()
        matched_names = names.join(ids, "id", "left_semi")
        result = with_name(result, f"{entity}_id", matched_names, f"{entity}_name")
    metaedges = empty_if_null("metaedges").alias("metaedges")
    return result.select(
        *join_keys, "compound_name", "disease_name", "edge_rows", metaedges
    )
