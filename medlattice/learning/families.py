"""Clustering of diseases by shared drugs, genes and anatomical locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.algorithms.cohesion import propagate_labels
from medlattice.algorithms.components import name_groups
from medlattice.algorithms.network import Network
from medlattice.analysis.profiles import DISEASE_FACETS
from medlattice.functions.arrays import collect_list_ordered_by, empty_if_null
from medlattice.graph import Graph
from medlattice.operators.edges import symmetrize_links
from medlattice.operators.joins import skew_join
from medlattice.operators.neighbours import facet_links
from medlattice.operators.nodes import (
    semi_join_on_kind,
    filter_by_ids,
    get_display_names,
    with_name,
)
from medlattice.operators.ranking import top_k_per_group
from medlattice.scratch import materialize
from medlattice.vocabulary import DISEASE

# Most traits belong to two or three diseases, so only nodes of much higher degree count as hubs.
_HUB_FACTOR = 16


def cluster_diseases(graph: Graph, hallmarks: int = 5) -> DataFrame:
    """Assign each disease to a ``cluster``, identified by its smallest disease id.

    Clusters are found by label propagation on the disease-trait graph, so their number is not set
    in advance and grows with the data. Very common traits are down-weighted, and a disease with no
    shared traits forms a singleton cluster. The ``hallmarks`` column lists the cluster's most
    common traits in descending order of frequency.
    """
    traits = materialize(_get_shared_traits(graph))
    with Network(symmetrize_links(traits).distinct()) as network:
        # Labels alternate between diseases and traits, so self-votes would only stall propagation.
        labels = propagate_labels(network, hub_factor=_HUB_FACTOR, own_vote=False)
    diseases = get_display_names(graph.nodes, DISEASE).join(labels, "id", "left")
    members = materialize(
        name_groups(diseases.withColumn("label", F.coalesce("label", "id")))
    )

    cluster_traits = skew_join(traits, members.select("id", "group"), "id")
    trait_counts = (
        cluster_traits.groupBy("group", "neighbour").count().filter(F.col("count") > 1)
    )
    named_traits = with_name(
        trait_counts, "neighbour", get_display_names(graph.nodes), "trait"
    ).dropna()
    top_traits = (
        top_k_per_group(
            named_traits, ["group"], [F.desc("count"), "neighbour"], hallmarks
        )
        .groupBy("group")
        .agg(collect_list_ordered_by("trait", "place").alias("traits"))
    )
    return (
        skew_join(members, top_traits, "group", "left")
        .select("id", "name", "group", "group_size", empty_if_null("traits"))
        .toDF("disease_id", "disease_name", "cluster", "cluster_size", "hallmarks")
    )


def _get_shared_traits(graph: Graph) -> DataFrame:
    """Return distinct ``(id, neighbour)`` links from diseases to their shared traits.

    A shared trait is a drug, gene or location linked to at least two diseases.
    """
    links = facet_links(graph.edges, DISEASE_FACETS).filter(
        F.col("id") != F.col("neighbour")
    )
    links = semi_join_on_kind(links, "id", graph.nodes, DISEASE)
    traits = (
        semi_join_on_kind(links, "neighbour", graph.nodes, None)
        .drop("metaedge")
        .distinct()
    )
    shared = traits.groupBy("neighbour").count().filter(F.col("count") > 1)
    return filter_by_ids(traits, "neighbour", shared.select("neighbour"))
