"""Evidence from overlapping neighbourhoods: shared genes, pathways and side effects.

Edge endpoints are not validated against the node table, and duplicate edges count once.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.algorithms.network import orient_edges_by_degree
from medlattice.functions.arrays import empty_if_null, sorted_list
from medlattice.functions.statistics import hypergeometric_tail
from medlattice.operators.edges import (
    symmetrize_links,
    filter_complete_edges,
    has_type,
    pairs,
    undirected_links,
)
from medlattice.operators.joins import fanout_join, skew_join
from medlattice.operators.nodes import filter_by_ids
from medlattice.operators.sets import (
    find_overlapping_sets,
    shared_members,
    find_similar_sets,
)
from medlattice.scratch import materialize
from medlattice.vocabulary import (
    ACTS_ON_GENE,
    ASSOCIATES,
    BINDS,
    CAUSES,
    INTERACTS,
    MEMBER_OF,
    RESEMBLES,
    TREATS,
)

TRIAL_PAIR_KEY = ["compound_id", "disease_id"]


def get_trial_pairs(labels: DataFrame) -> DataFrame:
    """Return the distinct ``(compound_id, disease_id)`` of trial results with both ids set."""
    return labels.select(*TRIAL_PAIR_KEY).dropna().distinct()


def get_bindings(edges: DataFrame) -> DataFrame:
    """Return distinct ``(compound_id, gene_id)`` for the genes that each compound binds."""
    return pairs(edges, BINDS, "compound_id", "gene_id")


def disease_genes(edges: DataFrame) -> DataFrame:
    """Return distinct ``(disease_id, gene_id)`` for the genes associated with each disease."""
    return pairs(edges, ASSOCIATES, "disease_id", "gene_id")


def treatment_mechanisms(edges: DataFrame) -> DataFrame:
    """List the disease genes that each known treatment's drug acts on, and count those it binds."""
    treatments = pairs(edges, TREATS, *TRIAL_PAIR_KEY)
    targets = (
        filter_complete_edges(edges, ACTS_ON_GENE)
        .groupBy(F.col("source").alias("compound_id"), F.col("target").alias("gene_id"))
        .agg(F.bool_or(has_type(BINDS)).alias("bound"))
    )
    gene_overlaps = (
        shared_members(treatments, targets, disease_genes(edges), ["gene_id"])
        .groupBy(*TRIAL_PAIR_KEY)
        .agg(
            sorted_list("gene_id").alias("shared_genes"),
            F.count_if("bound").alias("bound_count"),
        )
    )
    mechanisms = treatments.join(gene_overlaps, TRIAL_PAIR_KEY, "left").fillna(
        0, "bound_count"
    )
    return mechanisms.withColumn("shared_genes", empty_if_null("shared_genes"))


def similar_compounds(
    edges: DataFrame, min_shared: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Find all pairs of compounds with similar gene sets, by Jaccard similarity."""
    genes = pairs(edges, ACTS_ON_GENE, "compound_id", "gene_id")
    similar_pairs = find_similar_sets(genes, min_shared, min_similarity)
    return similar_pairs.toDF("compound_a", "compound_b", "shared_genes", "similarity")


def drugs_of_similar_diseases(
    edges: DataFrame, min_shared: int = 3, min_similarity: float = 0.25
) -> DataFrame:
    """For each disease, find drugs that treat diseases with similar genes, excluding its own."""
    similar_pairs = find_similar_sets(disease_genes(edges), min_shared, min_similarity)
    similar_diseases = symmetrize_links(
        similar_pairs.withColumnsRenamed({"a": "id", "b": "neighbour"})
    )
    treatments = pairs(edges, TREATS, *TRIAL_PAIR_KEY)
    candidates = (
        fanout_join(
            similar_diseases, treatments.toDF("compound_id", "neighbour"), "neighbour"
        )
        .groupBy(F.col("id").alias("disease_id"), "compound_id")
        .agg(
            F.count("*").alias("supporting_diseases"),
            F.max("similarity").alias("best_similarity"),
        )
    )
    return candidates.join(treatments, ["disease_id", "compound_id"], "left_anti")


def pathway_enrichment(edges: DataFrame, min_shared: int = 2) -> DataFrame:
    """Test pathways for over-representation of each disease's genes (hypergeometric test).

    The universe is the set of genes in at least one pathway. P-values are not corrected for
    multiple testing.
    """
    members = pairs(edges, MEMBER_OF, "gene_id", "pathway_id").select(
        "pathway_id", "gene_id"
    )
    universe = members.select("gene_id").distinct()
    query_genes = filter_by_ids(disease_genes(edges), "gene_id", universe)
    count_cols = ["shared_genes", "disease_genes", "pathway_genes"]
    overlaps = find_overlapping_sets(query_genes, members, min_shared)
    p_value = hypergeometric_tail(
        *map(F.col, count_cols), F.lit(universe.count()).cast("long")
    )
    return overlaps.toDF("disease_id", "pathway_id", *count_cols).withColumn(
        "p_value", p_value
    )


def side_effect_rules(
    edges: DataFrame, min_support: int = 3, min_confidence: float = 0.5
) -> DataFrame:
    """Mine 'binds gene -> causes effect' association rules over compounds with both edge types."""
    bindings = get_bindings(edges)
    side_effects = pairs(edges, CAUSES, "compound_id", "effect_id")
    eligible_bindings = filter_by_ids(
        bindings, "compound_id", side_effects.select("compound_id")
    )
    eligible_effects = filter_by_ids(
        side_effects, "compound_id", bindings.select("compound_id")
    )
    compound_count = eligible_effects.select("compound_id").distinct().count()
    overlaps = find_overlapping_sets(
        eligible_bindings.select("gene_id", "compound_id"),
        eligible_effects.select("effect_id", "compound_id"),
        min_support,
        min_confidence,
    )
    confidence = F.col("shared") / F.col("left_size")
    return overlaps.select(
        "gene_id",
        "effect_id",
        F.col("shared").alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("right_size") / compound_count)).alias("lift"),
    )


def gene_path_loads(bindings: DataFrame, associations: DataFrame) -> DataFrame:
    """Count the compound-gene-disease paths through each gene as ``(gene_id, load)``."""
    binder_counts = bindings.groupBy("gene_id").agg(F.count("*").alias("binders"))
    disease_counts = associations.groupBy("gene_id").agg(F.count("*").alias("diseases"))
    path_count = F.col("binders").cast("double") * F.col("diseases")
    return binder_counts.join(disease_counts, "gene_id").select(
        "gene_id", path_count.alias("load")
    )


def path_counts(edges: DataFrame, requested_pairs: DataFrame) -> DataFrame:
    """Count three types of path for distinct ``(compound_id, disease_id)`` pairs.

    ``gene_paths`` run through a gene that the compound binds and the disease is associated with;
    ``weighted_gene_paths`` divides each by the square root of its gene's total path count.
    ``interaction_paths`` run through two interacting genes, and ``analogue_paths`` through a
    similar compound that treats the disease.

    Each path is split at an intermediate node, and both sides key their half-paths by route and
    node, so one intersection per pair counts them all. An interaction is split at its
    higher-degree gene, so neither side fans out from a hub.
    """
    bindings = get_bindings(edges)
    associations = disease_genes(edges)
    oriented_edges = materialize(
        orient_edges_by_degree(undirected_links(edges, INTERACTS))
    ).toDF("gene_id", "partner")

    def get_genes_and_partners(genes: DataFrame) -> tuple[DataFrame, DataFrame]:
        id_col = genes.columns[0]
        requested_genes = filter_by_ids(genes, id_col, requested_pairs.select(id_col))
        return requested_genes, fanout_join(
            requested_genes, oriented_edges, "gene_id"
        ).select(id_col, "partner")

    targets, target_partners = get_genes_and_partners(bindings)
    genes, gene_partners = get_genes_and_partners(associations)
    compound_half_paths = _count_half_paths(
        "compound_id",
        gene=targets,
        to_disease_gene=target_partners,
        to_target=targets,
        analogue=undirected_links(edges, RESEMBLES),
    )
    disease_half_paths = _count_half_paths(
        "disease_id",
        gene=genes,
        to_disease_gene=genes,
        to_target=gene_partners,
        analogue=pairs(edges, TREATS, *TRIAL_PAIR_KEY).select(
            "disease_id", "compound_id"
        ),
    )
    matched = shared_members(
        requested_pairs, compound_half_paths, disease_half_paths, ["route", "via"]
    )
    matched = skew_join(
        matched,
        gene_path_loads(bindings, associations).toDF("via", "load"),
        "via",
        "left",
    )
    route = F.col("route")
    path_count = F.col("compound_id_ways") * F.col("disease_id_ways")
    counts = matched.groupBy(*TRIAL_PAIR_KEY).agg(
        F.count_if(route == "gene").alias("gene_paths"),
        F.sum(F.when(route == "gene", 1 / F.sqrt("load"))).alias("weighted_gene_paths"),
        F.sum(F.when(route.isin("to_disease_gene", "to_target"), path_count)).alias(
            "interaction_paths"
        ),
        F.count_if(route == "analogue").alias("analogue_paths"),
    )
    return requested_pairs.join(counts, TRIAL_PAIR_KEY, "left").fillna(0)


def _count_half_paths(id_col: str, **routes: DataFrame) -> DataFrame:
    """Count half-paths by id, route and ``via`` node, given an ``(id, via)`` table per route."""
    tagged = [
        df.toDF(id_col, "via").withColumn("route", F.lit(route))
        for route, df in routes.items()
    ]
    grouped = reduce(DataFrame.union, tagged).groupBy(id_col, "route", "via")
    return materialize(grouped.agg(F.count("*").alias(f"{id_col}_ways")))
