"""Drug repurposing analyses.

A *candidate* for a disease is a compound that has at least one opposing path to it (see
``regulation``) and does not already treat it. Compounds that palliate the disease or treat a
different one are still eligible.
"""

from contextlib import ExitStack
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlattice.analysis.regulation import PAIR_KEY, Regulation
from medlattice.functions.arrays import collect_list_ordered_by
from medlattice.graph import Graph
from medlattice.operators.degrees import degree
from medlattice.operators.edges import select_endpoints
from medlattice.operators.joins import (
    prefilter_by_keys,
    fanout_join,
    fits_broadcast,
    materialize_for_size_stats,
    skew_join,
)
from medlattice.operators.nodes import (
    Ids,
    semi_join_on_kind,
    filter_nodes_by_kind,
    get_display_names,
)
from medlattice.operators.ranking import top_k_per_group
from medlattice.scratch import Snapshot, materialize
from medlattice.session import changed_settings, get_shuffle_partitions
from medlattice.vocabulary import (
    ASSOCIATES,
    COMPOUND,
    DISEASE,
    DOWNREGULATES,
    PALLIATES,
    TREATS,
    UPREGULATES,
)

# Maximum number of treatments per disease to look up in an array instead of with a join.
_LISTED_TREATMENTS = 64

# Diseases with more opposing paths than this are salted to spread their candidates across tasks.
_PATHS_PER_PIECE = 1_000_000

# Allows tables co-partitioned on a subset of their join keys to be joined without another shuffle.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def candidate_names(graph: Graph, diseases: Ids = None) -> DataFrame:
    """Return each disease's candidate names as distinct ``(disease_id, compound)`` rows.

    ``diseases`` is one id, a list, a DataFrame of ids, or None for all. Treatments are excluded by
    id before names are deduplicated, so a name is kept if any compound with it is a candidate.
    """
    regulation = Regulation.of(graph, diseases)
    # Broadcast joins need no shuffle, so deduplication can be deferred to the final ``distinct``.
    can_broadcast = fits_broadcast(graph.edges) and fits_broadcast(graph.nodes)
    candidates = (
        regulation.untried(regulation.leads())
        if can_broadcast
        else regulation.candidates()
    )
    names = (
        filter_nodes_by_kind(graph.nodes, COMPOUND)
        .select("id", "name")
        .toDF("compound_id", "compound")
    )
    names = prefilter_by_keys(names, regulation.effects, ["compound_id"]).distinct()
    named_candidates = skew_join(candidates, names, "compound_id")
    return named_candidates.select("disease_id", "compound").distinct()


def opposing_paths(graph: Graph, diseases: Ids = None) -> DataFrame:
    """Return every opposing path, flagging those whose compound is a known treatment.

    Diseases with few treatments use an array lookup, so their paths are never shuffled. Paths for
    the remaining diseases are joined with the treatments.
    """
    regulation = Regulation.of(graph, diseases)
    treatments = materialize(regulation.treatments)
    opposing_effects = materialize(regulation.countered())
    capped_treatments = top_k_per_group(
        treatments, ["disease_id"], ["compound_id"], _LISTED_TREATMENTS + 1
    )
    treatment_lists = capped_treatments.groupBy("disease_id").agg(
        F.collect_list("compound_id").alias("drugs")
    )
    sites = materialize(
        skew_join(regulation.sites, treatment_lists, "disease_id", "left")
    )
    drugs = F.coalesce("drugs", F.array())
    is_list_complete = F.size(drugs) <= _LISTED_TREATMENTS
    lookup_paths = fanout_join(
        opposing_effects, sites.filter(is_list_complete), "anatomy_id"
    )
    lookup_paths = lookup_paths.withColumn(
        "known", F.array_contains(drugs, F.col("compound_id"))
    ).drop("drugs")
    remaining_paths = fanout_join(
        opposing_effects,
        materialize_for_size_stats(sites.filter(~is_list_complete).drop("drugs")),
        "anatomy_id",
    )
    joined_paths = skew_join(
        remaining_paths, treatments.withColumn("known", F.lit(True)), PAIR_KEY, "left"
    )
    return lookup_paths.unionByName(joined_paths).select(
        "disease_id",
        "anatomy_id",
        "gene_id",
        "compound_id",
        F.when(F.col("up"), UPREGULATES)
        .otherwise(DOWNREGULATES)
        .alias("compound_edge"),
        F.col("known").eqNullSafe(True).alias("already_treats"),
    )


def top_k_candidates(graph: Graph, k: int = 10, diseases: Ids = None) -> DataFrame:
    """Return the top ``k`` candidates per disease by ``score`` (opposed minus aligned genes)."""
    regulation = Regulation.of(graph, diseases)
    candidates = regulation.untried(
        regulation.gene_counts().filter(F.col("opposed_genes") > 0)
    )
    scored = candidates.withColumn(
        "score", F.col("opposed_genes") - F.col("aligned_genes")
    )
    top_candidates = top_k_per_group(
        scored, ["disease_id"], [F.desc("score"), "compound_id"], k
    )
    return top_candidates.select(
        "disease_id", "place", "compound_id", "opposed_genes", "aligned_genes", "score"
    )


def new_indications(graph: Graph, k: int = 5) -> DataFrame:
    """Return each compound's candidate disease count and top ``k`` diseases by opposed genes."""
    regulation = Regulation.of(graph)
    gene_counts = (
        regulation.opposed_genes().groupBy(*PAIR_KEY).agg(F.count("*").alias("genes"))
    )
    candidates = materialize(regulation.untried_pairs(gene_counts))
    disease_counts = candidates.groupBy("compound_id").agg(
        F.count("*").alias("disease_count")
    )
    top_diseases = (
        top_k_per_group(candidates, ["compound_id"], [F.desc("genes"), "disease_id"], k)
        .groupBy("compound_id")
        .agg(collect_list_ordered_by("disease_id", "place").alias("best_diseases"))
    )
    return disease_counts.join(top_diseases, "compound_id")


def rule_recall(graph: Graph) -> DataFrame:
    """Compute the opposing-path rule's recall and hit rate on each disease's known treatments."""
    regulation = Regulation.of(graph)
    known_treatments = semi_join_on_kind(
        regulation.treatments, "compound_id", graph.nodes, COMPOUND
    )
    proposal_counts = (
        regulation.opposed()
        .join(known_treatments.withColumn("is_known", F.lit(True)), PAIR_KEY, "left")
        .groupBy("disease_id")
        .agg(F.count("*").alias("proposed"), F.count("is_known").alias("recovered"))
    )
    diseases = (
        filter_nodes_by_kind(graph.nodes, DISEASE)
        .select(F.col("id").alias("disease_id"))
        .distinct()
    )
    treatment_counts = known_treatments.groupBy("disease_id").agg(
        F.count("*").alias("known")
    )
    return (
        diseases.join(treatment_counts, "disease_id", "left")
        .join(proposal_counts, "disease_id", "left")
        .fillna(0)
        .withColumn("recall", F.try_divide("recovered", "known"))
        .withColumn("hit_rate", F.try_divide("recovered", "proposed"))
    )


def untreated_diseases(graph: Graph) -> DataFrame:
    """Return untreated diseases with their counts of palliative drugs, genes and candidates."""
    treated = (
        select_endpoints(graph.edges, TREATS, "compound_id", "id")
        .select("id")
        .distinct()
    )
    untreated = materialize(
        get_display_names(graph.nodes, DISEASE).join(treated, "id", "left_anti")
    )
    candidate_counts = (
        Regulation.of(graph, untreated.select("id"))
        .opposed()
        .groupBy("disease_id")
        .count()
    )
    counts = {
        "palliative_count": degree(graph.edges, PALLIATES, end="target"),
        "gene_count": degree(graph.edges, ASSOCIATES),
        "candidate_count": candidate_counts,
    }
    for name, count_df in counts.items():
        untreated = untreated.join(count_df.toDF("id", name), "id", "left")
    return untreated.fillna(0).toDF("disease_id", "disease_name", *counts)


def drug_combinations(
    graph: Graph, max_drugs: int = 3, diseases: Ids = None
) -> DataFrame:
    """Select up to ``max_drugs`` candidates per disease that together reverse many genes.

    Runs greedy set cover for all diseases at once. Each iteration selects the candidate that adds
    the most uncovered genes, breaking ties by smallest id. Candidate genes are shuffled once, by
    salted disease key; after that only the selected compounds and their genes are shuffled.
    """
    regulation = Regulation.of(graph, diseases)
    num_salts = F.ceil(F.col("paths") / _PATHS_PER_PIECE).alias("pieces")
    path_counts = Snapshot(
        regulation.paths_per_disease().select("*", num_salts), total=F.sum("paths")
    )
    sites = materialize(
        skew_join(regulation.sites, path_counts.rows.drop("paths"), "disease_id")
    )
    salted_key = F.struct(
        "disease_id", F.pmod(F.xxhash64("compound_id"), "pieces").alias("number")
    )
    target_partitions = (path_counts.metrics["total"] or 0) // _PATHS_PER_PIECE
    num_partitions = max(target_partitions, get_shuffle_partitions(sites.sparkSession))

    def repartition_by_salted_key(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "piece")

    def join_copartitioned(
        left: DataFrame, right: DataFrame, column: str, how: str
    ) -> DataFrame:
        join_keys = ["piece", column]
        return left.join(
            repartition_by_salted_key(right.select(*join_keys)).hint("shuffle_hash"),
            join_keys,
            how,
        )

    reversals = replace(regulation, sites=sites).reversals()
    candidate_genes = repartition_by_salted_key(
        reversals.select(salted_key.alias("piece"), "pieces", "compound_id", "gene_id")
    )
    treatments = skew_join(
        regulation.treatments, path_counts.rows, "disease_id"
    ).withColumn("piece", salted_key)
    with changed_settings(sites.sparkSession, _JOIN_IN_PLACE), ExitStack() as cleanup:
        candidate_genes = join_copartitioned(
            candidate_genes.distinct(), treatments, "compound_id", "left_anti"
        ).persist()
        cleanup.callback(candidate_genes.unpersist)
        uncovered, selections = candidate_genes, []
        for iteration in range(1, max_drugs + 1):
            gains = uncovered.groupBy("piece", "compound_id").agg(
                F.count("*").alias("new_genes")
            )
            gains = gains.select("piece.disease_id", "*")
            top_candidates = top_k_per_group(
                gains, ["disease_id"], [F.desc("new_genes"), "compound_id"], 1
            )
            selections.append(
                materialize(top_candidates.withColumn("pick", F.lit(iteration)))
            )
            combination = reduce(DataFrame.unionByName, selections)
            covered = (
                join_copartitioned(
                    candidate_genes, combination, "compound_id", "left_semi"
                )
                .withColumn(
                    "number", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
                )
                .withColumn("piece", F.struct("piece.disease_id", "number"))
            )
            uncovered = join_copartitioned(
                candidate_genes, covered, "gene_id", "left_anti"
            )
    running_total = F.sum("new_genes").over(
        Window.partitionBy("disease_id").orderBy("pick")
    )
    return combination.select(
        "disease_id",
        "pick",
        "compound_id",
        "new_genes",
        running_total.alias("covered_genes"),
    )


def estimated_candidate_counts(graph: Graph, precision: int = 12) -> DataFrame:
    """Estimate the number of compounds opposing each disease, at a cost linear in the edge count.

    HyperLogLog sketches of compounds are merged from genes to anatomies to diseases, without
    generating disease-compound pairs.
    """
    regulation = Regulation.of(graph)
    merged_sketch = F.hll_union_agg("sketch")
    gene_sketches = regulation.effects.groupBy("gene_id", "up").agg(
        F.hll_sketch_agg(F.xxhash64("compound_id"), precision).alias("sketch")
    )
    anatomy_sketches = (
        skew_join(regulation.needs, gene_sketches, ["gene_id", "up"])
        .groupBy("anatomy_id")
        .agg(merged_sketch.alias("sketch"))
    )
    return (
        skew_join(regulation.sites, anatomy_sketches, "anatomy_id")
        .groupBy("disease_id")
        .agg(F.hll_sketch_estimate(merged_sketch).alias("compound_count"))
    )
