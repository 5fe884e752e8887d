"""Recommendation of additional genes that a compound is likely to bind.

The model estimates the rate of known bindings for each evidence *pattern*: whether the compound
regulates the gene, how many of the compound's targets have the gene as a higher-degree interaction
partner, and how many compounds bind the gene. Without evidence, a gene's score is its base rate,
the fraction of compounds that bind it. A compound's top genes therefore either have evidence or
are among the most frequently bound, so scoring only these gives the exact top k without a cross
join.
"""

import logging
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.algorithms.network import orient_edges_by_degree
from medlattice.analysis.evidence import get_bindings
from medlattice.analysis.networks import gene_links
from medlattice.operators.edges import select_endpoints
from medlattice.operators.joins import fanout_join, shuffled_join, skew_join, spread
from medlattice.operators.nodes import filter_by_ids
from medlattice.operators.ranking import number_rows, top_k_per_group
from medlattice.scratch import Snapshot, materialize
from medlattice.sources.results import publish
from medlattice.vocabulary import REGULATES

log = logging.getLogger(__name__)

_BINDING_KEY = ["compound_id", "gene_id"]
_PATTERN_COLUMNS = ["regulated", "partners", "breadth"]

# Pseudo-count used to smooth a pattern's binding rate towards the gene's base rate.
_PRIOR_PAIRS = 20

# Maximum number of ranks exploded from a single row.
_RANKS_PER_BLOCK = 10_000


@dataclass(frozen=True)
class Recommendations:
    """Model output (``learned``), a popularity baseline (``most_bound``) and ``known`` bindings."""

    learned: DataFrame
    most_bound: DataFrame
    known: DataFrame


def recommend_targets(edges: DataFrame, k: int = 10) -> Recommendations:
    """Recommend the top ``k`` new targets for each compound that has a known binding.

    Only genes bound by at least one compound are considered.
    """
    known = materialize(get_bindings(edges))
    # Searching the popularity ranking to this depth leaves k genes after excluding known targets.
    compounds = Snapshot(
        known.groupBy("compound_id").agg((F.count("*") + k).alias("depth"))
    )
    binder_counts = known.groupBy("gene_id").agg(F.count("*").alias("binders"))
    genes = materialize(
        number_rows(binder_counts, [], [F.desc("binders"), "gene_id"], "rank")
    )
    candidates = materialize(_with_patterns(edges, known, compounds.rows, genes))

    pattern_counts = (
        candidates.filter(F.col("regulated") | (F.col("partners") > 0))
        .groupBy(*_PATTERN_COLUMNS)
        .agg(F.count_if("known").alias("hits"), F.count("*").alias("pairs"))
    )
    base_rate = F.col("binders") / compounds.count
    smoothed_rate = (F.col("hits") + _PRIOR_PAIRS * base_rate) / (
        F.col("pairs") + _PRIOR_PAIRS
    )
    new_pairs = candidates.filter(~F.col("known"))
    pairs_with_counts = skew_join(new_pairs, pattern_counts, _PATTERN_COLUMNS, "left")
    scored = pairs_with_counts.withColumn("score", F.greatest(smoothed_rate, base_rate))
    top_targets = top_k_per_group(scored, ["compound_id"], [F.desc("score"), "rank"], k)
    return Recommendations(
        top_targets.select("compound_id", "place", "gene_id", "score"),
        top_k_per_group(new_pairs, ["compound_id"], ["rank"], k).select(*_BINDING_KEY),
        known,
    )


def _with_patterns(
    edges: DataFrame, known: DataFrame, compounds: DataFrame, genes: DataFrame
) -> DataFrame:
    """Return candidate pairs with their evidence pattern, bucketing its counts by powers of two."""
    oriented_links = materialize(orient_edges_by_degree(gene_links(edges))).toDF(
        "target", "gene_id"
    )
    regulated = select_endpoints(edges, REGULATES, *_BINDING_KEY)
    signals = {
        "known": known,
        "popular": shuffled_join(_explode_ranks(compounds), genes, "rank"),
        "partners": fanout_join(
            known.toDF("compound_id", "target"), oriented_links, "target"
        ),
        "regulated": filter_by_ids(
            regulated, "compound_id", compounds.select("compound_id")
        ),
    }
    tagged = (
        df.select(*_BINDING_KEY, F.lit(name).alias("clue"))
        for name, df in signals.items()
    )
    count_exprs = (F.count_if(F.col("clue") == name).alias(name) for name in signals)
    signal_counts = (
        reduce(DataFrame.union, tagged).groupBy(*_BINDING_KEY).agg(*count_exprs)
    )
    return skew_join(signal_counts, genes, "gene_id").select(
        *_BINDING_KEY,
        "binders",
        "rank",
        (F.col("known") > 0).alias("known"),
        (F.col("regulated") > 0).alias("regulated"),
        F.ceil(F.log2(F.col("partners") + 1)).alias("partners"),
        F.floor(F.log2("binders")).alias("breadth"),
    )


def _explode_ranks(compounds: DataFrame) -> DataFrame:
    """Explode each compound into ranks 1 to ``depth``, splitting large ranges across tasks."""
    block_starts = F.explode(
        F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_BLOCK))
    ).alias("first")
    block_end = F.least("depth", F.col("first") + _RANKS_PER_BLOCK - 1)
    blocks = spread(compounds.select("compound_id", "depth", block_starts))
    return blocks.select(
        "compound_id", F.explode(F.sequence("first", block_end)).alias("rank")
    )


def evaluate_recall(recs: Recommendations, updates: DataFrame) -> DataFrame:
    """Return one row with the number of new bindings in a feed and model and baseline recall."""
    holdout = get_bindings(updates.filter(~F.col("is_removal"))).join(
        recs.known, _BINDING_KEY, "left_anti"
    )
    for column in _BINDING_KEY:
        holdout = shuffled_join(
            holdout, recs.known.select(column).distinct(), column, "left_semi"
        )
    methods = {"learned_share": recs.learned, "most_bound_share": recs.most_bound}
    for name, predictions in methods.items():
        flagged = predictions.select(*_BINDING_KEY, F.lit(1).alias(name))
        holdout = shuffled_join(holdout, flagged, _BINDING_KEY, "left")
    recall_exprs = (F.avg(name).alias(name) for name in methods)
    return holdout.fillna(0).agg(F.count("*").alias("later_bindings"), *recall_exprs)


def publish_recommendations(
    edges: DataFrame, updates: DataFrame, folder: str, k: int = 10
) -> DataFrame:
    """Write ``recommendations`` learned from ``edges`` and their ``quality`` against the feed."""
    recs = recommend_targets(edges, k)
    published = publish(recs.learned, f"{folder}/recommendations")
    recall = evaluate_recall(replace(recs, learned=published), updates)
    log.info(
        "later bindings found: %s", publish(recall, f"{folder}/quality", "json").first()
    )
    return published
