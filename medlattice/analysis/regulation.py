"""The path pattern used to find drug repurposing candidates.

A disease occurs in an anatomy, the anatomy regulates a gene up or down, and a compound regulates
the same gene. The path is *opposing* if the two regulate the gene in opposite directions, and
*aligned* if the directions match. Each of the four ids needs a node row of the matching kind.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.graph import Graph
from medlattice.operators.edges import select_endpoints, has_type
from medlattice.operators.joins import (
    fanout_join,
    fits_broadcast,
    materialize_for_size_stats,
    skew_join,
)
from medlattice.operators.nodes import Ids, filter_by_ids
from medlattice.operators.parcels import max_per_key
from medlattice.operators.paths import hop, filter_by_endpoint_kinds
from medlattice.operators.sets import shared_members
from medlattice.scratch import materialize
from medlattice.vocabulary import (
    ANATOMY,
    ANATOMY_DOWNREGULATES,
    ANATOMY_REGULATES,
    ANATOMY_UPREGULATES,
    COMPOUND,
    DISEASE,
    GENE,
    LOCALIZES,
    REGULATES,
    TREATS,
    UPREGULATES,
)

PAIR_KEY = ["disease_id", "compound_id"]
_EFFECT_KEY = ["gene_id", "up"]

_HOPS = (
    (DISEASE, (LOCALIZES,), ANATOMY),
    (ANATOMY, ANATOMY_REGULATES, GENE),
    (COMPOUND, REGULATES, GENE),
)

Aggregate = Callable[[str], Column]


def _get_disease_anatomies(graph: Graph, diseases: Ids) -> DataFrame:
    site_edges = hop(graph, DISEASE, LOCALIZES, ANATOMY, sources=diseases)
    return site_edges.select("source", "target").toDF("disease_id", "anatomy_id")


def _hops(graph: Graph, diseases: Ids) -> list[DataFrame]:
    """Return the edges of the three ``_HOPS``, pruning a large graph to what ``diseases`` reach."""
    is_large = not fits_broadcast(graph.edges)
    if is_large and diseases is None:
        kinds = {
            name: (source, target) for source, types, target in _HOPS for name in types
        }
        valid_edges = materialize(filter_by_endpoint_kinds(graph, kinds))
        return [
            materialize_for_size_stats(valid_edges.filter(has_type(types)))
            for _, types, _ in _HOPS
        ]
    site_edges = hop(graph, *_HOPS[0], sources=diseases)
    anatomy_edges = hop(
        graph, *_HOPS[1], sources=site_edges.select("target") if is_large else None
    )
    compound_edges = hop(
        graph, *_HOPS[2], targets=anatomy_edges.select("target") if is_large else None
    )
    return [site_edges, anatomy_edges, compound_edges]


@dataclass(frozen=True)
class Regulation:
    """The four deduplicated relations that make up the path pattern.

    ``sites`` is ``(disease_id, anatomy_id)`` and ``treatments`` is ``(disease_id, compound_id)``.
    ``effects`` is ``(compound_id, gene_id, up)``. ``needs`` is ``(anatomy_id, gene_id, up)`` and
    holds the *opposite* of the anatomy's direction, so that an equi-join finds opposing paths.
    """

    sites: DataFrame
    needs: DataFrame
    effects: DataFrame
    treatments: DataFrame

    @classmethod
    def of(cls, graph: Graph, diseases: Ids = None) -> "Regulation":
        """Build the relations for the given diseases, or for all diseases by default."""
        site_edges, anatomy_edges, compound_edges = _hops(graph, diseases)
        needs = anatomy_edges.select(
            "source", "target", has_type(ANATOMY_DOWNREGULATES)
        )
        effects = compound_edges.select("source", "target", has_type(UPREGULATES))
        treatments = select_endpoints(
            graph.edges, TREATS, "compound_id", "disease_id"
        ).select(*PAIR_KEY)
        return cls(
            site_edges.select("source", "target").toDF("disease_id", "anatomy_id"),
            needs.toDF("anatomy_id", *_EFFECT_KEY),
            effects.toDF("compound_id", *_EFFECT_KEY),
            filter_by_ids(treatments, "disease_id", diseases).distinct(),
        )

    def materialized(self) -> "Regulation":
        """Return a copy with all relations materialized, for reuse across several queries."""
        relations = self.sites, self.needs, self.effects, self.treatments
        return Regulation(*map(materialize, relations))

    def with_effects(self, effects: DataFrame) -> "Regulation":
        """Return a copy with the compound effects replaced."""
        return replace(self, effects=effects)

    def countered(self) -> DataFrame:
        """Return the opposing paths without their disease: anatomy, gene and compound effect."""
        site_needs = filter_by_ids(
            self.needs, "anatomy_id", self.sites.select("anatomy_id")
        )
        return fanout_join(site_needs, self.effects, _EFFECT_KEY)

    def paths(self) -> DataFrame:
        """Return every opposing path as its four ids and ``up``, the compound's direction."""
        return fanout_join(self.countered(), self.sites, "anatomy_id")

    def opposed(self, **measures: Aggregate) -> DataFrame:
        """Return the distinct ``(disease_id, compound_id)`` pairs with an opposing path.

        Genes are aggregated per anatomy before diseases are joined, so paths are never enumerated.
        Each keyword maps an extra column of ``effects`` to the mergeable aggregate (such as
        ``sum`` or ``min``) that combines it over the pair's paths.
        """
        return _fold(self.leads(**measures), PAIR_KEY, measures)

    def leads(self, **measures: Aggregate) -> DataFrame:
        """Return ``opposed`` before its final shuffle: one row per pair and ``anatomy_id``."""
        # The final join drops anatomies without a disease, so pre-filtering is not worth a shuffle.
        can_broadcast = fits_broadcast(self.sites)
        countered = (
            self.countered()
            if can_broadcast
            else fanout_join(self.needs, self.effects, _EFFECT_KEY)
        )
        per_anatomy = _fold(countered, ["anatomy_id", "compound_id"], measures)
        return fanout_join(per_anatomy, self.sites, "anatomy_id")

    def path_counts(self) -> DataFrame:
        """Count opposing paths as ``(disease_id, compound_id, paths)``, for pairs that have any."""
        return self.with_effects(self.effects.withColumn("paths", F.lit(1))).opposed(
            paths=F.sum
        )

    def candidates(self, in_bulk: bool = False) -> DataFrame:
        """Return distinct opposed ``(disease_id, compound_id)`` pairs, excluding known treatments.

        ``in_bulk`` compresses the pairs for the shuffle, at the cost of materializing them first.
        """
        if in_bulk:
            return self._verdicts().filter("is_candidate").select(*PAIR_KEY)
        return self.untried_pairs(self.opposed())

    def candidate_changes(self, previous: DataFrame) -> DataFrame:
        """Return candidates added or removed since ``previous``; ``is_removal`` flags removals."""
        flags = self._verdicts(is_removal=previous)
        return flags.filter("is_candidate != is_removal").select(
            *PAIR_KEY, "is_removal"
        )

    def _verdicts(self, **extra_tables: DataFrame) -> DataFrame:
        """Return distinct pairs with ``is_candidate`` and a membership flag per extra table."""
        opposed = materialize(self.leads().select(*PAIR_KEY))
        tables = {"opposed": opposed, "treated": self.treatments, **extra_tables}
        tagged = (
            df.select(*PAIR_KEY, *(F.lit(flag == name).alias(flag) for flag in tables))
            for name, df in tables.items()
        )
        flags = max_per_key(reduce(DataFrame.union, tagged), PAIR_KEY)
        return flags.withColumn("is_candidate", F.col("opposed") & ~F.col("treated"))

    def untried_pairs(self, grouped: DataFrame) -> DataFrame:
        """Drop known treatments from rows just grouped by pair, reusing their partitioning."""
        return grouped.join(self.treatments, PAIR_KEY, "left_anti")

    def untried(self, df: DataFrame) -> DataFrame:
        """Drop the rows whose compound already treats their disease."""
        return skew_join(df, self.treatments, PAIR_KEY, "left_anti")

    def opposed_genes(self) -> DataFrame:
        """Return the distinct ``(disease_id, compound_id, gene_id)`` on opposing paths."""
        # Partition by pair so that later aggregations and joins by pair need no further shuffle.
        return (
            self.reversals()
            .select(*PAIR_KEY, "gene_id")
            .repartition(*PAIR_KEY)
            .distinct()
        )

    def reversals(self) -> DataFrame:
        """Return distinct opposing paths without their anatomy, keeping extra ``sites`` columns."""
        disease_needs = fanout_join(self.needs, self.sites, "anatomy_id")
        return fanout_join(
            disease_needs.drop("anatomy_id").distinct(), self.effects, _EFFECT_KEY
        )

    def paths_per_disease(self) -> DataFrame:
        """Count opposing paths as ``(disease_id, paths)`` without enumerating them."""
        paths = F.sum("paths").alias("paths")
        per_gene = self.effects.groupBy(*_EFFECT_KEY).agg(F.count("*").alias("paths"))
        per_anatomy = (
            skew_join(self.needs, per_gene, _EFFECT_KEY)
            .groupBy("anatomy_id")
            .agg(paths)
        )
        return (
            skew_join(self.sites, per_anatomy, "anatomy_id")
            .groupBy("disease_id")
            .agg(paths)
        )

    def gene_counts(self, pairs: DataFrame | None = None) -> DataFrame:
        """Count ``opposed_genes`` and ``aligned_genes`` for each pair with a path.

        ``pairs`` optionally restricts the result. A gene regulated in both directions can
        contribute to both counts.
        """
        return (
            self._meetings(pairs)
            .groupBy(*PAIR_KEY)
            .agg(
                F.count_if(_is_opposed()).alias("opposed_genes"),
                F.count_if(_is_aligned()).alias("aligned_genes"),
            )
        )

    def _meetings(self, pairs: DataFrame | None) -> DataFrame:
        """Return one row per disease, compound and gene on a path, with both sides' directions."""
        disease_needs = fanout_join(self.needs, self.sites, "anatomy_id")
        needed_directions = _aggregate_directions(disease_needs, "disease_id", "needs")
        effect_directions = _aggregate_directions(self.effects, "compound_id", "pushes")
        if pairs is None:
            return fanout_join(needed_directions, effect_directions, "gene_id")
        return shared_members(
            pairs,
            materialize(needed_directions),
            materialize(effect_directions),
            ["gene_id"],
        )


def _fold(df: DataFrame, keys: list[str], measures: dict[str, Aggregate]) -> DataFrame:
    if not measures:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items())
    )


def _aggregate_directions(df: DataFrame, id_col: str, prefix: str) -> DataFrame:
    return df.groupBy(id_col, "gene_id").agg(
        F.bool_or("up").alias(f"{prefix}_up"),
        F.bool_or(~F.col("up")).alias(f"{prefix}_down"),
    )


def _is_opposed() -> Column:
    return (F.col("needs_up") & F.col("pushes_up")) | (
        F.col("needs_down") & F.col("pushes_down")
    )


def _is_aligned() -> Column:
    return (F.col("needs_up") & F.col("pushes_down")) | (
        F.col("needs_down") & F.col("pushes_up")
    )


def gene_signatures(graph: Graph, diseases: Ids = None) -> DataFrame:
    """Count each disease's anatomies linked to each gene: by any edge, and per direction."""
    sites = _get_disease_anatomies(graph, diseases)
    anatomies = None if diseases is None else sites.select("anatomy_id")
    anatomy_genes = (
        hop(graph, ANATOMY, None, GENE, sources=anatomies)
        .groupBy(F.col("source").alias("anatomy_id"), F.col("target").alias("gene_id"))
        .agg(
            F.bool_or(has_type(ANATOMY_UPREGULATES)).alias("up"),
            F.bool_or(has_type(ANATOMY_DOWNREGULATES)).alias("down"),
        )
    )
    return (
        fanout_join(anatomy_genes, sites, "anatomy_id")
        .groupBy("disease_id", "gene_id")
        .agg(
            F.count("*").alias("anatomies"),
            F.count_if("up").alias("up_anatomies"),
            F.count_if("down").alias("down_anatomies"),
        )
    )
