"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.algorithms.numbering import number_ids, numbered_links
from medlattice.operators.edges import symmetrize_links
from medlattice.operators.joins import skew_join
from medlattice.operators.parcels import max_per_key, range_partition, lookup_join
from medlattice.scratch import Snapshot, materialize

# Above this edge count, edges are shuffled in compressed batches.
_MANY_LINKS = 300_000


def connected_components(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Return the component of each distinct id as ``(id, group, group_size)``.

    ``group`` is the smallest id in the component. Edges are treated as undirected, and those with
    an endpoint outside ``ids`` are ignored.
    """
    node_numbers = number_ids(ids)
    _, merges = contract_graph(numbered_links(links, node_numbers))
    roots = resolve_merge_labels(
        [node_numbers.select("number", "number").toDF("id", "leader"), *merges]
    )
    labels = node_numbers.join(roots.withColumnRenamed("id", "number"), "number")
    return name_groups(materialize(labels.select("id", "label")))


def contract_graph(
    links: DataFrame, down_to: int = 0
) -> tuple[DataFrame, list[DataFrame]]:
    """Merge adjacent nodes until at most ``down_to`` edges remain.

    Returns the remaining edges and one ``(id, leader)`` mapping per pass. Each pass draws a new
    random order and merges every node into the first node of its closed neighbourhood. The graph
    shrinks by a constant factor per pass, so even long chains need only O(log n) passes.
    """
    # Every pass deduplicates edges, so only deduplicate up front if the loop might not run.
    remaining_edges = Snapshot(
        _canonicalize_edges(links).distinct() if down_to else _canonicalize_edges(links)
    )
    merges = []
    while remaining_edges.count > down_to:
        contract = (
            _contract_in_partitions
            if remaining_edges.count > _MANY_LINKS
            else _contract_once
        )
        previous_edges = remaining_edges
        leaders, remaining_edges = contract(previous_edges.rows, seed=len(merges))
        merges.append(leaders)
        previous_edges.discard()
    return remaining_edges.rows, merges


def _contract_once(links: DataFrame, seed: int) -> tuple[DataFrame, Snapshot]:
    """Run one contraction pass and return each node's leader and the edges between leaders."""
    leaders = materialize(_select_leaders(symmetrize_links(links), seed))
    contracted_edges = _relabel_endpoint(
        _relabel_endpoint(links, "id", leaders), "neighbour", leaders
    )
    return leaders, Snapshot(_canonicalize_edges(contracted_edges).distinct())


def _contract_in_partitions(links: DataFrame, seed: int) -> tuple[DataFrame, Snapshot]:
    leaders = materialize(
        _select_leaders(range_partition(symmetrize_links(links), F.col("id")), seed)
    )
    contracted_edges = Snapshot(
        _canonicalize_edges(lookup_join(links, leaders, links.columns, replace=True))
    )
    remaining_edges = Snapshot(max_per_key(contracted_edges.rows, links.columns))
    contracted_edges.discard()
    return leaders, remaining_edges


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    ordered = links.select(F.least("id", "neighbour"), F.greatest("id", "neighbour"))
    return ordered.toDF("id", "neighbour").filter(F.col("id") != F.col("neighbour"))


def _select_leaders(links: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(str(seed)))

    first_neighbour = F.min_by("neighbour", priority("neighbour"))
    candidates = links.groupBy("id").agg(first_neighbour.alias("best"))
    leader = F.when(priority("best") < priority("id"), F.col("best")).otherwise(
        F.col("id")
    )
    return candidates.select("id", leader.alias("leader"))


def _relabel_endpoint(
    links: DataFrame, endpoint_col: str, leaders: DataFrame
) -> DataFrame:
    joined = skew_join(links, leaders.toDF(endpoint_col, "leader"), endpoint_col)
    return joined.withColumn(endpoint_col, F.col("leader")).drop("leader")


def resolve_merge_labels(merges: list[DataFrame]) -> DataFrame:
    """Return each node's final leader as ``(id, label)``.

    The mappings are composed in reverse, starting with the last and smallest.
    """
    *earlier_merges, last_merge = merges
    roots = last_merge.toDF("id", "label")
    for leaders in reversed(earlier_merges):
        joined = skew_join(leaders, roots.toDF("leader", "label"), "leader", "left")
        roots = joined.select("id", F.coalesce("label", "leader").alias("label"))
    return roots


def name_groups(labels: DataFrame) -> DataFrame:
    """Convert ``(id, label)`` to ``(id, group, group_size)``, naming groups by smallest id."""
    groups = labels.groupBy("label").agg(
        F.min("id").alias("group"), F.count("*").alias("group_size")
    )
    return skew_join(labels, groups, "label").drop("label")
