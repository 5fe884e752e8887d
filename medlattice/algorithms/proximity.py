"""Exact, bounded shortest-path distances between pairs of node sets in a graph with hubs."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.algorithms.numbering import number_ids, numbered_links
from medlattice.operators.edges import symmetrize_links
from medlattice.operators.joins import fanout_join, skew_join
from medlattice.operators.nodes import filter_by_ids
from medlattice.operators.parcels import lookup_join
from medlattice.operators.sets import shared_members
from medlattice.scratch import Snapshot, materialize


def set_distances(
    pairs: DataFrame, left: DataFrame, right: DataFrame, edges: DataFrame, radius: int
) -> DataFrame:
    """Add ``hops``, the shortest distance between their node sets, to distinct pairs of owners.

    ``left`` and ``right`` are ``(owner, id)`` tables and ``edges`` must be symmetric. ``hops`` is
    null beyond ``radius``. A bidirectional BFS expands a neighbourhood around each set and
    intersects the two neighbourhoods of a pair. The sides expand alternately, and only for pairs
    that are still unresolved.

    The search never expands through a hub, as that would add most of the graph to most
    neighbourhoods. Paths through hubs are instead assembled from three segments: one from each set
    to its first hub, and one between those two hubs. A node is a hub if enumerating pairs of its
    neighbours would cost more than searching from it.
    """
    if radius < 1:
        raise ValueError("radius must be at least 1")
    owner_cols = [left.columns[0], right.columns[0]]
    left, right = (
        materialize(node_sets.toDF("owner", "id")) for node_sets in (left, right)
    )
    canonical_edges = materialize(
        edges.select("id", "neighbour").filter("id < neighbour")
    )
    id_dfs = (
        df.select("id") for df in (left, right, symmetrize_links(canonical_edges))
    )
    node_numbers = number_ids(reduce(DataFrame.union, id_dfs))
    query_pairs = materialize(pairs.select(*owner_cols))
    sets_by_side = {}
    for owner_col, node_sets in zip(owner_cols, (left, right)):
        owner_numbers = number_ids(query_pairs.select(F.col(owner_col).alias("id")))
        query_pairs = materialize(lookup_join(query_pairs, owner_numbers, [owner_col]))
        for join_key, lookup_df in (("id", node_numbers), ("owner", owner_numbers)):
            node_sets = materialize(
                lookup_join(node_sets, lookup_df, [join_key], replace=True)
            )
        sets_by_side[f"{owner_col}_number"] = node_sets.toDF(
            f"{owner_col}_number", "id"
        )
    numbered_edges = symmetrize_links(numbered_links(canonical_edges, node_numbers))
    distances = _bidirectional_search(
        query_pairs.select(*sets_by_side), sets_by_side, numbered_edges, radius
    )
    return pairs.join(
        query_pairs.join(distances, list(sets_by_side)).drop(*sets_by_side),
        owner_cols,
        "left",
    )


def _bidirectional_search(
    pairs: DataFrame, sets_by_side: dict[str, DataFrame], edges: DataFrame, radius: int
) -> DataFrame:
    """Return the pairs within ``radius`` with their ``hops``. Expects numeric owners and ids."""
    owner_cols = list(sets_by_side)
    edge_snapshot = Snapshot(edges)
    degrees = edge_snapshot.rows.groupBy("id").count()
    hubs = materialize(
        degrees.filter(F.col("count") > math.isqrt(edge_snapshot.count)).select("id")
    )
    non_hub_edges = materialize(skew_join(edge_snapshot.rows, hubs, "id", "left_anti"))
    unresolved_pairs, resolved_dfs = pairs, []
    for owner_col, node_sets in sets_by_side.items():
        unresolved_pairs = filter_by_ids(
            unresolved_pairs, owner_col, node_sets.select(owner_col)
        )
    unresolved_pairs = materialize(unresolved_pairs)
    neighbourhoods = {
        owner_col: materialize(
            _init_neighbourhoods(
                filter_by_ids(node_sets, owner_col, unresolved_pairs.select(owner_col))
            )
        )
        for owner_col, node_sets in sets_by_side.items()
    }
    member_ids = reduce(
        DataFrame.union, (df.select("id") for df in neighbourhoods.values())
    )
    hub_distances = _compute_hub_distances(
        hubs, member_ids.union(hubs), edge_snapshot.rows, non_hub_edges, radius
    )
    distances_via_hubs = materialize(
        _compute_distances_via_hubs(
            unresolved_pairs, neighbourhoods, hubs, hub_distances, radius
        )
    )
    for depth in range(radius + 1):
        if depth:
            owner_col = owner_cols[(depth - 1) % 2]
            for side, df in neighbourhoods.items():
                neighbourhoods[side] = materialize(
                    filter_by_ids(df, "owner", unresolved_pairs.select(side))
                )
            neighbourhoods[owner_col] = _expand_frontier(
                neighbourhoods[owner_col], non_hub_edges, frontier=(depth - 1) // 2
            )
        # All paths of up to ``depth`` hops are covered, so a minimum of ``depth + 1`` is exact too.
        is_shortest = F.col("hops") <= min(radius, depth + 1)
        distances = _aggregate_min_hops(
            _intersect_neighbourhoods(unresolved_pairs, neighbourhoods).union(
                distances_via_hubs
            )
        ).filter(is_shortest)
        pairs_with_hops = materialize(
            unresolved_pairs.join(distances, owner_cols, "left")
        )
        resolved_dfs.append(pairs_with_hops.filter(F.isnotnull("hops")))
        unresolved_pairs = materialize(
            pairs_with_hops.filter(F.isnull("hops")).drop("hops")
        )
    return reduce(DataFrame.union, resolved_dfs)


def _compute_hub_distances(
    hubs: DataFrame,
    target_ids: DataFrame,
    edges: DataFrame,
    non_hub_edges: DataFrame,
    radius: int,
) -> DataFrame:
    """Return ``(hub, id, hops)`` for paths with no intermediate hub.

    The final hop is restricted to ``target_ids``.
    """
    neighbourhoods = _init_neighbourhoods(hubs.select("id", "id"))
    for frontier in range(radius):
        hop_edges = non_hub_edges if frontier else edges
        is_last_hop = frontier == radius - 1
        neighbourhoods = _expand_frontier(
            neighbourhoods,
            (
                filter_by_ids(hop_edges, "neighbour", target_ids)
                if is_last_hop
                else hop_edges
            ),
            frontier,
        )
    return neighbourhoods.toDF("hub", "id", "hops")


def _compute_distances_via_hubs(
    pairs: DataFrame,
    sets_by_side: dict[str, DataFrame],
    hubs: DataFrame,
    hub_distances: DataFrame,
    radius: int,
) -> DataFrame:
    """Return the ``hops`` of the shortest path via a hub, for pairs with one within ``radius``."""
    hub_to_hub = filter_by_ids(hub_distances, "id", hubs).toDF("first", "last", "hops")
    for _ in range((radius - 1).bit_length()):
        next_segments = hub_to_hub.toDF("last", "next", "further")
        extended_paths = fanout_join(hub_to_hub, next_segments, "last").selectExpr(
            "first", "next", "hops + further"
        )
        hub_to_hub = _aggregate_min_hops(
            extended_paths.toDF("first", "last", "hops").filter(F.col("hops") <= radius)
        )
        hub_to_hub = materialize(hub_to_hub)

    def get_first_hub_distances(members: DataFrame) -> DataFrame:
        return _aggregate_min_hops(
            skew_join(members.drop("hops"), hub_distances, "id").drop("id")
        )

    (left_col, left_hubs), (right_col, right_hubs) = (
        (owner_col, get_first_hub_distances(df))
        for owner_col, df in sets_by_side.items()
    )
    path_prefixes = fanout_join(
        pairs, left_hubs.toDF(left_col, "first", "before"), left_col
    )
    # Include the remaining hop budget in the join key so that distant hubs are never paired.
    path_prefixes = path_prefixes.withColumn(
        "after", F.explode(F.sequence(F.lit(0), radius - F.col("before")))
    )
    hub_pairs = skew_join(
        path_prefixes, right_hubs.toDF(right_col, "last", "after"), [right_col, "after"]
    )
    paths = skew_join(hub_pairs, hub_to_hub, ["first", "last"])
    return _aggregate_min_hops(
        paths.selectExpr(left_col, right_col, "before + hops + after AS hops")
    )


def _intersect_neighbourhoods(
    pairs: DataFrame, neighbourhoods: dict[str, DataFrame]
) -> DataFrame:
    """Return each pair's minimum ``hops`` through a node shared by its two neighbourhoods."""
    left, right = (
        df.toDF(owner_col, "id", f"{owner_col}_hops")
        for owner_col, df in neighbourhoods.items()
    )
    path_length = F.col(left.columns[-1]) + F.col(right.columns[-1])
    shared_nodes = shared_members(pairs, left, right, ["id"])
    return shared_nodes.groupBy(*neighbourhoods).agg(F.min(path_length).alias("hops"))


def _init_neighbourhoods(node_sets: DataFrame) -> DataFrame:
    return node_sets.toDF("owner", "id").withColumn("hops", F.lit(0))


def _aggregate_min_hops(paths: DataFrame) -> DataFrame:
    return paths.groupBy(*paths.drop("hops").columns).agg(F.min("hops").alias("hops"))


def _expand_frontier(
    neighbourhoods: DataFrame, edges: DataFrame, frontier: int
) -> DataFrame:
    """Expand ``(owner, id, hops)`` neighbourhoods by one hop from nodes at depth ``frontier``."""
    frontier_nodes = neighbourhoods.filter(F.col("hops") == frontier)
    next_nodes = fanout_join(frontier_nodes, edges, "id").select(
        "owner", "neighbour", F.col("hops") + 1
    )
    return materialize(_aggregate_min_hops(neighbourhoods.union(next_nodes)))
