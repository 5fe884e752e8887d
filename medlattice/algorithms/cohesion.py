"""Triangle counting, k-core decomposition and community detection for undirected graphs."""

import sys
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlattice.algorithms.blocks import (
    Arrays,
    Blocks,
    Messages,
    StepResult,
    EdgeBlocks,
    build_messages,
    block_metric,
)
from medlattice.algorithms.blocks import degrees as block_degrees
from medlattice.algorithms.network import (
    STEPS_PER_SNAPSHOT,
    Network,
    Step,
    own,
    neighbour_message,
    orient_edges_by_degree,
)
from medlattice.operators.joins import skew_join
from medlattice.operators.sets import shared_members
from medlattice.scratch import materialize

# Pickle by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Use smaller blocks, since counting neighbour values holds several numbers per edge in memory.
_HISTOGRAM_EDGE_LIMIT = 6_000_000

# Once no core number estimate exceeds this, neighbours are counted in one column per level.
_MAX_COUNTED_LEVELS = 64

_FULL_VOTE_WEIGHT = 1_000_000


def triangles(edges: DataFrame) -> DataFrame:
    """Compute exact ``(id, degree, triangles, clustering)`` values from symmetric edges.

    Each triangle is found once, from its lowest-degree node, which avoids enumerating pairs of a
    hub's neighbours.
    """
    edges = materialize(edges)
    oriented_edges = materialize(orient_edges_by_degree(edges))
    low_to_high = oriented_edges.toDF("low", "high")
    middle_to_high = oriented_edges.toDF("middle", "high")
    triangle_rows = shared_members(
        oriented_edges.toDF("low", "middle"), low_to_high, middle_to_high, ["high"]
    )
    triangle_nodes = triangle_rows.select(
        F.explode(F.array("low", "middle", "high")).alias("id")
    )
    triangle_counts = triangle_nodes.groupBy("id").agg(F.count("*").alias("triangles"))
    degrees = edges.groupBy("id").agg(F.count("*").alias("degree"))
    max_triangles = F.col("degree") * ((F.col("degree") - 1) / 2)
    clustering = F.coalesce(F.try_divide("triangles", max_triangles), F.lit(0.0))
    node_stats = degrees.join(triangle_counts, "id", "left").fillna(0, "triangles")
    return node_stats.withColumn("clustering", clustering)


def core_numbers(network: Network) -> DataFrame:
    """Compute exact core numbers as ``(id, degree, core_number)`` (Montresor et al., 2013).

    Each node's estimate starts at its degree and is repeatedly lowered to the largest k such that k
    neighbours have an estimate of at least k.
    """
    with Blocks(network.links, links_per_block=_HISTOGRAM_EDGE_LIMIT) as blocks:
        if not blocks.fits:
            return _core_numbers_by_rows(network)
        cores, _ = blocks.run(
            [_init_core_estimates],
            [_update_core_estimates] * STEPS_PER_SNAPSHOT,
            lambda snapshot: not snapshot.metrics["lowered"],
            "estimate int",
            lowered=F.sum(block_metric("lowered")),
        )
    return network.degrees.join(cores.toDF("id", "core_number"), "id")


def _init_core_estimates(
    state: Arrays, tiles: EdgeBlocks, inbox: Messages
) -> StepResult:
    estimates = block_degrees(state, tiles).astype("i4")
    return {**state, "estimate": estimates}, build_messages(tiles, claim=estimates), {}


def _update_core_estimates(
    state: Arrays, tiles: EdgeBlocks, inbox: Messages
) -> StepResult:
    """Lower each estimate to the h-index of the neighbours' estimates.

    Ranking is only done for nodes with an estimate of k but fewer than k neighbours at or above k.
    """
    src = np.concatenate([edge_block.near for edge_block in tiles.values()])
    neighbour_estimates = np.concatenate(
        [inbox[peer]["claim"][edge_block.slot] for peer, edge_block in tiles.items()]
    )
    estimates = state["estimate"]
    needs_update = (
        np.bincount(
            src[neighbour_estimates >= estimates[src]], minlength=len(estimates)
        )
        < estimates
    )
    edge_mask = needs_update[src]
    sorted_pairs = np.sort(
        (src[edge_mask].astype("i8") << 32) | neighbour_estimates[edge_mask]
    )
    src = (sorted_pairs >> 32).astype("i4")
    neighbour_estimates = sorted_pairs.astype("i4")
    descending_ranks = np.cumsum(np.bincount(src), dtype="i4")[src] - np.arange(
        len(src), dtype="i4"
    )
    estimates = np.where(needs_update, 0, estimates)
    np.maximum.at(estimates, src, np.minimum(neighbour_estimates, descending_ranks))
    outbox = build_messages(tiles, claim=estimates)
    return {**state, "estimate": estimates}, outbox, {"lowered": needs_update.sum()}


def _core_numbers_by_rows(network: Network) -> DataFrame:
    """Compute core numbers with row-based messages when a hub's edges don't fit in one task.

    Estimates are aggregated map-side, so a hub never receives one row per edge.
    """
    metrics = {
        "lowered": F.count_if(F.col("estimate") < F.col("announced")),
        "highest": F.max("estimate"),
    }
    ranking_step = _make_ranking_step(network)
    latest = network.advance(
        network.degrees.toDF("id", "estimate"), ranking_step, 2, **metrics
    )
    snapshots = network.iterate(latest.rows, ranking_step, **metrics)
    while latest.metrics["lowered"] and latest.metrics["highest"] > _MAX_COUNTED_LEVELS:
        latest = next(snapshots)
    if latest.metrics["lowered"]:
        levels = range(1, latest.metrics["highest"] + 1)
        zero_columns = dict.fromkeys(
            ["announced", *(f"claims_{k}" for k in levels)], F.lit(0)
        )
        initial_state = latest.rows.withColumns(zero_columns)
        snapshots = network.iterate(
            initial_state, _make_counting_step(network, levels), **metrics
        )
        latest = next(
            snapshot for snapshot in snapshots if not snapshot.metrics["lowered"]
        )
    cores = latest.rows.select("id", F.col("estimate").cast("int").alias("core_number"))
    return network.degrees.join(cores, "id")


def _make_ranking_step(network: Network) -> Step:
    """Build a step that counts neighbours per estimate, then ranks the few aggregated rows.

    Works for estimates of any size.
    """
    histogram_aggs = [
        F.count_if(~F.col("own")).alias("claims"),
        F.bool_or("own").alias("own"),
    ]
    cumulative_count = F.sum("claims").over(
        Window.partitionBy("id").orderBy(F.desc("estimate"))
    )
    candidate_estimate = F.least("estimate", cumulative_count)
    state_aggs = [
        F.max("supported").alias("estimate"),
        own("estimate").alias("announced"),
    ]

    def step(state: DataFrame) -> DataFrame:
        histogram = network.send(state).groupBy("id", "estimate").agg(*histogram_aggs)
        return (
            histogram.withColumn("supported", candidate_estimate)
            .groupBy("id")
            .agg(*state_aggs)
        )

    return step


def _make_counting_step(network: Network, levels: range) -> Step:
    """Build a cheaper, incremental step for when all estimates are small and few still change.

    ``claims_<k>`` stores how many of a node's neighbours have an estimate of at least k, so a node
    only sends messages when its estimate differs from the last one it sent (``announced``).
    """
    level_aggs = [
        F.expr(
            f"sum(if(own, claims_{k}, int(estimate >= {k}) - int(announced >= {k}))) claims_{k}"
        )
        for k in levels
    ]
    candidates_sql = ", ".join(f"if(claims_{k} >= {k}, {k}, 0)" for k in levels)
    previous_estimate = own("estimate").alias("announced")

    def step(state: DataFrame) -> DataFrame:
        messages = network.send(state, active="estimate != announced")
        level_counts = messages.groupBy("id").agg(previous_estimate, *level_aggs)
        return level_counts.selectExpr(
            "*", f"greatest(0, {candidates_sql}) AS estimate"
        )

    return step


def propagate_labels(
    network: Network,
    tolerance: float = 0.001,
    hub_factor: float = 4,
    own_vote: bool = True,
) -> DataFrame:
    """Detect communities by label propagation and return ``(id, label)``.

    Each node adopts the most common label among its neighbours. Votes from nodes with more than
    ``hub_factor`` times the average degree are down-weighted by degree, so a hub cannot collapse
    the graph into one community. With ``own_vote``, a node also votes for its current label, which
    prevents two neighbours from swapping labels indefinitely. Votes are integers and ties are
    broken by hash, so the result depends only on the edges.

    Iteration stops when the fraction of labels that differ from two steps earlier is at most
    ``tolerance``. Plurality voting over symmetric edges with a fixed tie-breaking order always
    reaches a fixed point or a two-state cycle (Poljak and Sůra, 1983), so that fraction
    eventually reaches zero.
    """
    full_degree = hub_factor * network.link_count / max(network.id_count, 1)
    with Blocks(network.links, links_per_block=_HISTOGRAM_EDGE_LIMIT) as blocks:
        if not blocks.fits:
            return _propagate_labels_by_rows(network, tolerance, full_degree, own_vote)
        labels, _ = blocks.run(
            [partial(_init_labels, full_degree=full_degree)],
            [partial(_update_labels, own_vote=own_vote)] * STEPS_PER_SNAPSHOT,
            lambda snapshot: snapshot.metrics["moving"] <= tolerance * network.id_count,
            "choice long",
            moving=F.sum(block_metric("moving")),
        )
    return skew_join(labels, blocks.numbers.toDF("label", "choice"), "choice").drop(
        "choice"
    )


def _init_labels(
    state: Arrays, tiles: EdgeBlocks, inbox: Messages, full_degree: float
) -> StepResult:
    scale = np.minimum(1.0, full_degree / block_degrees(state, tiles))
    labels = state["number"]
    weights = np.ceil(_FULL_VOTE_WEIGHT * scale).astype("i4")
    state = {**state, "choice": labels, "last": labels, "vote": weights}
    return state, build_messages(tiles, choice=labels, vote=weights), {}


def _update_labels(
    state: Arrays, tiles: EdgeBlocks, inbox: Messages, own_vote: bool
) -> StepResult:
    """Assign each node the label with the most votes, breaking ties by highest label number."""
    nodes = np.arange(len(state["number"]), dtype="i4")
    vote_chunks = [(nodes, state["choice"], state["vote"] * own_vote)]
    for peer, (src, dst_index, _) in tiles.items():
        vote_chunks.append(
            (src, inbox[peer]["choice"][dst_index], inbox[peer]["vote"][dst_index])
        )
    src, labels, weights = map(np.concatenate, zip(*vote_chunks))
    del vote_chunks
    # Two single-key sorts are much faster than one two-key sort.
    order = np.argsort(labels)
    order = order[
        np.sort((src[order].astype("i8") << 32) | np.arange(len(src))).astype("i4")
    ]
    src, labels = src[order], labels[order]
    group_starts = np.flatnonzero(
        np.append(True, (src[1:] != src[:-1]) | (labels[1:] != labels[:-1]))
    )
    vote_totals = np.add.reduceat(weights[order], group_starts, dtype="i8")
    src = src[group_starts]
    labels = labels[group_starts]
    group_starts = np.flatnonzero(np.append(True, src[1:] != src[:-1]))
    has_max_votes = vote_totals == np.maximum.reduceat(vote_totals, group_starts)[src]
    labels = np.maximum.reduceat(np.where(has_max_votes, labels, -1), group_starts)
    metrics = {"moving": np.count_nonzero(labels != state["last"])}
    state = {**state, "choice": labels, "last": state["choice"]}
    return state, build_messages(tiles, choice=labels, vote=state["vote"]), metrics


def _propagate_labels_by_rows(
    network: Network, tolerance: float, full_degree: float, own_vote: bool
) -> DataFrame:
    """Propagate labels with row-based messages when a hub's edges don't fit in one task."""
    weight = F.ceil(
        _FULL_VOTE_WEIGHT * F.least(F.lit(1.0), full_degree / F.col("sender_degree"))
    )
    vote_total = F.sum(weight if own_vote else neighbour_message(weight)).alias("votes")
    top_label = F.max_by(
        "label", F.struct("votes", F.xxhash64("label"), "label")
    ).alias("label")
    history_aggs = [own("label").alias("last"), own("last").alias("earlier")]
    merge_history_aggs = [
        F.max("last").alias("last"),
        F.max("earlier").alias("earlier"),
    ]

    def step(state: DataFrame) -> DataFrame:
        label_votes = (
            network.send(state).groupBy("id", "label").agg(vote_total, *history_aggs)
        )
        return label_votes.groupBy("id").agg(top_label, *merge_history_aggs)

    initial_state = network.degrees.selectExpr("id", "id AS label", "id AS last")
    snapshots = network.iterate(
        initial_state, step, moving=F.count_if(F.col("label") != F.col("earlier"))
    )
    converged = next(
        snapshot
        for snapshot in snapshots
        if snapshot.metrics["moving"] <= tolerance * snapshot.count
    )
    return converged.rows.select("id", "label")
