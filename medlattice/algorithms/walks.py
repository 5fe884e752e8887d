"""Random walk scores: PageRank and random walk with restart."""

import sys
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.algorithms.blocks import (
    Arrays,
    Blocks,
    Messages,
    StepResult,
    EdgeBlocks,
    degrees,
    block_metric,
)
from medlattice.algorithms.network import (
    STEPS_PER_SNAPSHOT,
    Network,
    own,
    neighbour_message,
)
from medlattice.algorithms.numbering import numbered_links
from medlattice.operators.nodes import filter_by_ids
from medlattice.scratch import Snapshot

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pagerank(
    ids: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return PageRank ``(id, score)`` for the distinct ``ids``, within relative ``tolerance``.

    Links to or from other ids, self-loops and duplicates are ignored. A dangling node distributes
    its score over all nodes. That only rescales the solution, so the iteration omits it: every
    node emits one unit, the damped ``flow`` is propagated and summed into ``total``, and the totals
    are normalised at the end. No step needs a global sum.
    """
    with Blocks(links, ids) as blocks:
        if blocks.fits:
            totals, metrics = _pagerank_by_blocks(blocks, damping, tolerance)
        else:
            totals, metrics = _pagerank_by_rows(
                links, blocks.numbers, damping, tolerance
            )
    return totals.select("id", (F.col("total") / F.lit(metrics["mass"])).alias("score"))


def _pagerank_by_blocks(
    blocks: Blocks, damping: float, tolerance: float
) -> tuple[DataFrame, dict]:
    step = partial(_run_pagerank_step, damping=damping)
    return blocks.run(
        [_init_pagerank],
        [step] * (STEPS_PER_SNAPSHOT - 1) + [partial(step, settle=True)],
        lambda snapshot: _has_converged(snapshot, tolerance),
        "total double",
        aside=["total", "earlier_gain"],
        mass=F.sum(block_metric("mass")),
        **{name: F.max(block_metric(name)) for name in ("decay", "growth", "flow")},
    )


def _init_pagerank(state: Arrays, tiles: EdgeBlocks, inbox: Messages) -> StepResult:
    flow = np.ones(len(state["number"]))
    state = {**state, "gain": flow, "earlier_gain": 0 * flow, "total": 0 * flow}
    return state, _compute_contributions(flow, state, tiles), {}


def _run_pagerank_step(
    state: Arrays,
    tiles: EdgeBlocks,
    inbox: Messages,
    damping: float,
    settle: bool = False,
) -> StepResult:
    """Run one PageRank step for a block.

    With ``settle``, add the accumulated gain to the totals and report convergence metrics.
    """
    gain = state["gain"]
    flow = np.zeros(len(gain))
    for message in inbox.values():
        flow[np.cumsum(message["gap"])] += message["flow"]
    flow *= damping
    if not settle:
        return (
            {**state, "gain": _reduce_precision(gain + flow)},
            _compute_contributions(flow, state, tiles),
            {},
        )
    total = _reduce_precision(state["total"] + gain)
    prev_gain = state["earlier_gain"]
    metrics = {"growth": (gain / total).max(), "mass": total.sum(), "flow": flow.max()}
    if prev_gain.any():
        metrics["decay"] = (gain[prev_gain > 0] / prev_gain[prev_gain > 0]).max()
    state = {
        **state,
        "gain": _reduce_precision(flow),
        "earlier_gain": gain,
        "total": total,
    }
    return state, _compute_contributions(flow, state, tiles), metrics


def _compute_contributions(
    flow: np.ndarray, state: Arrays, tiles: EdgeBlocks
) -> Messages:
    """Split each node's flow evenly across its links and sum it per destination node."""
    contribution = flow / np.maximum(degrees(state, tiles), 1)
    return {
        block_id: {
            "gap": np.diff(dst, prepend=np.int32(0)),
            "flow": _reduce_precision(np.bincount(slot, contribution[src])),
        }
        for block_id, (src, slot, dst) in tiles.items()
    }


def _reduce_precision(values: np.ndarray) -> np.ndarray:
    """Round to 11 significant digits, zeroing two bytes per value to aid shuffle compression."""
    mantissa, exponent = np.frexp(values)
    return np.ldexp(np.rint(mantissa * 2.0**37), exponent - 37)


def _pagerank_by_rows(
    links: DataFrame, id_mapping: DataFrame, damping: float, tolerance: float
) -> tuple[DataFrame, dict]:
    """Compute PageRank totals row-wise, for when a hub has more links than fit in one task."""
    initial_state = id_mapping.select(
        F.col("number").alias("id"),
        F.lit(1.0).alias("flow"),
        F.lit(0.0).alias("gain"),
        F.lit(0.0).alias("total"),
    )
    with Network(numbered_links(links, id_mapping).distinct()) as network:
        latest = _run_pagerank_iterations(network, initial_state, damping)
        while latest.count and not _has_converged(latest, tolerance):
            previous, latest = latest, _run_pagerank_iterations(
                network, latest.rows, damping
            )
            previous.discard()
    totals = latest.rows.select(F.col("id").alias("number"), "total")
    return id_mapping.join(totals, "number"), latest.metrics


def _run_pagerank_iterations(
    network: Network, state: DataFrame, damping: float
) -> Snapshot:
    """Run a batch of PageRank steps and snapshot the result.

    ``gain`` is what this batch adds to each total; ``earlier_gain`` is the previous batch's gain.
    """
    inflow = F.sum(neighbour_message(F.col("flow") / F.col("sender_degree")))
    next_state = [
        F.coalesce(damping * inflow, F.lit(0.0)).alias("flow"),
        (own("gain") + own("flow")).alias("gain"),
        own("earlier_gain").alias("earlier_gain"),
        (own("total") + own("flow")).alias("total"),
    ]
    return network.advance(
        state.withColumns({"earlier_gain": F.col("gain"), "gain": F.lit(0.0)}),
        lambda df: network.send(df).groupBy("id").agg(*next_state),
        STEPS_PER_SNAPSHOT,
        decay=F.max(F.try_divide("gain", "earlier_gain")),
        growth=F.max(F.col("gain") / F.col("total")),
        mass=F.sum("total"),
        flow=F.max("flow"),
    )


def _has_converged(snapshot: Snapshot, tolerance: float) -> bool:
    """Return whether the remaining relative growth of every total is at most ``tolerance``.

    If no node gained more than ``decay`` times its previous gain, the same holds for all later
    gains, so a geometric series bounds the remainder. Flow around a cycle can keep that test from
    ever passing. However, the totals came from one unit of flow per node, so their relative growth
    is also bounded by the largest residual flow, which tends to zero.
    """
    if snapshot.metrics["flow"] <= tolerance / (1 + tolerance):
        return True
    decay = snapshot.metrics["decay"]
    growth = snapshot.metrics["growth"]
    return decay is not None and growth * decay <= tolerance * (1 - decay)


def walk_with_restart(
    network: Network, seeds: DataFrame, restart: float, steps: int
) -> DataFrame:
    """Return ``(id, is_seed, score)`` for every node a walk from the seeds reaches in ``steps``.

    The initial probability is split evenly among the seeds that have a link. In each step, a
    fraction ``restart`` returns to them and the rest moves to neighbours, so scores always sum to 1.
    """
    inflow = F.sum(neighbour_message(F.col("score") / F.col("sender_degree")))
    initial_score = F.coalesce(own("start"), F.lit(0.0))
    score = restart * initial_score + (1 - restart) * F.coalesce(inflow, F.lit(0.0))

    def run_step(state: DataFrame) -> DataFrame:
        return (
            network.send(state)
            .groupBy("id")
            .agg(initial_score.alias("start"), score.alias("score"))
        )

    linked_seeds = Snapshot(filter_by_ids(network.degrees, "id", seeds))
    seed_weight = F.lit(1 / max(linked_seeds.count, 1))
    initial_state = linked_seeds.rows.select(
        "id", seed_weight.alias("start"), seed_weight.alias("score")
    )
    final_state = network.repeat(initial_state, run_step, steps)
    is_seed = (F.col("start") > 0).alias("is_seed")
    return final_state.filter(F.col("score") > 0).select("id", is_seed, "score")
