"""Estimate each node's two-hop reach using theta sketches of neighbourhoods."""

import sys
from functools import partial
from itertools import pairwise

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
    build_messages,
    degrees,
    block_metric,
    get_source_positions,
)
from medlattice.algorithms.network import STEPS_PER_SNAPSHOT

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of sketch entries that a task merges per batch.
_MERGE_BATCH_ENTRIES = 200_000


def estimate_two_hop_reach(blocks: Blocks, entries: int) -> DataFrame:
    """Estimate two-hop reach over symmetric links and return ``(id, neighbours, reach)``.

    Ids are ranked by hash. Each node counts the ids within two hops that rank below its cutoff,
    then scales the count up. The cutoff retains about ``entries`` ids of the largest neighbourhood
    among the node's own and its neighbours', so the result is exact if none exceeds that size.
    Sketches are exchanged in rounds, each covering one block's ids, to bound the input per task.
    """
    firsts = np.cumsum([0, *blocks.sizes()])
    counts, _ = blocks.run(
        [
            _send_degrees,
            partial(_request_sketches, entries=entries, ids=firsts[-1]),
            partial(_start_sketch_exchange, firsts),
        ],
        [partial(_run_sketch_round, firsts)] * min(blocks.count, STEPS_PER_SNAPSHOT),
        lambda snapshot: snapshot.metrics["turn"] >= blocks.count,
        "degree long, cutoff long, found long",
        turn=F.min(block_metric("turn")),
    )
    estimate = F.round(F.col("found") / F.col("cutoff") * int(firsts[-1])).cast("long")
    return counts.select(
        "id", F.col("degree").alias("neighbours"), estimate.alias("reach")
    )


def _send_degrees(state: Arrays, tiles: EdgeBlocks, inbox: Messages) -> StepResult:
    degree = degrees(state, tiles)
    return {**state, "degree": degree}, build_messages(tiles, degree=degree), {}


def _request_sketches(
    state: Arrays, tiles: EdgeBlocks, inbox: Messages, entries: int, ids: int
) -> StepResult:
    """Compute the cutoffs and send each neighbour the highest cutoff this block needs from it."""
    max_degree = state["degree"].copy()
    for block_id, tile in tiles.items():
        np.maximum.at(max_degree, tile.near, inbox[block_id]["degree"][tile.slot])
    cutoff = np.minimum(ids, entries * ids // max_degree)
    outbox = {}
    for block_id, (src, slot, _) in tiles.items():
        starts = np.flatnonzero(np.diff(slot, prepend=-1))
        outbox[block_id] = {"cutoff": np.maximum.reduceat(cutoff[src], starts)}
    return {**state, "cutoff": cutoff}, outbox, {}


def _start_sketch_exchange(
    firsts: np.ndarray, state: Arrays, tiles: EdgeBlocks, inbox: Messages
) -> StepResult:
    """Store the requested cutoffs, rounded up to a power of two, and send the first round."""
    requested_bits = {
        f"bits_{n}": np.frexp(request["cutoff"])[1].astype("u1")
        for n, request in inbox.items()
    }
    state = {
        **state,
        **requested_bits,
        "found": np.zeros_like(state["degree"]),
        "turn": np.array([0]),
    }
    return state, _build_sketch_messages(firsts, state, tiles), {}


def _run_sketch_round(
    firsts: np.ndarray, state: Arrays, tiles: EdgeBlocks, inbox: Messages
) -> StepResult:
    (round_idx,) = state["turn"]
    counts = state["found"]
    if round_idx < len(firsts) - 1:
        counts = counts + _count_distinct_below_cutoff(
            state["cutoff"] - firsts[round_idx], round_idx, tiles, inbox
        )
    state = {**state, "found": counts, "turn": state["turn"] + 1}
    return state, _build_sketch_messages(firsts, state, tiles), {"turn": round_idx + 1}


def _build_sketch_messages(
    firsts: np.ndarray, state: Arrays, tiles: EdgeBlocks
) -> Messages:
    """Build messages of each node's neighbours in this round's block, up to requested cutoffs."""
    (round_idx,) = state["turn"]
    if round_idx not in tiles:
        return {}
    src, slot, dst = tiles[round_idx]
    order, outbox = np.argsort(src, kind="stable"), {}
    owners, members = src[order], dst[slot[order]]
    rank_bits = np.frexp(firsts[round_idx] + members + 1)[1]
    for block_id, tile in tiles.items():
        src_positions = get_source_positions(tile)
        requested_bits = np.zeros(len(state["number"]), "u1")
        requested_bits[src_positions] = state[f"bits_{block_id}"]
        send_mask = rank_bits <= requested_bits[owners]
        sizes = np.bincount(owners[send_mask], minlength=len(requested_bits))[
            src_positions
        ]
        outbox[block_id] = {"size": sizes.astype("i4"), "member": members[send_mask]}
    return outbox


def _count_distinct_below_cutoff(
    cutoff: np.ndarray, round_idx: int, tiles: EdgeBlocks, inbox: Messages
) -> np.ndarray:
    """Count distinct positions below each node's cutoff in its own and its neighbours' sketches."""
    sketches = [
        (tiles[block_id], msg["size"], msg["member"]) for block_id, msg in inbox.items()
    ]
    if round_idx in tiles:
        sketches.append(
            (tiles[round_idx], np.ones_like(tiles[round_idx].far), tiles[round_idx].far)
        )
    counts = np.zeros_like(cutoff)
    entry_counts = np.zeros(len(cutoff))
    merge_inputs = []
    is_active = cutoff > 0
    for (src, slot, _), sizes, members in sketches:
        edge_idx = np.flatnonzero(is_active[src] & (sizes[slot] > 0))
        edge_idx = edge_idx[np.argsort(src[edge_idx])]
        src, slot = src[edge_idx], slot[edge_idx]
        entry_counts += np.bincount(src, sizes[slot], len(entry_counts))
        merge_inputs.append((src, sizes[slot], np.cumsum(sizes)[slot], members))
    batch_ids = (np.cumsum(entry_counts) - entry_counts) // _MERGE_BATCH_ENTRIES
    for low, high in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(entry_counts)]
    ):
        pairs = [np.zeros(0, "i8")]
        for src, sizes, end_offsets, members in merge_inputs:
            batch = slice(*np.searchsorted(src, np.array([low, high], src.dtype)))
            member_idx = np.repeat(
                end_offsets[batch] - np.cumsum(sizes[batch]), sizes[batch]
            )
            member_idx += np.arange(len(member_idx))
            pairs.append(
                np.repeat(src[batch].astype("i8") << 32, sizes[batch])
                | members[member_idx]
            )
        pairs = np.sort(np.concatenate(pairs))
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        node_keys = np.arange(low, high) << 32
        limits = node_keys + np.clip(cutoff[low:high], 0, 1 << 32)
        counts[low:high] = np.searchsorted(pairs, limits) - np.searchsorted(
            pairs, node_keys
        )
    return counts
