"""Bin packing of document pieces into as few training sequences as possible.

Pieces are hash-partitioned, and each partition is packed with best-fit decreasing. A lower bound
from dual feasible functions (Fekete and Schepers, 2001) identifies provably optimal partitions.
Underfilled sequences from the others are reshuffled and repacked until the sequence count stops
decreasing. Packing uses only row ids and lengths; token ids are shuffled once, at the end.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.llm.frames import with_lookup_columns, unique_column_name
from medlattice.llm.workers import prepare_workers
from medlattice.scratch import Snapshot, self_cleaning

PIECES_PER_PARTITION = 20_000
# Rounding to finer fractions of a sequence than this rarely tightens the bound.
_FINEST_ROUNDING = 20

_PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "lower_bound",
)
_SCHEMA = ", ".join(
    f"{name} long" for name in ("key", "length", "room", "saved", *_PLACEMENT_COLUMNS)
)


def pack_pieces(
    pieces: DataFrame, capacity: int, partition_pieces: int = PIECES_PER_PARTITION
) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id``, ``offset`` and packing statistics.

    The pieces in a sequence are contiguous from offset 0 and total at most ``capacity``. The
    statistics are the ``partition`` that produced the sequence, its number of sequences
    (``partition_sequences``), and a lower bound on that number for any packing (``lower_bound``).

    Every row, including duplicates, is placed once and keeps its other columns. Length ties are
    broken by hash. A null length counts as 0; one outside 0 to ``capacity`` raises ``ValueError``.
    """
    row_id_col = unique_column_name(pieces, "_serial")
    length = F.coalesce(F.col("length").cast("long"), F.lit(0))
    indexed = Snapshot(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id()),
        misfits=F.count_if(~length.between(0, capacity)),
    )
    if indexed.metrics["misfits"] or capacity < 1:
        raise ValueError(
            f"lengths must lie between 0 and a positive capacity, here {capacity}"
        )
    items = indexed.rows.select(F.col(row_id_col).alias("key"), length.alias("length"))
    placements = _compute_placements(items, indexed.count, capacity, partition_pieces)
    packed = with_lookup_columns(
        indexed.rows,
        F.col(row_id_col),
        placements,
        lambda placement: {name: placement[name] for name in _PLACEMENT_COLUMNS},
    )
    return packed.drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces with ``ids`` into one ``(sequence_id, ids, doc_ids, offsets)`` row per sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", F.flatten("parts.ids"), "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


@self_cleaning
def _compute_placements(
    items: DataFrame, count: int, capacity: int, partition_pieces: int
) -> DataFrame:
    prepare_workers(items.sparkSession)
    needs_repack = (F.col("partition_sequences") > F.col("lower_bound")) & (
        F.col("room") > 0
    )
    # Start with each piece in its own sequence.
    pending = items.withColumns(
        {"sequence_id": F.col("key"), "offset": F.lit(0).cast("long")}
    )
    finalized, partition_offset = [], 0
    while True:
        num_partitions = max(1, -(-count // partition_pieces))
        partition_id = partition_offset + F.pmod(
            F.xxhash64("sequence_id", F.lit(partition_offset)), F.lit(num_partitions)
        )
        packed = Snapshot(
            _repack(pending, partition_id, capacity),
            saved=F.max("saved"),
            loose=F.count_if(needs_repack),
        )
        count = packed.metrics["loose"]
        partition_offset = partition_offset + num_partitions
        if not count or not packed.metrics["saved"] or num_partitions == 1:
            return reduce(DataFrame.union, finalized, packed.rows).select(
                "key", *_PLACEMENT_COLUMNS
            )
        finalized.append(packed.rows.filter(~needs_repack))
        pending = packed.rows.filter(needs_repack)


def _repack(pieces: DataFrame, partition: Column, capacity: int) -> DataFrame:
    """Repack each partition, keeping its existing sequences unless repacking reduces their count."""

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("lot", "ascending")])
        lengths = table["length"].to_numpy()
        partition_id = table["partition"][0].as_py()
        _, previous_bins = np.unique(
            table["sequence_id"].to_numpy(), return_inverse=True
        )
        bins, offsets = best_fit(lengths, capacity)
        if bins.max() >= previous_bins.max():
            bins = previous_bins
            offsets = table["offset"].to_numpy()
        columns = {
            "room": capacity - np.bincount(bins, lengths).astype(np.int64)[bins],
            "saved": previous_bins.max() - bins.max(),
            "sequence_id": partition_id << 32 | bins,
            "offset": offsets,
            "partition": partition_id,
            "partition_sequences": bins.max() + 1,
            "lower_bound": lower_bound(lengths, capacity),
        }
        arrays = {name: np.full(len(table), value) for name, value in columns.items()}
        return pa.table({"key": table["key"], "length": lengths, **arrays})

    packing_keys = [partition.alias("partition"), F.xxhash64("key").alias("lot")]
    keyed_pieces = pieces.select(
        "key", "length", "sequence_id", "offset", *packing_keys
    )
    return keyed_pieces.groupBy("partition").applyInArrow(pack_partition, _SCHEMA)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in order, to the fullest bin it fits in. Return the bins and offsets."""
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    bins, offsets, num_bins = [], [], 0
    for length in lengths.tolist():
        index = bisect_left(free_sizes, length)
        if index == len(free_sizes):
            free_size = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_size = free_sizes[index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[index]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return np.int64(bins), np.int64(offsets)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the lengths.

    A dual feasible function transforms lengths so that items that fit in one bin still do; the
    transformed total divided by the transformed capacity is then a bound. This evaluates every
    combination of two families: rounding down to k-ths of a bin, and dropping lengths below a
    margin while rounding up to a full bin those that leave less than the margin free.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    rounded_sizes = [
        np.where(
            (k + 1) * sizes % capacity == 0,
            k * sizes,
            (k + 1) * sizes // capacity * capacity,
        )
        for k in range(1, _FINEST_ROUNDING + 1)
    ]
    margins = np.arange(1, (capacity + 1) // 2 + 1)
    large_item_counts = len(lengths) - np.cumsum(counts)[capacity - margins]
    bound = min(len(lengths), 1)
    for transformed in (sizes, *rounded_sizes):
        totals = np.cumsum(counts * transformed)
        medium_item_totals = totals[capacity - margins] - totals[margins - 1]
        bound = max(
            bound,
            int(
                (
                    large_item_counts - (-medium_item_totals // transformed[capacity])
                ).max()
            ),
        )
    return bound
