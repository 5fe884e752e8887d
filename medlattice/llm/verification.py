"""Verify clusters of candidate duplicates in bounded-size tiles (pairs of blocks).

When only connectivity is needed, texts already in the same connected component are not compared.
A large cluster is split into blocks, and the first pass compares each block with itself and the
next. This takes linear time and merges large groups of near-duplicates. The second pass compares
texts outside the largest component with the whole cluster, so that no link is missed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.llm.groups import linked_groups
from medlattice.llm.partenum import Similarity
from medlattice.llm.workers import to_list_array, prepare_workers
from medlattice.operators.joins import skew_join
from medlattice.scratch import Snapshot, materialize, self_cleaning
from medlattice.session import get_shuffle_partitions

BLOCK_BYTES = 2 << 20
# Overhead added to each text's estimated size; it also bounds the number of texts per block.
_TEXT_OVERHEAD_BYTES = 2048
# The first pass copies a text at most twice regardless of block count, so its blocks can be small.
_FIRST_PASS_TEXTS = 100


@self_cleaning
def verified_groups(
    candidates: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return ``(key, label)`` for candidates with a verified link; linked texts share a label.

    ``candidates`` has one ``(key, id, cluster, text, signatures)`` row per text, with a unique id.
    """
    num_blocks = F.ceil(
        F.greatest(_estimated_bytes() / block_bytes, F.count("*") / _FIRST_PASS_TEXTS)
    )
    clusters = candidates.groupBy("cluster").agg(num_blocks.alias("blocks"))
    cluster_sizes = Snapshot(clusters, large=F.count_if(F.col("blocks") > 2))
    members = skew_join(candidates, cluster_sizes.rows, "cluster")

    def find_links(tiled_df: DataFrame) -> DataFrame:
        return _apply_per_tile(
            tiled_df, similarity, _Tile.spanning_links, "id long, neighbour long"
        )

    labels = linked_groups(find_links(_assign_adjacent_tiles(members)))
    if cluster_sizes.metrics["large"]:
        large_cluster_members = members.filter(F.col("blocks") > 2).join(
            labels, "id", "left"
        )
        labelled_members = materialize(
            large_cluster_members.withColumn("label", F.coalesce("label", "id"))
        )
        labels = linked_groups(
            find_links(_assign_outlier_tiles(labelled_members, block_bytes)).union(
                labels
            )
        )
    return candidates.join(labels, "id").select("key", "label")


def count_verified_links(
    candidates: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return ``(key, links)``, where ``links`` sums ``copies`` over the other matching candidates.

    All pairs of blocks in a cluster are compared, but each tile returns only one count per text.
    """
    clusters = candidates.groupBy("cluster").agg(
        F.ceil(_estimated_bytes() / block_bytes).alias("blocks")
    )
    members = skew_join(candidates, clusters, "cluster")
    tiled_df = members.withColumns({"own": _block_id("blocks"), "label": F.col("id")})
    tiled_df = tiled_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    counts = _apply_per_tile(
        tiled_df, similarity, _Tile.link_counts, "id long, links long"
    )
    totals = counts.groupBy("id").agg(F.sum("links").alias("links"))
    return candidates.join(totals, "id").select("key", "links")


def _estimated_bytes() -> Column:
    return F.sum(F.octet_length("text") + _TEXT_OVERHEAD_BYTES)


def _block_id(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("key"), num_blocks)


def _assign_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Assign blocks ``t`` and ``t + 1`` to tile ``t``, within which all texts are compared."""
    block_id = _block_id("blocks")
    first_tile = F.greatest(block_id - 1, F.lit(0))
    last_tile = F.greatest(F.least(block_id, F.col("blocks") - 2), F.lit(0))
    tiled_df = members.withColumn("own", F.explode(F.sequence(first_tile, last_tile)))
    return tiled_df.withColumns({"other": F.col("own"), "label": F.col("id")})


def _assign_outlier_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Pair each outlier block with every block, numbering the largest component's blocks last."""
    component_sizes = members.groupBy("cluster", "label").agg(
        _estimated_bytes().alias("weight")
    )
    layouts = component_sizes.groupBy("cluster").agg(
        F.max(F.struct("weight", "label")).label.alias("core"),
        F.ceil(F.max("weight") / block_bytes).alias("inner"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("outer"),
    )
    in_core = F.col("label") == F.col("core")
    num_outlier_blocks = F.col("outer")
    block_id = F.when(in_core, num_outlier_blocks + _block_id("inner")).otherwise(
        _block_id(num_outlier_blocks)
    )
    num_paired_blocks = F.when(in_core, num_outlier_blocks).otherwise(
        num_outlier_blocks + F.col("inner")
    )
    return (
        skew_join(members, layouts.filter(num_outlier_blocks > 0), "cluster")
        .withColumn("own", block_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
    )


def _apply_per_tile(
    tiled_df: DataFrame,
    similarity: Similarity,
    func: Callable[["_Tile"], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile, keyed by cluster and unordered ``(own, other)`` block pair."""
    spark = tiled_df.sparkSession
    prepare_workers(spark)
    tile_keys = {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
    return (
        tiled_df.withColumns(tile_keys)
        .repartition(get_shuffle_partitions(spark), "cluster", *tile_keys)
        .groupBy("cluster", *tile_keys)
        .applyInArrow(lambda rows: func(_Tile(rows, similarity)), schema)
    )


class _SetIndex:
    """Index of non-empty sets of longs for computing one-to-many intersection sizes."""

    def __init__(self, sets: pa.ListArray):
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        encoded = sets.flatten().dictionary_encode()
        self._codes = to_list_array(encoded.indices, self.sizes)
        self._marks = np.zeros(len(encoded.dictionary), np.int32)

    def overlaps(self, query_idx: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``query_idx`` with each set in ``other_indices``."""
        query_codes = self._codes[query_idx].values.to_numpy()
        other_codes = self._codes.take(other_indices)
        self._marks[query_codes] = 1
        hits = self._marks.take(other_codes.values.to_numpy())
        self._marks[query_codes] = 0
        return np.add.reduceat(hits, other_codes.offsets.to_numpy()[:-1]).astype(
            np.int64
        )


class _Tile:
    """A group of texts, each compared with those whose ``own`` block equals its ``other`` block."""

    def __init__(self, rows: pa.Table, similarity: Similarity):
        self._rows, self._similarity = rows, similarity
        self._shingles = _SetIndex(
            similarity.shingle_sets(rows["text"].combine_chunks())
        )
        self._signatures = _SetIndex(rows["signatures"].combine_chunks())
        self._own = rows["own"].to_numpy()
        self._other = rows["other"].to_numpy()
        self._labels = rows["label"].to_numpy()

    def spanning_links(self) -> pa.Table:
        """Return links spanning each connected component, comparing only with unvisited texts."""
        labels = self._labels
        roots = labels.copy()
        unvisited = np.ones(len(labels), bool)
        while unvisited.any():
            root = labels[unvisited.argmax()]
            stack = np.flatnonzero(labels == root).tolist()
            unvisited[stack] = False
            while stack and unvisited.any():
                neighbours = self._linked(stack.pop(), unvisited)
                new_members = np.flatnonzero(np.isin(labels, labels[neighbours]))
                unvisited[new_members], roots[new_members] = False, root
                stack += new_members.tolist()
        return pa.table({"id": labels, "neighbour": roots}).filter(labels != roots)

    def link_counts(self) -> pa.Table:
        """For each text, sum ``copies`` over the other matching texts in this tile."""
        labels = self._labels
        copies = self._rows["copies"].to_numpy()
        counts = [
            copies[self._linked(i, labels != label)].sum()
            for i, label in enumerate(labels)
        ]
        return pa.table({"id": labels, "links": counts})

    def _linked(self, text_idx: int, eligible: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(eligible & (self._own == self._other[text_idx]))
        candidates = candidates[self._signatures.overlaps(text_idx, candidates) > 0]
        overlaps = self._shingles.overlaps(text_idx, candidates)
        sizes = self._shingles.sizes
        return candidates[
            self._similarity.is_met(overlaps, sizes[text_idx], sizes[candidates])
        ]
