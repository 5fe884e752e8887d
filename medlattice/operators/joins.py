"""Skew-resistant joins for data in which one key holds a large share of the rows.

There are two kinds of skew. In a lookup join, a hot key produces one huge *input* partition, which
adaptive query execution (AQE) can detect and split (``skew_join``). In a many-to-many join, modest
inputs may produce a huge *output* for one key, which AQE cannot detect in time (``fanout_join``).
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.scratch import Snapshot, materialize
from medlattice.session import get_shuffle_partitions

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Rows per side in one tile of a many-to-many join; limits a tile's output to about a million rows.
TILE_ROWS = 1024


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the planner sizes ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def sources_fit_broadcast(rows: DataFrame) -> bool:
    """Return whether the source tables of known size together fit the broadcast threshold."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    known_sizes = (size for size in sizes if size < conf.defaultSizeInBytes())
    return sum(known_sizes) <= conf.autoBroadcastJoinThreshold()


def materialize_for_size_stats(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to get accurate size statistics, unless it is already broadcastable.

    The planner estimates a filtered table to be as large as the unfiltered one.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def _materialize_if_expensive(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless its plan is only a scan with projections and filters."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return rows if plan.children().isEmpty() else materialize(rows)


def prefilter_by_keys(other: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Filter ``other`` to the join keys in ``rows`` when only ``rows`` is broadcastable.

    The semi join drops unmatched keys during the scan, before any shuffle.
    """
    if fits_broadcast(other) or not fits_broadcast(rows):
        return other
    return other.join(rows.select(*keys), keys, "left_semi").select(*other.columns)


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, splitting any hot key of ``rows`` across multiple tasks.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Joining to an aggregate, or aggregating
    afterwards, silently breaks those conditions. Adding a hash of the keys as an extra join key
    restores both without changing the result. If either side is small, the large side avoids a
    full shuffle.
    """
    keys = _as_list(on)
    return _routed_join(rows, prefilter_by_keys(other, rows, keys), keys, how)


def shuffled_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join like ``skew_join``, but force a sort-merge join so that neither side is broadcast.

    Use this when the planner underestimates a table's size: it estimates exploded rows from their
    input, and repetitive rows from their compressed file size.
    """
    return _routed_join(rows, other.hint("merge"), _as_list(on), how)


def _routed_join(
    rows: DataFrame, other: DataFrame, keys: list[str], how: JoinType
) -> DataFrame:
    key_hash = F.hash(*keys).alias("_route")
    joined = rows.select("*", key_hash).join(
        other.select("*", key_hash), [*keys, "_route"], how
    )
    added_columns = [
        name for name in joined.columns if name not in (*rows.columns, "_route")
    ]
    return joined.select(*rows.columns, *added_columns)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition distinct rows evenly before an operation with high fan-out."""
    # Repartitioning by the raw columns would be merged into the previous shuffle and coalesced.
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), F.xxhash64(*rows.columns)
    )


@contextmanager
def arranged(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Partition, sort and cache ``rows`` so repeated joins on ``keys`` skip shuffle and sort."""
    cached = rows.repartition(*keys).sortWithinPartitions(*keys).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join of two deduplicated tables, distributing the output evenly.

    If one side is small enough, it is broadcast and the other is repartitioned evenly. Otherwise
    the cross product of each key with more than ``tile_rows`` rows on either side is split into a
    grid of tiles. Each left row is salted into one grid row and replicated along it, and each right
    row likewise into one grid column, so every pair is joined in exactly one tile. All other keys
    use a regular join. Two large sides are evaluated eagerly, and their hot keys are computed once.
    """
    keys = _as_list(on)
    if not (fits_broadcast(left) or fits_broadcast(right)):
        left = _materialize_if_expensive(left)
        right = _materialize_if_expensive(right)
    if fits_broadcast(right):
        return spread(prefilter_by_keys(left, right, keys)).join(
            F.broadcast(right), keys
        )
    if fits_broadcast(left):
        return F.broadcast(left).join(
            spread(prefilter_by_keys(right, left, keys)), keys
        )

    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).unionByName(
        right.select(*keys, F.lit(False).alias("is_left"))
    )
    grids = Snapshot(
        tagged_keys.groupBy(*keys)
        .agg(
            F.ceil(F.count_if("is_left") / tile_rows).alias("_grid_row"),
            F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("_grid_column"),
        )
        .filter(F.greatest("_grid_row", "_grid_column") > 1)
    )

    def exclude_hot_keys(df: DataFrame) -> DataFrame:
        unskewed = skew_join(df, grids.rows, keys, "left_anti") if grids.count else df
        # An explicit partition count stops AQE from coalescing based on the small input size.
        return unskewed.repartition(get_shuffle_partitions(df.sparkSession), *keys)

    unskewed_joined = exclude_hot_keys(left).join(exclude_hot_keys(right), keys)
    if not grids.count:
        return unskewed_joined
    left_tiles = _assign_tiles(
        left, grids.rows, keys, salted="_grid_row", copied="_grid_column"
    )
    right_tiles = _assign_tiles(
        right, grids.rows, keys, salted="_grid_column", copied="_grid_row"
    )
    skewed_joined = left_tiles.join(right_tiles, [*keys, "_grid_row", "_grid_column"])
    return unskewed_joined.unionByName(skewed_joined.drop("_grid_row", "_grid_column"))


def _assign_tiles(
    df: DataFrame, grids: DataFrame, keys: list[str], salted: str, copied: str
) -> DataFrame:
    """Return the hot-key rows, replacing the grid dimensions with each row's tile coordinates."""
    return (
        skew_join(df, grids, keys)
        .withColumn(
            salted, F.pmod(F.xxhash64(*df.columns), F.greatest(salted, F.lit(1)))
        )
        .withColumn(
            copied, F.explode(F.sequence(F.lit(0), F.greatest(copied, F.lit(1)) - 1))
        )
        .repartition(
            get_shuffle_partitions(df.sparkSession), *keys, "_grid_row", "_grid_column"
        )
    )
