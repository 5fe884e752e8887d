"""Operators that rank and number rows without shuffling a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlattice.operators.joins import materialize_for_size_stats, skew_join
from medlattice.scratch import Snapshot, materialize

Order = Sequence[Column | str]

# Maximum group size to sort in a single task.
MAX_WINDOW_ROWS = 100_000


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps a heap of size ``k``, avoiding a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit on the map side (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a group's reduce task receives at most
    ``k`` rows per upstream task, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    alias: str,
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add 1-based row numbers within each group, including groups too large for a single task.

    Groups of up to ``window_rows`` rows use a window function. Larger groups are range-partitioned
    and sorted into consecutive slices. Key values must not be null. Pass empty ``keys`` to number
    the whole table.
    """

    def number_by_range(large_groups: DataFrame) -> DataFrame:
        ranges = large_groups.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
        return number_slices(ranges, keys, F.spark_partition_id(), alias)

    if not keys:
        return number_by_range(df)
    group_sizes = df.groupBy(*keys).count()
    hot_keys = Snapshot(group_sizes.filter(F.col("count") > window_rows).select(*keys))
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    )
    if not hot_keys.count:
        return df.withColumn(alias, row_number)
    windowed = skew_join(df, hot_keys.rows, keys, "left_anti").withColumn(
        alias, row_number
    )
    return windowed.unionByName(
        number_by_range(skew_join(df, hot_keys.rows, keys, "left_semi"))
    )


def number_slices(
    df: DataFrame, keys: Sequence[str], slice_id: Column, alias: str
) -> DataFrame:
    """Add 1-based row numbers to presorted groups whose slices each lie within one partition.

    ``slice_id`` identifies and orders the slices of a group. Each task numbers its rows locally;
    only one total per slice is shuffled to compute the slice offsets.
    """
    indexed = materialize(
        df.withColumns(
            {"_slice": slice_id, "_counter": F.monotonically_increasing_id()}
        )
    )
    slice_stats = indexed.groupBy(*keys, "_slice").agg(
        F.count("*").alias("length"), F.max("_counter").alias("last")
    )
    running_total = F.sum("length").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = slice_stats.select(
        *keys, "_slice", (running_total - F.col("last")).alias("_shift")
    )
    row_number = F.col("_counter") + F.col("_shift")
    with_offsets = skew_join(
        indexed, materialize_for_size_stats(offsets), [*keys, "_slice"]
    )
    return with_offsets.select(*df.columns, row_number.alias(alias))
