"""Operators that filter nodes, validate ids and look up names in the node table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.graph import NODE_COLUMNS
from medlattice.operators.joins import (
    JoinType,
    fits_broadcast,
    materialize_for_size_stats,
    skew_join,
)
from medlattice.operators.parcels import lookup_join

# An id filter: one id, a short list, a single-column DataFrame, or None for all ids.
Ids = str | Sequence[str] | DataFrame | None


def validate_ids(ids: str | Sequence[str]) -> list[str]:
    """Return one or more ids as a list, raising ``ValueError`` if any is null or empty."""
    id_list = [ids] if isinstance(ids, str) else list(ids)
    if not all(id_list):
        raise ValueError("an id must not be empty")
    return id_list


def create_id_df(
    spark: SparkSession, ids: str | Sequence[str], column: str = "id"
) -> DataFrame:
    """Create a single-column DataFrame of the distinct ``ids``."""
    unique_ids = sorted(set(validate_ids(ids)))
    return spark.range(1).select(
        F.explode(F.lit(unique_ids).cast("array<string>")).alias(column)
    )


def filter_by_ids(df: DataFrame, column: str, ids: Ids) -> DataFrame:
    """Keep the rows whose ``column`` is in ``ids``. Literal ids are pushed down to the scan."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        id_df = ids.toDF(column)
        # Duplicates are harmless in a broadcast, but would skew a shuffle.
        id_df = id_df if fits_broadcast(id_df) else id_df.distinct()
        return skew_join(df, id_df, column, "left_semi")
    return df.filter(F.col(column).isin(validate_ids(ids)))


def filter_by_ids_for_join(df: DataFrame, column: str, ids: Ids) -> DataFrame:
    """Apply ``filter_by_ids``, materializing the result if needed for accurate size statistics.

    When the result is known to be small, downstream joins scan large tables without shuffling them.
    """
    return (
        df
        if ids is None
        else materialize_for_size_stats(filter_by_ids(df, column, ids))
    )


def filter_nodes_by_kind(
    nodes: DataFrame, kind: str | None, ids: Ids = None
) -> DataFrame:
    """Return the node rows of ``kind`` (any kind if None) with a non-null id in ``ids``."""
    filtered = filter_by_ids(nodes, "id", ids).filter(F.isnotnull("id"))
    return filtered if kind is None else filtered.filter(F.col("kind") == kind)


def semi_join_on_kind(
    df: DataFrame, column: str, nodes: DataFrame, kind: str | None
) -> DataFrame:
    """Keep the rows whose ``column`` references a node of ``kind``, without duplicating them."""
    return filter_by_ids(df, column, filter_nodes_by_kind(nodes, kind).select("id"))


def get_display_names(
    nodes: DataFrame, kind: str | None = None, ids: Ids = None
) -> DataFrame:
    """Return one ``(id, name)`` row per id, using the minimum name if an id has several."""
    return (
        filter_nodes_by_kind(nodes, kind, ids)
        .groupBy("id")
        .agg(F.min("name").alias("name"))
    )


def with_name(
    df: DataFrame, column: str, names: DataFrame, alias: str, how: JoinType = "left"
) -> DataFrame:
    """Look up ``column`` in the ``(id, name)`` table ``names`` and add the name as ``alias``."""
    return skew_join(df, names.select("id", "name").toDF(column, alias), column, how)


def resolve_endpoints(
    edges: DataFrame, nodes: DataFrame, by_target: Column | None = None
) -> DataFrame:
    """Join typed edges to their endpoints, yielding one relationship per pair of matching nodes.

    Adds the name and kind of both endpoints. Edges with a missing endpoint are dropped, and a
    duplicate node id duplicates its edges.

    Pass ``by_target`` when the relationships will be stored. The result is then range-partitioned
    by one endpoint: the target where the condition is true, otherwise the source. It also gains
    ``is_marked``, which is true for one relationship per input edge row.
    """
    resolved = edges.filter(F.isnotnull("metaedge"))
    node_lookup = filter_nodes_by_kind(nodes, None).select(*NODE_COLUMNS)
    if by_target is not None:
        swapped = _swap_endpoints(resolved, by_target, [""])
        joined = lookup_join(swapped, node_lookup, ["target", "source"], mark_one=True)
        return _swap_endpoints(joined, by_target, ["", "_name", "_kind"])
    for end in ("source", "target"):
        resolved = skew_join(
            resolved, node_lookup.toDF(end, f"{end}_name", f"{end}_kind"), end
        )
    return resolved


def _swap_endpoints(
    edges: DataFrame, condition: Column, suffixes: Sequence[str]
) -> DataFrame:
    return edges.withColumns(
        {
            end
            + suffix: F.when(condition, F.col(other + suffix)).otherwise(
                F.col(end + suffix)
            )
            for end, other in (("source", "target"), ("target", "source"))
            for suffix in suffixes
        }
    )
