"""Filter and reshape edge DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EdgeTypes = str | Sequence[str]


def has_type(types: EdgeTypes) -> Column:
    """Return a predicate matching edges of any of the given types."""
    return F.col("metaedge").isin([types] if isinstance(types, str) else list(types))


def is_complete() -> Column:
    """Return a predicate matching edges with a non-null source, metaedge and target."""
    return F.isnotnull("source") & F.isnotnull("metaedge") & F.isnotnull("target")


def filter_complete_edges(
    edges: DataFrame, types: EdgeTypes | None = None
) -> DataFrame:
    """Return edges with no null fields, optionally filtered by type. Duplicates are kept."""
    complete_edges = edges.filter(is_complete())
    return complete_edges if types is None else complete_edges.filter(has_type(types))


def select_endpoints(
    edges: DataFrame, types: EdgeTypes | None, source_alias: str, target_alias: str
) -> DataFrame:
    """Select and rename the endpoints of complete edges of the given types, keeping duplicates."""
    return (
        filter_complete_edges(edges, types)
        .select("source", "target")
        .toDF(source_alias, target_alias)
    )


def pairs(
    edges: DataFrame, types: EdgeTypes | None, source_alias: str, target_alias: str
) -> DataFrame:
    """Like ``select_endpoints``, but deduplicate pairs across rows and edge types."""
    return select_endpoints(edges, types, source_alias, target_alias).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the source and target of every edge."""
    return edges.withColumns({"source": F.col("target"), "target": F.col("source")})


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint, adding its ``id`` and an ``is_source`` flag."""
    endpoints = F.array(
        F.struct(F.col("source").alias("id"), F.lit(True).alias("is_source")),
        F.struct(F.col("target").alias("id"), F.lit(False).alias("is_source")),
    )
    return edges.select("*", F.inline(endpoints))


def undirected_links(
    edges: DataFrame, types: EdgeTypes | None = None, keep_duplicates: bool = False
) -> DataFrame:
    """Return distinct ``(id, neighbour)`` pairs in both directions, excluding self-loops.

    Set ``keep_duplicates`` to avoid a shuffle when the next step is insensitive to duplicates.
    """
    canonical_pairs = (
        filter_complete_edges(edges, types)
        .filter(F.col("source") != F.col("target"))
        .select(
            F.least("source", "target").alias("id"),
            F.greatest("source", "target").alias("neighbour"),
        )
    )
    return symmetrize_links(
        canonical_pairs if keep_duplicates else canonical_pairs.distinct()
    )


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Emit each ``(id, neighbour, ...)`` row followed by its reverse, in a single pass."""
    other_cols = [
        column for column in links.columns if column not in ("id", "neighbour")
    ]
    reversed_link = F.struct(
        F.col("neighbour").alias("id"), F.col("id").alias("neighbour")
    )
    return links.select(
        F.inline(F.array(F.struct("id", "neighbour"), reversed_link)), *other_cols
    )
