"""The data model: a directed multigraph represented as a node table and an edge table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE_COLUMNS = ("id", "name", "kind")
EDGE_COLUMNS = ("source", "metaedge", "target")


@dataclass(frozen=True)
class Graph:
    """Nodes ``(id, name, kind)`` and edges ``(source, metaedge, target)``, all strings.

    The data is not assumed to be clean: any field may be null, rows may be duplicated, an id may
    have several names or kinds, and an edge may reference an id that has no node row. Ids are
    opaque and matched exactly, so a kind always comes from a node row and is never parsed from
    an id.
    """

    nodes: DataFrame
    edges: DataFrame


def union_nodes_and_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Union node and edge rows, adding a ``collection`` column to identify their source."""
    node_rows = nodes.select(F.lit("nodes").alias("collection"), "*")
    edge_rows = edges.select(F.lit("edges").alias("collection"), "*")
    return node_rows.unionByName(edge_rows, allowMissingColumns=True)
