"""Bucketed copies of the graph tables for efficient lookups by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.graph import Graph
from medlattice.session import get_shuffle_partitions


def write_bucketed(
    graph: Graph, folder: str, name: str, buckets: int | None = None
) -> Graph:
    """Save the graph as catalog tables ``<name>_nodes`` and ``<name>_edges``, and read it back.

    Nodes are bucketed and sorted by id, and edges by (source, target), which spreads a hub's edges
    across buckets to avoid skew. Joins and aggregations on those keys then need no shuffle.
    """
    spark = graph.nodes.sparkSession
    buckets = buckets or get_shuffle_partitions(spark)
    _write(graph.nodes, ["id"], buckets, f"{folder}/nodes", f"{name}_nodes")
    _write(
        graph.edges, ["source", "target"], buckets, f"{folder}/edges", f"{name}_edges"
    )
    return read_bucketed(spark, name)


def read_bucketed(spark: SparkSession, name: str) -> Graph:
    """Read the tables that ``write_bucketed`` registered under ``name``."""
    return Graph(spark.table(f"{name}_nodes"), spark.table(f"{name}_edges"))


def _write(
    df: DataFrame, keys: Sequence[str], buckets: int, path: str, table_name: str
) -> None:
    # Partitioning by bucket id gives one file per bucket; rebalancing splits oversized partitions.
    rebalanced = df.withColumn("bucket", F.pmod(F.hash(*keys), buckets)).hint(
        "rebalance", "bucket"
    )
    writer = rebalanced.drop("bucket").write.bucketBy(buckets, *keys).sortBy(*keys)
    writer.format("parquet").option("path", path).saveAsTable(table_name)
