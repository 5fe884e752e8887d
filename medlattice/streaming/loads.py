"""Streaming edge loads that enforce referential integrity: both endpoints must exist."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.graph import EDGE_COLUMNS, NODE_COLUMNS, Graph
from medlattice.operators.edges import filter_complete_edges, is_complete
from medlattice.operators.joins import skew_join
from medlattice.operators.nodes import resolve_endpoints, filter_by_ids
from medlattice.scratch import materialize
from medlattice.sources.filesystem import is_file, total_bytes
from medlattice.sources.store import GraphStore
from medlattice.sources.tables import EDGE_SCHEMA, NODE_SCHEMA
from medlattice.sources.versions import Versions
from medlattice.streaming.job import StreamJob, upsert_earliest

log = logging.getLogger(__name__)

# Maximum Parquet bytes per batch, which bounds the input reprocessed after a restart.
BATCH_BYTES = 32 << 30
_PART_BYTES = 128 << 20
_MIN_BATCHES = 3


def stream_in_batches(
    spark: SparkSession, path: str, staging_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet edge table at ``path`` in batches of at most ``batch_bytes``.

    Each batch is also capped at a third of the table, but contains at least one file. A directory
    is streamed in place, including files that arrive later. A single file is first repartitioned,
    once, into part files stored in ``staging_dir``.
    """
    table_bytes = total_bytes(spark, path)
    max_bytes = max(min(batch_bytes, table_bytes // _MIN_BATCHES), 1)
    if is_file(spark, path):
        versions = Versions(spark, staging_dir)
        if not versions.latest():
            num_partitions = max(table_bytes // min(max_bytes, _PART_BYTES), 1)
            edges = spark.read.schema(EDGE_SCHEMA).parquet(path)
            with versions.publishing() as output_path:
                edges.repartition(num_partitions).write.parquet(output_path)
        path = versions.latest()
    return (
        spark.readStream.schema(EDGE_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


class BatchedEdgeLoad(StreamJob):
    """Stores streamed edges as relationships, in one commit per batch.

    Nodes must be loaded first: an edge with a missing endpoint is dropped and not retried.
    ``created`` counts the relationships written by this run.
    """

    rereads_batch = False

    def __init__(self, store: GraphStore, path: str):
        super().__init__(store.spark, path)
        self.store = store
        self.created = 0

    def process(self, batch: DataFrame, tag: str) -> None:
        resolved = self.store.resolve(batch)
        self.created += self.store.relationships.append(resolved, tag, ranged=True)
        log.info("%d relationships created so far", self.created)

    def result(self) -> DataFrame:
        """Return each distinct stored edge with its ``relationships`` count."""
        relationships = self.store.relationships.read()
        return relationships.groupBy(*EDGE_COLUMNS).agg(
            F.count("*").alias("relationships")
        )


class BufferedEdgeLoad(StreamJob):
    """Buffers each added edge until both endpoints are known, then stores it exactly once.

    Consumes the node and edge feeds as one stream (see ``graph.union_nodes_and_edges``) and ignores
    removals. ``nodes`` provides the initially known ids. Buffered edges never expire. Each batch
    retries only the edges incident to its nodes, and writes only the edges that enter or leave the
    buffer, regardless of the buffer's size.
    """

    def __init__(self, spark: SparkSession, path: str, nodes: DataFrame):
        super().__init__(spark, path)
        self.first_nodes = nodes.select(*NODE_COLUMNS)
        self.later_nodes = self.table(
            "later_nodes", f"{NODE_SCHEMA}, known_at timestamp", ["id"]
        )
        arrival_schema = f"{EDGE_SCHEMA}, first_arrived_at timestamp"
        self.arrivals = self.table("arrivals", arrival_schema, EDGE_COLUMNS)
        self.waiting = self.table(
            "waiting", f"{EDGE_SCHEMA}, is_removal boolean", EDGE_COLUMNS
        )
        self.ready = self.table(
            "ready", EDGE_SCHEMA, EDGE_COLUMNS, divided_by="metaedge"
        )

    def checked_graph(self) -> Graph:
        """Return the graph of all known nodes and the edges whose endpoints both exist."""
        nodes = self.first_nodes.union(self.later_nodes.read().select(*NODE_COLUMNS))
        return Graph(nodes, self.ready.read())

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(~F.col("is_removal") & (F.isnotnull("id") | is_complete()))

    def process(self, batch: DataFrame, tag: str) -> None:
        self._learn_nodes(batch.filter(F.isnotnull("id")))
        edge_keys = list(EDGE_COLUMNS)
        first_arrival = F.min("arrived_at").alias("first_arrived_at")
        added_edges = (
            filter_complete_edges(batch).groupBy(*edge_keys).agg(first_arrival)
        )
        seen_edges = self.arrivals.read().join(added_edges, edge_keys, "left_semi")
        new_edges = added_edges.join(seen_edges, edge_keys, "left_anti").select(
            *edge_keys, F.lit(False).alias("waited")
        )
        buffered = self.waiting.read().withColumn("waited", F.lit(True))
        node_ids = batch.select("id")
        retry_edges = filter_by_ids(buffered, "source", node_ids).union(
            filter_by_ids(buffered, "target", node_ids)
        )
        pending = materialize(new_edges.union(retry_edges.distinct()))
        known_ids = self.checked_graph().nodes.select("id")
        ready = materialize(
            filter_by_ids(
                filter_by_ids(pending, "source", known_ids), "target", known_ids
            )
        )
        # Write arrivals last: until they are committed, a replay still treats these edges as new.
        self.ready.append(ready, tag)
        newly_buffered = pending.filter("NOT waited").join(
            ready, edge_keys, "left_anti"
        )
        buffer_updates = newly_buffered.unionByName(ready.filter("waited"))
        self.waiting.upsert(
            buffer_updates.withColumnRenamed("waited", "is_removal"), tag
        )
        upsert_earliest(self.arrivals, added_edges, "first_arrived_at")

    def _learn_nodes(self, added_nodes: DataFrame) -> None:
        initial_ids = filter_by_ids(
            self.first_nodes.select("id"), "id", added_nodes.select("id")
        )
        earliest = F.min(
            F.struct(F.col("arrived_at").alias("known_at"), "name", "kind")
        )
        deduped = (
            added_nodes.groupBy("id")
            .agg(earliest.alias("first"))
            .select("id", "first.*")
        )
        new_nodes = deduped.join(initial_ids.distinct(), "id", "left_anti")
        upsert_earliest(self.later_nodes, new_nodes, "known_at")

    def result(self) -> DataFrame:
        """Return added edges with ``first_arrived_at`` and ``ready_at`` (null while buffered)."""
        edges = self.arrivals.read()
        node_arrivals = self.later_nodes.read().select("id", "known_at")
        for endpoint in ("source", "target"):
            edges = skew_join(
                edges,
                node_arrivals.toDF(endpoint, f"{endpoint}_known_at"),
                endpoint,
                "left",
            )
        ready = self.ready.read().withColumn("is_ready", F.lit(True))
        ready_at = F.greatest("first_arrived_at", "source_known_at", "target_known_at")
        return edges.join(ready, list(EDGE_COLUMNS), "left").select(
            *EDGE_COLUMNS,
            "first_arrived_at",
            F.when(F.col("is_ready"), ready_at).alias("ready_at"),
        )
