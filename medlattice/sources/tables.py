"""Schemas and batch and streaming readers for the standard input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from medlattice.graph import Graph

NODE_SCHEMA = "id string, name string, kind string"
EDGE_SCHEMA = "source string, metaedge string, target string"
_LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
_UPDATE_SCHEMA = (
    "update_id bigint, changed_at timestamp, arrived_at timestamp, is_removal boolean"
)

SCHEMAS = {
    "graph_nodes": NODE_SCHEMA,
    "graph_edges": EDGE_SCHEMA,
    "node_lines": _LINE_SCHEMA,
    "edge_lines": _LINE_SCHEMA,
    "node_updates": f"{_UPDATE_SCHEMA}, {NODE_SCHEMA}",
    "edge_updates": f"{_UPDATE_SCHEMA}, {EDGE_SCHEMA}",
    "disease_requests": (
        "request_id bigint, requested_at timestamp, arrived_at timestamp, "
        "question string, disease_id string"
    ),
    "treatment_labels": (
        "label_id bigint, compound_id string, disease_id string, outcome int, reported_on date"
    ),
    "edge_types": (
        "metaedge string, source_kind string, verb string, target_kind string, is_directed boolean"
    ),
}

FILES_PER_BATCH = 1000


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


@dataclass(frozen=True)
class Tables:
    """The standard tables under a path or URI, each a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a file stream."""
        # The file source needs a directory or a glob; a glob also supports single-file tables.
        pattern = self.path(f"{{{name}}}")
        return stream_files(self.spark, pattern, SCHEMAS[name], files_per_batch)

    @property
    def nodes(self) -> DataFrame:
        """The stored nodes."""
        return self.read("graph_nodes")

    @property
    def edges(self) -> DataFrame:
        """The stored edges."""
        return self.read("graph_edges")

    @property
    def graph(self) -> Graph:
        """The graph of stored nodes and edges."""
        return Graph(self.nodes, self.edges)
