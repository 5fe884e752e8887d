"""Disease profiles updated incrementally from the node and edge feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.analysis.profiles import DISEASE_FACETS, disease_profiles
from medlattice.graph import EDGE_COLUMNS, NODE_COLUMNS, Graph
from medlattice.ingest.merges import merge_feed
from medlattice.operators.edges import filter_complete_edges, has_type
from medlattice.operators.neighbours import facet_links
from medlattice.operators.nodes import filter_by_ids
from medlattice.scratch import materialize
from medlattice.sources.store import GraphStore
from medlattice.streaming.job import SEED, StreamJob

_PROFILE_TYPES = [facet.metaedge for facet in DISEASE_FACETS]


class DiseaseProfiles(StreamJob):
    """Upserts and deletes stored profiles as ``graph`` changes.

    Consumes the node and edge feeds as one stream (see ``graph.union_nodes_and_edges``). A batch
    rebuilds a profile only if it changes the disease, one of its edges, or one of its neighbours.
    """

    def __init__(self, spark: SparkSession, path: str, graph: Graph):
        super().__init__(spark, path)
        self.first_graph = graph
        self.store = GraphStore(spark, f"{path}/graph")
        facet_schema = ", ".join(
            f"{facet.column} array<string>" for facet in DISEASE_FACETS
        )
        schema = f"disease_id string, disease_name string, {facet_schema}, is_removal boolean"
        self.profiles = self.table("profiles", schema, ["disease_id"])

    def seed(self) -> None:
        self.store.nodes.replace(self.first_graph.nodes, SEED)
        self.store.edges.replace(
            filter_complete_edges(self.first_graph.edges, _PROFILE_TYPES), SEED
        )
        self.profiles.replace(disease_profiles(self.first_graph), SEED)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.isnotnull("id") | has_type(_PROFILE_TYPES))

    def process(self, batch: DataFrame, tag: str) -> None:
        merge_feed(self.store.nodes, batch.drop(*EDGE_COLUMNS))
        merge_feed(self.store.edges, batch.drop(*NODE_COLUMNS))
        graph = self.store.graph()
        changed_ids = batch.select("id").dropna()
        incident_links = filter_by_ids(
            facet_links(graph.edges, DISEASE_FACETS), "neighbour", changed_ids
        )
        linked_ids = (
            facet_links(batch, DISEASE_FACETS).union(incident_links).select("id")
        )
        affected_ids = materialize(changed_ids.union(linked_ids).distinct())
        rebuilt = materialize(disease_profiles(graph, affected_ids))
        existing_ids = filter_by_ids(
            self.profiles.read().select("disease_id"), "disease_id", affected_ids
        )
        tombstones = existing_ids.join(rebuilt, "disease_id", "left_anti").withColumn(
            "is_removal", F.lit(True)
        )
        self.profiles.upsert(
            rebuilt.unionByName(tombstones, allowMissingColumns=True), tag
        )

    def result(self) -> DataFrame:
        """Return the current profile of every disease."""
        return self.profiles.read()
