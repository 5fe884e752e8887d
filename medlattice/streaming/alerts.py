"""Alerts on new repurposing candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.analysis.regulation import PAIR_KEY, Regulation
from medlattice.graph import Graph
from medlattice.operators.edges import filter_complete_edges, has_type
from medlattice.operators.nodes import semi_join_on_kind, filter_by_ids
from medlattice.scratch import materialize
from medlattice.streaming.job import StreamJob, upsert_earliest
from medlattice.vocabulary import COMPOUND, REGULATES, UPREGULATES


class CandidateAlerts(StreamJob):
    """Maintains one alert per disease-compound pair that is a candidate only due to new effects.

    Consumes edge updates, using only additions of compound-regulates-gene edges; the rest of
    ``graph`` is treated as static. Each batch traverses paths only for the compounds it contains.
    """

    def __init__(self, spark: SparkSession, path: str, graph: Graph):
        super().__init__(spark, path)
        self.graph = graph
        self.regulation = Regulation.of(graph)
        schema = "disease_id string, compound_id string, first_arrived_at timestamp"
        self.alerts = self.table("alerts", schema, PAIR_KEY)

    def seed(self) -> None:
        self.regulation = self.regulation.materialized()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_complete_edges(
            stream.filter(~F.col("is_removal")), REGULATES
        ).select(
            F.col("source").alias("compound_id"),
            F.col("target").alias("gene_id"),
            has_type(UPREGULATES).alias("up"),
            "arrived_at",
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        added_effects = semi_join_on_kind(
            batch, "compound_id", self.graph.nodes, COMPOUND
        )
        # Include the compounds' stored effects to identify pairs that were already candidates.
        stored_effects = filter_by_ids(
            self.regulation.effects, "compound_id", batch.select("compound_id")
        )
        effects = (
            added_effects.unionByName(stored_effects, allowMissingColumns=True)
            .groupBy("compound_id", "gene_id", "up")
            .agg(
                F.min("arrived_at").alias("first_arrived_at"),
                F.bool_or(F.isnull("arrived_at")).alias("was_stored"),
            )
        )
        opposed_pairs = self.regulation.with_effects(effects).opposed(
            first_arrived_at=F.min, was_stored=F.bool_or
        )
        new_alerts = materialize(
            self.regulation.untried(opposed_pairs.filter(~F.col("was_stored")))
        )
        upsert_earliest(self.alerts, new_alerts, "first_arrived_at")

    def result(self) -> DataFrame:
        """Return the alerts, each with the earliest arrival of an effect that completes a path."""
        return self.alerts.read()
