"""Incremental counts over a stream of edges or edge updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.analysis.rankings import compound_degrees, drug_counts, drug_histogram
from medlattice.ingest.merges import merge_feed
from medlattice.operators.edges import filter_complete_edges
from medlattice.operators.nodes import filter_by_ids
from medlattice.sources.store import GraphStore
from medlattice.streaming.job import SEED, StreamJob
from medlattice.vocabulary import ACTS_ON_DISEASE, ACTS_ON_GENE

_MICROSECONDS_PER_HOUR = 3_600_000_000


class CompoundDegrees(StreamJob):
    """Maintains each compound's gene and disease counts, seeded from ``edges``.

    Consumes edge updates and never drops late data. Each batch recomputes and upserts counts only
    for the compounds it affects.
    """

    def __init__(self, spark: SparkSession, path: str, edges: DataFrame):
        super().__init__(spark, path)
        self.first_edges = edges
        self.edges = GraphStore(spark, f"{path}/graph").edges
        schema = "compound_id string, gene_count bigint, disease_count bigint, is_removal boolean"
        self.counts = self.table("counts", schema, ["compound_id"])

    def seed(self) -> None:
        self.edges.replace(self.prepare(self.first_edges), SEED)
        self.counts.replace(compound_degrees(self.edges.read()), SEED)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_complete_edges(stream, [*ACTS_ON_GENE, *ACTS_ON_DISEASE])

    def process(self, batch: DataFrame, tag: str) -> None:
        merge_feed(self.edges, batch)
        affected_ids = batch.select(F.col("source").alias("compound_id")).distinct()
        degrees = compound_degrees(
            filter_by_ids(self.edges.read(), "source", affected_ids)
        )
        updates = affected_ids.join(degrees, "compound_id", "left")
        self.counts.upsert(
            updates.withColumn("is_removal", F.isnull("gene_count")), tag
        )

    def result(self) -> DataFrame:
        """Return ``(compound_id, gene_count, disease_count)`` for compounds with a current edge."""
        return self.counts.read()


class DrugHistogram(StreamJob):
    """Publishes a histogram of drugs per disease after each batch of edges.

    The state store holds the pairs seen, keyed by both endpoints to avoid skew from diseases with
    many drugs, and one count per disease. Each batch emits only the counts that changed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.counts = self.table(
            "counts", "disease_id string, drug_count bigint", ["disease_id"]
        )
        self.histogram = self.table(
            "histogram", "drug_count bigint, disease_count bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drug_counts(stream)

    def process(self, batch: DataFrame, tag: str) -> None:
        self.counts.upsert(batch, tag)
        self.histogram.replace(drug_histogram(self.counts.read()), tag)

    def result(self) -> DataFrame:
        """Return the histogram as ``(drug_count, disease_count)``."""
        return self.histogram.read()


class ChangeCounts(StreamJob):
    """Counts additions, removals and late arrivals in the edge feed per UTC hour and type.

    An update is late if it arrives more than an hour after its event time; it still counts towards
    its event-time window. There is no watermark, so the on-disk state grows with the feed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "hour_start timestamp, metaedge string, additions long, removals long, late long"
        self.hours = self.table("hours", schema, ["hour_start", "metaedge"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay_micros = F.unix_micros("arrived_at") - F.unix_micros("changed_at")
        return (
            stream.filter(F.isnotnull("metaedge"))
            .drop("source", "target")
            .dropDuplicates(["update_id", "changed_at"])
            .groupBy(F.window("changed_at", "1 hour"), "metaedge")
            .agg(
                F.count_if(~F.col("is_removal")).alias("additions"),
                F.count_if("is_removal").alias("removals"),
                F.count_if(delay_micros > _MICROSECONDS_PER_HOUR).alias("late"),
            )
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        self.hours.upsert(batch.withColumn("hour_start", F.col("window.start")), tag)

    def result(self) -> DataFrame:
        """Return hourly counts as ``(hour_start, metaedge, additions, removals, late)``."""
        return self.hours.read()
