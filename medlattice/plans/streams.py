"""Streaming jobs that run until all available input has been processed.

Pass the ``folder`` of an earlier run to resume it; otherwise a job starts with no saved state.
"""

from pyspark.sql import DataFrame, SparkSession

from medlattice.graph import union_nodes_and_edges
from medlattice.plans import definitions as sql
from medlattice.plans.workspace import open_store, report
from medlattice.scratch import scratch_path
from medlattice.sources.tables import Tables
from medlattice.streaming.alerts import CandidateAlerts
from medlattice.streaming.counts import ChangeCounts, CompoundDegrees, DrugHistogram
from medlattice.streaming.job import SEED
from medlattice.streaming.loads import (
    BatchedEdgeLoad,
    BufferedEdgeLoad,
    stream_in_batches,
)
from medlattice.streaming.profiles import DiseaseProfiles
from medlattice.streaming.requests import RequestService


def _both_feeds(tables: Tables) -> DataFrame:
    return union_nodes_and_edges(
        tables.stream("node_updates"), tables.stream("edge_updates")
    )


def load_edges_batched(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load edges into a validated graph, committing each batch separately."""
    folder = folder or scratch_path(spark, "edge-load")
    tables = Tables(spark, data_dir)
    store = open_store(spark, folder)
    store.nodes.append(tables.nodes, SEED)
    job = BatchedEdgeLoad(store, folder)
    result = job.catch_up(
        stream_in_batches(spark, tables.path("graph_edges"), f"{folder}/parts")
    )
    report(spark, folder, relationships=job.created)
    return result


LOAD_EDGES_BATCHED_SQL = f"""WITH {sql.STORED_GRAPH}, {sql.RELATIONSHIPS}
SELECT source, metaedge, target, count(*) AS relationships FROM relationships GROUP BY ALL"""


def stream_compound_degrees(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update each compound's gene and disease counts as edges are added and removed."""
    folder = folder or scratch_path(spark, "compound-degrees")
    tables = Tables(spark, data_dir)
    job = CompoundDegrees(spark, folder, tables.edges)
    return job.catch_up(tables.stream("edge_updates"))


STREAM_COMPOUND_DEGREES_SQL = (
    f"WITH {sql.AFTER_EDGE_FEED}, {sql.RANKINGS} FROM compound_degrees"
)


def stream_drug_histogram(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the histogram of drugs per disease from a stream of edges."""
    folder = folder or scratch_path(spark, "drug-histogram")
    job = DrugHistogram(spark, folder)
    return job.catch_up(Tables(spark, data_dir).stream("graph_edges"))


STREAM_DRUG_HISTOGRAM_SQL = (
    f"WITH {sql.STORED_GRAPH}, {sql.RANKINGS} FROM drug_histogram"
)


def stream_disease_profiles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update stored disease profiles from the node and edge change feeds."""
    folder = folder or scratch_path(spark, "disease-profiles")
    tables = Tables(spark, data_dir)
    job = DiseaseProfiles(spark, folder, tables.graph)
    return job.catch_up(_both_feeds(tables))


STREAM_DISEASE_PROFILES_SQL = (
    f"WITH {sql.AFTER_BOTH_FEEDS}, {sql.PROFILES} FROM profiles"
)


def stream_new_candidates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit an alert when a new regulation edge makes a compound a candidate for a disease."""
    folder = folder or scratch_path(spark, "candidate-alerts")
    tables = Tables(spark, data_dir)
    job = CandidateAlerts(spark, folder, tables.graph)
    return job.catch_up(tables.stream("edge_updates"))


STREAM_NEW_CANDIDATES_SQL = f"""WITH {sql.STORED_GRAPH}, {sql.PATHS},
completed AS (
    SELECT site.source AS disease_id, added.source AS compound_id,
           min(arrived_at) AS first_arrived_at
    FROM typed site
    JOIN typed state ON state.source = site.target
    JOIN edge_updates added ON added.target = state.target AND NOT is_removal
    JOIN kinds ON id = added.source AND kind = 'Compound'
    WHERE site.shape = 'Disease>Anatomy' AND site.metaedge = 'DlA' AND state.shape = 'Anatomy>Gene'
      AND [state.metaedge, added.metaedge] IN (['AdG', 'CuG'], ['AuG', 'CdG'])
    GROUP BY ALL)
FROM completed ANTI JOIN candidates USING (disease_id, compound_id)
ANTI JOIN links ON source = compound_id AND metaedge = 'CtD' AND target = disease_id"""


def stream_edges_await_nodes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load streamed edges, buffering each until both of its endpoint nodes have arrived."""
    folder = folder or scratch_path(spark, "waiting-edges")
    tables = Tables(spark, data_dir)
    job = BufferedEdgeLoad(spark, folder, tables.nodes)
    return job.catch_up(_both_feeds(tables))


STREAM_EDGES_AWAIT_NODES_SQL = """
WITH known AS (
    SELECT id, min(arrived_at) AS known_at
    FROM (SELECT id, arrived_at FROM node_updates WHERE NOT is_removal
          UNION ALL
          SELECT id, '-infinity'::TIMESTAMPTZ FROM graph_nodes)
    GROUP BY id),
added AS (
    SELECT source, metaedge, target, min(arrived_at) AS first_arrived_at FROM edge_updates
    WHERE NOT is_removal AND source IS NOT NULL AND metaedge IS NOT NULL AND target IS NOT NULL
    GROUP BY ALL)
SELECT added.*, CASE WHEN s.id IS NOT NULL AND t.id IS NOT NULL
                     THEN greatest(first_arrived_at, s.known_at, t.known_at) END AS ready_at
FROM added LEFT JOIN known s ON s.id = source LEFT JOIN known t ON t.id = target"""


def stream_request_answers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Serve a stream of profile and candidate requests, logging one outcome per request."""
    folder = folder or scratch_path(spark, "requests")
    tables = Tables(spark, data_dir)
    job = RequestService(spark, folder, tables.graph)
    return job.catch_up(tables.stream("disease_requests"))


STREAM_REQUEST_ANSWERS_SQL = f"""WITH {sql.STORED_GRAPH}, {sql.PROFILES}, {sql.PATHS},
sizes AS (
    SELECT 'profile' AS question, id AS disease_id, count(*) AS size FROM profile_names GROUP BY ALL
    UNION ALL
    SELECT 'candidates', disease_id, count(compound) FROM candidate_names GROUP BY ALL)
SELECT DISTINCT request_id,
       CASE WHEN coalesce(disease_id, '') = '' OR question NOT IN ('profile', 'candidates')
            THEN 'rejected' WHEN id IS NULL THEN 'not_found' ELSE 'answered' END AS status,
       CASE WHEN status = 'answered' THEN coalesce(size, 0) END AS answer_size
FROM disease_requests LEFT JOIN sizes USING (question, disease_id)
LEFT JOIN kinds ON id = disease_id AND kind = 'Disease'"""


def stream_change_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count additions, removals and late arrivals in the edge feed per hour and edge type."""
    folder = folder or scratch_path(spark, "change-counts")
    job = ChangeCounts(spark, folder)
    return job.catch_up(Tables(spark, data_dir).stream("edge_updates"))


STREAM_CHANGE_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, metaedge,
       count(*) FILTER (NOT is_removal) AS additions, count(*) FILTER (is_removal) AS removals,
       count(*) FILTER (arrived_at > changed_at + INTERVAL 1 HOUR) AS late
FROM (SELECT DISTINCT * FROM edge_updates) WHERE metaedge IS NOT NULL GROUP BY ALL"""
