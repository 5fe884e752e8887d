"""Plans for ingesting source files into tables and exporting tables to files."""

import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.analysis.asking import query_disease
from medlattice.analysis.evidence import get_trial_pairs
from medlattice.analysis.profiles import look_up_pairs
from medlattice.analysis.rankings import rank_files
from medlattice.functions.tsv import join_quoted
from medlattice.graph import EDGE_COLUMNS, NODE_COLUMNS, Graph, union_nodes_and_edges
from medlattice.ingest import audit, journal, loads, receipts
from medlattice.operators.nodes import validate_ids
from medlattice.plans import definitions as sql
from medlattice.plans.workspace import (
    DEFAULT_DISEASE,
    restore_header_files,
    restore_positional_files,
    open_store,
    place,
    publish_result,
    report,
)
from medlattice.sources.archive import LINES_PER_PART, restore_files, whole_file_id
from medlattice.sources.buckets import write_bucketed
from medlattice.sources.lookup import index_store
from medlattice.sources.tables import Tables
from medlattice.sources.tsv import read_with_headers, write_tsv
from medlattice.sources.versions import Versions


def document_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load all columns of the source files without validation and return the stored records."""
    store = open_store(spark, folder)
    files = restore_header_files(spark, data_dir, "node_lines", "edge_lines")
    report(spark, folder, **asdict(loads.load_unchecked(store, *files)))
    stored_df = union_nodes_and_edges(store.nodes.read(), store.edges.read())
    return stored_df.select("collection", *NODE_COLUMNS, *EDGE_COLUMNS, "extras")


DOCUMENT_LOAD_SQL = f"""WITH {sql.INGESTED_GRAPH}
SELECT 'nodes' AS collection, id, name, kind,
       NULL AS source, NULL AS metaedge, NULL AS target, extras FROM nodes
UNION ALL
SELECT 'edges', NULL, NULL, NULL, source, metaedge, target, extras FROM edges"""


def graph_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the source files as a validated graph and return its relationships."""
    store = open_store(spark, folder)
    files = restore_header_files(spark, data_dir, "node_lines", "edge_lines")
    report(spark, folder, **asdict(loads.load_checked(store, *files)))
    return store.relationships.read()


GRAPH_LOAD_SQL = f"WITH {sql.INGESTED_GRAPH}, {sql.RELATIONSHIPS} FROM relationships"


def rankings_from_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rank compounds and drug counts directly from source files, reading columns by position."""
    files = restore_positional_files(spark, data_dir, "node_lines", "edge_lines")
    return rank_files(spark, *files, place(spark, folder, "rankings"))


RANKINGS_FROM_FILES_SQL = f"""WITH {sql.POSITIONAL_GRAPH}, {sql.RANKINGS}
SELECT ranking, place::INT AS place,
       compound_id, compound_name, gene_count, disease_count, drug_count
FROM (
    SELECT 'compounds' AS ranking, *,
           row_number() OVER (ORDER BY gene_count DESC, compound_id) AS place FROM top_compounds
    UNION ALL BY NAME
    SELECT 'histogram' AS ranking, *,
           row_number() OVER (ORDER BY disease_count DESC, drug_count) AS place FROM top_counts
    UNION ALL BY NAME
    SELECT 'names' AS ranking, *,
           row_number() OVER (ORDER BY gene_count DESC, compound_name) AS place FROM top_names)"""


def profiles_from_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the source files without validation, then profile each ingested disease."""
    files = restore_header_files(spark, data_dir, "node_lines", "edge_lines")
    output_path = place(spark, folder, "profiles")
    profiles_df, counts = loads.load_and_profile(
        open_store(spark, folder), *files, output_path
    )
    report(spark, folder, **asdict(counts))
    return profiles_df


PROFILES_FROM_FILES_SQL = f"WITH {sql.INGESTED_GRAPH}, {sql.PROFILES} FROM profiles"


def candidates_from_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the source files as a validated graph, then find repurposing candidates per disease."""
    files = restore_header_files(spark, data_dir, "node_lines", "edge_lines")
    output_path = place(spark, folder, "candidates")
    candidates_df, counts = loads.load_and_repurpose(
        open_store(spark, folder), *files, output_path
    )
    report(spark, folder, **asdict(counts))
    return candidates_df


CANDIDATES_FROM_FILES_SQL = (
    f"WITH {sql.INGESTED_GRAPH}, {sql.PATHS} FROM candidate_names"
)


def load_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count lines, records, relationships and dropped edges per source file."""
    tables = Tables(spark, data_dir)
    counts_df = audit.load_counts(tables.read("node_lines"), tables.read("edge_lines"))
    return publish_result(counts_df, folder, "load-report")


LOAD_COUNTS_SQL = f"""WITH {sql.INGESTED_GRAPH},
created AS (
    SELECT file_id, (metaedge IS NOT NULL)::INT
           * (SELECT count(*) FROM nodes WHERE id = source)
           * (SELECT count(*) FROM nodes WHERE id = target) AS n
    FROM edges)
SELECT collection, file_id, line_count,
       (SELECT count(*) FROM records r
        WHERE r.collection = f.collection AND r.file_id = f.file_id) AS record_count,
       CASE WHEN collection = 'edges' THEN (
           SELECT coalesce(sum(n), 0)::BIGINT FROM created c WHERE c.file_id = f.file_id)
       END AS relationships,
       CASE WHEN collection = 'edges' THEN (
           SELECT count(*) FROM created c WHERE c.file_id = f.file_id AND n = 0)
       END AS dropped
FROM (SELECT collection, file_id, count(*) AS line_count FROM split_lines GROUP BY ALL) f"""


def tsv_line_audit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine malformed lines and lines where header-based and positional parsing disagree."""
    tables = Tables(spark, data_dir)
    flagged_df = audit.flagged_lines(
        tables.read("node_lines"), tables.read("edge_lines")
    )
    return publish_result(flagged_df, folder, "line-quarantine").drop("line_text")


TSV_LINE_AUDIT_SQL = f"""WITH {sql.BODY_LINES}
SELECT collection, file_id, line_no,
       CASE WHEN line_text = '' THEN ['blank'] ELSE list_filter([
           CASE WHEN len(fields) < len(header) THEN 'short' END,
           CASE WHEN len(fields) > len(header) THEN 'long' END,
           CASE WHEN list_contains(bound, '') THEN 'empty_field' END,
           CASE WHEN [coalesce(v, '') FOR v IN bound]
                     <> [split_part(line_text, chr(9), i) FOR i IN [1, 2, 3]]
                THEN 'readers_differ' END], lambda p: p IS NOT NULL) END AS problems
FROM body_lines WHERE len(problems) > 0"""


def graph_tsv_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the stored graph as TSV files and return the records read back from them."""
    graph = Tables(spark, data_dir).graph
    export_dir = place(spark, folder, "export")
    nodes_df = write_tsv(graph.nodes, f"{export_dir}/nodes").select(
        join_quoted(NODE_COLUMNS)
    )
    edges_df = write_tsv(graph.edges, f"{export_dir}/edges").select(
        join_quoted(EDGE_COLUMNS)
    )
    return union_nodes_and_edges(
        nodes_df.toDF("record_text"), edges_df.toDF("record_text")
    )


GRAPH_TSV_EXPORT_SQL = r"""
SELECT collection, array_to_string([
    CASE WHEN regexp_matches(v, '[\t"\r\n]') THEN '"' || replace(v, '"', '""') || '"'
         ELSE coalesce(v, '') END FOR v IN fields], chr(9)) AS record_text
FROM (SELECT 'nodes' AS collection, [id, name, kind] AS fields FROM graph_nodes
      UNION ALL
      SELECT 'edges', [source, metaedge, target] FROM graph_edges)"""


def layout_by_key(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Write the graph bucketed by key, then look up each trialled compound-disease pair in it.

    Pass a ``name`` so later jobs can read the tables with ``sources.buckets.read_bucketed``.
    """
    tables = Tables(spark, data_dir)
    name = name or f"by_key_{uuid.uuid4().hex}"
    bucketed_graph = write_bucketed(tables.graph, place(spark, folder, "buckets"), name)
    return look_up_pairs(
        bucketed_graph, get_trial_pairs(tables.read("treatment_labels"))
    )


LAYOUT_BY_KEY_SQL = f"""WITH {sql.STORED_GRAPH}, {sql.LABELLED_PAIRS}
SELECT compound_id, disease_id, c.name AS compound_name, d.name AS disease_name,
       count(source) AS edge_rows, list_sort(list_distinct(list(metaedge))) AS metaedges
FROM tried
LEFT JOIN names c ON c.id = compound_id
LEFT JOIN names d ON d.id = disease_id
LEFT JOIN edges ON source = compound_id AND target = disease_id
GROUP BY ALL"""


def resumable_file_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the source files as a validated graph in journalled batches and return the journal.

    Pass the ``folder`` of an interrupted run to resume it.
    """
    tables = Tables(spark, data_dir)
    store = open_store(spark, folder)
    # Restore the files only once, because the journal tracks progress by path and line number.
    source_versions = Versions(spark, place(spark, folder, "delivery"))
    archive_tables = ("node_lines", "edge_lines")
    if not source_versions.latest():
        with source_versions.publishing() as version_dir:
            for name in archive_tables:
                restore_files(
                    tables.read(name), f"{version_dir}/{name}", LINES_PER_PART
                )
    files = (f"{source_versions.latest()}/{name}" for name in archive_tables)
    relationship_count = journal.load_resumably(
        store, *files, lines_per_part=LINES_PER_PART
    )
    report(spark, folder, relationships=relationship_count)
    file_id_col = F.regexp_extract(whole_file_id(), r"/file_id=(-?\d+)$", 1).cast(
        "long"
    )
    return journal.read_journal(store).withColumn("file_id", file_id_col)


RESUMABLE_FILE_LOAD_SQL = f"""WITH {sql.INGESTED_GRAPH},
created AS (
    SELECT file_id, line_no,
           (row_number() OVER (PARTITION BY file_id ORDER BY line_no) + 499) // 500 AS batch_no,
           (coalesce(bound[2], '') <> '')::INT
           * (SELECT count(*) FROM nodes WHERE id = bound[1])
           * (SELECT count(*) FROM nodes WHERE id = bound[3]) AS n
    FROM body_lines WHERE collection = 'edges' AND line_text <> '')
SELECT file_id, batch_no, min(line_no) AS first_line, max(line_no) AS last_line,
       count(*) AS record_count, sum(n)::BIGINT AS relationships, count(*) FILTER (n = 0) AS dropped
FROM created GROUP BY ALL"""


def _load_stored_and_ingested(spark: SparkSession, data_dir: str) -> dict[str, Graph]:
    node_files, edge_files = restore_header_files(
        spark, data_dir, "node_lines", "edge_lines"
    )
    ingested_graph = Graph(
        read_with_headers(spark, node_files, NODE_COLUMNS).records,
        read_with_headers(spark, edge_files, EDGE_COLUMNS).records,
    )
    return {"stored": Tables(spark, data_dir).graph, "delivered": ingested_graph}


def load_receipts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the stored graph, then the source files, into one store and return the audit records."""
    store = open_store(spark, folder)
    for graph in _load_stored_and_ingested(spark, data_dir).values():
        receipts.load_with_audit(store, graph)
    return receipts.get_audit_table(store).read()


LOAD_RECEIPTS_SQL = f"""WITH {sql.INGESTED_GRAPH},
ids AS (SELECT 1 AS load_no, id FROM graph_nodes UNION ALL SELECT 2, id FROM nodes),
ends AS (
    SELECT 1 AS load_no, source, metaedge, target FROM graph_edges
    UNION ALL SELECT 2, source, metaedge, target FROM edges),
gains AS (
    SELECT load_no, 'nodes' AS collection, 1 AS n FROM ids
    UNION ALL SELECT load_no, 'edges', 1 FROM ends
    UNION ALL SELECT load_no, 'relationships', (metaedge IS NOT NULL)::INT
        * (SELECT count(*) FROM ids WHERE id = source AND ids.load_no <= ends.load_no)
        * (SELECT count(*) FROM ids WHERE id = target AND ids.load_no <= ends.load_no) FROM ends)
SELECT load_no, collection, count(*) AS rows_read, sum(n)::BIGINT AS rows_added,
       count(*) FILTER (n = 0) AS rows_dropped,
       (sum(sum(n)) OVER (PARTITION BY collection ORDER BY load_no))::BIGINT AS rows_total
FROM gains GROUP BY load_no, collection"""


def ask_loaded_store(
    spark: SparkSession,
    data_dir: str,
    disease_id: str = DEFAULT_DISEASE,
    folder: str | None = None,
) -> DataFrame:
    """Load and index the stored graph and source files, then query a disease with file pruning."""
    validate_ids(disease_id)
    store = open_store(spark, folder)
    for name, graph in _load_stored_and_ingested(spark, data_dir).items():
        store.nodes.append(graph.nodes, tag=name)
        store.edges.append(graph.edges, tag=name)
    index_store(store)
    result_df, scan_stats = query_disease(spark, store.path, disease_id)
    report(spark, folder, **asdict(scan_stats))
    return result_df


ASK_LOADED_STORE_SQL = f"""WITH {sql.STORED_AND_INGESTED}, {sql.PROFILES}, {sql.PATHS}
SELECT DISTINCT * FROM (
    SELECT id AS disease_id, 'disease' AS section, name FROM nodes WHERE kind = 'Disease'
    UNION ALL FROM profile_names
    UNION ALL SELECT disease_id, 'candidate', compound FROM candidate_names)
WHERE disease_id = '{DEFAULT_DISEASE}' AND name IS NOT NULL"""
