"""Data quality checks for the stored graph."""

import logging

from pyspark.sql import DataFrame, SparkSession

from medlattice.analysis import quality, repairs
from medlattice.plans import definitions as sql
from medlattice.plans.workspace import open_store, place, report
from medlattice.sources.tables import Tables

log = logging.getLogger(__name__)


def edge_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate edges against the nodes and known edge types, and quarantine invalid edges."""
    tables = Tables(spark, data_dir)
    quarantine_dir = place(spark, folder, "edge-quarantine")
    sink = open_store(spark, folder).edges
    result = quality.quarantine_edges(
        tables.graph, tables.read("edge_types"), sink, quarantine_dir
    )
    report(spark, folder, passed=result.passed, **result.reasons)
    log.info("%d edges passed; set aside: %s", result.passed, result.reasons)
    return result.failed


EDGE_QUARANTINE_SQL = f"""WITH {sql.STORED_GRAPH}
SELECT * FROM (
    SELECT source, metaedge, target, CASE
        WHEN source IS NULL OR metaedge IS NULL OR target IS NULL THEN 'null_field'
        WHEN verb IS NULL THEN 'unknown_type'
        WHEN source NOT IN (SELECT id FROM names) THEN 'missing_source'
        WHEN target NOT IN (SELECT id FROM names) THEN 'missing_target'
        WHEN s.id IS NULL THEN 'wrong_source_kind'
        WHEN t.id IS NULL THEN 'wrong_target_kind' END AS reason
    FROM edges LEFT JOIN edge_types USING (metaedge)
    LEFT JOIN kinds s ON s.id = source AND s.kind = source_kind
    LEFT JOIN kinds t ON t.id = target AND t.kind = target_kind)
WHERE reason IS NOT NULL"""


def duplicate_node_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate node ids, flag conflicting rows and count edges affected by join fan-out."""
    return quality.duplicate_ids(Tables(spark, data_dir).graph)


DUPLICATE_NODE_IDS_SQL = """
SELECT id, count(*) AS node_rows, list_sort(list_distinct(list(name))) AS names,
       list_sort(list_distinct(list(kind))) AS kinds,
       count(DISTINCT [name, kind]) > 1 AS conflicting,
       (SELECT count(*) FROM graph_edges WHERE source = id OR target = id) AS edge_rows
FROM graph_nodes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""


def ambiguous_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by distinct nodes of the same kind."""
    return quality.ambiguous_names(Tables(spark, data_dir).nodes)


AMBIGUOUS_NAMES_SQL = """
SELECT kind, name, count(DISTINCT id) AS id_count, list_sort(list_distinct(list(id))) AS ids
FROM graph_nodes WHERE kind IS NOT NULL AND name IS NOT NULL GROUP BY ALL HAVING id_count > 1"""


def isolated_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes not referenced by any edge."""
    return quality.isolated_nodes(Tables(spark, data_dir).graph)


ISOLATED_NODES_SQL = """
SELECT id, min(name) AS name, min(kind) AS kind
FROM graph_nodes ANTI JOIN graph_edges s ON s.source = id ANTI JOIN graph_edges t ON t.target = id
WHERE id IS NOT NULL GROUP BY id"""


def contradictory_regulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compounds and anatomies recorded as both up- and down-regulating the same gene."""
    return quality.contradictory_regulation(Tables(spark, data_dir).edges)


CONTRADICTORY_REGULATION_SQL = """
WITH counted AS (SELECT *, count(*) AS n FROM graph_edges GROUP BY ALL)
SELECT CASE u.metaedge WHEN 'CuG' THEN 'compound' ELSE 'anatomy' END AS regulator,
       source, target AS gene_id, u.n AS up_rows, d.n AS down_rows
FROM counted u JOIN counted d USING (source, target)
WHERE (u.metaedge = 'CuG' AND d.metaedge = 'CdG') OR (u.metaedge = 'AuG' AND d.metaedge = 'AdG')"""


def missing_node_stubs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Create stub nodes for missing edge endpoints, inferring their kind from the edge types."""
    tables = Tables(spark, data_dir)
    output_path = place(spark, folder, "stubs")
    return quality.write_node_stubs(
        tables.graph, tables.read("edge_types"), output_path
    )


MISSING_NODE_STUBS_SQL = """
WITH votes AS (
    SELECT id, kind, count(*) AS n
    FROM (SELECT unnest([source, target]) AS id, unnest([source_kind, target_kind]) AS kind
          FROM graph_edges LEFT JOIN edge_types USING (metaedge)) ANTI JOIN graph_nodes USING (id)
    WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, first(kind ORDER BY kind IS NULL, n DESC, kind) AS implied_kind,
       sum(n)::BIGINT AS mentions
FROM votes GROUP BY id"""


def graph_schema_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges by observed source kind, edge type and target kind."""
    return quality.schema_summary(Tables(spark, data_dir).graph)


GRAPH_SCHEMA_SUMMARY_SQL = """
WITH kinds AS (SELECT id, min(kind) AS kind FROM graph_nodes GROUP BY id)
SELECT coalesce(s.kind, '(none)') AS source_kind, coalesce(metaedge, '(none)') AS metaedge,
       coalesce(t.kind, '(none)') AS target_kind, count(*) AS edge_rows,
       count(DISTINCT source) AS source_count, count(DISTINCT target) AS target_count
FROM graph_edges LEFT JOIN kinds s ON s.id = source LEFT JOIN kinds t ON t.id = target
GROUP BY 1, 2, 3"""


def edge_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for edges that fail validation only on space padding, case or direction."""
    tables = Tables(spark, data_dir)
    return repairs.suggest_edge_repairs(tables.graph, tables.read("edge_types"))


_CORRECTED_VALUE_TEMPLATE = """coalesce(
    (SELECT min({column}) FROM {known} WHERE {column} = {value}),
    (SELECT min({column}) FROM {known} WHERE lower(trim({column}, ' ')) = lower(trim({value}, ' '))
     HAVING count(*) = 1))"""

EDGE_REPAIRS_SQL = f"""WITH {sql.STORED_GRAPH},
respelled AS (
    SELECT *, {_CORRECTED_VALUE_TEMPLATE.format(value="e.source", known="names", column="id")} AS s,
           {_CORRECTED_VALUE_TEMPLATE.format(value="e.metaedge", known="edge_types", column="metaedge")} AS m,
           {_CORRECTED_VALUE_TEMPLATE.format(value="e.target", known="names", column="id")} AS t
    FROM (SELECT source, metaedge, target, count(*) AS edge_rows
          FROM ({EDGE_QUARANTINE_SQL}) GROUP BY ALL) e),
proposals AS (
    SELECT source, metaedge, target, edge_rows, unnest([s, t]) AS new_source, m AS new_metaedge,
           unnest([t, s]) AS new_target, unnest([false, true]) AS is_reversed
    FROM respelled)
SELECT p.* FROM proposals p JOIN edge_types y ON y.metaedge = new_metaedge
JOIN kinds s ON s.id = new_source AND s.kind = source_kind
JOIN kinds t ON t.id = new_target AND t.kind = target_kind
QUALIFY row_number() OVER (PARTITION BY source, p.metaedge, target ORDER BY is_reversed) = 1"""


def unanswerable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per unmatched disease id and suggest a corrected id where possible."""
    tables = Tables(spark, data_dir)
    return repairs.find_unmatched_requests(
        tables.nodes, tables.read("disease_requests")
    )


UNANSWERABLE_REQUESTS_SQL = f"""WITH {sql.STORED_GRAPH},
diseases AS (SELECT id FROM kinds WHERE kind = 'Disease')
SELECT disease_id, count(DISTINCT request_id) AS requests,
       {_CORRECTED_VALUE_TEMPLATE.format(value="disease_id", known="diseases", column="id")} AS suggested_id
FROM disease_requests WHERE disease_id <> '' AND disease_id NOT IN (FROM diseases)
GROUP BY disease_id"""


def look_alike_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names within a node kind that differ only in case, whitespace or Unicode form."""
    return repairs.find_name_variants(Tables(spark, data_dir).nodes)
