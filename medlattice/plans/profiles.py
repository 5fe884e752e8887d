"""Profiles and neighbourhoods of diseases, compounds and genes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from medlattice.analysis import profiles
from medlattice.analysis.reports import PROFILE, process_requests
from medlattice.operators.neighbours import match_neighbour_nodes
from medlattice.operators.nodes import validate_ids
from medlattice.plans import definitions as sql
from medlattice.plans.workspace import DEFAULT_DISEASE, place, publish_result
from medlattice.sources.tables import Tables

_PROFILES = f"WITH {sql.STORED_GRAPH}, {sql.PROFILES}"


def disease_profile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build and publish each disease's profile: its drugs, genes and anatomical locations."""
    return publish_result(
        profiles.disease_profiles(Tables(spark, data_dir).graph), folder, "profiles"
    )


DISEASE_PROFILE_SQL = f"{_PROFILES} FROM profiles"


def disease_profile_lookup(
    spark: SparkSession,
    data_dir: str,
    disease_id: str | Sequence[str] = DEFAULT_DISEASE,
) -> DataFrame:
    """Return profiles for one or more diseases, rejecting an empty id before reading any data."""
    disease_ids = validate_ids(disease_id)
    return profiles.disease_profiles(Tables(spark, data_dir).graph, disease_ids)


DISEASE_PROFILE_LOOKUP_SQL = (
    f"{DISEASE_PROFILE_SQL} WHERE disease_id = '{DEFAULT_DISEASE}'"
)


def profile_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Render a text profile or a not-found message for each requested disease id."""
    tables = Tables(spark, data_dir)
    out_dir = place(spark, folder, "profile-reports")
    return process_requests(
        tables.graph, tables.read("disease_requests"), PROFILE, out_dir
    ).reports


PROFILE_TEXTS = rf"""{_PROFILES},
profile_texts AS (
    SELECT disease_id, concat(
        'Disease Name: ', coalesce(disease_name, 'Unknown'),
        E'\n\nTreating Drugs:\n', list_aggr(treating_drugs, 'string_agg', ', ') || E'\n',
        E'\nPalliative Drugs:\n', list_aggr(palliative_drugs, 'string_agg', ', ') || E'\n',
        E'\nCausing Genes:\n', list_aggr(causing_genes, 'string_agg', ', '),
        E'\n\nDisease Locations:\n', list_aggr(disease_locations, 'string_agg', ', '),
        E'\n') AS text
    FROM profiles)"""

PROFILE_REPORT_SQL = rf"""{PROFILE_TEXTS}
SELECT DISTINCT disease_id, text IS NOT NULL AS found,
       coalesce(text, E'No results found for this disease ID.\n') AS report
FROM disease_requests LEFT JOIN profile_texts USING (disease_id)
WHERE question = 'profile' AND disease_id <> ''"""


def profile_documents_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export every disease profile as a nested JSON document, and read the documents back."""
    graph = Tables(spark, data_dir).graph
    return profiles.export_profile_documents(
        graph, place(spark, folder, "profile-documents")
    )


PROFILE_DOCUMENTS_EXPORT_SQL = f"""{_PROFILES}
SELECT disease_id, disease_name,
       if(treating_drugs = [], [], [struct_pack(metaedge := 'CtD', drugs := treating_drugs)])
           AS treating_drugs,
       if(palliative_drugs = [], [], [struct_pack(metaedge := 'CpD', drugs := palliative_drugs)])
           AS palliative_drugs,
       nullif(causing_genes, []) AS causing_genes,
       nullif(disease_locations, []) AS disease_locations
FROM profiles"""


def disease_subgraph_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the neighbourhood subgraph of each requested disease as an edge list."""
    tables = Tables(spark, data_dir)
    out_dir = place(spark, folder, "subgraphs")
    requested_ids_df = tables.read("disease_requests").select("disease_id")
    return profiles.export_disease_subgraphs(tables.graph, out_dir, requested_ids_df)


DISEASE_SUBGRAPH_EXPORT_SQL = f"""WITH {sql.STORED_GRAPH},
reached AS (
    SELECT unnest([source, target]) AS disease_id, *, 1 AS hop FROM links
    UNION ALL
    SELECT site.source, state.*, 2 FROM links site JOIN links state ON state.source = site.target
    WHERE site.metaedge = 'DlA' AND state.metaedge IN ('AdG', 'AuG'))
SELECT disease_id, source, metaedge, target, min(hop) AS hop,
       s.name AS source_name, t.name AS target_name
FROM reached LEFT JOIN names s ON s.id = source LEFT JOIN names t ON t.id = target
WHERE disease_id IN (SELECT disease_id FROM disease_requests)
  AND disease_id IN (SELECT id FROM kinds WHERE kind = 'Disease')
GROUP BY ALL"""


def edge_endpoint_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each disease profile edge with all node rows matching its neighbour endpoint."""
    return match_neighbour_nodes(Tables(spark, data_dir).graph, profiles.DISEASE_FACETS)


EDGE_ENDPOINT_LOOKUP_SQL = """
SELECT source, metaedge, target, coalesce(matches, []) AS matches
FROM graph_edges
LEFT JOIN (SELECT id, list(struct_pack(name, kind) ORDER BY name NULLS FIRST, kind NULLS FIRST)
                      AS matches FROM graph_nodes GROUP BY id)
       ON id = if(metaedge IN ('CpD', 'CtD'), source, target)
WHERE metaedge IN ('CpD', 'CtD', 'DaG', 'DlA')"""


def compound_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each compound's profile: the diseases and genes it targets."""
    return profiles.compound_profiles(Tables(spark, data_dir).graph)


COMPOUND_PROFILE_SQL = f"""WITH {sql.STORED_GRAPH}
SELECT c.id AS compound_id, c.name AS compound_name,
       list_sort(list_distinct(list(if(metaedge = 'CtD', n.name, NULL)))) AS treats,
       list_sort(list_distinct(list(if(metaedge = 'CpD', n.name, NULL)))) AS palliates,
       list_sort(list_distinct(list(if(metaedge = 'CbG', n.name, NULL)))) AS binds,
       list_sort(list_distinct(list(if(metaedge = 'CuG', n.name, NULL)))) AS up_regulates,
       list_sort(list_distinct(list(if(metaedge = 'CdG', n.name, NULL)))) AS down_regulates
FROM kinds c LEFT JOIN links ON source = c.id LEFT JOIN nodes n ON n.id = target
WHERE c.kind = 'Compound' GROUP BY 1, 2"""


def gene_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each gene's neighbours by kind and flag disease genes that no compound targets."""
    return profiles.gene_summaries(Tables(spark, data_dir).graph)


GENE_SUMMARY_SQL = f"""WITH {sql.STORED_GRAPH}
SELECT id AS gene_id, name AS gene_name,
       count(DISTINCT source) FILTER (metaedge IN ('CbG', 'CdG', 'CuG')) AS compound_count,
       count(DISTINCT source) FILTER (metaedge = 'DaG') AS disease_count,
       count(DISTINCT source) FILTER (metaedge IN ('AdG', 'AuG')) AS anatomy_count,
       disease_count > 0 AND compound_count = 0 AS undrugged
FROM kinds LEFT JOIN links ON target = id WHERE kind = 'Gene' GROUP BY 1, 2"""
