"""Intermediate results of the ranking, profile and drug repurposing queries.

Use these to debug an unexpected result by finding the step that added or dropped a row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.analysis import reports
from medlattice.analysis.profiles import DISEASE_FACETS, disease_profiles
from medlattice.analysis.regulation import Regulation
from medlattice.functions.arrays import comma_separated
from medlattice.operators.degrees import degree
from medlattice.operators.edges import (
    filter_complete_edges,
    select_endpoints,
    pairs,
    reverse_edges,
)
from medlattice.operators.neighbours import (
    facet_links,
    match_neighbour_nodes,
    neighbour_groups,
    neighbour_sets,
)
from medlattice.operators.nodes import (
    semi_join_on_kind,
    create_id_df,
    filter_nodes_by_kind,
    filter_by_ids,
    get_display_names,
    with_name,
)
from medlattice.operators.ranking import top_k
from medlattice.plans import definitions as sql
from medlattice.plans.profiles import EDGE_ENDPOINT_LOOKUP_SQL, PROFILE_TEXTS
from medlattice.sources.tables import Tables
from medlattice.vocabulary import (
    ACTS_ON_DISEASE,
    ACTS_ON_GENE,
    ANATOMY_REGULATES,
    ASSOCIATES,
    COMPOUND,
    DISEASE,
    TREATS,
)

_COMPLETE_EDGES = "FROM graph_edges WHERE source IS NOT NULL AND target IS NOT NULL"
_RANKINGS = f"WITH {sql.STORED_GRAPH}, {sql.RANKINGS}"
_PATHS = f"WITH {sql.STORED_GRAPH}, {sql.PATHS}"
_GROUPS = f"""WITH {sql.STORED_GRAPH}, {sql.PROFILES},
name_sets AS (
    SELECT id, metaedge, list(name ORDER BY name) AS names FROM profile_names GROUP BY ALL),
name_groups AS (
    SELECT id, coalesce(list(struct_pack(metaedge, names := s.names) ORDER BY metaedge)
                        FILTER (metaedge IS NOT NULL), []) AS groups
    FROM kinds LEFT JOIN name_sets s USING (id) WHERE kind = 'Disease' GROUP BY id)"""


def gene_action_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compound-to-gene edges with non-null endpoints."""
    return filter_complete_edges(Tables(spark, data_dir).edges, ACTS_ON_GENE)


GENE_ACTION_EDGES_SQL = f"{_COMPLETE_EDGES} AND metaedge IN ('CbG', 'CdG', 'CuG')"


def treatment_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compound-treats-disease edges with non-null endpoints."""
    return filter_complete_edges(Tables(spark, data_dir).edges, TREATS)


TREATMENT_EDGES_SQL = f"{_COMPLETE_EDGES} AND metaedge = 'CtD'"


def edges_of_listed_types(
    spark: SparkSession, data_dir: str, edge_types: tuple[str, ...] = ANATOMY_REGULATES
) -> DataFrame:
    """Filter edges by joining them to a DataFrame of the given edge types."""
    return filter_by_ids(
        Tables(spark, data_dir).edges, "metaedge", create_id_df(spark, edge_types)
    )


EDGES_OF_LISTED_TYPES_SQL = "FROM graph_edges WHERE metaedge IN ('AdG', 'AuG')"


def gene_action_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the endpoints of each compound-to-gene edge."""
    return select_endpoints(
        Tables(spark, data_dir).edges, ACTS_ON_GENE, "compound_id", "gene_id"
    )


GENE_ACTION_ENDS_SQL = (
    f"SELECT source AS compound_id, target AS gene_id {GENE_ACTION_EDGES_SQL}"
)


def compound_gene_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct compound-gene pairs linked by at least one edge."""
    return pairs(Tables(spark, data_dir).edges, ACTS_ON_GENE, "compound_id", "gene_id")


COMPOUND_GENE_PAIRS_SQL = f"SELECT DISTINCT * FROM ({GENE_ACTION_ENDS_SQL})"


def reversed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the source and target of every edge."""
    return reverse_edges(Tables(spark, data_dir).edges)


REVERSED_EDGES_SQL = (
    "SELECT e.target AS source, metaedge, e.source AS target FROM graph_edges e"
)


def genes_per_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genes per compound, omitting compounds with no genes."""
    return degree(Tables(spark, data_dir).edges, ACTS_ON_GENE).toDF(
        "compound_id", "gene_count"
    )


GENES_PER_COMPOUND_SQL = f"""{_RANKINGS}
SELECT compound_id, gene_count FROM compound_degrees WHERE gene_count > 0"""


DRUGS_PER_DISEASE_SQL = f"{_RANKINGS} FROM drug_counts"


def compound_counts_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the gene and disease counts per compound, leaving missing counts null."""
    edges = Tables(spark, data_dir).edges
    disease_counts = degree(edges, ACTS_ON_DISEASE).toDF("compound_id", "disease_count")
    return genes_per_compound(spark, data_dir).join(
        disease_counts, "compound_id", "full"
    )


COMPOUND_COUNTS_WITH_GAPS_SQL = f"""{_RANKINGS}
SELECT compound_id, nullif(gene_count, 0) AS gene_count, nullif(disease_count, 0) AS disease_count
FROM compound_degrees"""


DRUGS_PER_STORED_DISEASE_SQL = f"""{_RANKINGS}
SELECT id AS disease_id, name AS disease_name, coalesce(drug_count, 0) AS drug_count
FROM kinds LEFT JOIN drug_counts ON disease_id = id WHERE kind = 'Disease'"""


MOST_TREATED_DISEASES_SQL = (
    f"{DRUGS_PER_DISEASE_SQL} ORDER BY drug_count DESC, disease_id LIMIT 5"
)


def compound_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compound rows of the nodes table."""
    return filter_nodes_by_kind(Tables(spark, data_dir).nodes, COMPOUND)


COMPOUND_NODES_SQL = "FROM graph_nodes WHERE kind = 'Compound' AND id IS NOT NULL"


def compound_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compound names, deduplicated as they are in candidate lists."""
    return compound_nodes(spark, data_dir).select("name").distinct()


COMPOUND_NAMES_SQL = f"SELECT DISTINCT name {COMPOUND_NODES_SQL}"


def named_gene_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join gene counts to compound node rows, dropping counts with no matching node."""
    counts = genes_per_compound(spark, data_dir)
    names = compound_nodes(spark, data_dir)
    return with_name(counts, "compound_id", names, "compound_name", "inner")


NAMED_GENE_COUNTS_SQL = f"""
SELECT c.*, name AS compound_name
FROM ({GENES_PER_COMPOUND_SQL}) c JOIN ({COMPOUND_NODES_SQL}) ON id = compound_id"""


def requested_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the disease nodes for all requested ids, ignoring null or empty ids."""
    tables = Tables(spark, data_dir)
    requests = tables.read("disease_requests").filter(reports.has_disease_id())
    return filter_nodes_by_kind(tables.nodes, DISEASE, requests.select("disease_id"))


REQUESTED_DISEASES_SQL = """
FROM graph_nodes
WHERE kind = 'Disease' AND id <> '' AND id IN (SELECT disease_id FROM disease_requests)"""


def one_name_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id's display name: the first in sort order, or null if it has none."""
    return get_display_names(Tables(spark, data_dir).nodes)


ONE_NAME_PER_ID_SQL = f"WITH {sql.STORED_GRAPH} FROM names"


def disease_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disease ids and display names, using the profile column names."""
    return get_display_names(Tables(spark, data_dir).nodes, DISEASE).toDF(
        "disease_id", "disease_name"
    )


DISEASE_NAMES_SQL = f"""WITH {sql.STORED_GRAPH}
SELECT id AS disease_id, name AS disease_name FROM kinds WHERE kind = 'Disease'"""


def disease_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disease's report title, using a placeholder when the name is null."""
    return disease_names(spark, data_dir).select(
        "disease_id", reports.display_name().alias("title")
    )


DISEASE_TITLES_SQL = f"""
SELECT disease_id, coalesce(disease_name, 'Unknown') AS title FROM ({DISEASE_NAMES_SQL})"""


def disease_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct edges used by profiles, oriented from disease to neighbour."""
    graph = Tables(spark, data_dir).graph
    links = facet_links(graph.edges, DISEASE_FACETS)
    return semi_join_on_kind(links, "id", graph.nodes, DISEASE).distinct()


DISEASE_LINKS_SQL = f"""{_GROUPS}
FROM profile_links WHERE id IN (SELECT id FROM kinds WHERE kind = 'Disease')"""


def drug_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an array of matching drug node rows to each drug-to-disease edge."""
    drug_facets = [facet for facet in DISEASE_FACETS if facet.incoming]
    return match_neighbour_nodes(Tables(spark, data_dir).graph, drug_facets)


DRUG_MATCHES_SQL = f"FROM ({EDGE_ENDPOINT_LOOKUP_SQL}) WHERE metaedge IN ('CpD', 'CtD')"


def matched_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the drug matches into one row each, dropping edges with no match."""
    return (
        drug_matches(spark, data_dir)
        .withColumn("drug", F.explode("matches"))
        .drop("matches")
    )


MATCHED_DRUGS_SQL = f"""
SELECT source, metaedge, target, unnest(matches) AS drug FROM ({DRUG_MATCHES_SQL})"""


def matched_drug_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each matched drug struct into top-level columns, with the disease id first."""
    return matched_drugs(spark, data_dir).select(
        "target", "metaedge", "source", "drug.*"
    )


MATCHED_DRUG_FIELDS_SQL = f"""
SELECT target, metaedge, source, drug.name, drug.kind FROM ({MATCHED_DRUGS_SQL})"""


def names_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate neighbour names into one set per disease and edge type."""
    return neighbour_sets(Tables(spark, data_dir).graph, DISEASE, DISEASE_FACETS)


NAMES_BY_TYPE_SQL = f"{_GROUPS} FROM name_sets"


def gene_name_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of associated gene names per disease, omitting diseases with none."""
    return (
        names_by_type(spark, data_dir)
        .filter(F.col("metaedge") == ASSOCIATES)
        .drop("metaedge")
    )


GENE_NAME_SETS_SQL = (
    f"{_GROUPS} SELECT id, s.names FROM name_sets s WHERE metaedge = 'DaG'"
)


def name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each set of neighbour names as a comma-separated report line."""
    line = comma_separated("names").alias("line")
    return names_by_type(spark, data_dir).select("id", "metaedge", line)


NAME_LINES_SQL = f"""{_GROUPS}
SELECT id, metaedge, array_to_string(s.names, ', ') AS line FROM name_sets s"""


def name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the name sets in one array per disease, keeping diseases that have none."""
    return neighbour_groups(Tables(spark, data_dir).graph, DISEASE, DISEASE_FACETS)


NAME_GROUPS_SQL = f"{_GROUPS} FROM name_groups"


def treatment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each disease's ``groups`` array to the treatment group."""
    filtered_groups = F.filter("groups", lambda group: group["metaedge"] == TREATS)
    return name_groups(spark, data_dir).withColumn("groups", filtered_groups)


TREATMENT_GROUPS_SQL = f"""{_GROUPS}
SELECT id, list_filter(groups, lambda g: g.metaedge = 'CtD') AS groups FROM name_groups"""


def treatment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the drug names from each disease's treatment group, or null if it has none."""
    drugs = F.get("groups", 0)["names"].alias("drugs")
    return treatment_groups(spark, data_dir).select("id", drugs)


TREATMENT_NAMES_SQL = (
    f"SELECT id, groups[1].names AS drugs FROM ({TREATMENT_GROUPS_SQL})"
)


def filled_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge types that have at least one name in each disease's profile."""
    return name_groups(spark, data_dir).select(
        "id", F.col("groups.metaedge").alias("metaedges")
    )


FILLED_FACETS_SQL = f"""{_GROUPS}
SELECT id, [g.metaedge FOR g IN groups] AS metaedges FROM name_groups"""


def profile_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every disease profile as text, whether or not it was requested."""
    profiles = disease_profiles(Tables(spark, data_dir).graph)
    return profiles.select("disease_id", reports.profile_text().alias("text"))


PROFILE_TEXTS_SQL = f"{PROFILE_TEXTS} FROM profile_texts"


def countered_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genes that a compound and an affected anatomy regulate in opposite directions."""
    opposing_regulation = Regulation.of(Tables(spark, data_dir).graph).countered()
    return opposing_regulation.select("anatomy_id", "gene_id", "compound_id", "up")


COUNTERED_GENES_SQL = f"""{_PATHS}
SELECT DISTINCT anatomy_id, gene_id, compound_id, compound_edge = 'CuG' AS up
FROM paths WHERE opposing"""


def opposing_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paths through oppositely regulated genes for each disease-compound pair."""
    return Regulation.of(Tables(spark, data_dir).graph).path_counts()


OPPOSING_PATH_COUNTS_SQL = f"""{_PATHS}
SELECT disease_id, compound_id, count(*) AS paths FROM paths WHERE opposing GROUP BY ALL"""


def candidate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disease-compound id pairs with an opposing path, excluding known treatments."""
    return Regulation.of(Tables(spark, data_dir).graph).candidates()


CANDIDATE_IDS_SQL = f"{_PATHS} FROM candidates"
