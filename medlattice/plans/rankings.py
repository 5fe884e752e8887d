"""Node degrees, degree rankings and degree distributions."""

from pyspark.sql import DataFrame, SparkSession

from medlattice.analysis import rankings
from medlattice.operators import degrees, sketches
from medlattice.plans import definitions as sql
from medlattice.sources.tables import Tables

_RANKINGS = f"WITH {sql.STORED_GRAPH}, {sql.RANKINGS}"

_DEGREES = f"""WITH {sql.STORED_GRAPH},
degrees AS (
    SELECT metaedge, 'out' AS direction, source AS id, count(*) AS degree FROM links GROUP BY ALL
    UNION ALL
    SELECT metaedge, 'in', target, count(*) FROM links GROUP BY ALL)"""


def compound_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the genes and diseases that each compound acts on."""
    return rankings.compound_degrees(Tables(spark, data_dir).edges)


COMPOUND_DEGREES_SQL = f"{_RANKINGS} FROM compound_degrees"


def compound_degree_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five compounds by gene count, with their disease counts."""
    return rankings.top_compounds(Tables(spark, data_dir).edges)


COMPOUND_DEGREE_TOPK_SQL = f"{_RANKINGS} FROM top_compounds"


def disease_drug_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent per-disease drug counts."""
    return rankings.commonest_drug_counts(Tables(spark, data_dir).edges)


DISEASE_DRUG_HISTOGRAM_SQL = f"{_RANKINGS} FROM top_counts"


def top_compound_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of the top five compounds by gene count."""
    return rankings.top_compound_names(Tables(spark, data_dir).graph)


TOP_COMPOUND_NAMES_SQL = f"{_RANKINGS} FROM top_names"


def typed_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree and in-degree per node id and edge type."""
    return degrees.typed_degrees(Tables(spark, data_dir).edges)


TYPED_DEGREES_SQL = f"""{_DEGREES}
SELECT id, metaedge, coalesce(max(degree) FILTER (direction = 'out'), 0) AS out_degree,
       coalesce(max(degree) FILTER (direction = 'in'), 0) AS in_degree
FROM degrees GROUP BY id, metaedge"""


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full degree distribution per edge type and direction."""
    return degrees.degree_distribution(Tables(spark, data_dir).edges)


DEGREE_HISTOGRAM_SQL = f"""{_DEGREES}
SELECT metaedge, direction, degree, count(*) AS node_count, share_at_least
FROM (SELECT *, cume_dist() OVER (PARTITION BY metaedge, direction ORDER BY degree DESC)
                AS share_at_least FROM degrees)
GROUP BY ALL"""


def top_hubs_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five nodes by degree per edge type and direction, with rank and name."""
    return degrees.top_hubs(Tables(spark, data_dir).graph)


TOP_HUBS_PER_TYPE_SQL = f"""{_DEGREES}
SELECT metaedge, direction,
       row_number() OVER (PARTITION BY metaedge, direction ORDER BY degree DESC, id)::INT AS place,
       id, name, degree
FROM degrees LEFT JOIN names USING (id) QUALIFY place <= 5"""


def approx_type_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct source, target and pair counts per edge type in a single scan."""
    return sketches.type_cardinalities(Tables(spark, data_dir).edges)


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the skew of each edge type using approximate degree percentiles."""
    return sketches.degree_quantiles(Tables(spark, data_dir).edges)
