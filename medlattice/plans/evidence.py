"""Similarity, enrichment and other evidence based on neighbourhood overlap."""

from pyspark.sql import DataFrame, SparkSession

from medlattice.analysis import evidence
from medlattice.plans import definitions as sql
from medlattice.sources.tables import Tables


def treatment_mechanisms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genes shared by the compound and disease of each known treatment."""
    return evidence.treatment_mechanisms(Tables(spark, data_dir).edges)


TREATMENT_MECHANISMS_SQL = f"""WITH {sql.STORED_GRAPH},
shared AS (
    SELECT c.source, d.source AS target, c.target AS gene, c.metaedge = 'CbG' AS bound
    FROM links c JOIN links d USING (target)
    WHERE c.metaedge IN ('CbG', 'CdG', 'CuG') AND d.metaedge = 'DaG')
SELECT source AS compound_id, target AS disease_id,
       list_sort(list_distinct(list(gene))) AS shared_genes, count(*) FILTER (bound) AS bound_count
FROM links LEFT JOIN shared USING (source, target) WHERE metaedge = 'CtD' GROUP BY ALL"""


def similar_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all compound pairs whose target gene sets have high Jaccard similarity."""
    return evidence.similar_compounds(Tables(spark, data_dir).edges)


SIMILAR_COMPOUNDS_SQL = f"""WITH {sql.STORED_GRAPH},
sets AS (
    SELECT DISTINCT source AS owner, target AS member
    FROM links WHERE metaedge IN ('CbG', 'CdG', 'CuG')), {sql.JACCARD}
SELECT a AS compound_a, b AS compound_b, shared AS shared_genes, similarity
FROM jaccard WHERE a < b AND similarity >= 0.5"""


def similar_disease_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each disease, suggest drugs that already treat diseases with similar gene sets."""
    return evidence.drugs_of_similar_diseases(Tables(spark, data_dir).edges)


SIMILAR_DISEASE_DRUGS_SQL = f"""WITH {sql.STORED_GRAPH},
sets AS (SELECT source AS owner, target AS member FROM links WHERE metaedge = 'DaG'), {sql.JACCARD}
SELECT a AS disease_id, t.source AS compound_id,
       count(*) AS supporting_diseases, max(similarity) AS best_similarity
FROM jaccard JOIN links t ON t.target = b AND t.metaedge = 'CtD'
WHERE similarity >= 0.25
  AND NOT EXISTS (FROM links k WHERE k.source = t.source AND k.metaedge = 'CtD' AND k.target = a)
GROUP BY ALL"""


def pathway_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a hypergeometric test for pathway enrichment on each disease's gene set."""
    return evidence.pathway_enrichment(Tables(spark, data_dir).edges)


PATHWAY_ENRICHMENT_SQL = f"""WITH {sql.STORED_GRAPH},
members AS (
    SELECT source AS gene, target AS pathway_id, count(*) OVER (PARTITION BY target) AS m
    FROM links WHERE metaedge = 'GmP'),
drawn AS (
    SELECT target AS gene, source AS disease_id, count(*) OVER (PARTITION BY source) AS d
    FROM links WHERE metaedge = 'DaG' AND target IN (SELECT gene FROM members)),
outcomes AS (
    SELECT *, (SELECT count(DISTINCT gene) FROM members) AS u,
           unnest(range(s, least(d, m) + 1)) AS k
    FROM (SELECT disease_id, pathway_id, count(*) AS s, d, m
          FROM drawn JOIN members USING (gene) GROUP BY ALL HAVING s >= 2)),
tails AS (
    SELECT disease_id, pathway_id, s AS shared_genes, d AS disease_genes, m AS pathway_genes,
           sum(exp(lgamma(m + 1) - lgamma(k + 1) - lgamma(m - k + 1)
                   + lgamma(u - m + 1) - lgamma(d - k + 1) - lgamma(u - m - d + k + 1)
                   - lgamma(u + 1) + lgamma(d + 1) + lgamma(u - d + 1))) AS p_value
    FROM outcomes GROUP BY ALL)
SELECT * REPLACE (if(p_value < 1e-300, 0, p_value) AS p_value) FROM tails"""


def pair_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paths by type for each trialled compound-disease pair."""
    tables = Tables(spark, data_dir)
    return evidence.path_counts(
        tables.edges, evidence.get_trial_pairs(tables.read("treatment_labels"))
    )


PAIR_PATH_COUNTS_SQL = f"""WITH {sql.STORED_GRAPH}, {sql.GENE_LINKS}, {sql.LABELLED_PAIRS},
by_gene AS (
    SELECT compound_id, disease_id, count(*) AS n, sum(1 / sqrt(binders * diseases)) AS weight
    FROM tried
    JOIN (SELECT *, count(*) OVER (PARTITION BY gene) AS binders FROM bound) USING (compound_id)
    JOIN (SELECT *, count(*) OVER (PARTITION BY gene) AS diseases FROM associated)
         USING (disease_id, gene)
    GROUP BY ALL),
by_interaction AS (
    SELECT t.*, count(*) AS n
    FROM tried t JOIN bound b USING (compound_id) JOIN gene_links ON id = b.gene
    JOIN associated a ON a.disease_id = t.disease_id AND a.gene = neighbour GROUP BY ALL),
by_analogue AS (
    SELECT compound_id, disease_id, count(DISTINCT other) AS n
    FROM tried
    JOIN (SELECT unnest([source, target]) AS compound_id, unnest([target, source]) AS other
          FROM links WHERE metaedge = 'CsC' AND source <> target) USING (compound_id)
    JOIN links ON source = other AND metaedge = 'CtD' AND target = disease_id GROUP BY ALL)
SELECT compound_id, disease_id, coalesce(g.n, 0) AS gene_paths,
       coalesce(weight, 0) AS weighted_gene_paths,
       coalesce(i.n, 0) AS interaction_paths, coalesce(a.n, 0) AS analogue_paths
FROM tried
LEFT JOIN by_gene g USING (compound_id, disease_id)
LEFT JOIN by_interaction i USING (compound_id, disease_id)
LEFT JOIN by_analogue a USING (compound_id, disease_id)"""


def target_side_effect_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules linking gene binding to side effects."""
    return evidence.side_effect_rules(Tables(spark, data_dir).edges)


TARGET_SIDE_EFFECT_RULES_SQL = f"""WITH {sql.STORED_GRAPH},
cases AS (
    SELECT source, b.target AS gene_id, e.target AS effect_id
    FROM links b JOIN links e USING (source) WHERE b.metaedge = 'CbG' AND e.metaedge = 'CcE')
SELECT gene_id, effect_id, support, support / binders AS confidence,
       confidence / (causers / (SELECT count(DISTINCT source) FROM cases)) AS lift
FROM (SELECT gene_id, effect_id, count(*) AS support FROM cases GROUP BY ALL)
JOIN (SELECT gene_id, count(DISTINCT source) AS binders FROM cases GROUP BY ALL) USING (gene_id)
JOIN (SELECT effect_id, count(DISTINCT source) AS causers FROM cases GROUP BY ALL) USING (effect_id)
WHERE support >= 3 AND confidence >= 0.5"""
