"""Suggest corrections for values that fail exact matching but have a clear intended match.

All results are suggestions for a curator to review. Every other job uses exact matching.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.analysis.quality import check_edges, failing_edges
from medlattice.analysis.reports import has_disease_id
from medlattice.functions.arrays import sorted_list
from medlattice.graph import EDGE_COLUMNS, NODE_COLUMNS, Graph
from medlattice.operators.edges import filter_complete_edges, reverse_edges
from medlattice.operators.joins import skew_join
from medlattice.operators.nodes import filter_nodes_by_kind
from medlattice.scratch import materialize
from medlattice.vocabulary import DISEASE


def _loose(column: str) -> Column:
    return F.lower(F.trim(column))


def correct_spelling(df: DataFrame, column: str, valid_values: DataFrame) -> DataFrame:
    """Replace ``column`` with its match in the single-column DataFrame ``valid_values``.

    Use the exact match if there is one, otherwise the unique match ignoring case and surrounding
    spaces. Unmatched or ambiguous values become null.
    """
    values = valid_values.toDF("value").dropna().distinct()
    unambiguous = (
        values.groupBy(_loose("value").alias("_loose"))
        .agg(F.min("value").alias("_sole"), F.count("*").alias("choices"))
        .filter(F.col("choices") == 1)
    )
    exact = values.select("value", "value").toDF(column, "_exact")
    matched = skew_join(df, exact, column, "left")
    matched = skew_join(
        matched.withColumn("_loose", _loose(column)), unambiguous, "_loose", "left"
    )
    return matched.withColumn(column, F.coalesce("_exact", "_sole")).select(*df.columns)


def suggest_edge_repairs(graph: Graph, edge_types: DataFrame) -> DataFrame:
    """Find invalid edges that pass validation after spelling correction and, if needed, reversal.

    Returns each with its number of ``edge_rows``, the suggested ``new_source``, ``new_metaedge``
    and ``new_target``, and an ``is_reversed`` flag.
    """
    invalid_edges = materialize(failing_edges(graph, edge_types))
    suggestions = invalid_edges.select(F.struct("*").alias("original"), *EDGE_COLUMNS)
    ids = graph.nodes.select("id")
    types = edge_types.select("metaedge")
    for column, valid_values in zip(EDGE_COLUMNS, (ids, types, ids), strict=True):
        suggestions = correct_spelling(suggestions, column, valid_values)
    suggestions = materialize(filter_complete_edges(suggestions))
    bidirectional_edges = suggestions.withColumn(
        "is_reversed", F.lit(False)
    ).unionByName(reverse_edges(suggestions).withColumn("is_reversed", F.lit(True)))
    repair = F.struct(
        *(F.col(c).alias(f"new_{c}") for c in EDGE_COLUMNS), "is_reversed"
    )
    return (
        check_edges(Graph(graph.nodes, bidirectional_edges), edge_types)
        .filter(F.isnull("reason"))
        .groupBy("original")
        .agg(F.min_by(repair, "is_reversed").alias("repair"))
        .select("original.*", "repair.*")
    )


def find_unmatched_requests(nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return requested ids matching no disease, with a ``requests`` count and ``suggested_id``."""
    diseases = filter_nodes_by_kind(nodes, DISEASE).select("id")
    request_counts = (
        requests.filter(has_disease_id())
        .groupBy("disease_id")
        .agg(F.count_distinct("request_id").alias("requests"))
        .withColumn("suggested_id", F.col("disease_id"))
    )
    suggestions = correct_spelling(request_counts, "suggested_id", diseases)
    return suggestions.filter(~F.col("suggested_id").eqNullSafe(F.col("disease_id")))


def find_name_variants(nodes: DataFrame) -> DataFrame:
    """Find names within a node kind that differ only in case, whitespace or Unicode form.

    Profiles list each of these ``spellings`` separately, so they look like duplicates.
    """
    name_counts = nodes.select(*NODE_COLUMNS).dropna().groupBy("kind", "name").count()
    normalized_name = F.collate(
        F.trim(F.regexp_replace("name", r"\s+", " ")), "UNICODE_CI"
    )
    return (
        name_counts.groupBy("kind", normalized_name)
        .agg(sorted_list("name").alias("spellings"), F.sum("count").alias("node_rows"))
        .filter(F.size("spellings") > 1)
        .select("kind", "spellings", "node_rows")
    )
