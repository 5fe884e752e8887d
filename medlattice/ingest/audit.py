"""File-level and line-level data quality checks for archived input files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.functions.tsv import field_at, split_plain
from medlattice.graph import EDGE_COLUMNS, NODE_COLUMNS, union_nodes_and_edges
from medlattice.operators.joins import skew_join
from medlattice.sources.archive import archived_records, body_lines
from medlattice.sources.tsv import extract_required_fields


def load_counts(node_lines: DataFrame, edge_lines: DataFrame) -> DataFrame:
    """Count lines and records per file, plus what a checked load would create and drop for edges.

    Relationships are counted by multiplying the node row counts of both endpoints, without
    materializing them.
    """
    nodes = archived_records(node_lines, NODE_COLUMNS)
    id_counts = nodes.groupBy("id").count()
    edges = archived_records(edge_lines, EDGE_COLUMNS)
    for endpoint in ("source", "target"):
        edges = skew_join(
            edges, id_counts.toDF(endpoint, f"{endpoint}_copies"), endpoint, "left"
        )
    relationship_count = F.when(
        F.isnotnull("metaedge"), F.col("source_copies") * F.col("target_copies")
    )
    record_count = F.count("*").alias("record_count")
    edge_counts = edges.groupBy("file_id").agg(
        record_count,
        F.sum(relationship_count).alias("relationships"),
        F.count_if(F.isnull(relationship_count)).alias("dropped"),
    )

    def summarize_files(lines: DataFrame, counts: DataFrame) -> DataFrame:
        line_counts = lines.groupBy("file_id").agg(F.count("*").alias("line_count"))
        return line_counts.join(counts, "file_id", "left").fillna(0)

    node_file_counts = summarize_files(
        node_lines, nodes.groupBy("file_id").agg(record_count)
    )
    return union_nodes_and_edges(
        node_file_counts, summarize_files(edge_lines, edge_counts)
    )


def flagged_lines(node_lines: DataFrame, edge_lines: DataFrame) -> DataFrame:
    """Return malformed or ambiguous lines verbatim, with file id, line number and ``problems``.

    Empty lines are flagged only as 'blank'. Other lines can have fewer or more fields than the
    header ('short', 'long'), have an 'empty_field' in a required column, or parse differently by
    position than by header ('readers_differ').
    """
    return union_nodes_and_edges(
        _flag_invalid_lines(node_lines, NODE_COLUMNS),
        _flag_invalid_lines(edge_lines, EDGE_COLUMNS),
    )


def _flag_invalid_lines(lines: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    data_lines = body_lines(lines, required_columns).withColumn(
        "pieces", split_plain(F.col("line_text"))
    )
    raw_values = F.array(
        *(F.get("fields", F.col(f"{column}_at")) for column in required_columns)
    )
    positional_values = F.array(
        *(field_at(F.col("pieces"), i) for i in range(len(required_columns)))
    )
    checks = {
        "short": F.size("fields") < F.size("header"),
        "long": F.size("fields") > F.size("header"),
        "empty_field": F.array_contains(raw_values, ""),
        "readers_differ": F.array(*extract_required_fields(required_columns))
        != positional_values,
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    problems = F.when(F.col("line_text") == "", F.lit(["blank"])).otherwise(
        failed_checks
    )
    # Drop valid lines with explode: a filter would be pushed below the split and re-evaluate it.
    non_empty_problems = F.explode(
        F.array_remove(F.array(problems), F.array().cast("array<string>"))
    )
    return data_lines.select(
        "file_id", "line_no", non_empty_problems.alias("problems"), "line_text"
    )
