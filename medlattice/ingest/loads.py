"""Load input files into a graph store and optionally publish analysis results.

Loads append unless ``overwrite`` is set, so rerunning one duplicates its rows. Files whose header
lacks a required column are rejected and counted; the remaining files are still loaded.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from medlattice.analysis.profiles import disease_profiles
from medlattice.analysis.repurposing import candidate_names
from medlattice.graph import EDGE_COLUMNS, NODE_COLUMNS
from medlattice.sources.results import publish
from medlattice.sources.store import GraphStore, Table
from medlattice.sources.tsv import read_with_headers

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of the nodes and edges (or relationships) written and files rejected by a load."""

    nodes: int
    edges: int
    refused_files: int


def _write_rows(
    table: Table, df: DataFrame, overwrite: bool, ranged: bool = False
) -> int:
    count = (table.replace if overwrite else table.append)(df, ranged=ranged)
    log.info("stored %d rows in %s", count, table.path)
    return count


def load_unchecked(
    store: GraphStore,
    node_path: str,
    edge_path: str,
    overwrite: bool = False,
    multiline: bool = False,
) -> LoadReport:
    """Store every record with all its columns, keeping duplicates, nulls and dangling edges."""
    nodes = read_with_headers(store.spark, node_path, NODE_COLUMNS, multiline)
    edges = read_with_headers(store.spark, edge_path, EDGE_COLUMNS, multiline)
    return LoadReport(
        nodes=_write_rows(store.nodes, nodes.records, overwrite),
        edges=_write_rows(store.edges, edges.records, overwrite),
        refused_files=nodes.refused_count + edges.refused_count,
    )


def load_checked(
    store: GraphStore,
    node_path: str,
    edge_path: str,
    overwrite: bool = False,
    multiline: bool = False,
) -> LoadReport:
    """Store nodes by kind, then store edges as relationships if both endpoints exist."""
    nodes = read_with_headers(store.spark, node_path, NODE_COLUMNS, multiline)
    edges = read_with_headers(store.spark, edge_path, EDGE_COLUMNS, multiline)
    node_count = _write_rows(
        store.nodes, nodes.records.select(*NODE_COLUMNS), overwrite
    )
    relationships = store.resolve(edges.records.select(*EDGE_COLUMNS))
    return LoadReport(
        nodes=node_count,
        edges=_write_rows(store.relationships, relationships, overwrite, ranged=True),
        refused_files=nodes.refused_count + edges.refused_count,
    )


def load_and_profile(
    store: GraphStore,
    node_path: str,
    edge_path: str,
    output_path: str,
    overwrite: bool = False,
    multiline: bool = False,
) -> tuple[DataFrame, LoadReport]:
    """Load files unchecked, then publish the profile of every disease in the store.

    Returns the profiles and the load report.
    """
    load_report = load_unchecked(store, node_path, edge_path, overwrite, multiline)
    return publish(disease_profiles(store.graph()), output_path), load_report


def load_and_repurpose(
    store: GraphStore,
    node_path: str,
    edge_path: str,
    output_path: str,
    overwrite: bool = False,
    multiline: bool = False,
) -> tuple[DataFrame, LoadReport]:
    """Load files into the checked graph, then publish the candidates of every disease in it.

    Returns the candidates and the load report.
    """
    load_report = load_checked(store, node_path, edge_path, overwrite, multiline)
    return publish(candidate_names(store.checked_graph()), output_path), load_report
