"""Audited loads that record in the store how many rows were read, added and dropped."""

from typing import NamedTuple

from pyspark.sql import Observation
from pyspark.sql import functions as F

from medlattice.graph import EDGE_COLUMNS, Graph
from medlattice.operators.edges import filter_complete_edges
from medlattice.scratch import Snapshot, scratch_scope
from medlattice.sources.results import records_to_df
from medlattice.sources.store import GraphStore, Table

_AUDIT_SCHEMA = (
    "load_no int, collection string, "
    "rows_read bigint, rows_added bigint, rows_dropped bigint, rows_total bigint"
)


class LoadAuditRecord(NamedTuple):
    """Row counts for one load into one table. An input row that added nothing counts as dropped."""

    load_no: int
    collection: str
    rows_read: int
    rows_added: int
    rows_dropped: int
    rows_total: int


def get_audit_table(store: GraphStore) -> Table:
    """Return the append-only table of audit records for all loads."""
    return Table(store.spark, f"{store.path}/receipts", _AUDIT_SCHEMA)


def load_with_audit(store: GraphStore, graph: Graph) -> list[LoadAuditRecord]:
    """Append all nodes and edges to the store and write an audit record for each table.

    Edges also become relationships if both endpoints exist once the nodes have been appended.
    Edges dropped by an earlier load are not retried.
    """
    audit_table = get_audit_table(store)
    (last_load_no,) = audit_table.read().agg(F.max("load_no")).first()
    with scratch_scope():
        node_count = store.nodes.append(graph.nodes)
        edges = Snapshot(graph.edges)
        resolved = store.resolve(
            filter_complete_edges(edges.rows).select(*EDGE_COLUMNS)
        )
        observation = Observation()
        resolved = resolved.observe(observation, F.count_if("is_marked").alias("edges"))
        created = store.relationships.append(resolved, ranged=True)
        counts = {
            "nodes": (store.nodes, node_count, node_count, node_count),
            "edges": (
                store.edges,
                edges.count,
                store.edges.append(edges.rows),
                edges.count,
            ),
            "relationships": (
                store.relationships,
                edges.count,
                created,
                observation.get["edges"],
            ),
        }
    audit_records = [
        LoadAuditRecord(
            (last_load_no or 0) + 1,
            name,
            read,
            added,
            read - used,
            table.read().count(),
        )
        for name, (table, read, added, used) in counts.items()
    ]
    audit_table.append(
        records_to_df(store.spark, [record._asdict() for record in audit_records])
    )
    return audit_records
