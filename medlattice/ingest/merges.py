"""Incremental updates to a graph store. Each merge is a single commit and is idempotent."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.graph import EDGE_COLUMNS, union_nodes_and_edges
from medlattice.operators.changes import latest_updates, version
from medlattice.operators.edges import filter_complete_edges, is_complete
from medlattice.operators.joins import skew_join
from medlattice.scratch import Snapshot, materialize
from medlattice.sources.store import GraphStore, Table
from medlattice.sources.tsv import read_with_headers

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Number of keys inserted, replaced and removed by a change feed."""

    inserted: int
    replaced: int
    removed: int


def merge_feed(table: Table, updates: DataFrame) -> MergeReport:
    """Apply upserts and deletes to a store's node or edge table.

    The latest update for each key replaces all stored rows for that key. The table retains its
    version, using tombstones for deletes, so late-arriving older updates and replayed feeds have
    no effect. Updates with a null key column are skipped (see ``apply_feed``).
    """
    keys = list(table.keys)
    latest = materialize(latest_updates(updates, keys))
    stored = (
        skew_join(
            table.read(with_removals=True), latest.select(*keys), keys, "left_semi"
        )
        .groupBy(*keys)
        .agg(
            F.max(version()).alias("stored_version"),
            F.bool_or(~F.col("is_removal").eqNullSafe(True)).alias("present"),
        )
    )
    # Bulk-loaded rows have an all-null version, which sorts before the version of any update.
    is_newer = F.isnull("stored_version") | (version() > F.col("stored_version"))
    is_removal = F.col("is_removal")
    is_present = F.col("present").eqNullSafe(True)
    changes = Snapshot(
        latest.join(stored, keys, "left").filter(is_newer).drop("stored_version"),
        inserted=F.count_if(~is_removal & ~is_present),
        replaced=F.count_if(~is_removal & is_present),
        removed=F.count_if(is_removal & is_present),
    )
    table.upsert(changes.rows)
    changes.discard()
    report = MergeReport(
        *(changes.metrics[name] for name in ("inserted", "replaced", "removed"))
    )
    log.info("merged a feed into %s: %s", table.path, report)
    return report


def apply_feed(table: Table, updates: DataFrame, quarantine_path: str) -> MergeReport:
    """Quarantine updates with a null key column, then merge the change feed."""
    has_null_key = F.greatest(F.lit(False), *(F.isnull(key) for key in table.keys))
    quarantine_rows(updates.filter(has_null_key), quarantine_path)
    return merge_feed(table, updates)


def quarantine_rows(df: DataFrame, path: str) -> Table:
    """Append invalid rows to the quarantine table at ``path``, skipping duplicates."""
    table = Table(df.sparkSession, path, df.schema.toNullable().toDDL())
    table.append(df.subtract(table.read()))
    return table


def merge_edge_files(
    store: GraphStore, edge_path: str, quarantine_path: str
) -> DataFrame:
    """Insert distinct incoming edges that are not yet stored, and quarantine incomplete records.

    Returns every complete edge in the merged table with its row count (``copies``) and ``status``:
    'inserted', 'confirmed' (incoming and already stored) or 'stored_only'. This comparison is lazy;
    the merge itself only considers stored edges that match an incoming edge.
    """
    records = read_with_headers(store.spark, edge_path, EDGE_COLUMNS).records
    distinct_edges = materialize(records.select(*EDGE_COLUMNS).distinct())
    quarantine_rows(distinct_edges.filter(~is_complete()), quarantine_path)
    incoming = filter_complete_edges(distinct_edges)
    existing = filter_complete_edges(store.graph().edges)
    confirmed = skew_join(existing, incoming, EDGE_COLUMNS, "left_semi").distinct()
    inserted_count = store.edges.append(
        incoming.join(confirmed, list(EDGE_COLUMNS), "left_anti")
    )
    log.info("inserted %d delivered edges into %s", inserted_count, store.edges.path)

    combined = existing.withColumn("stored", F.lit(True)).unionByName(
        incoming.withColumn("stored", F.lit(False))
    )
    stored_count = F.count_if("stored")
    status = F.when(stored_count == 0, "inserted").when(
        stored_count < F.count("*"), "confirmed"
    )
    return combined.groupBy(*EDGE_COLUMNS).agg(
        status.otherwise("stored_only").alias("status"),
        F.greatest(stored_count, F.lit(1)).alias("copies"),
    )


def deduplicate_table(table: Table) -> DataFrame:
    """Remove exact duplicates in place and return the rows with original counts in ``copies``."""
    df = table.read(with_removals=True)
    deduplicated = materialize(
        df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    )
    table.replace(deduplicated)
    if "is_removal" not in deduplicated.columns:
        return deduplicated
    return deduplicated.filter(~F.col("is_removal").eqNullSafe(True))


def compact_store(store: GraphStore) -> DataFrame:
    """Remove duplicates left by repeated loads, whether or not those loads were validated.

    Returns the rows of all tables with their original counts in ``copies``.
    """
    tables = {
        "nodes": store.nodes,
        "edges": store.edges,
        "relationships": store.relationships,
    }
    compacted = union_nodes_and_edges(store.nodes.read(), store.edges.read()).limit(0)
    compacted = compacted.withColumn("copies", F.lit(0).cast("long"))
    for name, table in tables.items():
        if table.exists():
            deduplicated = deduplicate_table(table).withColumn(
                "collection", F.lit(name)
            )
            compacted = compacted.unionByName(deduplicated, allowMissingColumns=True)
    return compacted
