"""Resumable checked loads from tab-separated files.

Each commit is tagged with the name of a journal entry written just before it. An entry is valid
only while its commit is, so a single commit marker commits the rows and the journal atomically.
Files are identified by URI and must not change once delivered.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.graph import EDGE_COLUMNS, NODE_COLUMNS
from medlattice.operators.joins import skew_join
from medlattice.operators.ranking import number_rows
from medlattice.scratch import Snapshot, materialize, scratch_path, scratch_scope
from medlattice.sources.archive import (
    archive_files,
    body_lines,
    rejoin_parts,
    whole_file_id,
)
from medlattice.sources.filesystem import ManagedFolder
from medlattice.sources.store import GraphStore, Table
from medlattice.sources.tsv import extract_required_fields, read_with_headers

log = logging.getLogger(__name__)

BATCH_RECORDS = 500
# Maximum records per commit, which bounds the work lost when a load is interrupted.
COMMIT_RECORDS = 500_000_000
_MIN_COMMITS = 3

_JOURNAL_TAG_PREFIX = "journal-"
_BATCH_KEY = ["file_id", "batch_no"]
_BATCH_SCHEMA = (
    "file_id string, batch_no bigint, first_line bigint, last_line bigint, "
    "record_count bigint, relationships bigint, dropped bigint"
)


def load_resumably(
    store: GraphStore,
    node_path: str,
    edge_path: str,
    batch_records: int = BATCH_RECORDS,
    commit_records: int = COMMIT_RECORDS,
    lines_per_part: int | None = None,
) -> int:
    """Load data not yet in the journal: node files first, then each edge file in batches.

    Returns the number of relationships created by this call. A commit contains whole batches, up
    to ``commit_records`` records and a third of the pending batches. The journal tracks line
    numbers, so multiline edge records are not supported. For files written by ``restore_files``,
    pass the same ``lines_per_part`` so that batch and line numbers continue across a file's parts.
    """
    with scratch_scope():
        _load_nodes(store, node_path)
        records = _read_pending_records(store, edge_path, batch_records, lines_per_part)
        batches = Snapshot(
            number_rows(
                records.select(*_BATCH_KEY).distinct(), [], _BATCH_KEY, "number"
            )
        )
        batches_per_commit = max(
            min(commit_records // batch_records, -(-batches.count // _MIN_COMMITS)), 1
        )
        commit_assignments = batches.rows.select(
            *_BATCH_KEY, F.ceil(F.col("number") / batches_per_commit).alias("turn")
        )
        # Partition the staged data by commit so that each commit reads only its own records.
        staging_path = scratch_path(store.spark, "unloaded-edges")
        skew_join(records, commit_assignments, _BATCH_KEY).write.partitionBy(
            "turn"
        ).parquet(staging_path)
    created_count = 0
    for commit_index in range(-(-batches.count // batches_per_commit)):
        staged_records = store.spark.read.schema(records.schema).parquet(
            f"{staging_path}/turn={commit_index + 1}"
        )
        created_count += _load_batches(store, staged_records)
        log.info("%d relationships created so far", created_count)
    return created_count


def read_journal(store: GraphStore) -> DataFrame:
    """Return each committed batch's line range and its record, relationship and dropped counts."""
    return _read_journal_entries(store.relationships, _BATCH_SCHEMA)


def _load_nodes(store: GraphStore, path: str) -> None:
    records = read_with_headers(store.spark, path, NODE_COLUMNS).records.drop("extras")
    pending = Snapshot(
        skew_join(
            records,
            _read_journal_entries(store.nodes, "file_id string"),
            "file_id",
            "left_anti",
        )
    )
    if pending.count:
        _append_with_journal_entry(
            store.nodes, pending.rows, pending.rows.select("file_id").distinct()
        )


def _read_pending_records(
    store: GraphStore, path: str, batch_records: int, lines_per_part: int | None
) -> DataFrame:
    lines = archive_files(store.spark, path)
    committed_batches = read_journal(store)
    if lines_per_part:
        lines = rejoin_parts(lines, lines_per_part)
        # A journal started on unsplit files identifies each file by its single part file.
        committed_batches = committed_batches.withColumn("file_id", whole_file_id())
    non_empty_lines = body_lines(lines, EDGE_COLUMNS).filter("line_text != ''")
    records = non_empty_lines.select(
        "file_id", "line_no", *extract_required_fields(EDGE_COLUMNS)
    )
    numbered = number_rows(records, ["file_id"], ["line_no"], "batch_no")
    batched = numbered.withColumn("batch_no", F.ceil(F.col("batch_no") / batch_records))
    return materialize(skew_join(batched, committed_batches, _BATCH_KEY, "left_anti"))


def _load_batches(store: GraphStore, records: DataFrame) -> int:
    with scratch_scope():
        relationships = materialize(store.resolve(records.drop("line_no")))
        input_stats = records.groupBy(*_BATCH_KEY).agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.count("*").alias("record_count"),
        )
        output_stats = relationships.groupBy(*_BATCH_KEY).agg(
            F.count("*").alias("relationships"), F.count_if("is_marked").alias("used")
        )
        entry = input_stats.join(output_stats, _BATCH_KEY, "left").fillna(0)
        entry = entry.withColumn("dropped", entry.record_count - entry.used).drop(
            "used"
        )
        return _append_with_journal_entry(store.relationships, relationships, entry)


def _append_with_journal_entry(table: Table, df: DataFrame, entry: DataFrame) -> int:
    folder = ManagedFolder(table.spark, f"{table.path}-journal", _JOURNAL_TAG_PREFIX)
    entry.write.parquet(folder.path)
    return table.append(df, tag=_JOURNAL_TAG_PREFIX + folder.token, even_if_empty=True)


def _read_journal_entries(table: Table, schema: str) -> DataFrame:
    entry_paths = [
        f"{table.path}-journal/{tag}"
        for tag in table.tags()
        if tag.startswith(_JOURNAL_TAG_PREFIX)
    ]
    return table.spark.read.schema(schema).parquet(*entry_paths)
