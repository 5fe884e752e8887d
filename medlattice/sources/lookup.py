"""Point lookups in a large store, using a min/max key index for file skipping."""

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.operators.joins import spread
from medlattice.operators.nodes import filter_by_ids
from medlattice.scratch import materialize
from medlattice.sources.filesystem import total_bytes
from medlattice.sources.store import GraphStore, Table
from medlattice.sources.versions import Versions

_RANGES_SCHEMA = "file string, division string, low string, high string"


def index_store(store: GraphStore) -> None:
    """Index the min and max key of each file written since the last call."""
    for table in (store.nodes, store.edges, store.relationships):
        for folder in table.folders():
            index = _get_index_versions(table, folder)
            if index.latest():
                continue
            keys = table.scan([folder]).select(
                F.input_file_name().alias("file"),
                F.col(table.divided_by).alias("division"),
                table.lookup_key.alias("key"),
            )
            ranges = (
                _compute_key_ranges(keys)
                .groupBy("file", "division")
                .agg(F.min("low"), F.max("high"))
            )
            with index.publishing() as output_path:
                ranges.toDF("file", "division", "low", "high").write.parquet(
                    output_path
                )


def _compute_key_ranges(keys: DataFrame) -> DataFrame:
    """Compute min/max keys per file in each Arrow batch; for strings, Spark would sort all rows."""

    def aggregate_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(["file", "division"], use_threads=False)
            ranges = groups.aggregate([("key", "min"), ("key", "max")])
            yield from ranges.rename_columns(
                {"key_min": "low", "key_max": "high"}
            ).to_batches()

    return keys.mapInArrow(aggregate_batches, _RANGES_SCHEMA)


def _get_index_versions(table: Table, folder: str) -> Versions:
    return Versions(table.spark, f"{table.path}-index/{folder.rpartition('=')[2]}")


class IndexedLookup:
    """Looks up rows by a table's lookup key and records the scanned paths in ``opened``.

    Folders not yet indexed by ``index_store`` are scanned in full. The index (one row per file) is
    joined with the ids, so only matching file paths are collected, regardless of the number of ids.
    """

    def __init__(self, table: Table):
        self._table = table
        indexes = {
            folder: _get_index_versions(table, folder).latest()
            for folder in table.folders()
        }
        self._unindexed = {folder for folder, index in indexes.items() if not index}
        ranges = table.spark.read.schema(_RANGES_SCHEMA).parquet(
            *filter(None, indexes.values())
        )
        self._ranges = ranges.filter(F.isnotnull("low"))
        self.opened: set[str] = set()

    def find(self, ids: DataFrame, partitions: Sequence[str] = ()) -> DataFrame:
        """Return the rows whose lookup key is in ``ids``, optionally limited to ``partitions``."""
        table = self._table
        ranges = self._ranges
        if partitions:
            ranges = ranges.filter(F.col("division").isin(*partitions))
        keys = spread(ids.toDF("key").distinct())
        matches = keys.join(
            F.broadcast(ranges), F.col("key").between(F.col("low"), F.col("high"))
        )
        matched_files = matches.select("file").distinct().collect()
        paths = self._unindexed | {unquote(row.file) for row in matched_files}
        self.opened |= paths
        df = table.read(only=sorted(paths)).withColumn("key", table.lookup_key)
        if partitions:
            df = df.filter(F.col(table.divided_by).isin(*partitions))
        return materialize(filter_by_ids(df, "key", ids).drop("key"))

    def bytes_opened(self) -> int:
        """Return the total size in bytes of the files opened by lookups so far."""
        return sum(total_bytes(self._table.spark, path) for path in self.opened)

    def bytes_stored(self) -> int:
        """Return the total size of the table in bytes."""
        return sum(
            total_bytes(self._table.spark, path) for path in self._table.folders()
        )
