"""Parquet tables with atomic writes, and the graph store built on them.

Every write goes to a new ``commit=<name>`` directory and becomes visible only once its empty marker
file exists in ``_commits``. A job that fails midway therefore leaves the table unchanged, nothing
is renamed or deleted, and readers are isolated from writes. A table supports one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medlattice.graph import EDGE_COLUMNS, NODE_COLUMNS, Graph
from medlattice.operators.joins import sources_fit_broadcast
from medlattice.operators.nodes import resolve_endpoints
from medlattice.operators.parcels import range_partition
from medlattice.sources.filesystem import ManagedFolder, create_marker, list_names
from medlattice.sources.tables import EDGE_SCHEMA, NODE_SCHEMA
from medlattice.vocabulary import ACTS_ON_DISEASE, REGULATES

# A table is compacted into one commit when a read would have to apply more upserts than this.
MAX_LIVE_UPSERTS = 200

# Tiered compaction: this many consecutive appends in one tier merge into one commit in the next.
MERGED_APPENDS = 100

# Safe partition directory names: short, printable, and not ending in a space or a dot.
_FOLDER_NAME = r"\A[A-Za-z0-9][ -~]{0,59}(?<![ .])\z"


class _Commit(NamedTuple):
    name: str
    action: str
    tag: str


@dataclass(frozen=True)
class Table:
    """A Parquet table, optionally partitioned by one column and sorted by its keys.

    The files of each write are range-partitioned by ``lookup``, a SQL expression that defaults to
    the first key, so a point lookup can skip nearly all of them. Pass ``ranged`` when the input is
    already partitioned this way to avoid a shuffle.

    A ``tag`` makes a write idempotent, so a stream can safely replay a batch.
    In a keyed table, rows with ``is_removal`` set are tombstones and are filtered out on read.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    divided_by: str | None = None
    lookup: str | None = None

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def tags(self) -> list[str]:
        """Return the commit tags since the last overwrite, oldest first."""
        return [
            commit.tag
            for commit in _commits_since_overwrite(self._commits())
            if commit.tag
        ]

    def folders(self) -> list[str]:
        """Return the directories of the active commits."""
        return [self._folder(commit) for commit in _active_commits(self._commits())]

    @property
    def lookup_key(self) -> Column:
        """The leading sort expression of a keyed table."""
        return F.expr(self.lookup or self.keys[0])

    def read(
        self, with_removals: bool = False, only: Sequence[str] | None = None
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``only`` restricts the scan to the given files or directories. The result is correct for
        keys whose rows are all within those paths.
        """
        active = _active_commits(self._commits())
        paths = [self._folder(commit) for commit in active] if only is None else only
        rows = self.scan(paths)
        upsert_names = [
            commit.name for commit in active[1:] if commit.action == "upsert"
        ]
        upsert_paths = [
            path for path in paths if any(name in path for name in upsert_names)
        ]
        if upsert_paths:
            newer = self.scan(upsert_paths).alias("newer")
            same_key = [
                F.col(f"newer.{key}") == F.col(f"older.{key}") for key in self.keys
            ]
            is_newer = F.col("newer.commit") > F.col("older.commit")
            rows = rows.alias("older").join(newer, [*same_key, is_newer], "left_anti")
        rows = rows.select(*self._fields.names)
        if with_removals or not self.keys or "is_removal" not in self._fields.names:
            return rows
        return rows.filter(~F.col("is_removal").eqNullSafe(True)).drop("is_removal")

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Read all rows from the given files or directories, including superseded rows."""
        if not paths:
            empty_df = self.spark.range(1).drop("id").limit(0)
            return empty_df.select(*self._conform(empty_df))
        reader = self.spark.read.schema(f"{self.schema}, unfiled string, commit string")
        rows = reader.option("basePath", self.path).parquet(*paths)
        if not self.divided_by:
            return rows
        # Union two branches instead of using one expression, to preserve partition pruning.
        has_partition = F.isnotnull(self.divided_by)
        null_partition = rows.filter(~has_partition).withColumn(
            self.divided_by, F.col("unfiled")
        )
        return rows.filter(has_partition).unionByName(null_partition)

    def append(
        self,
        rows: DataFrame,
        tag: str = "",
        even_if_empty: bool = False,
        ranged: bool = False,
    ) -> int:
        """Append rows and return the count. Empty input is skipped unless ``even_if_empty``."""
        count = self._commit(rows, "append", tag, even_if_empty, ranged)
        self._merge_appends()
        return count

    def upsert(self, rows: DataFrame, tag: str = "") -> int:
        """Upsert rows, superseding all earlier rows with the same keys.

        Only the given rows are written, so the cost scales with the change, not the table size.
        """
        if not self.keys:
            raise ValueError("only a table with keys can take an upsert")
        count = self._commit(rows, "upsert", tag)
        if (
            sum(
                commit.action == "upsert" for commit in _active_commits(self._commits())
            )
            > MAX_LIVE_UPSERTS
        ):
            self.consolidate()
        return count

    def replace(self, rows: DataFrame, tag: str = "", ranged: bool = False) -> int:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self._commit(rows, "replace", tag, even_if_empty=True, ranged=ranged)

    def consolidate(self) -> None:
        """Compact the table into a single commit to make reads cheaper."""
        self.replace(self.read(with_removals=True))

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories for the owner's retention policy to delete."""
        active = {
            f"commit={commit.name}" for commit in _active_commits(self._commits())
        }
        written = [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith("commit=")
        ]
        return [f"{self.path}/{name}" for name in written if name not in active]

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _commits(self) -> list[_Commit]:
        markers = list_names(self.spark, f"{self.path}/_commits")
        return [_Commit(*marker.split("_", 2)) for marker in markers]

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/commit={commit.name}"

    def _merge_appends(self) -> None:
        """Compact appends in tiers, limiting directories with logarithmic write amplification."""
        action = "append"
        while True:
            tail = _active_commits(self._commits())[-MERGED_APPENDS:]
            if [commit.action.partition(".")[0] for commit in tail] != [
                action
            ] * MERGED_APPENDS:
                return
            action += "+"
            self._commit(
                self.scan(list(map(self._folder, tail))),
                f"{action}.{len(tail)}",
                "",
                True,
            )

    def _commit(
        self,
        rows: DataFrame,
        action: str,
        tag: str,
        even_if_empty: bool = False,
        ranged: bool = False,
    ) -> int:
        commits = self._commits()
        if tag and any(commit.tag == tag for commit in commits):
            return 0
        prefix = f"{len(commits):010d}-"
        folder = ManagedFolder(self.spark, self.path, f"commit={prefix}")
        count = self._write(rows, folder.path, ranged)
        if not count and not even_if_empty:
            folder.discard()
            return 0
        create_marker(
            self.spark, f"{self.path}/_commits/{prefix}{folder.token}_{action}_{tag}"
        )
        return count

    def _conform(self, rows: DataFrame) -> list[Column]:
        """Return columns cast to the table schema, with nulls for any missing from ``rows``."""
        input_columns = set(rows.columns)
        return [
            (F.col(field.name) if field.name in input_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in self._fields
        ]

    def _write(self, rows: DataFrame, folder: str, ranged: bool) -> int:
        rows = rows.select(*self._conform(rows))
        partition_cols = [self.divided_by] if self.divided_by else []
        if self.divided_by:
            # Empty or path-unsafe values go to the null partition and are preserved in the row.
            value = F.col(self.divided_by)
            is_safe = value.rlike(_FOLDER_NAME)
            partition_exprs = {
                self.divided_by: F.when(is_safe, value),
                "unfiled": F.when(~is_safe, value),
            }
            rows = rows.withColumns(partition_exprs)
        if self.keys:
            order = [
                *partition_cols,
                *(key for key in self.keys if key not in partition_cols),
            ]
            if self.lookup:
                # Project the key so it is evaluated once per row, not in every sort comparison.
                rows = rows.withColumn("_lookup", self.lookup_key)
                order.insert(len(partition_cols), "_lookup")
            if partition_cols and not ranged:
                rows = self._in_ranges(rows, order)
            rows = rows.sortWithinPartitions(*order).drop("_lookup")
        observation = Observation()
        observed = rows.observe(observation, F.count("*").alias("rows"))
        observed.write.partitionBy(*partition_cols).parquet(folder)
        return observation.get["rows"]

    def _in_ranges(self, rows: DataFrame, order: list[str]) -> DataFrame:
        if (
            sources_fit_broadcast(rows)
            or rows.select(self.lookup_key).dtypes[0][1] != "string"
        ):
            # Salt with a row hash so that a hot key can spread across several files.
            return rows.repartitionByRange(*order, F.hash(*rows.columns))
        # The tab separator sorts before every character allowed in a partition value.
        partition_value = F.coalesce(self.divided_by, F.lit(""))
        return range_partition(
            rows, F.concat_ws("\t", partition_value, self.lookup_key), order
        )


def _commits_since_overwrite(commits: list[_Commit]) -> list[_Commit]:
    """Return the latest overwrite and all subsequent commits."""
    overwrites = [
        index for index, commit in enumerate(commits) if commit.action == "replace"
    ]
    return commits[max(overwrites, default=0) :]


def _active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits to read. An action ending in ``.n`` supersedes the previous n commits."""
    active: list[_Commit] = []
    for commit in _commits_since_overwrite(commits):
        del active[len(active) - int(commit.action.partition(".")[2] or 0) :]
        active.append(commit)
    return active


# The endpoint by which disease queries look up an edge: they traverse drug edges in reverse.
_FOLLOWED_BACKWARDS = f"metaedge IN {(*ACTS_ON_DISEASE, *REGULATES)}"
_FOLLOWED_END = f"if({_FOLLOWED_BACKWARDS}, target, source)"

# Extra columns from the source record, and the latest change feed update applied to the row.
_PROVENANCE = (
    "extras array<string>, changed_at timestamp, update_id bigint, is_removal boolean"
)
_RESOLVED_ENDS = (
    "source_name string, source_kind string, target_name string, target_kind string"
)


class GraphStore:
    """A graph stored at a path or URI, with nodes partitioned by kind and edges by type.

    ``edges`` holds the raw edges as ingested. ``relationships`` is the validated alternative, in
    which both endpoints of every edge exist.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.nodes = Table(
            spark, f"{path}/nodes", f"{NODE_SCHEMA}, {_PROVENANCE}", ["id"], "kind"
        )
        self.edges = self._edge_table("edges", _PROVENANCE)
        self.relationships = self._edge_table("relationships", _RESOLVED_ENDS)

    def graph(self) -> Graph:
        """Return the graph of nodes and unvalidated edges."""
        return self._with_edges(self.edges)

    def checked_graph(self) -> Graph:
        """Return the graph of nodes and validated relationships."""
        return self._with_edges(self.relationships)

    def resolve(self, edges: DataFrame) -> DataFrame:
        """Resolve edges against the stored nodes into relationships for a ``ranged`` write."""
        return resolve_endpoints(edges, self.nodes.read(), F.expr(_FOLLOWED_BACKWARDS))

    def _edge_table(self, name: str, extra_schema: str) -> Table:
        path = f"{self.path}/{name}"
        schema = f"{EDGE_SCHEMA}, {extra_schema}"
        return Table(self.spark, path, schema, EDGE_COLUMNS, "metaedge", _FOLLOWED_END)

    def _with_edges(self, edges: Table) -> Graph:
        return Graph(
            self.nodes.read().select(*NODE_COLUMNS), edges.read().select(*EDGE_COLUMNS)
        )
