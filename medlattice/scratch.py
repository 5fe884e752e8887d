"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Writing an intermediate result as Parquet cuts its lineage, survives the loss of any executor, and
tells the planner its true size, so later joins are chosen on facts instead of estimates.
"""

import functools
import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from medlattice.session import changed_settings
from medlattice.sources.filesystem import ManagedFolder

log = logging.getLogger(__name__)

# Shuffle files are not needed once a result is written, but by default they stay on disk until
# garbage collection triggers Spark's cleanup.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[list["Snapshot"] | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    path = ManagedFolder(spark, _scratch_root(spark), f"{label}-").path
    log.info("%s: %s", label, path)
    return path


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="medlattice-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/medlattice-{sc.applicationId}"


class Snapshot:
    """A DataFrame computed once and written to scratch storage.

    The ``rows`` attribute reads the written data, using ``read_session`` if given. ``count`` and
    any aggregates passed by keyword (available by name in ``metrics``) are observed during the
    write, so they need no extra scan.
    """

    def __init__(
        self,
        rows: DataFrame,
        read_session: SparkSession | None = None,
        /,
        **metrics: Column,
    ):
        spark = rows.sparkSession
        self._folder = ManagedFolder(spark, _scratch_root(spark), "snapshot-")
        if (scope := _scope.get()) is not None:
            scope.append(self)
        observation = Observation()
        metric_cols = [expr.alias(name) for name, expr in metrics.items()]
        observed_df = rows.observe(
            observation, F.count("*").alias("row_count"), *metric_cols
        )
        with changed_settings(spark, _SHUFFLE_CLEANUP_CONFIG):
            observed_df.write.parquet(self._folder.path)
        self.metrics = observation.get
        self.count: int = self.metrics["row_count"]
        self._schema = rows.schema
        self.rows = self.read_in(read_session or spark)

    def read_in(self, spark: SparkSession) -> DataFrame:
        """Read the snapshot as a DataFrame in the given session."""
        return spark.read.schema(self._schema).parquet(self._folder.path)

    def discard(self) -> None:
        """Delete the snapshot's files; ``rows`` must not be used afterwards."""
        self._folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a scan of it, to avoid recomputing on reuse."""
    return Snapshot(rows).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's snapshots on exit, so long-running jobs do not accumulate files."""
    snapshots: list[Snapshot] = []
    token = _scope.set(snapshots)
    try:
        yield
    finally:
        _scope.reset(token)
        for snapshot in snapshots:
            snapshot.discard()


def self_cleaning[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to materialize its result and delete its intermediate snapshots."""

    @functools.wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(materialize, job(*args, **kwargs))

    return wrapper
