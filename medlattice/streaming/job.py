"""Base class for streaming jobs with an output directory, a checkpoint and idempotent batches."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medlattice.scratch import Snapshot, scratch_scope
from medlattice.session import changed_settings
from medlattice.sources.store import Table

# Commit tag for the initial load of a job's tables.
SEED = "seed"

# Streaming state retains every key seen, so it must not be limited by the JVM heap.
_STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Incrementally updates the tables under ``path`` from a stream.

    A job recreated with the same path resumes from its checkpoint. Spark replays an interrupted
    batch, so ``process`` must be idempotent.
    """

    output_mode = "append"

    # Materialize a batch that is read more than once, so that streaming state is updated only once
    # and joins to large tables are planned with the batch's actual size.
    rereads_batch = True

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def seed(self) -> None:
        """Initialize the data needed by the first batch. Called on every start."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations: filters and stateful operators."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, tag: str) -> None:
        """Apply one micro-batch to the tables. ``tag`` is stable across replays of the batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger at ``interval`` (e.g. '1 minute'), or process available input and stop if unset.

        Uses the RocksDB state store unless the session configures another provider.
        """
        self.seed()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        spark = stream.sparkSession
        with changed_settings(
            spark,
            {
                _STATE_STORE_CONFIG_KEY: spark.conf.get(
                    _STATE_STORE_CONFIG_KEY, _ROCKSDB_PROVIDER
                )
            },
        ):
            return (
                self.prepare(stream)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.path}/checkpoint")
                .trigger(**trigger)
                .foreachBatch(self._on_batch)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the ``result``."""
        self.start(stream).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        divided_by: str | None = None,
    ) -> Table:
        """Return a table in the job's directory."""
        return Table(self.spark, f"{self.path}/{name}", schema, keys, divided_by)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The query id is unique per checkpoint, so other streams can write to the same tables.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            df = Snapshot(batch, self.spark).rows if self.rereads_batch else batch
            self.process(df, f"{query_id}-{batch_id}")


def upsert_earliest(table: Table, df: DataFrame, time_col: str) -> None:
    """Upsert rows with a new key or an earlier ``time_col``. ``df`` must have one row per key."""
    keys = list(table.keys)
    existing = table.read().join(df, keys, "left_semi")
    joined = df.join(
        existing.select(*keys, F.col(time_col).alias("stored_time")), keys, "left"
    )
    table.upsert(
        joined.filter(
            F.isnull("stored_time") | (F.col(time_col) < F.col("stored_time"))
        )
    )
