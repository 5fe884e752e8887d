"""Message passing over an edge table, used by the iterative graph algorithms."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.operators.joins import skew_join
from medlattice.scratch import Snapshot, materialize
from medlattice.session import get_shuffle_partitions, new_session_with_config

# Target number of neighbours per adjacency row. Hubs are split across multiple rows.
NEIGHBOURS_PER_CHUNK = 50_000

# Number of steps chained in one plan before the state is written out to truncate its lineage.
STEPS_PER_SNAPSHOT = 5

Step = Callable[[DataFrame], DataFrame]

_EDGES_PER_TASK = 1_000_000

# Target number of receiver ids that each task aggregates messages for in ``gather``.
_RECEIVERS_PER_TASK = 400_000

# Every step has the same plan and hubs are split up front, so adaptive execution gains nothing and
# all steps can reuse the same generated code.
_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}


class Network:
    """Distinct directed edges ``(id, neighbour)``, partitioned once for iterative message passing.

    Edges are packed into adjacency rows of bounded size, partitioned and cached, so a step shuffles
    only state and combined messages. A hub's rows are salted across partitions and its state is
    replicated to each. The cache is backed by a snapshot and is rebuilt from it if an executor is
    lost. Use as a context manager to release the cache and the snapshot.
    """

    def __init__(
        self, links: DataFrame, neighbours_per_piece: int = NEIGHBOURS_PER_CHUNK
    ):
        self._caller = links.sparkSession
        edge_snapshot = Snapshot(links.select("id", "neighbour"))
        edge_counts = edge_snapshot.rows.groupBy("id").agg(F.count("*").alias("degree"))
        is_hub = F.col("degree") > neighbours_per_piece
        degrees = Snapshot(edge_counts, hubs=F.count_if(is_hub))
        self.degrees = degrees.rows
        self.id_count = degrees.count
        self.link_count = edge_snapshot.count

        self._hubs = None
        self._keys = ["id"]
        degree = F.count("*")
        if degrees.metrics["hubs"]:
            num_chunks = F.ceil(F.col("degree") / neighbours_per_piece)
            hubs = materialize(
                self.degrees.filter(is_hub).withColumn("pieces", num_chunks)
            )
            salt = F.pmod(F.xxhash64("neighbour"), F.coalesce("pieces", F.lit(1)))
            unsalted = edge_snapshot
            edge_snapshot = Snapshot(
                skew_join(unsalted.rows, hubs, "id", "left").withColumn("piece", salt)
            )
            unsalted.discard()
            self._hubs = hubs.drop("degree")
            self._keys = ["id", "piece"]
            degree = F.coalesce(F.max("degree"), degree)

        parallelism = self._caller.sparkContext.defaultParallelism
        num_partitions = min(
            max(parallelism, edge_snapshot.count // _EDGES_PER_TASK),
            get_shuffle_partitions(self._caller),
        )
        self._least_tasks = min(parallelism, num_partitions)
        settings = {
            **_STEP_SETTINGS,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }
        self._stored = edge_snapshot
        self._adjacency = (
            edge_snapshot.read_in(new_session_with_config(self._caller, settings))
            .repartition(num_partitions, *self._keys)
            .groupBy(*self._keys)
            .agg(
                F.collect_list("neighbour").alias("neighbours"),
                degree.alias("sender_degree"),
            )
            .sortWithinPartitions(*self._keys)
            .persist()
        )

    def __enter__(self) -> "Network":
        return self

    def __exit__(self, *exc_info) -> None:
        self._adjacency.unpersist()
        self._stored.discard()

    @property
    def links(self) -> DataFrame:
        """The edges, read from the backing snapshot."""
        return self._stored.rows.select("id", "neighbour")

    def send(self, state: DataFrame, active: str = "true") -> DataFrame:
        """Send each node's state to itself and, if the SQL ``active`` is true, to its neighbours.

        In the result, ``id`` is the receiver, ``own`` flags the self-message, and ``sender_degree``
        is the sender's out-degree. Because a node's own state arrives with its messages, a step
        reads the state only once and steps can be chained without doubling the plan size.
        """
        payload_columns = [column for column in state.columns if column != "id"]
        if self._hubs is not None:
            salt_sql = "explode(sequence(0, coalesce(pieces, 1) - 1)) AS piece"
            state = state.join(self._hubs, "id", "left").selectExpr("*", salt_sql)
        receivers_sql = (
            f"concat(array(id), coalesce(if({active}, neighbours, NULL), array()))"
        )
        # Keep the adjacency table on the left of the join so the step runs in its tuned session.
        joined = self._adjacency.hint("merge").join(state, self._keys, "right")
        messages = joined.selectExpr(
            "*", f"posexplode({receivers_sql}) AS (position, receiver)"
        )
        if self._hubs is not None:
            messages = messages.filter("position > 0 OR piece = 0")
        return messages.selectExpr(
            "receiver AS id", *payload_columns, "sender_degree", "position = 0 AS own"
        )

    def gather(self, state: DataFrame) -> DataFrame:
        """Run ``send`` over symmetric edges and repartition the messages by receiver.

        Use this for wide state, where map-side aggregation produces a different partial result for
        nearly every edge, whereas unaggregated copies of a row are adjacent and compress well.
        Messages to ids with too many edges for one task stay spread across all partitions.
        """
        skewed_ids = [
            row.id
            for row in self.degrees.filter(f"degree > {_EDGES_PER_TASK}").collect()
        ]
        num_partitions = max(
            self._least_tasks, self.id_count // _RECEIVERS_PER_TASK + 1
        )
        if not skewed_ids:
            return self.send(state).repartition(num_partitions, "id")
        partition_key = F.when(
            F.col("id").isin(skewed_ids), F.col("_sender")
        ).otherwise(F.hash("id"))
        messages = self.send(state.withColumn("_sender", F.hash("id")))
        return messages.repartition(num_partitions, partition_key).drop("_sender")

    def advance(
        self, state: DataFrame, step: Step, steps: int, **metrics: Column
    ) -> Snapshot:
        """Apply ``step`` ``steps`` times in a single plan and snapshot the result."""
        for _ in range(steps):
            state = step(state)
        return Snapshot(state, self._caller, **metrics)

    def iterate(
        self, state: DataFrame, step: Step, **metrics: Column
    ) -> Iterator[Snapshot]:
        """Apply ``step`` indefinitely, yielding a snapshot every ``STEPS_PER_SNAPSHOT`` steps.

        Only the latest snapshot is retained.
        """
        snapshot = self.advance(state, step, STEPS_PER_SNAPSHOT, **metrics)
        while True:
            yield snapshot
            previous = snapshot
            snapshot = self.advance(previous.rows, step, STEPS_PER_SNAPSHOT, **metrics)
            previous.discard()

    def repeat(self, state: DataFrame, step: Step, steps: int) -> DataFrame:
        """Apply ``step`` exactly ``steps`` times and return the materialized result."""
        num_snapshots, remainder = divmod(steps, STEPS_PER_SNAPSHOT)
        if remainder:
            state = self.advance(state, step, remainder).rows
        snapshots = self.iterate(state, step)
        for _ in range(num_snapshots):
            state = next(snapshots).rows
        return state


def own(column: str) -> Column:
    """Return the receiver's own value of a state column when aggregating messages by receiver."""
    return F.max(F.when(F.col("own"), F.col(column)))


def neighbour_message(value: Column) -> Column:
    """Return ``value`` for neighbour messages, else null, for use when aggregating by receiver."""
    return F.when(~F.col("own"), value)


def orient_edges_by_degree(links: DataFrame) -> DataFrame:
    """Orient symmetric edges towards the higher-degree endpoint.

    Each of the m undirected edges is kept once, and no node's out-degree exceeds sqrt(2m).
    """
    degrees = links.groupBy("id").count()
    with_degrees = skew_join(links, degrees.toDF("id", "degree"), "id")
    with_degrees = skew_join(
        with_degrees, degrees.toDF("neighbour", "neighbour_degree"), "neighbour"
    )
    degree_diff = F.col("neighbour_degree") - F.col("degree")
    is_forward = (degree_diff > 0) | (
        (degree_diff == 0) & (F.col("id") < F.col("neighbour"))
    )
    return with_degrees.filter(is_forward).select("id", "neighbour")
