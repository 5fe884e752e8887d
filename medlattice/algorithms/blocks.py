"""Block-partitioned message passing for graph algorithms that need many iterations.

Each block's edges stay cached in one partition. A step shuffles one array per pair of blocks, with
one value per node instead of one row per edge, and each block is processed with NumPy.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medlattice.algorithms.numbering import numbered_links
from medlattice.operators.edges import symmetrize_links
from medlattice.operators.parcels import buffers, max_per_key
from medlattice.scratch import Snapshot, materialize
from medlattice.session import new_session_with_config

# Pickle by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_PER_BLOCK = 32_000_000
_IDS_PER_BLOCK = 2_000_000
_FEWEST_LINKS_PER_BLOCK = 20_000

# Maximum factor by which hubs may push a block over its target size, since one task holds all of
# the block's edges in memory.
_OVERLOAD = 3

# A node number stores the block id in the high bits and the position in the block in the low bits.
_POSITION_BITS = 32
_POSITION = (1 << _POSITION_BITS) - 1

# Sentinel ``sender`` values for a block's own state and for its ``aside`` arrays.
_OWN, _ASIDE = -1, -2
_MAIL = "block int, sender int, content binary, measures map<string, double>"

# Rows are megabytes in size, so the default row counts per batch and page are too high.
_WIDE_ROWS = {
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

Arrays = dict[str, np.ndarray]


class EdgeBlock(NamedTuple):
    """Edges between two blocks. Edge ``n`` goes from position ``near[n]`` to ``far[slot[n]]``."""

    near: np.ndarray
    slot: np.ndarray
    far: np.ndarray


# A step maps a block's state, edge blocks and incoming messages to its new state, outgoing messages
# and progress metrics. Edge blocks and messages are keyed by the peer block's id.
EdgeBlocks = dict[int, EdgeBlock]
Messages = dict[int, Arrays]
StepResult = tuple[Arrays, Messages, dict[str, float]]
BlockStep = Callable[[Arrays, EdgeBlocks, Messages], StepResult]


class Blocks:
    """Block-partitioned graph of the edges ``(id, neighbour)`` between ``ids``.

    Self-loops and duplicate edges are ignored. If ``ids`` is omitted, the edges must be symmetric
    and every id with an edge is included. Only run steps if ``fits`` is true; otherwise hubs must
    be split, as in ``Network``. Use as a context manager to release the cache and its backing
    snapshot.
    """

    def __init__(
        self,
        links: DataFrame,
        ids: DataFrame | None = None,
        links_per_block: int = LINKS_PER_BLOCK,
    ):
        self._caller = links.sparkSession
        canonical_edges = None
        if ids is None:
            canonical_edges = Snapshot(
                links.select("id", "neighbour").filter("id < neighbour")
            )
            links = canonical_edges.rows
            edge_count = 2 * canonical_edges.count
            ids = materialize(max_per_key(symmetrize_links(links).select("id"), ["id"]))
        else:
            edge_count = links.count()
        parallelism = self._caller.sparkContext.defaultParallelism
        self.count = max(
            min(parallelism, edge_count // _FEWEST_LINKS_PER_BLOCK),
            ids.count() // _IDS_PER_BLOCK + 1,
            edge_count // links_per_block + 1,
        )
        self.numbers = _assign_vertex_numbers(ids, self.count)
        numbered_edges = numbered_links(links, self.numbers)
        self._stored = Snapshot(
            _tiles(
                symmetrize_links(numbered_edges) if canonical_edges else numbered_edges,
                self.count,
            )
        )
        if canonical_edges:
            canonical_edges.discard()
        block_edge_counts = self._stored.rows.groupBy("block").agg(
            F.sum("links").alias("links")
        )
        self.fits = block_edge_counts.filter(
            F.col("links") > _OVERLOAD * links_per_block
        ).isEmpty()

        settings = {"spark.sql.adaptive.enabled": "false"}
        self._session = new_session_with_config(self._caller, settings)
        for key, value in {
            **_WIDE_ROWS,
            "spark.sql.shuffle.partitions": self.count,
        }.items():
            self._session.conf.set(key, value)
        edge_blocks = self._dealt(self._stored.read_in(self._session))
        self._tiles = edge_blocks.sortWithinPartitions("block").persist()

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *exc_info) -> None:
        self._tiles.unpersist()
        self._stored.discard()

    def sizes(self) -> list[int]:
        """Return the number of ids in each block."""
        counts = dict(self.numbers.groupBy(_block_id_from_number()).count().collect())
        return [counts.get(block, 0) for block in range(self.count)]

    def run(
        self,
        init_steps: Sequence[BlockStep],
        loop_steps: Sequence[BlockStep],
        is_done: Callable[[Snapshot], bool],
        result_schema: str,
        aside: Sequence[str] = (),
        **metrics: Column,
    ) -> tuple[DataFrame, dict]:
        """Run ``init_steps`` once, then repeat ``loop_steps`` until ``is_done`` returns true.

        ``is_done`` receives the latest snapshot with its ``metrics``. The initial state holds each
        node's ``number``, which every step must preserve; numbers sort in ``(xxhash64(id), id)``
        order. ``aside`` names arrays that only the last loop step needs, so they are not shuffled
        with the rest of the state.

        Returns a DataFrame of ``id`` and the final state arrays named in ``result_schema``, along
        with the final metrics.
        """
        schema = StructType.fromDDL(f"number long, {result_schema}")

        def state_to_table(state_parts):
            state = _extract_state(dict(_deserialize_by_block(state_parts, "sender")))
            return pa.table({name: state[name] for name in schema.names})

        nodes = self._dealt(
            self.numbers.select("number", _block_id_from_number().alias("block"))
        )
        messages = nodes.groupBy("block").applyInArrow(_init_block_state, _MAIL)
        snapshot = None
        while snapshot is None or (snapshot.count and not is_done(snapshot)):
            *leading_steps, last_step = (
                loop_steps if snapshot else (*init_steps, *loop_steps)
            )
            for step in leading_steps:
                messages = self._step(messages, step)
            if snapshot and aside:
                messages = messages.union(
                    snapshot.rows.filter(F.col("sender") == _ASIDE)
                )
            previous = snapshot
            snapshot = Snapshot(self._step(messages, last_step, aside), **metrics)
            messages = snapshot.rows.filter(F.col("sender") != _ASIDE)
            if previous:
                previous.discard()
        states = self._dealt(snapshot.rows.filter(F.col("sender").isin(_OWN, _ASIDE)))
        result = Snapshot(
            states.groupBy("block").applyInArrow(state_to_table, schema), self._caller
        )
        snapshot.discard()
        return self.numbers.join(result.rows, "number").drop("number"), snapshot.metrics

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.count, "block")

    def _step(
        self, messages: DataFrame, step: BlockStep, aside: Sequence[str] = ()
    ) -> DataFrame:
        def apply_step(key, links, incoming_messages):
            inbox = dict(_deserialize_by_block(incoming_messages, "sender"))
            edge_blocks = {
                peer: _decode_edge_block(**encoded)
                for peer, encoded in _deserialize_by_block(links, "other")
            }
            return _build_message_table(
                key[0].as_py(), *step(_extract_state(inbox), edge_blocks, inbox), aside
            )

        # Re-alias the columns to avoid ambiguity, as the messages also derive from the edge blocks.
        grouped_edges = self._tiles.toDF(*self._tiles.columns).groupBy("block")
        return grouped_edges.cogroup(
            self._dealt(messages).groupBy("block")
        ).applyInArrow(apply_step, _MAIL)


def block_metric(name: str) -> Column:
    """Return a metric reported by each block's last step, for use in ``Blocks.run`` metrics."""
    return F.try_element_at("measures", F.lit(name))


def degrees(state: Arrays, edge_blocks: EdgeBlocks) -> np.ndarray:
    """Return the out-degree of each node in a block."""
    counts = np.zeros(len(state["number"]), "i8")
    for edge_block in edge_blocks.values():
        np.add.at(counts, edge_block.near, 1)
    return counts


def get_source_positions(edge_block: EdgeBlock) -> np.ndarray:
    """Return the distinct source positions in an edge block.

    For symmetric edges, these match the receiving block's ``far`` array.
    """
    has_edge = np.zeros(edge_block.near.max() + 1, bool)
    has_edge[edge_block.near] = True
    return np.flatnonzero(has_edge)


def build_messages(edge_blocks: EdgeBlocks, **values: np.ndarray) -> Messages:
    """Build one message per peer block, holding ``values`` at the edge block's source positions.

    The receiver indexes the message arrays with its ``slot`` array.
    """
    source_positions = (
        (peer, get_source_positions(edge_block))
        for peer, edge_block in edge_blocks.items()
    )
    return {
        peer: {name: array[positions] for name, array in values.items()}
        for peer, positions in source_positions
    }


def _block_id_from_number() -> Column:
    return F.shiftright("number", _POSITION_BITS).cast("int")


def _assign_vertex_numbers(ids: DataFrame, num_blocks: int) -> DataFrame:
    id_hash = F.xxhash64("id")
    block = F.shiftright((F.shiftright(id_hash, 32) + (1 << 31)) * num_blocks, 32).cast(
        "int"
    )
    partitioned_ids = (
        ids.select("id", block.alias("block"))
        .dropna()
        .repartitionById(num_blocks, "block")
    )
    position = (
        F.row_number().over(Window.partitionBy("block").orderBy(id_hash, "id")) - 1
    )
    number = F.shiftleft(F.col("block").cast("long"), _POSITION_BITS) + position
    return materialize(partitioned_ids.distinct().select("id", number.alias("number")))


def _tiles(links: DataFrame, num_blocks: int) -> DataFrame:
    chunks = links.mapInArrow(
        _build_edge_block_chunks, "block long, other long, content binary"
    )
    grouped_chunks = chunks.repartition(2 * num_blocks, "block", "other").groupBy(
        "block", "other"
    )
    edge_blocks = grouped_chunks.applyInArrow(
        _merge_edge_block_chunks, "block long, other long, links long, content binary"
    )
    return edge_blocks.withColumn("block", F.col("block").cast("int"))


def _build_edge_block_chunks(batches):
    for rows in buffers(batches):
        src = rows["id"].to_numpy()
        dst = rows["neighbour"].to_numpy()
        block_pairs = (src & ~_POSITION) | (dst >> _POSITION_BITS)
        packed_edges = ((dst & _POSITION) << _POSITION_BITS) | (src & _POSITION)
        order, chunks = np.argsort(block_pairs), []
        for indices in np.split(order, np.flatnonzero(np.diff(block_pairs[order])) + 1):
            block, peer = divmod(int(block_pairs[indices[0]]), _POSITION + 1)
            chunks.append(
                {
                    "block": block,
                    "other": peer,
                    "content": _serialize_arrays(
                        _delta_encode_edges(packed_edges[indices])
                    ),
                }
            )
        yield pa.RecordBatch.from_pylist(chunks)


def _merge_edge_block_chunks(pieces):
    edge_blocks = (
        _decode_edge_block(**_deserialize_arrays(content))
        for content in pieces["content"]
    )
    packed_edges = [
        (dst[dst_index].astype("i8") << _POSITION_BITS) | src
        for src, dst_index, dst in edge_blocks
    ]
    merged = _delta_encode_edges(np.concatenate(packed_edges))
    block_pair = pieces.select(["block", "other"]).slice(0, 1).to_pydict()
    return pa.table(
        {
            **block_pair,
            "links": [len(merged["near"])],
            "content": [_serialize_arrays(merged)],
        }
    )


def _delta_encode_edges(links: np.ndarray) -> Arrays:
    """Deduplicate bit-packed ``(destination, source)`` edges and delta-encode the destinations.

    Deltas compress better than absolute positions.
    """
    links = np.sort(links)
    links = links[np.diff(links, prepend=-1) > 0]
    src = links & _POSITION
    dst_deltas = np.diff(links >> _POSITION_BITS, prepend=-1)
    return {"near": src.astype("i4"), "gap": dst_deltas.astype("i4")}


def _decode_edge_block(near: np.ndarray, gap: np.ndarray) -> EdgeBlock:
    return EdgeBlock(
        near,
        np.cumsum(gap > 0, dtype="i4") - 1,
        np.cumsum(gap[gap > 0], dtype="i4") - 1,
    )


def _init_block_state(rows):
    return _build_message_table(
        rows["block"][0].as_py(), {"number": np.sort(rows["number"].to_numpy())}, {}, {}
    )


def _extract_state(inbox: Messages) -> Arrays:
    """Remove the block's own state from ``inbox`` and return it."""
    return {**inbox.pop(_OWN), **inbox.pop(_ASIDE, {})}


def _build_message_table(
    block: int,
    state: Arrays,
    outbox: Messages,
    measures: dict,
    aside: Sequence[str] = (),
) -> pa.Table:
    state_parts = {
        _OWN: {name: array for name, array in state.items() if name not in aside}
    }
    if aside:
        state_parts[_ASIDE] = {name: state[name] for name in aside}
    payloads = [
        _serialize_arrays(arrays)
        for arrays in (*state_parts.values(), *outbox.values())
    ]
    row_metrics = [[(name, float(value)) for name, value in measures.items()]]
    row_metrics += [[]] * (len(payloads) - 1)
    return pa.table(
        {
            "block": pa.array([block] * len(state_parts) + list(outbox), pa.int32()),
            "sender": pa.array(list(state_parts) + [block] * len(outbox), pa.int32()),
            "content": payloads,
            "measures": pa.array(row_metrics, pa.map_(pa.utf8(), pa.float64())),
        }
    )


def _deserialize_by_block(rows: pa.Table, block: str) -> Iterator[tuple[int, Arrays]]:
    payloads = dict(zip(rows[block].to_pylist(), rows["content"]))
    return ((peer, _deserialize_arrays(payloads[peer])) for peer in sorted(payloads))


def _serialize_arrays(arrays: Arrays) -> bytes:
    """Serialize arrays to a single binary value.

    Each array is byte-shuffled (all first bytes, then all second bytes, ...) to compress better.
    """
    byte_planes = {
        f"{name} {array.dtype.str}": [
            array.view("u1").reshape(-1, array.itemsize).T.tobytes()
        ]
        for name, array in arrays.items()
    }
    batch = pa.record_batch(byte_planes)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(content: pa.BinaryScalar) -> Arrays:
    batch = pa.ipc.open_stream(content.as_py()).read_next_batch()
    arrays = {}
    for column_name, (shuffled_bytes,) in zip(batch.column_names, batch.columns):
        name, dtype = column_name.split()
        byte_planes = np.frombuffer(shuffled_bytes.as_buffer(), "u1").reshape(
            np.dtype(dtype).itemsize, -1
        )
        arrays[name] = np.stack(list(byte_planes), axis=1).ravel().view(dtype)
    return arrays
