"""Operators that shuffle large id tables as compressed blocks (the ``parcel`` column).

In a row-based shuffle, an edge takes several times the space it takes in a file. Here each task
sorts a bounded buffer of rows, splits it into key ranges and emits one compressed block per range.
Sampling only determines the range boundaries; a hot key is spread across several ranges.
"""

import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_RANGE = 600_000
_SAMPLES_PER_RANGE = 60
_BUFFER_BYTES = 64 << 20
_BATCH_ROWS = 50_000
_SALTS = 1 << 30

Batches = Iterable[pa.RecordBatch]


def _serialize_table(rows: pa.Table) -> bytes:
    encodings = {pa.string(): "DELTA_BYTE_ARRAY", pa.int64(): "BYTE_STREAM_SPLIT"}
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding={
            f.name: encodings[f.type] for f in rows.schema if f.type in encodings
        },
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_table(parcel: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(use_threads=False)


def _deserialize_blocks(batches: Batches) -> Iterator[pa.Table]:
    tables = (
        _deserialize_table(block) for batch in batches for block in batch["parcel"]
    )
    return buffers(batch for table in tables for batch in table.to_batches())


def _dense_ranks(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return each value's 1-based dense rank (0 for null) and the sorted distinct values."""
    encoded = values.combine_chunks().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.zeros(len(order) + 1, "i8")
    ranks[order] = np.arange(1, len(order) + 1)
    return ranks[
        encoded.indices.fill_null(len(order)).to_numpy()
    ], encoded.dictionary.take(order)


def _sort_into_batches(rows: pa.Table, columns: Sequence[str]) -> Batches:
    if columns:
        rows = rows.take(
            np.lexsort([_dense_ranks(rows[name])[0] for name in reversed(columns)])
        )
    return rows.combine_chunks().to_batches(_BATCH_ROWS)


def range_partition(
    rows: DataFrame, key: Column, sort_columns: Sequence[str] = ()
) -> DataFrame:
    """Repartition ``rows`` into consecutive ranges of ``key``.

    Rows are emitted in long runs sorted by ``sort_columns``, which makes a later sort cheap.
    """

    def unpack_blocks(batches: Batches) -> Batches:
        for table in _deserialize_blocks(batches):
            yield from _sort_into_batches(table, sort_columns)

    (boundaries,) = _compute_range_boundaries(rows, [key], rows.columns)
    blocks = _pack_range_blocks(rows, key, boundaries, rows.columns)
    return _shuffle_blocks(blocks, boundaries).mapInArrow(unpack_blocks, rows.schema)


def max_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and return the maximum of every other column."""
    value_columns = [name for name in rows.columns if name not in keys]
    columns = [*keys, *value_columns]

    def aggregate_partition(batches: Batches) -> Batches:
        acc = []
        for chunk in _deserialize_blocks(batches):
            groups = pa.concat_tables([*acc, chunk]).group_by(keys, use_threads=False)
            max_values = groups.aggregate([(name, "max") for name in value_columns])
            max_values = max_values.select(
                [*keys, *(f"{name}_max" for name in value_columns)]
            )
            acc = [max_values.rename_columns(columns).cast(chunk.schema)]
        for table in acc:
            yield from _sort_into_batches(table, keys)

    rows, key = rows.select(*columns), F.col(keys[0])
    (boundaries,) = _compute_range_boundaries(rows, [key], keys)
    return _shuffle_blocks(
        _pack_range_blocks(rows, key, boundaries, keys), boundaries
    ).mapInArrow(aggregate_partition, rows.schema)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    keep_unmatched: bool = False,
    replace: bool = False,
    mark_one: bool = False,
) -> DataFrame:
    """Join ``lookup`` on its first column to each of ``join_keys``, adding ``<join_key>_<column>``.

    With ``replace``, the second column of ``lookup`` overwrites the join key instead. ``mark_one``
    adds ``is_marked``, which is true for one of the output rows produced by each input row.
    The result is range-partitioned by the last join key.
    """
    key, *value_fields = lookup.schema.fields
    (lookup_sample,) = _sample_keys(lookup, [F.col(key.name)], lookup.columns)
    salt = rows.columns
    lookup_schema = to_arrow_schema(lookup.schema)
    if mark_one:
        rows = rows.withColumn("is_marked", F.lit(True))
    for end, boundaries in zip(
        join_keys,
        _compute_range_boundaries(
            rows, list(map(F.col, join_keys)), salt, lookup_sample
        ),
    ):
        fields = [
            StructField(f"{end}_{field.name}", field.dataType) for field in value_fields
        ]
        schema = StructType([*rows.schema.fields, *fields])
        blocks = _pack_range_blocks(rows, F.col(end), boundaries, salt)
        blocks = blocks.union(
            _pack_range_blocks(lookup, F.col(key.name), boundaries, None)
        )
        matcher = _make_matcher(end, lookup_schema, keep_unmatched, mark_one)
        rows = _shuffle_blocks(blocks, boundaries).mapInArrow(matcher, schema)
        if replace:
            rows = rows.withColumn(end, F.col(fields[0].name)).drop(fields[0].name)
    return rows


def _make_matcher(
    end: str, lookup_schema: pa.Schema, keep_unmatched: bool, mark_one: bool
):
    def join_partition(batches: Batches) -> Batches:
        blocks_by_side = {True: [], False: []}
        for batch in batches:
            for is_lookup, block in zip(batch["copied"].to_pylist(), batch["parcel"]):
                blocks_by_side[is_lookup].append(block)
        if not blocks_by_side[False]:
            return
        lookup = pa.concat_tables(
            list(map(_deserialize_table, blocks_by_side[True]))
            or [lookup_schema.empty_table()]
        )
        key, *value_columns = lookup.column_names
        lookup = lookup.sort_by(key).combine_chunks()
        keys, counts = pc.value_counts(lookup[key]).flatten()
        # Append a sentinel entry for all keys missing from the lookup table.
        counts = np.append(counts.to_numpy(), int(keep_unmatched))
        key_stops = np.cumsum(counts)
        for rows in buffers(
            batch
            for block in blocks_by_side[False]
            for batch in _deserialize_table(block).to_batches()
        ):
            rows = rows.combine_chunks()
            key_idx = (
                pc.index_in(rows[end], keys, skip_nulls=True)
                .fill_null(len(keys))
                .to_numpy()
            )
            output_stops = np.cumsum(counts[key_idx])
            for start in range(0, output_stops[-1], _BATCH_ROWS):
                output_idx = np.arange(
                    start, min(start + _BATCH_ROWS, output_stops[-1])
                )
                row_idx = np.searchsorted(output_stops, output_idx, "right")
                lookup_idx = key_stops[key_idx[row_idx]] - (
                    output_stops[row_idx] - output_idx
                )
                lookup_idx = pa.array(lookup_idx, mask=lookup_idx == len(lookup))
                joined = dict(zip(rows.column_names, rows.take(row_idx).columns))
                if mark_one:
                    is_last = pa.array(output_idx == output_stops[row_idx] - 1)
                    joined["is_marked"] = pc.and_(joined["is_marked"], is_last)
                for name in value_columns:
                    joined[f"{end}_{name}"] = lookup[name].take(lookup_idx)
                yield from pa.table(joined).to_batches()

    return join_partition


def _to_sort_key(rows: DataFrame, key: Column) -> Column:
    return key.cast("binary") if rows.select(key).dtypes[0][1] == "string" else key


def _salt(columns: Sequence[str]) -> Column:
    return F.pmod(F.hash(*columns), F.lit(_SALTS))


def _sample_keys(
    rows: DataFrame, keys: list[Column], salt: Sequence[str]
) -> list[list[tuple]]:
    sample = rows.sample(min(_SAMPLES_PER_RANGE / ROWS_PER_RANGE, 1.0), seed=0)
    key_rows = sample.select(
        *(_to_sort_key(rows, key) for key in keys), _salt(salt)
    ).collect()
    return [
        [(row[i] is not None, row[i], row[-1]) for row in key_rows]
        for i in range(len(keys))
    ]


def _compute_range_boundaries(
    rows: DataFrame,
    keys: list[Column],
    salt: Sequence[str],
    extra_samples: Sequence[tuple] = (),
) -> Iterator[list[tuple]]:
    """Yield, for each key, the sampled boundaries at which a new range starts."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    for sample in _sample_keys(rows, keys, salt):
        candidates = sorted([*sample, *extra_samples])
        step = min(
            max(len(candidates) // cores + 1, _SAMPLES_PER_RANGE // 10),
            _SAMPLES_PER_RANGE,
        )
        yield [boundary for boundary, _ in groupby(candidates[step::step])]


def buffers(batches: Batches) -> Iterator[pa.Table]:
    """Combine small record batches into Arrow tables of bounded size."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _pack_range_blocks(
    rows: DataFrame, key: Column, boundaries: list[tuple], salt: Sequence[str] | None
) -> DataFrame:
    """Serialize ``rows`` into compressed blocks by key range.

    Rows of a key that spans several ranges are distributed by the ``salt`` columns, or replicated
    to each of those ranges if ``salt`` is None.
    """
    copied = salt is None
    array_columns = [name for name, dtype in rows.dtypes if dtype.startswith("array")]

    def pack_blocks(batches: Batches) -> Batches:
        for buffer in buffers(batches):
            ranks, keys = _dense_ranks(buffer["_key"])
            salted_ranks = ranks * _SALTS + buffer["_salt"].to_numpy()
            order = np.argsort(salted_ranks)
            rank_bounds = np.array(
                [_boundary_ranks(keys, boundary, copied) for boundary in boundaries],
                "i8",
            ).reshape(-1, 2)
            starts, stops = np.searchsorted(salted_ranks[order], rank_bounds.T)
            lows, highs = [0, *starts], [*stops, len(buffer)]
            payload = _restore_nulls(
                buffer.drop_columns(["_key", "_salt"]), array_columns
            ).take(order)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "range": i,
                        "copied": copied,
                        "parcel": _serialize_table(payload.slice(low, high - low)),
                    }
                    for i, (low, high) in enumerate(zip(lows, highs))
                    if low < high
                ]
            )

    salt_expr = F.lit(0) if copied else _salt(salt)
    keyed = rows.withColumns({"_key": _to_sort_key(rows, key), "_salt": salt_expr})
    # Spark converts consecutive null arrays to Arrow in quadratic time, so send empty arrays.
    for name in array_columns:
        filled = F.coalesce(name, F.array())
        keyed = keyed.withColumns({f"_no_{name}": F.isnull(name), name: filled})
    return keyed.mapInArrow(pack_blocks, "range long, copied boolean, parcel binary")


def _restore_nulls(rows: pa.Table, array_columns: Sequence[str]) -> pa.Table:
    for name in array_columns:
        values = pc.if_else(
            rows[f"_no_{name}"], pa.scalar(None, rows[name].type), rows[name]
        )
        rows = rows.set_column(rows.column_names.index(name), name, values)
    return rows.drop_columns([f"_no_{name}" for name in array_columns])


def _boundary_ranks(keys: pa.Array, boundary: tuple, copied: bool) -> tuple[int, int]:
    """Convert a boundary to salted ranks in ``keys``: (next range start, previous range end)."""
    is_not_null, key, salt = boundary
    rank = (
        bisect_left(keys, key, key=lambda value: value.as_py()) + 1
        if is_not_null
        else 0
    )
    start = rank * _SALTS
    if is_not_null and keys[rank - 1 : rank].to_pylist() != [key]:
        return start, start
    return (start, start + _SALTS) if copied else (start + salt, start + salt)


def _shuffle_blocks(blocks: DataFrame, boundaries: list[tuple]) -> DataFrame:
    return blocks.repartitionById(len(boundaries) + 1, F.col("range").cast("int"))
