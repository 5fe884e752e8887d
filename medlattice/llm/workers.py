"""Run vectorized code in Spark's Python workers on bounded-size chunks of text."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.scratch import scratch_path
from medlattice.sources.filesystem import as_uri, resolve

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4_000_000

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size.

    By default Spark sends 64 MB batches and keeps several off-heap copies of each, so a smaller
    limit is set unless the session has already configured one.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    context = spark.sparkContext
    # A package that is not a directory was submitted as an archive, which executors already have.
    if context.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    location = f"{scratch_path(spark, 'library')}.zip"
    filesystem, path = resolve(spark, location)
    stream = filesystem.create(path, False)
    stream.write(buffer.getvalue())
    stream.close()
    context.addPyFile(as_uri(spark, location))
    _shipped_app_ids.add(context.applicationId)


def split_into_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``chunk_bytes`` each, without splitting individual texts."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[..., pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs ``kernel`` on chunks of a text column and any extra columns."""
    prepare_workers(spark)

    def apply(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        chunks = split_into_chunks(texts, chunk_bytes)
        return pa.concat_arrays(
            [kernel(*(col[chunk] for col in (texts, *extra_cols))) for chunk in chunks]
        )

    return F.arrow_udf(apply, return_type)


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``mapInArrow``, but split batches into chunks of about ``chunk_bytes`` of ``text``."""
    prepare_workers(df.sparkSession)

    def apply(batches):
        yield from func(
            batch[chunk]
            for batch in batches
            for chunk in split_into_chunks(batch["text"], chunk_bytes)
        )
        # Python workers are reused, so release the memory that this task allocated.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(prefix_sums(lengths).astype(np.int32), values)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``values`` with a leading zero."""
    return np.cumulative_sum(values, dtype=np.int64, include_initial=True)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
