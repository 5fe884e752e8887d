"""Web archive file I/O using Spark's built-in readers and writers, with one row per file.

Tasks never open files directly, so any Hadoop file system works and retries leave no orphaned
files. Each task holds a few whole compressed files in memory; Spark cannot read files over 2 GB.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from medlattice.llm.workers import prepare_workers
from medlattice.sources.filesystem import list_names, resolve

# Exceptions raised when reading a truncated or corrupt gzip stream.
STREAM_ERRORS = (EOFError, zlib.error)

_BATCH_BYTES = 4 << 20
_CHUNK_BYTES = 16 << 10
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob pattern as ``(path, content)`` rows."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def write_files(files: DataFrame, folder: str, suffix: str) -> None:
    """Write each ``content`` value from ``gzip_members`` as a separate file in a new folder."""
    spark = files.sparkSession
    # Strip the trailing NUL: the text writer passes bytes through and restores it as the separator.
    stripped = F.substring("content", 1, F.length("content") - 1).cast("string")
    writer = files.select(stripped).write.option("maxRecordsPerFile", 1)
    writer.text(folder, compression="none", lineSep="\0")
    for name in list_names(spark, folder):
        if name.endswith(".txt"):
            filesystem, path = resolve(spark, f"{folder}/{name}")
            filesystem.rename(path, resolve(spark, f"{folder}/{name[:-4]}{suffix}")[1])


def gzip_members(records: Iterable[bytes], level: int) -> bytes:
    """Compress each record as its own gzip member for random access. The output ends with NUL."""
    content = b"".join(zlib.compress(record, level, wbits=31) for record in records)
    return (
        content if content.endswith(b"\0") else content + zlib.compress(b"", wbits=31)
    )


def open_content(content: bytes) -> BinaryIO:
    """Open a file's bytes as a stream, decompressing on the fly if they are gzipped."""
    if not content.startswith(_GZIP_MAGIC):
        return io.BytesIO(content)
    return io.BufferedReader(_GzipMemberReader(content), _BATCH_BYTES)


class _GzipMemberReader(io.RawIOBase):
    """Decompresses concatenated gzip members without ``gzip.GzipFile``'s per-member overhead."""

    def __init__(self, content: bytes):
        self._rest = memoryview(content)
        self._member = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while self._rest:
            if self._member.eof:
                self._member = zlib.decompressobj(wbits=31)
            member = self._member
            chunk = self._rest[:_CHUNK_BYTES]
            decompressed = member.decompress(chunk, len(buffer))
            unconsumed = member.unused_data if member.eof else member.unconsumed_tail
            self._rest = self._rest[len(chunk) - len(unconsumed) :]
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
        if not self._member.eof:
            raise EOFError("the last gzip member is cut short")
        return 0


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot force a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def map_files(
    files: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the files, passing each file's columns as keyword arguments."""
    prepare_workers(files.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_files = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        rows, size = [], 0
        for row in (row for file in input_files for row in func(**file)):
            rows.append(row)
            size += sum(
                len(value) for value in row.values() if isinstance(value, (str, bytes))
            )
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(map_batches, schema)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP header section (including the blank line) and payload.

    The header section is empty for non-HTTP data.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _HEADER_END_PATTERN.search(block)
    end = blank_line.end() if blank_line else len(block)
    return block[:end], block[end:]


def sha1_label(content: bytes) -> str:
    """Return the SHA-1 digest in web archive format: ``sha1:`` followed by the Base32 value."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"
