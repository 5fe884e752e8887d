"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC.

Each record has one header line, which ends with the length of the block that follows it. The first
record describes the file, and its block specifies the format version of the remaining headers.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from medlattice.llm.archive_files import (
    STREAM_ERRORS,
    map_files,
    open_content,
    read_block,
    sha1_label,
    split_http,
)

# Header fields by version. Old crawlers left spaces in URLs and content types.
_HEADER_PREFIX_PATTERN = (
    r"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8}|\d{12}|\d{14}) (?P<content_type>.*?)"
)
_V2_FIELDS_PATTERN = r"(?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+) (?P<filename>\S+)"
_HEADER_SUFFIX_PATTERN = r"(?P<length>\d{1,18})\r?\n"
HEADER_PATTERNS = {
    b"1": re.compile(f"{_HEADER_PREFIX_PATTERN} {_HEADER_SUFFIX_PATTERN}", re.ASCII),
    b"2": re.compile(
        f"{_HEADER_PREFIX_PATTERN} {_V2_FIELDS_PATTERN} {_HEADER_SUFFIX_PATTERN}",
        re.ASCII,
    ),
}
_FILEDESC_PREFIX = "filedesc:"

INDEX_SCHEMA = (
    "path string, offset long, fault string, record_id string, url string, date string, "
    "http_head string, payload_bytes long, payload_digest string"
)


@dataclass(frozen=True)
class Record:
    """An ARC record, with its header's ``offset`` in the decompressed file and an ISO ``date``."""

    offset: int
    record_id: str
    url: str
    ip: str
    date: str
    content_type: str
    block: bytes

    @property
    def describes_file(self) -> bool:
        """Whether this is a file's version block rather than a capture."""
        return self.url.startswith(_FILEDESC_PREFIX)


@dataclass(frozen=True)
class ParseFailure:
    """The start offset of an unreadable section of a file and the reason parsing failed."""

    offset: int
    reason: str


def index_captures(files: DataFrame) -> DataFrame:
    """Index ``(path, content)`` files as one ``INDEX_SCHEMA`` row per capture or parse failure."""

    def index_file(path: str, content: bytes) -> Iterator[dict]:
        for record in read_records(path, content):
            if isinstance(record, ParseFailure):
                yield {"path": path, "offset": record.offset, "fault": record.reason}
            elif not record.describes_file:
                headers, payload = split_http(record.block)
                yield {
                    "path": path,
                    "offset": record.offset,
                    "record_id": record.record_id,
                    "url": record.url,
                    "date": record.date,
                    "http_head": headers.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "payload_digest": sha1_label(payload),
                }

    return map_files(files.select("path", "content"), index_file, INDEX_SCHEMA)


def read_records(path: str, content: bytes | None) -> Iterator[Record | ParseFailure]:
    """Yield records from a plain or gzipped file, resuming at the next header after a failure."""
    stream = open_content(content or b"")
    header_pattern = HEADER_PATTERNS[b"1"]
    position, in_sync = 0, True
    try:
        while line := stream.readline():
            offset, position = position, position + len(line)
            if not line.strip():
                continue
            fields = _parse_header(line, header_pattern)
            if in_sync and not fields:
                yield ParseFailure(offset, "no header line")
            if not (in_sync := bool(fields)):
                continue
            length = fields.pop("length")
            block = read_block(stream, length)
            position += len(block)
            if len(block) < length:
                yield ParseFailure(offset, "shorter than its declared length")
                continue
            record_uuid = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{offset}")
            record = Record(offset, f"<{record_uuid.urn}>", block=block, **fields)
            if record.describes_file:
                header_pattern = HEADER_PATTERNS.get(block[:1], header_pattern)
            yield record
    except STREAM_ERRORS:
        yield ParseFailure(position, "damaged compression")


def _parse_header(line: bytes, pattern: re.Pattern) -> dict | None:
    """The fields that WARC has a place for, or none if this is no header line."""
    text = line.decode("latin-1")
    # The version is not yet known on a file's first line; the v1 pattern matches both versions.
    match = (
        HEADER_PATTERNS[b"1"] if text.startswith(_FILEDESC_PREFIX) else pattern
    ).fullmatch(text)
    if not match:
        return None
    digits = match["date"].ljust(14, "0")
    try:
        timestamp = datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}")
    except ValueError:
        return None
    return {
        "url": re.sub(r"[^!-~]", lambda m: f"%{ord(m[0]):02X}", match["url"]),
        "ip": match["ip"],
        "date": f"{timestamp.isoformat()}Z",
        "content_type": " ".join(match["content_type"].split()),
        "length": int(match["length"]),
    }
