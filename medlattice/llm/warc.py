"""Convert ARC files to WARC 1.1 (ISO 28500) and read WARC files.

The first pass indexes the captures and uses that index to find duplicate payloads. The second pass
converts each ARC file to one WARC file, given the list of its duplicate captures. Payloads are
never grouped, so a payload that dominates a crawl does not cause skew.
"""

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.llm import arc
from medlattice.llm.archive_files import (
    STREAM_ERRORS,
    gzip_members,
    map_files,
    open_content,
    read_block,
    read_files,
    sha1_label,
    split_http,
    write_files,
)
from medlattice.operators.joins import skew_join
from medlattice.scratch import materialize, self_cleaning

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps ``read_warc`` output columns to WARC header fields.
_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "ip": "warc-ip-address",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_STRING_FIELDS_DDL = ", ".join(
    f"{name} string" for name in ("path", *_FIELDS, "http_head", "fault")
)
RECORD_SCHEMA = f"{_STRING_FIELDS_DDL}, payload_bytes long"


@self_cleaning
def convert_arc(
    spark: SparkSession,
    source: str,
    folder: str,
    revisit_from_bytes: int | None = 0,
    rank: Column | None = None,
    level: int = 1,
) -> DataFrame:
    """Write a ``.warc.gz`` file to the new directory ``folder`` for each ARC file at ``source``.

    The version block becomes a ``warcinfo`` record, an HTTP capture a ``response``, and any other
    capture a ``resource``. Record ids are derived from file and offset, so they are deterministic.
    HTTP captures with identical payloads of at least ``revisit_from_bytes`` are deduplicated
    (``None`` disables this): the one with the lowest ``rank`` remains a response and the others
    become ``revisit`` records that refer to it and keep only the HTTP headers. ``rank`` is an
    expression over ``arc.INDEX_SCHEMA`` and defaults to the date. Null ranks sort last; ties,
    including duplicate captures, are broken by file and offset. Empty payloads get no special
    handling, and empty files produce no output. ``level`` is the gzip compression level.

    Returns ``(path, offset, fault)`` for every byte range that could not be converted.
    """
    files = read_files(spark, source)
    index = materialize(arc.index_captures(files))
    meets_min_size = index.payload_bytes >= F.lit(revisit_from_bytes).cast("long")
    eligible = index.filter((index.http_head != "") & meets_min_size)
    revisits = materialize(
        _find_revisits_by_file(eligible, F.col("date") if rank is None else rank)
    )
    convert = partial(_convert_file, level=level)
    converted = map_files(
        files.join(revisits, "path", "left"), convert, "content binary"
    )
    write_files(converted, folder, ".warc.gz")
    return index.filter(index.fault.isNotNull()).select("path", "offset", "fault")


def _find_revisits_by_file(captures: DataFrame, rank: Column) -> DataFrame:
    sort_key = F.struct(rank.isNull(), rank, "path", "offset")
    payload_groups = captures.groupBy("payload_digest").agg(
        F.min_by(F.struct("record_id", "url", "date"), sort_key).alias("original"),
        F.count("*").alias("captures"),
    )
    duplicate_groups = payload_groups.filter(F.col("captures") > 1).drop("captures")
    return (
        skew_join(captures, duplicate_groups, "payload_digest")
        .filter(F.col("record_id") != F.col("original.record_id"))
        .groupBy("path")
        .agg(F.collect_list(F.struct("offset", "original")).alias("revisits"))
    )


def _convert_file(
    path: str, content: bytes, revisits: list | None, level: int
) -> Iterator[dict]:
    originals = {revisit["offset"]: revisit["original"] for revisit in revisits or []}
    records = (
        entry
        for entry in arc.read_records(path, content)
        if isinstance(entry, arc.Record)
    )
    converted = (
        _convert_to_warc(record, originals.get(record.offset)) for record in records
    )
    yield {"content": gzip_members(converted, level)}


def _convert_to_warc(record: arc.Record, original: dict | None) -> bytes:
    fields = {"WARC-Record-ID": record.record_id, "WARC-Date": record.date}
    if record.describes_file:
        version = " ".join(record.block.decode("latin-1").partition("\n")[0].split())
        metadata = {
            "format": "WARC File Format 1.1",
            "arc-file": record.url,
            "arc-version": version,
        }
        fields["Content-Type"] = "application/warc-fields"
        return _encode_record("warcinfo", fields, _encode_fields(metadata))

    http_head, payload = split_http(record.block)
    fields |= {
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": sha1_label(payload),
    }
    if record.ip not in ("-", "0", "0.0.0.0"):
        fields["WARC-IP-Address"] = record.ip
    if not http_head:
        has_mime_type = "/" in record.content_type
        fields["Content-Type"] = (
            record.content_type if has_mime_type else "application/octet-stream"
        )
        return _encode_record("resource", fields, payload)
    fields["Content-Type"] = "application/http;msgtype=response"
    if not original:
        return _encode_record("response", fields, record.block)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return _encode_record("revisit", fields, http_head)


def _encode_fields(fields: dict) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()


def _encode_record(record_type: str, fields: dict, block: bytes) -> bytes:
    block_fields = {
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    header = _encode_fields({"WARC-Type": record_type, **fields, **block_fields})
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header, block)


def read_warc(
    spark: SparkSession, source: str, include_payloads: bool = True
) -> DataFrame:
    """Read plain or gzipped WARC files at ``source`` into one ``RECORD_SCHEMA`` row per record.

    ``fault`` is null for valid records and set if a block fails its length or SHA-1 digest check.
    A file that cannot be read to the end produces a final row with only its path and a fault.
    Spark cannot prune the ``payload`` column, so disable ``include_payloads`` if it is not needed.
    """
    schema = f"{RECORD_SCHEMA}, payload binary" if include_payloads else RECORD_SCHEMA
    return map_files(read_files(spark, source), _read_file, schema)


def _read_file(path: str, content: bytes) -> Iterator[dict]:
    stream = open_content(content)
    try:
        for line in filter(bytes.strip, iter(stream.readline, b"")):
            fields = {}
            while field := stream.readline().strip():
                name, _, value = field.decode(errors="replace").partition(":")
                fields[name.lower()] = value.strip()
            length = fields.get("content-length", "")
            if not line.startswith(b"WARC/") or not re.fullmatch("[0-9]{1,18}", length):
                yield {"path": path, "fault": "no record header"}
                return
            yield {
                "path": path,
                **_parse_record(fields, read_block(stream, int(length))),
            }
    except STREAM_ERRORS:
        yield {"path": path, "fault": "damaged compression"}


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    columns = {column: fields.get(name) for column, name in _FIELDS.items()}
    digest = fields.get("warc-block-digest", "")
    if len(block) < int(fields["content-length"]):
        columns["fault"] = "shorter than its declared length"
    elif re.fullmatch("sha1:[A-Z2-7]{32}", digest) and digest != sha1_label(block):
        columns["fault"] = "wrong block digest"
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head, payload = split_http(block) if is_http else (b"", block)
    columns["http_head"] = http_head.decode("latin-1")
    return columns | {"payload_bytes": len(payload), "payload": payload}
