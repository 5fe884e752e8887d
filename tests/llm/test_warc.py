"""Tests for ARC conversion and WARC reading on synthetic archives, some deliberately corrupted."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from medlattice.llm.warc import convert_arc, read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Binary payload containing bytes that look like the header of another record.
EDGE_CASE_PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://x.example/ 0 20010101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"
)


def arc_file(version, captures):
    v2_fields = b" 200 - - 0 test.arc" if version == 2 else b""
    file_header = (
        b"filedesc://test.arc",
        b"20010101000000",
        b"text/plain",
        b"%d 0 Test\nURL\n" % version,
    )
    return b"".join(
        b"%b 192.0.2.7 %b %b%b %d\n%b\n"
        % (url, date, content_type, v2_fields, len(block), block)
        for url, date, content_type, block in [file_header, *captures]
    )


def page(name, day, payload):
    return (
        b"http://a.example/" + name,
        b"200102%02d030405" % day,
        b"text/html",
        HTTP_HEADER + payload,
    )


@pytest.fixture
def convert(spark, tmp_path_factory):
    def run_conversion(files, **settings):
        input_dir = tmp_path_factory.mktemp("arc")
        output_dir = tmp_path_factory.mktemp("out") / "warc"
        for i, content in enumerate(files):
            (input_dir / f"{i}.arc").write_bytes(content)
        faults = convert_arc(
            spark, str(input_dir), str(output_dir), **settings
        ).collect()
        return (
            read_warc(spark, str(output_dir)).collect(),
            sorted(row.fault for row in faults),
            output_dir,
        )

    return run_conversion


def test_converts_arc_v1_and_v2_losslessly(convert):
    payloads = {
        b"tricky": EDGE_CASE_PAYLOAD,
        b"empty": b"",
        b"a b\xe9": b"spaced",
        b"long": b"x" * (17 << 20),
    }
    pages = [page(name, 1, payload) for name, payload in payloads.items()]
    dns_capture = (
        b"dns:a.example",
        b"20010201",
        b"text/dns; a=b",
        b"a.example. IN A 192.0.2.7",
    )
    files = [
        arc_file(1, [*pages[:2], dns_capture]),
        gzip.compress(arc_file(2, pages[2:])),
        b"",
    ]
    records, faults, output_dir = convert(files)
    assert not faults and not any(record.fault for record in records)
    assert sorted(r.record_type for r in records) == [
        "resource",
        *["response"] * 4,
        *["warcinfo"] * 2,
    ]
    assert len({record.record_id for record in records}) == len(records)
    responses_by_name = {
        r.url.rpartition("/")[2]: r for r in records if r.record_type == "response"
    }
    for name, payload in zip(
        ["tricky", "empty", "a%20b%E9", "long"], payloads.values(), strict=True
    ):
        record, digest = (
            responses_by_name[name],
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        assert (record.payload, record.payload_digest) == (payload, f"sha1:{digest}")
        assert (record.date, record.ip) == ("2001-02-01T03:04:05Z", "192.0.2.7")
        assert record.http_head == HTTP_HEADER.decode()
    gzip_member_count = 0
    for remaining in (file.read_bytes() for file in output_dir.glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            record, remaining, gzip_member_count = (
                decompressor.decompress(remaining),
                decompressor.unused_data,
                gzip_member_count + 1,
            )
            assert not record or (
                record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            )
    assert gzip_member_count >= len(records)


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (lambda: {}, {"late": "early", "tied": "early", "small2": "small1"}),
        (
            lambda: {"revisit_from_bytes": 2, "rank": F.length("url")},
            {"early": "late", "tied": "late"},
        ),
        (lambda: {"revisit_from_bytes": None}, {}),
    ],
)
def test_deduplicates_payloads_into_revisit_records(convert, settings, expected):
    v1_pages = [
        page(b"late", 9, b"same"),
        page(b"small1", 1, b"s"),
        page(b"small2", 2, b"s"),
    ]
    v2_pages = [page(b"early", 2, b"same"), page(b"tied", 2, b"same")]
    records, _, _ = convert(
        [arc_file(1, v1_pages), arc_file(2, v2_pages)], **settings()
    )
    names_by_id = {r.record_id: r.url.rpartition("/")[2] for r in records if r.url}
    revisits = [record for record in records if record.record_type == "revisit"]
    assert {
        names_by_id[r.record_id]: names_by_id[r.refers_to] for r in revisits
    } == expected
    assert all(
        (r.http_head, r.payload) == (HTTP_HEADER.decode(), b"") for r in revisits
    )


def test_reports_corruption_and_converts_valid_records(convert):
    malformed_arc = (
        arc_file(1, [page(b"a", 1, b"a")])
        + b"noise\nmore\n"
        + arc_file(1, [page(b"b", 1, b"b")])
    )
    truncated_arc = arc_file(2, [page(b"c", 1, b"c"), page(b"lost", 1, b"lost")])[:-4]
    records, faults, _ = convert(
        [malformed_arc, truncated_arc, gzip.compress(arc_file(1, []))[:-9]]
    )
    assert sorted(r.payload for r in records if r.record_type == "response") == [
        b"a",
        b"b",
        b"c",
    ]
    assert faults == [
        "damaged compression",
        "no header line",
        "shorter than its declared length",
    ]


def test_reader_detects_digest_mismatch_and_non_warc_data(spark, convert, tmp_path):
    _, _, output_dir = convert([arc_file(1, [page(b"a", 1, b"original")])])
    decompressed = gzip.decompress(
        b"".join(file.read_bytes() for file in output_dir.glob("*.warc.gz"))
    )
    (tmp_path / "changed.warc").write_bytes(
        decompressed.replace(b"original", b"tampered") + b"noise"
    )
    faults = [record.fault for record in read_warc(spark, str(tmp_path)).collect()]
    assert faults == [None, "wrong block digest", "no record header"]


def test_empty_directory_produces_no_records(convert):
    assert convert([])[:2] == ([], [])
