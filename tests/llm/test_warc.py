"""Tests for WARC I/O and derivative records. All records are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import json
import zlib
from collections import Counter
from email.parser import BytesHeaderParser
from hashlib import sha1

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clicksieve.llm.web.warc import (
    build_derivatives,
    build_record_derivatives,
    read_warc,
    write_warc,
)
from clicksieve.llm.web.warc_format import compute_digest, format_record
from clicksieve.session import create_small_df
from tests.helpers import count_rows, get_physical_plan
from tests.llm.corpora import with_conflicting_columns

PAGE_HTML = '<title>Café</title><script>x</script><p>Crème &amp; <a href="/a?b=1&amp;c">thé</a><p>fin'
EXPECTED_TEXT = "Crème & thé\nfin"


def response(
    body: bytes, *http_headers: str, no: int = 1, entity: bytes | None = None
) -> bytes:
    http_head = "\r\n".join(
        ["HTTP/1.1 200 OK", *(http_headers or ["Content-Type: text/html"]), "", ""]
    )
    warc_headers = [
        ("WARC-Type", "response"),
        ("WARC-Record-ID", f"<urn:test:{no}>"),
        ("WARC-Date", "2024-01-02T03:04:05Z"),
        ("WARC-Target-URI", f"https://example.org/{no}"),
        ("WARC-Payload-Digest", compute_digest(entity or body)),
    ]
    return format_record(warc_headers, http_head.encode() + body)


def parse_and_validate_record(record: bytes) -> tuple[dict, bytes]:
    """Parse a record with the standard library, and check its length and digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(BytesHeaderParser().parsebytes(head.removeprefix(b"WARC/1.1\r\n")))
    block = rest[:-4]
    assert rest[-4:] == b"\r\n\r\n" and int(headers["Content-Length"]) == len(block)
    assert (
        headers["WARC-Block-Digest"]
        == "sha1:" + base64.b32encode(sha1(block).digest()).decode()
    )
    return headers, block


def test_derivatives_are_linked_and_preserve_source_metadata():
    record = response(
        PAGE_HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b,\r\n c",
    )
    source = parse_and_validate_record(record)[0]
    (metadata, metadata_json), (conversion, text) = (
        parse_and_validate_record(d.record) for d in build_record_derivatives(record)
    )
    assert (metadata["WARC-Type"], conversion["WARC-Type"], text.decode()) == (
        "metadata",
        "conversion",
        EXPECTED_TEXT,
    )
    for headers in (metadata, conversion):
        assert headers["WARC-Refers-To"] == source["WARC-Record-ID"]
        assert all(
            headers[name] == source[name] for name in ("WARC-Date", "WARC-Target-URI")
        )
        assert all(
            headers[f"Source-{part}-Digest"] == source[f"WARC-{part}-Digest"]
            for part in ("Block", "Payload")
        )
    envelope = json.loads(metadata_json)
    assert (
        envelope["conversion_record"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    assert dict(envelope["warc_headers"]) == source and envelope["digests_match"]
    assert envelope["http"]["headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert envelope["html"] == {"title": "Café", "links": ["/a?b=1&c"]}


def test_decodes_transfer_content_and_character_encodings():
    gzipped = gzip.compress(PAGE_HTML.encode())
    chunked = b"5;note\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    for record in (
        response(
            chunked,
            "Transfer-Encoding: chunked",
            "content-encoding: GZIP",
            entity=gzipped,
        ),
        response(zlib.compress(PAGE_HTML.encode())[2:-4], "Content-Encoding: deflate"),
        response(
            PAGE_HTML.encode(),
            "Transfer-Encoding: chunked",
            "Content-Type: text/html; charset=none-such",
        ),
        response(
            PAGE_HTML.encode("latin-1"), 'Content-Type: text/html; charset="ISO-8859-1"'
        ),
        response(f"<meta charset=cp1252>{PAGE_HTML}".encode("cp1252")),
    ):
        conversion = build_record_derivatives(record)[1]
        assert (
            parse_and_validate_record(conversion.record)[1].decode() == EXPECTED_TEXT
            and conversion.digests_match
        )


def test_reports_corrupt_records():
    def summarize_derivatives(record: bytes) -> list[tuple]:
        return [
            (d.warc_type, d.digests_match, bool(d.problem))
            for d in build_record_derivatives(record, 1_000)
        ]

    corrupted = response(b"abc").replace(b"abc", b"abd")
    assert summarize_derivatives(corrupted) == [
        ("metadata", False, False),
        ("conversion", False, False),
    ]
    assert summarize_derivatives(response(b"\x89PNG", "Content-Type: image/png")) == [
        ("metadata", True, False)
    ]
    assert summarize_derivatives(response(b"abc", "Content-Encoding: gzip")) == [
        ("metadata", True, True)
    ]
    assert summarize_derivatives(
        response(gzip.compress(b"a" * 1_001), "Content-Encoding: gzip")
    ) == [("metadata", True, True)]
    assert summarize_derivatives(response(b"abcdefgh")[:-8]) == [(None, None, True)]
    assert (
        summarize_derivatives(format_record([("WARC-Type", "request")], b"GET /")) == []
    )


@given(st.integers(0, 400), st.integers(0, 20), st.binary(max_size=8))
def test_arbitrary_corruption_does_not_raise(start, length, noise):
    record = response(PAGE_HTML.encode())
    for derivative in build_record_derivatives(
        record[:start] + noise + record[start + length :]
    ):
        assert derivative.record or derivative.problem


def test_handles_edge_case_rows(spark):
    long_page = response(b"<p>word " * 300_000, no=3)
    rows = [
        (1, None),
        (2, b""),
        (3, long_page),
        *[(None, response(b""))] * 2,
        (5, format_record([], b"")),
    ]
    records_df = with_conflicting_columns(
        create_small_df(spark, rows, "no int, record binary")
    ).selectExpr("*", "1 AS problem")
    derivatives_df = build_derivatives(records_df, carry=["no"])
    expected_types = [
        (row_id, warc_type)
        for row_id in (3, None, None)
        for warc_type in ("metadata", "conversion")
    ]
    assert count_rows(derivatives_df.select("no", "warc_type")) == Counter(
        [(1, None), (2, None), *expected_types]
    )
    assert (
        derivatives_df.filter("no = 3 AND warc_type = 'conversion'")
        .first()
        .record.count(b"word")
        == 300_000
    )
    assert (
        "Exchange" not in get_physical_plan(derivatives_df)
        and build_derivatives(records_df.limit(0)).isEmpty()
    )


@pytest.mark.parametrize("compress", [True, False])
def test_write_and_read_round_trip(spark, tmp_path, compress):
    nested_warc = response(
        b"\x00\xff\r\n\r\n" + response(b"inner") * 2, "Content-Type: application/warc"
    )
    records = [response(PAGE_HTML.encode() * i, no=i) for i in range(40)] + [
        nested_warc,
        format_record([], b""),
        nested_warc,
    ]
    records_df = create_small_df(
        spark, zip([*records, None]), "record binary"
    ).coalesce(2)
    write_warc(records_df, str(tmp_path / "out"), compress)
    assert count_rows(
        read_warc(spark, str(tmp_path / "out")).select("record")
    ) == Counter(zip(records))


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    records = [response(b"first"), response(b"x" * 2**24), response(b"last")]
    write_warc(
        create_small_df(spark, zip(records), "record binary").coalesce(1),
        str(tmp_path / "out"),
    )
    (archive,) = (path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz"))
    assert zlib.decompressobj(wbits=31).decompress(archive) == records[0]
    assert gzip.decompress(archive) == b"".join(records)


def test_uncompressed_file_is_split_across_partitions(spark, tmp_path, configure):
    records = [response(PAGE_HTML.encode() * i, no=i) for i in range(60)]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    configure("spark.sql.files.maxPartitionBytes", "20000")
    records_df = read_warc(spark, str(tmp_path / "crawl.warc"))
    assert count_rows(records_df.select("record")) == Counter(zip(records))
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 5
