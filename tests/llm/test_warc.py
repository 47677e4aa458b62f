"""Tests for WARC processing. All pages, addresses and corrupt records are synthetic."""

from __future__ import annotations

import gzip
import json

import pytest

from tallyhouse.llm.derivatives import derive_records
from tallyhouse.llm.warc import (
    WarcRecord,
    digest,
    read_archives,
    build_response_records,
    write_archives,
)
from tallyhouse.llm.web_pages import decode_body, parse_html
from tests.support import to_multiset, write_files

HTML_PAGE = """<!DOCTYPE html><html><head><meta name=author content="A &amp; B"><title>Caf&eacute;
 menu</title><style>p{}</style><script>var t="</p>";</script></head><body><!-- <p>hidden --><h1>Tea</h1>
<P title="a > b">1 < 2 and <b>bo</b>ld<br>see <a href='/x?a=1&amp;b=2'>the <i>list</i></a><img src=cup.png>
<table><tr><td>a<td>b</table>"""
EXPECTED_TEXT = "Café menu\nTea\n1 < 2 and bold\nsee the list\na b"
HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b"
)
DATE = "2020-01-02T03:04:05Z"


def make_response_records(spark, rows: list[tuple]):
    schema = "capture_id long, url string, date string, http_head string, body string"
    return build_response_records(spark.createDataFrame(rows, schema))


def collect_derived_records(spark, records: list[bytes | None]) -> list:
    rows = [(record, "own", "own") for record in records]
    return derive_records(
        spark.createDataFrame(rows, "record binary, text string, error string")
    ).collect()


def test_parse_html_extracts_visible_text_and_links():
    page = parse_html(HTML_PAGE)
    assert (page.text, page.metas) == (
        EXPECTED_TEXT,
        [{"name": "author", "content": "A & B"}],
    )
    assert page.links == [
        {"path": "A@/href", "url": "/x?a=1&b=2", "text": "the list"},
        {"path": "IMG@/src", "url": "cup.png"},
    ]


@pytest.mark.parametrize(
    "opening", ["<script>", "<!--", "<a href='", "<a b=", "<title"]
)
def test_unclosed_markup_parses_in_linear_time(opening):
    assert parse_html("kept" + opening * 100_000).text == "kept"


def test_decode_body_handles_chunked_encoding_gzip_and_charsets():
    compressed = gzip.compress("café".encode("latin-1"))
    chunked = b"5\r\n%b\r\n%x;x=1\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    headers = [
        ("transfer-encoding", "chunked"),
        ("Content-Encoding", "gzip"),
        ("Content-Type", "a/b; charset=latin1"),
    ]
    assert decode_body(headers, chunked) == "café"
    assert (
        decode_body(
            [("Content-Type", "a/b; charset=none")], b"<meta charset='cp1252'>\x80"
        )[-1]
        == "€"
    )


def test_derived_records_reference_source_and_preserve_headers_and_digests(spark):
    records_df = make_response_records(
        spark, [(7, "http://a.example/", DATE, HTTP_HEADERS, HTML_PAGE)]
    )
    source = WarcRecord.parse(records_df.first().record)
    rows = derive_records(records_df).collect()
    metadata, conversion = (WarcRecord.parse(row.record) for row in rows)
    for row, derived in zip(rows, (metadata, conversion)):
        assert row.refers_to == derived["WARC-Refers-To"] == source["WARC-Record-ID"]
        assert row.record_id == derived["WARC-Record-ID"] != source["WARC-Record-ID"]
        assert row.block_digest == derived["WARC-Block-Digest"] == digest(derived.block)
        assert (
            row.payload_digest
            == derived["Source-Payload-Digest"]
            == digest(HTML_PAGE.encode())
        )
        assert (
            derived["WARC-Date"],
            derived["WARC-Target-URI"],
            row.source_intact,
        ) == (DATE, "http://a.example/", True)
    assert (conversion.block.decode(), conversion["Metadata-Record-ID"]) == (
        EXPECTED_TEXT,
        metadata["WARC-Record-ID"],
    )
    envelope = json.loads(metadata.block)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(source.fields)
    assert envelope["Payload-Metadata"]["HTTP-Response-Metadata"]["Headers"][
        "Set-Cookie"
    ] == ["a", "b"]
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_archive_round_trip_preserves_edge_case_large_and_duplicate_captures(
    spark, tmp_path
):
    captures = [(None,) * 5, (1, "http://a/\r\nWARC-Type: x", DATE, HTTP_HEADERS, "")]
    captures += [(2, None, None, HTTP_HEADERS, "<p>word" * 300_000)]
    records_df = make_response_records(
        spark,
        captures + [(3, "http://é/", DATE, HTTP_HEADERS, "a\r\n\r\nWARC/1.1\r\n")] * 2,
    )
    files_df = write_archives(records_df, str(tmp_path / "a crawl"))
    stored_df = read_archives(spark, str(tmp_path / "a crawl"))
    assert (
        to_multiset(stored_df.select("record")) == to_multiset(records_df)
        and files_df.groupBy().sum("n_records").first()[0] == 5
    )
    derived_df = derive_records(stored_df)
    assert to_multiset(
        derived_df.filter("record_type = 'conversion'").select("capture_id", "text")
    ) == to_multiset(
        [("1", ""), ("2", "\n".join(["word"] * 300_000)), *[("3", "a WARC/1.1")] * 2]
    )
    assert derived_df.filter("record_type = 'metadata' AND source_intact").count() == 5
    with pytest.raises(FileExistsError):
        write_archives(records_df, str(tmp_path / "a crawl"))


def test_handles_corrupt_and_unsupported_records(spark):
    def make_response(headers: bytes) -> bytes:
        return bytes(
            WarcRecord.create(
                {"WARC-Type": "response"},
                b"HTTP/1.1 200 OK\r\n%b\r\n\r\nbody" % headers,
            )
        )

    plain_text = make_response(b"Content-Type: text/plain")
    request = bytes(WarcRecord.create({"WARC-Type": "request"}, b"GET /"))
    compressed = make_response(b"Content-Type: text/html\r\nContent-Encoding: br")
    image = make_response(b"Content-Type: image/png")
    corrupted = plain_text.replace(b"body", b"bent")
    rows = collect_derived_records(
        spark, [None, plain_text[:-9], request, image, compressed, corrupted]
    )
    assert [
        (row.record_type, row.source_intact, row.text, row.error) for row in rows
    ] == [
        ("invalid", None, None, "not a WARC record"),
        ("invalid", None, None, "record is cut short"),
        ("metadata", True, None, None),
        ("metadata", True, None, "cannot undo content encoding br"),
        ("metadata", False, None, None),
        ("conversion", False, "bent", None),
    ]


def test_reads_complete_records_from_truncated_archive(spark, tmp_path):
    record = bytes(WarcRecord.create({"WARC-Type": "resource"}, b"content"))
    folder = write_files(
        tmp_path,
        {"a.warc": record + record[:-7], "b.warc.gz": gzip.compress(record) + b"junk"},
    )
    assert to_multiset(
        read_archives(spark, folder).selectExpr(
            "position", "record", "error IS NOT NULL"
        )
    ) == to_multiset([(0, record, False), (1, None, True)] * 2)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_archives(
            make_response_records(spark, []), str(tmp_path / "none")
        ).collect()
        == []
    )
    assert derive_records(read_archives(spark, str(tmp_path / "none"))).collect() == []
