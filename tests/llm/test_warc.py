"""Tests for the format, references and content of WARC records derived from synthetic captures."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zlib
from http.client import parse_headers

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sortyard.llm.markup import parse_page, parse_page_segments
from sortyard.llm.warc import derive_records, read_archives, write_archives
from tests.llm.corpora import to_multiset, add_conflicting_columns

PAGE_HTML = (
    "<!DOCTYPE html><html><head><title>Caf&eacute;\n menu</title><meta name=robots content='none'>"
    '<style>p{}</style><script>var a="</p>";</script></head><body><!-- <p>hidden -->'
    '<h1>Thé &amp; <b>caf</b>é</h1><p title="a > b">1 < 2<br>it\'s '
    '<A HREF="/x?a=1&amp;b=2">here</A><img src=i.png>'
)
EXPECTED_TEXT = "Thé & café\n1 < 2\nit's here"
HTML_CONTENT_TYPE_HEADER = "Content-Type: text/html"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_warc_record(name, headers, payload, kind="response", digest=None):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id: <urn:{name}>\r\n"
        f"WARC-Date: 2020-02-02T00:00:00Z\r\nWARC-Target-URI: http://example.org/{name}\r\n"
        f"X-Note: folded\r\n over lines\r\nWARC-Block-Digest: {digest or sha1(block)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def read_records(content):
    stream = io.BytesIO(content)
    while version := stream.readline():
        fields = parse_headers(stream)
        block = stream.read(int(fields["Content-Length"]))
        assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
        assert fields["WARC-Block-Digest"] == sha1(block)
        yield fields, block.decode()


def run_derive_records(spark, records):
    df = spark.createDataFrame(list(enumerate(records)), "number int, record binary")
    conflicting_df = add_conflicting_columns(df).withColumn("Problem", df["number"])
    return derive_records(conflicting_df, "number", "Problem", "record")


def test_derived_records_reference_response_and_preserve_headers(spark):
    source = make_warc_record(
        "a",
        f"{HTML_CONTENT_TYPE_HEADER}\r\nSet-Cookie: 1\r\nSet-Cookie: 2",
        PAGE_HTML.encode(),
    )
    rows = (
        run_derive_records(spark, [source, source])
        .orderBy("number", "record_type")
        .collect()
    )
    assert [row[1:] for row in rows[:2]] == [row[1:] for row in rows[2:]]
    (conversion, text), (metadata, metadata_body) = read_records(
        rows[0].record + rows[1].record
    )
    for row, fields in zip(rows, (conversion, metadata)):
        assert (row.record_type, row.record_id) == (
            fields["WARC-Type"],
            fields["WARC-Record-ID"],
        )
        assert row.refers_to == fields["WARC-Refers-To"] == "<urn:a>"
        assert row.target_uri == fields["WARC-Target-URI"] == "http://example.org/a"
        assert fields["WARC-Date"] == "2020-02-02T00:00:00Z"
        assert (row.source_digest, row.source_intact) == (
            sha1(PAGE_HTML.encode()),
            True,
        )
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != rows[1].record_id
    )
    metadata_body = json.loads(metadata_body)
    assert (
        text == EXPECTED_TEXT
        and ["X-Note", "folded over lines"] in metadata_body["warc"]["headers"]
    )
    assert metadata_body["http"]["headers"][1:] == [
        ["Set-Cookie", "1"],
        ["Set-Cookie", "2"],
    ]
    assert metadata_body["html"] == {
        "title": "Café menu",
        "metas": [{"name": "robots", "content": "none"}],
        "links": [["a", "/x?a=1&b=2"], ["img", "i.png"]],
    }


def test_file_round_trip_decodes_http_encodings_and_charsets(spark, tmp_path):
    compressed = gzip.compress(PAGE_HTML.encode())
    chunks = b"5;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    text_with_warc_marker = "a <b>\r\n\r\nWARC/1.1\r\n"
    encoding_headers = "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
    cases = {
        "chunked": (
            f"{HTML_CONTENT_TYPE_HEADER}\r\n{encoding_headers}",
            chunks,
            EXPECTED_TEXT,
        ),
        "latin": (
            f"{HTML_CONTENT_TYPE_HEADER}; charset=ISO-8859-1",
            PAGE_HTML.encode("latin-1"),
            EXPECTED_TEXT,
        ),
        "meta": (
            f"{HTML_CONTENT_TYPE_HEADER}; charset=hex",
            "<meta charset=koi8-r>да".encode("koi8-r"),
            "да",
        ),
        "broken": (HTML_CONTENT_TYPE_HEADER, b"a\xffb", "a\ufffdb"),
        "plain": (
            "Content-Type: text/plain",
            text_with_warc_marker.encode(),
            text_with_warc_marker,
        ),
        "empty": (HTML_CONTENT_TYPE_HEADER, b"", ""),
        "long": (
            HTML_CONTENT_TYPE_HEADER,
            b"<p>line" * 300_000,
            "\n".join(["line"] * 300_000),
        ),
    }
    records = [make_warc_record(name, *case[:2]) for name, case in cases.items()]
    (tmp_path / "a crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )
    (tmp_path / "cut off.warc").write_bytes(
        b"stray\n".join([*records[:2], records[2][:40]])
    )
    derived = derive_records(read_archives(spark, f"{tmp_path}/*.warc*"))
    write_archives(derived, str(tmp_path / "out"))
    files = (tmp_path / "out" / "record_type=conversion").glob("part-*.gz")
    written = read_records(
        b"".join(gzip.decompress(file.read_bytes()) for file in files)
    )
    assert to_multiset(
        (fields["WARC-Refers-To"], text) for fields, text in written
    ) == to_multiset((f"<urn:{name}>", case[2]) for name, case in cases.items())


def test_reports_malformed_and_unconvertible_records(spark):
    records = [
        None,
        b"",
        make_warc_record("cut", HTML_CONTENT_TYPE_HEADER, b"0123456789")[:-9],
        make_warc_record("request", HTML_CONTENT_TYPE_HEADER, b"", kind="request"),
        make_warc_record(
            "image", "Content-Type: image/png", b"\x89PNG", digest="md5:00"
        ),
        make_warc_record(
            "coded",
            f"{HTML_CONTENT_TYPE_HEADER}\r\nContent-Encoding: br",
            b"?",
            digest="crc:0",
        ),
    ]
    actual = run_derive_records(spark, records).select(
        "number", "record_type", "source_intact", "problem"
    )
    assert sorted(actual.collect()) == [
        (0, None, None, "no WARC header"),
        (1, None, None, "no WARC header"),
        (2, None, None, "the block is cut off"),
        (4, "metadata", False, None),
        (5, "metadata", None, "the payload cannot be read as br"),
    ]
    assert run_derive_records(spark, []).isEmpty()


def test_decompresses_all_members_and_reports_truncation(spark):
    first = gzip.compress(b"<p>one")
    second = gzip.compress(b"<p>two")
    cases = [
        ("gzip", first + second + b"\0\r\n", "one\ntwo", None),
        ("gzip", first + second[:10], "one", "the gzip payload is cut off"),
        ("gzip", first[:-4], "one", "the gzip payload is cut off"),
        ("gzip", first + b"junk", "one", "the payload cannot be read as gzip"),
        ("gzip", b"", "", None),
        ("deflate", zlib.compress(b"one"), "one", None),
        ("deflate", zlib.compress(b"one", wbits=-15), "one", None),
    ]
    records = [
        make_warc_record(
            "a", f"{HTML_CONTENT_TYPE_HEADER}\r\nContent-Encoding: {case[0]}", case[1]
        )
        for case in cases
    ]
    rows = run_derive_records(spark, records).orderBy("number", "record_type").collect()
    texts = [text for row in rows[::2] for _, text in read_records(row.record)]
    assert list(zip(texts, (row.problem for row in rows[1::2]))) == [
        case[2:] for case in cases
    ]


def test_large_decompressed_payload_is_converted_in_segments(spark):
    line = "é" * 4999 + "!"
    page = f"<title>Long</title>{f'<p>{line}' * 7000}<a href=end>"
    source = make_warc_record(
        "a",
        f"{HTML_CONTENT_TYPE_HEADER}\r\nContent-Encoding: gzip",
        gzip.compress(page.encode(), 1),
    )
    rows = run_derive_records(spark, [source]).collect()
    assert [row.problem for row in rows] == [None] * 3
    (first, head), (last, tail), (_, metadata_body) = read_records(
        b"".join(row.record for row in rows)
    )
    expected_content = "\n".join([line] * 7000).encode()
    assert sha1((head + tail).encode()) == sha1(expected_content)
    assert (first["WARC-Type"], first["WARC-Segment-Number"]) == ("conversion", "1")
    assert (last["WARC-Type"], last["WARC-Segment-Number"]) == ("continuation", "2")
    assert last["WARC-Segment-Origin-ID"] == first["WARC-Record-ID"]
    assert last["WARC-Segment-Total-Length"] == str(len(expected_content))
    assert json.loads(metadata_body)["html"] == {
        "title": "Long",
        "metas": [],
        "links": [["a", "end"]],
    }


def test_parsing_is_independent_of_segment_boundaries():
    html = f"{PAGE_HTML} a | b &nbsp; <p> <p> c <i> </i> d&#33; "
    page = parse_page(html)
    for size in range(1, len(html)):
        segments = list(
            parse_page_segments(
                html[start : start + size] for start in range(0, len(html), size)
            )
        )
        assert "".join(segment.text for segment in segments) == page.text
        assert [link for segment in segments for link in segment.links] == page.links


@pytest.mark.parametrize(
    "opening", ["<", "<a ", '<a b="', "<!--", "<script>", "<a b= ", "&#9", "9"]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    assert parse_page("seen<p>&#" + opening * 200_000).text.startswith("seen")


@given(
    st.lists(st.sampled_from([*"<>/='\" a&#;1", "<title", "<meta ", "<a href", "--"]))
)
def test_parses_arbitrary_markup(fragments):
    assert "\n\n" not in parse_page("".join(fragments)).text
