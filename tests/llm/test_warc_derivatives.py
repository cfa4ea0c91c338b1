"""Records derived from pages that are made up for these tests, broken ones included."""

from __future__ import annotations

import time

import pytest

from cairn.llm.warc_derivatives import decode, derive_records, page_facts, plain_text, visible

RESPONSE = "record_id string, target_uri string, warc_date string, ip_address string, payload_digest string, payload binary, headers string"


def test_plain_text_of_a_broken_page():
    page = "<html><head><title>T</title><style>p{}</style></head><body><p>One &amp; two<br>three<script>var a='<p>'</script><p>four"
    assert plain_text(visible(page)) == "One & two\nthree\nfour"
    assert plain_text(visible("a > b <i>and</i> c < d <!-- gone")) == "a > b and c < d"
    assert plain_text(visible("<p>shown<script>never closed")) == "shown"


def test_facts_of_a_page():
    page = visible("<html lang='de'><title>My\n page</title><a class=x href=\"/a?b&amp;c\">1</a><a name=n>2</a><A HREF=/d>3</A><!-- <a href=/no> -->")
    assert page_facts(page, "123").decode().split("\r\n") == ["title: My page", "language: de", "text-length: 3", "outlink: /a?b&c", "outlink: /d", ""]


@pytest.mark.parametrize("piece", ["<a ", "<script ", "<title ", "<html ", "<!-- ", "</p ", "<a href=", "<body "])
@pytest.mark.parametrize("end", ["", ">", "<p>", "<script></script>", "<title></title>"])
def test_a_megabyte_of_unclosed_tags_takes_seconds(piece, end):
    began = time.process_time()
    page = visible(piece * (1_000_000 // len(piece)) + end)
    page_facts(page, plain_text(page))
    assert time.process_time() - began < 10


def test_charsets():
    page = '<meta http-equiv=Content-Type content="text/html; charset={}">Größe – привет'
    assert decode(page.format("koi8-r").encode("utf-8")).endswith("Größe – привет")
    assert decode(page.format("koi8-r").encode("koi8-r", "ignore")).endswith("привет")
    assert decode("<meta charset='ISO-8859-1'>Größe –".encode("cp1252")).endswith("Größe –")
    for unknown in ("no-such-charset", "hex", "idna", "undefined"):
        assert decode(f"<meta charset={unknown}>".encode() + b"a\xffb").endswith("a\ufffdb")


def test_records_of_odd_responses(spark):
    rows = [("<r1>", "http://a", "2024", None, "sha1:X", b"<p>text", "clash"), ("<r1>", "http://a", "2024", None, "sha1:X", b"<p>text", "clash"), (None,) * 7]
    responses = spark.createDataFrame(rows, RESPONSE)
    got = derive_records(responses).collect()
    assert len(got) == 6 and len({r.record_id for r in got}) == 4
    for r in got:
        assert r.headers["WARC-Refers-To"] == r.refers_to and int(r.headers["Content-Length"]) == len(r.block)
        assert r.headers.get("WARC-Source-Payload-Digest") == ("sha1:X" if r.refers_to else None)
    assert sorted(bytes(r.block) for r in got if r.warc_type == "conversion") == [b"", b"text", b"text"]
    assert derive_records(responses.limit(0)).count() == 0
