"""Metadata and plain-text records derived from the responses of a web archive.

For each response the builder makes a ``metadata`` record (title, language, links and
text size) and a ``conversion`` record (the page as plain text). Both name the response
in WARC-Refers-To and keep its target, date and payload digest. Identifiers are made from
the response's own, so a task that runs again makes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"<(?:!--.*?(?:-->|$)|(script|style|template|noscript)\b[^>]*>.*?(?:</\1\s*>|$))", re.I | re.S)
TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title\s*>|$)", re.I | re.S)
LANGUAGE = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HEAD_END = re.compile(r"<(?:/head|body)\b[^>]*>", re.I)
BLOCK = re.compile(r"</?(?:address|article|aside|blockquote|br|div|dd|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
OPENING = re.compile(r"<(?!!--)")
CHARSET = re.compile(rb"<meta\b[^>]*?\bcharset\s*=\s*[\"']?\s*([\w.:-]+)", re.I)
# A page declares its charset within so many bytes, as the HTML standard asks.
DECLARATION_BYTES = 1024
RECORD = "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, headers map<string,string>, block binary"
CARRIED = {"target_uri": "WARC-Target-URI", "warc_date": "WARC-Date", "ip_address": "WARC-IP-Address", "payload_digest": "WARC-Source-Payload-Digest"}


def digest(data: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def decode(payload: bytes) -> str:
    """A page as text: UTF-8 where its bytes are that, else in the charset that it declares."""
    try:
        return payload.decode("utf-8")
    except UnicodeDecodeError:
        declared = CHARSET.search(payload[:DECLARATION_BYTES])
    name = declared[1].decode("ascii", "replace").lower() if declared else "utf-8"
    # Browsers read these names as Windows-1252, which has letters where Latin-1 has controls.
    name = "cp1252" if name in ("iso-8859-1", "latin1", "us-ascii", "ascii") else name
    try:
        return payload.decode(name, "replace")
    except (LookupError, UnicodeError):
        return payload.decode("utf-8", "replace")


def _without_open_end(page: str) -> str:
    """The page with each "<" after its last ">" as a character, as no tag can begin there.

    So every search for a tag's end finds one, and broken pages take no longer than others.
    """
    end = page.rfind(">") + 1
    return page[:end] + OPENING.sub("&lt;", page[end:])


def visible(page: str) -> str:
    """The page without scripts, styles, comments and other parts that aren't shown."""
    return _without_open_end(HIDDEN.sub(" ", _without_open_end(page)))


def plain_text(shown: str) -> str:
    """The text of a page without its hidden parts, a line for each block; tags may be unclosed."""
    head = HEAD_END.search(shown)
    body = shown[head.end() :] if head else _without_open_end(TITLE.sub(" ", shown))
    lines = html.unescape(TAG.sub(lambda tag: "\v" if BLOCK.match(tag[0]) else "", body)).split("\v")
    return "\n".join(line for line in (" ".join(x.split()) for x in lines) if line)


def page_facts(shown: str, text: str) -> bytes:
    """What a metadata record says of a page, as warc-fields lines."""
    tags = [tag[0] for tag in TAG.finditer(shown)]
    title, language = TITLE.search(shown), next(filter(None, map(LANGUAGE.match, tags)), None)
    fields = [("title", " ".join(html.unescape(title[1]).split()))] if title else []
    fields += [("language", language[1])] if language else []
    fields += [("text-length", str(len(text)))]
    fields += [("outlink", " ".join(html.unescape("".join(filter(None, m.groups()))).split())) for m in map(LINK.match, tags) if m]
    return "".join(f"{name}: {value}\r\n" for name, value in fields).encode("utf-8", "replace")


def _derive(response: dict) -> Iterator[tuple]:
    page = visible(decode(response["payload"] or b""))
    text = plain_text(page)
    kinds = (("metadata", "application/warc-fields", page_facts(page, text)), ("conversion", "text/plain; charset=UTF-8", text.encode("utf-8", "replace")))
    source = response["record_id"] or ""
    carried = {name: response[column] for column, name in CARRIED.items() if response[column] is not None}
    for kind, content_type, block in kinds:
        identity = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {response["target_uri"]} {kind}')}>"
        headers = {"WARC-Type": kind, "WARC-Record-ID": identity, "WARC-Refers-To": source, **carried}
        headers |= {"WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": str(len(block))}
        yield identity, kind, source, response["target_uri"], response["warc_date"], list(headers.items()), block


def _derive_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text, pair = pa.string(), pa.map_(pa.string(), pa.string())
    schema = pa.schema(list(zip(("record_id", "warc_type", "refers_to", "target_uri", "warc_date", "headers", "block"), (text,) * 5 + (pair, pa.binary()), strict=True)))
    for batch in batches:
        for at in range(0, len(batch), 256):
            records = [record for response in batch.slice(at, 256).to_pylist() for record in _derive(response)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records, strict=True), schema.types, strict=True)], schema=schema)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each response: metadata and conversion.

    ``responses``: record_id, target_uri, warc_date, ip_address, payload_digest (strings)
    and payload (binary, the HTML); other columns are ignored. Headers that the response
    lacks are left out. A null payload reads as an empty page, which gives records with an
    empty text. A response that occurs twice gives its records twice, with the same ids. Bytes
    that aren't UTF-8 are read in the charset that the page declares. Long pages and unclosed
    tags take time in proportion to their size. No responses give no records.
    """
    return responses.select("record_id", *CARRIED, "payload").mapInArrow(_derive_all, RECORD)


def as_warc(records: DataFrame) -> DataFrame:
    """Adds ``warc``: each record as the bytes of a WARC/1.1 record, ready to be written one after another."""
    lines = F.array_join(F.transform(F.map_entries("headers"), lambda h: F.concat(h["key"], F.lit(": "), h["value"], F.lit("\r\n"))), "")
    head = F.encode(F.concat(F.lit("WARC/1.1\r\n"), lines, F.lit("\r\n")), "UTF-8")
    return records.withColumn("warc", F.concat(head, "block", F.encode(F.lit("\r\n\r\n"), "UTF-8")))
