"""Derivatives of archived web responses: linked metadata records and plain-text conversion records.

Records follow the WARC 1.0 layout. Each derived record names the response it comes from in
``WARC-Refers-To`` and repeats its address, date and payload digest, so a text can be traced back to the
bytes it was made from.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|title|body|head)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CHARSET = re.compile(r"charset=\"?([\w-]+)", re.I)

SCHEMA = ("record_id string, type string, refers_to string, target_uri string, date string, "
          "source_digest string, block_digest string, headers map<string,string>, block string")


def digest(data: bytes) -> str:
    """A labelled SHA-1, as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(page: str) -> str:
    """All visible text of a page, one line per block."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _UNSEEN.sub("", page))))
    return "\n".join(line for line in (" ".join(row.split()) for row in text.split("\n")) if line)


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, header fields in order, and payload of an HTTP response; a broken one is all payload."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *fields = head.decode("latin-1").split("\r\n")
    return status, [(k.strip(), v.strip()) for k, _, v in (f.partition(":") for f in fields)], payload


def derive(record_id: str | None, uri: str | None, date: str | None, payload_digest: str | None,
           block: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one response."""
    status, fields, payload = split_response(block or b"")
    kind = next((v for k, v in fields if k.lower() == "content-type"), "")
    charset = _CHARSET.search(kind)
    try:
        page = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = payload.decode("utf-8", "replace")
    source = payload_digest or digest(payload)
    title = _TITLE.search(page)
    about = json.dumps({
        "status": status, "headers": fields, "title": html.unescape(title[1]).strip() if title else None,
        "links": [html.unescape(a or b or c) for a, b, c in _LINK.findall(page)], "payload_length": len(payload),
    }, ensure_ascii=False)
    made = []
    for what, content_type, text in (("metadata", "application/json", about), ("conversion", "text/plain", plain_text(page))):
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {uri} {date} {source} {what}')}>"
        data = text.encode("utf-8", "replace")
        headers = {"WARC-Type": what, "WARC-Record-ID": own, "WARC-Refers-To": record_id, "WARC-Target-URI": uri,
                   "WARC-Date": date, "WARC-Payload-Digest": source, "WARC-Block-Digest": digest(data),
                   "Content-Type": content_type, "Content-Length": str(len(data))}
        made.append({"record_id": own, "type": what, "refers_to": record_id, "target_uri": uri, "date": date,
                     "source_digest": source, "block_digest": headers["WARC-Block-Digest"],
                     "headers": [(k, v) for k, v in headers.items() if v is not None], "block": data.decode()})
    return made


_ARROW = pa.schema([*((name, pa.string()) for name in (
    "record_id", "type", "refers_to", "target_uri", "date", "source_digest", "block_digest")),
    ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.string())])


def _derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500).to_pylist()
            yield pa.RecordBatch.from_pylist([made for r in rows for made in derive(**r)], schema=_ARROW)


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records per response: ``metadata`` (JSON of status, headers, title and links) and ``conversion`` (text).

    ``responses`` has ``record_id``, ``uri``, ``date``, ``payload_digest`` and ``block`` (the HTTP response as
    bytes). A missing digest is computed; other NULLs leave out their header and count as an empty block.
    Record ids are derived from the source, so a repeated response gives the same records again. Other
    columns are ignored; an empty table gives no records.
    """
    return responses.select("record_id", "uri", "date", "payload_digest", "block").mapInArrow(_derived, SCHEMA)


def write_records(records: DataFrame, path: str) -> None:
    """Writes records as compressed WARC files, one per task."""
    lines = F.array_join(F.transform(F.map_entries("headers"), lambda e: F.concat(e["key"], F.lit(": "), e["value"])), "\r\n")
    records.select(F.concat(F.lit("WARC/1.0\r\n"), lines, F.lit("\r\n\r\n"), "block")).write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
