"""Derived records of web archives: metadata and plain-text conversions of responses.

Both kinds refer to the response they come from, and keep its address, date and
payload digest, so a derivative can always be traced to the capture.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

# Parts of a page that carry no text, tags that end a line, and all other markup.
UNREAD = re.compile(r"<!--.*?-->|<(script|style|template|noscript|head)\b.*?</\1\s*>", re.S | re.I)
BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|"
                    r"pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
MARKUP = re.compile(r"<[!/?a-zA-Z][^>]*>")

CHARSET = re.compile(r"charset=\"?([\w.:-]+)", re.I)

# Types that are read as text, and the line before a part of a chunked transfer.
TEXT_TYPES = re.compile(r"\s*(?:text/|application/(?:[\w.-]+\+)?(?:xml|json|xhtml|javascript|x-javascript)\b)", re.I)
CHUNK = re.compile(rb"\s*([0-9a-fA-F]+)\s*(?:;[^\r]*)?")

SCHEMA = ("source_id string, record_type string, record_id string, refers_to string, target_uri string, "
          "record_date string, content_type string, source_digest string, block_digest string, block string, record binary")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and payload of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)], payload


def unchunked(payload: bytes) -> bytes:
    """A payload without the sizes that a chunked transfer puts between its parts; what is cut off stays cut off."""
    if not CHUNK.match(payload, 0, max(payload.find(b"\r\n"), 0)):
        return payload  # its sizes are gone already
    parts, at = [], 0
    while (line := payload.find(b"\r\n", at)) >= 0:
        size = CHUNK.match(payload, at, line)
        length = int(size[1], 16) if size else 0
        if not length:
            break
        parts.append(payload[line + 2:line + 2 + length])
        at = line + 2 + length + 2
    return b"".join(parts)


def decoded(payload: bytes, encodings: str) -> bytes | None:
    """The payload before it was compressed, as far as it arrived; None for an encoding that cannot be read here."""
    for name in reversed([name.strip().lower() for name in encodings.split(",") if name.strip()]):
        if name in ("gzip", "x-gzip", "deflate"):
            for form in (47, -15):  # with the header of either format, or with none
                try:
                    payload = zlib.decompressobj(form).decompress(payload)
                    break
                except zlib.error:
                    continue
            else:
                return None
        elif name == "zstd":
            try:
                payload = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
            except zstandard.ZstdError:
                return None
        elif name != "identity":
            return None
    return payload


def is_text(payload: bytes, content_type: str) -> bool:
    """Whether a payload can be read as text: by its type, or if none is given, by the absence of zero bytes."""
    return bool(TEXT_TYPES.match(content_type)) if content_type else b"\0" not in payload


def plain_text(payload: bytes, content_type: str) -> str:
    """Readable text of an HTML or text payload, one line per block."""
    charset = CHARSET.search(content_type)
    try:
        text = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # an unknown charset name
        text = payload.decode("utf-8", "replace")
    if "html" in content_type.lower():
        text = html.unescape(MARKUP.sub("", BREAKS.sub("\n", UNREAD.sub(" ", text))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def write_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """A WARC 1.1 record, ready to be appended to an archive file."""
    lines = [*headers, ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines).encode() + b"\r\n" + block + b"\r\n\r\n"


def derive(source_id: str, target_uri: str, record_date: str, block: bytes) -> Iterator[tuple]:
    """The metadata record of one response, and its conversion record if it holds text."""
    status, headers, payload = split_response(block)
    given = {name.lower(): value for name, value in reversed(headers)}
    content_type = given.get("content-type", "")
    if "chunked" in given.get("transfer-encoding", "").lower():
        payload = unchunked(payload)
    source_digest = digest(payload)
    fields = [("http-status", status), *((f"http-header-{name.lower()}", value) for name, value in headers),
              ("payload-digest", source_digest), ("payload-length", str(len(payload)))]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in fields)
    derived = [("metadata", "application/warc-fields", metadata)]
    body = decoded(payload, given.get("content-encoding", ""))
    if body is not None and is_text(body, content_type):
        derived.append(("conversion", "text/plain; charset=utf-8", plain_text(body, content_type)))
    for kind, kind_type, text in derived:
        own, data = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>", text.encode()
        block_digest = digest(data)
        record = write_record([("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", source_id),
                               ("WARC-Target-URI", target_uri), ("WARC-Date", record_date),
                               ("WARC-Block-Digest", block_digest), ("Content-Type", kind_type)], data)
        yield (source_id, kind, own, source_id, target_uri, record_date, kind_type, source_digest, block_digest, text, record)


def _derive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.string())
                        for name, kind in (field.split() for field in SCHEMA.split(", "))])
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            columns = [batch.column(name).slice(first, 500).to_pylist()
                       for name in ("record_id", "target_uri", "record_date", "block")]
            rows = [row for source in zip(*columns) if source[0] is not None
                    for row in derive(source[0], source[1] or "", source[2] or "", source[3] or b"")]
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], field.type)
                                              for k, field in enumerate(schema)], schema=schema)


def derive_records(responses: DataFrame) -> DataFrame:
    """Linked records of each response record (record_id, target_uri, record_date, block).

    Every response gets a metadata record, and those with a readable text a conversion
    record: chunked and compressed bodies are restored, images and the like left out.
    ``block`` is the HTTP response with its headers. A null block counts as empty,
    a null address or date as an empty header; a response without an identifier
    cannot be referred to and gives no records. ``record`` holds the whole record
    as bytes, ``block`` its text.
    """
    return responses.select("record_id", "target_uri", "record_date", "block").mapInArrow(_derive, SCHEMA)
