"""Pages with unusual markup, encoded responses and repeated rows; all inputs are made up for these tests."""

from __future__ import annotations

import gzip
import hashlib
import zlib

import pytest
import zstandard

from strata.llm.archives import derive
from strata.llm.repeats import remove_repeats
from strata.llm.webpages import main_text

LONG = "This paragraph is long enough to count as the text of an article, whatever stands around it."


def test_head_without_an_end():
    assert main_text(f"<html><head><title>T</title><meta charset=utf-8><body><h1>Title</h1><p>{LONG}</p>") == f"Title\n{LONG}"
    assert main_text(f"<head><title>T</title><style>p{{}}</style><p>{LONG}</p>") == LONG


@pytest.mark.parametrize("name", ["relatedPosts", "alert-box", "siteFooter", "post_comments"])
def test_boxes_named_in_any_style(name):
    assert main_text(f'<article><p>{LONG}</p><div class="{name}"><p>Not this.</p></div></article>') == LONG


def test_ratios_choose_the_section():
    """Nothing but the share of tags tells the lists of links from the text."""
    links = "".join(f"<li><a href='/{k}'><i>go {k}</i></a></li>" for k in range(12))
    text = "".join(f"<p>{LONG} {k}</p>" for k in range(6))
    page = f"<body><div><ul>{links}</ul></div><div>{text}<p>Short.</p>{text}</div><div><ul>{links}</ul></div></body>"
    lines = [f"{LONG} {k}" for k in range(6)]
    assert main_text(page).split("\n") == [*lines, "Short.", *lines]


def conversion(headers: str, body: bytes) -> str | None:
    rows = {row[1]: row for row in derive("<urn:1>", "", "", f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body)}
    assert "metadata" in rows
    return rows["conversion"][9] if "conversion" in rows else None


def test_encoded_bodies_are_restored():
    page = "<p>Grüße</p>".encode()
    raw = zlib.compressobj(wbits=-15)
    for name, body in [("gzip", gzip.compress(page)), ("deflate", zlib.compress(page)), ("deflate", raw.compress(page) + raw.flush()),
                       ("zstd", zstandard.compress(page)), ("identity", page), ("deflate, gzip", gzip.compress(zlib.compress(page)))]:
        assert conversion(f"Content-Type: text/html\r\nContent-Encoding: {name}", body) == "Grüße"
    parts = b"5;x=y\r\n" + page[:5] + b"\r\n" + f"{len(page) - 5:X}".encode() + b"\r\n" + page[5:] + b"\r\n0\r\n\r\n"
    assert conversion("Content-Type: text/html\r\nTransfer-Encoding: chunked", parts) == "Grüße"
    assert conversion("Content-Type: text/html\r\nTransfer-Encoding: chunked", page) == "Grüße"


def test_only_text_is_converted():
    assert conversion("Content-Type: image/png", b"\x89PNG\0") is None
    assert conversion("Content-Type: text/html\r\nContent-Encoding: br", b"\x0b\x02") is None
    assert conversion("Content-Type: text/html\r\nContent-Encoding: gzip", b"no gzip") is None
    assert conversion("X-A: b", b"a\0b") is None and conversion("X-A: b", b"plain") == "plain"
    assert conversion("Content-Type: application/ld+json", b"{}") == "{}"


def test_repeated_rows_keep_their_text(spark):
    text = " ".join(f"word{k}" for k in range(80))
    rows = [(1, text), (1, text), (2, "x" + text), (3, None), (3, "short"), (3, None)]
    found = {row["doc_id"]: row for row in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {doc: row["n_removed"] for doc, row in found.items()} == {1: 0, 2: len(text), 3: 0}
    assert found[1]["kept_sha256"] == hashlib.sha256(text.encode()).hexdigest() and found[3]["n_bytes"] == 5
