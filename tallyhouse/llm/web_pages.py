"""Decode HTTP response bodies and extract the text, title, meta tags and links from HTML."""

from __future__ import annotations

import html
import re
import zlib
from contextlib import suppress
from dataclasses import dataclass, field

from tallyhouse.llm.warc import Fields, get_field_value

# Limit the decompressed size so that a decompression bomb cannot exhaust a task's memory.
_MAX_DECOMPRESSED_BYTES = 256 << 20
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n")
# Matches a comment, an element treated as raw text, or any tag. Each may be unterminated in a truncated page.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template)(?![\w-])[^>]*>?(.*?)(?:</\1\s*>|\Z)
           | ([/!?]?[a-z][^\s/>]*) ((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*) >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Tags that start a new line, tags that only separate words, and the URL attribute of each linking tag.
_BLOCK_TAGS = """
    address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr li main nav ol option p pre section table tr ul
""".split()
_TAG_SEPARATORS = {**dict.fromkeys(_BLOCK_TAGS, "\n"), "td": " ", "th": " "}
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}


@dataclass
class Page:
    """Content extracted from an HTML page. Each link has its unresolved URL, its tag and any anchor text."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def decode_body(headers: Fields, body: bytes) -> str:
    """Dechunk, decompress and decode a body, trying the header charset, then the page charset, then UTF-8.

    Raises ValueError for an unsupported content encoding, corrupt compressed data or a decompression bomb.
    """
    if "chunked" in (get_field_value(headers, "Transfer-Encoding") or "").lower():
        body = _decode_chunked(body)
    content_encoding = (
        get_field_value(headers, "Content-Encoding") or "identity"
    ).lower()
    if content_encoding != "identity":
        body = _decompress(body, content_encoding)
    for source in (
        get_field_value(headers, "Content-Type") or "",
        body[:1024].decode("latin-1"),
    ):
        if charset_match := _CHARSET_PATTERN.search(source):
            with suppress(LookupError, UnicodeError):
                return body.decode(charset_match[1], errors="replace").removeprefix(
                    "\ufeff"
                )
    return body.decode("utf-8-sig", errors="replace")


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body. Unchunked bodies pass through, since some crawlers dechunk but keep the header."""
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE_PATTERN.match(body, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks or size_match else body


def _decompress(body: bytes, content_encoding: str) -> bytes:
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            with suppress(zlib.error):
                decompressor = zlib.decompressobj(wbits)
                decompressed = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
                if decompressor.eof:
                    return decompressed
    raise ValueError(f"cannot undo content encoding {content_encoding}")


def parse_html(source: str) -> Page:
    """Parse HTML in one pass. The text is the title followed by one line per block, with whitespace collapsed."""
    page = Page()
    parts = _MARKUP_PATTERN.split(source.replace("\n", " "))
    open_anchor = None
    texts = parts[:1]
    for raw_tag, raw_content, tag, attributes, tail_text in zip(
        *(parts[offset::5] for offset in range(1, 6))
    ):
        if tag:
            tag = tag.lower()
            texts.append(_TAG_SEPARATORS.get(tag.removeprefix("/"), ""))
            if open_anchor and tag in ("a", "/a"):
                link, text_start = open_anchor
                link["text"], open_anchor = (
                    _normalize_text("".join(texts[text_start:])),
                    None,
                )
            if tag == "meta":
                page.metas.append(_parse_attributes(attributes))
            elif tag in _LINK_ATTRIBUTES and (
                url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
            ):
                page.links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
                open_anchor = (
                    (page.links[-1], len(texts)) if tag == "a" else open_anchor
                )
        elif page.title is None and raw_tag and raw_tag.lower() == "title":
            page.title = _normalize_text(raw_content)
        texts.append(tail_text)
    page.text = "\n".join(
        filter(
            None,
            [
                page.title,
                *map(_normalize_text, filter(None, "".join(texts).split("\n"))),
            ],
        )
    )
    return page


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): html.unescape("".join(values))
        for name, *values in _ATTRIBUTE_PATTERN.findall(source)
    }


def _normalize_text(source: str) -> str:
    return " ".join(html.unescape(source).split())
