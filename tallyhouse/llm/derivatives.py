"""Derive metadata (WAT) and plain-text conversion (WET) records from WARC response records."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.text import column
from tallyhouse.llm.texts import block_slices
from tallyhouse.llm.warc import (
    Batches,
    Fields,
    WarcRecord,
    digest,
    get_field_value,
    matches_digest,
    parse_message,
)
from tallyhouse.llm.web_pages import Page, decode_body, parse_html

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_DERIVED_SCHEMA = pa.schema(
    {
        "capture_id": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "payload_digest": pa.string(),
        "block_digest": pa.string(),
        "source_intact": pa.bool_(),
        "record": pa.binary(),
        "text": pa.string(),
        "error": pa.string(),
    }
)


def derive_records(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Return a ``metadata`` row for every response, plus a ``conversion`` row for HTML and plain-text payloads.

    The ``record`` output column holds the new WARC record. It references the source response in ``refers_to`` and
    preserves its URI, date and ``payload_digest``. A conversion record also references the metadata record, whose JSON
    contains all of the response's WARC and HTTP headers, title, meta tags and links. ``source_intact`` indicates whether
    the response matches its declared digests, and is null if it has none. ``text`` holds the conversion's content.

    Other record types are skipped. A null or malformed record produces an ``invalid`` row, and an undecodable payload
    produces a metadata row, both with ``error`` set. Empty pages produce empty text, and long pages are not truncated.
    Ids are derived from content, so duplicate records produce duplicate rows. Other input columns are ignored, and no
    shuffle is required.
    """

    def derive(batches: Batches) -> Batches:
        for batch in batches:
            for block_slice in block_slices(batch[0]):
                rows = [
                    row
                    for raw in batch[0][block_slice].to_pylist()
                    for row in _derive_rows(raw)
                ]
                yield pa.RecordBatch.from_pylist(rows, _DERIVED_SCHEMA)

    return df.select(column(record_col).cast("binary")).mapInArrow(
        derive, from_arrow_schema(_DERIVED_SCHEMA)
    )


def _derive_rows(raw: bytes | None) -> Iterator[dict]:
    try:
        source = WarcRecord.parse(raw or b"")
    except ValueError as exc:
        yield {"record_type": "invalid", "error": str(exc)}
        return
    if (source["WARC-Type"] or "").lower() != "response":
        return

    is_http = source.block.startswith(b"HTTP/") or "application/http" in (
        source["Content-Type"] or ""
    )
    status_line, headers, body = (
        parse_message(source.block) if is_http else ("", [], source.block)
    )
    try:
        page, error = _parse_payload(headers, body), None
    except ValueError as exc:
        page, error = None, str(exc)

    declared_digest = source["WARC-Payload-Digest"]
    body_digest = digest(body)
    body_matches = declared_digest == body_digest or matches_digest(
        body, declared_digest
    )
    digest_checks = {
        matches_digest(source.block, source["WARC-Block-Digest"]),
        body_matches,
    } - {None}
    base_row = {
        "capture_id": source["Capture-ID"],
        "refers_to": source["WARC-Record-ID"],
        "target_uri": source["WARC-Target-URI"],
        "payload_digest": declared_digest or body_digest,
        "source_intact": all(digest_checks) if digest_checks else None,
    }
    lineage = {
        "WARC-Date": source["WARC-Date"],
        "WARC-Target-URI": base_row["target_uri"],
        "WARC-Refers-To": base_row["refers_to"],
        "Capture-ID": base_row["capture_id"],
        "Source-Payload-Digest": base_row["payload_digest"],
    }

    def build_row(
        record_type: str,
        content_type: str,
        content: str,
        metadata_id: str | None = None,
    ) -> dict:
        fields = {
            "WARC-Type": record_type,
            **lineage,
            "Metadata-Record-ID": metadata_id,
            "Content-Type": content_type,
        }
        record = WarcRecord.create(fields, content.encode(errors="replace"))
        row = {
            "record_id": record["WARC-Record-ID"],
            "block_digest": record["WARC-Block-Digest"],
            "record": bytes(record),
        }
        return {
            **base_row,
            **row,
            "record_type": record_type,
            "text": record.block.decode() if metadata_id else None,
        }

    response = _build_metadata(status_line, headers, page) | {
        "Entity-Length": len(body),
        "Entity-Digest": body_digest,
    }
    envelope = {
        "WARC-Header-Metadata": _group_fields_by_name(source.fields),
        "Payload-Metadata": {"HTTP-Response-Metadata": response},
    }
    metadata = build_row(
        "metadata",
        "application/json",
        json.dumps({"Envelope": envelope}, separators=(",", ":")),
    )
    yield metadata | {"error": error}
    if page:
        yield build_row(
            "conversion", "text/plain; charset=utf-8", page.text, metadata["record_id"]
        )


def _parse_payload(headers: Fields, body: bytes) -> Page | None:
    media_type = (
        (get_field_value(headers, "Content-Type") or "")
        .partition(";")[0]
        .strip()
        .lower()
    )
    if media_type in _HTML_TYPES or (not media_type and body.lstrip().startswith(b"<")):
        return parse_html(decode_body(headers, body))
    return Page(decode_body(headers, body)) if media_type == "text/plain" else None


def _build_metadata(status_line: str, headers: Fields, page: Page | None) -> dict:
    message = dict(zip(("Version", "Status", "Reason"), status_line.split(maxsplit=2)))
    metadata = {"Response-Message": message, "Headers": _group_fields_by_name(headers)}
    if page:
        metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    return metadata


def _group_fields_by_name(fields: Fields) -> dict[str, str | list[str]]:
    """Map each field name to its value, or to a list of values if the field is repeated."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in values_by_name.items()
    }
