"""Build, read and write WARC records, represented as a binary column. File I/O runs on the executors."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import column
from tallyhouse.llm.texts import block_slices
from tallyhouse.scratch import materialize
from tallyhouse.sources.folders import Folder, resolve_task_file_system

Fields = Sequence[tuple[str, str]]
Batches = Iterator[pa.RecordBatch]

_READ_CHUNK_BYTES = 4 << 20
_READ_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "record": pa.binary(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record, consisting of ordered header fields and a content block."""

    fields: Fields
    block: bytes

    @classmethod
    def create(
        cls, fields: Mapping[str, str | None], block: bytes, origin: str = ""
    ) -> WarcRecord:
        """Create a record with its ID, digest and length, omitting null fields and escaping newlines in values.

        The ID is derived from the fields, the block and ``origin``, so a retried task produces the same record.
        """
        headers = [
            (name, _escape_newlines(value))
            for name, value in fields.items()
            if value is not None
        ]
        headers += [
            ("WARC-Block-Digest", digest(block)),
            ("Content-Length", str(len(block))),
        ]
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, repr((origin, headers)))
        return cls(
            [headers[0], ("WARC-Record-ID", f"<{record_id.urn}>"), *headers[1:]], block
        )

    @classmethod
    def parse(cls, data: bytes) -> WarcRecord:
        """Parse a single record. Raises ValueError if the data is not a WARC record or is truncated."""
        first_line, fields, body = parse_message(data)
        length = _parse_content_length(first_line, fields)
        if len(body) < length:
            raise ValueError("record is cut short")
        return cls(fields, body[:length])

    def __getitem__(self, name: str) -> str | None:
        return get_field_value(self.fields, name)

    def __bytes__(self) -> bytes:
        header = "".join(f"{name}: {value}\r\n" for name, value in self.fields)
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), self.block)


def _escape_newlines(value: str) -> str:
    return value.replace("\r", "%0D").replace("\n", "%0A").strip()


def digest(content: bytes, algorithm: str = "sha1") -> str:
    """Return the content's digest in the ``algorithm:BASE32`` format used by crawlers."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, content).digest()).decode()}"


def matches_digest(content: bytes, expected_digest: str | None) -> bool | None:
    """Check content against a Base32 or hex digest. Returns None for a missing digest or an unsupported algorithm."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def get_field_value(fields: Fields, name: str) -> str | None:
    """Return the value of the first field matching ``name`` case-insensitively, or None if there is no match."""
    lowercase_name = name.lower()
    for field_name, value in fields:
        if field_name.lower() == lowercase_name:
            return value
    return None


def parse_message(data: bytes) -> tuple[str, Fields, bytes]:
    """Split a WARC or HTTP message into its first line, headers and body. Supports CRLF, LF and folded headers."""
    stream, fields = io.BytesIO(data), []
    first_line = stream.readline().decode(errors="replace").strip()
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return first_line, fields, stream.read()


def _parse_content_length(first_line: str, fields: Fields) -> int:
    length = get_field_value(fields, "Content-Length") or ""
    if not (first_line.startswith("WARC/") and length.isdecimal()):
        raise ValueError("not a WARC record")
    return int(length)


def build_response_records(captures_df: DataFrame) -> DataFrame:
    """Convert each ``(capture_id, url, date, http_head, body)`` row to a WARC response in a ``record`` column.

    ``date`` is an ISO string, and ``http_head`` holds the status line and headers. The ID is stored in the
    ``Capture-ID`` field. Null bodies become empty, other null fields are omitted, and the output is deterministic.
    """

    def to_record(
        capture_id: str | None,
        url: str | None,
        date: str | None,
        http_head: str | None,
        body: bytes | None,
    ):
        fields = {
            "WARC-Type": "response",
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "Capture-ID": capture_id,
            "Content-Type": "application/http; msgtype=response",
            "WARC-Payload-Digest": digest(body or b""),
        }
        return bytes(
            WarcRecord.create(
                fields,
                b"%b\r\n\r\n%b" % ((http_head or "").strip().encode(), body or b""),
            )
        )

    def convert_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in block_slices(batch["body"]):
                yield pa.record_batch(
                    {
                        "record": [
                            to_record(**row) for row in batch[row_slice].to_pylist()
                        ]
                    }
                )

    string_cols = (
        F.col(name).cast("string")
        for name in ("capture_id", "url", "date", "http_head")
    )
    return captures_df.select(*string_cols, F.col("body").cast("binary")).mapInArrow(
        convert_batches, "record binary"
    )


def write_archives(
    df: DataFrame,
    folder: str,
    record_col: str = "record",
    suffix: str = "warc",
    level: int = 3,
):
    """Write non-null records to a new ``folder``, with one file per partition and one gzip member per record.

    Returns ``(file, n_records, size_bytes)``. Each file is written to a hidden temporary path and then renamed after
    its partition, so task retries are idempotent and readers never see a partial file.
    """
    target = Folder(df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    target.create()
    uri = target.uri

    def write_partition(batches: Batches) -> Batches:
        records = (value.as_py() for batch in batches for value in batch[0])
        if (record := next(records, None)) is None:
            return
        fs, root = resolve_task_file_system(uri)
        name = f"part-{TaskContext.get().partitionId():05}.{suffix}.gz"
        tmp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        n_records = size_bytes = 0
        with fs.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            while record is not None:
                size_bytes += stream.write(gzip.compress(record, level, mtime=0))
                n_records, record = n_records + 1, next(records, None)
        fs.move(tmp_path, f"{root}/{name}")
        yield pa.record_batch(
            {"file": [name], "n_records": [n_records], "size_bytes": [size_bytes]}
        )

    non_null_df = df.select(column(record_col)).filter(column(record_col).isNotNull())
    return materialize(
        non_null_df.mapInArrow(
            write_partition, "file string, n_records long, size_bytes long"
        )
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the plain or gzipped archives in ``folder`` as ``(file, position, record, error)`` rows.

    Files are streamed, so they need not fit in memory. A corrupt file yields the records before the corruption,
    followed by a row with an ``error`` and a null record.
    """

    def read_partition(batches: Batches) -> Batches:
        for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
            rows, buffered_bytes = [], 0
            for row in _read_archive_rows(uri):
                rows.append(row)
                buffered_bytes += len(row.get("record", b""))
                if buffered_bytes >= _READ_CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)

    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        "_metadata.file_path"
    )
    return files_df.mapInArrow(
        read_partition, "file string, position long, record binary, error string"
    )


def _read_archive_rows(uri: str) -> Iterator[dict]:
    fs, path = resolve_task_file_system(uri)
    position = 0
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), 1 << 20
    ) as raw:
        try:
            for record in _split_records(
                gzip.open(raw) if raw.peek(2)[:2] == b"\x1f\x8b" else raw
            ):
                yield {"file": uri, "position": position, "record": record}
                position += 1
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            yield {"file": uri, "position": position, "error": str(exc)}


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    for first_line in filter(bytes.strip, stream):
        header_lines = [first_line]
        while first_line.startswith(b"WARC/") and header_lines[-1].strip(b"\r\n"):
            header_lines.append(stream.readline())
        parts = [b"".join(header_lines)]
        remaining_bytes = _parse_content_length(*parse_message(parts[0])[:2])
        while remaining_bytes:
            parts.append(stream.read(min(remaining_bytes, _READ_CHUNK_BYTES)))
            if not parts[-1]:
                raise ValueError("record is cut short")
            remaining_bytes -= len(parts[-1])
        yield b"".join([*parts, b"\r\n\r\n"])
