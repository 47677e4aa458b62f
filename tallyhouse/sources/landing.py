"""Write delivered files to a staging folder and list its contents. Both operations run on executors."""

from __future__ import annotations

import io
import os
import posixpath
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_epoch_seconds, format_epoch_seconds
from tallyhouse.functions.paths import (
    escape_path,
    ancestor_paths,
    parent_path,
    unescape_path,
)
from tallyhouse.scratch import materialize_and_measure
from tallyhouse.sources.folders import Folder, resolve_task_file_system

# A feed's folder has one subfolder per delivery, named with this prefix followed by the load number.
DELIVERY_PREFIX = "load_"

_ENTRIES_PER_TASK = 10_000
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_file": pa.bool_(),
        "size_bytes": pa.int64(),
        "seconds": pa.int64(),
    }
)


def land_files(files_df: DataFrame, folder: str, content: str = "content") -> None:
    """Write each row of ``(path, landed_at, content)`` as a file at its relative path under ``folder``.

    Text is written as UTF-8. Each file is written to a hidden temporary path and then renamed, so readers never see
    partial files and task retries are idempotent. On mounted file systems the modification time is set to
    ``landed_at``; other file systems assign their own. File names that Spark's readers would misinterpret are
    escaped on write and unescaped on read.
    """
    target = Folder(files_df.sparkSession, folder)
    target.create()
    uri = target.uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_task_file_system(uri)
        for batch in batches:
            for name, mtime, data in zip(
                batch["path"].to_pylist(), batch["seconds"].to_pylist(), batch["data"]
            ):
                path = posixpath.normpath(posixpath.join(root, name))
                if not path.startswith(root + "/"):
                    raise ValueError(f"{name!r} lies outside the staging folder")
                temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
                fs.create_dir(posixpath.dirname(path))
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(data.as_buffer())
                if isinstance(fs, arrow_fs.LocalFileSystem):
                    os.utime(temp_path, (mtime, mtime))
                fs.move(temp_path, path)
            yield batch.select(["path"])

    payload_df = files_df.select(
        escape_path(F.col("path")).alias("path"),
        to_epoch_seconds(F.col("landed_at")).alias("seconds"),
        F.col(content).cast("binary").alias("data"),
    )
    payload_df.mapInArrow(write_files, "path string").write.format("noop").mode(
        "append"
    ).save()


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path relative to ``folder``. Requires a Spark file source."""
    encoded = F.substr(
        F.col("_metadata.file_path"), F.lit(len(Folder(spark, folder).uri) + 2)
    )
    decoded = unescape_path(F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)


def list_files(
    spark: SparkSession, folder: str, entries_per_task: int = _ENTRIES_PER_TASK
) -> DataFrame:
    """Return ``(path, size_bytes, seconds)`` for every non-hidden file under ``folder``, with relative paths."""
    return _walk(spark, folder, entries_per_task).withColumn(
        "path", unescape_path(F.col("path"))
    )


def read_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(path, header, ends_in_cr)`` for every non-hidden file under ``folder``.

    The header is the exact text before the first LF or CRLF, including any byte order mark. An empty file has an
    empty header. For uncompressed files only the header and the last byte are read, so the cost scales with file
    count rather than file size.
    """
    uri = Folder(spark, folder).uri

    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_task_file_system(uri)
        for batch in batches:
            headers, last_bytes = zip(
                *(
                    _read_header_and_last_byte(fs, f"{root}/{name}")
                    for name in batch["path"].to_pylist()
                )
            )
            ends_in_cr = [last_byte == b"\r" for last_byte in last_bytes]
            yield pa.record_batch(
                {"path": batch["path"], "header": headers, "ends_in_cr": ends_in_cr}
            )

    paths_df = (
        _walk(spark, folder)
        .select("path")
        .repartition(spark.sparkContext.defaultParallelism, "path")
    )
    headers_df = paths_df.mapInArrow(
        read_headers, "path string, header string, ends_in_cr boolean"
    )
    return headers_df.withColumn("path", unescape_path(F.col("path")))


def _read_header_and_last_byte(fs: arrow_fs.FileSystem, path: str) -> tuple[str, bytes]:
    """Return a file's header and last byte. Compressed files are not seekable and must be read in full."""
    is_seekable = not path.endswith((".gz", ".bz2", ".zst"))
    with io.BufferedReader(
        fs.open_input_file(path) if is_seekable else fs.open_input_stream(path)
    ) as stream:
        first_line = last_chunk = stream.readline()
        if is_seekable and first_line:
            stream.seek(-1, os.SEEK_END)
        while chunk := stream.read(1 << 20):
            last_chunk = chunk
    return (
        first_line.removesuffix(b"\r\n").removesuffix(b"\n").decode(errors="replace"),
        last_chunk[-1:],
    )


def _walk(
    spark: SparkSession, folder: str, entries_per_task: int = _ENTRIES_PER_TASK
) -> DataFrame:
    """Recursively list the non-hidden files under ``folder`` without unescaping their paths.

    Spark's file sources skip empty files, so tasks traverse the tree instead. After listing ``entries_per_task``
    entries, a task returns its unvisited folders and the next pass distributes them across the cluster. Small trees
    take one pass and large ones fan out.
    """
    uri = Folder(spark, folder).uri

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_task_file_system(uri)
        for batch in batches:
            pending, n_listed = batch["path"].to_pylist(), 0
            while pending and n_listed < entries_per_task:
                listing = fs.get_file_info(
                    arrow_fs.FileSelector(posixpath.join(root, pending.pop(0)))
                )
                entries = [
                    (e.path[len(root) + 1 :], e)
                    for e in listing
                    if not e.base_name.startswith(("_", "."))
                ]
                n_listed += len(listing)
                pending += [path for path, entry in entries if not entry.is_file]
                file_rows = [
                    {
                        "path": path,
                        "is_file": True,
                        "size_bytes": entry.size,
                        "seconds": entry.mtime_ns // 10**9,
                    }
                    for path, entry in entries
                    if entry.is_file
                ]
                yield pa.RecordBatch.from_pylist(file_rows, _ENTRY_SCHEMA)
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "is_file": False} for path in pending], _ENTRY_SCHEMA
            )

    file_dfs = []
    folders_df = spark.sql("SELECT '' AS path")
    while True:
        entries_df = folders_df.mapInArrow(
            list_entries, "path string, is_file boolean, size_bytes long, seconds long"
        )
        entries_df, metrics = materialize_and_measure(
            entries_df, folders=F.count_if(~F.col("is_file"))
        )
        file_dfs.append(entries_df.filter("is_file"))
        if not metrics["folders"]:
            return reduce(DataFrame.union, file_dfs).drop("is_file")
        n_partitions = min(
            metrics["folders"], 4 * spark.sparkContext.defaultParallelism
        )
        folders_df = (
            entries_df.filter("NOT is_file")
            .select("path")
            .repartition(n_partitions, "path")
        )


def build_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file count, total size and latest modification time for each file and each ancestor folder.

    ``kind`` is ``file``, ``leaf`` for a folder without subfolders, or ``folder``.
    """
    file_path = F.col("file")
    files_df = list_files(spark, folder).withColumnRenamed("path", "file")
    files_df = files_df.withColumn(
        "path", F.explode(F.array_append(ancestor_paths(file_path), file_path))
    )
    totals_df = files_df.groupBy("path").agg(
        F.bool_and(F.col("path") == file_path).alias("is_file"),
        F.bool_and(F.col("path") == parent_path(file_path)).alias("is_leaf"),
        F.count("*").alias("n_files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max("seconds").alias("seconds"),
    )
    return totals_df.select(
        "path",
        parent_path(F.col("path")).alias("parent"),
        F.when(F.col("is_file"), "file")
        .when(F.col("is_leaf"), "leaf")
        .otherwise("folder")
        .alias("kind"),
        "n_files",
        "size_bytes",
        format_epoch_seconds(F.col("seconds")).alias("modified"),
    )
