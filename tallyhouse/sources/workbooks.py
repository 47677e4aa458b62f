"""Read Excel workbooks into a table of cells. Files are decoded in parallel; a corrupt file does not fail the job."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.scratch import materialize
from tallyhouse.sources.folders import count_files
from tallyhouse.sources.landing import list_files, relative_path
from tallyhouse.sources.xlsx import UnreadableWorkbookError, read_sheet

_CELLS_PER_BATCH = 50_000

# Each file produces one metadata row, identified by a non-null status, plus one row per cell.
_DECODED_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "status": pa.string(),
        "detail": pa.string(),
        "sheet_names": pa.list_(pa.string()),
        "digest": pa.binary(),
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "cell": pa.string(),
    }
)


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files under ``folder`` as ``(path, content)``. Workbooks are identified later by content, not by name."""
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    workbooks = files.select(relative_path(spark, folder).alias("path"), "content")
    if files.count() == count_files(files):
        return workbooks
    # Spark's reader skips empty files. Add them back so they can be reported to their senders as unreadable.
    return workbooks.union(
        list_files(spark, folder).where("size_bytes = 0").selectExpr("path", "X''")
    )


@dataclass(frozen=True)
class DecodedWorkbooks:
    """File metadata and cell values from decoding one sheet of each workbook."""

    files: DataFrame
    """Per ``path``: ``status`` (ok, no_sheet or unreadable), ``detail``, ``sheet_names`` and a SHA-256 ``digest``."""
    cells: DataFrame
    """``(path, row_no, col_no, cell)`` for each populated cell, as text. Formulas use their cached value."""

    @property
    def problems(self) -> DataFrame:
        """Return ``(path, status, detail)`` for files that are unreadable or missing the sheet."""
        return self.files.where("status != 'ok'").select("path", "status", "detail")


def decode_workbooks(
    workbooks: DataFrame, sheet: str, keep_cells: bool = True
) -> DecodedWorkbooks:
    """Decode the named sheet from each ``(path, content)`` row.

    Decoding costs far more than shuffling the files or processing their cells, so files are repartitioned across all
    tasks and the result is materialized to avoid decoding twice. If ``keep_cells`` is false, only validate the sheet.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from _decode_file(
                    path.as_py(), content.as_py(), sheet, keep_cells
                )

    num_partitions = int(
        workbooks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    contents = workbooks.select("path", "content").repartition(num_partitions, "path")
    decoded = materialize(
        contents.mapInArrow(decode_partition, from_arrow_schema(_DECODED_SCHEMA))
    )
    return DecodedWorkbooks(
        files=decoded.where("status IS NOT NULL").select(
            "path", "status", "detail", "sheet_names", "digest"
        ),
        cells=decoded.where("cell IS NOT NULL").select(
            "path", "row_no", "col_no", "cell"
        ),
    )


def _decode_file(
    path: str, content: bytes, sheet: str, keep_cells: bool
) -> Iterator[pa.RecordBatch]:
    try:
        sheet_names, cells = read_sheet(content, sheet)
        status, detail = (
            ("ok", None)
            if sheet in sheet_names
            else ("no_sheet", f"no sheet is named {sheet!r}")
        )
    except UnreadableWorkbookError as exc:
        sheet_names, cells, status, detail = None, [], "unreadable", str(exc)
    digest = hashlib.sha256(content).digest()
    yield _batch(
        path,
        1,
        status=[status],
        detail=[detail],
        sheet_names=[sheet_names],
        digest=[digest],
    )
    for start in range(0, len(cells) if keep_cells else 0, _CELLS_PER_BATCH):
        row_indices, col_indices, values = zip(*cells[start : start + _CELLS_PER_BATCH])
        yield _batch(
            path, len(row_indices), row_no=row_indices, col_no=col_indices, cell=values
        )


def _batch(path: str, num_rows: int, **columns) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _DECODED_SCHEMA
    }
    return pa.RecordBatch.from_pydict(
        {**null_columns, "path": pa.repeat(path, num_rows), **columns}, _DECODED_SCHEMA
    )
