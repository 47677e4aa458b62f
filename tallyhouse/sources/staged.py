"""Read and validate staged CSV files: a header line, then one record per non-empty line, terminated by LF or CRLF.

Files are read as splittable text rather than through Spark's CSV source, which skips whitespace-only lines, treats
the first non-blank line as the header and does not expose a record's position in its file. Each file is read with
one task per input split, regardless of its size.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_epoch_seconds
from tallyhouse.functions.text import (
    has_valid_csv_quoting,
    fields_to_columns,
    null_if_empty,
    split_fields,
    split_quoted_fields,
)
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.sources.folders import Folder, count_files
from tallyhouse.sources.landing import read_file_headers, relative_path

# Blank header names are replaced with this prefix followed by the column's 1-based position.
UNNAMED_PREFIX = "X_"


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(path, position, line)`` for the non-empty lines after each file's header, without validating headers.

    ``path`` is relative to ``folder``. Sorting by ``position`` restores the line order within a file.
    """
    return _scan_records(
        spark,
        folder,
        [
            row.path
            for row in read_file_headers(spark, folder).filter("ends_in_cr").collect()
        ],
    )


def _scan_records(
    spark: SparkSession, folder: str, trailing_cr_paths: Sequence[str]
) -> DataFrame:
    """Read records in one scan without a shuffle.

    Files ending in CR are split on CRLF first, since splitting on LF would make that CR look like a line terminator.
    """

    def read_lines(separator: str) -> DataFrame:
        text_df = spark.read.text(folder, lineSep=separator, recursiveFileLookup=True)
        path = relative_path(spark, folder).alias("path")
        return text_df.select(
            path, "_metadata.file_path", "_metadata.file_block_start", "value"
        )

    without_cr = F.expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    has_trailing_cr = F.col("path").isin(*trailing_cr_paths)
    records_df = _drop_header_lines(
        read_lines("\n").filter(~has_trailing_cr).withColumn("line", without_cr)
    )
    if trailing_cr_paths:
        trailing_cr_df = (
            read_lines("\r\n")
            .filter(has_trailing_cr)
            .withColumn("line", F.explode(F.split("value", "\n")))
        )
        records_df = records_df.union(_drop_header_lines(trailing_cr_df))
    return records_df


def _drop_header_lines(lines_df: DataFrame) -> DataFrame:
    """Drop headers and empty lines. A UDF detects input split boundaries because ``lag`` would require a shuffle."""

    def flag_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = 0
        for batch in batches:
            values = batch.to_numpy()
            yield pa.array(np.diff(values, prepend=previous) != 0)
            previous = values[-1]

    is_split_start = F.arrow_udf(flag_changes, "boolean").asNondeterministic()(
        F.xxhash64("file_path", "file_block_start")
    )
    position = F.expr(
        "struct(file_block_start AS split, monotonically_increasing_id() AS row)"
    )
    flagged_df = lines_df.select(
        "path", position.alias("position"), "line", is_split_start.alias("opens_split")
    )
    return flagged_df.filter(
        "line != '' AND NOT (opens_split AND position.split = 0)"
    ).drop("opens_split")


def column_names(header: Column) -> Column:
    """Parse a header line into an array of column names."""
    return F.transform(
        split_fields(header),
        lambda name, index: F.coalesce(
            null_if_empty(name), F.concat(F.lit(UNNAMED_PREFIX), index + 1)
        ),
    )


def count_headers(headers_df: DataFrame, delivery_keys: Sequence[str]) -> DataFrame:
    """Count files (``n_files``) per delivery and ``header``, and add the parsed column names.

    ``load_ok`` is true when all files in the delivery share one header.
    """
    counts_df = headers_df.groupBy(*delivery_keys, "header").agg(
        F.count("*").alias("n_files")
    )
    status_df = counts_df.groupBy(*delivery_keys).agg(
        (F.max("n_files") == F.sum("n_files")).alias("load_ok")
    )
    return lookup_join(counts_df, status_df, delivery_keys).withColumn(
        "column_names", column_names(F.col("header"))
    )


@dataclass(frozen=True)
class Delivery:
    """The files of a single load, after header validation."""

    n_files: int
    header: str = ""
    problem: str | None = None
    """The validation error that prevents loading, if any."""
    records: DataFrame | None = None
    """``(path, position, line)`` for each record, or None if there are no files."""
    quoted: bool = False
    load_no: int | None = None
    """The delivery's sequence number, if its feed numbers deliveries."""
    set_aside: DataFrame | None = None
    """The records rejected by :meth:`without_values`."""

    def without_values(self, pattern: str, n_fields: int) -> Delivery:
        """Return a copy without the records whose first ``n_fields`` fields contain a character in ``pattern``."""
        line = F.col("line")
        fields = F.slice(
            (split_quoted_fields if self.quoted else split_fields)(line), 1, n_fields
        )
        has_match = line.rlike(pattern) & F.array_join(fields, "").rlike(pattern)
        return replace(
            self,
            records=self.records.filter(~has_match),
            set_aside=self.records.filter(has_match),
        )

    def rows(
        self, names: Sequence[str] | None = None, keep: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Return the ``keep`` columns followed by the parsed string fields, named from ``names`` or the header."""
        return split_records(
            self.records, names or self.column_names, keep, self.quoted
        )

    def count_records(self) -> int:
        """Count the records in a separate scan. Loads that write the records count them during the write instead."""
        return 0 if self.records is None else self.records.count()

    @property
    def column_names(self) -> list[str]:
        """The column names parsed from the header, with any byte order mark removed."""
        header = self.header.removeprefix("\ufeff")
        names = (
            next(csv.reader([header])) if self.quoted and header else header.split(",")
        )
        return [
            name or f"{UNNAMED_PREFIX}{position}"
            for position, name in enumerate(names, 1)
        ]


def validate_delivery(
    spark: SparkSession, folder: str, quoted: bool = False
) -> Delivery:
    """Check that files exist under ``folder``, are all readable and share the same header.

    These checks use only each file's header and last byte. With ``quoted``, a full scan also validates CSV quoting.
    """
    if not Folder(spark, folder).exists():
        return Delivery(0, problem="there are no files")
    agg_exprs = [
        "count(*)",
        "min(header)",
        "max(header)",
        "collect_list(if(ends_in_cr, path, NULL))",
    ]
    n_files, header, other_header, trailing_cr_paths = (
        read_file_headers(spark, folder).selectExpr(*agg_exprs).first()
    )
    if not n_files:
        return Delivery(0, problem="there are no files")

    records_df = _scan_records(spark, folder, trailing_cr_paths)
    error = None
    if header != other_header:
        error = f"headers differ: files start with {header!r} and with {other_header!r}"
    elif count_files(records_df) != n_files:
        error = "some files cannot be read under their names, such as those that are still being copied"
    elif quoted:
        lines_df = records_df.select("line").union(spark.range(1).select(F.lit(header)))
        if n_misquoted := lines_df.filter(
            ~has_valid_csv_quoting(F.col("line"))
        ).count():
            error = f"{n_misquoted} lines are badly quoted"
    return Delivery(n_files, header, error, records_df, quoted)


def split_records(
    records_df: DataFrame,
    names: Sequence[str],
    keep: Sequence[Column | str] = (),
    quoted: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns followed by ``line`` split into string columns with the given names.

    Lines are split on every comma. With ``quoted``, commas inside quotes are ignored and quoting must be valid.
    """
    fields_df = records_df.withColumn(
        "_fields", (split_quoted_fields if quoted else split_fields)(F.col("line"))
    )
    return fields_df.select(*keep, *fields_to_columns(F.col("_fields"), names))


def split_quoted_records(
    records_df: DataFrame, names: Sequence[str], keep: Sequence[Column | str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed records with valid quoting and the raw records with invalid quoting."""
    is_valid = has_valid_csv_quoting(F.col("line"))
    return split_records(
        records_df.filter(is_valid), names, keep, quoted=True
    ), records_df.filter(~is_valid)


def extract_header(body: Column) -> Column:
    """Extract the first line from a file's text content."""
    return F.regexp_extract(body, r"\A([^\n]*?)(?:\r?\n|\z)", 1)


def explode_records(files_df: DataFrame) -> DataFrame:
    """Explode each file's ``body`` into one row per record: the other columns, 1-based ``line_no`` and ``line``."""
    other_columns = [name for name in files_df.columns if name != "body"]
    lines_df = files_df.select(
        *other_columns, F.posexplode(F.split("body", r"\r?\n")).alias("line_no", "line")
    )
    return lines_df.filter("line_no > 0 AND line != ''").withColumn(
        "line_no", F.col("line_no") + 1
    )


def find_malformed_records(files_df: DataFrame) -> DataFrame:
    """Return the records in ``body`` whose field count (``n_fields``) differs from their header's (``n_expected``)."""

    def count_fields(line: Column) -> Column:
        return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1

    records_df = explode_records(
        files_df.withColumn("n_expected", count_fields(extract_header(F.col("body"))))
    )
    return records_df.withColumn("n_fields", count_fields(F.col("line"))).filter(
        "n_fields != n_expected"
    )


def filter_consistent_deliveries(
    files_df: DataFrame, delivery_keys: Sequence[str]
) -> DataFrame:
    """Keep the files of deliveries, identified by ``delivery_keys``, in which every file has the same header."""
    header = extract_header(F.col("body"))
    consistent_df = (
        files_df.groupBy(*delivery_keys)
        .agg((F.min(header) == F.max(header)).alias("agree"))
        .filter("agree")
    )
    return lookup_join(files_df, consistent_df, delivery_keys, "left_semi")


def find_late_files(files_df: DataFrame) -> DataFrame:
    """Return files that landed after a later delivery of the same feed started, with the delay in ``seconds_late``."""
    arrivals_df = files_df.withColumn("seconds", to_epoch_seconds(F.col("landed_at")))
    start_times_df = arrivals_df.groupBy("feed", "load_no").agg(
        F.min("seconds").alias("began")
    )
    later_loads = (
        Window.partitionBy("feed")
        .orderBy(F.desc("load_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deadlines_df = start_times_df.select(
        "feed", "load_no", F.min("began").over(later_loads).alias("deadline")
    )
    late_df = lookup_join(arrivals_df, deadlines_df, ["feed", "load_no"]).filter(
        "seconds > deadline"
    )
    return late_df.selectExpr(
        "path", "feed", "load_no", "seconds - deadline AS seconds_late"
    )
