"""Reshape wide score sheets stored as sparse cells ``(<sheet>, row_no, col_no, cell)`` with 0-based indices.

Row 0 holds ``<kpi>_<MMMyy>`` headers from column 2 up to a stop marker. In the data rows, column 0 is a local
name and column 1 is a ``<bottler>_<channel>`` label. Every sheet has its own header. Headers are attached with a
join and labels with a per-row window, so a large sheet is never shuffled into a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_month
from tallyhouse.functions.numbers import to_number
from tallyhouse.functions.text import is_null_or_empty, split_once
from tallyhouse.operators.keyed import lookup_join

# The names of the two leading columns, which have no header cell.
LOCAL_NAME_COLUMN = "bottler_cn"
LABEL_COLUMN = "bottler_en"


@dataclass(frozen=True)
class SheetLayout:
    """The number of rows before a sheet's data, and the header value that marks the start of its ignored columns."""

    skip_rows: int = 3
    stop_mark: str = "_"


@dataclass(frozen=True)
class Sheets:
    """Cells from multiple sheets. ``sheet`` is the name of the sheet identifier column."""

    cells: DataFrame
    sheet: str
    layout: SheetLayout = SheetLayout()

    def named_cells(self) -> DataFrame:
        """Return the data cells left of the stop marker with their column's ``header`` (null if missing)."""
        stop_markers = self._header_row().filter(F.col("cell") == self.layout.stop_mark)
        stop_markers = stop_markers.groupBy(self.sheet).agg(
            F.min("col_no").alias("_stop")
        )
        in_range = lookup_join(self._data_cells(), stop_markers, [self.sheet]).filter(
            "_stop IS NULL OR col_no < _stop"
        )
        with_headers = lookup_join(in_range, self._headers(), [self.sheet, "col_no"])
        header = (
            F.when(F.col("col_no") == 0, LOCAL_NAME_COLUMN)
            .when(F.col("col_no") == 1, LABEL_COLUMN)
            .otherwise(F.col("header"))
        )
        return with_headers.select(
            self.sheet, "row_no", "col_no", header.alias("header"), "cell"
        )

    def wide_records(self) -> DataFrame:
        """Return one record per data row: its two leading cells and a ``measures`` array sorted by header name.

        For duplicate headers, the rightmost cell is kept.
        """
        row_keys = [self.sheet, "row_no"]
        with_headers = lookup_join(
            self._data_cells(), self._headers(), [self.sheet, "col_no"]
        ).repartition(*row_keys)
        grouped = with_headers.groupBy(
            *row_keys,
            F.least("col_no", F.lit(2)).alias("slot"),
            F.col("header").alias("name"),
        )
        deduplicated = grouped.agg(F.max_by("cell", "col_no").alias("cell"))
        return deduplicated.groupBy(*row_keys).agg(
            F.max(F.when(F.col("slot") == 0, F.col("cell"))).alias(LOCAL_NAME_COLUMN),
            F.max(F.when(F.col("slot") == 1, F.col("cell"))).alias(LABEL_COLUMN),
            F.sort_array(
                F.collect_list(
                    F.when(F.col("name").isNotNull(), F.struct("name", "cell"))
                )
            ).alias("measures"),
        )

    def scores(self) -> DataFrame:
        """Return the position, series, ``score_month`` and ``score`` of each numeric cell with a label and a month.

        Headers are parsed before the join, once per column. The result is partitioned by sheet and row, so further
        grouping within a row needs no shuffle.
        """
        kpi, month = split_once(F.col("header"), "_")
        parsed_headers = self._headers().select(
            self.sheet,
            "col_no",
            kpi.alias("kpi"),
            parse_month(month).alias("score_month"),
        )
        with_months = lookup_join(
            self._data_cells(), parsed_headers, [self.sheet, "col_no"]
        )
        with_labels = self._with_label(
            with_months.filter("col_no = 1 OR score_month IS NOT NULL")
        )
        bottler, channel = split_once(F.col("label"), "_")
        scores = with_labels.filter("label != '' AND col_no > 1").select(
            self.sheet,
            "row_no",
            "col_no",
            bottler.alias("bottler"),
            channel.alias("channel"),
            "kpi",
            "score_month",
            to_number(F.col("cell")).alias("score"),
        )
        return scores.filter("score IS NOT NULL")

    def rejected_cells(self) -> DataFrame:
        """Return the non-empty score cells that :meth:`scores` drops, with the first failed check as ``reason``."""
        _, month = split_once(F.col("header"), "_")
        reason = (
            F.when(is_null_or_empty(F.col("label")), "no_label")
            .when(is_null_or_empty(F.col("header")), "no_header")
            .when(parse_month(month).isNull(), "bad_header")
            .when(to_number(F.col("cell")).isNull(), "not_number")
        )
        non_empty = self._with_label(
            self.named_cells().filter("col_no > 0 AND cell != ''")
        ).filter("col_no > 1")
        return non_empty.select(
            self.sheet, "row_no", "col_no", "cell", reason.alias("reason")
        ).filter("reason IS NOT NULL")

    def _data_cells(self) -> DataFrame:
        return self.cells.filter(
            (F.col("row_no") >= self.layout.skip_rows) & F.col("cell").isNotNull()
        )

    def _header_row(self) -> DataFrame:
        return self.cells.filter("row_no = 0 AND col_no > 1 AND cell IS NOT NULL")

    def _headers(self) -> DataFrame:
        is_stop_marker = F.col("cell") == self.layout.stop_mark
        stop_reached = F.bool_or(is_stop_marker).over(
            Window.partitionBy(self.sheet).orderBy("col_no")
        )
        header_cells = (
            self._header_row().withColumn("stopped", stop_reached).filter("NOT stopped")
        )
        return header_cells.select(self.sheet, "col_no", F.col("cell").alias("header"))

    def _with_label(self, cells: DataFrame) -> DataFrame:
        label = F.max(F.when(F.col("col_no") == 1, F.col("cell"))).over(
            Window.partitionBy(self.sheet, "row_no")
        )
        return cells.withColumn("label", label)
