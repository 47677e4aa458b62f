"""Queries over score sheets, delivered as workbooks or as cell-level exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sheets import Sheets
from tallyhouse.plans.scorecard import SCORE_SHEET, audit_workbooks, workbook_facts
from tallyhouse.queries.feeds import land_workbooks
from tallyhouse.scratch import scratch_scope
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbooks import decode_workbooks, read_workbook_files


def _read_exported_sheets(spark: SparkSession, data_dir: str) -> Sheets:
    return Sheets(read_table(spark, data_dir, "sheet_cells"), "sheet_id")


def workbook_kpi_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the workbook fact table: monthly scores with group and deltas from last month and last December."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = land_workbooks(warehouse, data_dir)
    groups_df = read_table(spark, data_dir, "bottler_groups")
    with scratch_scope(spark):
        return warehouse.table("scorecard.facts").publish(
            workbook_facts(warehouse, landing_dir, groups_df)
        )


def scan_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data cells of each workbook's score sheet as strings, with their column headers."""
    files_df = read_workbook_files(
        spark, land_workbooks(Warehouse.scratch(spark), data_dir)
    )
    return Sheets(decode_workbooks(files_df, SCORE_SHEET).cells, "path").named_cells()


def workbook_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which delivered workbooks are valid, corrupt, missing the score sheet or duplicated."""
    return audit_workbooks(read_table(spark, data_dir, "workbooks"))


def workbook_cell_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-empty cells the scorecard job skips in readable workbooks, with reasons for senders to act on."""
    cells_df = decode_workbooks(
        read_table(spark, data_dir, "workbooks"), SCORE_SHEET
    ).cells
    return Sheets(cells_df, "path").rejected_cells()


def label_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported sheet rows in wide format, naming each cell from its own sheet's header."""
    return _read_exported_sheets(spark, data_dir).wide_records()


def unpivot_sheet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot exported sheets to one row per score, parsing the KPI and month from the column header."""
    return _read_exported_sheets(spark, data_dir).scores()


def sheet_cell_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exported cells that fail validation, with reasons so that senders can correct them."""
    rejected_df = _read_exported_sheets(spark, data_dir).rejected_cells()
    return Warehouse.scratch(spark).table("rejects.sheet_cells").publish(rejected_df)
