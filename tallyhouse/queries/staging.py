"""Pre-load validation queries for the staging area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.derive import cast_with_errors
from tallyhouse.plans.payloads import parse_payload
from tallyhouse.queries.feeds import (
    INVENTORY_PAYLOAD,
    SHOW_FIELDS,
    read_feed_files,
    read_inventory_records,
)
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources import staged
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.landing import (
    read_file_headers,
    build_file_inventory,
    land_files,
)
from tallyhouse.sources.warehouse import Warehouse


def _land_in_scratch_folder(files_df: DataFrame) -> str:
    staging_dir = new_scratch_path(files_df.sparkSession, "staging")
    land_files(files_df, staging_dir, content="body")
    return staging_dir


def check_staged_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's distinct headers with file counts, column names and a header consistency flag."""
    df = read_table(spark, data_dir, "staged_files")
    headers_df = read_file_headers(spark, _land_in_scratch_folder(df)).join(
        df.select("path", "feed", "load_no"), "path"
    )
    return staged.count_headers(headers_df, ["feed", "load_no"])


def scan_staged_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged shows as quoted CSV, preserving commas in names. Badly quoted lines go to a rejects table."""
    records_df = staged.read_records(
        spark, _land_in_scratch_folder(read_feed_files(spark, data_dir, "shows"))
    )
    shows_df, rejected_df = staged.split_quoted_records(
        records_df, SHOW_FIELDS, keep=["path"]
    )
    Warehouse.scratch(spark).table("rejects.badly_quoted_shows").publish(
        rejected_df.select("path", "line")
    )
    return shows_df


def staged_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged lines whose field count differs from the header's. Loads silently pad, truncate or shift these."""
    malformed_df = staged.find_malformed_records(
        read_table(spark, data_dir, "staged_files")
    )
    return malformed_df.select(
        "path", "line_no", "feed", "line", "n_fields", "n_expected"
    )


def staged_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staging area's files and directories with sizes and modification times, marking leaf directories."""
    return build_file_inventory(
        spark, _land_in_scratch_folder(read_table(spark, data_dir, "staged_files"))
    )


def late_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that landed after their feed's next delivery began, which an intervening load would have missed."""
    return staged.find_late_files(read_table(spark, data_dir, "staged_files"))


def typed_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast inventory snapshots to the schema in their job payload, listing the columns that failed to cast."""
    source = parse_payload(INVENTORY_PAYLOAD)["model.inventory"]
    return cast_with_errors(
        read_inventory_records(spark, data_dir, source),
        source.columns,
        keep=["load_no"],
    )
