"""Queries that backfill a streaming job in batches, restarting it between batches, and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.derive import FeatureTable
from tallyhouse.plans.scorecard import STANDARD_REPORTS
from tallyhouse.queries.derive import ORDER_FLAGS
from tallyhouse.queries.feeds import INVENTORY_FIELDS, PRODUCT_FIELDS, read_feed_files
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.books import BookEditStream
from tallyhouse.streaming.loads import DimensionStream, PartitionStream, stream_features
from tallyhouse.streaming.runs import StreamRun, backfill
from tallyhouse.streaming.scores import (
    ReportStream,
    ScoreChangeStream,
    WorkbookScoreStream,
)


def _create_scratch_run(spark: SparkSession) -> tuple[Warehouse, StreamRun]:
    warehouse = Warehouse.scratch(spark)
    return warehouse, StreamRun(f"{warehouse.root}/stream")


def stream_derive_order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order feature table incrementally, appending as order lines arrive."""
    warehouse, run = _create_scratch_run(spark)
    feature_table = FeatureTable(warehouse, "features.retail.orders", ORDER_FLAGS)
    backfill(
        read_table(spark, data_dir, "order_lines"),
        lambda lines_df: stream_features(lines_df, feature_table, run),
    )
    return feature_table.read().drop("p_date")


def stream_merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge product files into the dimension as they land. ``stored_id`` is each existing row's pre-merge ID."""
    warehouse, run = _create_scratch_run(spark)
    existing_df = read_table(spark, data_dir, "product_dim").selectExpr(
        "dw_id", "dw_id AS stored_id", *PRODUCT_FIELDS
    )
    job = DimensionStream(
        warehouse.folder("ods.product_category"),
        existing_df,
        PRODUCT_FIELDS,
        ["barcode"],
        run,
    )
    backfill(read_feed_files(spark, data_dir, "product_category"), job.start)
    return job.read()


def stream_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load inventory files as they land. Each daily partition holds its latest delivery, including late files."""
    warehouse, run = _create_scratch_run(spark)
    table = warehouse.partitioned_table("ods.inventory", ["p_date"])
    job = PartitionStream(table, INVENTORY_FIELDS, {"p_date": "snapshot_date"}, run)
    backfill(read_feed_files(spark, data_dir, "inventory"), job.start)
    return job.read()


def stream_workbook_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scores as workbooks land, keeping the latest submission for each series and month."""
    warehouse, run = _create_scratch_run(spark)
    job = WorkbookScoreStream(spark, warehouse.folder("scorecard.scores"), run)
    backfill(read_table(spark, data_dir, "workbooks"), job.start)
    return job.read()


def stream_score_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain current scores and period deltas, recomputing when an earlier month arrives late or is restated."""
    warehouse, run = _create_scratch_run(spark)
    job = ScoreChangeStream(spark, warehouse.folder("scorecard.facts"), run)
    backfill(read_table(spark, data_dir, "kpi_scores"), job.start)
    return job.read()


def stream_score_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the channel-bottler report, rebuilding only the selectors affected by each batch of scores."""
    warehouse, run = _create_scratch_run(spark)
    groups = read_table(spark, data_dir, "bottler_groups")
    job = ReportStream(
        warehouse.folder("scorecard.report_store"),
        groups,
        [STANDARD_REPORTS["channel_bottler"]],
        run,
    )
    backfill(read_table(spark, data_dir, "kpi_scores"), job.start)
    return job.read()


def stream_book_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of title updates and deletes to the books table, tolerating retries and late requests."""
    warehouse, run = _create_scratch_run(spark)
    job = BookEditStream(
        warehouse.folder("records.books"), read_table(spark, data_dir, "books"), run
    )
    backfill(read_table(spark, data_dir, "edit_requests"), job.start)
    return job.read()
