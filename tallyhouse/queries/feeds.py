"""The retail dataset's inputs: six CSV feeds, each with its load strategy, and scorecard workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.deliveries import land_deliveries
from tallyhouse.plans.loads import STAGING_DATABASE, FullLoad, PartitionLoad
from tallyhouse.plans.merges import MergeLoad
from tallyhouse.plans.payloads import DataSource
from tallyhouse.sources.dataset import ORDER_FIELDS, read_table
from tallyhouse.sources.landing import land_files
from tallyhouse.sources.staged import explode_records, split_records
from tallyhouse.sources.warehouse import Warehouse

DAU_FIELDS = ("id", "day", "X_3", "users")
EVENT_FIELDS = ("event_id", "event_name", "starts_on", "ends_on", "X_5")
INVENTORY_FIELDS = ("snapshot_date", "warehouse_id", "barcode", "stock")
PRODUCT_FIELDS = ("barcode", "product_name", "brand", "category")
SHOW_FIELDS = ("show_id", "show_name", "begin_time", "end_time")

FEEDS = {
    "dau": PartitionLoad("ods.dau", {"p_date": 1}, columns=DAU_FIELDS),
    "events": FullLoad("ods.events", columns=EVENT_FIELDS),
    "inventory": PartitionLoad(
        "ods.inventory", {"p_date": 0}, columns=INVENTORY_FIELDS
    ),
    "orders": PartitionLoad("ods.orders", {"p_date": 0}, columns=ORDER_FIELDS),
    "product_category": MergeLoad(
        "ods.product_category", [0], "latest", columns=PRODUCT_FIELDS
    ),
    "shows": MergeLoad("ods.shows", [0], "latest", columns=SHOW_FIELDS),
}

# The job payload for inventory snapshots: their schema, driving columns and target column.
INVENTORY_PAYLOAD = """
{"data_sources": {"model.inventory": {
    "column_items": [
        {"data_item": "snapshot_date", "data_type": "date"},
        {"data_item": "warehouse_id", "data_type": "string"},
        {"data_item": "barcode", "data_type": "string"},
        {"data_item": "stock", "data_type": "int"}],
    "driven_items": [
        {"data_item": "snapshot_date", "data_type": "date"},
        {"data_item": "stock", "data_type": "int"}],
    "target_items": [
        {"data_item": "barcode", "data_type": "string"}]}}}
"""


def read_feed_files(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """Read the dataset's staged files for the given feeds."""
    return read_table(spark, data_dir, "staged_files").filter(
        F.col("feed").isin(*feeds)
    )


def land_feeds(warehouse: Warehouse, data_dir: str, *feeds: str) -> str:
    """Land the feeds' deliveries in the warehouse's staging area, and return that folder."""
    staging_folder = f"{warehouse.root}/{STAGING_DATABASE}.db"
    land_deliveries(read_feed_files(warehouse.spark, data_dir, *feeds), staging_folder)
    return staging_folder


def read_inventory_records(
    spark: SparkSession, data_dir: str, source: DataSource
) -> DataFrame:
    """Read all staged inventory records as string columns named by the payload, plus load number, path and line."""
    records_df = explode_records(read_feed_files(spark, data_dir, "inventory"))
    return split_records(
        records_df,
        [field.name for field in source.columns],
        keep=["load_no", "path", "line_no"],
    )


def land_workbooks(warehouse: Warehouse, data_dir: str) -> str:
    """Land the dataset's workbooks in the warehouse's staging area, and return their folder."""
    folder = warehouse.folder("stg.workbooks")
    land_files(read_table(warehouse.spark, data_dir, "workbooks"), folder)
    return folder
