"""Queries that load staged feeds and return the resulting catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.paths import build_partition_path
from tallyhouse.operators.dimensions import SURROGATE_KEY
from tallyhouse.plans.deliveries import load_deliveries
from tallyhouse.plans.loads import LoadStrategy, PartitionLoad, preview_partition_loads
from tallyhouse.plans.merges import MergeLoad
from tallyhouse.plans.refresh import refresh_warehouse
from tallyhouse.queries.feeds import (
    FEEDS,
    INVENTORY_FIELDS,
    PRODUCT_FIELDS,
    SHOW_FIELDS,
    read_feed_files,
    land_feeds,
)
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.staged import (
    explode_records,
    filter_consistent_deliveries,
    split_records,
)
from tallyhouse.sources.text_tables import with_partition_values
from tallyhouse.sources.warehouse import Warehouse


def _load_feed(
    warehouse: Warehouse, data_dir: str, feed: str, spec: LoadStrategy
) -> DataFrame:
    """Land and load a feed, returning its table with canonical column names regardless of the file headers."""
    load_deliveries(warehouse, spec, f"{land_feeds(warehouse, data_dir, feed)}/{feed}")
    column_names = spec.layout(spec.columns)
    if warehouse.has_table(spec.table):
        return spec.read(warehouse).toDF(*column_names)
    schema = ", ".join(
        f"{name} {'bigint' if name == SURROGATE_KEY else 'string'}"
        for name in column_names
    )
    return warehouse.spark.createDataFrame([], schema)


def load_partitioned_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily active users, overwriting only the date partitions present in each delivery."""
    return _load_feed(Warehouse.scratch(spark), data_dir, "dau", FEEDS["dau"])


def load_partitioned_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stock snapshots, overwriting only the (date, warehouse) partitions present in each delivery."""
    spec = PartitionLoad(
        "ods.inventory", {"p_date": 0, "p_warehouse": 1}, columns=INVENTORY_FIELDS
    )
    return _load_feed(Warehouse.scratch(spark), data_dir, "inventory", spec)


def load_partitioned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new deliveries into the existing order table without reading or rewriting unaffected partitions."""
    warehouse = Warehouse.scratch(spark)
    spec = FEEDS["orders"]
    existing_orders = with_partition_values(
        read_table(spark, data_dir, "order_lines"), ["p_date"]
    )
    warehouse.partitioned_table(spec.table, ["p_date"]).replace_partitions(
        existing_orders
    )
    return _load_feed(warehouse, data_dir, "orders", spec).drop("p_date")


def load_unpartitioned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load promotion events, overwriting the whole table with each accepted delivery."""
    return _load_feed(Warehouse.scratch(spark), data_dir, "events", FEEDS["events"])


def load_merged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product dimension by barcode, preserving existing surrogate keys and assigning consecutive new ones."""
    warehouse = Warehouse.scratch(spark)
    spec = FEEDS["product_category"]
    existing_products = read_table(spark, data_dir, "product_dim").withColumn(
        "prt_path", F.lit("")
    )
    warehouse.table(spec.table).publish(
        existing_products.select(*spec.layout(PRODUCT_FIELDS))
    )
    return _load_feed(warehouse, data_dir, "product_category", spec)


def load_merged_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the show dimension from scratch, rejecting any delivery with duplicate keys."""
    spec = MergeLoad("ods.shows", keys=[0], on_duplicate="error", columns=SHOW_FIELDS)
    return _load_feed(Warehouse.scratch(spark), data_dir, "shows", spec)


def load_merged_keep_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge shows, keeping duplicates. Matched duplicates share a surrogate key; unmatched ones each get a new key."""
    spec = MergeLoad("ods.shows", keys=[0], on_duplicate="keep", columns=SHOW_FIELDS)
    return _load_feed(Warehouse.scratch(spark), data_dir, "shows", spec)


def load_merged_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert current stock by warehouse and barcode, using the latest snapshot in each delivery."""
    spec = MergeLoad(
        "ods.stock",
        keys=[1, 2],
        on_duplicate="latest",
        latest_by=[0],
        columns=INVENTORY_FIELDS,
    )
    return _load_feed(Warehouse.scratch(spark), data_dir, "inventory", spec)


def nightly_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all six feeds and return each delivery's status, size and resulting table row count."""
    warehouse = Warehouse.scratch(spark)
    return refresh_warehouse(
        warehouse, FEEDS, land_feeds(warehouse, data_dir, *FEEDS)
    ).drop("reason")


def partition_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the order load, listing the partitions each valid delivery would create, replace or shrink."""
    records = explode_records(
        filter_consistent_deliveries(
            read_feed_files(spark, data_dir, "orders"), ["load_no"]
        )
    )
    pay_dates = split_records(records, ["pay_date"], keep=["load_no"])
    staged = pay_dates.withColumn(
        "prt_path", build_partition_path({"p_date": F.col("pay_date")})
    )
    return preview_partition_loads(read_table(spark, data_dir, "order_lines"), staged)
