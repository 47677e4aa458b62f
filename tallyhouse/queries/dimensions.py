"""Maintenance queries for the product dimension and surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.dimensions import (
    SURROGATE_KEY,
    add_inferred_members,
    join_dimension_attributes,
    find_key_conflicts,
    preview_upsert,
)
from tallyhouse.operators.keyed import first_per_key
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.operators.sales import aggregate_show_sales
from tallyhouse.queries.feeds import PRODUCT_FIELDS, read_feed_files
from tallyhouse.queries.loads import load_merged_shows
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.staged import (
    explode_records,
    filter_consistent_deliveries,
    split_records,
)
from tallyhouse.sources.text_tables import with_partition_values
from tallyhouse.sources.warehouse import Warehouse


def merge_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge action per barcode for the valid product deliveries, without writing anything."""
    records_df = explode_records(
        filter_consistent_deliveries(
            read_feed_files(spark, data_dir, "product_category"), ["load_no"]
        )
    )
    order_by = ["load_no", "path", "line_no"]
    staged_df = split_records(records_df, PRODUCT_FIELDS, keep=order_by)
    return preview_upsert(
        read_table(spark, data_dir, "product_dim"), staged_df, ["barcode"], order_by
    )


def dedupe_dimension_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the product dimension by barcode in place, while existing readers still see the previous version."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table("ods.product_dim")
    table.publish(read_table(spark, data_dir, "product_dim"))
    order_by = [SURROGATE_KEY, "product_name", "brand", "category", "prt_path"]
    table.publish(
        first_per_key(warehouse.read("ods.product_dim"), ["barcode"], order_by)
    )
    return warehouse.read("ods.product_dim")


def assign_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of gap-free surrogate keys for all orders, starting at 1 and assigned by ascending order id."""
    order_ids_df = (
        read_table(spark, data_dir, "order_lines")
        .filter("order_id != ''")
        .select("order_id")
        .distinct()
    )
    keys_df, _ = add_row_numbers(order_ids_df, ["order_id"], SURROGATE_KEY)
    return Warehouse.scratch(spark).table("ods.order_keys").publish(keys_df)


def infer_missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an inferred member to the product dimension for each sold barcode that is missing from it."""
    products_df = read_table(spark, data_dir, "product_dim").drop("prt_path")
    extended_df = add_inferred_members(
        products_df, read_table(spark, data_dir, "order_lines"), "barcode"
    )
    return Warehouse.scratch(spark).table("model.product_dim").publish(extended_df)


def orders_with_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with the product surrogate key and category, and write them with the same partitioning."""
    orders_df = read_table(spark, data_dir, "order_lines")
    products_df = read_table(spark, data_dir, "product_dim")
    orders_df = orders_df.select("prt_path", "order_id", "barcode", "quantity", "price")
    enriched_df = join_dimension_attributes(
        orders_df, products_df, "barcode", [SURROGATE_KEY, "category"]
    )
    table = Warehouse.scratch(spark).partitioned_table("model.orders", ["p_date"])
    table.replace_partitions(with_partition_values(enriched_df, ["p_date"]))
    return table.read().drop("p_date")


def show_sales_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live, preview and replay sales per show, with its key and name from the merged show dimension."""
    return aggregate_show_sales(
        read_table(spark, data_dir, "order_lines"), load_merged_shows(spark, data_dir)
    )


def surrogate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys or barcodes in the product dimension, which would cause join fan-out."""
    return find_key_conflicts(read_table(spark, data_dir, "product_dim"), ["barcode"])
