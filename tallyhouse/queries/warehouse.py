"""Export, import, register and query warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import NUMERIC_CHARACTERS
from tallyhouse.functions.text import null_if_empty
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.partitions import encode_partition_value, overwrite_partitions
from tallyhouse.sources.text_tables import read_delimited, write_delimited
from tallyhouse.sources.warehouse import Warehouse, preview, run_sql

PRODUCT_COMMENTS = {
    "dw_id": "Surrogate key",
    "prt_path": "Partition folder; empty, as the table has no partitions",
    "barcode": "Natural key; leading zeros matter",
    "product_name": "The product's name",
    "brand": "The product's brand",
    "category": "The category, as the sender spells it",
}

CATEGORY_REVENUE_STATEMENT = """
WITH sold AS (
    SELECT barcode, count(*) AS n_lines,
           sum(try_cast(quantity AS double) * try_cast(price AS double))
               FILTER (WHERE btrim(quantity || price, :numeral_characters) = '') AS revenue
    FROM {order_lines} WHERE pay_date BETWEEN :first_day AND :last_day GROUP BY barcode),
categories AS (SELECT barcode, min(category) AS category FROM {product_dim} GROUP BY barcode)
SELECT category, sum(n_lines) AS n_lines, sum(revenue) AS revenue
FROM sold LEFT JOIN categories USING (barcode) GROUP BY category
"""


def delimited_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders as partitioned Ctrl-A-delimited text and read them back. Unwritable rows go to a rejects table."""
    warehouse = Warehouse.scratch(spark)
    orders_df = read_table(spark, data_dir, "order_lines")
    export_dir = warehouse.folder("exchange.retail.orders")
    warehouse.table("rejects.unwritable_orders").publish(
        write_delimited(orders_df, export_dir, ["p_date"])
    )
    return read_delimited(spark, export_dir, orders_df.columns)


def register_existing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order partitions, register a table over them and return its row count per day."""
    warehouse = Warehouse.scratch(spark)
    orders_df = read_table(spark, data_dir, "order_lines").withColumn(
        "p_date", null_if_empty(F.col("pay_date"))
    )
    orders_df = orders_df.withColumn(
        "p_date_key", encode_partition_value("p_date_key", F.col("p_date"))
    )
    overwrite_partitions(
        orders_df, warehouse.folder("ods.orders"), ["p_date_key"], "parquet"
    )
    warehouse.register("ods.orders", orders_df.schema, ["p_date_key"])
    return (
        warehouse.read("ods.orders").groupBy("p_date").agg(F.count("*").alias("n_rows"))
    )


def scan_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension with column comments and read it back by table name.

    The returned schema includes the catalog comments, which are also published to ``meta.product_columns``.
    """
    warehouse = Warehouse.scratch(spark)
    products_df = read_table(spark, data_dir, "product_dim")
    columns = [
        F.col(name).alias(name, metadata={"comment": comment})
        for name, comment in PRODUCT_COMMENTS.items()
    ]
    warehouse.table("ods.product_dim").publish(products_df.select(*columns))
    warehouse.table("meta.product_columns").publish(
        warehouse.describe("ods.product_dim")
    )
    return warehouse.read("ods.product_dim")


def sql_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order line count and revenue per product category in a date range, using parameterized SQL.

    Order lines are pre-aggregated by barcode so that best-selling products do not skew the join.
    """
    parameters = {
        "first_day": "2015-11-01",
        "last_day": "2016-01-31",
        "numeral_characters": NUMERIC_CHARACTERS,
    }
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("order_lines", "product_dim")
    }
    return run_sql(spark, CATEGORY_REVENUE_STATEMENT, parameters, **tables)


def preview_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 arbitrary rows from the order table."""
    return preview(read_table(spark, data_dir, "order_lines"))
