"""Queries that run each type of scheduled job once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_day
from tallyhouse.plans.derive import FeatureTable
from tallyhouse.plans.payloads import parse_payload
from tallyhouse.plans.scheduled import (
    run_dashboard_job,
    run_expression_job,
    run_model_job,
)
from tallyhouse.queries.derive import ORDER_FLAGS
from tallyhouse.queries.feeds import INVENTORY_PAYLOAD, read_inventory_records
from tallyhouse.scratch import materialize
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.warehouse import Warehouse

COUPON_MODEL_PAYLOAD = """
{"data_sources": {"features.retail.orders": {
    "column_items": [
        {"data_item": "barcode", "data_type": "string"},
        {"data_item": "quantity", "data_type": "double"},
        {"data_item": "price", "data_type": "double"},
        {"data_item": "is_copon_discount", "data_type": "boolean"}],
    "driven_items": [
        {"data_item": "barcode", "data_type": "string"},
        {"data_item": "quantity", "data_type": "double"},
        {"data_item": "price", "data_type": "double"}],
    "target_items": [
        {"data_item": "is_copon_discount", "data_type": "boolean"}]}}}
"""


def scheduled_expression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock levels and the daily trend per barcode across warehouses, as defined in the inventory payload."""
    source = parse_payload(INVENTORY_PAYLOAD)["model.inventory"]
    output = Warehouse.scratch(spark).table("features.retail.stock")
    records = read_inventory_records(spark, data_dir, source)
    return run_expression_job(records, source, ["load_no", "path", "line_no"], output)


def scheduled_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a coupon model on order features and report its calibration per probability bin on the latest days."""
    warehouse = Warehouse.scratch(spark)
    ((table_name, source),) = parse_payload(COUPON_MODEL_PAYLOAD).items()
    features = FeatureTable(warehouse, table_name, ORDER_FLAGS).derive(
        read_table(spark, data_dir, "order_lines")
    )
    features = materialize(
        features.select("p_date", *(field.name for field in source.columns))
    )
    model_dir = warehouse.folder("models.coupon_flag")
    output = warehouse.table("models.coupon_flag_calibration")
    return run_model_job(features, source, to_day(F.col("p_date")), model_dir, output)


def scheduled_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily lines, orders, buyers and sales amounts for the dashboard, per warehouse and in total."""
    output = Warehouse.scratch(spark).table("dashboard.sales")
    return run_dashboard_job(read_table(spark, data_dir, "order_lines"), output)
