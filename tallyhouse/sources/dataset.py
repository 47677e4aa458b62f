"""The retail dataset used by the built-in queries, stored as a directory of named Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Order line fields, matching the column order and spelling of the source feed.
ORDER_FIELDS = (
    "pay_date",
    "user_id",
    "order_id",
    "barcode",
    "quantity",
    "price",
    "warehouse_id",
    "show_id",
    "preview_show_id",
    "replay_show_id",
    "coupon_id",
    "event_id",
    "copon_discount_amount",
    "system_discount_amount",
    "tax_amount",
    "logistics_amount",
)

SCHEMAS = {
    "order_lines": ", ".join(f"{name} string" for name in ("prt_path", *ORDER_FIELDS)),
    "staged_files": "path string, feed string, load_no int, landed_at timestamp_ntz, body string",
    "product_dim": "dw_id bigint, prt_path string, barcode string, product_name string, brand string, category string",
    "workbooks": "path string, landed_at timestamp_ntz, content binary",
    "sheet_cells": "sheet_id bigint, row_no int, col_no int, cell string",
    "kpi_scores": (
        "sheet_id bigint, received_at timestamp_ntz, bottler string, channel string, kpi string, "
        "score_month date, score decimal(9,2)"
    ),
    "bottler_groups": "list_no bigint, bottler_group string, members array<string>",
    "report_store": "category string, report string, selector string, data string",
    "graph_lines": "line_no bigint, line string",
    "authors": "author_id bigint, name string",
    "books": "book_id bigint, author_id bigint, list_pos int, title string",
    "edit_requests": (
        "request_id bigint, sent_at timestamp_ntz, resource string, verb string, "
        "author_id bigint, book_id bigint, new_text string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table. The explicit schema avoids inference, so no data is read until an action runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
