"""Feature tables derived from the order lines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.derive import (
    DeriveSpec,
    Field,
    UserFunction,
    derive_columns,
    count_type_errors,
    unpack_numbers,
)
from tallyhouse.plans.derive import (
    BadValues,
    FeatureTable,
    derive_table,
    load_and_derive,
)
from tallyhouse.plans.text_warehouse import TextRefresh
from tallyhouse.queries.feeds import FEEDS, land_feeds
from tallyhouse.sources.dataset import ORDER_FIELDS, read_table
from tallyhouse.sources.text_tables import write_delimited
from tallyhouse.sources.warehouse import Warehouse

_NUMERIC_COLUMNS = (
    "quantity",
    "price",
    "copon_discount_amount",
    "system_discount_amount",
    "tax_amount",
    "logistics_amount",
)
_OUTPUT_COLUMNS = ("prt_path", "barcode", "quantity", "price")

# The order feature table. Its consumers expect each discount flag to be true when the discount is zero.
ORDER_FLAGS = DeriveSpec(
    [
        Field(
            name,
            "double" if name in _NUMERIC_COLUMNS else "string",
            scratch=name not in _OUTPUT_COLUMNS,
        )
        for name in ("prt_path", *ORDER_FIELDS)
    ],
    [
        ("prt_path", "coalesce(prt_path, '')"),
        ("barcode", "nullif(barcode, '')"),
        ("is_copon_discount", "copon_discount_amount = 0"),
        ("is_system_discount", "system_discount_amount = 0"),
        ("is_discount", "is_copon_discount OR is_system_discount"),
    ],
)

NET_AMOUNTS = DeriveSpec.parse(
    [
        "'order_id",
        "'barcode",
        "quantity",
        "price",
        *(f"_{name}" for name in _NUMERIC_COLUMNS if name.endswith("_amount")),
    ],
    [
        ("gross", "quantity * price"),
        ("_discount", "copon_discount_amount + system_discount_amount"),
        ("price", "try_divide(gross - discount, quantity)"),
        ("payable", "price * quantity + tax_amount + logistics_amount"),
    ],
)

ORDER_PRODUCTS = DeriveSpec.parse(
    ["'prt_path", "'order_id", "'barcode", "#dw_id", "'category", "~quantity", "~price"]
)

TEXT_REFRESH = TextRefresh(
    facts=replace(FEEDS["orders"], file_format="text", lenient=True),
    dimension=replace(FEEDS["product_category"], file_format="text", lenient=True),
)


def ean13_check_digit(barcode: str | None) -> int | None:
    """Compute the EAN-13 check digit, or return None if the barcode is not exactly 13 ASCII digits."""
    if (
        barcode is None
        or len(barcode) != 13
        or not (barcode.isascii() and barcode.isdigit())
    ):
        return None
    return -(sum(map(int, barcode[0:12:2])) + 3 * sum(map(int, barcode[1:12:2]))) % 10


BARCODE_CHECK = DeriveSpec.parse(
    ["'order_id", "'barcode"],
    [
        ("check_digit", "ean13_check_digit(barcode)"),
        ("barcode_ok", "coalesce(string(check_digit) = right(barcode, 1), false)"),
    ],
    [UserFunction("ean13_check_digit", ean13_check_digit, "int")],
)


def derive_order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the order feature table from Ctrl-A-delimited orders and read back its JSON lines output."""
    warehouse = Warehouse.scratch(spark)
    orders_df = read_table(spark, data_dir, "order_lines")
    if not write_delimited(
        orders_df, warehouse.folder("model.orders"), allow_carriage_return=True
    ).isEmpty():
        raise ValueError(
            "some order lines hold Ctrl-A or a line feed, which the source format cannot"
        )
    return (
        derive_table(warehouse, "model.orders", "features.retail.orders", ORDER_FLAGS)
        .read()
        .drop("p_date")
    )


def derive_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail a strict order feature refresh, per partition and column; empty if it succeeds."""
    orders_df = read_table(spark, data_dir, "order_lines")
    try:
        FeatureTable(
            Warehouse.scratch(spark), "features.retail.orders", ORDER_FLAGS
        ).refresh(orders_df, strict=True)
    except BadValues as error:
        return error.errors
    return count_type_errors(orders_df, ORDER_FLAGS.fields, by=["prt_path"])


def derive_chained_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's gross amount, net unit price and amount payable using chained assignments."""
    return derive_columns(read_table(spark, data_dir, "order_lines"), NET_AMOUNTS)


def derive_with_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's barcode check digit with a Python UDF and flag whether the barcode is valid."""
    return derive_columns(read_table(spark, data_dir, "order_lines"), BARCODE_CHECK)


def load_then_derive_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each order delivery, derive only the affected date partitions, and return the order features."""
    warehouse = Warehouse.scratch(spark)
    features = FeatureTable(warehouse, "features.retail.orders", ORDER_FLAGS)
    load_and_derive(
        FEEDS["orders"], f"{land_feeds(warehouse, data_dir, 'orders')}/orders", features
    )
    return features.read().drop("p_date")


def text_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a Ctrl-A-delimited warehouse and return order features with product keys, preserving integer values.

    Existing orders and products are exported as text first. Rows the format cannot represent go to reject tables.
    """
    warehouse = Warehouse.scratch(spark)
    orders_load = TEXT_REFRESH.facts
    products_load = TEXT_REFRESH.dimension
    products_df = read_table(spark, data_dir, "product_dim").select(
        *products_load.layout(products_load.columns)
    )
    for load, df, partition_by in (
        (
            orders_load,
            read_table(spark, data_dir, "order_lines"),
            list(orders_load.partition_by),
        ),
        (products_load, products_df, []),
    ):
        rejected_df = write_delimited(df, warehouse.folder(load.table), partition_by)
        warehouse.table(f"rejects.{load.table}_unwritable").publish(rejected_df)
    features = FeatureTable(warehouse, "features.retail.order_products", ORDER_PRODUCTS)
    TEXT_REFRESH.run(
        land_feeds(warehouse, data_dir, "orders", "product_category"), features
    )
    return unpack_numbers(features.read().drop("p_date"))
