"""Sales metrics computed from order lines, whose columns are all strings."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month, to_day
from tallyhouse.functions.numbers import is_numeric, multiply_to_cents, to_number
from tallyhouse.functions.text import null_if_empty
from tallyhouse.operators.dimensions import SURROGATE_KEY, join_dimension_attributes
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.periods import add_period_changes

MONEY_TYPE = "decimal(28,2)"

# Maps each sales attribution role to the order line column that holds the show id.
SHOW_ROLES = {
    "live": "show_id",
    "preview": "preview_show_id",
    "replay": "replay_show_id",
}


def price_order_lines(orders: DataFrame) -> DataFrame:
    """Keep the lines with a valid date and numeric quantity and price, adding ``day`` and ``amount`` (to the cent)."""
    quantity = F.col("quantity")
    price = F.col("price")
    lines = orders.filter(is_numeric(quantity) & is_numeric(price)).withColumn(
        "day", to_day(F.col("pay_date"))
    )
    return lines.filter("day IS NOT NULL").withColumn(
        "amount", multiply_to_cents(quantity, price)
    )


def build_revenue_scorecard(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly revenue (``score``) per warehouse and category, with warehouse totals and period changes.

    Lines are pre-aggregated by barcode before joining the product dimension, so best-sellers do not skew the join.
    """
    lines = price_order_lines(orders).withColumn("month", F.trunc("day", "month"))
    product_sales = lines.groupBy("month", "warehouse_id", "barcode").agg(
        F.sum("amount").alias("amount")
    )
    levels = [["month", "warehouse_id", "category"], ["month", "warehouse_id"]]
    totals = join_dimension_attributes(
        product_sales, products, "barcode", ["category"]
    ).groupingSets(levels, *levels[0])
    totals = totals.agg(
        F.sum("amount").cast(MONEY_TYPE).alias("score"),
        (F.grouping("category") == 1).alias("is_total"),
    )
    return add_period_changes(
        totals, ["warehouse_id", "category", "is_total"], "month", "score"
    ).select(
        format_month(F.col("month")).alias("date"),
        "warehouse_id",
        F.when(F.col("is_total"), "Total")
        .otherwise(F.col("category"))
        .alias("category"),
        "is_total",
        *(F.col(name).cast(MONEY_TYPE) for name in ("score", "score_pp", "score_lp")),
    )


def aggregate_show_sales(orders: DataFrame, shows: DataFrame) -> DataFrame:
    """Aggregate line counts, buyer counts and revenue per ``show_id`` and ``role``.

    The result includes the show's surrogate key and name, which are null for unknown shows. A line counts once for
    each role in which it references a show, and adds no revenue unless its quantity and price are numeric. Lines are
    pre-aggregated by buyer to reduce skew from popular shows, and only the totals are joined to the dimension.
    """
    quantity = F.col("quantity")
    price = F.col("price")
    amount = F.when(
        is_numeric(quantity) & is_numeric(price), multiply_to_cents(quantity, price)
    )
    lines = orders.filter(
        reduce(or_, (F.col(field) != "" for field in SHOW_ROLES.values()))
    ).select(
        null_if_empty(F.col("user_id")).alias("buyer"),
        amount.alias("amount"),
        *SHOW_ROLES.values(),
    )
    roles = [
        F.struct(F.col(field).alias("show_id"), F.lit(role).alias("role"))
        for role, field in SHOW_ROLES.items()
    ]
    attributed_lines = lines.select(
        F.inline(F.array(*roles)), "buyer", "amount"
    ).filter("show_id != ''")
    buyer_totals = attributed_lines.groupBy("show_id", "role", "buyer").agg(
        F.count("*").alias("n_lines"), F.sum("amount").alias("amount")
    )
    metrics = {
        "n_lines": F.sum("n_lines"),
        "n_buyers": F.count("buyer"),
        "revenue": F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_TYPE),
    }
    totals = buyer_totals.groupBy("show_id", "role").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    attributes = [SURROGATE_KEY, "show_name"]
    return join_dimension_attributes(totals, shows, "show_id", attributes).select(
        "show_id", "role", *attributes, *metrics
    )


def aggregate_daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate line, order and buyer counts and monetary amounts per day and warehouse, with daily totals.

    Also adds rolling 7-day revenue and the revenue from the same day of the previous week. Amounts are aggregated
    separately from the distinct counts to avoid shuffling them with every order and buyer.
    """
    lines = price_order_lines(orders)
    keys = ["day", "warehouse_id"]
    is_total = (F.grouping("warehouse_id") == 1).alias("is_total")
    counts = lines.groupingSets([keys, ["day"]], *keys).agg(
        is_total,
        F.count_distinct(null_if_empty(F.col("order_id"))).alias("n_orders"),
        F.count_distinct(null_if_empty(F.col("user_id"))).alias("n_buyers"),
    )
    discounts = [
        to_number(F.col(name), MONEY_TYPE)
        for name in ("copon_discount_amount", "system_discount_amount")
    ]
    coupon_discount, system_discount = (
        F.coalesce(amount, F.lit(0)) for amount in discounts
    )
    amount = F.col("amount")
    measures = {
        "revenue": amount,
        "refunds": F.greatest(-amount, F.lit(0)),
        "discounts": coupon_discount + system_discount,
    }
    sum_exprs = [F.sum(expr).alias(name) for name, expr in measures.items()]
    sums = lines.groupBy(*keys).agg(F.count("*").alias("n_lines"), *sum_exprs)
    sums = sums.groupingSets([keys, ["day"]], *keys).agg(
        is_total,
        F.sum("n_lines").alias("n_lines"),
        *(F.sum(name).cast(MONEY_TYPE).alias(name) for name in measures),
    )
    daily = lookup_join(sums, counts, [*keys, "is_total"]).select(
        *keys, "is_total", "n_lines", "n_orders", "n_buyers", *measures
    )
    day_window = Window.partitionBy("warehouse_id", "is_total").orderBy(
        F.unix_date("day")
    )
    return daily.withColumns(
        {
            "revenue_last_7_days": F.sum("revenue")
            .over(day_window.rangeBetween(-6, 0))
            .cast(MONEY_TYPE),
            "revenue_week_before": F.max("revenue").over(
                day_window.rangeBetween(-7, -7)
            ),
        }
    )
