"""DuckDB SQL for the expected results of the expression and dashboard jobs."""

from __future__ import annotations

from tallyhouse.queries.feeds import INVENTORY_FIELDS
from tallyhouse.queries.shared_sql import (
    STAGED_RECORDS,
    day,
    alias_fields,
    is_numeric,
    number,
)

STOCK_SUMMARY = rf"""
WITH {STAGED_RECORDS},
snapshots AS (
    SELECT {alias_fields(INVENTORY_FIELDS)} FROM records WHERE feed = 'inventory'
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, warehouse_id, barcode
                               ORDER BY load_no DESC, path DESC, line_no DESC) = 1),
daily AS (
    SELECT barcode, {day("snapshot_date")} AS day,
           sum(CASE WHEN regexp_full_match(stock, '[+-]?\d+') THEN try_cast(stock AS INT) END)::BIGINT AS total
    FROM snapshots WHERE day IS NOT NULL GROUP BY ALL)
SELECT barcode, min(day) AS first_snapshot_date, max(day) AS last_snapshot_date, count(*) AS n_dates,
       arg_max(total, day) AS stock_latest, min(total) AS stock_min, max(total) AS stock_max, avg(total) AS stock_mean,
       if(count(total) > 1, regr_slope(total, day - DATE '1970-01-01'), NULL) AS stock_trend
FROM daily GROUP BY barcode
"""

DAILY_SALES = f"""
WITH lines AS (
    SELECT {day("pay_date")} AS day, warehouse_id, order_id, user_id,
           round({number("quantity", "DECIMAL(19,6)")} * {number("price", "DECIMAL(19,6)")}, 2) AS amount,
           coalesce({number("copon_discount_amount", "DECIMAL(28,2)")}, 0)
           + coalesce({number("system_discount_amount", "DECIMAL(28,2)")}, 0) AS discount
    FROM order_lines WHERE day IS NOT NULL AND {is_numeric("quantity")} AND {is_numeric("price")}),
days AS (
    SELECT day, if(is_total, NULL, warehouse_id) AS warehouse_id, is_total, count(*) AS n_lines,
           count(DISTINCT nullif(order_id, '')) AS n_orders, count(DISTINCT nullif(user_id, '')) AS n_buyers,
           sum(amount)::DECIMAL(28,2) AS revenue, sum(if(amount < 0, -amount, 0))::DECIMAL(28,2) AS refunds,
           sum(discount)::DECIMAL(28,2) AS discounts
    FROM (SELECT *, unnest([false, true]) AS is_total FROM lines) GROUP BY 1, 2, 3)
SELECT d.*, sum(e.revenue)::DECIMAL(28,2) AS revenue_last_7_days,
       (SELECT revenue FROM days w WHERE w.warehouse_id IS NOT DISTINCT FROM d.warehouse_id
                                     AND w.is_total = d.is_total AND w.day = d.day - 7) AS revenue_week_before
FROM days d JOIN days e
  ON e.warehouse_id IS NOT DISTINCT FROM d.warehouse_id AND e.is_total = d.is_total AND d.day - e.day BETWEEN 0 AND 6
GROUP BY d.day, d.warehouse_id, d.is_total, d.n_lines, d.n_orders, d.n_buyers, d.revenue, d.refunds, d.discounts
"""
