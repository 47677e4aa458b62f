"""DuckDB SQL equivalents of the warehouse table queries."""

from __future__ import annotations

from tallyhouse.queries.shared_sql import number

ORDERS_TEXT_ROUND_TRIP = r"""
SELECT nullif(COLUMNS(*), '') FROM order_lines WHERE NOT regexp_matches(coalesce(COLUMNS(*), ''), '[\x01\r\n]')
"""

ORDER_ROWS_PER_DAY = "SELECT nullif(pay_date, '') AS p_date, count(*) AS n_rows FROM order_lines GROUP BY 1"

ALL_PRODUCTS = "SELECT * FROM product_dim"

CATEGORY_REVENUE = f"""
SELECT (SELECT min(category) FROM product_dim p WHERE p.barcode = o.barcode) AS category,
       count(*) AS n_lines, sum({number("quantity")} * {number("price")}) AS revenue
FROM order_lines o WHERE pay_date BETWEEN '2015-11-01' AND '2016-01-31' GROUP BY 1
"""
