"""DuckDB reference SQL for the derived order features."""

from __future__ import annotations

from tallyhouse.queries.loads_sql import DELIVERED_ORDERS, PRODUCTS_AFTER_MERGE
from tallyhouse.queries.shared_sql import STAGED_RECORDS, is_numeric, number

_FLAGS = f"""
SELECT prt_path, nullif(barcode, '') AS barcode, {number("quantity")} AS quantity, {number("price")} AS price,
       {number("copon_discount_amount")} = 0 AS is_copon_discount,
       {number("system_discount_amount")} = 0 AS is_system_discount,
       is_copon_discount OR is_system_discount AS is_discount
"""

ORDER_FLAGS = f"{_FLAGS} FROM order_lines"

DELIVERED_ORDER_FLAGS = (
    f"WITH {STAGED_RECORDS}, {DELIVERED_ORDERS} {_FLAGS} FROM delivered"
)

BAD_NUMBERS = f"""
SELECT prt_path, column_name, bad_value, count(*) AS n_rows
FROM order_lines UNPIVOT (bad_value FOR column_name IN (
    quantity, price, copon_discount_amount, system_discount_amount, tax_amount, logistics_amount))
WHERE bad_value <> '' AND NOT {is_numeric("bad_value")} GROUP BY ALL
"""

NET_AMOUNTS = f"""
WITH typed AS (
    SELECT order_id, barcode, {number("quantity")} AS units, units * {number("price")} AS gross,
           {number("copon_discount_amount")} + {number("system_discount_amount")} AS discount,
           (gross - discount) / nullif(units, 0) AS net_price,
           {number("tax_amount")} AS tax, {number("logistics_amount")} AS logistics
    FROM order_lines)
SELECT order_id, barcode, units AS quantity, net_price AS price, gross, net_price * units + tax + logistics AS payable
FROM typed
"""

BARCODE_CHECK = """
SELECT order_id, barcode,
       CASE WHEN regexp_full_match(barcode, '[0-9]{13}') THEN
           (1000 - list_sum(list_transform(range(1, 13), lambda i: (ascii(barcode[i]) - 48) * (3 - 2 * (i % 2))))) % 10
       END::INT AS check_digit,
       coalesce(check_digit::VARCHAR = barcode[13], false) AS barcode_ok
FROM order_lines
"""

ORDER_PRODUCTS_TEXT_ROUND_TRIP = rf"""
WITH {STAGED_RECORDS},
writable_records AS (
    SELECT * FROM accepted_records
    WHERE NOT regexp_matches(array_to_string(fields[:if(feed = 'orders', 16, 4)], ''), '[\x01\r]')),
writable_orders AS (
    SELECT nullif(COLUMNS(*), '') FROM order_lines WHERE NOT regexp_matches(coalesce(COLUMNS(*), ''), '[\x01\r\n]')),
writable_products AS (
    SELECT dw_id, nullif(COLUMNS(* EXCLUDE (dw_id)), '') FROM product_dim
    WHERE NOT regexp_matches(concat(prt_path, barcode, product_name, brand, category), '[\x01\r\n]')),
orders AS (
    WITH accepted_records AS (FROM writable_records), {DELIVERED_ORDERS}
    SELECT * FROM delivered UNION ALL SELECT * FROM writable_orders ANTI JOIN delivered USING (prt_path)),
products AS (
    WITH accepted_records AS (FROM writable_records), product_dim AS (FROM writable_products)
    SELECT barcode, dw_id, category FROM ({PRODUCTS_AFTER_MERGE})
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY dw_id, category NULLS LAST) = 1)
SELECT prt_path, order_id, barcode, dw_id, category,
       if(isfinite({number("o.quantity")}), {number("o.quantity")}, NULL) AS quantity,
       if(isfinite({number("o.price")}), {number("o.price")}, NULL) AS price,
       [field[1] FOR field IN [['quantity', o.quantity], ['price', o.price]]
        IF regexp_full_match(field[2], ' *[+-]?\d+ *') AND try_cast(field[2] AS INT) IS NOT NULL] AS integer_fields
FROM orders o LEFT JOIN products USING (barcode)
"""
