"""DuckDB reference SQL for the dimension maintenance queries."""

from __future__ import annotations

from tallyhouse.queries.feeds import PRODUCT_FIELDS
from tallyhouse.queries.loads_sql import MERGED_SHOWS
from tallyhouse.queries.shared_sql import STAGED_RECORDS, alias_fields, number

PRODUCT_MERGE_PREVIEW = f"""
WITH {STAGED_RECORDS},
winners AS (
    SELECT {alias_fields(PRODUCT_FIELDS)}, count(*) OVER (PARTITION BY fields[1]) AS n_staged
    FROM accepted_records WHERE feed = 'product_category'
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY load_no DESC, path DESC, line_no DESC) = 1)
SELECT coalesce(w.barcode, d.barcode) AS barcode,
       CASE WHEN count(d.dw_id) = 0 THEN 'insert'
            WHEN max(w.n_staged) IS NULL THEN 'keep'
            WHEN bool_and(w.product_name IS NOT DISTINCT FROM d.product_name AND w.brand IS NOT DISTINCT FROM d.brand
                          AND w.category IS NOT DISTINCT FROM d.category) THEN 'same'
            ELSE 'update' END AS action,
       coalesce(max(w.n_staged), 0) AS n_staged, count(d.dw_id) AS n_stored
FROM winners w FULL JOIN product_dim d ON w.barcode IS NOT DISTINCT FROM d.barcode GROUP BY 1
"""

DEDUPLICATED_PRODUCTS = """
SELECT * FROM product_dim
QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY dw_id, product_name NULLS FIRST, brand NULLS FIRST,
                           category NULLS FIRST, prt_path NULLS FIRST) = 1
"""

ORDER_KEYS = """
SELECT order_id, row_number() OVER (ORDER BY order_id) AS dw_id FROM order_lines WHERE order_id <> '' GROUP BY order_id
"""

PRODUCTS_WITH_PLACEHOLDERS = """
SELECT * EXCLUDE (prt_path), false AS inferred FROM product_dim
UNION ALL
SELECT (SELECT coalesce(max(dw_id), 0) FROM product_dim) + row_number() OVER (ORDER BY barcode),
       barcode, NULL, NULL, NULL, true
FROM (SELECT barcode FROM order_lines WHERE barcode <> '' EXCEPT SELECT barcode FROM product_dim)
"""

ORDERS_WITH_PRODUCT_KEYS = """
SELECT o.prt_path, order_id, o.barcode, quantity, price, dw_id, category
FROM order_lines o LEFT JOIN (
    SELECT * FROM product_dim QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY dw_id, category NULLS LAST) = 1
) p ON p.barcode = o.barcode
"""

SHOW_SALES = f"""
WITH priced AS (
    SELECT *, round({number("quantity", "DECIMAL(19,6)")} * {number("price", "DECIMAL(19,6)")}, 2) AS amount
    FROM order_lines),
credited AS (
    SELECT show_id, 'live' AS role, user_id, amount FROM priced
    UNION ALL SELECT preview_show_id, 'preview', user_id, amount FROM priced
    UNION ALL SELECT replay_show_id, 'replay', user_id, amount FROM priced)
SELECT show_id, role, dw_id, show_name, count(*) AS n_lines, count(DISTINCT nullif(user_id, '')) AS n_buyers,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS revenue
FROM credited LEFT JOIN ({MERGED_SHOWS}) USING (show_id) WHERE show_id <> '' GROUP BY ALL
"""

KEY_CONFLICTS = """
SELECT dw_id, barcode, count(*) AS n_rows, count(*) OVER (PARTITION BY barcode) AS n_ids,
       count(*) OVER (PARTITION BY dw_id) AS n_keys
FROM product_dim GROUP BY dw_id, barcode QUALIFY n_rows + n_ids + n_keys > 3
"""
