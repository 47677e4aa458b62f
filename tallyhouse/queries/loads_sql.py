"""DuckDB SQL that computes the expected result of each load from the staged files."""

from __future__ import annotations

from tallyhouse.queries.feeds import (
    DAU_FIELDS,
    EVENT_FIELDS,
    INVENTORY_FIELDS,
    PRODUCT_FIELDS,
    SHOW_FIELDS,
)
from tallyhouse.queries.shared_sql import STAGED_RECORDS, alias_fields
from tallyhouse.sources.dataset import ORDER_FIELDS

LOADED_DAU = f"""
WITH {STAGED_RECORDS},
dau AS (SELECT load_no, {alias_fields(DAU_FIELDS)} FROM accepted_records WHERE feed = 'dau')
SELECT concat('p_date=', day) AS prt_path, id, day, X_3, users, day AS p_date
FROM dau QUALIFY load_no = max(load_no) OVER (PARTITION BY day)
"""

LOADED_INVENTORY = f"""
WITH {STAGED_RECORDS},
stock AS (SELECT load_no, {alias_fields(INVENTORY_FIELDS)} FROM accepted_records WHERE feed = 'inventory')
SELECT concat('p_date=', snapshot_date, '/p_warehouse=', warehouse_id) AS prt_path, * EXCLUDE (load_no),
       snapshot_date AS p_date, warehouse_id AS p_warehouse
FROM stock QUALIFY load_no = max(load_no) OVER (PARTITION BY snapshot_date, warehouse_id)
"""

# CTE: staged order records that are not overwritten by a later delivery.
DELIVERED_ORDERS = f"""
delivered AS (
    SELECT 'p_date=' || fields[1] AS prt_path, {alias_fields(ORDER_FIELDS)} FROM accepted_records WHERE feed = 'orders'
    QUALIFY load_no = max(load_no) OVER (PARTITION BY fields[1]))
"""

LOADED_ORDERS = f"""
WITH {STAGED_RECORDS}, {DELIVERED_ORDERS}
SELECT * FROM delivered
UNION ALL
SELECT * FROM order_lines WHERE prt_path NOT IN (SELECT prt_path FROM delivered)
"""

LOADED_EVENTS = f"""
WITH {STAGED_RECORDS}
SELECT '' AS prt_path, {alias_fields(EVENT_FIELDS)} FROM records
WHERE feed = 'events' AND load_no = (SELECT max(load_no) FROM accepted WHERE feed = 'events')
"""

# Subquery that requires product_dim and accepted_records to be in scope.
PRODUCTS_AFTER_MERGE = f"""
WITH winners AS (
    SELECT {alias_fields(PRODUCT_FIELDS)}, min(load_no) OVER (PARTITION BY fields[1]) AS first_load
    FROM accepted_records WHERE feed = 'product_category'
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY load_no DESC, path DESC, line_no DESC) = 1)
SELECT '' AS prt_path, d.dw_id, w.* EXCLUDE (first_load)
FROM product_dim d JOIN winners w ON d.barcode IS NOT DISTINCT FROM w.barcode
UNION ALL
SELECT '', d.* EXCLUDE (prt_path) FROM product_dim d ANTI JOIN winners w ON d.barcode IS NOT DISTINCT FROM w.barcode
UNION ALL
SELECT '', (SELECT coalesce(max(dw_id), 0) FROM product_dim)
           + row_number() OVER (ORDER BY first_load, w.barcode NULLS FIRST), w.* EXCLUDE (first_load)
FROM winners w ANTI JOIN product_dim d ON d.barcode IS NOT DISTINCT FROM w.barcode
"""

MERGED_PRODUCTS = f"WITH {STAGED_RECORDS} SELECT * FROM ({PRODUCTS_AFTER_MERGE})"

MERGED_SHOWS = f"""
WITH {STAGED_RECORDS},
shows AS (SELECT load_no, {alias_fields(SHOW_FIELDS)} FROM accepted_records WHERE feed = 'shows'),
winners AS (
    SELECT *, min(load_no) OVER (PARTITION BY show_id) AS first_load FROM shows
    WHERE load_no NOT IN (SELECT load_no FROM shows GROUP BY load_no, show_id HAVING count(*) > 1)
    QUALIFY load_no = max(load_no) OVER (PARTITION BY show_id))
SELECT '' AS prt_path, row_number() OVER (ORDER BY first_load, show_id NULLS FIRST) AS dw_id,
       * EXCLUDE (load_no, first_load)
FROM winners
"""

MERGED_SHOWS_WITH_DUPLICATES = f"""
WITH RECURSIVE {STAGED_RECORDS},
shows AS (
    SELECT path, line_no, load_no, {alias_fields(SHOW_FIELDS)},
           dense_rank() OVER (PARTITION BY fields[1] ORDER BY load_no) AS turn,
           load_no = max(load_no) OVER (PARTITION BY fields[1]) AS is_last
    FROM accepted_records WHERE feed = 'shows'),
history AS (
    SELECT row_number() OVER (ORDER BY load_no, show_id NULLS FIRST, path, line_no) AS dw_id, *
    FROM shows WHERE turn = 1
    UNION ALL
    SELECT h.dw_id, s.* FROM history h JOIN shows s ON s.show_id IS NOT DISTINCT FROM h.show_id AND s.turn = h.turn + 1)
SELECT '' AS prt_path, dw_id, show_id, show_name, begin_time, end_time FROM history WHERE is_last
"""

MERGED_STOCK = f"""
WITH {STAGED_RECORDS},
snapshots AS (
    SELECT load_no, path, line_no, {alias_fields(INVENTORY_FIELDS)} FROM accepted_records WHERE feed = 'inventory'),
winners AS (
    SELECT *, min(load_no) OVER (PARTITION BY warehouse_id, barcode) AS first_load FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY warehouse_id, barcode
                               ORDER BY load_no DESC, snapshot_date DESC NULLS LAST, path DESC, line_no DESC) = 1)
SELECT '' AS prt_path,
       row_number() OVER (ORDER BY first_load, warehouse_id NULLS FIRST, barcode NULLS FIRST) AS dw_id,
       snapshot_date, warehouse_id, barcode, stock
FROM winners
"""

DELIVERY_AUDIT = f"""
WITH {STAGED_RECORDS},
deliveries AS (
    SELECT feed, load_no, count(*) AS n_files, count(DISTINCT header) = 1 AS ok FROM headers GROUP BY ALL),
sizes AS (SELECT feed, load_no, count(*) AS n_records FROM records GROUP BY ALL),
replaced AS (
    SELECT feed, load_no, coalesce(fields[if(feed = 'dau', 2, 1)], '') AS unit,
           if(feed IN ('product_category', 'shows'), 1, count(*)) AS n_rows
    FROM accepted_records WHERE feed <> 'events' GROUP BY 1, 2, 3
    UNION ALL
    SELECT feed, load_no, '', coalesce(n_records, 0)
    FROM accepted LEFT JOIN sizes USING (feed, load_no) WHERE feed = 'events'),
standing AS (
    SELECT d.feed, d.load_no, r.unit, arg_max(r.n_rows, r.load_no) AS n_rows
    FROM deliveries d JOIN replaced r ON r.feed = d.feed AND r.load_no <= d.load_no GROUP BY ALL)
SELECT feed, load_no, if(ok, 'loaded', 'refused') AS status, n_files, coalesce(n_records, 0) AS n_records,
       coalesce(sum(n_rows), 0)::BIGINT AS table_rows
FROM deliveries LEFT JOIN sizes USING (feed, load_no) LEFT JOIN standing USING (feed, load_no)
WHERE feed IN ('dau', 'events', 'inventory', 'orders', 'product_category', 'shows')
GROUP BY ALL
"""

ORDER_LOAD_PREVIEW = f"""
WITH {STAGED_RECORDS},
sizes AS (
    SELECT load_no, 'p_date=' || fields[1] AS prt_path, count(*) AS n_staged
    FROM accepted_records WHERE feed = 'orders' GROUP BY ALL),
compared AS (
    SELECT *, coalesce(
        (SELECT arg_max(n_staged, load_no) FROM sizes e WHERE e.prt_path = s.prt_path AND e.load_no < s.load_no),
        (SELECT count(*) FROM order_lines o WHERE o.prt_path = s.prt_path)) AS n_replaced
    FROM sizes s)
SELECT *, if(n_replaced = 0, 'create', if(n_staged / n_replaced < 0.5, 'shrink', 'replace')) AS action FROM compared
"""
