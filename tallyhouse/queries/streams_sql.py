"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from __future__ import annotations

from tallyhouse.queries.feeds import INVENTORY_FIELDS, PRODUCT_FIELDS
from tallyhouse.queries.reports_sql import FACTS, trees
from tallyhouse.queries.scores_sql import SCORES, with_prior_period_scores
from tallyhouse.queries.shared_sql import STAGED_RECORDS, alias_fields

# Surrogate keys for new barcodes depend on arrival order, so dw_id is excluded.
STREAMED_PRODUCTS_WITHOUT_IDS = f"""
WITH {STAGED_RECORDS},
winners AS (
    SELECT true AS staged, {alias_fields(PRODUCT_FIELDS)} FROM records JOIN headers USING (path, feed, load_no)
    WHERE feed = 'product_category' AND header = '{",".join(PRODUCT_FIELDS)}'
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY load_no DESC, path DESC, line_no DESC) = 1)
SELECT dw_id AS stored_id, {", ".join(f"if(staged, w.{name}, d.{name}) AS {name}" for name in PRODUCT_FIELDS)}
FROM product_dim d FULL JOIN winners w ON d.barcode IS NOT DISTINCT FROM w.barcode
"""

LATEST_STOCK_DELIVERY_PER_DAY = f"""
WITH {STAGED_RECORDS}
SELECT nullif(fields[1], '') AS p_date, load_no, {alias_fields(INVENTORY_FIELDS)}
FROM records JOIN headers USING (path, feed, load_no)
WHERE feed = 'inventory' AND header = '{",".join(INVENTORY_FIELDS)}'
QUALIFY load_no = max(load_no) OVER (PARTITION BY fields[1])
"""

CURRENT_SCORE_CHANGES = f"""
WITH {SCORES}
SELECT bottler, channel, kpi, date, score, (score::DECIMAL(10,2) - coalesce(last_month, 0))::DECIMAL(10,2) AS score_pp,
       (score::DECIMAL(10,2) - coalesce(last_december, 0))::DECIMAL(10,2) AS score_lp
FROM ({with_prior_period_scores("standing", "bottler", "channel", "kpi")})
"""

CHANNEL_BOTTLER_REPORTS = f"""
WITH {FACTS} SELECT 'score' AS category, report, selector, data FROM ({trees(["channel", "bottler"], "kpi = 'Total'")})
"""

EDITED_BOOKS = """
SELECT book_id, author_id, list_pos,
       coalesce((SELECT arg_max(new_text, request_id) FROM edit_requests r
                 WHERE r.book_id = b.book_id AND resource = 'book' AND verb = 'update' AND new_text <> ''),
                title) AS title
FROM books b
ANTI JOIN (FROM edit_requests WHERE verb = 'delete' AND resource = 'book') USING (book_id)
ANTI JOIN (FROM edit_requests WHERE verb = 'delete' AND resource = 'author') USING (author_id)
"""
