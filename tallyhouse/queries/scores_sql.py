"""DuckDB SQL for monthly score changes, bottler groups, restatements and rankings."""

from __future__ import annotations

from tallyhouse.queries.shared_sql import BOTTLER_GROUP_LOOKUP, day, is_numeric, number

# CTEs: submissions with a non-null score, and the latest of those per series and month.
SCORES = """
scored AS (
    SELECT *, date_trunc('month', score_month)::DATE AS month, strftime(score_month, '%Y-%m') AS date
    FROM kpi_scores WHERE score IS NOT NULL),
standing AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY bottler, channel, kpi, date
                               ORDER BY received_at DESC, sheet_id DESC, score DESC) = 1)
"""


def with_prior_period_scores(table: str, *series_keys: str) -> str:
    """Build a query that adds ``last_month`` and ``last_december``, each series' maximum score in those periods."""
    join_condition = " AND ".join(
        f"e.{key} IS NOT DISTINCT FROM t.{key}" for key in series_keys
    )
    max_score_sql = f"SELECT max(e.score) FROM {table} e WHERE {join_condition}"
    return f"""
    SELECT *, ({max_score_sql} AND e.month = (t.month - INTERVAL 1 MONTH)::DATE) AS last_month,
           ({max_score_sql} AND e.month = make_date(year(t.month) - 1, 12, 1)) AS last_december
    FROM {table} t"""


SCORE_CHANGES_WITHIN_SHEETS = f"""
WITH {SCORES}
SELECT sheet_id, bottler, channel, kpi, score_month, score,
       (score::DECIMAL(10,2) - last_month)::DECIMAL(10,2) AS score_pp,
       (score::DECIMAL(10,2) - last_december)::DECIMAL(10,2) AS score_lp
FROM ({with_prior_period_scores("scored", "sheet_id", "bottler", "channel", "kpi")})
"""

MISSING_MONTHS = f"""
WITH {SCORES},
pairs AS (SELECT *, lead(month) OVER (PARTITION BY bottler, channel, kpi ORDER BY month) AS resumed FROM standing)
SELECT bottler, channel, kpi, strftime(month + INTERVAL 1 MONTH, '%Y-%m') AS first_missing,
       strftime(resumed - 1, '%Y-%m') AS last_missing, (date_diff('month', month, resumed) - 1)::INT AS n_months
FROM pairs WHERE n_months > 0
"""

GROUP_COVERAGE = f"""
WITH {BOTTLER_GROUP_LOOKUP}
SELECT bottler, bottler_group, coalesce(n_groups, 0) AS n_groups, coalesce(n_scores, 0) AS n_scores
FROM group_of FULL JOIN (SELECT bottler, count(score) AS n_scores FROM kpi_scores GROUP BY 1) USING (bottler)
"""

RESTATED_SCORES = f"""
WITH {SCORES}
SELECT bottler, channel, kpi, date, first(score ORDER BY received_at, sheet_id, score) AS first_score,
       last(score ORDER BY received_at, sheet_id, score) AS last_score, count(DISTINCT sheet_id) AS n_sheets
FROM scored GROUP BY ALL HAVING count(DISTINCT score) > 1
"""

TOP_BOTTLERS = f"""
WITH {SCORES}, {BOTTLER_GROUP_LOOKUP}
SELECT date, bottler_group,
       row_number() OVER (PARTITION BY date, bottler_group ORDER BY score DESC, bottler)::INT AS place, bottler, score
FROM standing LEFT JOIN group_of USING (bottler) WHERE channel = 'Total' AND kpi = 'Total' QUALIFY place <= 3
"""

REVENUE_SCORECARD = f"""
WITH lines AS (
    SELECT date_trunc('month', {day("pay_date")})::DATE AS month, warehouse_id,
           (SELECT min(category) FROM product_dim p WHERE p.barcode = o.barcode) AS category,
           round({number("quantity", "DECIMAL(19,6)")} * {number("price", "DECIMAL(19,6)")}, 2) AS amount
    FROM order_lines o WHERE month IS NOT NULL AND {is_numeric("quantity")} AND {is_numeric("price")}),
totals AS (
    SELECT month, warehouse_id, category, false AS is_total, sum(amount) AS score FROM lines GROUP BY ALL
    UNION ALL
    SELECT month, warehouse_id, 'Total', true, sum(amount) FROM lines GROUP BY ALL)
SELECT strftime(month, '%Y-%m') AS date, warehouse_id, category, is_total, score::DECIMAL(28,2) AS score,
       (score - coalesce(last_month, 0))::DECIMAL(28,2) AS score_pp,
       (score - coalesce(last_december, 0))::DECIMAL(28,2) AS score_lp
FROM ({with_prior_period_scores("totals", "warehouse_id", "category", "is_total")})
"""
