"""DuckDB SQL for the scorecard reports."""

from __future__ import annotations

from collections.abc import Sequence

from tallyhouse.queries.browse_sql import STALE_KEYS
from tallyhouse.queries.scores_sql import SCORES, with_prior_period_scores
from tallyhouse.queries.shared_sql import BOTTLER_GROUP_LOOKUP

# CTEs ending in `facts`: scores with their bottler group and period-over-period changes within each sheet.
FACTS = f"""
{SCORES}, {BOTTLER_GROUP_LOOKUP},
facts AS (
    SELECT *, score::DECIMAL(12,2) - coalesce(last_month, 0) AS score_pp,
           score::DECIMAL(12,2) - coalesce(last_december, 0) AS score_lp
    FROM ({with_prior_period_scores("scored", "sheet_id", "bottler", "channel", "kpi")}) LEFT JOIN group_of USING (bottler))
"""


def trees(
    dimensions: Sequence[str],
    predicate: str,
    selector: Sequence[str] = ("date", "bottler_group", "bottler"),
    members: str = """'"score":' || score""",
    order: str = "score",
) -> str:
    """Build a query over ``facts`` that returns one report's JSON trees as ``(report, selector, data, n_items)``."""
    selector_pairs = ", ".join(f"['{name}', {name}]" for name in selector)
    label_exprs = "".join(
        f"'{name}=' || coalesce({name}, 'null') AS label_{i}, "
        for i, name in enumerate(dimensions)
    )
    nodes_sql = f"""
        SELECT to_json([{selector_pairs}])::VARCHAR AS selector, {label_exprs}
               '{{"items":[' || string_agg('{{' || {members} || '}}', ',' ORDER BY {order}) || ']}}' AS data,
               count(*) AS n_items
        FROM facts WHERE {predicate} GROUP BY ALL"""
    for level in reversed(range(len(dimensions))):
        nodes_sql = f"""
        SELECT selector, {"".join(f"label_{i}, " for i in range(level))}
               '{{' || string_agg(to_json(label_{level})::VARCHAR || ':' || data, ',' ORDER BY label_{level}) || '}}'
                   AS data,
               sum(n_items)::BIGINT AS n_items
        FROM ({nodes_sql}) GROUP BY ALL"""
    return (
        f"SELECT '{'_'.join(dimensions) or 'overall'}' AS report, * FROM ({nodes_sql})"
    )


def _build_upsert_sql(source_sql: str) -> str:
    return f"""
    WITH {FACTS},
    fresh AS (
        SELECT 'score' AS category, report, selector, data FROM ({source_sql})
        WHERE length(selector) <= 512 AND length(data) <= 10000)
    SELECT category, report, selector, coalesce(f.data, s.data) AS data,
           CASE WHEN f.report IS NULL THEN 'kept' WHEN s.report IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
    FROM fresh f FULL JOIN report_store s USING (category, report, selector)"""


_OVERALL = trees(
    [],
    "channel = 'Total' AND kpi = 'Total'",
    members="""'"score":' || score || ',"score_pp":' || score_pp || ',"score_lp":' || score_lp""",
    order="score, score_pp, score_lp",
)

STANDARD_REPORTS = f"""
WITH {FACTS}
SELECT 'score' AS category, report, selector, data FROM (
    {_OVERALL}
    UNION ALL {trees(["channel"], "kpi = 'Total'")}
    UNION ALL {trees(["kpi"], "channel = 'Total'")}
    UNION ALL {trees(["channel", "bottler"], "kpi = 'Total'")}
    UNION ALL {trees(["kpi", "bottler"], "channel = 'Total'")})
"""

STORE_WITH_UPSERTED_KPI_REPORTS = _build_upsert_sql(trees(["kpi"], "channel = 'Total'"))

STORE_WITH_UPSERTED_CHANNEL_REPORTS = f"""
SELECT * EXCLUDE (outcome) FROM ({_build_upsert_sql(trees(["channel"], "kpi = 'Total'"))})
"""

STORED_SCORE_REPORTS = "SELECT * FROM report_store WHERE category = 'score'"

FLAT_ENTRIES = f"""
WITH {FACTS},
labelled AS (
    SELECT *, 'channel=' || coalesce(channel, 'null') AS c, 'kpi=' || kpi AS k, 'bottler=' || bottler AS b FROM facts)
SELECT report, date, bottler_group, bottler, dimensions, score FROM (
    SELECT 'overall' AS report, []::VARCHAR[] AS dimensions, * FROM labelled WHERE channel = 'Total' AND kpi = 'Total'
    UNION ALL SELECT 'channel', [c], * FROM labelled WHERE kpi = 'Total'
    UNION ALL SELECT 'kpi', [k], * FROM labelled WHERE channel = 'Total'
    UNION ALL SELECT 'channel_bottler', [c, b], * FROM labelled WHERE kpi = 'Total'
    UNION ALL SELECT 'kpi_bottler', [k, b], * FROM labelled WHERE channel = 'Total')
"""

_TOTAL_AND_PRICE = trees(
    ["channel"],
    "kpi IN ('Total', 'Price')",
    selector=["date", "bottler"],
    members="""if(kpi = 'Total', '"score":', '"price":') || score""",
    order="kpi = 'Price', score",
)

TOTAL_AND_PRICE_BY_CHANNEL = (
    f"WITH {FACTS} SELECT report, selector, data FROM ({_TOTAL_AND_PRICE})"
)

GROUP_DRILLDOWN = f"WITH {FACTS} " + trees(
    ["bottler", "channel", "kpi"], "true", selector=["date", "bottler_group"]
)

REKEYED_STORE = f"""
WITH wishes AS (
    SELECT category, report, selector,
           to_json([['date', selector ->> '$[0][1]'], ['bottler_group', current_group],
                    ['bottler', selector ->> '$[2][1]']])::VARCHAR AS target
    FROM ({STALE_KEYS}) WHERE problem = 'regrouped'),
moves AS (
    SELECT w.category, w.report, min(w.selector) AS selector, target
    FROM wishes w ANTI JOIN report_store s ON (s.category, s.report, s.selector) = (w.category, w.report, target)
    WHERE length(target) <= 512 GROUP BY ALL)
SELECT s.category, s.report, coalesce(target, s.selector) AS selector, data, m.selector AS former_selector
FROM report_store s LEFT JOIN moves m USING (category, report, selector)
"""
