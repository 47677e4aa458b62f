"""DuckDB reference SQL for the report store browsing queries."""

from __future__ import annotations

from tallyhouse.queries.shared_sql import BOTTLER_GROUP_LOOKUP

# CTEs that parse each stored selector into pairs, or null unless it has exactly three pairs of the expected types.
_DECODED_SELECTORS = r"""
parsed AS (
    SELECT *, if(json_valid(selector) AND NOT regexp_matches(selector, ',\s*\][\s\]]*$'), selector, 'null')::JSON AS j
    FROM report_store),
decoded AS (
    SELECT category, report, selector,
           CASE WHEN json_type(j, '$[*]') = ['ARRAY', 'ARRAY', 'ARRAY'] AND json_array_length(j, '$[*]') = [2, 2, 2]
                 AND json_type(j, '$[*][0]') = ['VARCHAR', 'VARCHAR', 'VARCHAR']
                 AND list_has_all(['VARCHAR', 'NULL'], json_type(j, '$[*][1]'))
                THEN from_json(j, '[["VARCHAR"]]') END AS pairs
    FROM parsed)
"""

CATEGORIES = "SELECT DISTINCT category FROM report_store"

REPORTS_PER_CATEGORY = "SELECT DISTINCT category, report FROM report_store"

OVERALL_SCORE_REPORTS = (
    "SELECT * FROM report_store WHERE category = 'score' AND report = 'overall'"
)

SELECTOR_TREES = f"""
WITH {_DECODED_SELECTORS},
leaves AS (
    SELECT category, report, pairs[1][1] || '=' || coalesce(pairs[1][2], 'null') AS branch,
           pairs[2][1] || '=' || coalesce(pairs[2][2], 'null') AS label,
           to_json(list(pairs[3] ORDER BY pairs[3][1], pairs[3][2] NULLS FIRST))::VARCHAR AS items, count(*) AS n
    FROM decoded WHERE pairs IS NOT NULL GROUP BY ALL)
SELECT category, report, branch,
       '{{' || string_agg(to_json(label)::VARCHAR || ':{{"items":' || items || '}}', ',' ORDER BY label) || '}}'
           AS tree,
       sum(n)::BIGINT AS n_selectors
FROM leaves GROUP BY ALL
"""

STALE_KEYS = f"""
WITH {_DECODED_SELECTORS}, {BOTTLER_GROUP_LOOKUP},
named AS (
    SELECT *, coalesce(list_transform(pairs, lambda pair: pair[1]) = ['date', 'bottler_group', 'bottler'], false) AS ok,
           if(ok, pairs[2][2], NULL) AS stored_group, if(ok, pairs[3][2], NULL) AS bottler
    FROM decoded)
SELECT category, report, selector, if(ok, 'regrouped', 'bad_selector') AS problem, stored_group,
       bottler_group AS current_group
FROM named LEFT JOIN group_of USING (bottler) WHERE NOT ok OR stored_group IS DISTINCT FROM bottler_group
"""
